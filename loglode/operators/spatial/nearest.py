"""Exact nearest-neighbor search with no distance limit.

Sites that are adjacent on a Z-order curve are usually close, which gives each site an upper bound on the distance
to its k-th neighbor. A join then finds all candidates within that bound. Each site searches a grid whose cell
width is close to its own bound, which keeps the candidate count low for both dense clusters and outliers.

Euclidean points with more than ``GRID_AXES`` dimensions are searched with pivot-based partitioning instead.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.functions.metrics import Metric, MetricLike
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.spatial.curve import with_curve_position
from loglode.operators.spatial.grid import (
    GRID_AXES,
    Axis,
    Grid,
    measure_axes,
    resolve_metric_with_axes,
)
from loglode.operators.spatial.neighborhood import DistanceJoiner
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide.nearest_join import nearest_join
from loglode.session import BROADCAST_BYTES

_SEARCH_AXES = 6

# Ratio between the cell widths of consecutive grid layers.
_LAYER_FACTOR = 4.0


def nearest_neighbors(points: DataFrame, metric: MetricLike = "euclidean") -> DataFrame:
    """Add the ``neighbor_id`` of the nearest other point and the ``distance`` to it, breaking ties by smallest ID.

    Both are null only if there is no other point.
    """
    sites = Sites.of(points)
    if metric != "euclidean" or sites.dims <= GRID_AXES:
        return with_nearest_neighbor(
            points, sites, _find_knn_candidates(sites, metric, k=1)
        )
    candidates = nearest_join(
        sites.where("weight = 1").select("*", F.col("site_id").alias("except_id")),
        sites,
    )
    return with_nearest_neighbor(
        points, sites, candidates.withColumn("distance", F.sqrt("sq_distance"))
    )


def with_nearest_neighbor(
    points: DataFrame, sites: Sites, candidates: DataFrame
) -> DataFrame:
    """Add ``neighbor_id`` and ``distance``, using a duplicate point if any, otherwise the closest candidate site."""
    nearest = (
        candidates.where("site_id != near_site_id")
        .groupBy("site_id")
        .agg(F.min(F.struct("distance", "near_site_id")).alias("nearest"))
        .select("site_id", "nearest.*")
    )
    columns = {
        "neighbor_id": F.coalesce("twin_id", "near_site_id"),
        "distance": F.when(F.isnotnull("twin_id"), 0.0).otherwise(F.col("distance")),
    }
    return (
        sites.to_points_with_twins(points, nearest)
        .withColumns(columns)
        .drop("twin_id", "near_site_id")
    )


def core_distances(
    points: DataFrame, min_pts: int, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Add ``core_distance``: the smallest radius that contains ``min_pts`` points, including the point itself.

    The result is empty if the input has fewer than ``min_pts`` points.
    """
    sites = Sites.of(points)
    distance_window = Window.partitionBy("site_id").orderBy("distance", "near_site_id")
    knn_distances = (
        _find_knn_candidates(sites, metric, k=min_pts - 1)
        .select(
            "site_id",
            "near_site_id",
            "near_weight",
            "distance",
            F.row_number().over(distance_window).alias("place"),
        )
        .where(F.col("place") <= min_pts)
        .withColumn("held", F.sum("near_weight").over(distance_window))
        .where(F.col("held") >= min_pts)
        .groupBy("site_id")
        .agg(F.min("distance").alias("core_distance"))
    )
    zero_distances = sites.df.where(F.col("weight") >= min_pts).select(
        "site_id", F.lit(0.0)
    )
    return sites.to_points(points, knn_distances.union(zero_distances)).where(
        "core_distance IS NOT NULL"
    )


def _find_knn_candidates(sites: Sites, metric_spec: MetricLike, k: int) -> DataFrame:
    """Pair each site of weight at most ``k`` with itself and at least its ``k`` nearest neighbors, including ties."""
    metric = resolve_metric_with_axes(metric_spec, sites)
    axes = measure_axes(sites, metric)
    bound, layer = F.col("_bound"), F.col("_layer")
    probe_layer = F.ceil(
        F.log(_LAYER_FACTOR, F.greatest(2 * metric.reach(bound), F.lit(1e-300)))
    )
    bounded_sites = _with_knn_bound(sites, metric, axes, k).where(F.col("weight") <= k)
    probes = snapshot(bounded_sites.withColumn("_layer", probe_layer))

    grid = Grid(
        metric,
        tuple(axis.index for axis in axes[:_SEARCH_AXES]),
        F.pow(_LAYER_FACTOR, layer),
        layer,
    )
    joiner = DistanceJoiner(metric, sites.dims)
    candidate_dfs = []
    for layers, subset in _split_layers_by_load(probes, cells_each=2 ** len(grid.axes)):
        sites_by_layer = sites.spread("site_id").withColumn(
            "_layer", F.explode(F.lit(layers).cast("array<long>"))
        )
        targets = sites.derive(
            grid.own_cell(sites_by_layer).drop("_layer"), copies=len(layers)
        )
        probe_cells = subset.derive(
            grid.cells_within(subset.spread("site_id"), bound),
            copies=2 ** len(grid.axes),
        )
        candidate_dfs.append(joiner.pairs(probe_cells, targets, "_cell", bound))
    return reduce(DataFrame.union, candidate_dfs)


def _split_layers_by_load(
    probes: Snapshot, cells_each: int
) -> Iterator[tuple[list[int], Snapshot]]:
    """Yield the small layers whose exploded probes together fit in a broadcast, then any others, with their probes.

    Most layers are small, and broadcasting their probes avoids shuffling a copy of each site per layer.
    """
    row_bytes = probes.size // max(1, probes.rows)
    small_layers, large_layers, n_rows = [], [], 0
    for layer, n_probes in sorted(
        probes.df.groupBy("_layer").count().collect(), key=lambda row: row["count"]
    ):
        if (n_rows + n_probes) * row_bytes * cells_each <= BROADCAST_BYTES.of(
            probes.df
        ):
            small_layers.append(layer)
            n_rows += n_probes
        else:
            large_layers.append(layer)
    yield small_layers, replace(
        probes.where(F.col("_layer").isin(small_layers)),
        rows=n_rows,
        size=n_rows * row_bytes,
    )
    if large_layers:
        yield large_layers, probes.where(F.col("_layer").isin(large_layers))


def _with_knn_bound(
    sites: Sites, metric: Metric, axes: list[Axis], k: int
) -> DataFrame:
    """Add ``_bound``: the k-th smallest distance to the preceding and following sites on the Z-order curve.

    If a site's partition has too few rows, fall back to its maximum distance to ``k + 1`` arbitrary sites.
    """
    over_clause = "OVER (PARTITION BY _run ORDER BY _coarse, _fine, site_id)"
    adjacent_exprs = [
        f"{func}(coords, {offset}) {over_clause}"
        for func in ("lag", "lead")
        for offset in range(1, k + 3)
    ]
    fallback = F.lit(
        [row.coords for row in sites.df.select("coords").take(k + 1)]
    ).cast("array<array<double>>")
    has_enough = F.size("_beside") >= k
    candidates = F.when(has_enough, F.col("_beside")).otherwise(fallback)
    distances = F.sort_array(
        F.transform(candidates, lambda other: metric.distance(F.col("coords"), other))
    )
    bound = F.get(distances, F.when(has_enough, k).otherwise(F.size(fallback)) - 1)
    return (
        with_curve_position(sites.spread("site_id"), metric, axes)
        .repartitionByRange(sites.tasks, "_coarse", "_fine", "site_id")
        .withColumn("_run", F.spark_partition_id())
        .repartitionById(sites.tasks, "_run")
        .withColumn(
            "_beside", F.expr(f"array_compact(array({', '.join(adjacent_exprs)}))")
        )
        .select(*sites.df.columns, bound.alias("_bound"))
    )
