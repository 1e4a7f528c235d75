"""Approximate nearest neighbors using random projection trees, refined with neighbors of neighbors (NN-descent).

A tree splits the sites at the median of each random direction in turn, then splits the same directions at their
quartiles, and so on. A site's path is therefore a sort key, and a single sort builds the whole tree (Tao, Yi, Sheng and
Kalnis, "Quality and Efficiency in High Dimensional Nearest Neighbor Search", 2009). A site is compared only with the
few others in its leaves and with those that share a forward or reverse neighbor with it (Dong, Charikar and Li, 2011),
so the work per site in each iteration is independent of the table size.

The number of iterations does grow with the table: it is determined by checking the results for a sample of sites
against their exact nearest-neighbor distances.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.operators.core.batches import as_matrix, reduce_batches, row_chunks
from loglode.operators.core.joins import lookup, shuffled_lookup
from loglode.operators.core.ordering import with_row_number
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.core.workspace import Workspace
from loglode.operators.spatial.nearest import with_nearest_neighbor
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide.nearest_join import nearest_join
from loglode.operators.wide.pivot_cells import Nearest
from loglode.operators.wide.spots import PointSet

SEED = 42

_PAIR_COLUMNS = ("site_id", "near_site_id")
_DISTANCE_SCHEMA = "site_id long, near_site_id long, distance double"
_QUANTILES = 1024

# This sample size estimates a recall of 98% with a standard error of 0.3%, regardless of the table size.
_RECALL_SAMPLE_SIZE = 2000


@dataclass(frozen=True)
class ForestSettings:
    """Per-iteration settings: ``trees`` to build, at most ``leaf_sites`` per leaf, and ``neighbors`` kept per site."""

    trees: int = 4
    leaf_sites: int = 256
    neighbors: int = 6


class _RecallEstimator(NamedTuple):
    """Ground truth for estimating recall: sampled site ``ids`` and their exact ``nearest`` neighbor distances.

    Small tables are sampled in full. The search never uses these distances, so it performs equally well on sampled and
    unsampled sites.
    """

    ids: list[int]
    nearest: np.ndarray

    @classmethod
    def of(cls, sites: Sites, seed: int) -> Self:
        sample = _sample_sites(sites, _RECALL_SAMPLE_SIZE, seed)

        def compute_min_distances(batch: pa.RecordBatch) -> np.ndarray:
            nearest = Nearest.within(np.full(len(sample.ids), np.inf), 1)
            all_rows = np.arange(len(sample.ids))
            for sub_batch in (
                batch[chunk] for chunk in row_chunks(batch.num_rows, len(sample.ids))
            ):
                nearest.improve(
                    all_rows,
                    sample,
                    PointSet(
                        sub_batch["site_id"].to_numpy(), as_matrix(sub_batch["coords"])
                    ),
                )
            return np.sqrt(nearest.squared[:, 0])

        return cls(
            sample.ids.tolist(),
            reduce_batches(
                sites.df.select("site_id", "coords"), compute_min_distances, np.minimum
            ),
        )

    def share_within(self, ratio: float, graph: Snapshot) -> float:
        """Return the fraction of sampled sites with a neighbor within ``ratio`` times their exact nearest distance."""
        sample_df = graph.df.where(
            f"place = 1 AND site_id IN ({', '.join(map(str, self.ids))})"
        )
        distances = dict(sample_df.select("site_id", "distance").collect())
        return np.mean(
            [distances.get(site_id, np.inf) for site_id in self.ids]
            <= ratio * (1 + 1e-12) * self.nearest
        )


def approximate_nearest(
    points: DataFrame,
    ratio: float = 1.1,
    recall: float = 0.98,
    seed: int = SEED,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Add each point's approximate nearest neighbor as ``neighbor_id``, and the exact ``distance`` to it.

    A duplicate point always takes precedence. Iterates until a ``recall`` fraction of the sampled sites has a neighbor
    within ``ratio`` times the exact nearest distance. Falls back to an exact search if that would take as many
    candidates per site as there are sites.
    """
    sites = Sites.of(points)
    neighbors_df = (
        _search_forest(sites, ratio, recall, seed, forest)
        if sites.rows > forest.leaf_sites
        else None
    )
    if neighbors_df is None:
        exact_df = nearest_join(
            sites.select("*", F.col("site_id").alias("except_id")), sites
        )
        neighbors_df = exact_df.withColumn("distance", F.sqrt("sq_distance"))
    return with_nearest_neighbor(points, sites, neighbors_df)


def _search_forest(
    sites: Sites, ratio: float, recall: float, seed: int, forest: ForestSettings
) -> DataFrame | None:
    """Return each site's best candidates once the target recall is reached, or None if it never is."""
    estimator = _RecallEstimator.of(sites, seed)
    sample = _sample_sites(sites, _QUANTILES, seed + 1).coords
    rng, graph = np.random.default_rng(seed), None
    with Workspace(sites.df.sparkSession, "neighbor-graph") as workspace:
        for _ in range(math.ceil(sites.rows / (forest.trees * forest.leaf_sites))):
            groups = _assign_leaves(sites, sample, forest, rng)
            candidates = _find_nearest_in_groups(
                (
                    groups.union(_build_neighbor_groups(graph, forest))
                    if graph
                    else groups
                ),
                sites,
                forest,
            )
            nearest = _keep_top_k(
                candidates.union(graph.df.drop("place")) if graph else candidates,
                forest.neighbors,
            )
            if estimator.share_within(ratio, nearest) >= recall:
                return nearest.df
            graph = snapshot(nearest.df, workspace.replace)
    return None


def _sample_sites(sites: Sites, size: int, seed: int) -> PointSet:
    sample = (
        sites.df.orderBy(F.xxhash64("site_id", F.lit(seed)), "site_id")
        .limit(size)
        .toArrow()
    )
    return PointSet(sample["site_id"].to_numpy(), as_matrix(sample["coords"]))


def _assign_leaves(
    sites: Sites, sample: np.ndarray, forest: ForestSettings, rng: np.random.Generator
) -> DataFrame:
    """Build new random trees and return one row per ``site_id`` and tree, with the site's leaf as ``group``."""
    num_leaves = math.ceil(sites.rows / forest.leaf_sites)
    directions = rng.normal(
        size=(forest.trees, num_leaves.bit_length() + 1, sites.dims)
    )
    paths_df = sites.spread("site_id").select(
        "site_id", F.posexplode(_paths(directions, sample)).alias("tree", "path")
    )
    numbered_df = with_row_number(paths_df, ["tree", "path", "site_id"], "number")
    return numbered_df.selectExpr(
        "site_id",
        f"cast(number AS decimal(19)) * {num_leaves} div {sites.rows} AS group",
    )


def _paths(directions: np.ndarray, sample: np.ndarray) -> Column:
    """Return one Z-order key per tree: the interleaved bits of a site's quantiles along that tree's ``directions``.

    Quantiles are estimated from ``sample``. Unlike the mean or variance, they are robust to outliers.
    """
    center = np.median(sample, axis=0)
    axes = directions.reshape(-1, directions.shape[2])
    sample_projections = np.sort(axes @ (sample - center).T)
    quantile_levels = np.linspace(0, 2**32 - 1, len(sample))

    @F.arrow_udf("array<binary>")
    def encode_paths(coords: pa.Array) -> pa.Array:
        projected = np.nan_to_num(axes @ (as_matrix(coords) - center).T)
        quantiles = np.column_stack(
            [
                np.interp(values, knots, quantile_levels)
                for values, knots in zip(projected, sample_projections)
            ]
        )
        quantized = quantiles.reshape(-1, directions.shape[1]).astype(">u4", order="C")
        bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
            *quantized.shape, 32
        )
        keys = np.packbits(bits.swapaxes(1, 2).reshape(len(quantized), -1), axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(coords) + 1) * len(directions),
            [key.tobytes() for key in keys],
        )

    return encode_paths("coords")


def _build_neighbor_groups(graph: Snapshot, forest: ForestSettings) -> DataFrame:
    """Combine each site's forward and reverse neighbors into a ``group``.

    Hubs have very many reverse neighbors, so those are salted into slices and the hub's forward neighbors are
    replicated to every slice.
    """
    reverse_edges = graph.df.selectExpr(
        "near_site_id AS via", "site_id", "true AS is_inward"
    )
    forward_edges = graph.df.selectExpr("site_id AS via", "near_site_id", "false")
    hubs = (
        reverse_edges.groupBy("via")
        .agg(F.ceil(F.count("*") / forest.leaf_sites).alias("slices"))
        .where("slices > 1")
    )
    members = lookup(reverse_edges.union(forward_edges), hubs, "via", "left").fillna(
        {"slices": 1}
    )
    salt_expr = "explode(if(is_inward, array(pmod(xxhash64(site_id), slices)), sequence(0L, slices - 1))) AS slice"
    return (
        members.selectExpr("*", salt_expr)
        .selectExpr("site_id", "xxhash64(via, slice) AS group")
        .distinct()
    )


def _find_nearest_in_groups(
    members: DataFrame, sites: Sites, forest: ForestSettings
) -> DataFrame:
    """Find each site's nearest neighbors within each of its groups. Groups of equal size are batched together."""

    def search_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flattened = batch["sites"].flatten()
            sizes = batch["sites"].value_lengths().to_numpy()
            ids, coords = flattened.field("site_id").to_numpy(), as_matrix(
                flattened.field("coords")
            )
            for size in np.unique(sizes[sizes > 1]).tolist():
                rows = (sizes.cumsum() - sizes)[sizes == size, None] + np.arange(size)
                for chunk_rows in (
                    rows[chunk]
                    for chunk in row_chunks(
                        len(rows), size * coords.shape[1], least_rows=1
                    )
                ):
                    yield _batch_knn(
                        ids[chunk_rows],
                        coords[chunk_rows],
                        min(forest.neighbors, size - 1),
                    )

    # Use a shuffle join because broadcasts of the vectors would accumulate across iterations.
    members_with_coords = shuffled_lookup(
        members, sites.df.select("site_id", "coords"), "site_id"
    ).repartition(sites.tasks, "group")
    site_list = F.sort_array(F.collect_list(F.struct("site_id", "coords"))).alias(
        "sites"
    )
    return (
        members_with_coords.groupBy("group")
        .agg(site_list)
        .mapInArrow(search_groups, _DISTANCE_SCHEMA)
    )


def _batch_knn(ids: np.ndarray, coords: np.ndarray, k: int) -> pa.RecordBatch:
    """Find each site's ``k`` nearest neighbors within its group, for a batch of equal-sized groups."""
    num_groups, size = ids.shape
    centered = coords - np.median(coords[:, :5], axis=1, keepdims=True)
    distance_scores = (
        np.vecdot(centered, centered)[:, None] - 2 * centered @ centered.mT
    )
    distance_scores[:, np.arange(size), np.arange(size)] = np.inf
    nearest = (
        np.arange(num_groups)[:, None, None],
        distance_scores.argpartition(k - 1)[..., :k],
    )
    diffs = coords[nearest] - coords[:, :, None]
    columns = [
        ids.repeat(k),
        ids[nearest].ravel(),
        np.sqrt(np.vecdot(diffs, diffs)).ravel(),
    ]
    return pa.record_batch(columns, [*_PAIR_COLUMNS, "distance"])


def _keep_top_k(candidates: DataFrame, k: int) -> Snapshot:
    """Deduplicate candidate pairs and keep the ``k`` nearest per site, with their 1-based rank as ``place``."""
    window = Window.partitionBy("site_id").orderBy("distance", "near_site_id")
    ranked = (
        candidates.repartition("site_id")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.min("distance").alias("distance"))
        .withColumn("place", F.row_number().over(window))
    )
    return snapshot(ranked.where(F.col("place") <= k))
