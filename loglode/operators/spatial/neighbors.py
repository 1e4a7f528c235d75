"""Radius joins and neighbor counts over points: rows with a unique ``point_id`` and finite ``coords``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.functions.metrics import MetricLike, resolve_metric
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import snapshot
from loglode.operators.spatial.ball_tree import BallTree
from loglode.operators.spatial.dual_tree import sum_dual_tree_weights
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.sites import Sites


def radius_search(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    metric: MetricLike = "euclidean",
) -> DataFrame:
    """Return every ``probe_id`` and ``point_id`` pair within ``radius`` (inclusive), with its ``distance``."""
    targets = Sites.each(points)
    pairs = Neighborhood(targets, radius, metric).pairs(
        probes.select("probe_id", "coords"), targets
    )
    return pairs.selectExpr("probe_id", "near_site_id AS point_id", "distance")


def radius_self_join(
    points: DataFrame, radius: float, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Return each pair within ``radius`` (inclusive) once, as ``left_id < right_id``, with its ``distance``.

    Every pair is output, so dense regions produce a quadratic number of rows, distributed across many tasks. For
    neighbor counts or clustering, use the operators that avoid enumerating pairs.
    """
    targets = Sites.each(points)
    pairs = Neighborhood(targets, radius, metric).pairs(
        targets.spread("site_id"), targets
    )
    return pairs.selectExpr(
        "site_id AS left_id", "near_site_id AS right_id", "distance"
    ).where("left_id < right_id")


def neighbor_counts(
    points: DataFrame, radius: float, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Add ``n_neighbors``: the number of points within ``radius`` (inclusive), including the point itself."""
    sites = Sites.of(points)
    return with_neighbor_counts(
        points, sites, BallTree.of(Neighborhood(sites, radius, metric))
    )


def with_neighbor_counts(points: DataFrame, sites: Sites, tree: BallTree) -> DataFrame:
    """Return the points at ``sites`` with ``n_neighbors``, the total weight of all sites within the radius."""
    partial_sums = sum_dual_tree_weights(tree, tree)
    return sites.to_points(
        points, partial_sums.groupBy("site_id").agg(F.sum("n").alias("n_neighbors"))
    )


def pair_distances(
    pairs: DataFrame, points: DataFrame, metrics: Mapping[str, MetricLike]
) -> DataFrame:
    """Return the distinct ``(src_id, dst_id)`` pairs whose points both exist, with one distance column per metric."""
    point_coords = snapshot(
        points.select("point_id", "coords"), dims=F.max(F.size("coords"))
    )
    joined = pairs.select("src_id", "dst_id").dropna().distinct()
    for side in ("src", "dst"):
        joined = lookup(
            joined,
            point_coords.derive(point_coords.df.toDF(f"{side}_id", side)),
            f"{side}_id",
        )
    distances = [
        resolve_metric(metric, point_coords.stats["dims"] or 1)
        .distance(F.col("src"), F.col("dst"))
        .alias(name)
        for name, metric in metrics.items()
    ]
    return joined.select("src_id", "dst_id", *distances)
