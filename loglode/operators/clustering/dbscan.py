"""DBSCAN (Ester, Kriegel, Sander and Xu, 1996) implemented with joins and connected components.

A point with at least ``min_pts`` points within ``eps``, itself included, is *core*. Clusters are the connected
components of neighboring core points, and a cluster's ID is its smallest core ID plus 1. Any other point is either
a *border* point, assigned the lowest cluster ID among its core neighbors, or noise. Results are independent of row
order and partitioning.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template
from loglode.functions.metrics import MetricLike, euclidean, resolve_metric
from loglode.operators.clustering.density_graph import assign_cluster_roots
from loglode.operators.core.joins import extend, fits_broadcast, lookup, weighted_lookup
from loglode.operators.core.snapshots import materialize, snapshot
from loglode.operators.spatial.ball_tree import BallTree
from loglode.operators.spatial.dual_tree import (
    sum_neighbor_weights,
    sum_dual_tree_weights,
)
from loglode.operators.spatial.grid import TOLERANCE_FACTOR
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.sites import Sites

NOISE = 0
NEW_CLUSTER = -1

_RESULT_COLUMNS = ("cluster_id", "is_core", "n_neighbors")
_SETTINGS_SCHEMA = "eps double, min_pts int, metric string, border_as_noise boolean"
_POINTS_SCHEMA = "point_id long, coords array<double>, cluster_id long, is_core boolean, n_neighbors long"


@dataclass(frozen=True)
class DbscanSettings:
    """DBSCAN parameters. ``metric`` is a name, a function of two coordinate columns, or a ``Metric``."""

    eps: float = 1e-4
    min_pts: int = 3
    metric: MetricLike = "euclidean"
    border_as_noise: bool = False

    def __post_init__(self):
        if not (0 < self.eps < math.inf and self.min_pts >= 1):
            raise ValueError(
                f"eps and min_pts must be positive, not {self.eps} and {self.min_pts}."
            )
        resolve_metric(self.metric, 1)

    def root(self, sites: Sites, with_borders: bool = True) -> DataFrame:
        """Cluster sites with these settings; see ``assign_cluster_roots``."""
        neighborhood = Neighborhood(sites, self.eps, self.metric)
        return assign_cluster_roots(
            neighborhood, self.min_pts, with_borders and not self.border_as_noise
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the settings to a new directory. Custom metrics are code and aren't serialized."""
        values = {
            **vars(self),
            "metric": self.metric if isinstance(self.metric, str) else "",
        }
        columns = [F.lit(value).alias(name) for name, value in values.items()]
        spark.range(1, numPartitions=1).select(*columns).write.json(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metric: MetricLike | None = None
    ) -> "DbscanSettings":
        """Load saved settings. ``metric`` is required only if they use a custom metric."""
        stored = spark.read.schema(_SETTINGS_SCHEMA).json(path).first().asDict()
        if not (stored["metric"] or metric):
            raise ValueError(
                f"The settings in {path} use a custom distance; pass it as `metric`."
            )
        return cls(**{**stored, "metric": stored["metric"] or metric})


@dataclass(frozen=True)
class DbscanModel:
    """A fitted DBSCAN model: the training points, their ``sites`` and the settings.

    Sites have ``cluster_id``, ``is_core`` and ``n_neighbors``, which is null where counting was skipped because the
    site belongs to a dense group.
    """

    training: DataFrame
    sites: Sites
    settings: DbscanSettings

    @cached_property
    def points(self) -> DataFrame:
        """The training points with ``cluster_id``, ``is_core`` and ``role`` (core, border or noise)."""
        return self._labelled(self.sites)

    def clustered_points(self) -> DataFrame:
        """Return the core and border points."""
        return self.points.where(F.col("cluster_id") != NOISE)

    def noise_points(self) -> DataFrame:
        """Return the noise points with their ``n_neighbors``."""
        return self.sites.where(F.col("cluster_id") == NOISE).label(
            self.training, "n_neighbors"
        )

    def with_neighbor_counts(self) -> DataFrame:
        """Return all labeled points with ``n_neighbors``, computing only the counts skipped during training."""
        sites = self.sites
        is_uncounted = "n_neighbors IS NULL"
        if not sites.df.where(is_uncounted).isEmpty():
            weight_sums = sum_dual_tree_weights(
                self._whole_tree, self._whole_tree, loose_if=is_uncounted
            )
            with_counts = lookup(
                sites.df,
                weight_sums.groupBy("site_id").agg(F.sum("n").alias("n")),
                "site_id",
                "left",
            )
            sites = sites.derive(
                materialize(
                    with_counts.withColumn(
                        "n_neighbors", F.coalesce("n_neighbors", "n")
                    )
                )
            )
        return self._labelled(sites, "n_neighbors")

    def predict(
        self, query_points: DataFrame, id_column: str = "probe_id"
    ) -> DataFrame:
        """Add each new point's predicted ``cluster_id`` and its ``n_neighbors`` in the model, core or not.

        The first matching rule applies: the lowest cluster ID with at least ``min_pts - 1`` of the neighbors; the
        lowest cluster ID with any neighbor; ``NEW_CLUSTER`` if at least ``min_pts - 1`` neighbors are noise; otherwise
        ``NOISE``. For ``strict_cluster_id``, border points count as noise and the second rule is skipped. A model with
        ``border_as_noise`` returns the strict result in both columns.
        """
        query_sites = Sites.of(query_points, id_column)
        if query_sites.rows and self.sites.rows and query_sites.dims != self.sites.dims:
            raise ValueError(
                f"The model has {self.sites.dims} dimensions, but the new points have {query_sites.dims}."
            )
        min_neighbors = self.settings.min_pts - 1

        def fallback_label(n_noise: Column) -> Column:
            return F.when(n_noise >= min_neighbors, NEW_CLUSTER).otherwise(NOISE)

        strict_label = F.coalesce(
            "strictly_joined",
            fallback_label(F.zeroifnull("n") - F.zeroifnull("n_core")),
        )
        lenient_label = F.coalesce(
            "joined", "touched", fallback_label(F.zeroifnull("n_noise"))
        )
        predictions = extend(
            query_sites, self._votes(query_sites, min_neighbors), "site_id"
        ).select(
            "site_id",
            "coords",
            "weight",
            F.zeroifnull("n").alias("n_neighbors"),
            (strict_label if self.settings.border_as_noise else lenient_label).alias(
                "cluster_id"
            ),
            strict_label.alias("strict_cluster_id"),
        )
        if not fits_broadcast(predictions):
            predictions = predictions.derive(materialize(predictions.df))
        return predictions.label(
            query_points,
            "n_neighbors",
            "cluster_id",
            "strict_cluster_id",
            id_column=id_column,
        )

    def save(self, path: str) -> None:
        """Save the labeled points and then the settings to a new directory."""
        self.sites.label(
            self.training.select("point_id", "coords"), *_RESULT_COLUMNS
        ).write.parquet(f"{path}/points")
        self.settings.save(self.training.sparkSession, f"{path}/settings")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metric: MetricLike | None = None
    ) -> "DbscanModel":
        """Load a saved model. ``metric`` is required only if it was trained with a custom metric."""
        settings = DbscanSettings.load(spark, f"{path}/settings", metric)
        points = spark.read.schema(_POINTS_SCHEMA).parquet(f"{path}/points")
        sites = Sites.of(points, **{name: F.min(name) for name in _RESULT_COLUMNS})
        return cls(points.select("point_id", "coords"), sites, settings)

    def _labelled(self, sites: Sites, *extra_columns: str) -> DataFrame:
        role = (
            F.when(F.col("is_core"), "core")
            .when(F.col("cluster_id") != NOISE, "border")
            .otherwise("noise")
        )
        labeled = sites.label(
            self.training, "cluster_id", "is_core", *extra_columns
        ).withColumn("role", role)
        return (
            labeled.select(*labeled.drop(*extra_columns).columns, *extra_columns)
            if extra_columns
            else labeled
        )

    def _votes(self, query_sites: Sites, min_neighbors: int) -> DataFrame:
        """For each query site with neighbors, count them by role and find the lowest cluster ID matching each rule."""
        cluster = F.nullif("cluster_id", F.lit(NOISE)).alias("cluster")
        return (
            sum_neighbor_weights(
                query_sites, self._tree_for(query_sites), "cluster_id", "is_core"
            )
            .groupBy("site_id", cluster)
            .agg(F.expr("sum(n) AS n"), F.expr("sum(if(is_core, n, NULL)) AS n_core"))
            .groupBy("site_id")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(n_core) AS n_core"),
                F.expr("sum(if(cluster IS NULL, n, 0)) AS n_noise"),
                F.expr("min(cluster) AS touched"),
                F.expr(f"min(if(n >= {min_neighbors}, cluster, NULL)) AS joined"),
                F.expr(
                    f"min(if(n_core >= {min_neighbors}, cluster, NULL)) AS strictly_joined"
                ),
            )
        )

    def _tree_for(self, query_sites: Sites) -> BallTree:
        """Return the ball tree to search for ``query_sites``.

        To avoid shuffling a large model for a small query, scan it once and keep only the sites within range.
        """
        if fits_broadcast(query_sites) and not fits_broadcast(self.sites):
            return BallTree.of(
                self._hood.narrowed_to(query_sites.df), self.settings.min_pts
            )
        return self._whole_tree

    @cached_property
    def _hood(self) -> Neighborhood:
        return Neighborhood(self.sites, self.settings.eps, self.settings.metric)

    @cached_property
    def _whole_tree(self) -> BallTree:
        """The ball tree over all sites.

        A dense group of at least ``min_pts`` sites is entirely core and in one cluster, so one row can represent it.
        """
        return BallTree.of(self._hood, self.settings.min_pts)


def dbscan(
    points: DataFrame, settings: DbscanSettings, sites: Sites | None = None
) -> DbscanModel:
    """Cluster points with a unique, non-negative ``point_id`` and finite ``coords``.

    If precomputed ``sites`` are passed, the points don't need a ``point_id``.
    """
    sites = sites or Sites.of(points)
    clustered = settings.root(sites).withColumn(
        "cluster_id", F.coalesce(F.col("root") + 1, F.lit(NOISE))
    )
    return DbscanModel(
        points,
        sites.derive(clustered.select("site_id", "coords", "weight", *_RESULT_COLUMNS)),
        settings,
    )


def approximate_dbscan(
    points: DataFrame, eps: float, min_pts: int, slack: float = 0.1
) -> DataFrame:
    """Run Euclidean DBSCAN where points between ``eps`` and ``eps * (1 + slack)`` apart may or may not be neighbors.

    Points are snapped to a grid fine enough that no distance changes by more than half the slack, then
    clustered exactly at the midpoint radius. This bounds the number of sites in a neighborhood regardless
    of density. Adds ``cluster_id`` and ``is_core``.
    """
    settings = DbscanSettings(eps * (1 + slack / 2), min_pts)
    [dims] = points.where("size(coords) > 0").select(F.size("coords")).first() or [1]
    grid_step = eps * slack / 2 / TOLERANCE_FACTOR / math.sqrt(dims)
    # In grid units the coordinates are whole numbers, which compress much better in a shuffle.
    snapped = points.withColumnRenamed("coords", "original").withColumn(
        "coords", F.transform("original", lambda value: F.rint(value / grid_step))
    )
    clustered = dbscan(snapped, replace(settings, eps=settings.eps / grid_step)).points
    return clustered.drop("coords", "role").withColumnRenamed("original", "coords")


def cluster_profiles(model: DbscanModel) -> DataFrame:
    """Return each cluster's size, core count, ``centroid``, bounding box and Euclidean ``radius`` from the centroid."""
    members = model.sites.df.where(F.col("cluster_id") != NOISE)
    dims = model.sites.dims
    cluster_stats = snapshot(
        members.groupBy("cluster_id").agg(
            F.sum("weight").alias("n_points"),
            F.sum(F.when(F.col("is_core"), F.col("weight"))).alias("n_core"),
            array_from_template("sum(coords[{i}] * weight) / sum(weight)", dims).alias(
                "centroid"
            ),
            array_from_template("min(coords[{i}])", dims).alias("lo"),
            array_from_template("max(coords[{i}])", dims).alias("hi"),
        )
    )
    centroid_distance = euclidean(dims).distance(F.col("coords"), F.col("centroid"))
    with_centroids = weighted_lookup(
        members,
        cluster_stats.select("cluster_id", "centroid", "n_points"),
        "cluster_id",
        "n_points",
    )
    radii = with_centroids.groupBy("cluster_id").agg(
        F.max(centroid_distance).alias("radius")
    )
    return cluster_stats.df.join(radii, "cluster_id")
