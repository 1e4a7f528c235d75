"""Incremental DBSCAN: adding probes to a stored model grows, merges and creates clusters as a full retraining would.

Adding points never demotes a core point or splits a cluster. It can only create core points within ``eps`` of a new
point, and those can only connect points within another ``eps``. Each update therefore filters a scan of the model to
that region, reclusters only that region, and stores the delta.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.metrics import MetricLike
from loglode.operators.clustering.dbscan import DbscanModel, DbscanSettings
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import snapshot
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.sites import Sites
from loglode.session import run_concurrently
from loglode.sources.files import require_absent
from loglode.sources.versions import VersionedFolder

_SIGN_BIT = -(1 << 63)
_NEW_POINTS_SCHEMA = "key long, coords array<double>, old_cluster_id long, root long"


class IncrementalDbscanModel:
    """A versioned DBSCAN model. Training points have the sign bit set in their ``key``, so they sort before probes.

    Each version stores its new points in ``arrivals``, with each core point's ``root`` at insertion time. Versions
    after the first also store two cumulative corrections: the members since ``promoted`` to core points, and the roots
    that have ``merged``. ``metric`` is only required if the model uses a custom metric.
    """

    def __init__(
        self, spark: SparkSession, path: str, metric: MetricLike | None = None
    ):
        self._spark = spark
        self._path = path
        self._metric = metric
        self._folder = VersionedFolder(spark, f"{path}/members")

    def create(self, model: DbscanModel) -> None:
        """Save a trained model as version 0."""
        require_absent(self._spark, self._path)
        initial_points = model.points.select(
            F.col("point_id").bitwiseOR(_SIGN_BIT).alias("key"),
            "coords",
            F.col("cluster_id").alias("old_cluster_id"),
            F.when(
                F.col("is_core"), (F.col("cluster_id") - 1).bitwiseOR(_SIGN_BIT)
            ).alias("root"),
        )
        model.settings.save(self._spark, f"{self._path}/settings")
        self._folder.publish(
            0, lambda folder: initial_points.write.parquet(f"{folder}/arrivals")
        )

    def add(self, probes: DataFrame) -> None:
        """Add the probes whose ``probe_id`` is not yet stored. Does nothing if there are none."""
        version = self._folder.require_latest()
        settings = self._settings()
        members = self._cores_and_others(version)
        unique_probes = probes.selectExpr("probe_id AS key", "coords").dropDuplicates(
            ["key"]
        )
        new_points = snapshot(
            unique_probes.join(
                self._arrivals(version).where("key >= 0"), "key", "left_anti"
            )
        )
        if not new_points.rows:
            return
        neighborhood = Neighborhood(
            Sites.of(new_points.df, "key"), 2 * settings.eps, settings.metric
        )
        region = snapshot(neighborhood.around(neighborhood.sites.df, members))
        sites = Sites.of(
            region.df.unionByName(new_points.df, allowMissingColumns=True),
            "key",
            known_root=F.min("root"),
        )
        cores = snapshot(
            settings.root(sites, with_borders=False)
            .where("is_core")
            .select("coords", "root")
        )

        updated_cores = lookup(
            region.df.withColumnRenamed("root", "old_root"), cores, "coords"
        )
        merges = snapshot(
            updated_cores.where("old_root != root")
            .select("old_root", "root")
            .distinct()
        )
        tables = {
            "arrivals": lookup(new_points.df, cores, "coords", "left"),
            "promoted": updated_cores.where("old_root IS NULL").select("key", "root"),
            "merged": merges.df,
        }
        if version:
            tables["promoted"] = tables["promoted"].unionByName(
                self._folder.read(version, "promoted")
            )
            tables["merged"] = merges.df.unionByName(
                _apply_cluster_merges(self._folder.read(version, "merged"), merges.df)
            )

        def write_version(folder: str) -> None:
            run_concurrently(
                self._spark,
                *(
                    partial(tables[name].write.parquet, f"{folder}/{name}")
                    for name in tables
                ),
            )

        self._folder.publish(version + 1, write_version)

    def members(self) -> DataFrame:
        """Return each member's ``origin``, ``id``, ``coords``, ``old_cluster_id`` and ``cluster`` (null for noise).

        A cluster is named ``<origin>:<id>`` after its first core member. Border points are assigned at read time,
        because a distant merge can change which of their neighboring clusters sorts first.
        """
        settings = self._settings()
        members = self._cores_and_others(self._folder.require_latest())
        sites = Sites.of(members, "key", root=F.min("root"))
        neighborhood = Neighborhood(sites, settings.eps, settings.metric)
        cores = sites.where("root IS NOT NULL")
        roots = cores.df.select("site_id", "root")
        if not settings.border_as_noise:
            border_pairs = neighborhood.pairs(sites.where("root IS NULL"), cores)
            roots = roots.union(border_pairs.groupBy("site_id").agg(F.min("near_root")))
        origin, member_id = _decode_key(F.col("key"))
        root_origin, root_id = _decode_key(F.col("root"))
        cluster = F.concat(root_origin, F.lit(":"), root_id.cast("string"))
        return sites.to_points(members.drop("root"), roots).select(
            origin.alias("origin"),
            member_id.alias("id"),
            "coords",
            cluster.alias("cluster"),
            "old_cluster_id",
        )

    def _settings(self) -> DbscanSettings:
        return DbscanSettings.load(self._spark, f"{self._path}/settings", self._metric)

    def _arrivals(self, latest_version: int) -> DataFrame:
        folders = (
            f"{self._folder.location(version)}/arrivals"
            for version in range(latest_version + 1)
        )
        return self._spark.read.schema(_NEW_POINTS_SCHEMA).parquet(*folders)

    def _cores_and_others(self, version: int) -> DataFrame:
        """Return all members with their current ``root``, which is null for non-core points."""
        if not version:
            return self._arrivals(version)
        promoted = self._folder.read(version, "promoted").withColumnRenamed(
            "root", "new_root"
        )
        members = _with_new_roots(
            lookup(self._arrivals(version), promoted, "key", "left")
        )
        return _apply_cluster_merges(members, self._folder.read(version, "merged"))


def _apply_cluster_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    return _with_new_roots(
        lookup(
            df,
            merges.selectExpr("old_root AS root", "root AS new_root"),
            "root",
            "left",
        )
    )


def _with_new_roots(df: DataFrame) -> DataFrame:
    return df.withColumn("root", F.coalesce("new_root", "root")).drop("new_root")


def _decode_key(key: Column) -> tuple[Column, Column]:
    return F.when(key < 0, "stored").otherwise("probe"), key.bitwiseAND(~_SIGN_BIT)
