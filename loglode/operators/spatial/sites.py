"""Sites: points deduplicated by their coordinates.

A third of all points may share the same coordinates. Every geometric operator therefore works on sites, each
weighted by its point count, and joins its results back to the points as the last step.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.joins import (
    extend,
    fits_broadcast,
    lookup,
    bloom_filter_rows,
    weighted_lookup,
)
from loglode.operators.core.snapshots import Snapshot, snapshot


@dataclass(frozen=True)
class Sites(Snapshot):
    """A snapshot of ``coords``, ``site_id`` (the smallest point ID at those coordinates) and ``weight``.

    ``spacing`` is the caller's guarantee that any two sites differ by at least this much in some dimension.
    """

    dims: int
    spacing: float

    @classmethod
    def of(
        cls,
        points: DataFrame,
        id_column: str = "point_id",
        spacing: float = 0.0,
        **aggregates: Column,
    ) -> "Sites":
        """Group points by ``coords``, which must be finite. Sum ``weight`` if present, otherwise count the rows."""
        weight = F.sum("weight") if "weight" in points.columns else F.count("*")
        columns = {
            "site_id": F.min(id_column).cast("long"),
            "weight": weight,
            **aggregates,
        }
        return cls._store(
            points.groupBy("coords").agg(
                *(columns[name].alias(name) for name in columns)
            ),
            spacing,
        )

    @classmethod
    def each(cls, points: DataFrame) -> "Sites":
        """Create one site per point, without deduplication, for results that must list every point."""
        return cls._store(
            points.selectExpr("coords", "point_id AS site_id"), spacing=0.0
        )

    def label(
        self, points: DataFrame, *columns: str, id_column: str = "point_id"
    ) -> DataFrame:
        """Return the points at these sites, with the given site ``columns`` added.

        A single-point site already has that point's ID and coords. If ``points`` has no other columns, such points
        can be read directly from the sites, and only those with duplicate coordinates need a join.
        """
        site_table = self.select("coords", "weight", *columns)
        if fits_broadcast(site_table) or points.dtypes != [
            (id_column, "bigint"),
            ("coords", "array<double>"),
        ]:
            return weighted_lookup(points, site_table, "coords")
        # Grouping normalizes -0.0 to 0.0, so coords that contain a zero must come from the original points.
        is_singleton = F.expr("(weight = 1 AND NOT array_contains(coords, 0D)) IS TRUE")
        singletons = self.df.where(is_singleton).select(
            F.col("site_id").alias(id_column), "coords", *columns
        )
        join_sites = snapshot(site_table.df.where(~is_singleton))
        join_points = (
            points
            if fits_broadcast(join_sites)
            else bloom_filter_rows(points, join_sites, "coords")
        )
        return weighted_lookup(join_points, join_sites, "coords").unionByName(
            singletons
        )

    def to_points(self, points: DataFrame, values: DataFrame) -> DataFrame:
        """Join numeric ``values`` keyed by ``site_id`` back to the points, with nulls for unmatched sites."""
        by_site = extend(
            self.select("site_id", "coords", F.col("weight").alias("_points")),
            values,
            "site_id",
        )
        return weighted_lookup(
            points, by_site.derive(by_site.df.drop("site_id")), "coords", "_points"
        )

    def to_points_with_twins(
        self, points: DataFrame, values: DataFrame, id_column: str = "point_id"
    ) -> DataFrame:
        """Like ``to_points``, but also add ``twin_id``: the smallest other ID with the same coordinates, if any."""
        point_id = F.col(id_column)
        site_id = F.col("site_id")
        second_ids = (
            lookup(
                points.select(id_column, "coords"), self.where("weight > 1"), "coords"
            )
            .where(point_id != site_id)
            .groupBy("site_id")
            .agg(F.min(point_id).alias("second_id"))
        )
        by_site = extend(
            extend(self.select("site_id", "coords"), values, "site_id"),
            second_ids,
            "site_id",
        )
        duplicate_id = F.when(point_id == site_id, F.col("second_id")).otherwise(
            site_id
        )
        return (
            lookup(points, by_site, "coords")
            .withColumn("twin_id", duplicate_id)
            .drop("site_id", "second_id")
        )

    @classmethod
    def _store(cls, sites_df: DataFrame, spacing: float) -> "Sites":
        table = snapshot(
            sites_df,
            narrowest=F.expr("min(size(coords))"),
            widest=F.expr("max(size(coords))"),
        )
        min_dims = table.stats["narrowest"]
        max_dims = table.stats["widest"]
        if min_dims != max_dims:
            raise ValueError(
                f"All points must be equally wide, but they have {min_dims} to {max_dims} values."
            )
        return cls(table.df, table.rows, table.size, {}, max_dims or 1, spacing)
