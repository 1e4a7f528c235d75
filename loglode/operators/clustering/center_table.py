"""Lloyd's algorithm with centers stored in a DataFrame, so that it scales to any number of centers.

Each site stores a lower bound on its distance to every center but its own (Hamerly, "Making k-means Even Faster",
2010). After a center update, only the distance to the assigned center is recomputed. Sites that fail the bound check
are reassigned with a nearest-neighbor join. The resulting centers match those of an exhaustive search.

If the centers fit in one task, they are broadcast, and only those that have moved are collected again.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template
from loglode.functions.metrics import squared_distance
from loglode.operators.core.batches import as_matrix
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import Snapshot, Store, snapshot
from loglode.operators.core.workspace import Workspace
from loglode.operators.spatial.grid import TOLERANCE_FACTOR
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide.nearest_join import (
    fits_one_task,
    broadcast_nearest_join,
    nearest_join,
)
from loglode.operators.wide.pivot_cells import PivotIndex
from loglode.operators.wide.spots import NO_ID, PointSet
from loglode.session import MODEL_VALUES

_SITE_COLUMNS = ("site_id", "coords", "weight")
_ASSIGNMENT_COLUMNS = ("cluster_id", "sq_distance", "lower")


@dataclass(frozen=True)
class CenterTable:
    """Cluster ``centers`` with ``site_id``, ``coords``, and the ``n_points``, ``cost`` and ``mean`` of their sites."""

    centers: Snapshot

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest center's ``cluster_id`` and the ``sq_distance`` to it. Ties go to the lowest ID."""
        distinct_coords = snapshot(
            points.select("coords")
            .distinct()
            .withColumn("site_id", F.monotonically_increasing_id())
        )
        nearest = distinct_coords.df.join(
            nearest_join(distinct_coords, self.centers).hint("merge"), "site_id"
        )
        assigned = lookup(
            points,
            nearest.selectExpr("coords", "near_site_id AS cluster_id", "sq_distance"),
            "coords",
        )
        return assigned.select(*points.columns, "cluster_id", "sq_distance")

    def clusters(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster_id`` with its ``center``, ``n_points`` and ``cost``."""
        return self.centers.df.selectExpr(
            "int(site_id) AS cluster_id", "coords AS center", "n_points", "cost"
        )


def run_lloyd_iterations(
    sites: Sites, centers: DataFrame, max_iterations: int
) -> CenterTable:
    """Move ``centers`` (``site_id``, ``coords``) to the means of their sites, at most ``max_iterations`` times."""
    start = snapshot(centers)
    can_broadcast = fits_one_task(
        start
    ) and 0 < start.rows * sites.dims <= MODEL_VALUES.of(centers)
    assigner = (
        _BroadcastAssigner(sites, start)
        if can_broadcast
        else _JoinAssigner(sites, start)
    )
    spark = centers.sparkSession
    with Workspace(spark, "bounds") as bounds_workspace, Workspace(
        spark, "centers"
    ) as centers_workspace:
        assignments = assigner.assigned(bounds_workspace.replace)
        center_stats = _compute_center_stats(
            start.df.selectExpr("*", "bigint(NULL) AS before"),
            assignments.df,
            sites.dims,
            centers_workspace.replace,
        )
        for _ in range(max_iterations):
            if not center_stats.stats["moving"]:
                break
            updated_centers = center_stats.select(
                "site_id",
                F.expr("mean AS coords"),
                F.expr("members AS before"),
                "is_moving",
            )
            assignments = assigner.reassigned(
                assignments.df, updated_centers, bounds_workspace.replace
            )
            center_stats = _compute_center_stats(
                updated_centers.df,
                assignments.df,
                sites.dims,
                centers_workspace.replace,
            )
        return CenterTable(snapshot(center_stats.df))


@dataclass(frozen=True)
class _JoinAssigner:
    """Assigns ``sites`` to centers and computes their bounds using joins. ``start`` holds the initial centers."""

    sites: Sites
    start: Snapshot

    def assigned(self, _: Store) -> Snapshot:
        return self.sites.derive(
            lookup(
                self.sites.df.select(*_SITE_COLUMNS),
                _two_nearest(self.sites, self.start),
                "site_id",
            )
        )

    def reassigned(
        self, assignments: DataFrame, centers: Snapshot, store: Store
    ) -> Snapshot:
        return _reassign_sites(assignments, centers, self.sites.dims, store)


class _BroadcastAssigner:
    """Like ``_JoinAssigner``, but scans the sites once against a broadcast copy of the centers."""

    def __init__(self, sites: Sites, start: Snapshot):
        local_centers = (
            start.df.selectExpr("bigint(site_id)", "coords")
            .toArrow()
            .sort_by("site_id")
        )
        self._sites = sites
        self._centers = PointSet(
            local_centers["site_id"].to_numpy(),
            as_matrix(local_centers["coords"]).copy(),
        )

    def assigned(self, store: Store) -> Snapshot:
        ids = self._centers.ids
        initial_assignments = self._sites.spread("site_id").withColumns(
            {"cluster_id": F.lit(int(ids[0])), "lower": F.lit(0.0)}
        )
        return self._checked(initial_assignments, np.zeros(len(ids)), 0.0, store)

    def reassigned(
        self, assignments: DataFrame, centers: Snapshot, store: Store
    ) -> Snapshot:
        ids, coords = self._centers
        moved_centers = (
            centers.df.where("is_moving")
            .selectExpr("bigint(site_id)", "coords")
            .toArrow()
        )
        coords[ids.searchsorted(moved_centers["site_id"].to_numpy())] = as_matrix(
            moved_centers["coords"]
        )
        queries = centers.select("*", F.expr("bigint(site_id) AS except_id"))
        nearest = (
            broadcast_nearest_join(queries, moved_centers)
            .select("site_id", "sq_distance")
            .toArrow()
        )
        center_gaps = np.full(len(ids), np.inf)
        center_gaps[ids.searchsorted(nearest["site_id"].to_numpy())] = np.sqrt(
            nearest["sq_distance"].to_numpy()
        )
        return self._checked(assignments, center_gaps, centers.stats["longest"], store)

    def _checked(
        self,
        assignments: DataFrame,
        center_gaps: np.ndarray,
        longest: float,
        store: Store,
    ) -> Snapshot:
        """Update the bounds as in ``_reassign_sites``, and reassign the sites that fail the bound check."""
        index = PivotIndex(self._centers, self._sites.rows)
        broadcast_state = assignments.sparkSession.sparkContext.broadcast(
            (self._centers, index, center_gaps)
        )

        def assign_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _assign_batch(batch, *broadcast_state.value, longest)
                for batch in batches
                if batch.num_rows
            )

        site_ddl = assignments.select(*_SITE_COLUMNS).schema.toNullable().toDDL()
        schema = f"{site_ddl}, cluster_id long, sq_distance double, lower double"
        updated = snapshot(
            assignments.select(*_SITE_COLUMNS, "cluster_id", "lower").mapInArrow(
                assign_batches, schema
            ),
            store,
        )
        broadcast_state.destroy()
        return updated


def _assign_batch(
    sites: pa.RecordBatch,
    centers: PointSet,
    index: PivotIndex,
    center_gaps: np.ndarray,
    longest: float,
) -> pa.RecordBatch:
    coords = as_matrix(sites["coords"])
    center_indices = centers.ids.searchsorted(sites["cluster_id"].to_numpy())
    ids = centers.ids[center_indices]
    sq_distances = np.square(coords - centers.coords[center_indices]).sum(axis=1)
    upper = np.sqrt(sq_distances) * TOLERANCE_FACTOR
    lower = sites["lower"].to_numpy()
    lower = np.minimum(
        lower,
        np.maximum(
            lower - longest * TOLERANCE_FACTOR, center_gaps[center_indices] - upper
        ),
    )
    if count := len(stale_rows := np.flatnonzero(~(upper < lower))):
        nearest = index.search(
            PointSet(np.full(count, NO_ID), coords[stale_rows]),
            np.full(count, np.inf),
            2,
        )
        ids[stale_rows], sq_distances[stale_rows], lower[stale_rows] = (
            nearest.ids[:, 0],
            nearest.squared[:, 0],
            np.sqrt(nearest.squared[:, 1]),
        )
    return pa.record_batch(
        [*sites.select(_SITE_COLUMNS).columns, ids, sq_distances, lower],
        names=[*_SITE_COLUMNS, *_ASSIGNMENT_COLUMNS],
    )


def _two_nearest(sites: Snapshot, centers: Snapshot) -> DataFrame:
    """Return each site's nearest center, with the distance to the second nearest as its ``lower`` bound."""
    agg_exprs = [
        "min_by(near_site_id, place) AS cluster_id",
        "min(sq_distance) AS sq_distance",
        "if(count(*) > 1, sqrt(max(sq_distance)), double('inf')) AS lower",
    ]
    return (
        nearest_join(sites, centers, count=2)
        .groupBy("site_id")
        .agg(*map(F.expr, agg_exprs))
    )


def _compute_center_stats(
    centers: DataFrame, assignments: DataFrame, dims: int, store: Store
) -> Snapshot:
    """Compute each center's mean, size and cost, plus the number of ``moving`` centers and the ``longest`` shift.

    Floating-point sums depend on row order, so a center is left unchanged if its membership hash (``members``) matches
    the previous iteration's (``before``).
    """
    mean = array_from_template("sum(coords[{i}] * weight) / sum(weight)", dims).alias(
        "mean"
    )
    metrics = F.expr("sum(weight) AS n_points"), F.expr(
        "sum(weight * sq_distance) AS cost"
    )
    membership_hash = F.bit_xor(F.xxhash64("site_id")).alias("members")
    clusters = (
        assignments.groupBy("cluster_id")
        .agg(mean, membership_hash, *metrics)
        .withColumnRenamed("cluster_id", "site_id")
    )
    center_stats = (
        centers.select("site_id", "coords", "before")
        .join(clusters.hint("merge"), "site_id", "left")
        .fillna(0, ["n_points", "cost"])
        .withColumn(
            "mean", F.expr("if(members = before OR mean IS NULL, coords, mean)")
        )
        .withColumn("is_moving", F.col("mean") != F.col("coords"))
    )
    center_shift = F.sqrt(squared_distance(F.col("coords"), F.col("mean"), dims))
    return snapshot(
        center_stats, store, moving=F.count_if("is_moving"), longest=F.max(center_shift)
    )


def _reassign_sites(
    assignments: DataFrame, centers: Snapshot, dims: int, store: Store
) -> Snapshot:
    """Update site assignments and bounds after the centers have moved.

    Only a center that moved can have come closer. The triangle inequality gives two lower bounds on its distance: one
    from the largest center shift, and one from its ``gap`` to the site's assigned center.
    """
    queries = centers.select("*", F.col("site_id").alias("except_id"))
    center_gaps = nearest_join(
        queries, _filter_snapshot(centers, "is_moving", centers.stats["moving"])
    )
    center_lookup = centers.df.join(
        center_gaps.hint("merge"), "site_id", "left"
    ).selectExpr(
        "site_id AS cluster_id",
        "coords AS center",
        "coalesce(sqrt(sq_distance), double('inf')) AS gap",
    )
    sq_distance = squared_distance(F.col("coords"), F.col("center"), dims)
    upper = F.sqrt("sq_distance") * TOLERANCE_FACTOR
    moved_lower_bound = F.greatest(
        F.col("lower") - centers.stats["longest"] * TOLERANCE_FACTOR,
        F.col("gap") - upper,
    )
    updated_bounds = (
        lookup(assignments, center_lookup, "cluster_id")
        .withColumn("sq_distance", sq_distance)
        .withColumn("lower", F.least("lower", moved_lower_bound))
        .select(
            *_SITE_COLUMNS,
            *_ASSIGNMENT_COLUMNS,
            (upper >= F.col("lower")).alias("is_unsure"),
        )
    )
    checked = snapshot(updated_bounds, store, unsure=F.count_if("is_unsure"))
    if not checked.stats["unsure"]:
        return checked
    reassigned = _two_nearest(
        _filter_snapshot(checked, "is_unsure", checked.stats["unsure"]), centers
    )
    merged = lookup(
        checked.df,
        reassigned.select("site_id", F.struct(*_ASSIGNMENT_COLUMNS).alias("found")),
        "site_id",
        "left",
    )
    return checked.derive(
        merged.select(
            *_SITE_COLUMNS,
            *(
                F.coalesce(f"found.{name}", name).alias(name)
                for name in _ASSIGNMENT_COLUMNS
            ),
        )
    )


def _filter_snapshot(table: Snapshot, condition: str, rows: int) -> Snapshot:
    return replace(
        table.where(condition), rows=rows, size=table.size * rows // table.rows
    )
