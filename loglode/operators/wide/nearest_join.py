"""An exact Euclidean k-nearest-neighbor join between two tables of any size.

Targets are partitioned into cells around sampled pivots. Each probe first searches its own cell, which gives an upper
bound on the distance to its neighbors. It is then replicated only to the cells that the triangle inequality cannot
prune (Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012). Each task
partitions its cell again in the same way, so candidate pairs are never materialized as rows. Targets that fit in one
task are broadcast, which avoids shuffling the probes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.operators.core.batches import as_matrix, meet_groups, row_chunks
from loglode.operators.core.joins import fits_broadcast, salt_hot_keys
from loglode.operators.core.snapshots import Snapshot, materialize
from loglode.operators.wide.pivot_cells import PivotCells, PivotIndex, assign_to_pivots
from loglode.operators.wide.spots import NO_ID, PointSet
from loglode.session import MODEL_VALUES, TREE_SITES_PER_TASK

_NEIGHBORS_SCHEMA = "site_id long, near_site_id long, sq_distance double, place int"

# Size cells so that this many fit in a task on average, leaving few that need to be split.
_CELLS_PER_TASK = 4


def nearest_join(probes: Snapshot, targets: Snapshot, count: int = 1) -> DataFrame:
    """Return each probe's ``count`` nearest targets, or all of them if there are fewer, breaking ties by smallest id.

    Both tables must have a unique ``site_id`` and finite ``coords``. If probes have an ``except_id``, each excludes the
    target with that id. The output has ``site_id``, ``near_site_id``, ``sq_distance`` and the 1-based rank ``place``.
    """
    target_df = targets.df.select("site_id", "coords")
    max_sites_per_task = TREE_SITES_PER_TASK.of(targets.df)
    if fits_one_task(targets) or target_df.isEmpty():
        return broadcast_nearest_join(probes, target_df.toArrow(), count)

    probe_df = _prepare_probes(probes)
    num_tasks = max(probes.tasks, targets.tasks)
    search_cells = partial(
        meet_groups,
        tasks=num_tasks,
        meet=partial(_search_cell, count),
        schema=_NEIGHBORS_SCHEMA,
    )
    pivots = _sample_pivots(
        target_df, math.ceil(_CELLS_PER_TASK * targets.rows / max_sites_per_task)
    )
    assigned_targets, assigned_probes = (
        materialize(_with_home_cell(df, pivots)) for df in (target_df, probe_df)
    )
    initial_neighbors = materialize(
        _keep_top_k(
            search_cells(
                *salt_hot_keys(
                    assigned_probes, assigned_targets, "cell", max_sites_per_task
                )
            ),
            count,
        )
    )

    radii = np.zeros(len(pivots))
    radius_table = (
        assigned_targets.groupBy("cell").agg(F.max("offset").alias("radius")).toArrow()
    )
    radii[radius_table["cell"].to_numpy()] = radius_table["radius"].to_numpy()
    limits = initial_neighbors.where(F.col("place") == count).selectExpr(
        "site_id", "sq_distance AS sq_limit"
    )
    bounded_probes = assigned_probes.drop("sq_limit", "offset").join(
        limits.hint("merge"), "site_id", "left"
    )
    routed_probes = materialize(
        _with_candidate_cells(bounded_probes, PivotCells(pivots, radii))
    )
    replicated_probes = routed_probes.withColumn("cell", F.explode("route")).drop(
        "route"
    )
    return _keep_top_k(
        search_cells(
            *salt_hot_keys(
                replicated_probes, assigned_targets, "cell", max_sites_per_task
            )
        ).union(initial_neighbors),
        count,
    )


def fits_one_task(targets: Snapshot) -> bool:
    """Return whether the targets are small enough to broadcast and hold in a single task."""
    return targets.rows <= TREE_SITES_PER_TASK.of(targets.df) and fits_broadcast(
        targets
    )


def broadcast_nearest_join(
    probes: Snapshot, targets: pa.Table, count: int = 1
) -> DataFrame:
    """Run a map-side ``nearest_join`` against already collected targets that fit in one task."""
    return _search_map_side(_prepare_probes(probes), targets, probes.rows, count)


def _prepare_probes(probes: Snapshot) -> DataFrame:
    except_id = (
        "except_id" if "except_id" in probes.df.columns else "bigint(NULL) AS except_id"
    )
    return probes.spread("site_id").selectExpr(
        "site_id", "coords", except_id, "double(NULL) AS sq_limit"
    )


def _sample_pivots(targets: DataFrame, num_pivots: int) -> np.ndarray:
    """Sample pivots, capping their number because every task holds them all. Oversized cells are searched in slices."""
    max_pivots = max(2, MODEL_VALUES.of(targets) // (16 * len(targets.first().coords)))
    return as_matrix(
        targets.orderBy(F.xxhash64("site_id"))
        .limit(min(num_pivots, max_pivots))
        .toArrow()["coords"]
    )


def _with_home_cell(sites: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("cell long, offset double")
    def assign_cell(coords: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            assign_to_pivots(as_matrix(coords), pivots), ["cell", "offset"]
        )

    return sites.withColumn("home", assign_cell("coords")).select(
        *sites.columns, "home.*"
    )


def _with_candidate_cells(probes: DataFrame, cells: PivotCells) -> DataFrame:
    """Add ``route``, an array of the other cells that may contain a target within the probe's ``sq_limit``."""

    def add_candidate_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[chunk]
            for batch in batches
            for chunk in row_chunks(batch.num_rows, len(cells.pivots))
        ):
            home_cells = sub_batch["cell"].to_numpy()
            is_candidate = (
                cells.least_squared(as_matrix(sub_batch["coords"]), home_cells)
                <= _get_distance_limits(sub_batch)[:, None]
            )
            is_candidate[np.arange(len(home_cells)), home_cells] = False
            offsets = np.cumulative_sum(is_candidate.sum(axis=1), include_initial=True)
            yield sub_batch.append_column(
                "route", pa.ListArray.from_arrays(offsets, np.nonzero(is_candidate)[1])
            )

    return probes.mapInArrow(
        add_candidate_cells, f"{probes.schema.toNullable().toDDL()}, route array<long>"
    )


def _search_map_side(
    probes: DataFrame, targets: pa.Table, num_probes: int, count: int
) -> DataFrame:
    if not targets.num_rows:
        return probes.sparkSession.createDataFrame([], _NEIGHBORS_SCHEMA)
    index = PivotIndex(_to_point_set(targets, "site_id"), num_probes)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            result
            for batch in batches
            if batch.num_rows
            for result in _search(index, batch, count).to_batches()
        )

    return probes.mapInArrow(search_batches, _NEIGHBORS_SCHEMA)


def _search_cell(count: int, probes: pa.Table, targets: pa.Table) -> pa.Table:
    return _search(
        PivotIndex(_to_point_set(targets, "site_id"), probes.num_rows), probes, count
    )


def _search(
    index: PivotIndex, probes: pa.Table | pa.RecordBatch, count: int
) -> pa.Table:
    neighbors = index.search(
        _to_point_set(probes, "except_id"), _get_distance_limits(probes), count
    )
    rows, ranks = np.nonzero(neighbors.ids != NO_ID)
    columns = [
        probes["site_id"].take(rows),
        neighbors.ids[rows, ranks],
        neighbors.squared[rows, ranks],
        np.int32(ranks + 1),
    ]
    return pa.table(columns, ["site_id", "near_site_id", "sq_distance", "place"])


def _to_point_set(table: pa.Table | pa.RecordBatch, id_column: str) -> PointSet:
    return PointSet(
        table[id_column].fill_null(NO_ID).to_numpy(), as_matrix(table["coords"])
    )


def _get_distance_limits(probes: pa.Table | pa.RecordBatch) -> np.ndarray:
    return probes["sq_limit"].fill_null(np.inf).to_numpy()


def _keep_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("site_id").orderBy("sq_distance", "near_site_id")
    )
    return candidates.withColumn("place", rank).where(F.col("place") <= count)
