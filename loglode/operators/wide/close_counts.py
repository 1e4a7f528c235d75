"""Exact neighbor counts for data in which a large fraction of all pairs is within the distance threshold.

Each site traverses a bounding-box tree. Boxes entirely in range are counted in full, boxes entirely out of range are
pruned, and only the rest are expanded. The upper levels of the tree are DataFrames. Once a *cell* fits in one task, it
is processed there with a local tree whose leaves hold a few dozen sites. Pairs are never materialized as rows.

Boxes prune poorly when many pairs lie near the threshold. However, as count vectors fill their integer lattice, more of
them share a first or second half, so a box of such sites uses meet-in-the-middle counting instead of being expanded.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template
from loglode.operators.core.batches import as_matrix, meet_groups
from loglode.operators.core.joins import lookup, salt_hot_keys
from loglode.operators.core.snapshots import materialize, snapshot
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide.boxes import (
    PAIRS_PER_STEP,
    count_close_neighbors,
    classify_against_box,
    partition_into_boxes,
)
from loglode.operators.wide.halves import head_width
from loglode.operators.wide.spots import NO_ID, PointSet
from loglode.session import PAIR_SLICE_ROWS, TREE_SITES_PER_TASK

_COUNTS_SCHEMA = "site_id long, n long, first_id long"
_SAMPLES_PER_CELL = 1000
_MIN_BOXES_PER_CELL = 8
_MIN_TAIL_GROUPS_PER_SLICE = 8


def with_close_counts(
    points: DataFrame, sites: Sites, threshold: float, id_column: str
) -> DataFrame:
    """Add ``n_close``, the number of other points at a squared distance below ``threshold``, and ``first_close_id``,
    the minimum of their ids.
    """
    totals = (
        _partial_counts(sites, threshold)
        .unionByName(
            sites.df.selectExpr("site_id", "weight - 1 AS n"), allowMissingColumns=True
        )
        .groupBy("site_id")
        .agg(F.sum("n").alias("n_close"), F.min("first_id").alias("first_id"))
    )
    first_close_id = F.when(F.col("n_close") > 0, F.least("first_id", "twin_id"))
    points_with_counts = sites.to_points_with_twins(points, totals, id_column)
    return points_with_counts.withColumn("first_close_id", first_close_id).drop(
        "first_id", "twin_id"
    )


def _partial_counts(sites: Sites, threshold: float) -> DataFrame:
    """Return partial aggregates per ``site_id``: the weight ``n`` and minimum ``first_id`` of subsets of neighbors."""
    max_sites_per_task = TREE_SITES_PER_TASK.of(sites.df)
    targets = sites.df.select(
        "site_id", "coords", "weight", F.lit(0).cast("long").alias("cell")
    )
    probes, is_large = _assign_tail_groups(targets.drop("weight"), sites.dims), F.col(
        "is_large"
    )
    cogroup = partial(_cogroup_by_cell, tasks=sites.tasks)
    count_in_cells = partial(
        cogroup, meet=partial(_count_in_cell, threshold), schema=_COUNTS_SCHEMA
    )
    if sites.rows <= max_sites_per_task:
        return count_in_cells(probes, targets)

    counts = []
    leading_dims = head_width(sites.dims) if _should_count_by_halves(sites) else 0
    while True:
        targets = _subdivide_cells(targets, sites.tasks, leading_dims)
        bounds = (
            array_from_template(f"{agg_name}(coords[{{i}}])", sites.dims).alias(
                agg_name
            )
            for agg_name in ("min", "max")
        )
        aggregates = map(
            F.expr,
            [
                "sum(weight) AS weight",
                "min(site_id) AS first_id",
                f"count(*) > {max_sites_per_task} AS is_large",
            ],
        )
        boxes = snapshot(
            targets.groupBy("parent", "cell").agg(*bounds, *aggregates),
            large=F.count_if(is_large),
        )
        boxes_by_parent = boxes.df.withColumnRenamed("cell", "child").withColumnRenamed(
            "parent", "cell"
        )
        schema = f"{_COUNTS_SCHEMA}, coords array<double>, team long, opened array<struct<cell: long, is_large: boolean>>"
        classified = materialize(
            cogroup(
                probes,
                boxes_by_parent,
                meet=partial(_classify_boxes, threshold),
                schema=schema,
            )
        )

        probes = classified.select("site_id", "coords", "team", F.inline("opened"))
        targets = lookup(
            targets.drop("parent"), boxes.select("cell", "is_large"), "cell"
        )
        counts += classified.select("site_id", "n", "first_id"), count_in_cells(
            probes.where(~is_large), targets.where(~is_large)
        )
        if not boxes.stats["large"]:
            return reduce(DataFrame.union, counts)
        probes, targets = (
            df.where(is_large).drop("is_large") for df in (probes, targets)
        )


def _cogroup_by_cell(
    visitors: DataFrame,
    hosts: DataFrame,
    tasks: int,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the probe side (``visitors``) and build side (``hosts``) by ``cell``, and apply ``meet`` to each group.

    Only the probe side of a hot cell is split by salting, so each cell's build side must fit in one task.
    """
    colocation_key = "team" if "team" in visitors.columns else None
    salted = salt_hot_keys(
        visitors,
        hosts,
        "cell",
        PAIR_SLICE_ROWS.of(hosts),
        keep_right_whole=True,
        together=colocation_key,
    )
    return meet_groups(*salted, tasks, meet, schema)


def _assign_tail_groups(visitors: DataFrame, dims: int) -> DataFrame:
    """Add a ``team`` key that colocates probes with the same tail so they can share tail-distance indexes.

    Hot tails are salted into multiple groups.
    """
    _, tail_hash = _hash_halves(dims)
    with_tail = visitors.withColumn("tail", tail_hash)
    num_groups = F.ceil(
        F.count("*") * _MIN_TAIL_GROUPS_PER_SLICE / PAIR_SLICE_ROWS.of(visitors)
    ).alias("teams")
    hot_tails = with_tail.groupBy("tail").agg(num_groups).where("teams > 1")
    group_key = F.xxhash64(
        "tail", F.pmod(F.xxhash64("site_id"), F.greatest("teams", F.lit(1)))
    )
    return lookup(with_tail, hot_tails, "tail", "left").select(
        *visitors.columns, group_key.alias("team")
    )


def _should_count_by_halves(sites: Sites) -> bool:
    """Return whether meet-in-the-middle counting is worthwhile.

    If so, cells are split on the head dimensions first, which keeps head groups intact.
    """
    distinct_counts = (
        F.approx_count_distinct(half_hash) for half_hash in _hash_halves(sites.dims)
    )
    return PAIRS_PER_STEP * sum(sites.df.agg(*distinct_counts).first()) <= sites.rows


def _hash_halves(dims: int) -> tuple[Column, Column]:
    head_dims = head_width(dims)
    return F.xxhash64(F.slice("coords", 1, head_dims)), F.xxhash64(
        F.slice("coords", head_dims + 1, dims)
    )


def _subdivide_cells(residents: DataFrame, tasks: int, leading_dims: int) -> DataFrame:
    """Split each cell into boxes based on a sample, and reassign its sites. The previous cell becomes ``parent``."""

    def assign_child_cells(sites: pa.Table, sample: pa.Table) -> pa.Table:
        max_samples_per_box = max(1, sample.num_rows // _MIN_BOXES_PER_CELL)
        cells = partition_into_boxes(
            as_matrix(sites["coords"]),
            _to_point_set(sample),
            max_samples_per_box,
            leading_dims,
        )
        selected = sites.select(["site_id", "coords", "weight"])
        return selected.append_column("parent", sites["cell"]).append_column(
            "cell", pa.array(cells)
        )

    sample_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("site_id"))
    )
    sample = residents.withColumn("draw", sample_rank).where(
        F.col("draw") <= _SAMPLES_PER_CELL
    )
    schema = "site_id long, coords array<double>, weight long, parent long, cell long"
    return materialize(
        _cogroup_by_cell(residents, sample, tasks, assign_child_cells, schema)
    )


def _classify_boxes(threshold: float, visitors: pa.Table, boxes: pa.Table) -> pa.Table:
    """For each probe, aggregate the boxes entirely in range and list the boxes to expand in ``opened``."""
    coords = as_matrix(visitors["coords"])
    masks = [
        classify_against_box(coords, lo, hi, threshold)
        for lo, hi in zip(as_matrix(boxes["min"]), as_matrix(boxes["max"]))
    ]
    fully_in_range, undecided = np.transpose(masks, (1, 2, 0))
    probe_rows, box_rows = np.nonzero(undecided)
    children = pa.StructArray.from_arrays(
        [boxes[name].to_numpy()[box_rows] for name in ("child", "is_large")],
        ["cell", "is_large"],
    )
    columns = {
        "n": fully_in_range @ boxes["weight"].to_numpy(),
        "first_id": np.where(fully_in_range, boxes["first_id"].to_numpy(), NO_ID).min(
            axis=1
        ),
        "coords": visitors["coords"],
        "team": visitors["team"],
        "opened": pa.ListArray.from_arrays(
            probe_rows.searchsorted(np.arange(len(coords) + 1)), children
        ),
    }
    return pa.table({"site_id": visitors["site_id"], **columns})


def _count_in_cell(
    threshold: float, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    totals, min_ids = count_close_neighbors(
        _to_point_set(visitors),
        _to_point_set(residents),
        residents["weight"].to_numpy(),
        threshold,
    )
    return pa.table({"site_id": visitors["site_id"], "n": totals, "first_id": min_ids})


def _to_point_set(sites: pa.Table) -> PointSet:
    return PointSet(sites["site_id"].to_numpy(), as_matrix(sites["coords"]))
