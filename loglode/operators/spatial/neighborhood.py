"""Radius join between sites, implemented as an equi-join on grid cells."""

import math
from copy import copy
from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.metrics import MAX_UNROLLED_DIMS, Metric, MetricLike
from loglode.operators.core.joins import fits_broadcast, semi_join, match, salt_hot_keys
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.spatial.grid import (
    GRID_AXES,
    Grid,
    measure_axes,
    resolve_metric_with_axes,
)
from loglode.operators.spatial.sites import Sites
from loglode.operators.spatial.vantage import VantagePoints
from loglode.session import PAIR_SLICE_ROWS

_MAX_AXES = 8
_CELLS_PER_PROBE = 8

# Tile width in cells, and the salt bucket size of a tile relative to that of a cell.
# A tile's buckets can be larger because few of its row pairs share a cell.
_TILE_CELLS = 8
_TILE_SLICES = 4

# Input bytes per task in a tiled join, and the size up to which targets are not worth shuffling.
_TILE_TASK_BYTES = 64 << 20
_SMALL_TARGET_BYTES = 8 << 20

# Under these metrics, the distance between two points is at least their difference in any single dimension.
_NORMS = ("euclidean", "manhattan", "chebyshev")


class DistanceJoiner:
    """Joins probes to targets on a key and filters the matched pairs by distance."""

    def __init__(self, metric: Metric, dims: int):
        # Pairs far outnumber rows, so low-dimensional coords are unpacked into scalar columns once, before the join.
        indexes = range(dims if dims <= MAX_UNROLLED_DIMS else 0)
        self._unpacked = [f"coalesce(coords[{i}], 0) AS _x{i}" for i in indexes]
        self._temporary = [
            f"{prefix}_x{i}" for prefix in ("", "near_") for i in indexes
        ]
        coord_exprs = (
            (
                f"array({', '.join(f'{prefix}_x{i}' for i in indexes)})"
                if indexes
                else f"{prefix}coords"
            )
            for prefix in ("", "near_")
        )
        self._distance = metric.distance(*map(F.expr, coord_exprs)).alias("distance")

    def pairs(
        self,
        probes: DataFrame | Snapshot,
        targets: Snapshot,
        on: str,
        radius: Column | float,
    ) -> DataFrame:
        """Join probes to targets on the key ``on`` and keep the pairs whose ``distance`` is at most ``radius``.

        Target columns are prefixed with ``near_``, and the join key is dropped.
        """
        right = targets.derive(self._near(targets.df, [on]))
        return self._within(
            match(probes.select("*", *map(F.expr, self._unpacked)), right, on),
            [on],
            radius,
        )

    def pairs_in_place(
        self, probes: DataFrame, targets: DataFrame, keys: list[str], radius: float
    ) -> DataFrame:
        """Like ``pairs``, for co-partitioned inputs. Uses a hash join, so each target partition must be small."""
        right = self._near(targets, keys).hint("shuffle_hash")
        return self._within(
            probes.selectExpr("*", *self._unpacked).join(right, keys), keys, radius
        )

    def _near(self, targets: DataFrame, keys: list[str]) -> DataFrame:
        unpacked = targets.selectExpr("*", *self._unpacked)
        return unpacked.toDF(
            *(name if name in keys else f"near_{name}" for name in unpacked.columns)
        )

    def _within(
        self, joined: DataFrame, keys: list[str], radius: Column | float
    ) -> DataFrame:
        return (
            joined.select("*", self._distance)
            .where(F.col("distance") <= radius)
            .drop(*keys, *self._temporary)
        )


class Neighborhood:
    """Finds the rows within ``radius`` (inclusive) of one another under a given metric.

    Each target is assigned to one cell and each probe is replicated to the few cells that its radius overlaps.
    Distances are computed only for rows that share a cell. ``isolated`` means that no two sites can be neighbors.

    Large tables are shuffled by tile (a block of cells) and assigned to cells afterwards. Few probes overlap more
    than one tile, so most are shuffled once instead of once per cell.
    """

    def __init__(self, sites: Sites, radius: float, metric: MetricLike = "euclidean"):
        if not 0 < radius < math.inf:
            raise ValueError(f"The radius must be a positive number, not {radius}.")
        self.sites = sites
        self.radius = float(radius)
        self.metric = resolve_metric_with_axes(metric, sites)
        self.is_euclidean = metric == "euclidean"
        self.isolated = metric in _NORMS and sites.spacing > radius
        self.axes = self._choose_axes()

    @cached_property
    def meter(self) -> DistanceJoiner:
        return DistanceJoiner(self.metric, self.sites.dims)

    def pairs(
        self,
        probes: DataFrame | Snapshot,
        targets: Snapshot,
        radius: float | None = None,
    ) -> DataFrame:
        """Return probe-target pairs within the radius, with their ``distance`` and target columns prefixed ``near_``.

        Probes passed as a ``Snapshot`` must have a ``site_id`` and are repartitioned according to their size.
        """
        cutoff = radius or self.radius
        if (
            not self.isolated
            and cutoff < self.metric.horizon
            and not _should_broadcast(targets, probes)
        ):
            return self.meter.pairs_in_place(
                *self._in_tiles(probes, targets, cutoff), ["_task", "_cell"], cutoff
            )
        probes_df = probes.spread("site_id") if isinstance(probes, Snapshot) else probes
        left, right = self._in_cells(probes_df, targets.df, cutoff)
        return self.meter.pairs(left, targets.derive(right), "_cell", cutoff)

    def around(self, probes: DataFrame, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the cells that any probe's radius overlaps. With few probes, ``rows`` is not shuffled."""
        probe_cells, row_cells = self._in_cells(probes, rows, self.radius)
        return semi_join(row_cells, probe_cells, "_cell").drop("_cell")

    def among(self, sites: Sites) -> Self:
        """Return a copy that searches ``sites`` with the same settings."""
        clone = copy(self)
        clone.sites = sites
        return clone

    def narrowed_to(self, probes: DataFrame) -> Self:
        """Return a copy restricted to the sites that ``around`` selects for ``probes``."""
        nearby = snapshot(self.around(probes, self.sites.df))
        return self.among(
            replace(self.sites, df=nearby.df, rows=nearby.rows, size=nearby.size)
        )

    @cached_property
    def _vantage_points(self) -> VantagePoints:
        return VantagePoints.among(self.sites, self.metric)

    def _in_cells(
        self, probes: DataFrame, targets: DataFrame, radius: float
    ) -> tuple[DataFrame, ...]:
        if self.isolated:
            return tuple(
                df.withColumn("_cell", F.xxhash64("coords")) for df in (probes, targets)
            )
        if radius >= self.metric.horizon and self.sites.rows:
            return self._vantage_points.cells(probes, targets, radius)
        grid = self._grid(radius)
        return grid.cells_within(probes, F.lit(radius)), grid.own_cell(targets)

    def _in_tiles(
        self, probes: DataFrame | Snapshot, targets: Snapshot, radius: float
    ) -> tuple[DataFrame, ...]:
        """Assign both sides to cells, co-partitioned on a ``_task`` derived from the tile and, if hot, its salts."""
        spark = targets.df.sparkSession
        size = targets.size
        if isinstance(probes, Snapshot):
            probes, size, n_tasks = (
                probes.df,
                size + probes.size,
                spark.sparkContext.defaultParallelism,
            )
        else:
            n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_tasks, cutoff, grid = (
            max(n_tasks, math.ceil(size / _TILE_TASK_BYTES)),
            F.lit(radius),
            self._grid(radius),
        )
        tiles = replace(grid, width=grid.width * _TILE_CELLS)
        cells = replace(grid, layer=F.col("_share"))
        rows_per_salt = _TILE_SLICES * PAIR_SLICE_ROWS.of(probes)
        left, right, keys = salt_hot_keys(
            tiles.cells_within(probes, cutoff),
            tiles.own_cell(targets.df),
            "_cell",
            rows_per_salt,
        )

        def partition(df: DataFrame) -> DataFrame:
            hashed = df.withColumn(
                "_share", F.xxhash64(*(F.col(key).cast("long") for key in keys))
            ).drop(*keys)
            partition_id = F.pmod("_share", F.lit(n_tasks)).cast("int")
            return hashed.withColumn("_task", partition_id).repartitionById(
                n_tasks, "_task"
            )

        sorted_left = partition(left).sortWithinPartitions("_share")
        return cells.cells_within(sorted_left, cutoff).drop("_share"), cells.own_cell(
            partition(right)
        ).drop("_share")

    def _grid(self, radius: float) -> Grid:
        return Grid(
            self.metric,
            self.axes,
            self.metric.reach(F.lit(radius)) * _choose_cell_width(len(self.axes)),
        )

    def _choose_axes(self) -> tuple[int, ...]:
        """Choose the grid axes that prune the most pairs, given that more axes require wider cells."""
        if self.sites.dims <= GRID_AXES or self.isolated:
            return tuple(range(self.sites.dims))
        axes = measure_axes(self.sites, self.metric)[:_MAX_AXES]

        def pruning_factor(n_axes: int) -> float:
            search_width = (_choose_cell_width(n_axes) + 2) * self.radius
            return math.prod(
                max(1.0, (axis.hi - axis.lo) / search_width) for axis in axes[:n_axes]
            )

        return tuple(
            axis.index
            for axis in axes[: max(range(GRID_AXES, _MAX_AXES + 1), key=pruning_factor)]
        )


def _should_broadcast(targets: Snapshot, probes: DataFrame | Snapshot) -> bool:
    """Return whether to broadcast the targets.

    A broadcast collects and hashes them in a single process, which only pays off if they are small or the probes
    are much larger.
    """
    probes_dominate = (
        not isinstance(probes, Snapshot) or probes.size > targets.tasks * targets.size
    )
    return fits_broadcast(targets) and (
        targets.size <= _SMALL_TARGET_BYTES or probes_dominate
    )


def _choose_cell_width(axes: int) -> float:
    """Return the cell width, in radii, at which the average probe overlaps at most ``_CELLS_PER_PROBE`` cells."""
    return 2 * max(1.0, 1 / (_CELLS_PER_PROBE ** (1 / axes) - 1))
