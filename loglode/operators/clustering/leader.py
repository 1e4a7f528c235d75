"""Greedy leader clustering that exactly matches a sequential scan of the points in id order.

A point is a leader if no earlier leader is close to it, so a prefix of the points can be resolved independently.
In dense regions, the leaders in that prefix cover most other points, which a prefilter scan removes. The remaining
points are sparse, so they are partitioned into spatial tiles and resolved in parallel. Points that depend on a point
in another tile are deferred to the next pass, which drops newly covered points and shifts the tile boundaries.
"""

import math
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.functions.geometry import closer_than
from loglode.operators.core.batches import as_list_array, as_matrix, row_chunks
from loglode.operators.core.joins import lookup
from loglode.operators.core.ordering import with_row_number
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.spatial.grid import (
    GRID_AXES,
    TOLERANCE_FACTOR,
    Grid,
    measure_axes,
)
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.sites import Sites
from loglode.session import LEADER_SITES_PER_TASK

SQUARED_THRESHOLD = 20.0

# The prefilter resolves this many of the earliest sites, and repeats while at most this fraction stays unresolved.
_PREFILTER_SITES = 1000
_PREFILTER_MAX_REMAINING_RATIO = 0.75

_MIN_TILE_RADII = 8
_MAX_INITIAL_TILE_RADII = 64

# Cap a task at this multiple of the average partition size. A skewed partition defers its later sites to the next pass.
_MAX_SHARDS = 4

# Spark only pushes a per-group limit below the shuffle up to this many rows, so larger limits are salted into lanes.
_ROWS_PER_LANE = 1000


def leader_clusters(
    points: DataFrame, threshold: float = SQUARED_THRESHOLD, sites: Sites | None = None
) -> DataFrame:
    """Add ``leader_id``, the earliest leader close to the point, and ``cluster_id``, that leader's 1-based rank.

    Two points are close if their squared Euclidean distance is strictly below ``threshold``. Pass ``sites`` if they
    have already been computed for these points.
    """
    sites = sites or Sites.of(points)
    assignments_df, remaining = _prefilter_covered_sites(
        sites.select("site_id", "coords"), threshold
    )
    if remaining.rows:
        neighborhood = Neighborhood(remaining, math.sqrt(threshold))
        pairs_df = _find_close_pairs(
            neighborhood,
            threshold,
            remaining,
            snapshot(_elect_leaders(neighborhood, threshold)),
        )
        assignments_df = assignments_df.union(
            materialize(pairs_df.groupBy("site_id").agg(F.min("near_site_id")))
        )
    ranks_df = with_row_number(
        assignments_df.where("site_id = leader_id").select("leader_id"),
        ["leader_id"],
        "rank",
    )
    clusters = sites.derive(ranks_df.selectExpr("leader_id", "rank + 1 AS cluster_id"))
    return sites.to_points(
        points,
        lookup(assignments_df, clusters, "leader_id").select(
            "site_id", "cluster_id", "leader_id"
        ),
    )


def _prefilter_covered_sites(
    unresolved: Sites, threshold: float
) -> tuple[DataFrame, Sites]:
    """Return the ``site_id`` and ``leader_id`` of sites covered by the earliest leaders, and the remaining sites."""
    assignments_df = unresolved.df.selectExpr("site_id", "site_id AS leader_id").limit(
        0
    )
    batch_size = min(_PREFILTER_SITES, LEADER_SITES_PER_TASK.of(unresolved.df))
    while rows_before := unresolved.rows:
        earliest = unresolved.df.orderBy("site_id").limit(batch_size).toArrow()
        coords = as_matrix(earliest["coords"])
        is_leader = _select_leaders_greedily(
            coords, np.ones(len(coords), bool), threshold
        )
        leader_id = _first_close_leader_column(
            earliest["site_id"].to_numpy()[is_leader], coords[is_leader], threshold
        )
        labeled = snapshot(
            unresolved.df.withColumn("leader_id", leader_id),
            covered=F.count("leader_id"),
        )
        assignments_df = assignments_df.union(
            labeled.df.where("leader_id IS NOT NULL").select("site_id", "leader_id")
        )
        remaining_df = labeled.df.where("leader_id IS NULL").drop("leader_id")
        unresolved = replace(
            unresolved, df=remaining_df, rows=rows_before - labeled.stats["covered"]
        )
        if unresolved.rows > _PREFILTER_MAX_REMAINING_RATIO * rows_before:
            break
    return assignments_df, unresolved


def _first_close_leader_column(
    ids: np.ndarray, leader_coords: np.ndarray, threshold: float
) -> Column:
    @F.arrow_udf("long")
    def find_first_close_leader(coords: pa.Array) -> pa.Array:
        site_coords = as_matrix(coords)
        is_close = np.vstack(
            [
                closer_than(site_coords[rows], leader_coords, threshold)
                for rows in row_chunks(len(site_coords), len(ids))
            ]
        )
        return pa.array(ids[is_close.argmax(axis=1)], mask=~is_close.any(axis=1))

    return find_first_close_leader("coords")


def _find_close_pairs(
    neighborhood: Neighborhood, threshold: float, sites: Snapshot, leaders: Snapshot
) -> DataFrame:
    """Join sites to close leaders. Pairs exactly at the radius use the squared distance to avoid sqrt rounding."""
    sq_distance = F.expr(
        "aggregate(zip_with(coords, near_coords, (x, y) -> (x - y) * (x - y)), 0D, (a, b) -> a + b)"
    )
    return neighborhood.pairs(sites, leaders).where(
        (F.col("distance") < neighborhood.radius) | (sq_distance < threshold)
    )


def _elect_leaders(neighborhood: Neighborhood, threshold: float) -> DataFrame:
    """Return the ``site_id`` and ``coords`` of all leaders. Each pass elects at least the earliest unresolved site."""
    unresolved = neighborhood.sites.select("site_id", "coords")
    sites_per_task = LEADER_SITES_PER_TASK.of(unresolved.df)
    leader_dfs = [unresolved.df.limit(0)]
    tile_radii = _initial_tile_radii(
        neighborhood, math.ceil(unresolved.rows / sites_per_task)
    )
    while unresolved.rows:
        tasks = math.ceil(unresolved.rows / sites_per_task)
        attempt = len(leader_dfs)
        tile_width = F.lit(tile_radii * neighborhood.radius)
        tiles = Grid(
            neighborhood.metric,
            neighborhood.axes[:GRID_AXES],
            tile_width,
            layer=attempt,
            shift=attempt * Grid.shift % 1,
        )
        task_sites_df = _share_out(unresolved.df, tiles, neighborhood.radius, tasks)
        elected_df = _elect_partition_leaders(
            task_sites_df, threshold, tasks, _MAX_SHARDS * sites_per_task
        )
        leaders = snapshot(elected_df, overflow=F.bool_or("overflow"))
        leader_dfs.append(leaders.df.drop("overflow"))
        if tasks == 1 and not leaders.stats["overflow"]:
            break
        covered_df = (
            _find_close_pairs(neighborhood, threshold, unresolved, leaders)
            .select("site_id")
            .distinct()
        )
        unresolved = snapshot(
            lookup(unresolved.df, unresolved.derive(covered_df), "site_id", "left_anti")
        )
        tile_radii = (
            max(_MIN_TILE_RADII, tile_radii / 2)
            if leaders.stats["overflow"]
            else tile_radii * 4
        )
    return reduce(DataFrame.union, leader_dfs)


def _initial_tile_radii(neighborhood: Neighborhood, tasks: int) -> float:
    """Return a tile width, in multiples of the radius, that splits the sites' extent into several tiles per task."""
    widest_axis = measure_axes(neighborhood.sites, neighborhood.metric)[0]
    tile_radii = (
        (widest_axis.hi - widest_axis.lo)
        / neighborhood.radius
        / (4 * tasks) ** (1 / min(GRID_AXES, neighborhood.sites.dims))
    )
    return min(max(tile_radii, _MIN_TILE_RADII), _MAX_INITIAL_TILE_RADII)


def _share_out(sites: DataFrame, tiles: Grid, radius: float, tasks: int) -> DataFrame:
    """Replicate each site to the ``task`` of every tile within ``radius``. ``home`` flags its own tile's task."""
    tiled_df = tiles.cells_within(tiles.own_cell(sites, "_home"), F.lit(radius))
    task = F.pmod("_cell", F.lit(tasks))
    home_task = F.pmod("_home", F.lit(tasks))
    return tiled_df.select(
        "site_id",
        "coords",
        task.cast("int").alias("task"),
        (task == home_task).alias("home"),
    )


def _elect_partition_leaders(
    task_sites_df: DataFrame, threshold: float, tasks: int, max_sites: int
) -> DataFrame:
    """Elect leaders among the earliest ``max_sites`` sites of each partition. Later sites can't affect them.

    ``overflow`` is true if the leader's task had to defer sites to a later pass.
    """
    rows_per_lane = min(_ROWS_PER_LANE, max_sites)
    lane = F.pmod(F.xxhash64("site_id"), F.lit(max_sites // rows_per_lane))
    row_number = F.row_number().over(
        Window.partitionBy("task", lane).orderBy("site_id", F.desc("home"))
    )

    def select_leaders(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(
            [("site_id", "ascending"), ("home", "descending")]
        )
        lane_ends = np.flatnonzero(partition["place"].to_numpy() == rows_per_lane)
        overflow = len(lane_ends) > 0
        # Truncate at the end of the first full lane, since the limit may have dropped sites after that point.
        partition = partition.slice(0, lane_ends[0] + 1) if overflow else partition
        coords = as_matrix(partition["coords"])
        is_leader = _select_leaders_greedily(
            coords, partition["home"].to_numpy(), threshold
        )
        ids = partition["site_id"].to_numpy()[is_leader]
        return pa.table(
            {
                "site_id": ids,
                "coords": as_list_array(coords[is_leader]),
                "overflow": np.full(len(ids), overflow),
            }
        )

    earliest_df = (
        task_sites_df.withColumn("place", row_number)
        .where(F.col("place") <= rows_per_lane)
        .repartitionById(tasks, "task")
    )
    return earliest_df.groupBy("task").applyInArrow(
        select_leaders, "site_id long, coords array<double>, overflow boolean"
    )


def _select_leaders_greedily(
    coords: np.ndarray, is_home: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a boolean mask of confirmed leaders. A site from another tile may be one, so its neighbors are uncertain.

    Each site is compared only with the sites that are within the radius along the widest axis.
    """
    axis = coords.std(axis=0).argmax()
    sort_order = np.argsort(coords[:, axis])
    columns = np.ascontiguousarray(coords[sort_order].T)
    search_radius = math.sqrt(threshold) * TOLERANCE_FACTOR
    starts = np.searchsorted(columns[axis], coords[:, axis] - search_radius, "left")
    ends = np.searchsorted(columns[axis], coords[:, axis] + search_radius, "right")

    is_leader = np.zeros_like(is_home)
    is_covered = np.zeros_like(is_home)
    is_uncertain = ~is_home
    for site in range(len(coords)):
        if is_covered[site]:
            continue
        window = slice(starts[site], ends[site])
        neighbors = sort_order[window][
            np.square(columns[:, window] - coords[site, :, None]).sum(axis=0)
            < threshold
        ]
        if is_uncertain[site]:
            is_uncertain[neighbors] = True
        else:
            is_leader[site] = is_covered[neighbors] = True
    return is_leader
