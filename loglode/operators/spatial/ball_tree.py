"""Ball trees over dense groups of sites.

Each dense group is split into blocks of bounded size (packs), and each pack is bisected recursively. A ball entirely
within the search radius is counted as a whole, and only balls that cross the boundary are expanded. The denser a
region is, the smaller the fraction of its pairwise distances that must be computed.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglode.operators.core.batches import as_matrix
from loglode.operators.core.ordering import with_row_number
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.spatial.crowds import Crowds, summarize_dense_groups
from loglode.operators.spatial.curve import with_curve_position
from loglode.operators.spatial.grid import TOLERANCE_FACTOR, measure_axes
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.session import PACK_SITES

# Number of sites per ball at each level below the roots. The last level holds the individual sites.
_BALL_SIZES = (256, 32, 4, 1)
_LEVEL_CODES = 8


@dataclass(frozen=True)
class BallTree:
    """Dense groups (``crowds``), their ``members`` in tree order, and the ``balls`` of all levels.

    ``sizes`` is the number of sites per ball at each level. A ball is a ``node`` with ``coords``, ``weight``, a radius
    ``outer``, a ``parent`` and a group id ``crowd``. Its ``level`` is 0 for a root, which covers one pack. Each member
    has a ``slot``, its index in the pack, and a ``path`` of node ids from the root to its own leaf.
    """

    crowds: Crowds
    sizes: tuple[int, ...] = ()
    members: Snapshot | None = None
    balls: Snapshot | None = None

    @classmethod
    def of(cls, hood: Neighborhood, min_sites: int = 1) -> Self:
        """Build the tree over the dense groups with at least ``min_sites`` sites."""
        dense_groups = Crowds.find(hood, min_sites)
        if dense_groups.balls is None:
            return cls(dense_groups)
        pack_size = max(
            2, min(PACK_SITES.of(hood.sites.df), dense_groups.balls.stats["fullest"])
        )
        sizes = (pack_size, *(size for size in _BALL_SIZES if size < pack_size))
        rows = snapshot(
            _sort_in_tree_order(dense_groups, pack_size).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        path = ", ".join(
            f"(row - slot % {size}) * {_LEVEL_CODES} + {level}"
            for level, size in enumerate(sizes)
        )
        members = rows.derive(
            rows.df.selectExpr("* EXCEPT (row)", f"array({path}) AS path")
        )
        exploded = members.df.selectExpr(
            "*", "posexplode(slice(path, 1, size(path) - 1)) AS (level, crowd_id)"
        )
        balls = summarize_dense_groups(
            hood,
            exploded.selectExpr("* EXCEPT (path)", "get(path, level - 1) AS parent"),
        )
        return cls(
            dense_groups,
            sizes,
            members,
            balls.derive(balls.df.withColumnRenamed("crowd_id", "node")),
        )

    @property
    def is_inside(self) -> Column:
        """Whether every point of a ball is within the search radius of every point of the neighboring ball."""
        return (
            F.col("distance") + F.col("outer") + F.col("near_outer")
        ) * TOLERANCE_FACTOR <= self.crowds.hood.radius

    def packs(self, *extra_cols: str) -> Snapshot:
        """Return the root balls, including any ``extra_cols``."""
        return self.balls.where("level = 0").select(
            "node", "coords", "outer", "weight", *extra_cols
        )

    def meet(self, balls: DataFrame, max_outer: float, *extra_cols: str) -> DataFrame:
        """Join balls whose ``outer`` radius is at most ``max_outer`` to the root balls within range."""
        hood = self.crowds.hood
        max_distance = (
            hood.radius + max_outer + self.balls.stats["outer"]
        ) * TOLERANCE_FACTOR
        return hood.pairs(balls, self.packs(*extra_cols), max_distance).where(
            F.col("distance") <= self._reach
        )

    def open(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand the neighboring ball of each pair into its children at ``level``, unless it is entirely in range.

        A ball that needs no expansion is joined to itself, using the bitwise complement of its node id as the join
        key. This keeps a full traversal to a single chain of joins.
        """
        ball_cols = ("coords", "outer", "weight")
        if level < len(self.sizes) - 1:
            children = self.balls.df.where(F.col("level") == level).select(
                "parent", "node", *ball_cols
            )
        else:
            children = self.members.df.withColumn("outer", F.lit(0.0))
            children = children.selectExpr(
                f"path[{level - 1}] AS parent", f"path[{level}] AS node", *ball_cols
            )
        passthrough = self.balls.df.where(F.col("level") < level).selectExpr(
            "~node", "node", *ball_cols
        )
        is_resolved = self.is_inside | (F.col("near_node") % _LEVEL_CODES < level - 1)
        join_key = F.when(is_resolved, F.expr("~near_node")).otherwise(
            F.col("near_node")
        )
        keyed = pairs.withColumn("parent", join_key).drop(
            "distance", "near_node", *(f"near_{name}" for name in ball_cols)
        )
        next_level = self.members.derive(children.union(passthrough), copies=2)
        max_distance = F.when(F.expr("outer + near_outer > 0"), self._reach).otherwise(
            self.crowds.hood.radius
        )
        return self.crowds.hood.meter.pairs(keyed, next_level, "parent", max_distance)

    def weigh_loose(self, queries: DataFrame, *group_cols: str) -> DataFrame:
        """Like ``weigh_neighbors``, but count only sites outside the dense groups."""
        return _sum_neighbor_weights(
            self.crowds.hood.pairs(queries, self.crowds.loose), group_cols
        )

    def weigh_neighbors(self, queries: DataFrame, *group_cols: str) -> DataFrame:
        """Return partial sums ``n`` of neighbor weights per query ``site_id`` and the neighbors' ``group_cols``.

        Those columns must be constant within a dense group, because a ball entirely in range is counted as a whole.
        """
        if self.balls is None:
            return self.weigh_loose(queries, *group_cols)
        pairs = self.meet(
            queries.selectExpr("site_id", "coords", "0D AS outer"), 0, *group_cols
        )
        for level in range(1, len(self.sizes)):
            pairs = self.open(pairs, level)
        return self.weigh_loose(queries, *group_cols).union(
            _sum_neighbor_weights(pairs, group_cols)
        )

    @property
    def _reach(self) -> Column:
        return (
            F.col("outer") + F.col("near_outer") + self.crowds.hood.radius
        ) * TOLERANCE_FACTOR


def _sum_neighbor_weights(pairs: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    grouped = pairs.groupBy(
        "site_id", *(F.col(f"near_{name}").alias(name) for name in group_cols)
    )
    return grouped.agg(F.sum("near_weight").alias("n"))


def _sort_in_tree_order(dense_groups: Crowds, pack_size: int) -> DataFrame:
    """Sort the members within each pack and add ``slot``. Groups larger than a pack are split along a Z-order curve."""
    hood = dense_groups.hood
    members = dense_groups.members.df.withColumnRenamed("crowd_id", "crowd")
    numbered = members.withColumn("_number", F.lit(0))
    if dense_groups.balls.stats["fullest"] > pack_size:
        with_z_order = with_curve_position(
            members, hood.metric, measure_axes(hood.sites, hood.metric)
        )
        numbered = with_row_number(
            with_z_order, ["crowd", "_coarse", "_fine", "site_id"], "_number"
        )
    pack_id = F.expr(f"_number div {pack_size} AS _pack")
    packs = numbered.select(
        *members.columns, pack_id, hood.metric.on_axes.alias("_axes")
    )

    def sort_pack(sites: pa.Table) -> pa.Table:
        sorted_sites = sites.drop_columns(["_pack", "_axes"]).take(
            _kd_tree_order(as_matrix(sites["_axes"]))
        )
        return sorted_sites.append_column("slot", pa.array(np.arange(sites.num_rows)))

    by_pack = packs.repartition(dense_groups.sites.tasks, "crowd", "_pack").groupBy(
        "crowd", "_pack"
    )
    return by_pack.applyInArrow(
        sort_pack, StructType(list(members.schema)).add("slot", "long")
    )


def _kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return a row order in which each aligned run of 8, 16, 32, ... rows is split in half along its widest axis."""
    order = slots = np.arange(len(points))
    for bits in range((len(points) - 1).bit_length(), 2, -1):
        ordered = points[order]
        starts = slots[:: 1 << bits]
        split_axes = (
            np.maximum.reduceat(ordered, starts) - np.minimum.reduceat(ordered, starts)
        ).argmax(axis=1)
        order = order[
            np.lexsort([ordered[slots, split_axes[slots >> bits]], slots >> bits])
        ]
    return order
