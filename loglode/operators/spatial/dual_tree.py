"""Exact neighbor counts by dual-tree traversal (Gray and Moore, "'N-Body' Problems in Statistical Learning", 2000).

Probes in dense regions are indexed in a ball tree too, so one distance computation can accept or prune a whole pair
of nodes. Only pairs that straddle the radius are expanded, one side at a time. A self-join visits each pair once.

For arbitrary metrics the traversal is a chain of joins. For the Euclidean metric, the last levels run locally within
each task, one pair of blocks at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglode.operators.core.batches import as_matrix
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.spatial.ball_tree import BallTree
from loglode.operators.spatial.pack_counts import SiteBlock, sum_block_weights
from loglode.operators.spatial.sites import Sites

_BALL_COLUMNS = ("node", "coords", "outer", "weight")


def sum_neighbor_weights(probes: Sites, tree: BallTree, *group_cols: str) -> DataFrame:
    """Like ``sum_dual_tree_weights``, but index the probes first, which is only needed if ``tree`` has dense groups."""
    if tree.balls is None:
        return tree.weigh_loose(probes.spread("site_id"), *group_cols)
    return sum_dual_tree_weights(
        BallTree.of(tree.crowds.hood.among(probes)), tree, *group_cols
    )


def sum_dual_tree_weights(
    probes: BallTree, sites: BallTree, *group_cols: str, loose_if: str = "true"
) -> DataFrame:
    """Return partial sums ``n`` of the weights of the ``sites`` within the radius of each probe ``site_id``.

    For two different trees, the sums can be grouped by ``group_cols``, which must be constant within each dense group
    of sites. Probes outside dense groups are included only if they satisfy the SQL predicate ``loose_if``.
    """
    all_probes = probes.crowds.sites.select("site_id", "coords", "crowd_id")
    sparse_probes = probes.crowds.loose.where(loose_if).select("site_id", "coords")
    sums = sites.weigh_neighbors(sparse_probes.spread("site_id"), *group_cols)
    if probes.balls is not None:
        sums = sums.union(
            sites.weigh_loose(
                all_probes.where("crowd_id IS NOT NULL").spread("site_id"), *group_cols
            )
        )
        if sites.balls is not None:
            sums = sums.unionByName(
                _sum_between_dense_groups(probes, sites, group_cols)
            )
    return sums


def _sum_between_dense_groups(
    probes: BallTree, sites: BallTree, group_cols: tuple[str, ...]
) -> DataFrame:
    pairs = sites.meet(
        probes.packs("crowd").df, probes.balls.stats["outer"], "crowd", *group_cols
    )
    pairs = pairs.withColumnsRenamed({f"near_{name}": name for name in group_cols})
    pairs = pairs.where("crowd < near_crowd") if probes is sites else pairs
    pairs = materialize(
        pairs.repartition(
            max(probes.members.tasks, sites.members.tasks), "node", "near_node"
        )
    )

    if sites.crowds.hood.is_euclidean:
        boundary_sums = _sum_remaining_pairs(
            pairs.where(~sites.is_inside), probes, sites, group_cols
        )
        sums = _propagate_weights(
            pairs.where(sites.is_inside), probes, sites, group_cols
        ).unionByName(boundary_sums)
    else:
        sums = _propagate_weights(
            _traverse_trees(pairs, probes, sites), probes, sites, group_cols
        )
    if probes is not sites:
        return sums
    # All sites in a dense group are within the radius of one another.
    group_weights = sites.crowds.balls.select("crowd_id", F.col("weight").alias("n"))
    intra_group_sums = lookup(
        sites.crowds.members.df.select("site_id", "crowd_id"), group_weights, "crowd_id"
    )
    return sums.unionByName(intra_group_sums.drop("crowd_id"))


def _traverse_trees(
    node_pairs: DataFrame, probes: BallTree, sites: BallTree
) -> DataFrame:
    """Expand the two trees alternately until every remaining node pair is entirely within the radius."""

    def swap_sides(pairs: DataFrame) -> DataFrame:
        rename_map = {name: f"near_{name}" for name in _BALL_COLUMNS} | {
            f"near_{name}": name for name in _BALL_COLUMNS
        }
        return pairs.toDF(*(rename_map.get(name, name) for name in pairs.columns))

    for level in range(1, max(len(probes.sizes), len(sites.sizes))):
        if level < len(sites.sizes):
            node_pairs = sites.open(node_pairs, level)
        if level < len(probes.sizes):
            node_pairs = swap_sides(probes.open(swap_sides(node_pairs), level))
    return node_pairs


def _propagate_weights(
    pairs: DataFrame, probes: BallTree, sites: BallTree, group_cols: tuple[str, ...]
) -> DataFrame:
    """Add each ``near_node``'s weight to every probe under the paired ``node``, and vice versa in a self-join."""
    weight_exprs = ["(node, near_weight AS n)", "(near_node AS node, weight AS n)"][
        : 1 + (probes is sites)
    ]
    by_node = pairs.selectExpr(
        *group_cols, f"inline(array({', '.join(weight_exprs)}))"
    ).groupBy("node", *group_cols)
    node_members = probes.members.df.selectExpr("site_id", "explode(path) AS node")
    return node_members.join(
        by_node.agg(F.sum("n").alias("n")).hint("merge"), "node"
    ).drop("node")


def _sum_remaining_pairs(
    pairs: DataFrame, probes: BallTree, sites: BallTree, group_cols: tuple[str, ...]
) -> DataFrame:
    radius = sites.crowds.hood.radius
    is_self_join = probes is sites

    def build_blocks(tree: BallTree) -> Snapshot:
        sorted_sites = F.sort_array(
            F.collect_list(F.struct("slot", "site_id", "weight", "coords"))
        ).alias("sites")
        return snapshot(
            tree.members.df.groupBy(F.expr("path[0] AS node")).agg(sorted_sites)
        )

    def sum_block_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            sides = pair["sites"][0].values, pair["near_sites"][0].values
            blocks = (
                SiteBlock(
                    as_matrix(side.field("coords")), side.field("weight").to_numpy()
                )
                for side in sides
            )
            for side, sums in list(zip(sides, sum_block_weights(*blocks, radius)))[
                : 1 + is_self_join
            ]:
                group_keys = {
                    name: pair[name].take(np.zeros(len(side), int))
                    for name in group_cols
                }
                yield pa.record_batch(
                    {**group_keys, "site_id": side.field("site_id"), "n": sums}
                ).filter(sums > 0)

    probe_blocks = build_blocks(probes)
    site_blocks = probe_blocks if is_self_join else build_blocks(sites)
    block_pairs = lookup(
        pairs.select("node", "near_node", *group_cols), probe_blocks, "node"
    )
    block_pairs = lookup(
        block_pairs,
        site_blocks.derive(site_blocks.df.toDF("near_node", "near_sites")),
        "near_node",
    )
    schema = (
        StructType([pairs.schema[name] for name in group_cols])
        .add("site_id", "long")
        .add("n", "long")
    )
    return block_pairs.mapInArrow(sum_block_pairs, schema)
