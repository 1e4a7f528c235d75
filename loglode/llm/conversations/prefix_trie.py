"""Build a prefix trie of conversations and compute the savings from caching each shared prefix.

The trie is never traversed. Each node is *owned* by its member with the smallest id, which therefore also owns every
deeper node on its path. Each conversation thus splits into a shared prefix followed by the nodes it owns, so subtree
sums can be computed by aggregating over a node's members.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.llm.conversations.monoid import SequenceHash
from loglode.llm.conversations.prefixes import (
    Graft,
    number_turns,
    prefixes,
    with_turn_refs,
)
from loglode.operators.core.joins import shuffled_lookup
from loglode.operators.core.snapshots import materialize
from loglode.operators.core.workspace import Workspace

# Ids that differ only in this many low bits are serialized in the same bucket.
_ID_RANGE_BITS = 16
_DIGESTS_PER_BATCH = 10_000


def prefix_trie(
    conversations: DataFrame,
    graft: Graft | None = None,
    monoid: SequenceHash = SequenceHash(),
) -> DataFrame:
    """Return one row per distinct conversation prefix, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node's members are the conversations that start with its ``depth`` turns, after applying any ``graft``. Columns:

    - ``conv_id`` and ``parent_conv_id``: the smallest member id of the node and of its parent (null if it has none);
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and leaves in the subtree;
    - ``saved_tokens``: the subtree sum of each node's last-turn text length in code points times ``n_convs - 1``;
    - ``ends_sha256``: the digest of the sorted, comma-separated ids of the members that end at the node;
    - ``turn_ref``: a reference to the node's last turn, which ``with_turns`` resolves.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, long texts are not truncated, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored. Empty input produces no nodes, not even a root.
    """
    with Workspace(conversations.sparkSession, "prefix-trie") as workspace:
        turns = workspace.store(number_turns(conversations))
        members, nodes = _group_and_verify_prefixes(
            turns, graft or Graft(F.col("conv_id"), F.lit(0)), monoid, workspace
        )
        child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_children")
        )
        nodes = workspace.store(
            nodes.join(child_counts.hint("merge"), "node", "left").fillna(
                {"n_children": 0}
            )
        )
        deepest_node = F.max(F.struct("depth", "node", "chars")).alias("last")
        terminal_nodes = workspace.store(
            members.groupBy("conv_id")
            .agg(deepest_node)
            .select("conv_id", "last.node", "last.chars")
        )

        parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        trie = (
            shuffled_lookup(nodes, parents, "parent", "left")
            .join(_subtree_sums(members, nodes, terminal_nodes).hint("merge"), "node")
            .join(_compute_digests(terminal_nodes).hint("merge"), "node", "left")
            .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
        )
        metric_cols = [
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "ends_sha256",
        ]
        return materialize(
            trie.select("conv_id", "depth", "parent_conv_id", *metric_cols, "turn_ref")
        )


def with_turns(trie: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn. Both are null for the root."""
    turn_contents = (
        with_turn_refs(conversations).select("turn_ref", "role", "text").distinct()
    )
    return shuffled_lookup(trie, turn_contents, "turn_ref", "left")


def _group_and_verify_prefixes(
    turns: DataFrame, graft: Graft, monoid: SequenceHash, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return all prefixes and the trie nodes formed by grouping equal ones, retrying on hash collisions.

    If all prefixes with the same fingerprint have the same parent and turn reference, they are equal by induction.
    Otherwise there is a collision, and the fingerprints are recomputed with a new seed and twice as many lanes.
    """
    while True:
        members = workspace.store(prefixes(turns, graft, monoid))
        groups = members.groupBy("node", "parent", "turn_ref", "depth", "n_chars")
        nodes = workspace.store(
            groups.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        )
        if nodes.groupBy("node").count().where("count > 1").isEmpty():
            return members, nodes
        monoid = replace(monoid, seed=monoid.seed + 1, lanes=2 * monoid.lanes)


def _subtree_sums(
    members: DataFrame, nodes: DataFrame, terminal_nodes: DataFrame
) -> DataFrame:
    """Compute ``n_leaves`` and ``saved_tokens`` for each node's subtree.

    Within a subtree, each member saves the remainder of its shared prefix and owns at most one leaf.
    """
    owned_totals = nodes.groupBy("conv_id").agg(
        F.sum("n_chars").alias("own"), F.expr("count_if(n_children = 0) AS leaves")
    )
    path_stats = terminal_nodes.join(
        owned_totals.hint("merge"), "conv_id", "left"
    ).selectExpr(
        "conv_id", "chars - zeroifnull(own) AS shared", "zeroifnull(leaves) AS leaves"
    )
    member_stats = shuffled_lookup(
        members.selectExpr("conv_id", "node", "chars - n_chars AS above"),
        path_stats,
        "conv_id",
    )
    saved_tokens = F.expr("sum(greatest(shared - above, 0)) AS saved_tokens")
    return member_stats.groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), saved_tokens
    )


def _compute_digests(terminal_nodes: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each terminal node.

    SHA-256 is sequential, so bounded id ranges are serialized in parallel and then streamed through the hash in order.
    """
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    id_ranges = terminal_nodes.groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    ).agg(serialized_ids.alias("ids"))
    sorted_ranges = id_ranges.repartition("node").sortWithinPartitions("node", "range")
    return sorted_ranges.mapInArrow(_digest_ranges, "node binary, ends_sha256 string")


def _digest_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (node, _hash_parts(map(itemgetter(1), group)))
        for node, group in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*digest_batch))), ["node", "ends_sha256"]
        )


def _hash_parts(parts: Iterator[bytes]) -> str:
    digest = hashlib.sha256(next(parts))
    for part in parts:
        digest.update(b"," + part)
    return digest.hexdigest()
