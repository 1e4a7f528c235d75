"""Test the conversation trie against a reference built node by node. All chat turns are synthetic."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglode.llm.conversations import prefix_trie as trie_module
from loglode.llm.conversations.monoid import SequenceHash
from loglode.llm.conversations.prefix_trie import prefix_trie, with_turns
from loglode.llm.conversations.prefixes import Graft, prefixes
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(rows, family_size=None):
    """Yield the expected trie nodes.

    If ``family_size`` is set, conversation IDs are grouped into ranges of that size, and each
    conversation takes up to five leading turns from the first conversation in its range.
    """
    turns_by_conv = defaultdict(list)
    normalized_rows = (
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, _, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        turns_by_conv[conv_id].append((role, text))
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(list)
    for conv_id in sorted(turns_by_conv):
        prefix_length = zlib.crc32(str(conv_id).encode()) % 6 if family_size else 0
        turns = tuple(
            turns_by_conv.get(conv_id - conv_id % (family_size or 1), [])[
                :prefix_length
            ]
            + turns_by_conv[conv_id][prefix_length:]
        )
        terminal_ids[turns].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        child_stats = children[node]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_chars = sum(saved_chars for _, saved_chars in child_stats) + (
            len(members[node]) - 1
        ) * len(node[-1][1] if node else "")
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(terminal_ids[node]).encode())
        yield members[node][0], len(node), parent, len(members[node]), len(
            child_stats
        ), n_leaves, saved_chars, digest.hexdigest()
        children[node[:-1]].append((n_leaves, saved_chars))


def graft_by_family(family_size):
    return Graft(
        F.expr(f"conv_id - conv_id % {family_size}"),
        F.expr("crc32(string(conv_id)) % 6"),
    )


def conversations(spark, rows):
    return documents(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS place", "2 AS slot", "3 AS depth", "4 AS turn_ref"
    )


def collect_nodes(trie):
    return trie.drop("turn_ref").collect()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    conv_ids = [conv_id for conv_id in range(150) if conv_id != 40] + [
        2**16 * step + 7 for step in range(1, 30)
    ]
    random_turns = [
        (
            conv_id,
            10 * turn,
            ["user", "assistant"][turn % 2],
            rng.choice(["hi", "hi", "é😀", "", None]),
        )
        for conv_id in conv_ids
        for turn in range(rng.randrange(1, 8))
    ]
    tied_turns = [
        (200, None, "b", "a"),
        (200, None, "a", "z"),
        (200, 1, None, "y"),
        (200, 1, "", "x"),
        (200, -1, "u", "t"),
    ]
    encoding_edge_cases = [
        (300, 0, "ab", "c"),
        (310, 0, "a", "bc"),
        (320, 0, "1:a", "b"),
        (330, 0, "user", "long " * 200_000),
    ]
    return (
        random_turns
        + random_turns[:9]
        + tied_turns
        + encoding_edge_cases
        + [(201, 0, "u", "t"), (None, 0, "user", "hi")]
    )


@pytest.mark.parametrize("family", [None, 10])
def test_trie_matches_reference(spark, both_plans, rows, family):
    trie = prefix_trie(conversations(spark, rows), family and graft_by_family(family))
    assert_same_rows(collect_nodes(trie), list(reference_trie(rows, family)))


def test_long_conversations_are_hashed_in_chunks(spark):
    lengths = {0: 1100, 1: 1024, 2: 33, 3: 32, 4: 1100}
    turns = [
        (conv_id, turn, "user", f"say {turn % 7}")
        for conv_id in lengths
        for turn in range(lengths[conv_id])
    ]
    turns[-30] = (4, 1070, "user", "something else")
    assert_same_rows(
        collect_nodes(prefix_trie(conversations(spark, turns), graft_by_family(10))),
        list(reference_trie(turns, 10)),
    )


def test_fingerprint_collision_retries_with_wider_hash(spark, rows, monkeypatch):
    attempted_hashes = []
    monkeypatch.setattr(
        trie_module,
        "prefixes",
        lambda *args: attempted_hashes.append(args[-1]) or prefixes(*args),
    )
    trie = prefix_trie(
        conversations(spark, rows),
        graft_by_family(10),
        SequenceHash(lanes=1, prime=1009),
    )
    assert_same_rows(collect_nodes(trie), list(reference_trie(rows, 10)))
    assert len(attempted_hashes) > 1


def test_sequence_hash_is_a_noncommutative_monoid(spark):
    monoid = SequenceHash()
    items = spark.range(1).select(
        *(monoid.of_item(F.lit(name), F.lit(2)).alias(name) for name in "abc")
    )
    a, b, c = map(F.col, "abc")
    pairs = items.withColumns(
        {
            "ab": monoid.combine(a, b),
            "ba": monoid.combine(b, a),
            "bc": monoid.combine(b, c),
        }
    )
    is_associative = monoid.combine(F.col("ab"), c) == monoid.combine(a, F.col("bc"))
    assert all(
        pairs.select(
            is_associative,
            F.expr("ab != ba"),
            monoid.combine(monoid.identity(), a) == a,
        ).first()
    )


def test_with_turns_adds_role_and_text_to_nodes(spark):
    turns_df = conversations(
        spark, [(1, 0, "user", "hi"), (1, 1, None, "yes"), (2, 0, "user", "hi")]
    )
    actual = collect_sorted_rows(
        with_turns(prefix_trie(turns_df), turns_df), "depth", "n_convs", "role", "text"
    )
    assert actual == [(0, 2, None, None), (1, 2, "user", "hi"), (2, 1, "", "yes")]


def test_empty_table(spark):
    trie = prefix_trie(conversations(spark, []), graft_by_family(100))
    assert trie.isEmpty() and [dtype for _, dtype in trie.dtypes] == ["bigint"] * 7 + [
        "string",
        "binary",
    ]
