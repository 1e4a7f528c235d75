from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglode.llm.common.documents import select_keyed_texts
from loglode.llm.repeats.byte_dedup import remove_repeated_bytes
from loglode.llm.repeats.candidates import GroupLimits, find_candidates
from loglode.llm.repeats.segments import WindowConfig, find_segments
from loglode.llm.repeats.suffix_array import compute_permuted_lcp, build_suffix_array
from loglode.llm.repeats.suffix_trees import Subtrees, partition_by_prefix
from loglode.llm.repeats.word_dedup import remove_repeated_words
from loglode.operators.core.workspace import Workspace
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tests.support import collect_sorted_rows, table

PASSAGE = random_text(120, "passage")
TIGHT_LIMITS = GroupLimits(busy=3, crowded=4)
PARAMETRIZE_LIMITS = pytest.mark.parametrize(
    "limits", [GroupLimits(), TIGHT_LIMITS], ids=["roomy", "tight"]
)

CORPUS = [
    *(
        (doc_id, f"{random_text(40, doc_id)} {PASSAGE}\n{random_text(40, -doc_id)}")
        for doc_id in range(1, 25)
    ),
    *(
        (doc_id, replace_random_words(random_text(400, "base"), 3, doc_id))
        for doc_id in range(30, 45)
    ),
    *((doc_id, random_text(300, doc_id, vocabulary=2)) for doc_id in range(50, 54)),
    (60, "a" * 3000),
    (61, "la " * 700),
    (62, "la\t" * 50),
    (63, f"{random_text(90, 'twice')} and again {random_text(90, 'twice')}"),
    *edge_case_documents(PASSAGE),
]


def get_spans(row):
    return [tuple(span) for span in row.spans]


@settings(deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.integers(1, 5))
def test_suffix_array_and_lcp_match_brute_force(symbols, copies):
    text = [*symbols * copies, 0]
    suffix_array = build_suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    plcp, predecessors = compute_permuted_lcp(np.array(text, np.uint16), suffix_array)
    assert plcp.tolist() == [
        len(commonprefix([text[start:], text[prev_start:]]))
        for start, prev_start in enumerate(predecessors)
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=8), min_size=1, max_size=30),
    st.integers(0, 9),
)
def test_strings_share_a_node_iff_they_share_a_prefix(strings, depth):
    stops = np.cumsum([len(string) for string in strings])
    symbols = np.array([symbol for string in strings for symbol in string] + [0])
    nodes = Subtrees.build(
        symbols, stops - [len(string) for string in strings], stops
    ).nodes_at(depth)
    for i, left in enumerate(strings):
        for j, right in enumerate(strings[:i]):
            assert (nodes[i] == nodes[j]) == (len(commonprefix([left, right])) >= depth)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=6), st.integers(1, 8))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_length
):
    data, anchors, starts = "".join(texts), {}, []
    symbols = WindowConfig(8, of_words=False).symbols(pa.array(texts))
    for _, first, last, anchor_pos, anchor in zip(
        *find_segments(symbols, 8, anchor_length)
    ):
        starts += range(first, last + 1)
        for start in range(first, last + 1):
            assert anchors.setdefault(
                data[start : start + 8], (anchor, anchor_pos - start)
            ) == (anchor, anchor_pos - start)
    assert starts == [
        start
        for begin, end in zip(symbols.bounds, symbols.bounds[1:])
        for start in range(begin, end - 7)
    ]


@PARAMETRIZE_LIMITS
@pytest.mark.parametrize("length", [400, 37])
def test_byte_dedup_matches_brute_force(spark, length, limits):
    actual = remove_repeated_bytes(
        documents(spark, CORPUS), length, shard_bytes=20_000, limits=limits
    ).collect()
    assert Counter(
        str((row.doc_id, get_spans(row), row.kept_bytes)) for row in actual
    ) == Counter(map(str, brute_force.repeated_bytes(CORPUS, length)))
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in actual)


def test_byte_dedup_respects_min_length_and_document_boundaries(spark):
    rows = [
        (1, "<1234567>"),
        (2, "[1234567]"),
        (3, "abcd"),
        (4, "efgh"),
        (5, "abcdefgh"),
        (6, "xéZYXWVUé!"),
        (7, "ĩZYXWVUè"),
    ]
    actual = {
        row.doc_id: row
        for row in remove_repeated_bytes(
            documents(spark, rows, partitions=1), 8
        ).collect()
    }
    assert [actual[doc_id].n_removed for doc_id, _ in rows] == [0, 0, 0, 0, 0, 8, 8]
    assert (actual[6].kept_bytes, actual[6].text, actual[1].text) == (
        b"x\xc3\xa9!",
        "x!",
        "<1234567>",
    )


@PARAMETRIZE_LIMITS
@pytest.mark.parametrize("length", [50, 9])
def test_word_dedup_matches_brute_force(spark, length, limits):
    actual = remove_repeated_words(
        documents(spark, CORPUS), length, limits.crowded, limits
    ).collect()
    assert Counter(
        str((row.doc_id, get_spans(row), brute_force.split_on_whitespace(row.text)))
        for row in actual
    ) == Counter(map(str, brute_force.repeated_words(CORPUS, length)))
    assert all(
        row.n_words - row.n_removed == len(brute_force.split_on_whitespace(row.text))
        for row in actual
    )


def test_word_dedup_keeps_first_occurrence_and_preserves_whitespace(spark, at_scale):
    rows = [(2, "Intro:\n\ta  b\nc\nthe end\n"), (1, "a b c"), (3, "A b c")]
    deduped_texts = {
        row.doc_id: row.text
        for row in remove_repeated_words(documents(spark, rows), 3).collect()
    }
    assert deduped_texts == {1: "a b c", 2: "Intro:\n\tthe end\n", 3: "A b c"}


def test_passage_in_every_document_does_not_exceed_group_limit(spark):
    rows = [
        (doc_id, f"{random_text(60, doc_id)} {PASSAGE} {random_text(60, -doc_id)}")
        for doc_id in range(1, 300)
    ]
    with Workspace(spark, "test") as workspace:
        candidates = find_candidates(
            select_keyed_texts(documents(spark, rows)),
            WindowConfig(50, True),
            GroupLimits(8, 8),
            workspace,
            False,
        )
        assert candidates.pieces.groupBy("group").count().where("count > 8").isEmpty()


def test_long_periodic_text_produces_few_candidates(spark):
    docs = documents(spark, [(1, "ha " * 300_000), (2, "oh " + "ha " * 300_000)])
    with Workspace(spark, "test") as workspace:
        candidates = find_candidates(
            select_keyed_texts(docs),
            WindowConfig(400, False),
            GroupLimits(),
            workspace,
            True,
        )
        assert candidates.copies.count() < 100
    assert collect_sorted_rows(remove_repeated_bytes(docs), "doc_id", "text") == [
        (1, ""),
        (2, "oh"),
    ]
    assert collect_sorted_rows(remove_repeated_words(docs), "doc_id", "n_removed") == [
        (1, 0),
        (2, 300_000),
    ]


def test_partition_by_prefix_uses_shortest_prefix_within_capacity(spark):
    words_df = table(
        spark,
        [(word,) for word in ["aaa", "aab", "aac", "aba", "abb", "baa", "bba"]],
        "word string",
    )
    partitioned_df = partition_by_prefix(
        words_df, [F.substring("word", 1, length) for length in (1, 2, 3)], capacity=2
    )
    assert sorted(row.subtree for row in partitioned_df.collect()) == [
        "aaa",
        "aab",
        "aac",
        "ab",
        "ab",
        "b",
        "b",
    ]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
