import math

import numpy as np
import pytest

from loglode.llm.similarity.top_k import Tiling, exact_top_k
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_sorted_rows

WHOLE = "vec_id long, vector array<long>"
REAL = "vec_id long, vector array<double>"


def best(queries, corpus, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "tiling",
    [Tiling(), Tiling(20, 150, fan_in=2)],
    ids=["few tiles", "a deep merge tree"],
)
def test_top_k_with_ties_and_duplicates_matches_brute_force(spark, tiling):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (300, 4)).tolist()))
    rows += [
        *((vec_id, [2, 2, 2, 2]) for vec_id in range(300, 450)),
        rows[0],
        (1000, []),
        (1020, [9]),
    ]
    vectors_df = documents(spark, rows, WHOLE)
    top_k_df = exact_top_k(
        vectors_df.where("vec_id % 20 = 0"),
        vectors_df,
        5,
        skip_own_id=True,
        tiling=tiling,
    )
    assert_same_rows(
        top_k_df.collect(),
        list(best([row for row in rows if row[0] % 20 == 0], rows, 5)),
    )


def test_skips_invalid_rows_and_does_not_pad_results_to_k(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [2.0, -0.25]),
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    top_k_df = exact_top_k(
        documents(spark, rows, REAL), documents(spark, rows, REAL), 5
    )
    assert collect_sorted_rows(top_k_df) == [
        (1, 1, 1, 1.25),
        (1, 2, 2, 0.75),
        (2, 1, 2, 4.0625),
        (2, 2, 1, 0.75),
    ]


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    corpus = documents(
        spark,
        [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0]), (4, [-(2**62), 0])],
        WHOLE,
    )
    top_k_df = exact_top_k(documents(spark, [(0, [2**30, 1])], WHOLE), corpus, 4)
    assert collect_sorted_rows(top_k_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
        (0, 4, 4, 1 - 2**63),
    ]


@pytest.mark.parametrize(
    "queries, corpus",
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_candidate_pairs(spark, queries, corpus):
    assert (
        exact_top_k(
            documents(spark, queries, WHOLE), documents(spark, corpus, WHOLE), 3, True
        ).collect()
        == []
    )
