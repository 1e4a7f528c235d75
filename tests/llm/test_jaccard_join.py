import math
import random

import numpy as np
import pyarrow as pa
import pytest

from loglode.llm.similarity import jaccard_join
from loglode.llm.similarity.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from loglode.llm.similarity.minhash import (
    JaccardSettings,
    probability_above_threshold,
    minhash_signatures,
    prune_candidate_pairs,
)
from loglode.llm.similarity.prefix_filter import find_prefix_families
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows, table

BASE_TEXT = random_text(200, "base")
NEAR_DUPLICATES = [
    (doc_id, replace_random_words(BASE_TEXT, doc_id % 6, doc_id))
    for doc_id in range(1, 90)
]
CORPUS = [
    *NEAR_DUPLICATES,
    *(
        (doc_id, f"{random_text(80, doc_id)} {random_text(120, 'shared')}")
        for doc_id in range(100, 120)
    ),
    (200, "a b c d e f g h"),
    (201, "a b c d e f g h i"),
    (202, "Short\ttext"),
    (203, "short text "),
    (204, "short text too"),
    (205, random_text(60_000, 905)),
    *edge_case_documents(BASE_TEXT),
]


@pytest.mark.parametrize(
    "block_bytes", [2 << 20, 50_000], ids=["one block", "many blocks"]
)
def test_classes_and_link_counts_match_brute_force(spark, block_bytes):
    actual = near_duplicate_classes(
        documents(spark, CORPUS), block_bytes=block_bytes
    ).collect()
    assert_same_rows(actual, list(brute_force.near_duplicate_classes(CORPUS)))
    assert {
        (201, 200, 1, 2),
        (203, 202, 1, 2),
        (901, 901, 0, 1),
        (905, 205, 1, 2),
    } <= set(map(tuple, actual))


def test_returns_each_pair_once_with_exact_similarity(spark):
    rows = [row for row in NEAR_DUPLICATES if row[0] % 6]
    expected = brute_force.find_jaccard_pairs(rows, ngram=3, threshold=0.85)
    pairs_df = find_similar_pairs(
        documents(spark, rows),
        JaccardSettings(ngram=3, threshold=0.85),
        block_bytes=80_000,
    )
    assert_same_rows(
        pairs_df.collect(),
        [
            (rows[i][0], rows[j][0], similarity)
            for (i, j), similarity in expected.items()
        ],
    )


def test_deduplication_keeps_one_row_per_class(spark, both_plans):
    docs_df = documents(
        spark, [*NEAR_DUPLICATES[:4], (7, "alone"), *edge_case_documents(BASE_TEXT)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        7,
        900,
        901,
        902,
        903,
        904,
        905,
    ]


@pytest.mark.parametrize("operator", [near_duplicate_classes, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    assert probability_above_threshold(0.8, 20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


def test_false_negative_rate_at_threshold_is_negligible():
    settings = JaccardSettings()
    prune_probability = sum(
        math.comb(num_hashes, matches) * 0.8**matches * 0.2 ** (num_hashes - matches)
        for num_hashes, min_matches in settings.least_matches.items()
        for matches in range(min_matches)
    )
    assert prune_probability + (1 - 0.8**settings.band_hashes) ** settings.bands < 3e-6


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    texts = [
        BASE_TEXT,
        *(replace_random_words(BASE_TEXT, 2, seed) for seed in range(20)),
        *(replace_random_words(BASE_TEXT, 30, seed) for seed in range(20)),
    ]
    signatures = minhash_signatures(pa.array(texts), JaccardSettings())
    assert prune_candidate_pairs(
        signatures, np.zeros(40, int), np.arange(1, 41), JaccardSettings()
    ).tolist() == list(range(20))


def test_prefix_filter_keeps_similar_texts_in_same_family(spark):
    rng = random.Random(0)
    rows = [
        (
            node,
            f"{random_text(40, node % 3)} {random_text(rng.randrange(25), node % 50)}",
        )
        for node in range(200)
    ]
    families_df = find_prefix_families(
        table(spark, rows, "node long, text string"), JaccardSettings()
    )
    families_by_node = {row.node: row for row in families_df.collect()}
    similar_pairs = brute_force.find_jaccard_pairs(rows)
    assert 0.8 in similar_pairs.values() and len(families_by_node) < len(rows)
    for left, right in (map(families_by_node.get, pair) for pair in similar_pairs):
        assert left.family == right.family and (left.is_active or right.is_active)


def test_shared_template_does_not_inflate_shuffle_size(spark, monkeypatch):
    row_counts = []
    original_search = jaccard_join._search
    monkeypatch.setattr(
        jaccard_join,
        "_search",
        lambda *args: row_counts.append(args[0].count()) or original_search(*args),
    )
    for num_pages in 500, 2000:
        rows = [
            (
                page,
                f"{random_text(120, 'template')} {random_text(20 + page % 21, page)}",
            )
            for page in range(num_pages)
        ]
        near_duplicates = [
            (num_pages + page, f"{text} again") for page, text in rows[::50]
        ]
        pairs_df = find_similar_pairs(
            documents(spark, rows + near_duplicates), block_bytes=100_000
        )
        assert collect_sorted_rows(pairs_df, "left_id", "right_id") == [
            (page, num_pages + page) for page in range(0, num_pages, 50)
        ]
    assert row_counts[1] <= 6 * row_counts[0] and row_counts[1] < 4 * 2000
