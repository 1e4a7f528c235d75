from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglode.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents, random_text
from tests.support import collect_sorted_rows, rows_shuffled

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTED_MIX_SETTINGS = MixSettings(weights=(1, 2, 3))
CORPUS = [
    *((doc_id, random_text(doc_id % 300, doc_id), "hot") for doc_id in range(600)),
    *(
        (
            doc_id,
            random_text(doc_id % 700, doc_id),
            ["B", "a", "￿", "😀", None][doc_id % 5],
        )
        for doc_id in range(600, 890)
    ),
    *((doc_id, text, "") for doc_id, text in edge_case_documents("some words")),
    *[(1000, random_text(200, 1), "same")] * 300,
    (1001, "tiny source", "tiny"),
    (1002, None, "wordless"),
]


def test_each_source_is_within_half_a_document_of_target(spark, both_plans):
    plan = plan_mix(
        documents(spark, CORPUS, SOURCE_DOCUMENTS_SCHEMA), WEIGHTED_MIX_SETTINGS
    ).collect()
    doc_sizes = [
        (doc_id, len(brute_force.split_on_whitespace(text)), source)
        for doc_id, text, source in CORPUS
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        doc_sizes
    )
    source_names = [*sorted({source for *_, source in CORPUS} - {None}), None]
    source_sizes = {
        name: sum(size for _, size, source in doc_sizes if source == name)
        for name in source_names
    }
    targets = brute_force.mix_targets(
        source_sizes, {name: i % 3 + 1 for i, name in enumerate(source_names)}
    )
    assert targets["tiny"] == 6 and sum(targets.values()) == pytest.approx(
        sum(source_sizes.values())
    )
    for name in source_names:
        rows = [row for row in plan if row.source == name]
        assert all(
            row.source_size == source_sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[name])
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.copies <= 3
            and row.copies - targets[name] // (source_sizes[name] or 1) in (0, 1)
            for row in rows
        )


def test_mix_matches_plan_regardless_of_row_order(spark, both_plans):
    planned_copies = Counter()
    for row in plan_mix(
        documents(spark, CORPUS, SOURCE_DOCUMENTS_SCHEMA), WEIGHTED_MIX_SETTINGS
    ).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    docs = documents(spark, CORPUS[::-1], SOURCE_DOCUMENTS_SCHEMA, partitions=5)
    mixed_df = mix_sources(docs, WEIGHTED_MIX_SETTINGS)
    assert (
        mixed_df.columns == docs.columns
        and Counter(collect_sorted_rows(mixed_df, "doc_id", "source"))
        == +planned_copies
    )


def test_mix_does_not_shuffle_documents(spark):
    docs = spark.range(500, numPartitions=3).selectExpr(
        "id AS doc_id",
        "repeat('word ', id % 40) AS text",
        "string(id % 4) AS source",
        "id % 7 AS rank",
    )
    mixed_df = mix_sources(docs, WEIGHTED_MIX_SETTINGS, F.col("rank"))
    planned_copies = dict(
        collect_sorted_rows(
            plan_mix(docs, WEIGHTED_MIX_SETTINGS, F.col("rank")).where("copies > 0"),
            "doc_id",
            "copies",
        )
    )
    assert (
        Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
        and rows_shuffled(mixed_df) == 0
    )


def test_inclusion_probability_is_proportional_to_priority_and_capped_at_one(spark):
    rows = [
        (doc_id, "word", "only", [1.0, 3.0, 50.0, None][doc_id % 4])
        for doc_id in range(8000)
    ]
    docs = documents(
        spark,
        [*rows, (8000, "word", "unwanted", 1.0)],
        f"{SOURCE_DOCUMENTS_SCHEMA}, quality double",
    )
    samples = []
    for seed in range(2):
        plan = plan_mix(
            docs, MixSettings({"only": 1}, budget=0.45, seed=seed), F.col("quality")
        )
        samples.append(
            np.array(
                [copies for _, copies in collect_sorted_rows(plan, "doc_id", "copies")]
            )
        )
        assert samples[-1].sum() == 3600
        assert samples[-1][:8000].reshape(-1, 4).mean(axis=0) == pytest.approx(
            [0.2, 0.6, 1, 0], abs=0.03
        )
    assert (samples[0] != samples[1]).any()


@pytest.mark.parametrize("operator", [plan_mix, mix_sources])
def test_empty_table(spark, operator):
    assert (
        operator(
            documents(spark, [], SOURCE_DOCUMENTS_SCHEMA), WEIGHTED_MIX_SETTINGS
        ).collect()
        == []
    )


def test_sample_matches_reference_pareto_sampling(spark):
    sizes = [2 ** (doc_id % 8) for doc_id in range(200)]
    docs = documents(
        spark,
        [
            (doc_id, random_text(size, doc_id), "web")
            for doc_id, size in enumerate(sizes)
        ],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    hashes = collect_sorted_rows(
        docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("bits"))
    )
    uniform_draws = [((bits % 2**64 >> 12) + 0.5) / 2**52 for _, bits in hashes]
    target, low, high = 0.8 * sum(sizes), 0.0, 1.0
    for _ in range(60):
        scale = (low + high) / 2
        low, high = (
            (scale, high)
            if sum(size * min(1, scale * size) for size in sizes) < target
            else (low, scale)
        )
    inclusion_probs = [min(1, scale * size) for size in sizes]
    sort_keys = [
        (draw / (1 - draw) * (1 - prob) / prob, draw)
        for draw, prob in zip(uniform_draws, inclusion_probs)
    ]
    expected, cumulative_words = [], 0
    for doc_id in sorted(range(200), key=sort_keys.__getitem__):
        expected.append((doc_id, int(cumulative_words + sizes[doc_id] / 2 < target)))
        cumulative_words += sizes[doc_id]
    assert collect_sorted_rows(
        plan_mix(docs, MixSettings([1], budget=0.8)), "doc_id", "copies"
    ) == sorted(expected)
