"""Test SimHash fingerprints and components against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from loglode.llm.similarity.multi_index import find_hamming_matches
from loglode.llm.similarity.simhash import (
    SimHashSettings,
    drop_simhash_duplicates,
    simhash_components,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows, table


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(1, len(words) - shingle_size + 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(rows, settings=SimHashSettings()):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text, settings.shingle)) for doc_id, text in rows
    ]
    components = {fingerprint: {fingerprint} for _, fingerprint in doc_fingerprints}
    for a, b in combinations(components, 2):
        if hamming_distance(a, b) <= settings.radius:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        replace_random_words(random_text(400, seed % 4), seed // 4, seed)
        for seed in range(60)
    ]
    short_texts = [
        "One",
        "one\ttwo",
        "ONE  two\n",
        "É",
        "é",
        "a b c",
        "a b c d",
        "a b c",
        "x " * 50,
    ]
    return (
        list(enumerate(near_duplicates + short_texts))
        + edge_case_documents(random_text(400, 1))
        + [(None, "alone without an id")]
    )


@pytest.mark.parametrize(
    "settings", [SimHashSettings(), SimHashSettings(shingle=2, radius=5, bucket_size=4)]
)
def test_components_match_brute_force(spark, both_plans, rows, settings):
    expected = list(reference_components(rows, settings))
    docs = documents(spark, rows).selectExpr("*", "1 AS fingerprint", "2 AS root")
    assert_same_rows(simhash_components(docs, settings).collect(), expected)
    assert len({component for *_, component in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


@pytest.mark.parametrize(
    "radius, bucket_size", [(0, 256), (1, 256), (2, 8), (3, 256), (3, 6), (4, 40)]
)
def test_finds_all_pairs_in_oversized_buckets(spark, radius, bucket_size):
    rng = random.Random(radius)
    center = rng.getrandbits(64)
    flippable_bits = [0, 63, *rng.sample(range(1, 63), 18)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(7)))
        for _ in range(500)
    )
    fingerprints = sorted(
        {to_signed_int64(center ^ mask) for mask in flip_masks} | {0, -1, 1, -(2**63)}
    )
    matches = find_hamming_matches(
        table(spark, zip(fingerprints), "fingerprint long"), radius, bucket_size
    ).collect()
    actual_pairs = {
        tuple(sorted((row.fingerprint, other)))
        for row in matches
        for other in row.matches
    }
    assert actual_pairs == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    }
    assert all(len(row.matches) <= bucket_size for row in matches)


def test_shingle_hash_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, "just three wörds")])
    assert (
        simhash_components(docs).first().fingerprint
        == docs.select(F.xxhash64("text")).first()[0]
    )


def test_dedup_keeps_lowest_doc_id_per_component(spark, rows):
    docs = documents(spark, rows)
    deduped_df = drop_simhash_duplicates(docs)
    expected = [
        row
        for row, (doc_id, _, component) in zip(rows, reference_components(rows))
        if doc_id == component
    ]
    assert deduped_df.columns == docs.columns
    assert_same_rows(collect_sorted_rows(deduped_df, "doc_id", "text"), expected)


def test_empty_table(spark):
    components = simhash_components(documents(spark, []))
    assert (
        components.columns == ["doc_id", "fingerprint", "component_id"]
        and components.isEmpty()
    )
