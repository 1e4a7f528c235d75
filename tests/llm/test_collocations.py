"""Compare phrase counts and collocations with a reference implementation. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from loglode.llm.phrases import collocations
from loglode.llm.phrases.blocks import Block, encode_block
from loglode.llm.phrases.collocations import CollocationRule, mine_collocations
from loglode.llm.phrases.counting import CountingLayout, PhraseCounts, count_phrases
from loglode.operators.core.snapshots import snapshot
from tests.llm.corpora import documents, edge_case_documents, random_text
from tests.support import collect_sorted_rows, table

SCHEMA = "doc_id long, text string, lang string"
COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
]


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(length)))
                )
    return counts


def reference_collocations(rows, rule):
    for lang, counts in reference_ngram_counts(rows, rule.max_words).items():
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= rule.min_count
        }
        fragments = {
            ngram[start:stop]
            for ngram, count in candidates.items()
            for start in range(len(ngram))
            for stop in range(start + 2, len(ngram) + (start > 0))
            if 100 * count >= rule.fragment_percent * counts[ngram[start:stop]]
        }
        scored = []
        for words in candidates.keys() - fragments:
            splits = (
                (i, counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
            )
            score, _, left_count, right_count = min(
                (2_000_000 * counts[words] // (a + b), i, a, b) for i, a, b in splits
            )
            scored.append(
                (
                    -score,
                    -counts[words],
                    " ".join(words).encode(),
                    left_count,
                    right_count,
                )
            )
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: rule.top], 1
        ):
            yield lang, rank, phrase.decode(), -count, left_count, right_count, n_words, -score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    terms = [
        "New York",
        "new york city",
        "É",
        "é",
        "😀",
        "￮",
        "a b",
        "la la la",
        "the",
        "of",
        "x\0y",
        *"abcd",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v", "?!"]
    texts = (
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(40))
        for _ in range(90)
    )
    random_rows = [
        (doc_id, text, rng.choice(["en", "de", None, "und", ""]))
        for doc_id, text in enumerate(texts)
    ]
    return (
        random_rows
        + [(*row, "en") for row in edge_case_documents("new york " * 9)]
        + [(906, " . ", "fr")]
    )


@pytest.mark.parametrize(
    "rule", [CollocationRule(min_count=3, top=40), CollocationRule(5, 2, 60, None)]
)
def test_collocations_match_reference(spark, both_plans, rows, rule):
    docs_df = documents(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS block", "2 AS phrase", "3 AS length"
    )
    result_df = mine_collocations(docs_df, rule)
    assert result_df.columns == COLUMNS and collect_sorted_rows(result_df) == sorted(
        reference_collocations(rows, rule)
    )


@pytest.mark.parametrize(
    "layout",
    [CountingLayout(900, 400), CountingLayout(2000, 50, fingerprint_bits=3)],
    ids=["small", "colliding"],
)
def test_counts_are_independent_of_layout_and_hash_collisions(spark, rows, layout):
    counts = reference_ngram_counts(rows[:90], 3)
    expected = [
        (lang, " ".join(words), len(words), n)
        for lang in counts
        for words, n in counts[lang].items()
        if n > 3
    ]
    assert collect_sorted_rows(
        count_phrases(documents(spark, rows[:90], SCHEMA), 3, 4, layout).phrases.df
    ) == sorted(expected)


def test_finds_phrase_occurring_at_most_once_per_block(spark):
    sparse_rows = [
        (doc_id, f"{random_text(20, doc_id, 10**6)} rare pair", "en")
        for doc_id in range(30)
    ]
    result_df = mine_collocations(
        documents(spark, sparse_rows, SCHEMA), layout=CountingLayout(block_bytes=1)
    )
    assert collect_sorted_rows(result_df) == [
        ("en", 1, "rare pair", 30, 30, 30, 660, 1_000_000)
    ]


def test_fingerprint_depends_only_on_words_order_and_language():
    def get_fingerprints(text, lang="en"):
        return (
            Block.decode(
                encode_block(pa.record_batch({"lang": [lang], "text": [text]})), 0
            )
            .fingerprints(2)
            .tolist()
        )

    [fingerprint] = get_fingerprints("one two")
    assert get_fingerprints("x y z ONE \t two w").index(fingerprint) == 3
    assert fingerprint not in get_fingerprints("two one") + get_fingerprints(
        "one two", "de"
    ) + get_fingerprints("one")


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**62 + 3
    phrases = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    counts = PhraseCounts(
        snapshot(
            table(spark, phrases, "lang string, phrase string, length int, count long")
        ),
        snapshot(table(spark, [("en", left_count)], "lang string, n_words long")),
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert mine_collocations(None).first().score == 2_000_000 * phrase_count // (
        left_count + right_count
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "en")]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_collocations(spark, rows):
    result_df = mine_collocations(documents(spark, rows, SCHEMA))
    assert result_df.columns == COLUMNS and result_df.isEmpty()
