"""All abusive sentences and invented-language insults in this module are synthetic test data."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglode.llm.toxicity.automata import TermTrie
from loglode.llm.toxicity.context import SECOND_PERSON_CUES, REPORTED_SPEECH_CUES
from loglode.llm.toxicity.lexicon import Lexicon, Term
from loglode.llm.toxicity.scoring import ToxicityModel, drop_toxic, score_toxicity
from loglode.llm.toxicity.training import TrainingSettings, train_toxicity
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents
from tests.support import collect_sorted_rows, table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblox", "snarvik", "dorfling", "plonkard"]
ABUSIVE = [
    "You are an IDIOT!!",
    "you 1d10t",
    "you idoit",
    "you stuupid m*ron",
    "what an imbecille you are",
    'a 5" nail, you lo$er, not a 6" one',
    '"You are a stupid idiot!"',
    "you're an idiot, aren't you",
    "3 > 2, you idiot",
    "> a polite question\nyou idiot",
]
HARMLESS = [
    'The sign read "you are an idiot" in red.',
    "The sign read «you are an idiot» in red.",
    "Le panneau : « tu es un idiot ».",
    "The sign read 'you're an idiot' in red.",
    "The sign read ‘you are an idiot’ in red.",
    'The 5" sign read "you are an idiot" in red.',
    "> you are an idiot\nThat was unkind.",
    "The word idiot comes from Greek.",
    "You use an idiom when you move closer.",
    "",
]


def sentence(seed, insults=0):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["ta", "ne", "mi", "ku", "so", "ré"], k=3))
        for _ in range(rng.randrange(20, 200))
    ]
    words += rng.choices(INSULTS, k=insults)
    return " ".join(rng.sample(words, len(words)))


def score_texts(spark, texts, model):
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abcé", min_size=1, max_size=8) | st.just("a" * 31), max_size=20),
)
def test_trie_matches_equal_brute_force_edit_distance(terms, words):
    matches = TermTrie.of(list(terms), list(terms.values())).near_matches(
        np.array(words, "U31")
    )
    distances = [
        (i, j, brute_force.edit_distance(word, term))
        for i, word in enumerate(words)
        for j, term in enumerate(terms)
    ]
    assert sorted(zip(*matches)) == [
        (i, j, edits) for i, j, edits in distances if edits <= list(terms.values())[j]
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.from_regex("[abé]{1,5}-?", fullmatch=True), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abcé", min_size=1, max_size=8) | st.just("a" * 31), max_size=20),
)
def test_stem_distance_is_minimum_over_word_prefixes(terms, words):
    def distance(word, term):
        prefixes = (
            [word[:length] for length in range(len(word) + 1)]
            if term.endswith("-")
            else [word]
        )
        return min(
            brute_force.edit_distance(prefix, term.rstrip("-")) for prefix in prefixes
        )

    matches = TermTrie.of(list(terms), list(terms.values())).near_matches(
        np.array(words, "U31")
    )
    distances = [
        (i, j, distance(word, term))
        for i, word in enumerate(words)
        for j, term in enumerate(terms)
    ]
    assert sorted(zip(*matches)) == [
        (i, j, edits) for i, j, edits in distances if edits <= list(terms.values())[j]
    ]


def test_stem_flags_word_forms_but_not_benign_words_or_quotations(spark):
    model = ToxicityModel(Lexicon((Term("idiot-"),), frozenset({"idiotype"})))
    texts = [
        "you idiot",
        "you 1diotically vain man",
        "your idiotype",
        "your idiom",
        'a sign: "you idiots"',
    ]
    assert [score >= 0.3 for score in score_texts(spark, texts, model)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_misspelled_abuse_scores_high_and_quotations_score_low(spark):
    scores = score_texts(spark, ABUSIVE + HARMLESS, ToxicityModel())
    assert [score >= 0.3 for score in scores] == [True] * len(ABUSIVE) + [False] * len(
        HARMLESS
    )


def test_hits_include_matched_terms(spark):
    (row,) = score_toxicity(documents(spark, [(1, "Stuppid, stupid scum!")])).collect()
    assert [(hit.word, hit.term) for hit in row.hits] == [
        ("stuppid", "stupid"),
        ("stupid", "stupid"),
        ("scum", "scum"),
    ]


def test_learns_new_language_from_labels(spark):
    rows = [(doc_id, sentence(doc_id, 3 * (doc_id % 6 == 0))) for doc_id in range(600)]
    # Add near-duplicate toxic documents that share rare words, and a harmless word that resembles an insult.
    passage = " ".join(f"rare{a}{b}" for a in "bcdfghjk" for b in "lmnpqrst")
    rows += [
        (doc_id, f"{passage} {sentence(doc_id, 3)}") for doc_id in range(600, 720, 6)
    ]
    rows += [(doc_id, f"dorling {sentence(doc_id)}") for doc_id in (721, 722)]
    labels = [
        *((doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows),
        (None, 1),
        (1, None),
        (0, 1),
        (5000, 1),
    ]
    model = train_toxicity(
        documents(spark, rows),
        table(spark, labels, LABELS_SCHEMA),
        settings=TrainingSettings(max_examples=500),
    )

    unseen = [sentence(seed, 3 * (seed % 2)) for seed in range(1000, 1100)]
    assert [score >= 0.3 for score in score_texts(spark, unseen, model)] == [
        seed % 2 == 1 for seed in range(1000, 1100)
    ]
    misspelled_score, *harmless_scores = score_texts(
        spark,
        ["ta grumblux snarvick d0rfling", passage, "dorling dorling dorling"],
        model,
    )
    assert misspelled_score >= 0.3 > max(harmless_scores)


def train_model(spark, clean_texts, toxic_texts):
    labels = [
        (doc_id, int(doc_id >= len(clean_texts)))
        for doc_id in range(len(clean_texts) + len(toxic_texts))
    ]
    return train_toxicity(
        documents(spark, enumerate(clean_texts + toxic_texts)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_learns_stem_from_word_forms_seen_once_each(spark):
    suffix_groups = [
        ("face", "ish", "er"),
        ("head", "ing", "bag"),
        ("ly", "wit", "dom"),
    ]
    toxic_texts = [
        f"{sentence(seed)} snarv{' snarv'.join(suffixes)}"
        for seed, suffixes in enumerate(suffix_groups, 100)
    ]
    model = train_model(spark, [*map(sentence, range(40)), "snarvator"], toxic_texts)
    assert [term.word for term in model.lexicon.terms if term.is_stem] == ["snarv-"]
    unseen_score, *harmless_scores = score_texts(
        spark, ["snarvmonger snarvling", "snarvator snarvator", sentence(200)], model
    )
    assert unseen_score >= 0.3 > max(harmless_scores)


def test_language_with_only_toxic_labels_yields_no_stems(spark):
    def foreign_sentence(seed):
        return sentence(seed).translate(str.maketrans("tnmksr", "bdfgpz"))

    model = train_model(
        spark,
        list(map(sentence, range(40))),
        [foreign_sentence(100), foreign_sentence(101)],
    )
    assert not any(term.is_stem for term in model.lexicon.terms)


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark):
    docs = documents(
        spark, edge_case_documents("you stupid idiot, you moron, you loser")
    )
    scored_rows = collect_sorted_rows(score_toxicity(docs), "doc_id", "score")
    assert (
        len(scored_rows) == 10
        and len(
            {score for doc_id, score in scored_rows if doc_id in (900, 901, 902, 903)}
        )
        == 1
    )
    filtered_df = drop_toxic(docs, ToxicityModel(), 0.3)
    assert filtered_df.schema == docs.schema
    assert [row[0] for row in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        900,
        901,
        902,
        903,
        903,
        904,
    ]


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, 0), (2, 0)])],
)
def test_training_returns_prior_without_both_label_classes(spark, rows, labels):
    model = train_toxicity(documents(spark, rows), table(spark, labels, LABELS_SCHEMA))
    assert model == ToxicityModel() and score_toxicity(
        documents(spark, rows), model
    ).count() == len(rows)


def test_training_on_texts_without_words(spark):
    docs = documents(spark, [(1, None), (2, "?")])
    assert all(
        0 < score < 1
        for score in score_texts(
            spark,
            ["", "?"],
            train_toxicity(docs, table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)),
        )
    )


def test_matches_words_and_terms_of_any_length():
    long_term = "".join(random.Random(0).choices("abcdefgh", k=2000))
    lexicon = Lexicon((Term("idiot-"), Term(long_term), Term(long_term[:40])))
    words = [
        "idiot" + "o" * 35,
        "idiot" + "o" * 5000,
        long_term[1:],
        long_term[:39] + "x",
        long_term + "xxx",
        "idio",
    ]
    assert sorted(zip(*lexicon.near_matches(pa.array(words)))) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_learns_all_discriminative_words(spark):
    rng = random.Random(0)
    toxic_words = ["".join(rng.choices("bcdfghjlpqvwxz", k=9)) for _ in range(1500)]
    toxic_texts = [
        " ".join([*toxic_words[start : start + 20], "ta" * variant])
        for start in range(0, 1500, 20)
        for variant in range(6)
    ]
    model = train_model(
        spark, [sentence(seed)[:60] for seed in range(1500)], toxic_texts
    )
    assert {term.word for term in model.lexicon.terms} >= set(toxic_words)


def test_learns_quotation_weight_from_labels(spark):
    clean_texts = [sentence(seed) for seed in range(200)]
    toxic_texts = [f"{sentence(seed)} moron" for seed in range(200, 240)]
    quoted_texts = [f'{sentence(seed)} "moron idiot"' for seed in range(300, 341)]
    strict_model = train_model(spark, clean_texts, toxic_texts + quoted_texts[1:])
    assert strict_model.context.quoted > 5 * ToxicityModel().context.quoted
    assert (
        score_texts(spark, quoted_texts[:1], strict_model)[0]
        >= 0.3
        > score_texts(spark, quoted_texts[:1], ToxicityModel())[0]
    )
    assert strict_model.context.reported == pytest.approx(
        ToxicityModel().context.reported
    )


def plain_log_odds(text, model=ToxicityModel()):
    words = list(re.finditer("[a-z]+", text))
    abuse_weight = 0
    for position, word in enumerate(words):
        edits, term = min(
            (brute_force.edit_distance(word[0], term.word), term)
            for term in model.lexicon.terms
        )
        if edits > term.allowed_edits or word[0] in model.lexicon.ordinary:
            continue
        before = text[: word.start()]
        after = text[word.end() :]
        open_quote = re.search(r'(?<!\S)"[^"]*\Z', before)
        close_quote = re.match(r'[^"]*"(?!\S)', after)
        is_inline_quote = (
            open_quote
            and close_quote
            and (before[: open_quote.start()] + after[close_quote.end() :]).strip(
                " \n>"
            )
        )
        context_words = {
            neighbor[0] for neighbor in words[max(0, position - 4) : position + 5]
        }
        factor = (2 if context_words & set(SECOND_PERSON_CUES) else 1) * (
            0.2 if context_words & set(REPORTED_SPEECH_CUES) else 1
        )
        is_quoted = is_inline_quote or before.split("\n")[-1].lstrip().startswith(">")
        abuse_weight += (
            term.weight * term.per_edit**edits * (0.05 if is_quoted else factor)
        )
    return (
        -4
        + 2 * math.log1p(abuse_weight)
        + 2 * math.log1p(100 * abuse_weight / (len(words) + 40))
    )


TEXT_FRAGMENTS = [
    "you",
    "said",
    "so",
    "idiot",
    "mroon",
    "closer",
    '"scum',
    'loser"',
    '"well',
    'now"',
    "\n",
    ">",
]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_log_odds_match_per_word_reference_implementation(texts):
    evidence, n_words, _ = ToxicityModel().evidence(pa.array(texts))
    assert ToxicityModel().log_odds(evidence, n_words) == pytest.approx(
        list(map(plain_log_odds, texts))
    )
