"""Tests for stop words, vocabularies, vectors, topic models and cluster labels. All log lines are synthetic."""

import math
from dataclasses import replace

import numpy as np
import pytest

from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from loglode.operators.core.snapshots import snapshot
from loglode.operators.logs import skip_gram, terms, topic_inference
from loglode.operators.logs.kinds import find_frequent_kinds
from loglode.operators.logs.labels import generate_cluster_labels, sample_clusters
from loglode.operators.logs.lda import CountCorpus, LdaModel, LdaSettings
from loglode.operators.logs.skip_gram import Word2VecSettings, count_cooccurrences
from loglode.operators.logs.tfidf import TfidfCorpus
from loglode.operators.logs.topic_weights import (
    BroadcastTopicWeights,
    DistributedTopicWeights,
)
from loglode.operators.logs.topics import TopicScorer, describe_topics
from loglode.operators.logs.word_vectors import WordVectors
from loglode.session import MODEL_VALUES, session_conf
from loglode.sources.text_files import load_stop_list
from tests.support import (
    LARGE_SCALE_CONF,
    collect_column,
    lines_table,
    collect_sorted_rows,
    table,
)

THEMES = [
    "disk sector failed read block".split(),
    "user login granted key session".split(),
]
TOPICS_SCHEMA = "topic_id long, term string, weight double"


def documents(spark, texts):
    return table(
        spark,
        enumerate(text.split() for text in texts),
        "line_id long, terms array<string>",
    )


@pytest.fixture(scope="module")
def two_themes(spark):
    """Build a corpus with disk terms on even lines, login terms on odd lines and an empty last line."""
    rng = np.random.default_rng(0)
    return CountCorpus.of(
        documents(
            spark, [*(" ".join(rng.choice(THEMES[i % 2], 8)) for i in range(600)), ""]
        )
    )


def test_stop_word_removal_matches_exactly_and_preserves_order(
    spark, both_plans, tmp_path
):
    (tmp_path / "stop.txt").write_text(
        " \t|the of\nError ||ms déjà\n\n'); --\n", "utf-8"
    )
    stop_list = load_stop_list(spark, str(tmp_path / "stop.txt"))
    filtered_df = stop_list.remove(
        documents(spark, ["the error of ms error déjà", "the", ""])
    )
    assert collect_column(filtered_df, "terms", "line_id") == [
        ["error", "ms", "error"],
        [],
        [],
    ]


@pytest.mark.parametrize(("size", "expected"), [(2, 2), (None, 4), (10**6, 4)])
def test_vocabulary_breaks_ties_by_code_point(spark, size, expected):
    vocabulary = terms.build_vocabulary(
        documents(spark, ["z é b z", "é b", "z a", ""]), size
    )
    ranking = [
        (0, "z", 3, 3 / 8),
        (1, "b", 2, 5 / 8),
        (2, "é", 2, 7 / 8),
        (3, "a", 1, 1),
    ]
    assert collect_sorted_rows(vocabulary.df) == ranking[:expected]


def test_count_vectors_keep_lines_without_vocabulary_terms(spark, both_plans):
    corpus = documents(spark, ["b a a c", "c", "", *["a b"] * 50])
    vectors = collect_sorted_rows(
        terms.to_count_vectors(corpus, terms.build_vocabulary(corpus, 2))
    )
    assert vectors[:4] == [
        (0, [0, 1], [2, 1]),
        (1, [], []),
        (2, [], []),
        (3, [0, 1], [1, 1]),
    ]


def test_tfidf_weights_counts_without_normalizing(spark):
    messages = ["error error disk", "error password", "Accepted password"]
    corpus = TfidfCorpus.fit(
        lines_table(spark, [f"a b c d {text}" for text in messages])
    )
    vectors = collect_column(corpus.lines, "coords", "line_id")
    expected = np.zeros((3, 10))
    expected[[0, 0, 1, 1, 2], [4, 7, 4, 5, 5]] = (
        0.575364,
        0.693147,
        0.287682,
        0.287682,
        0.575364,
    )
    assert np.allclose(vectors, expected)


@pytest.mark.parametrize(
    ("eps", "expected"), [(0.1, [1, 1, 1, 0, 0]), (0.2, [1, 1, 1, 1, 0])]
)
def test_distinct_vectors_are_neighbors_once_eps_reaches_idf_weight(
    spark, eps, expected
):
    corpus = TfidfCorpus.fit(
        lines_table(
            spark, ["a b c d error"] * 3 + ["a b c d error error", "a b c d disk"]
        )
    )
    assert corpus.weights.spacing == math.log(6 / 5)
    assert (
        collect_column(
            dbscan(corpus.lines, DbscanSettings(eps), corpus.sites()).points,
            "cluster_id",
            "line_id",
        )
        == expected
    )


def test_line_embedding_is_sum_of_word_vectors(spark, both_plans):
    rows = [
        ("a", [1.0, 2.0]),
        ("B", [5.0, 5.0]),
        ("c", [1.0]),
        ("d", [np.nan, 1.0]),
        ("e", [0.5, 0.0]),
    ]
    vectors = WordVectors.of(table(spark, rows, "term string, vector array<float>"), 2)
    assert collect_sorted_rows(
        vectors.embed(documents(spark, ["a e a x", "b c d", ""]))
    ) == [
        (0, 3, [2.5, 4]),
        (1, 0, [0, 0]),
        (2, 0, [0, 0]),
    ]


def test_cooccurrences_are_weighted_by_proximity_and_skip_unknown_terms(
    spark, both_plans
):
    vocabulary = snapshot(table(spark, [("a",), ("b",), ("c",), ("d",)], "term string"))
    pairs = count_cooccurrences(
        documents(spark, ["a x b c a", "a x b c a", "d", ""]).drop("line_id"),
        vocabulary,
        window=2,
    )
    assert collect_sorted_rows(pairs.where("term <= context")) == [
        *[("a", "a", 0), ("a", "b", 6), ("a", "c", 6)],
        *[("b", "b", 0), ("b", "c", 4), ("c", "c", 0), ("d", "d", 0)],
    ]
    assert collect_sorted_rows(pairs) == collect_sorted_rows(
        pairs, "context", "term", "weight"
    )


def train_theme_vectors(corpus, **overrides):
    """Train word vectors and return them ordered by theme (disk, then login), then alphabetically by term."""
    vectors_by_term = dict(
        collect_sorted_rows(
            WordVectors.fit(
                corpus.bags, Word2VecSettings(size=8, **overrides)
            ).table.df,
            "term",
            "vector",
        )
    )
    return np.array(
        [vectors_by_term[term] for theme in THEMES for term in sorted(theme)]
    )


@pytest.fixture(scope="module")
def vectors_by_limit(two_themes):
    return {
        limit: train_theme_vectors(two_themes, contexts_per_fit=limit)
        for limit in (65_536, 2)
    }


@pytest.mark.parametrize("contexts_per_fit", [65_536, 2], ids=["whole", "in parts"])
def test_terms_in_same_theme_have_similar_vectors(vectors_by_limit, contexts_per_fit):
    vectors = vectors_by_limit[contexts_per_fit]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same_theme = np.kron(np.eye(2), np.ones((5, 5))) > 0
    assert (normalized @ normalized.T)[same_theme].min() > (normalized @ normalized.T)[
        ~same_theme
    ].max() + 0.2


def test_word_vectors_are_independent_of_size_limits(spark, two_themes):
    expected = train_theme_vectors(two_themes, turns=2)
    with session_conf(spark, {**LARGE_SCALE_CONF, MODEL_VALUES.key: 1}):
        assert np.allclose(
            train_theme_vectors(two_themes, turns=2), expected, atol=1e-5
        )


def test_hot_term_vectors_match_single_task_fit(vectors_by_limit):
    assert np.allclose(*vectors_by_limit.values(), atol=1e-4)


def test_mixed_hot_and_regular_terms_in_multiple_groups_match_single_task_fit(spark):
    sentences = documents(spark, [f"hub w{i} w{i + 1} axis" for i in range(40)]).select(
        "terms"
    )
    vocabulary = snapshot(
        sentences.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .count()
        .toDF("term", "n")
    )

    def train_vectors(limit):
        settings = Word2VecSettings(size=8, turns=2, steps=4, contexts_per_fit=limit)
        return [
            vector
            for _, vector in collect_sorted_rows(
                skip_gram.train_word_vectors(sentences, vocabulary, settings)
            )
        ]

    with session_conf(spark, {MODEL_VALUES.key: 1}):
        assert np.allclose(train_vectors(10), train_vectors(100), atol=1e-5)


def negative_samples_by_round(spark, monkeypatch, **overrides):
    """Return the negative samples drawn in each training round from 400 equally frequent terms."""
    samples = []
    original_fit_side = skip_gram._fit_side
    words = [f"w{i}" for i in range(400)]
    monkeypatch.setattr(
        skip_gram,
        "_fit_side",
        lambda *args: samples.append(frozenset(args[2])) or original_fit_side(*args),
    )
    vocabulary = snapshot(
        table(spark, [(word, 1) for word in words], "term string, n long")
    )
    sentences = documents(spark, [" ".join(words)]).select("terms")
    assert (
        skip_gram.train_word_vectors(
            sentences, vocabulary, Word2VecSettings(size=8, **overrides)
        ).count()
        == 400
    )
    return samples


def test_negative_samples_are_redrawn_each_round(spark, monkeypatch):
    first, second = negative_samples_by_round(spark, monkeypatch, turns=2)
    assert len(first) == len(second) == 256 and len(first | second) > 320


def test_negative_samples_can_cover_entire_vocabulary(spark, monkeypatch):
    assert list(
        map(
            len, negative_samples_by_round(spark, monkeypatch, turns=1, noise_terms=400)
        )
    ) == [400]


def test_best_topic_uses_raw_weights_and_breaks_ties_by_smallest_id(spark, both_plans):
    rows = [(7, "a", 2.0), (9, "a", 2.0), (9, "b", 0.5), (4, "z", 90.0)]
    rows += [(1, "a", np.nan), (1, "b", -1.0), (2, "a", np.inf)]
    scored_df = TopicScorer(table(spark, rows, TOPICS_SCHEMA)).score(
        documents(spark, ["a a", "a b", "unknown", ""])
    )
    assert collect_sorted_rows(scored_df) == [
        (0, 7, 4),
        (1, 9, 2.5),
        (2, 4, 0),
        (3, 4, 0),
    ]
    assert (
        TopicScorer(table(spark, [], TOPICS_SCHEMA))
        .score(documents(spark, ["a"]))
        .isEmpty()
    )


def test_describe_topics_returns_term_rank_and_share(spark):
    rows = [(1, "b", 1.0), (1, "Z", 1.0), (1, "c", 2.0), (2, "a", 5.0), (2, "b", 0.0)]
    topic_terms_df = describe_topics(table(spark, rows, TOPICS_SCHEMA))
    expected = [(1, 1, "c", 0.5), (1, 2, "Z", 0.25), (1, 3, "b", 0.25), (2, 1, "a", 1)]
    assert (
        collect_sorted_rows(topic_terms_df, "topic_id", "rank", "term", "share")
        == expected
    )


def test_digamma_series_matches_numerical_derivative_of_log_gamma():
    x = np.geomspace(0.01, 1e4, 50)
    derivatives = [
        (math.lgamma(value * (1 + 1e-6)) - math.lgamma(value * (1 - 1e-6)))
        / (2e-6 * value)
        for value in x
    ]
    assert np.allclose(
        topic_inference._exp_digamma(x), np.exp(derivatives), rtol=3e-4, atol=0
    )


def test_online_lda_separates_two_themes(two_themes):
    model = LdaModel.fit_online(two_themes, LdaSettings(k=2, iterations=10))
    topics = collect_column(
        two_themes.bags.to_lines(model.best_scoring_topics()), "topic", "line_id"
    )
    assert {topics[0], topics[1]} == {0, 1} and topics == [*topics[:2] * 300, 0]


def test_log_likelihood_matches_topic_mixtures_and_term_distributions(two_themes):
    model = LdaModel.fit_em(two_themes, LdaSettings(k=2, iterations=8, line_prior=1.5))
    lines = sorted(
        two_themes.bags.lines.join(
            two_themes.bags.to_lines(model.mixes()), "line_id"
        ).collect()
    )
    term_probs = {
        (row.topic_id, row.term): row.share for row in model.topic_terms().collect()
    }
    expected = sum(
        math.log(np.dot(row.mix, [term_probs[0, term], term_probs[1, term]]))
        for row in lines
        for term in row.terms
    )
    report = model.fit_report(model.mixes()).first()
    assert (
        report.baseline < report.log_likelihood == pytest.approx(expected / len(lines))
    )
    assert lines[0].topic != lines[1].topic and (lines[-1].mix, lines[-1].topic) == (
        [0.5, 0.5],
        0,
    )


def test_lda_training_resumes_from_checkpoint(two_themes, tmp_path, monkeypatch):
    checkpoint_kwargs = {
        "k": 2,
        "checkpoint_dir": str(tmp_path),
        "checkpoint_interval": 2,
    }
    uninterrupted = LdaModel.fit_em(two_themes, LdaSettings(k=2, iterations=3))
    LdaModel.fit_em(two_themes, LdaSettings(iterations=2, **checkpoint_kwargs))
    update_calls = []
    original_updated = BroadcastTopicWeights.updated
    monkeypatch.setattr(
        BroadcastTopicWeights,
        "updated",
        lambda *args: update_calls.append(args) or original_updated(*args),
    )
    resumed = LdaModel.fit_em(
        two_themes, LdaSettings(iterations=3, **checkpoint_kwargs)
    )
    assert len(update_calls) == 1 and np.array_equal(
        resumed.topics.weights, uninterrupted.topics.weights
    )
    LdaModel.fit_em(two_themes, LdaSettings(iterations=2, seed=7, **checkpoint_kwargs))
    assert len(update_calls) == 3


@pytest.mark.parametrize(
    "fit", [LdaModel.fit_em, LdaModel.fit_online], ids=["em", "online"]
)
def test_distributed_topic_weights_match_broadcast_weights(
    spark, two_themes, tmp_path, fit
):
    broadcast_model = fit(two_themes, LdaSettings(k=2, iterations=2))
    with session_conf(spark, {MODEL_VALUES.key: 1}):
        for iterations in 1, 2:
            distributed_model = fit(
                two_themes,
                LdaSettings(
                    2, iterations, checkpoint_dir=str(tmp_path), checkpoint_interval=1
                ),
            )
    assert isinstance(distributed_model.topics, DistributedTopicWeights)
    for method, sort_col, value_col in [
        (LdaModel.term_weights, "term", "weights"),
        (LdaModel.mixes, "bag_id", "mix"),
        (LdaModel.best_scoring_topics, "bag_id", "topic"),
        (LdaModel.topic_terms, "topic_id", "share"),
    ]:
        assert np.allclose(
            collect_column(method(distributed_model), value_col, sort_col),
            collect_column(method(broadcast_model), value_col, sort_col),
            rtol=1e-3,
        )


def test_topic_mixture_is_independent_of_arrow_batch_size(spark, two_themes):
    model = LdaModel.fit_em(two_themes, LdaSettings(k=3, iterations=3, line_prior=1.5))
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        unbatched_mixtures = collect_column(model.mixes(), "mix", "bag_id")
    assert np.allclose(
        collect_column(model.mixes(), "mix", "bag_id"),
        unbatched_mixtures,
        rtol=1e-12,
        atol=0,
    )


@pytest.mark.parametrize("lines", [1, 7, 300, 10**6])
def test_online_lda_samples_binomial_line_counts_per_bag(lines):
    sampled_counts = topic_inference.sample_line_counts(
        np.full(20_000, lines), 0.05, np.random.default_rng(0).random(20_000)
    )
    assert (sampled_counts.mean(), sampled_counts.var()) == pytest.approx(
        (lines * 0.05, lines * 0.05 * 0.95), rel=0.08
    )


def test_labels_keep_repeated_words_and_fall_back_without_common_words(spark):
    messages = [
        (1, "kernel: disk error on sector 4711 error count error"),
        (1, "kernel: disk error on sector 12 error count"),
        (5, "sshd[42]: Failed password for root from 10.0.0.1"),
        (5, "sshd[77]: from 10.0.0.9 Failed password for guest"),
        (8, "Disk x1 only"),
        (8, "disk x1 elsewhere"),
        (9, " ".join(["many"] * 30)),
        (12, ""),
    ]
    rows = [
        (i, cluster, f"Jul  6 03:14:07 node1 {text}")
        for i, (cluster, text) in enumerate(messages)
    ]
    labels_df = generate_cluster_labels(
        table(spark, rows, "line_id long, cluster_id long, line string"),
        terms.StopList(),
    )
    assert collect_column(labels_df, "label", "cluster_id") == [
        "kernel_disk_error_on_sector_error_count",
        # Word order follows the cluster's second line, which has the smaller hash digest.
        "from_failed_password_for",
        "unidentified_group",
        "_".join(["many"] * 20),
        "unidentified_group",
    ]


def test_cluster_samples_are_unbiased_and_independent_of_row_order(spark):
    clustered_df = spark.range(20_000).selectExpr(
        "id AS line_id", "id % 200 AS cluster_id", "'' AS line"
    )
    samples = collect_sorted_rows(
        sample_clusters(clustered_df), "cluster_id", "draw", "line_id"
    )
    assert samples == collect_sorted_rows(
        sample_clusters(clustered_df.repartition(7)), "cluster_id", "draw", "line_id"
    )
    assert len(samples) == 1000 and np.mean(
        [line_id for *_, line_id in samples]
    ) == pytest.approx(10_000, abs=600)


def test_finds_frequent_kinds_in_long_tailed_data(spark):
    rare_kind_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    kind_expr = f"CASE WHEN id % 3 = 0 THEN '' WHEN id < 900 THEN 'early' WHEN id < 1400 THEN 'scarce' ELSE {rare_kind_expr} END"
    lines = spark.range(120_000, numPartitions=3).selectExpr(
        f"'a b c d ' || {kind_expr} AS line"
    )
    counts_by_kind = dict(
        collect_sorted_rows(
            find_frequent_kinds(lines, min_share=0.005, tolerance=0.001),
            "kind",
            "n_lines",
        )
    )
    assert counts_by_kind == pytest.approx({"": 40_000, "early": 600}, abs=120)


def test_large_topic_model_collects_one_summary_row_per_iteration(spark, monkeypatch):
    corpus = CountCorpus.of(
        documents(spark, [f"term{i} term{i + 1}" for i in range(1000)])
    )
    corpus = replace(corpus, vectors=snapshot(corpus.vectors.df.repartition(4)))
    df_class = type(corpus.vectors.df)
    collected_tables = []
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    model = LdaModel.fit_em(corpus, LdaSettings(iterations=2))
    assert [summaries.num_rows for summaries in collected_tables] == [1, 1]
    assert model.topics.weights.sum() == pytest.approx(
        2000 + 0.1 * 1001 * 100, rel=1e-5
    )
