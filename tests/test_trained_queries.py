"""Brute-force checks of queries that can't be expressed in SQL, run on the full tables and on edge-case rows.

Quality guarantees for real logs are checked on the full tables only.
"""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from loglode.queries import sql_parts
from tests import brute_force
from tests.support import run_sql


def to_pandas_df(folder, *query_parts):
    columns, rows = run_sql(sql_parts.build_query(*query_parts), folder)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module", params=["on_full_tables", "on_odd_rows"])
def runs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def folder(runs):
    return runs.folder


@pytest.fixture
def result(runs):
    return (
        lambda query_name, *sort_cols: runs.actual(query_name)
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )


@pytest.fixture(scope="module")
def lines(folder):
    parsed = to_pandas_df(
        folder, sql_parts.DOCUMENTS_CTE, "SELECT * FROM line_terms ORDER BY line_id"
    )
    return parsed.assign(
        coords=to_pandas_df(
            folder, sql_parts.TFIDF_CTE, "SELECT coords FROM vectors ORDER BY line_id"
        ).coords
    )


@pytest.fixture(scope="module")
def vocabulary(folder):
    return (
        to_pandas_df(
            folder,
            sql_parts.DOCUMENTS_CTE,
            sql_parts.RANKED_TERMS_CTE,
            "SELECT * FROM vocabulary",
        )
        .set_index("term")
        .n
    )


@pytest.fixture(scope="module")
def points(folder):
    return to_pandas_df(
        folder, sql_parts.POINTS_CTE, "SELECT id, coords FROM points ORDER BY id"
    )


@pytest.fixture(scope="module")
def line_cost_limit(lines):
    return (
        1e-9
        if is_tiny(lines)
        else 1.1 * brute_force.kmeans_plus_plus_cost(np.stack(lines.coords), 100)
    )


def is_tiny(rows):
    return len(rows) < 1000


def assert_clusters_match_kinds(lines, clusters):
    majority_count = (
        lines.assign(cluster=clusters)
        .groupby(["kind", "cluster"])
        .size()
        .groupby("kind")
        .max()
        .sum()
    )
    assert is_tiny(lines) or (
        clusters.value_counts(normalize=True).max() < 0.5
        and majority_count / len(lines) > 0.7
    )


def assert_labels_match_reference(lines, labeled_df, folder):
    stopwords = set(
        to_pandas_df(
            folder, sql_parts.STOP_LIST_CTE, "SELECT stopped FROM stop_list"
        ).stopped[0]
    )
    for _, members in labeled_df.assign(line=lines.line).groupby("cluster_id"):
        assert set(members.label) == {
            brute_force.label(dict(zip(members.line_id, members.line)), stopwords)
        }


def test_cooccurring_terms_have_higher_cosine_similarity(result, lines):
    vectors_df = result("word2vec_fit", "term")
    counts = Counter(term for bag in lines.terms for term in bag)
    assert dict(zip(vectors_df.term, vectors_df.n)) == {
        term: n for term, n in counts.items() if n >= 5
    }
    vectors = np.stack(vectors_df.vector)
    assert np.unique(vectors, axis=0).shape == (len(vectors_df), 100)
    term_index = {term: index for index, term in enumerate(vectors_df.term)}
    cooccurs = np.zeros((len(term_index), len(term_index)), bool)
    for bag in lines.terms:
        indices = [term_index[term] for term in bag if term in term_index]
        cooccurs[np.ix_(indices, indices)] = True
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    cooccurs_off_diagonal = cooccurs & ~np.eye(len(term_index), dtype=bool)
    for mask in vectors_df.n > 0, vectors_df.n <= vectors_df.n.quantile(0.1):
        assert (
            cosines[mask][cooccurs_off_diagonal[mask]].mean()
            > cosines[mask][~cooccurs[mask]].mean() + 0.02
        )


def test_drift_aggregates_each_corpus_by_nearest_center(result, folder):
    drift = result("held_out_corpora_drift", "corpus", "cluster_id")
    hashed_cte = sql_parts.hashed("hashed_feed", "long_feed")
    tfidf_cte = sql_parts.tfidf_vectors_cte("new", "hashed_feed")
    day_expr = "coalesce(strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d'), 'undated')"
    union_sql = f"SELECT 'archive' AS corpus, coords FROM vectors UNION ALL SELECT {day_expr}, coords FROM new"
    corpora = to_pandas_df(
        folder,
        sql_parts.TFIDF_CTE,
        sql_parts.FEED_CTE,
        hashed_cte,
        tfidf_cte,
        union_sql,
    )
    centers = np.stack(drift.center[drift.corpus == "archive"])
    assert len(drift) == len(centers) * corpora.corpus.nunique()
    for name, coords in corpora.groupby("corpus").coords:
        sq_distances = brute_force.distances(np.stack(coords), centers) ** 2
        actual = drift[drift.corpus == name]
        assert (
            actual.n_lines.tolist()
            == np.bincount(sq_distances.argmin(axis=1), minlength=len(centers)).tolist()
        )
        assert np.allclose(
            actual.cost,
            np.bincount(
                sq_distances.argmin(axis=1), sq_distances.min(axis=1), len(centers)
            ),
        )
        assert set(actual.corpus_lines) == {len(coords)}


def test_online_lda_outperforms_unigram_baseline(result, lines, vocabulary):
    model = result("lda_online_topics", "topic", "rank")
    assert model.equals(
        model.sort_values(
            ["topic", "share", "term"], ascending=[True, False, True], ignore_index=True
        )
    )
    assert model["rank"].tolist() == list(range(1, len(vocabulary) + 1)) * 100
    assert model.n.tolist() == vocabulary[model.term].tolist()
    term_probs = model.pivot(index="term", columns="topic", values="share")
    assert term_probs.min(axis=None) > 0 and np.allclose(
        term_probs.sum(), 1, rtol=1e-12
    )
    tokens = lines.terms.explode().loc[lambda terms: terms.isin(vocabulary.index)]
    best_topic_log_likelihood = (
        np.log(term_probs.loc[tokens]).groupby(tokens.index).sum().max(axis=1).sum()
    )
    assert (
        best_topic_log_likelihood
        > 0.9 * (vocabulary * np.log(vocabulary / vocabulary.sum())).sum()
    )


def test_topic_mixtures_are_normalized_and_match_kinds(result, lines, vocabulary):
    mixtures_df = result("lda_em_topic_mix", "line_id")
    mixtures = np.stack(mixtures_df.mix)
    assert mixtures_df.n_tokens.tolist() == [
        sum(term in vocabulary.index for term in bag) for bag in lines.terms
    ]
    assert (
        mixtures.shape == (len(lines), 100)
        and mixtures.min() > 0
        and np.allclose(mixtures.sum(axis=1), 1, rtol=1e-12)
    )
    assert mixtures_df.topic.tolist() == mixtures.argmax(axis=1).tolist()
    assert_clusters_match_kinds(lines, mixtures_df.topic)


def test_log_likelihood_exceeds_unigram_baseline(result, lines, vocabulary):
    [report] = result("lda_log_likelihood").itertuples()
    assert (report.n_lines, report.n_tokens) == (len(lines), vocabulary.sum())
    assert report.baseline == pytest.approx(
        (vocabulary * np.log(vocabulary / vocabulary.sum())).sum() / len(lines)
    )
    assert report.baseline < report.log_likelihood < 0


def test_k_sweep_costs_match_brute_force(result, lines, line_cost_limit):
    sweep = result("kmeans_k_sweep", "k")
    vectors = np.stack(lines.coords)
    assert sweep.k.tolist() == [25, 50, 100, 200]
    assert (
        sweep.centers.map(len).tolist()
        == sweep.k.clip(upper=len(np.unique(vectors, axis=0))).tolist()
    )
    assert (
        sweep.cost.round(9).is_monotonic_decreasing and sweep.cost[2] < line_cost_limit
    )
    for fit in sweep.itertuples():
        min_sq_distances = np.min(
            [np.square(vectors - center).sum(axis=1) for center in fit.centers], axis=0
        )
        expected = (
            len(lines),
            vectors.var(axis=0).sum() * len(lines),
            min_sq_distances.sum(),
        )
        assert (fit.n_lines, fit.total_cost, fit.cost) == pytest.approx(expected)


def test_held_out_scoring_uses_archive_idf_weights_and_nearest_center(result, folder):
    scored_df = result("score_held_out", "feed_id")
    hashed_cte = sql_parts.hashed("hashed_feed", "long_feed")
    tfidf_cte = sql_parts.tfidf_vectors_cte("new", "hashed_feed")
    expected = to_pandas_df(
        folder,
        sql_parts.TFIDF_CTE,
        sql_parts.FEED_CTE,
        hashed_cte,
        tfidf_cte,
        "SELECT * FROM new ORDER BY feed_id",
    )
    vectors = np.stack(scored_df.vector)
    assigned_centers = np.stack(scored_df.center)
    assert scored_df.feed_id.equals(expected.feed_id) and np.allclose(
        vectors, np.stack(expected.coords)
    )
    assert len(np.unique(assigned_centers, axis=0)) == scored_df.cluster_id.nunique()
    assert np.allclose(
        scored_df.sq_distance, np.square(vectors - assigned_centers).sum(axis=1)
    )
    center_distances = brute_force.distances(
        vectors, np.unique(assigned_centers, axis=0)
    )
    assert np.allclose(scored_df.sq_distance, center_distances.min(axis=1) ** 2)


def test_leader_clusters_match_greedy_reference(result, points):
    assignments = result("leader_clusters", "point_id")
    assert (
        assignments.leader_id.tolist()
        == points.id[brute_force.assign_leaders(np.stack(points.coords), 20)].tolist()
    )
    assert (
        assignments.cluster_id.tolist()
        == assignments.leader_id.rank(method="dense").tolist()
    )


def test_point_kmeans_sizes_and_costs_match_brute_force(result, points):
    fit = result("kmeans_fit", "cluster_id")
    coords = np.stack(points.coords)
    sq_distances = brute_force.distances(coords, np.stack(fit.center)) ** 2
    assert fit.cluster_id.tolist() == list(range(100))
    assert (
        fit.n_points.tolist()
        == np.bincount(sq_distances.argmin(axis=1), minlength=100).tolist()
    )
    assert np.allclose(
        fit.cost,
        np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1), 100),
    )
    assert fit.cost.sum() < 1.1 * brute_force.kmeans_plus_plus_cost(coords, 100)


def test_refined_centers_match_twenty_lloyd_iterations(result, folder, points):
    initial_centers = to_pandas_df(
        folder,
        sql_parts.valid_points_cte("start", "start_centers", "center_id"),
        "SELECT * FROM start ORDER BY id",
    )
    expected, assignments = brute_force.lloyd_kmeans(
        np.stack(points.coords), np.stack(initial_centers.coords), 20
    )
    refined = result("kmeans_refine", "center_id")
    assert refined.center_id.equals(initial_centers.id) and np.allclose(
        np.stack(refined.coords), expected, rtol=1e-12
    )
    assert (
        refined.n_points.tolist()
        == np.bincount(assignments, minlength=len(initial_centers)).tolist()
    )


def test_core_distance_quantiles_are_within_one_percent_rank_error(result, points):
    coords = np.stack(points.coords)
    core_distances = np.sqrt(
        [np.partition(np.square(coords - point).sum(axis=1), 4)[4] for point in coords]
    )
    quantiles = result("approx_core_distance_quantiles", "percent")
    assert quantiles.percent.tolist() == [10, 25, 50, 75, 90, 95] and set(
        quantiles.n_points
    ) == {len(points)}
    for percent, eps in zip(quantiles.percent, quantiles.eps):
        assert (
            100 * np.mean(core_distances <= eps) >= percent - 1
            and 100 * np.mean(core_distances < eps) <= percent + 1
        )


def test_approximate_dbscan_is_bounded_by_exact_clusterings(result, folder):
    exact_large_eps, exact_small_eps = (
        to_pandas_df(
            folder,
            sql_parts.POINTS_CTE,
            sql_parts.dbscan("model", "points", eps, 5),
            "FROM model ORDER BY id",
        )
        for eps in (2.2, 2)
    )
    approximate = result("dbscan_approximate", "point_id")
    for finer, coarser in [
        (exact_small_eps, approximate),
        (approximate, exact_large_eps),
    ]:
        assert (
            coarser.is_core[finer.is_core].all()
            and coarser.cluster_id[finer.cluster_id > 0].all()
        )
        assert (
            coarser.cluster_id[finer.is_core].groupby(finer.cluster_id).nunique().max()
            == 1
        )
    min_core_ids = approximate[approximate.is_core].groupby("cluster_id").point_id.min()
    assert (min_core_ids + 1).tolist() == min_core_ids.index.tolist()


def test_approximate_nearest_neighbors_of_embeddings_are_within_tolerance(
    result, folder
):
    _, rows = run_sql(
        "SELECT vec_id, embedding AS e FROM embeddings WHERE len(e) = 64 AND isfinite(list_sum(e)) ORDER BY vec_id",
        folder,
    )
    ids, vectors = map(np.array, zip(*rows))
    neighbors = result("approx_nearest_wide", "vec_id")
    nearest_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 1)[1]
            for vector in vectors
        ]
    )
    assert (
        neighbors.vec_id.tolist() == ids.tolist()
        and (neighbors.vec_id != neighbors.neighbor_id).all()
    )
    assert np.allclose(
        neighbors.distance,
        np.linalg.norm(
            vectors - vectors[ids.searchsorted(neighbors.neighbor_id)], axis=1
        ),
    )
    assert np.mean(neighbors.distance <= 1.1 * nearest_distances) >= 0.94


def test_frequent_kinds_are_within_error_bounds(result, lines):
    actual = result("approx_frequent_kinds", "kind").set_index("kind")
    frequencies = lines.kind.value_counts(normalize=True)
    assert (
        set(frequencies[frequencies >= 0.005].index)
        <= set(actual.index)
        <= set(frequencies[frequencies >= 0.004].index)
    )
    assert set(actual.n_total) == {len(lines)}
    assert (
        actual.n_lines / len(lines) - frequencies[actual.index]
    ).abs().max() <= 0.001


def test_vocabulary_size_estimates_are_within_five_percent(result, lines):
    estimates = result("approx_vocabulary_size", "scope", "source_path")
    groups = {
        ("all", ""): lines,
        **{("file", path): rows for path, rows in lines.groupby("source_path")},
    }
    assert list(zip(estimates.scope, estimates.source_path)) == list(groups)
    for estimate, rows in zip(estimates.itertuples(), groups.values()):
        tokens = rows.terms.explode().dropna()
        assert estimate.n_tokens == len(tokens)
        assert estimate.n_terms == pytest.approx(tokens.nunique(), rel=0.05, abs=2)
