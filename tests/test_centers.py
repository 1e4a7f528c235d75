"""Tests for k-means and leader clustering."""

import numpy as np
import pytest

from loglode.functions.geometry import nearest_centers
from loglode.operators.clustering import center_table, leader
from loglode.operators.clustering.center_table import CenterTable
from loglode.operators.clustering.kmeans import (
    assign_to_centers,
    fit_kmeans,
    refine_centers,
    sweep_k,
)
from loglode.operators.clustering.leader import leader_clusters
from loglode.operators.spatial.sites import Sites
from loglode.session import LEADER_SITES_PER_TASK, MODEL_VALUES, session_conf
from tests import brute_force
from tests.point_sets import mixed_points
from tests.support import (
    assert_same_rows,
    collect_column,
    points_table,
    collect_sorted_rows,
)

LEADER_INPUTS = {
    "mixed": (mixed_points(), 4),
    "chain in id order": (np.arange(400)[:, None] * [1.5, 0], 4),
    "wide and dense": (np.random.default_rng(0).poisson(1, (400, 10)), 12),
}


def test_leader_clustering_is_not_transitive(spark):
    clustered_df = leader_clusters(
        points_table(spark, [[0], [4], [8], [12], [1]]), threshold=20
    )
    assert collect_column(clustered_df, "cluster_id") == [1, 1, 2, 2, 1]
    assert collect_column(clustered_df, "leader_id") == [0, 0, 2, 2, 0]


@pytest.mark.parametrize(
    ("coords", "threshold"), LEADER_INPUTS.values(), ids=LEADER_INPUTS
)
def test_distributed_leader_clustering_matches_sequential_greedy(
    spark, coords, threshold
):
    with session_conf(spark, {LEADER_SITES_PER_TASK.key: 25}):
        leader_ids = collect_column(
            leader_clusters(points_table(spark, coords), threshold), "leader_id"
        )
    assert leader_ids == brute_force.assign_leaders(coords, threshold).tolist()


def test_leader_selection_avoids_task_skew_on_dense_vectors(spark, monkeypatch):
    coords = np.random.default_rng(0).poisson(1.2, (6000, 10)) * np.linspace(
        0.4, 0.9, 10
    )
    task_assignments = []
    assign_tasks = leader._share_out
    monkeypatch.setattr(
        leader,
        "_share_out",
        lambda *args: task_assignments.append(assign_tasks(*args))
        or task_assignments[-1],
    )
    leader_ids = collect_column(
        leader_clusters(points_table(spark, coords)), "leader_id"
    )
    assert leader_ids == brute_force.assign_leaders(coords, 20).tolist()
    assert all(
        row["count"] < 1000
        for df in task_assignments
        for row in df.groupBy("task").count().collect()
    )


def test_ties_resolve_to_first_center_even_with_large_coordinates():
    centers = np.array([[0.0, 0], [1e9 + 2, 5], [1e9, 5], [1e9, 5]])
    nearest, squared_distances = nearest_centers(
        np.array([[0.0, 1], [1e9 + 1, 5], [1e9, 5], [1e9 + 0.75, 5]]), centers
    )
    assert (nearest.tolist(), squared_distances.tolist()) == (
        [0, 1, 2, 2],
        [1, 1, 0, 0.5625],
    )


@pytest.mark.parametrize("room", [MODEL_VALUES.default, 300])
def test_assigns_stored_centers_in_one_pass_or_in_chunks(spark, room):
    coords = mixed_points()
    centers = points_table(
        spark, coords[:14], ids=range(140, 0, -10), id_column="center_id"
    )
    with session_conf(spark, {MODEL_VALUES.key: room}):
        center_ids = collect_column(
            assign_to_centers(points_table(spark, coords), centers), "center_id"
        )
    assert (
        center_ids
        == (
            10 + 10 * brute_force.distances(coords, coords[13::-1]).argmin(axis=1)
        ).tolist()
    )


def test_empty_cluster_keeps_its_center_and_can_gain_points(spark):
    centers = points_table(spark, [[0], [0], [99]], id_column="center_id")
    refined = refine_centers(points_table(spark, [[0], [0], [10], [12]]), centers)
    assert collect_sorted_rows(refined) == [
        (0, [11.0], 2),
        (1, [0.0], 2),
        (2, [99.0], 0),
    ]


def test_duplicate_points_are_weighted_and_k_is_capped_at_site_count(spark):
    sites = Sites.of(points_table(spark, [[0]] * 9 + [[10]]))
    assert fit_kmeans(sites, 1).centers.tolist() == [[1.0]]
    assert sorted(fit_kmeans(sites, 5).sizes) == [1, 9]


def test_final_iteration_updates_centers(spark):
    model = fit_kmeans(Sites.of(points_table(spark, [[0], [10]])), 1, max_iterations=1)
    assert (model.centers.tolist(), model.sizes.tolist(), model.costs.tolist()) == (
        [[5.0]],
        [2],
        [50.0],
    )


def test_fit_runs_until_convergence(spark):
    coords = np.random.default_rng(0).random((3000, 2))
    centers = fit_kmeans(
        Sites.of(points_table(spark, coords)), 4, max_iterations=100
    ).centers
    assert np.allclose(
        brute_force.lloyd_kmeans(coords, centers, 1)[0], centers, rtol=1e-12, atol=0
    )


def test_fit_accepts_any_k_but_sweep_enforces_model_size_limit(spark):
    sites = Sites.of(points_table(spark, [[0]]))
    assert fit_kmeans(sites, 10**9).centers.tolist() == [[0.0]]
    with pytest.raises(ValueError, match=MODEL_VALUES.key):
        sweep_k(sites, [10**9])


def make_blobs(n_blobs, blob_size, dims=4):
    rng = np.random.default_rng(0)
    return rng.normal(0, 10, (n_blobs, dims)).repeat(blob_size, axis=0) + rng.normal(
        size=(n_blobs * blob_size, dims)
    )


def test_center_table_matches_in_memory_model_and_prunes_most_searches(
    spark, monkeypatch
):
    searches = []
    original_search = center_table._two_nearest
    monkeypatch.setattr(
        center_table,
        "_two_nearest",
        lambda *args: searches.append(args[0]) or original_search(*args),
    )
    points = points_table(spark, make_blobs(30, 40))
    sites = Sites.of(points)
    in_memory_model = fit_kmeans(sites, 40, max_iterations=5)
    with session_conf(spark, {MODEL_VALUES.key: 1}):
        table_model = fit_kmeans(sites, 40, max_iterations=5)
    assert isinstance(table_model, CenterTable)
    assert_same_rows(
        table_model.clusters(spark).collect(), in_memory_model.clusters(spark).collect()
    )
    assert_same_rows(
        table_model.assign(points).collect(), in_memory_model.assign(points).collect()
    )
    probe_counts = [probes.rows for probes in searches[1:]]
    assert (
        searches[-1].df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 10**9
    )
    assert (
        len(probe_counts) > 2
        and probe_counts[-1] < probe_counts[0]
        and sum(probe_counts) < 0.2 * len(probe_counts) * sites.rows
    )


def test_refines_stored_centers_in_table_above_model_size_limit(spark):
    centers = points_table(spark, [[0], [0], [99]], id_column="center_id")
    with session_conf(spark, {MODEL_VALUES.key: 1}):
        refined = refine_centers(points_table(spark, [[0], [0], [10], [12]]), centers)
    assert collect_sorted_rows(refined) == [
        (0, [11.0], 2),
        (1, [0.0], 2),
        (2, [99.0], 0),
    ]


@pytest.mark.parametrize("size", [8, 22], ids=["all sites", "a sample"])
def test_per_region_seeding_is_as_good_as_kmeans_plus_plus(spark, size):
    coords = make_blobs(300, size)
    model = fit_kmeans(Sites.of(points_table(spark, coords)), 300, max_iterations=3)
    assert len(
        model.centers
    ) == 300 and model.costs.sum() < brute_force.kmeans_plus_plus_cost(coords, 300)


def test_small_center_table_collects_only_updated_centers(spark, monkeypatch):
    coords = make_blobs(30, 40)
    sites = Sites.of(points_table(spark, coords))
    initial_centers = points_table(spark, coords[::30], id_column="site_id")
    df_class = type(initial_centers)
    collected = []
    lookup_calls = []
    to_arrow = df_class.toArrow
    lookup = center_table.lookup
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    monkeypatch.setattr(
        center_table, "lookup", lambda *args: lookup_calls.append(args) or lookup(*args)
    )
    refined = center_table.run_lloyd_iterations(sites, initial_centers, 4).centers.df
    assert np.allclose(
        collect_column(refined, "coords", "site_id"),
        brute_force.lloyd_kmeans(coords, coords[::30], 4)[0],
        rtol=1e-12,
    )
    assert (
        not lookup_calls
        and sum(
            result.num_rows for result in collected if "coords" in result.column_names
        )
        < 4 * 40
    )
