from collections import Counter
from itertools import product

import numpy as np
import pytest

from loglode.functions.metrics import chebyshev, manhattan
from loglode.operators.clustering.dbscan import DbscanModel, DbscanSettings, dbscan
from loglode.operators.clustering.density_tuning import sweep_dbscan_params
from loglode.plans.density_model import train_density_model
from loglode.plans.growing_model import IncrementalDbscanModel
from loglode.session import BROADCAST_BYTES, session_conf
from tests import brute_force
from tests.point_sets import mixed_points
from tests.support import (
    SMALL_DENSE_CELL_CONF,
    collect_column,
    points_table,
    collect_sorted_rows,
    rows_shuffled,
    table,
)

# The fifth point is exactly eps from a core point of each of two clusters.
POINTS_1D = [[x] for x in (0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 10, 10.5, 11, 20)]


@pytest.fixture
def small_crowds(spark):
    with session_conf(spark, SMALL_DENSE_CELL_CONF):
        yield


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    model = dbscan(
        points_table(spark, POINTS_1D, ids=range(1, 14)),
        DbscanSettings(eps=1, min_pts=4),
    )
    assert collect_column(model.points, "cluster_id") == [
        2,
        2,
        2,
        2,
        2,
        7,
        7,
        7,
        7,
        0,
        0,
        0,
        0,
    ]
    assert collect_column(model.points, "role")[3:6] == ["core", "border", "core"]
    assert collect_sorted_rows(model.noise_points(), "point_id", "n_neighbors") == [
        (10, 3),
        (11, 3),
        (12, 3),
        (13, 1),
    ]
    predictions = model.predict(
        points_table(spark, [[0.6], [4.9], [10.4], [50]], id_column="probe_id")
    )
    assert collect_column(predictions, "cluster_id", "probe_id") == [2, 7, -1, 0]
    assert collect_column(predictions, "strict_cluster_id", "probe_id") == [2, 0, -1, 0]


@pytest.mark.parametrize(
    ("metric", "eps", "dims"),
    [
        ("euclidean", 2, 2),
        ("manhattan", 2, 3),
        ("chebyshev", 2, 5),
        ("earth_movers", 4, 2),
        ("canberra", 0.0313, 3),
    ],
)
def test_dense_cell_clustering_matches_brute_force(
    spark, small_crowds, metric, eps, dims
):
    coords = mixed_points(seed=dims, dims=dims)
    model = dbscan(points_table(spark, coords), DbscanSettings(eps, 5, metric))
    actual = collect_sorted_rows(model.points, "point_id", "cluster_id", "is_core")
    assert actual == list(
        zip(range(len(coords)), *brute_force.dbscan(coords, eps, 5, metric))
    )


@pytest.mark.parametrize(("gap", "n_clusters"), [(2, 1), (2.015625, 2)])
def test_dense_cells_merge_only_if_a_pair_is_within_eps(
    spark, small_crowds, gap, n_clusters
):
    dense_coords = np.arange(10)[:, None] / 64
    model = dbscan(
        points_table(spark, np.vstack([-dense_coords, gap + dense_coords])),
        DbscanSettings(2, 5),
    )
    assert len(set(collect_column(model.points, "cluster_id"))) == n_clusters


def test_dense_cell_clustering_with_custom_distance_matches_brute_force(
    spark, small_crowds
):
    coords = mixed_points()
    actual = collect_sorted_rows(
        dbscan(
            points_table(spark, coords), DbscanSettings(2, 5, manhattan(3).distance)
        ).points,
        "point_id",
        "cluster_id",
    )
    assert actual == list(enumerate(brute_force.dbscan(coords, 2, 5, "manhattan")[0]))


def test_custom_distance_evaluates_few_pairs_in_dense_cell(spark, pairs_measured):
    points = points_table(spark, np.random.default_rng(0).uniform(0, 0.5, (4000, 3)))
    assert set(
        collect_column(
            dbscan(points, DbscanSettings(2, 5, manhattan(3).distance)).points,
            "cluster_id",
        )
    ) == {1}
    assert pairs_measured() < 50 * 4000


def test_small_batch_does_not_shuffle_large_model(spark, tmp_path, checkpoints):
    coords, query_coords = np.vsplit(
        np.random.default_rng(0).uniform(0, 240, (20_005, 2)), [20_000]
    )
    model = dbscan(points_table(spark, coords), DbscanSettings(2, 5))
    incremental_model = IncrementalDbscanModel(spark, f"{tmp_path}/model")
    incremental_model.create(model)
    batch_df = points_table(spark, query_coords, id_column="probe_id")
    expected = collect_sorted_rows(model.predict(batch_df))
    checkpoints.clear()
    with session_conf(
        spark, {BROADCAST_BYTES.key: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert collect_sorted_rows(model.predict(batch_df).checkpoint()) == expected
        incremental_model.add(batch_df)
    assert 0 < max(map(rows_shuffled, checkpoints)) < len(coords) / 10
    assert spark.read.parquet(f"{tmp_path}/model/members/version=1/*").count() < 100


def test_training_and_prediction_with_large_table_plans(spark, at_scale):
    coords = mixed_points()
    query_coords = mixed_points(seed=1)
    model = dbscan(points_table(spark, coords).repartition(3), DbscanSettings(2, 5))
    cluster_ids, is_core = map(np.array, brute_force.dbscan(coords, 2, 5))
    assert collect_column(model.points, "cluster_id") == cluster_ids.tolist()
    predictions = model.predict(points_table(spark, query_coords, id_column="probe_id"))
    assert collect_sorted_rows(
        predictions, "probe_id", "n_neighbors", "cluster_id", "strict_cluster_id"
    ) == [
        (
            i,
            is_neighbor.sum(),
            brute_force.predict(cluster_ids[is_neighbor], 5),
            brute_force.predict((cluster_ids * is_core)[is_neighbor], 5, False),
        )
        for i, is_neighbor in enumerate(
            brute_force.distances(query_coords, coords) <= 2
        )
    ]


def test_parameter_sweep_matches_individual_runs(spark, small_crowds):
    coords, expected = mixed_points(), []
    for eps, min_pts in product([1.0, 2.0], [3, 8]):
        cluster_ids, is_core = map(np.array, brute_force.dbscan(coords, eps, min_pts))
        core_counts = Counter(cluster_ids[is_core]).values()
        role_counts = (
            is_core.sum(),
            ((cluster_ids > 0) & ~is_core).sum(),
            (cluster_ids == 0).sum(),
        )
        expected.append(
            (eps, min_pts, len(core_counts), *role_counts, max(core_counts))
        )
    assert (
        sorted(
            collect_sorted_rows(
                sweep_dbscan_params(points_table(spark, coords), [1.0, 2.0], [3, 8])
            )
        )
        == expected
    )


def test_saved_model_predicts_and_retains_rejected_rows(spark, tmp_path):
    rows = enumerate([*POINTS_1D, None, [np.nan], [1.0, 2.0]], 1)
    settings = DbscanSettings(1, 4, chebyshev(1).distance, border_as_noise=True)
    points = table(spark, rows, "point_id long, coords array<double>")
    path = str(tmp_path / "model")
    train_density_model(points, 1, settings, path)
    assert collect_column(spark.read.parquet(f"{path}/rejected"), "point_id") == [
        14,
        15,
        16,
    ]
    with pytest.raises(FileExistsError):
        train_density_model(points, 1, settings, path)
    with pytest.raises(ValueError, match="custom distance"):
        DbscanModel.load(spark, path)
    model = DbscanModel.load(spark, path, settings.metric)
    assert model.settings == settings
    assert collect_column(
        model.predict(points_table(spark, [[0.6], [4.9]]), "point_id"), "cluster_id"
    ) == [2, 0]
    with pytest.raises(ValueError, match="dimensions"):
        model.predict(points_table(spark, [[0.6, 1]]), "point_id")


def test_incremental_updates_match_full_retraining(spark, small_crowds, tmp_path):
    coords = mixed_points(dims=2)
    path = tmp_path / "model"
    model = IncrementalDbscanModel(spark, str(path))
    model.create(dbscan(points_table(spark, coords[:80]), DbscanSettings(2, 5)))
    new_points = points_table(spark, coords[80:], id_column="probe_id")
    for batch_df in (
        new_points.where("probe_id >= 100"),
        new_points.union(new_points),
        new_points,
    ):
        model.add(batch_df)
    assert len(list(path.glob("members/version=*"))) == 3

    point_keys = [("stored", i) for i in range(80)] + [
        ("probe", i) for i in range(len(coords) - 80)
    ]
    new_cluster_ids = brute_force.dbscan(coords, 2, 5)[0]
    old_cluster_ids = dict(zip(point_keys, brute_force.dbscan(coords[:80], 2, 5)[0]))
    clusters = [
        "{}:{}".format(*point_keys[cluster_id - 1]) if cluster_id else None
        for cluster_id in new_cluster_ids
    ]
    expected = [
        (*key, cluster, old_cluster_ids.get(key))
        for key, cluster in zip(point_keys, clusters)
    ]
    assert collect_sorted_rows(
        model.members(), "origin", "id", "cluster", "old_cluster_id"
    ) == sorted(expected)


@pytest.mark.parametrize("changes", [{"eps": 0}, {"min_pts": 0}, {"metric": "cosine"}])
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        DbscanSettings(**changes)


def test_with_neighbor_counts_computes_only_counts_skipped_in_training(
    spark, small_crowds, pairs_measured
):
    rng = np.random.default_rng(0)
    coords = np.vstack(
        [rng.uniform(10, 1000, (2000, 3)), rng.uniform(500, 500.001, (20, 3))]
    )
    model = dbscan(points_table(spark, coords), DbscanSettings(0.001, 5, "canberra"))
    pairs_measured()
    expected = (brute_force.distances(coords, coords, "canberra") <= 0.001).sum(axis=1)
    assert (
        collect_column(model.with_neighbor_counts(), "n_neighbors") == expected.tolist()
    )
    assert pairs_measured() < 1000
