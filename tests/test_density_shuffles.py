"""Tests for shuffle volume in density clustering when the sites table is too large to broadcast."""

import numpy as np
import pytest

from loglode.functions.metrics import euclidean
from loglode.operators.clustering.dbscan import (
    DbscanSettings,
    approximate_dbscan,
    cluster_profiles,
    dbscan,
)
from loglode.operators.spatial.crowds import Crowds
from loglode.operators.spatial.grid import TOLERANCE_FACTOR
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.sites import Sites
from loglode.session import BROADCAST_BYTES, session_conf
from tests import brute_force
from tests.brute_force import predict
from tests.support import (
    SMALL_DENSE_CELL_CONF,
    points_table,
    collect_sorted_rows,
    rows_shuffled,
    table,
)

UNIFORM_POINTS = np.random.default_rng(0).uniform(-12, 12, (1000, 3))
COORDS = np.vstack([UNIFORM_POINTS, UNIFORM_POINTS[:10], [[-0.0, 50, 50]]])
CLUSTERS, CORES = brute_force.dbscan(COORDS, 2, 4)
NEIGHBOR_COUNTS = (brute_force.distances(COORDS, COORDS) <= 2).sum(axis=1).tolist()
EXPECTED_ROWS = list(
    zip(range(len(COORDS)), COORDS.tolist(), CLUSTERS, CORES, NEIGHBOR_COUNTS)
)


@pytest.fixture(scope="module", autouse=True)
def no_broadcast(spark):
    with session_conf(spark, {BROADCAST_BYTES.key: -1}):
        yield


@pytest.fixture(scope="module")
def model(spark):
    return dbscan(points_table(spark, COORDS), DbscanSettings(2, 4))


def assert_rows_with_small_shuffle(df, expected):
    assert sorted(map(tuple, df.collect())) == expected
    assert rows_shuffled(df) < len(COORDS) / 10


def test_approximate_dbscan_clusters_on_integer_grid_coords(spark, checkpoints):
    result_df = approximate_dbscan(points_table(spark, COORDS), 2, 4, slack=0.1)
    step = 0.1 / TOLERANCE_FACTOR / np.sqrt(3)
    expected = zip(
        range(len(COORDS)),
        COORDS.tolist(),
        *brute_force.dbscan(np.rint(COORDS / step) * step, 2.1, 4),
    )
    assert collect_sorted_rows(
        result_df, "point_id", "coords", "cluster_id", "is_core"
    ) == list(expected)
    assert all(
        value.is_integer() for site in checkpoints[0].collect() for value in site.coords
    )


def test_save_joins_only_points_with_duplicate_coords(
    spark, model, tmp_path, monkeypatch
):
    written_dfs = []
    dataframe_cls = type(model.training)
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    model.save(str(tmp_path))
    saved_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/points"))
    assert saved_rows == EXPECTED_ROWS and np.signbit(saved_rows[-1][1][0])
    assert_rows_with_small_shuffle(written_dfs[0], EXPECTED_ROWS)


def test_predict_joins_only_queries_with_duplicate_coords(spark, model):
    query_coords = COORDS + 0.5
    cluster_ids = np.array(CLUSTERS)
    core_cluster_ids = np.multiply(CLUSTERS, CORES)
    expected = [
        (
            i,
            query_coords[i].tolist(),
            is_neighbor.sum(),
            predict(cluster_ids[is_neighbor], 4),
            predict(core_cluster_ids[is_neighbor], 4, False),
        )
        for i, is_neighbor in enumerate(
            brute_force.distances(query_coords, COORDS) <= 2
        )
    ]
    assert_rows_with_small_shuffle(
        model.predict(points_table(spark, query_coords, id_column="probe_id")), expected
    )


def test_labelling_with_custom_distance_joins_only_points_with_duplicate_coords(spark):
    labelled_df = dbscan(
        points_table(spark, COORDS), DbscanSettings(2, 4, euclidean(3).distance)
    ).points
    assert_rows_with_small_shuffle(
        labelled_df.drop("role"), [row[:4] for row in EXPECTED_ROWS]
    )


def test_rows_with_duplicate_or_null_ids_are_labelled_exactly_once(spark):
    rows = [(None, [9.0]), (1, [1.0]), (1, [1.0]), (2, [20.0]), (2, [30.0]), (3, [1.5])]
    labelled_df = dbscan(
        table(spark, rows, "point_id long, coords array<double>"), DbscanSettings(1, 3)
    ).points
    assert sorted(
        collect_sorted_rows(labelled_df, "point_id", "coords"), key=str
    ) == sorted(rows, key=str)


def test_noise_points_avoids_full_shuffle(model):
    expected = [
        (i, coords, n)
        for i, coords, cluster_id, _, n in EXPECTED_ROWS
        if not cluster_id
    ]
    assert_rows_with_small_shuffle(model.noise_points(), expected)


def test_clustered_points_avoids_full_shuffle(model):
    expected = [row[:4] for row in EXPECTED_ROWS if row[2]]
    assert_rows_with_small_shuffle(model.clustered_points().drop("role"), expected)


def test_dense_cell_search_does_not_shuffle_sparse_cells(spark, checkpoints):
    sites = Sites.of(
        points_table(
            spark, np.vstack([UNIFORM_POINTS, 60 + UNIFORM_POINTS[:20] / 1000])
        )
    )
    checkpoints.clear()
    with session_conf(spark, {**SMALL_DENSE_CELL_CONF, BROADCAST_BYTES.key: 1000}):
        dense_cells = Crowds.find(Neighborhood(sites, 2), 4)
    assert collect_sorted_rows(dense_cells.balls.df, "crowd_id", "n_sites") == [
        (len(UNIFORM_POINTS), 20)
    ]
    assert sum(rows_shuffled(df, carrying="array<double>") for df in checkpoints) < 20


def test_cluster_profiles_does_not_shuffle_large_clusters(spark):
    blob = UNIFORM_POINTS / 2
    outliers = 100 + 10.0 * np.arange(45).reshape(-1, 3)
    model = dbscan(
        points_table(spark, np.vstack([blob, outliers])), DbscanSettings(3, 1)
    )
    with session_conf(spark, {BROADCAST_BYTES.key: 500}):
        profiles = cluster_profiles(model).select("cluster_id", "n_points", "radius")
    radius = pytest.approx(np.linalg.norm(blob - blob.mean(axis=0), axis=1).max())
    expected = [
        (1, len(blob), radius),
        *((len(blob) + 1 + i, 1, 0) for i in range(len(outliers))),
    ]
    assert_rows_with_small_shuffle(profiles, expected)
