"""Tests for the tiled radius join, used when tables are too large to broadcast."""

import numpy as np
import pytest

from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from loglode.operators.clustering.leader import leader_clusters
from loglode.operators.spatial.neighbors import radius_search
from loglode.plans.growing_model import IncrementalDbscanModel
from loglode.session import BROADCAST_BYTES, PAIR_SLICE_ROWS, session_conf
from tests import brute_force
from tests.support import (
    SMALL_DENSE_CELL_CONF,
    points_table,
    collect_sorted_rows,
    rows_shuffled,
    shuffle_row_counts,
)

UNIFORM_POINTS = np.random.default_rng(0).uniform(-40, 40, (2000, 3))


@pytest.fixture(autouse=True)
def no_broadcast(spark):
    with session_conf(spark, {BROADCAST_BYTES.key: -1}):
        yield


def max_coord_rows_shuffled(dfs):
    return max(
        row_count
        for df in dfs
        for row_count in shuffle_row_counts(df, carrying="double")
    )


@pytest.mark.parametrize(
    "metric", ["euclidean", "manhattan", "chebyshev", "earth_movers"]
)
def test_shuffles_most_probes_once_and_finds_pairs_across_tile_boundaries(
    spark, metric
):
    probes = points_table(spark, UNIFORM_POINTS, id_column="probe_id")
    points = points_table(spark, UNIFORM_POINTS)
    pairs_df = radius_search(probes, points, 2, metric)
    expected = np.argwhere(
        brute_force.distances(UNIFORM_POINTS, UNIFORM_POINTS, metric) <= 2
    ).tolist()
    assert (
        sorted([row.probe_id, row.point_id] for row in pairs_df.collect()) == expected
    )
    assert rows_shuffled(pairs_df) < 2.6 * len(UNIFORM_POINTS)


def test_splitting_oversized_tile_finds_each_pair_once(spark):
    coords = UNIFORM_POINTS[:300] / 10
    probes = points_table(spark, coords, id_column="probe_id")
    points = points_table(spark, coords)
    with session_conf(spark, {PAIR_SLICE_ROWS.key: 10}):
        pairs = collect_sorted_rows(
            radius_search(probes, points, 2), "probe_id", "point_id"
        )
    assert pairs == list(
        map(tuple, np.argwhere(brute_force.distances(coords, coords) <= 2))
    )


def test_dbscan_limits_point_replication_in_shuffles(spark, checkpoints):
    dbscan(points_table(spark, UNIFORM_POINTS), DbscanSettings(2, 2, "manhattan"))
    assert max_coord_rows_shuffled(checkpoints) < 2 * len(UNIFORM_POINTS)


def test_incremental_dbscan_limits_point_replication_in_shuffles(
    spark, tmp_path, checkpoints
):
    model = IncrementalDbscanModel(spark, f"{tmp_path}/model")
    model.create(
        dbscan(points_table(spark, UNIFORM_POINTS[:1000]), DbscanSettings(2, 2))
    )
    model.add(points_table(spark, UNIFORM_POINTS[1000:], id_column="probe_id"))
    assert model.members().checkpoint().count() == len(UNIFORM_POINTS)
    assert max_coord_rows_shuffled(checkpoints) < 2 * len(UNIFORM_POINTS)


def test_leader_clustering_limits_point_replication_in_shuffles(spark, checkpoints):
    leader_clusters(points_table(spark, UNIFORM_POINTS), 4)
    assert max_coord_rows_shuffled(checkpoints) < 2 * len(UNIFORM_POINTS)


def test_dense_cell_does_not_trigger_shuffle_of_sparse_point_edges(spark, checkpoints):
    lattice = np.indices((12, 12, 12)).reshape(3, -1).T
    coords = np.vstack([lattice, 100 + UNIFORM_POINTS[:20] / 1000])
    with session_conf(spark, SMALL_DENSE_CELL_CONF):
        model = dbscan(points_table(spark, coords), DbscanSettings(2, 5))
    assert max(
        row_count for df in checkpoints for row_count in shuffle_row_counts(df)
    ) < 3 * len(coords)
    assert collect_sorted_rows(model.points.groupBy("cluster_id").count()) == [
        (1, len(lattice)),
        (len(lattice) + 1, 20),
    ]
