import numpy as np

from loglode.operators.clustering import silhouettes
from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from tests import brute_force
from tests.support import points_table, collect_sorted_rows


def test_nearest_other_cluster_is_exact_with_few_per_point_searches(spark, monkeypatch):
    rng = np.random.default_rng(0)
    blobs = rng.uniform(10, 300, (60, 2)).repeat(20, axis=0) + rng.uniform(
        0, 1, (1200, 2)
    )
    coords = np.vstack([blobs, np.arange(150)[:, None] * [2.0, 0]])
    query_counts = []
    original_join = silhouettes.nearest_join
    monkeypatch.setattr(
        silhouettes,
        "nearest_join",
        lambda *args: query_counts.append(args[0].rows) or original_join(*args),
    )
    scored = silhouettes.silhouettes(
        dbscan(points_table(spark, coords), DbscanSettings(2, 2))
    )
    _, labels, nearest_ids, nearest_dists = map(
        np.array,
        zip(
            *collect_sorted_rows(scored, "point_id", "cluster_id", "rival_id", "rival")
        ),
    )

    cluster_ids = np.unique(labels)
    squared_dists = brute_force.distances(coords, coords) ** 2
    mean_dists = np.column_stack(
        [
            squared_dists[:, labels == cluster_id].mean(axis=1)
            for cluster_id in cluster_ids
        ]
    )
    mean_dists[labels[:, None] == cluster_ids] = np.inf
    assert np.array_equal(
        nearest_ids, cluster_ids[mean_dists.argmin(axis=1)]
    ) and np.allclose(nearest_dists, mean_dists.min(axis=1), rtol=1e-9)
    assert len(query_counts) == 2 and sum(query_counts) < len(coords) / 5
