"""Tests for radius joins, neighbor counts and nearest neighbor search, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglode.functions.metrics import METRICS, manhattan
from loglode.operators.core.snapshots import snapshot
from loglode.operators.spatial.ball_tree import BallTree
from loglode.operators.spatial.nearest import core_distances, nearest_neighbors
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.neighbors import (
    neighbor_counts,
    pair_distances,
    radius_search,
    radius_self_join,
)
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide import boxes
from loglode.operators.wide.approximate_nearest import (
    ForestSettings,
    _build_neighbor_groups,
    approximate_nearest,
)
from loglode.operators.wide.close_counts import with_close_counts
from loglode.session import BROADCAST_BYTES, session_conf
from tests import brute_force
from tests.point_sets import mixed_points
from tests.support import (
    collect_column,
    points_table,
    collect_sorted_rows,
    rows_shuffled,
    table,
)


def distances_excluding_self(coords, metric="euclidean"):
    return brute_force.distances(coords, coords, metric) + np.diag(
        np.full(len(coords), np.inf)
    )


@pytest.mark.parametrize("dims", [3, 40])
def test_pair_distances_in_low_and_high_dimensions(spark, dims):
    coords = np.pad([[1, 2, 0], [4, 6, 0]], [(0, 0), (dims - 3, 0)])
    pairs = table(
        spark, [(0, 1), (0, 1), (0, None), (0, 5)], "src_id long, dst_id long"
    )
    [row] = pair_distances(
        pairs, points_table(spark, coords), {name: name for name in METRICS}
    ).collect()
    assert tuple(row) == pytest.approx((0, 1, 5, 7, 4, 1.1, 17))


@pytest.mark.parametrize(
    ("metric", "radius", "dims"),
    [
        *(
            (name, 2, 3)
            for name in ("euclidean", "manhattan", "chebyshev", "earth_movers")
        ),
        *[
            ("canberra", 0.0513, 3),
            ("canberra", 1.2345, 2),
            ("euclidean", 0.25, 1),
            ("euclidean", 5, 20),
        ],
    ],
)
def test_radius_self_join_matches_brute_force(spark, metric, radius, dims):
    coords = mixed_points(dims=dims)
    expected = np.argwhere(
        np.triu(distances_excluding_self(coords, metric) <= radius)
    ).tolist()
    actual = collect_sorted_rows(
        radius_self_join(points_table(spark, coords), radius, metric),
        "left_id",
        "right_id",
    )
    assert actual == list(map(tuple, expected))


def test_vantage_points_prune_pairs_when_axis_pruning_cannot(spark, pairs_measured):
    pair_fractions = []
    for size in 500, 4000:
        rng = np.random.default_rng(0)
        centers = rng.choice([-1, 1], (50, 6)) * np.exp(rng.normal(0, 1, (50, 6)))
        coords = centers.repeat(size // 50, axis=0) * rng.uniform(0.5, 2, (size, 6))
        actual = radius_self_join(points_table(spark, coords), 1.1, "canberra").where(
            "left_id < 100"
        )
        expected = np.argwhere(
            np.triu(brute_force.distances(coords[:100], coords, "canberra") <= 1.1, 1)
        )
        assert collect_sorted_rows(actual, "left_id", "right_id") == list(
            map(tuple, expected.tolist())
        )
        pair_fractions.append(pairs_measured() / size**2)
    assert pair_fractions[1] < 0.7 * pair_fractions[0] < 0.1


def test_pivot_search_with_custom_distance_function_matches_named_metric(spark):
    points = points_table(spark, mixed_points())
    pivot_pairs = radius_self_join(points, 2, manhattan(3).distance)
    assert collect_sorted_rows(pivot_pairs) == collect_sorted_rows(
        radius_self_join(points, 2, "manhattan")
    )


def test_radius_search_matches_brute_force(spark, both_plans):
    coords, probes = mixed_points(1), mixed_points(2)
    actual = radius_search(
        points_table(spark, probes, id_column="probe_id"),
        points_table(spark, coords),
        2,
    )
    distances = brute_force.distances(probes, coords)
    assert collect_sorted_rows(actual) == [
        (i, j, distances[i, j]) for i, j in np.argwhere(distances <= 2)
    ]


@pytest.mark.parametrize(("metric", "radius"), [("euclidean", 2), ("canberra", 0.0313)])
def test_neighbor_counts_include_self_once(spark, both_plans, metric, radius):
    coords = mixed_points()
    actual = collect_column(
        neighbor_counts(points_table(spark, coords), radius, metric), "n_neighbors"
    )
    assert (
        actual
        == (brute_force.distances(coords, coords, metric) <= radius)
        .sum(axis=1)
        .tolist()
    )


def test_dense_cluster_is_counted_without_enumerating_pairs(spark):
    sites = Sites.of(
        points_table(spark, np.random.default_rng(0).uniform(5, 5.01, (5000, 3)))
    )
    tree = BallTree.of(Neighborhood(sites, 2))
    dense_regions = tree.crowds
    assert (
        dense_regions.loose.df.isEmpty()
        and dense_regions.balls.rows <= 8
        and dense_regions.balls.stats["outer"] < 0.02
    )
    assert tree.weigh_neighbors(sites.df).agg(F.sum("n")).first()[0] == 5000**2


def test_neighbor_counts_compare_smaller_fraction_of_pairs_as_density_grows(
    spark, pairs_measured
):
    pair_fractions = []
    for size in 3000, 24_000:
        coords = np.random.default_rng(0).uniform(0, 3, (size, 2))
        counts = collect_column(
            neighbor_counts(points_table(spark, coords), 2), "n_neighbors"
        )
        assert (
            counts[:200]
            == (brute_force.distances(coords[:200], coords) <= 2).sum(axis=1).tolist()
        )
        pair_fractions.append(pairs_measured() / size**2)
    assert pair_fractions[1] < 0.05 and pair_fractions[1] < pair_fractions[0] / 2


def test_close_counts_compare_smaller_fraction_of_pairs_as_lattice_density_grows(
    monkeypatch,
):
    comparisons = []
    closer_than = boxes.closer_than
    pair_fractions = []
    monkeypatch.setattr(
        boxes,
        "closer_than",
        lambda *args: comparisons.append(closer_than(*args)) or comparisons[-1],
    )
    for size in 2000, 32_000:
        coords = np.unique(
            np.random.default_rng(0).poisson(1.2, (size, 10)), axis=0
        ) * np.linspace(0.4, 0.9, 10)
        candidates = boxes.PointSet(np.arange(len(coords)), coords)
        queries = boxes.PointSet(candidates.ids[:: size // 200], coords[:: size // 200])
        boxes.count_close_neighbors(queries, candidates, np.ones(len(coords), int), 20)
        pair_fractions.append(
            sum(comparisons.pop().size for _ in range(len(comparisons)))
            / len(queries.ids)
            / len(coords)
        )
    assert pair_fractions[1] < 0.75 * pair_fractions[0]


@pytest.mark.parametrize("size", [2000, 16_000])
def test_nearest_neighbors_bound_candidates_and_shuffled_rows(
    spark, pairs_measured, size
):
    rng = np.random.default_rng(0)
    multiscale_outliers = [
        rng.normal(size=(1, 3)) * 4.0**power for power in range(3, 30)
    ]
    points = points_table(
        spark, np.vstack([rng.uniform(0, 10, (size, 3)), *multiscale_outliers])
    )
    with session_conf(spark, {BROADCAST_BYTES.key: 100 * size}):
        (result := nearest_neighbors(points)).collect()
    assert rows_shuffled(result) < 16 * size and pairs_measured() < 200 * size


def test_huge_coordinates_do_not_overflow_the_grid(spark):
    points = points_table(
        spark, [[1e300, -1e19], [1e300, -1e19], [-1e300, 3], [0.0, 3], [-0.0, 4]]
    )
    assert collect_column(neighbor_counts(points, 1), "n_neighbors") == [2, 2, 1, 2, 2]


def test_invalid_arguments_are_rejected(spark):
    with pytest.raises(ValueError, match="equally wide"):
        neighbor_counts(
            table(
                spark,
                [(0, [1.0]), (1, [1.0, 2.0])],
                "point_id long, coords array<double>",
            ),
            1,
        )
    with pytest.raises(ValueError, match="Unknown distance"):
        neighbor_counts(points_table(spark, [[1.0]]), 1, "cosine")
    with pytest.raises(ValueError, match="positive"):
        neighbor_counts(points_table(spark, [[1.0]]), 0)


@pytest.mark.parametrize(
    ("metric", "dims"), [("euclidean", 3), ("earth_movers", 10), ("canberra", 2)]
)
def test_nearest_neighbors_are_exact_and_break_ties_by_smallest_id(
    spark, at_scale, metric, dims
):
    coords = mixed_points(dims=dims)
    actual = (
        nearest_neighbors(points_table(spark, coords), metric)
        .orderBy("point_id")
        .collect()
    )
    distances = distances_excluding_self(coords, metric)
    assert [row.neighbor_id for row in actual] == distances.argmin(axis=1).tolist()
    assert [row.distance for row in actual] == pytest.approx(distances.min(axis=1))


def test_single_point_has_no_neighbor(spark):
    assert collect_sorted_rows(
        nearest_neighbors(points_table(spark, [[1, 2]])), "neighbor_id", "distance"
    ) == [(None, None)]


def test_core_distances_count_duplicate_points(spark):
    coords = np.vstack([mixed_points(), mixed_points()[:40]])
    expected = np.sort(brute_force.distances(coords, coords), axis=1)[:, 4]
    assert collect_column(
        core_distances(points_table(spark, coords), 5), "core_distance"
    ) == pytest.approx(expected)
    assert core_distances(points_table(spark, [[0], [1], [1], [9]]), 5).isEmpty()


def test_close_counts_threshold_is_exclusive(spark, both_plans):
    rng = np.random.default_rng(0)
    coords = np.vstack(
        [rng.poisson(1, (400, 6)), rng.poisson(30, (20, 6)), np.ones((100, 6))]
    )
    points = points_table(spark, coords)
    actual = collect_sorted_rows(
        with_close_counts(points, Sites.of(points), 20, "point_id"),
        "point_id",
        "n_close",
        "first_close_id",
    )
    is_close = (np.square(coords[:, None] - coords).sum(axis=2) < 20) & ~np.eye(
        len(coords), dtype=bool
    )
    assert actual == [
        (i, row.sum(), row.argmax() if row.any() else None)
        for i, row in enumerate(is_close)
    ]


def test_approximate_neighbors_have_high_recall_and_prefer_duplicate_vectors(
    spark, both_plans
):
    rng = np.random.default_rng(0)
    coords = np.vstack(
        [rng.normal(size=(600, 24)), rng.normal(50, 0.01, (300, 24)), np.ones((3, 24))]
    )
    actual = (
        approximate_nearest(points_table(spark, coords)).orderBy("point_id").collect()
    )
    distances = distances_excluding_self(coords)
    assert all(
        row.distance == pytest.approx(distances[row.point_id, row.neighbor_id])
        for row in actual
    )
    assert (
        np.mean([row.distance for row in actual] <= 1.1 * distances.min(axis=1)) >= 0.94
    )
    assert [row.neighbor_id for row in actual[-3:]] == [901, 900, 900]


@pytest.mark.parametrize("size", [1000, 8000])
def test_approximate_neighbors_bound_candidates_per_site(spark, checkpoints, size):
    coords = np.random.default_rng(0).normal(size=(size, 16))
    forest = ForestSettings(leaf_sites=64)
    actual = collect_column(
        approximate_nearest(points_table(spark, coords), forest=forest), "distance"
    )
    exact_distances = np.sort(brute_force.distances(coords[:300], coords), axis=1)[:, 1]
    num_passes = sum("place" in df.columns for df in checkpoints)
    assert np.mean(actual[:300] <= 1.1 * exact_distances) >= 0.94
    assert (
        0 < num_passes * (forest.trees * forest.leaf_sites + forest.neighbors**2) < 1500
    )


def nearest_distances(coords):
    return np.array(
        [np.partition(np.linalg.norm(coords - point, axis=1), 1)[1] for point in coords]
    )


def test_approximate_neighbors_reach_target_recall_despite_slow_convergence(spark):
    coords = np.random.default_rng(0).normal(size=(2000, 64))
    actual = approximate_nearest(
        points_table(spark, coords),
        recall=0.8,
        forest=ForestSettings(leaf_sites=10, neighbors=3),
    )
    assert (
        0.8
        <= np.mean(
            collect_column(actual, "distance") <= 1.1 * nearest_distances(coords)
        )
        < 1
    )


def test_approximate_neighbors_need_no_extra_pass_for_an_outlier(spark, checkpoints):
    coords = np.random.default_rng(0).normal(size=(900, 8))
    pass_counts = []
    for last_point_value in 0.0, 1e15:
        coords[-1] = last_point_value
        actual = collect_column(
            approximate_nearest(
                points_table(spark, coords), forest=ForestSettings(leaf_sites=40)
            ),
            "distance",
        )
        assert np.mean(actual <= 1.1 * nearest_distances(coords)) >= 0.98
        pass_counts.append(
            sum("place" in checkpoints.pop().columns for _ in range(len(checkpoints)))
        )
    assert pass_counts[1] <= pass_counts[0] <= 2


def test_approximate_neighbors_are_exact_when_target_recall_is_unreachable(spark):
    coords = np.vstack(
        [np.random.default_rng(0).normal(size=(399, 8)), np.full((1, 8), 1e15)]
    )
    actual = approximate_nearest(
        points_table(spark, coords), ratio=0.5, forest=ForestSettings(leaf_sites=50)
    )
    assert collect_column(actual, "distance") == pytest.approx(
        nearest_distances(coords)
    )


def test_neighbor_group_of_hub_node_is_split(spark):
    edges = [(0, 1), (0, 2), *((site_id, 0) for site_id in range(3, 1003))]
    graph = snapshot(table(spark, edges, "site_id long, near_site_id long"))
    groups = (
        _build_neighbor_groups(graph, ForestSettings(leaf_sites=50))
        .groupBy("group")
        .agg(F.collect_list("site_id"))
        .collect()
    )
    hub_groups = [set(members) for _, members in groups if len(members) > 1]
    assert len(hub_groups) == 20 and all(
        {1, 2} < members and len(members) < 90 for members in hub_groups
    )
    assert set.union(*hub_groups) == set(range(1, 1003))


@pytest.mark.parametrize(
    "size, expected", [(0, []), (1, [(0, None, None)]), (2, [(0, 1, 5.0), (1, 0, 5.0)])]
)
def test_approximate_neighbors_handle_empty_and_tiny_inputs(spark, size, expected):
    points = points_table(spark, np.array([[0.0, 0.0], [3.0, 4.0]])).where(
        F.col("point_id") < size
    )
    assert (
        collect_sorted_rows(
            approximate_nearest(points), "point_id", "neighbor_id", "distance"
        )
        == expected
    )
