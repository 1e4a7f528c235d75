"""Tests for the pivot-partitioned nearest-neighbor join, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglode.operators.spatial.nearest import nearest_neighbors
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide import pivot_cells
from loglode.operators.wide.nearest_join import nearest_join
from loglode.operators.wide.spots import PointSet
from loglode.session import TREE_SITES_PER_TASK, session_conf
from tests import brute_force
from tests.point_sets import mixed_points
from tests.support import collect_column, points_table, collect_sorted_rows


@pytest.mark.parametrize("count, dims", [(1, 10), (3, 2)])
def test_join_is_exact_and_breaks_ties_by_smallest_id(spark, both_plans, count, dims):
    query_coords = mixed_points(1, dims)
    target_coords = np.vstack([mixed_points(2, dims), np.full((1, dims), -1e15)])
    queries = Sites.each(points_table(spark, query_coords)).select(
        "*", F.expr("nullif(site_id % 9, 8) AS except_id")
    )
    result_df = nearest_join(
        queries, Sites.each(points_table(spark, target_coords)), count
    )
    sq_distances = np.square(query_coords[:, None] - target_coords).sum(axis=2)
    expected = [
        (i, rank, j, sq_distances[i, j])
        for i, order in enumerate(sq_distances.argsort(kind="stable"))
        for rank, j in enumerate([j for j in order if j != i % 9 or j == 8][:count], 1)
    ]
    assert (
        collect_sorted_rows(
            result_df, "site_id", "place", "near_site_id", "sq_distance"
        )
        == expected
    )


@pytest.mark.parametrize("targets, expected", [(0, []), (2, [(0, 0), (0, 1)])])
def test_join_returns_all_targets_when_fewer_than_k(spark, targets, expected):
    query_df, target_df = (
        Sites.each(points_table(spark, np.ones((size, 5)))) for size in (1, targets)
    )
    assert (
        collect_sorted_rows(
            nearest_join(query_df, target_df, 3), "site_id", "near_site_id"
        )
        == expected
    )


def test_high_dimensional_nearest_neighbors_match_brute_force(spark):
    coords = mixed_points(dims=10)
    distances = brute_force.distances(coords, coords) + np.diag(
        np.full(len(coords), np.inf)
    )
    assert (
        collect_column(nearest_neighbors(points_table(spark, coords)), "neighbor_id")
        == distances.argmin(axis=1).tolist()
    )


def test_fraction_of_pairs_compared_decreases_with_size_in_ten_dimensions(monkeypatch):
    pair_counts = []
    original_squared_bounds = pivot_cells.squared_bounds
    pair_fractions = []
    monkeypatch.setattr(
        pivot_cells,
        "squared_bounds",
        lambda a, b: pair_counts.append(len(a) * len(b))
        or original_squared_bounds(a, b),
    )
    for size in 2000, 16_000:
        points = PointSet(
            np.arange(size), np.random.default_rng(0).normal(size=(size, 10))
        )
        neighbors = pivot_cells.PivotIndex(points, size).search(
            points, np.full(size, np.inf), 1
        )
        expected = brute_force.distances(points.coords[:100], points.coords).argsort()[
            :, 1
        ]
        assert neighbors.ids[:100, 0].tolist() == expected.tolist()
        pair_fractions.append(
            sum(pair_counts.pop() for _ in range(len(pair_counts))) / size**2
        )
    assert pair_fractions[1] < 0.6 * pair_fractions[0]


def test_queries_are_routed_to_few_cells(spark, checkpoints):
    rng = np.random.default_rng(0)
    coords = rng.normal(0, 30, (40, 10)).repeat(100, axis=0) + rng.normal(
        size=(4000, 10)
    )
    with session_conf(spark, {TREE_SITES_PER_TASK.key: 100}):
        actual = collect_column(
            nearest_neighbors(points_table(spark, coords)), "neighbor_id"
        )
    assert (
        actual[::20]
        == brute_force.distances(coords[::20], coords).argsort()[:, 1].tolist()
    )
    [routed_df] = [df for df in checkpoints if "route" in df.columns]
    assert routed_df.agg(F.avg(F.size("route"))).first()[0] < 6
