"""Tests for meet-in-the-middle neighbor counting, checked against brute force."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglode.operators.core.joins import salt_hot_keys
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide import boxes
from loglode.operators.wide.close_counts import _assign_tail_groups, with_close_counts
from loglode.operators.wide.halves import SplitVectors, count_by_halves, estimate_steps
from loglode.operators.wide.spots import NO_ID, PointSet
from loglode.session import PAIR_SLICE_ROWS, TREE_SITES_PER_TASK, session_conf
from tests.support import points_table, collect_sorted_rows


def make_lattice_points(size, n_values=3, dims=10, seed=0):
    rng = np.random.default_rng(seed)
    return rng.permutation(
        np.unique(rng.integers(0, n_values, (size, dims)), axis=0)
    ).astype(float)


def brute_force_neighbor_stats(queries, targets, weights, threshold):
    sq_distances = np.square(queries.coords[:, None] - targets.coords).sum(axis=2)
    is_neighbor = (sq_distances < threshold) & (queries.ids[:, None] != targets.ids)
    return is_neighbor @ weights, np.where(is_neighbor, targets.ids, NO_ID).min(axis=1)


@settings(max_examples=300, deadline=None)
@given(
    seed=st.integers(0, 1000),
    size=st.integers(1, 150),
    dims=st.integers(1, 7),
    step=st.sampled_from([1, 0.1, 0.7]),
    offset=st.sampled_from([0, -1, 1e9]),
    squared_steps=st.sampled_from([0, 1, 2, 5, 5.5, 100]),
)
def test_counts_and_min_ids_are_exact_with_ties_at_threshold(
    seed, size, dims, step, offset, squared_steps
):
    coords = make_lattice_points(size, 4, dims, seed) * step + offset
    rng = np.random.default_rng(seed)
    ids = rng.permutation(len(coords)) + 2**60
    third = len(coords) // 3
    queries = PointSet(ids[third:], coords[third:])
    targets = PointSet(ids[: 2 * third + 1], coords[: 2 * third + 1])
    weights = rng.integers(1, 2**40, len(targets.ids))
    threshold = squared_steps * step**2
    actual = count_by_halves(
        SplitVectors.of(queries), SplitVectors.of(targets), weights, threshold
    )
    np.testing.assert_array_equal(
        actual, brute_force_neighbor_stats(queries, targets, weights, threshold)
    )


@pytest.mark.parametrize("far", [1e9, 1e200])
@pytest.mark.parametrize("place", [0, 3])
def test_counts_are_exact_with_outlier_in_either_half(far, place):
    coords = make_lattice_points(100, dims=4)
    coords[0, place] = far
    points = PointSet(np.arange(len(coords)), coords)
    weights = np.ones(len(coords), int)
    with np.errstate(over="ignore", invalid="ignore"):
        actual = count_by_halves(
            SplitVectors.of(points), SplitVectors.of(points), weights, 3
        )
        np.testing.assert_array_equal(
            actual, brute_force_neighbor_stats(points, points, weights, 3)
        )


def test_memory_is_bounded_when_outlier_forces_exact_check_of_all_pairs():
    coords = make_lattice_points(48_000)
    coords[0, 0] = 1e9
    targets = SplitVectors.of(PointSet(np.arange(len(coords)), coords))
    tracemalloc.start()
    count_by_halves(
        targets.take(targets.tails == targets.tails[1]),
        targets,
        np.ones(len(coords), int),
        20,
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 64 << 20


def test_steps_per_pair_decrease_with_lattice_density():
    steps_per_pair = []
    for size in 3000, 48_000:
        vectors = SplitVectors.of(
            PointSet(np.arange(len(coords := make_lattice_points(size))), coords)
        )
        steps_per_pair.append(
            estimate_steps(vectors.tails, vectors.heads) / len(coords) ** 2
        )
    assert steps_per_pair[1] < 0.02 and steps_per_pair[1] < steps_per_pair[0] / 10


def test_dense_lattice_is_counted_without_pairwise_leaf_scans(monkeypatch):
    coords = make_lattice_points(48_000) * np.linspace(0.9, 1.5, 10)
    targets = PointSet(np.arange(len(coords)), coords)
    weights = np.ones(len(coords), int)
    queries = PointSet(query_ids := np.lexsort(coords.T)[:200], coords[query_ids])
    monkeypatch.setattr(
        boxes,
        "closer_than",
        lambda *_: pytest.fail("A leaf was measured pair by pair."),
    )
    actual = boxes.count_close_neighbors(queries, targets, weights, 20)
    np.testing.assert_array_equal(
        actual, brute_force_neighbor_stats(queries, targets, weights, 20)
    )


def test_points_with_same_head_share_a_cell_unless_group_exceeds_max_size():
    coords = make_lattice_points(1000, dims=6) * [1, 1, 1, 5, 5, 5]
    vectors = SplitVectors.of(PointSet(np.arange(len(coords)), coords))
    cells = boxes.partition_into_boxes(coords, vectors, most=100, leading=3)
    assert len(set(zip(vectors.heads, cells))) == len(set(vectors.heads))
    assert (
        np.bincount(
            boxes.partition_into_boxes(coords, vectors, most=5, leading=3)
        ).max()
        <= 5
    )


@pytest.mark.parametrize(
    "sites_per_task", [32_768, 12_000], ids=["one cell", "many cells"]
)
def test_dense_lattice_counts_are_exact_across_tasks(spark, sites_per_task):
    coords = np.random.default_rng(0).integers(0, 5, (40_000, 6)).astype(float)
    points = points_table(spark, coords)
    targets = PointSet(np.arange(len(coords)), coords)
    with session_conf(spark, {TREE_SITES_PER_TASK.key: sites_per_task}):
        actual = collect_sorted_rows(
            with_close_counts(points, Sites.of(points), 20, "point_id"),
            "point_id",
            "n_close",
            "first_close_id",
        )
    sample = PointSet(targets.ids[::200], coords[::200])
    assert len(actual) == len(coords)
    assert actual[::200] == list(
        zip(
            sample.ids,
            *brute_force_neighbor_stats(sample, targets, np.ones(len(coords), int), 20),
        )
    )


def test_queries_with_same_tail_share_a_salt_unless_tail_is_hot_key(spark):
    coords = [[i, 0 if i < 2000 else i % 400 + 1] for i in range(6000)]
    queries = points_table(spark, coords, id_column="site_id").withColumn(
        "cell", F.lit(0)
    )
    with session_conf(spark, {PAIR_SLICE_ROWS.key: 400}):
        grouped_df = _assign_tail_groups(queries, dims=2)
    salted_df, _, join_keys = salt_hot_keys(
        grouped_df, queries, "cell", 400, keep_right_whole=True, together="team"
    )
    salts_per_tail = dict(
        salted_df.groupBy(F.col("coords")[1])
        .agg(F.count_distinct(*join_keys))
        .collect()
    )
    assert salts_per_tail.pop(0) > 5 and set(salts_per_tail.values()) == {1}
    assert salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 1000
