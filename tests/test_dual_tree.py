"""Tests for dual-tree neighbor counting between dense cells of query points and sites."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglode.operators.spatial import pack_counts
from loglode.operators.spatial.ball_tree import BallTree
from loglode.operators.spatial.dual_tree import sum_neighbor_weights
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.neighbors import with_neighbor_counts, neighbor_counts
from loglode.operators.spatial.pack_counts import SiteBlock, sum_block_weights
from loglode.operators.spatial.sites import Sites
from loglode.session import PACK_SITES, session_conf
from tests import brute_force
from tests.support import (
    SMALL_DENSE_CELL_CONF,
    collect_column,
    points_table,
    collect_sorted_rows,
)


def make_lattice_cluster(size, seed, side=3):
    """Generate points on a lattice with spacing 1/8, so that many pairs are at a distance of exactly 2."""
    return np.random.default_rng(seed).integers(1, 8 * side, (size, 3)) / 8


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 300),
    st.integers(1, 300),
    st.sampled_from([0, 1.5, 2, 9]),
    st.sampled_from([0, 1e9]),
)
def test_block_weight_sums_match_brute_force(left_size, right_size, shift, offset):
    rng = np.random.default_rng(left_size)
    block_coords = make_lattice_cluster(
        left_size, 1, side=1
    ) + offset, make_lattice_cluster(right_size, 2, side=1) + offset + [shift, 0, 0]
    left, right = (
        SiteBlock(coords[np.lexsort(coords.T)], rng.integers(1, 2**40, len(coords)))
        for coords in block_coords
    )
    is_neighbor = brute_force.distances(left.coords, right.coords) <= 2
    left_sums, right_sums = sum_block_weights(left, right, 2)
    assert np.array_equal(left_sums, is_neighbor @ right.weights) and np.array_equal(
        right_sums, left.weights @ is_neighbor
    )


@pytest.mark.parametrize(
    "metric, radius", [("euclidean", 2), ("manhattan", 3), ("canberra", 0.8123)]
)
def test_neighbor_counts_are_exact_for_dense_cluster_with_ties(spark, metric, radius):
    coords = np.vstack([make_lattice_cluster(1500, 0), 4 * make_lattice_cluster(40, 1)])
    with session_conf(spark, {**SMALL_DENSE_CELL_CONF, PACK_SITES.key: 70}):
        actual = collect_column(
            neighbor_counts(points_table(spark, coords), radius, metric), "n_neighbors"
        )
    assert (
        actual
        == (brute_force.distances(coords, coords, metric) <= radius)
        .sum(axis=1)
        .tolist()
    )


@pytest.mark.parametrize("metric", ["euclidean", "chebyshev"])
def test_grouped_weight_sums_are_exact_for_dense_queries_and_sites(spark, metric):
    target_coords = np.vstack(
        [make_lattice_cluster(600, 0), -3 - make_lattice_cluster(300, 1)]
    )
    query_coords = np.unique(make_lattice_cluster(900, 2, side=6) - 3, axis=0)
    sites = Sites.of(
        points_table(spark, target_coords), is_low=F.min(F.expr("coords[0] < 0"))
    )
    with session_conf(spark, SMALL_DENSE_CELL_CONF):
        sums = sum_neighbor_weights(
            Sites.of(points_table(spark, query_coords)),
            BallTree.of(Neighborhood(sites, 2, metric)),
            "is_low",
        )
    is_neighbor = brute_force.distances(query_coords, target_coords, metric) <= 2
    is_low = target_coords[:, 0] < 0
    expected = [
        (i, group, row[is_low == group].sum())
        for i, row in enumerate(is_neighbor)
        for group in (False, True)
    ]
    assert collect_sorted_rows(sums.groupBy("site_id", "is_low").agg(F.sum("n"))) == [
        row for row in expected if row[2]
    ]


def test_distance_computations_grow_subquadratically_in_dense_3d_cluster(
    spark, pairs_measured, monkeypatch
):
    task_pair_counts = []
    original_squared_lengths = pack_counts._squared_lengths
    totals = []
    for size in 10_000, 40_000:
        coords = np.random.default_rng(0).uniform(0, 3, (size, 3))
        sites = Sites.of(points := points_table(spark, coords))
        tree = BallTree.of(Neighborhood(sites, 2))
        counts = collect_column(
            with_neighbor_counts(points, sites, tree), "n_neighbors"
        )
        assert (
            counts[:200]
            == (brute_force.distances(coords[:200], coords) <= 2).sum(axis=1).tolist()
        )

        # Executor tasks can't be instrumented, so replay them on the driver for all block pairs across dense cells.
        members = (
            tree.members.df.selectExpr("crowd", "path[0] AS pack", "site_id")
            .orderBy("pack", "slot")
            .toPandas()
        )
        blocks = [
            (cell, coords[rows.site_id])
            for (cell, _), rows in members.groupby(["crowd", "pack"])
        ]
        with monkeypatch.context() as patch:
            patch.setattr(
                pack_counts,
                "_squared_lengths",
                lambda x: task_pair_counts.append(x.size // 3)
                or original_squared_lengths(x),
            )
            for (left_cell, left), (right_cell, right) in combinations(blocks, 2):
                if left_cell != right_cell:
                    sum_block_weights(
                        SiteBlock(left, np.ones(len(left), int)),
                        SiteBlock(right, np.ones(len(right), int)),
                        2,
                    )
        totals.append(
            pairs_measured()
            + sum(task_pair_counts.pop() for _ in range(len(task_pair_counts)))
        )
    assert totals[1] < 50_000_000 and totals[1] < 10 * totals[0]
