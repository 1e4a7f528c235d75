"""Tests for histograms, spatial tiling and matrix operations."""

import numpy as np
import pytest

from loglode.operators.matrices import (
    SingularMatrixError,
    cells_to_rows,
    pseudo_inverse,
)
from loglode.operators.spatial.extent import histogram
from loglode.operators.spatial.tiles import TileSettings, Tiling
from tests.support import collect_column, points_table, collect_sorted_rows, table


def collect_histogram(spark, values, num_buckets):
    return collect_sorted_rows(
        histogram(
            table(spark, [(value,) for value in values], "value double"),
            "value",
            num_buckets,
        )
    )


def test_histogram_keeps_empty_buckets_and_includes_max_in_last_bucket(spark):
    assert collect_histogram(spark, [1, 3, 3, 4, 5, None], 4) == [
        (0, 1, 2, 1),
        (1, 2, 3, 0),
        (2, 3, 4, 2),
        (3, 4, 5, 2),
    ]
    assert collect_histogram(spark, [3, 3, 3], 16) == [(0, 3, 3, 3)]


def test_histogram_counts_match_floating_point_bucket_edges(spark):
    values = (np.arange(1, 92) / 10).tolist()
    buckets = collect_histogram(spark, values, 30)
    assert buckets[-1][2] == 9.1 and sum(n for *_, n in buckets) == len(values)
    assert all(
        n == sum(lo <= value < hi for value in values) for _, lo, hi, n in buckets[:-1]
    )


@pytest.mark.parametrize("values", [[], [1, np.nan], [1, np.inf]])
def test_histogram_rejects_empty_or_non_finite_input(spark, values):
    with pytest.raises(ValueError):
        collect_histogram(spark, values, 4)


def test_tiles_are_smaller_in_dense_regions(spark):
    points = points_table(
        spark, [[x] for x in (0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 10, 10.5, 11, 20)]
    )
    tiling = Tiling.fit(points, 1, TileSettings(eps=1, points_per_tile=4, levels=2))
    assert collect_sorted_rows(tiling.tiles()) == [
        ("r00", [0], [5], 9),
        ("r01", [5], [10], 0),
        ("r1", [10], [20], 4),
    ]
    assert collect_column(tiling.boundary_points(points), "point_id") == [
        0,
        1,
        2,
        3,
        8,
        9,
        10,
        11,
        12,
    ]


def test_tiles_cover_bounding_box_and_contain_assigned_points(spark, both_plans):
    coords = np.random.default_rng(0).exponential([30, 20], (500, 2))
    points = points_table(spark, coords)
    tiling = Tiling.fit(points, 2, TileSettings(eps=0.1, points_per_tile=20, splits=3))
    tiles = tiling.tiles().collect()
    assigned = tiling.assign(points).collect()
    assert sum(
        np.prod(np.subtract(tile.hi, tile.lo)) for tile in tiles
    ) == pytest.approx(np.ptp(coords, axis=0).prod())
    assert all(
        lo <= x <= hi
        for point in assigned
        for lo, x, hi in zip(point.lo, point.coords, point.hi)
    )
    assert sorted(point.tile for point in assigned) == sorted(
        tile.tile for tile in tiles for _ in range(tile.n)
    )


def test_degenerate_bounding_box_is_not_split(spark):
    points = points_table(spark, [[x, 7] for x in range(100)])
    tiling = Tiling.fit(points, 2, TileSettings(eps=1, points_per_tile=2))
    assert collect_sorted_rows(tiling.tiles()) == [("r", [0, 7], [99, 7], 100)]


def test_pseudo_inverse_of_square_matrix_equals_inverse(spark):
    inverse_columns = collect_column(
        pseudo_inverse(points_table(spark, [[2, 1, 0], [0, 3, 1], [1, 0, 4]])),
        "inverse_column",
    )
    assert np.allclose(
        np.transpose(inverse_columns) * 25, [[12, -4, 1], [1, 8, -2], [-3, 1, 6]]
    )


def test_pseudo_inverse_is_accurate_for_ill_conditioned_tall_matrix(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 3)) @ [
        [1, 1, 1],
        [0, 1e-2, 0],
        [0, 0, 1e-5],
    ]
    inverse_columns = collect_column(
        pseudo_inverse(points_table(spark, matrix)), "inverse_column"
    )
    assert np.allclose(np.transpose(inverse_columns) @ matrix, np.eye(3), atol=1e-8)


@pytest.mark.parametrize(
    "matrix", [[[1, 2], [2, 4]], [[1, 2]], [[0, 0], [0, 0]], [[1, 0], [0, 1e-7]], []]
)
def test_pseudo_inverse_rejects_singular_matrices(spark, matrix):
    with pytest.raises(SingularMatrixError):
        pseudo_inverse(points_table(spark, matrix))


def test_cells_to_rows_preserves_positions_when_cells_are_missing(spark):
    dense_cells = [(1, 2, pos, pos + 1.0) for pos in range(6)]
    sparse_cells = [
        (2, 3, 3, 7.0),
        (2, 3, 3, 7.0),
        (2, 2, 10, 8.0),
        (2, 3, 1, None),
        (2, 3, -1, 9.0),
        (2, 0, 50, 9.0),
    ]
    actual = cells_to_rows(
        table(
            spark,
            dense_cells + sparse_cells,
            "matrix_id long, n_rows long, pos long, cell double",
        )
    )
    expected = [
        (1, 0, [1, 3, 5]),
        (1, 1, [2, 4, 6]),
        (2, 0, [None, 7, None, None]),
        (2, 1, [None, None, None, 8]),
    ]
    assert collect_sorted_rows(actual) == expected
