"""Compare each query with its reference SQL on full tables, edge-case rows and empty tables."""

import pytest

from tests.odd_tables import write_tables
from tests.query_runs import QUERIES, SQL, QueryRuns
from tests.support import assert_same_rows

QUERIES_REQUIRING_POINTS = {
    "coordinate_histograms",
    "matrix_inverse",
    "nearest_neighbor_histogram",
    "neighbor_count_histogram",
}
EMPTY_INPUT_RESULTS = {
    "approx_vocabulary_size": [("all", "", 0, 0)],
    "lda_log_likelihood": [(0, 0, None, None)],
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return QueryRuns(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


def assert_query_matches_sql(name, runs):
    actual = runs.actual(name)
    rows = [tuple(row.values()) for row in actual.to_pylist()]
    if name in SQL:
        expected_columns, expected_rows = runs.expected(name)
        assert actual.column_names == expected_columns
        assert_same_rows(rows, expected_rows)
    return rows


@pytest.mark.parametrize("name", SQL)
def test_full_tables(name, on_full_tables):
    assert assert_query_matches_sql(name, on_full_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_rows(name, on_odd_rows):
    assert assert_query_matches_sql(name, on_odd_rows) or name in SQL


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REQUIRING_POINTS))
def test_empty_tables(name, on_empty_tables):
    rows = assert_query_matches_sql(name, on_empty_tables)
    assert name in SQL or rows == EMPTY_INPUT_RESULTS.get(name, [])


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_POINTS))
def test_queries_requiring_points_raise_on_empty_tables(name, on_empty_tables):
    with pytest.raises(ValueError, match="at least one|singular"):
        on_empty_tables.actual(name)
