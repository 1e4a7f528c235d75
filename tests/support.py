"""Helpers for building inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglode import session
from loglode.sources.tables import SCHEMAS

SMALL_DENSE_CELL_CONF = {
    session.DENSE_CELL_SITES.key: 6,
    session.DENSE_CELL_PAIRS.key: 0,
}
LARGE_SCALE_CONF = {
    **SMALL_DENSE_CELL_CONF,
    session.BROADCAST_BYTES.key: -1,
    session.KEY_SLICE_ROWS.key: 20,
    session.PAIR_SLICE_ROWS.key: 40,
    session.PACK_SITES.key: 10,
    session.EDGES_PER_TASK.key: 60,
    session.TREE_SITES_PER_TASK.key: 30,
    session.LEADER_SITES_PER_TASK.key: 25,
    session.INLINE_STOPWORDS.key: 1,
    session.TOPIC_COLUMNS.key: 1,
}


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def lines_table(spark, lines):
    return table(spark, enumerate(lines), "line_id long, line string")


def points_table(spark, coords, ids=None, id_column="point_id"):
    rows = zip(
        range(len(coords)) if ids is None else map(int, ids),
        np.asarray(coords, float).tolist(),
    )
    return table(spark, rows, f"{id_column} long, coords array<double>")


def collect_column(df, column, order_by="point_id"):
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def collect_sorted_rows(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def rows_shuffled(df, carrying=""):
    """Return the total number of shuffle records written while computing ``df``."""
    return sum(shuffle_row_counts(df, carrying))


def shuffle_row_counts(df, carrying=""):
    """Yield the records written by each shuffle in the executed plan whose schema string contains ``carrying``."""
    plans = [df._jdf.queryExecution().executedPlan()]
    for plan in plans:
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        else:
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Exchange" and carrying in plan.schema().catalogString():
            yield plan.metrics().apply("shuffleRecordsWritten").value()


def read_output_lines(output_dir):
    """Read the lines of all part files in a directory, in filename order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.execute(sql)
        return [description[0] for description in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal in any order, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _approx_equal(list(got), list(wanted)), f"{tuple(got)} != {wanted}"


def _sort_key(row):
    return [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list)
    ]


def _approx_equal(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
