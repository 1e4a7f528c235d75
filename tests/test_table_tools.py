"""Tests for the core utilities used by other operators: snapshots, joins, row numbering and batch reduction."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector, run_lengths
from loglode.operators.core.batches import reduce_batches
from loglode.operators.core.joins import (
    fill_missing_keys,
    semi_join,
    lookup,
    match,
    salt_hot_keys,
    sparse_lookup,
)
from loglode.operators.core.ordering import (
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
)
from loglode.operators.core.snapshots import snapshot
from loglode.session import BROADCAST_BYTES, session_conf, get_shared_dir
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_sorted_rows,
    rows_shuffled,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some have a null key."""
    return spark.range(600, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )


@pytest.fixture
def unmerged_partitions(spark):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_snapshot_collects_stats_and_checkpoints_to_shared_dir(spark):
    result = snapshot(
        table(spark, [(1, ["x" * 1000]), (2, None)], "id long, words array<string>"),
        top=F.max("id"),
    )
    assert (result.rows, result.stats) == (2, {"top": 2}) and 1000 < result.size < 1200
    assert any(Path(urlparse(get_shared_dir(spark)).path).rglob("rdd-*"))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_equals_plain_join(spark, both_plans, skewed, how):
    names = spark.range(0, 60, 2).selectExpr("int(id) AS key", "string(id) AS name")
    assert collect_sorted_rows(
        lookup(skewed, names, "key", how)
    ) == collect_sorted_rows(skewed.join(names, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_on_array_key_equals_plain_join(spark, both_plans, skewed, how):
    df = skewed.selectExpr("id", "if(key IS NULL, NULL, array(-double(key), 1)) AS key")
    names = spark.range(0, -60, -2).selectExpr(
        "array(double(id), 1) AS key", "string(id) AS name"
    )
    expected = df.join(names, "key", how)
    assert collect_sorted_rows(
        lookup(df, names, "key", how), *expected.columns
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "extra", ["map('id', id)", "struct(array(map(id, 1)))", "parse_json(string(id))"]
)
def test_salting_splits_hot_keys_with_unhashable_columns(spark, skewed, extra):
    keys_df = spark.range(50).selectExpr("id AS key")
    salted = salt_hot_keys(
        skewed.selectExpr("key", f"{extra} AS extra"),
        keys_df,
        "key",
        20,
        keep_right_whole=True,
    )
    assert collect_sorted_rows(salted.join("left"), "key") == collect_sorted_rows(
        skewed, "key"
    )
    assert salted.left.groupBy(*salted.keys).count().agg(F.max("count")).first()[0] < 50


def test_match_equals_plain_join(both_plans, skewed):
    right = skewed.toDF("other_id", "key")
    assert collect_sorted_rows(
        match(skewed, snapshot(right), "key")
    ) == collect_sorted_rows(skewed.join(right, "key"))


def test_salting_bounds_group_size(skewed):
    salted = salt_hot_keys(skewed, skewed.toDF("other_id", "key"), "key", slice_rows=20)
    for side in (salted.left, salted.right):
        assert side.groupBy(*salted.keys).count().agg(F.max("count")).first()[0] <= 40


def test_tables_over_threshold_are_not_broadcast(spark, at_scale):
    joined = lookup(
        spark.range(10), spark.range(10).withColumn("name", F.lit("x")), "id"
    )
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_semi_join_and_fill_missing_keys(spark):
    df = table(spark, [(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    assert collect_sorted_rows(
        semi_join(df, table(spark, [(1,), (1,), (None,), (9,)], "id long"), "id")
    ) == [(1, "a")]
    filled = fill_missing_keys(
        df, table(spark, [(2, 5), (9, 5)], "id long, n long"), "id", {"n": 0}
    )
    assert collect_sorted_rows(filled, "id", "n") == [(1, 0), (2, 5), (3, 0)]


def test_rows_are_numbered_across_partitions(spark, skewed, unmerged_partitions):
    numbered = with_row_number(skewed, ["key", F.desc("id")], "number")
    assert numbered.rdd.getNumPartitions() > 1
    assert [row.number for row in numbered.collect()] == list(range(600))
    assert (
        numbered.drop("number").collect()
        == skewed.orderBy("key", F.desc("id")).collect()
    )
    assert with_row_number(spark.range(0), ["id"], "number").collect() == []


def test_running_aggregates_span_partitions(spark, unmerged_partitions):
    values = np.random.default_rng(0).integers(100, size=300).tolist()
    df = table(
        spark,
        zip(range(300), ["hot"] * 290 + ["cold"] * 10, values),
        "id long, g string, v long",
    )
    assert collect_column(
        with_preceding_sum(df, [], ["id"], "v", "out"), "out", "id"
    ) == [0, *accumulate(values[:-1])]
    expected = [
        None,
        *accumulate(values[:289], max),
        None,
        *accumulate(values[290:-1], max),
    ]
    assert (
        collect_column(with_preceding_max(df, ["g"], ["id"], "v", "out"), "out", "id")
        == expected
    )


def test_reduce_batches_tree_reduces_partial_results(spark):
    def sum_ids(df):
        return reduce_batches(df, lambda batch: batch["id"].to_numpy().sum(), np.add)

    assert sum_ids(spark.range(1000, numPartitions=40)) == 499_500
    assert sum_ids(spark.range(10).where("id < 0")) is None


def test_is_finite_vector_accepts_only_complete_finite_vectors(spark):
    vectors = [
        [1.0, -2.0],
        [1.0],
        None,
        [],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    df = table(spark, enumerate(vectors), "id long, v array<double>")
    assert (
        collect_column(df.withColumn("ok", is_finite_vector(F.col("v"), 2)), "ok", "id")
        == [True] + [False] * 7
    )


def test_run_lengths(spark):
    df = table(spark, enumerate([[1, 1, 2, 5, 5, 5], [3], []]), "id long, v array<int>")
    assert collect_column(
        df.withColumn("runs", run_lengths(F.col("v"))), "runs", "id"
    ) == [[2, 1, 3], [1], []]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_shuffles_few_unmatched_rows(spark, how):
    df = spark.range(5000).selectExpr("nullif(int(id), 7) AS key", "string(id) AS text")
    lookup_df = spark.range(0, 5000, 100).selectExpr("id AS key", "-id AS value")
    with session_conf(spark, {BROADCAST_BYTES.key: 0}):
        joined = sparse_lookup(df, lookup_df, "key", how)
        assert_same_rows(joined.collect(), df.join(lookup_df, "key", how).collect())
    assert rows_shuffled(joined) < 200
