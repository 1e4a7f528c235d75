"""Tests that results are unchanged by task retries and executor loss."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from loglode.operators.core.ordering import with_row_number
from loglode.operators.core.snapshots import snapshot
from tests import brute_force
from tests.point_sets import mixed_points
from tests.support import collect_column, points_table


def inject_task_failure(df):
    """Return the same rows, but fail the second partition's first task attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if (task_context.partitionId(), task_context.attemptNumber()) == (1, 0):
            raise ConnectionError("A failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_snapshot_stats_do_not_double_count_retried_task(spark):
    result = snapshot(
        inject_task_failure(spark.range(100_000, numPartitions=2)), total=F.sum("id")
    )
    assert (result.rows, result.stats["total"], result.df.count()) == (
        100_000,
        sum(range(100_000)),
        100_000,
    )


def test_row_numbers_have_no_gaps_or_duplicates_after_task_retry(spark):
    numbered_df = with_row_number(
        inject_task_failure(spark.range(1000, numPartitions=3)),
        [F.desc("id")],
        "number",
    )
    assert collect_column(numbered_df, "number", "id") == list(reversed(range(1000)))


def test_dbscan_clusters_are_unchanged_after_task_retry(spark):
    coords = mixed_points()
    model = dbscan(
        inject_task_failure(points_table(spark, coords)), DbscanSettings(2, 5)
    )
    assert (
        collect_column(model.points, "cluster_id")
        == brute_force.dbscan(coords, 2, 5)[0]
    )


def test_row_numbers_and_dbscan_clusters_are_unchanged_after_shuffle_data_loss(
    spark, executor_losses
):
    losses, coords = executor_losses(), mixed_points()
    numbered_df = with_row_number(
        spark.range(1000, numPartitions=3), [F.desc("id")], "number"
    )
    model = dbscan(points_table(spark, coords), DbscanSettings(2, 5))
    assert collect_column(numbered_df, "number", "id") == list(reversed(range(1000)))
    assert collect_column(model.points, "cluster_id") == brute_force.dbscan(
        coords, 2, 5
    )[0] and any(losses)
