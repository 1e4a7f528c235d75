"""Row numbers and running aggregates that avoid moving a whole table or group into a single partition.

The table is sorted into range partitions. Each partition is processed independently and then adjusted by an aggregate
of the preceding partitions. There is at most one adjustment row per partition, so the adjustments can be broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.operators.core.snapshots import materialize

Order = Sequence[str | Column]


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a zero-based row number. ``order_by`` must have no ties; the result is materialized in that order."""
    sorted_df = _materialize_sorted_runs(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy("_run").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_run"] + 1 if partition_stats else 1)
    start = 0
    for partition_id, row_count, first_row_id in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_run]")
    return sorted_df.select(*df.columns, (F.col("_place") + offset).alias(output_col))


def ordered_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Run a null-safe inner join on unique ``keys``, range-partitioned by ``order_by``, an ordering of those keys.

    Both sides go into the same range partitions, where matching rows are aggregated into one. Sorting or numbering the
    result in that order then needs no further shuffle.
    """
    sides = {"_left": left, "_right": right}
    packed = [
        side.select(*keys, F.struct(*side.drop(*keys).columns).alias(name))
        for name, side in sides.items()
    ]
    partitioned = (
        packed[0]
        .unionByName(packed[1], allowMissingColumns=True)
        .repartitionByRange(*order_by)
    )
    merged = partitioned.groupBy(*keys).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in sides)
    )
    return merged.dropna(subset=list(sides)).select(*keys, "_left.*", "_right.*")


def with_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` over the preceding rows of each group, or 0 for the first row."""
    return _with_preceding_aggregate(
        df,
        group_by,
        order_by,
        value_col,
        output_col,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value_col`` over the preceding rows of each group, or null for the first row."""
    return _with_preceding_aggregate(
        df, group_by, order_by, value_col, output_col, F.max, F.greatest
    )


def _materialize_sorted_runs(df: DataFrame, order_by: Order) -> DataFrame:
    position_columns = {
        "_run": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_columns))


def _with_preceding_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    sorted_df = _materialize_sorted_runs(df, [*group_by, *order_by])
    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*group_by, "_run")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sorted_df.groupBy(*group_by, "_run")
        .agg(aggregate(value_col).alias(value_col))
        .select(
            *group_by,
            "_run",
            aggregate(value_col).over(preceding_partitions).alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    result = combine(F.col("_carried"), aggregate(value_col).over(preceding_rows))
    return sorted_df.join(
        F.broadcast(prefix_aggregates), [*group_by, "_run"], "left"
    ).select(*df.columns, result.alias(output_col))
