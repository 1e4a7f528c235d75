"""Reliable checkpoints that collect statistics as they are written."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from loglode.session import get_shared_dir

Store = Callable[[DataFrame], DataFrame]

_MIN_ROWS_TO_REPARTITION = 5000
_SMALL_TABLE_BYTES = 8 << 20
_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame with its row count, size in bytes and any additional requested aggregates."""

    df: DataFrame
    rows: int
    size: int
    stats: dict[str, Any]

    def derive(self, df: DataFrame, copies: int = 1) -> Self:
        """Wrap a derived ``df`` that holds each row at most ``copies`` times. Row count and size are upper bounds."""
        return replace(self, df=df, rows=self.rows * copies, size=self.size * copies)

    def where(self, condition: str | Column) -> Self:
        """Filter rows, keeping the original row count and size as upper bounds."""
        return self.derive(self.df.where(condition))

    def select(self, *columns: str | Column) -> Self:
        """Select columns, keeping the original row count and size as upper bounds."""
        return self.derive(self.df.select(*columns))

    @property
    def tasks(self) -> int:
        """The task count for compute-heavy work on these rows. Spark considers only bytes and would use too few."""
        return max(
            self.df.sparkSession.sparkContext.defaultParallelism,
            self.size // _BYTES_PER_TASK,
        )

    def spread(self, key: str) -> DataFrame:
        """Repartition by ``key`` into ``tasks`` partitions, unless the table is tiny or already large enough to fill them."""
        num_partitions = self.tasks
        should_repartition = (
            self.rows >= _MIN_ROWS_TO_REPARTITION
            and self.size < num_partitions * _SMALL_TABLE_BYTES
        )
        return (
            self.df.repartition(num_partitions, key) if should_repartition else self.df
        )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def snapshot(
    df: DataFrame, store: Store = materialize, /, **aggregates: Column
) -> Snapshot:
    """Materialize a DataFrame and collect its row count, size and the given aggregates in the same pass.

    Checkpoints retain Spark's size estimate, and joins multiply estimates. A loop that joins its own results must
    therefore ``store`` them as files, or the estimate doubles in digits on each iteration and stalls query planning.
    """
    metrics = {"_rows": F.expr("count(1)"), "_size": total_bytes(df), **aggregates}
    observation = Observation()
    stored_df = store(
        df.observe(observation, *(value.alias(name) for name, value in metrics.items()))
    )
    stats = dict(observation.get)
    return Snapshot(stored_df, stats.pop("_rows"), stats.pop("_size"), stats)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's size in bytes in Spark's row format."""
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by ``key`` to use all cores. Larger inputs are returned without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _size_sql(value_sql: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates a value's size in bytes in Spark's row format."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{value_sql}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_sql(f"item{depth}", data_type.elementType, depth + 1)
        if element_size.isdigit():
            return f"24 + coalesce({element_size}L * array_size({value_sql}), 0)"
        return f"24 + coalesce(aggregate({value_sql}, 0L, (total{depth}, item{depth}) -> total{depth} + {element_size}), 0)"
    return "8"
