"""Helpers for converting and processing Arrow batches with NumPy, for steps that use matrix arithmetic."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_FAN_IN = 16
_SMALL_SUMMARY_BYTES = 256 << 10
_SUMMARY_SCHEMA = "task int, summary binary"
_CACHE_VALUES = 1 << 17


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return np.asarray(combined.flatten(), dtype).reshape(len(combined), -1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())


def row_chunks(
    num_rows: int, values_per_row: int, least_rows: int = 128
) -> Iterator[slice]:
    """Return row slices whose intermediate results fit in the CPU cache, with a minimum size of ``least_rows``."""
    chunk_size = max(least_rows, _CACHE_VALUES // max(1, values_per_row))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def meet_groups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tasks: int,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``meet`` to each group present on both sides. The caller must bound group sizes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_if_matched(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            meet(left_group, right_group).cast(arrow_schema)
            if left_group.num_rows and right_group.num_rows
            else arrow_schema.empty_table()
        )

    # Compute cost grows faster than data size, so Spark must not coalesce these partitions by size. Both sides often
    # derive from the same DataFrame, so toDF gives each its own columns to avoid self-join ambiguity.
    left_grouped, right_grouped = (
        side.toDF(*side.columns).repartition(tasks, *keys).groupBy(*keys)
        for side in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(apply_if_matched, schema)


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
    summary_bytes: int = 0,
) -> T | None:
    """Reduce a scan or checkpoint to a single fixed-size summary, or None if it is empty.

    Summaries are merged with a tree reduction, so each process receives only a few regardless of the partition
    count. If ``summary_bytes`` indicates that they can be large, the driver receives only one.
    """

    def merge_all(summaries: Iterable[T]) -> T | None:
        return reduce(
            lambda acc, summary: summary if acc is None else merge(acc, summary),
            summaries,
            None,
        )

    def serialize(summary: T | None) -> Iterator[pa.RecordBatch]:
        if summary is not None:
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {"task": partition_id, "summary": [cloudpickle.dumps(summary)]}
            )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from serialize(
            merge_all(summarize(batch) for batch in batches if batch.num_rows)
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from serialize(merge_all(_unpacked(batches)))

    num_partitions = df.rdd.getNumPartitions()
    summaries_df = df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    while num_partitions > (1 if summary_bytes > _SMALL_SUMMARY_BYTES else _FAN_IN):
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        repartitioned_df = summaries_df.repartitionById(
            num_partitions, F.col("task") % num_partitions
        ).sortWithinPartitions("task")
        summaries_df = repartitioned_df.mapInArrow(merge_partition, _SUMMARY_SCHEMA)
    return merge_all(_unpacked(summaries_df.toArrow().to_batches()))


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(summary.as_buffer())
        for batch in batches
        for summary in batch["summary"]
    )
