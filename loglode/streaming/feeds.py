"""Read and deduplicate at-least-once feeds delivered as streams of Parquet files."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed(
    spark: SparkSession, path: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, no matter how late a duplicate arrives.

    Spark's streaming deduplication shuffles every duplicate, so each Arrow batch is deduplicated first.
    This prevents a relay that keeps resending one row from overloading the task that handles its id.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
