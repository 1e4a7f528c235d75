"""Base class for streaming jobs: directory layout, state store configuration, startup, writes and recovery."""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglode.operators.core.snapshots import materialize
from loglode.session import run_concurrently, session_conf
from loglode.sources.files import get_file_count_and_size
from loglode.sources.versions import VersionedFolder
from loglode.streaming.feeds import read_feed

# Maps each output name to a function that writes one micro-batch to the given directory.
OutputWriters = dict[str, Callable[[str], None]]

# Rows can be redelivered at any time, so deduplication state never expires and must be able to spill to disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under ``path``.

    Restarting with the same path resumes from the checkpoint. Each micro-batch's output is versioned by its
    batch id, so replaying a batch after a failure is idempotent. There is no watermark, so late rows are
    never dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process ``stream`` every ``trigger_interval`` (e.g. ``"1 minute"``), or only the available data if omitted.

        ``state_partitions`` defaults to one per core and cannot be changed after the first start.
        """
        writer = (
            self._changes(stream)
            .writeStream.foreachBatch(self._store)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        with session_conf(
            self.spark,
            {**_ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": num_partitions},
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()

    def backfill(
        self, df: DataFrame, batches: int = 3, batch_bytes: int = 64 << 30
    ) -> None:
        """Process a static table in roughly ``batches`` micro-batches, or more if they would exceed ``batch_bytes``.

        The table is staged in the job's ``inbox`` directory without a shuffle, and later backfills append to it.
        The number of state partitions matches the table's partition count, with a minimum of two.
        """
        inbox_dir = f"{self.path}/inbox"
        num_partitions = max(2, df.rdd.getNumPartitions())
        staging_dir = f"{inbox_dir}/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            staging_dir
        )
        num_files, total_bytes = get_file_count_and_size(self.spark, staging_dir)
        files_per_batch = max(
            1, num_files // max(batches, math.ceil(total_bytes / batch_bytes))
        )
        self.catch_up(
            read_feed(self.spark, f"{inbox_dir}/*", df.schema, files_per_batch),
            num_partitions,
        )

    def _output(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the state, so it must happen exactly once even if every write is skipped.
        writers = self._writes(materialize(batch_df), batch_id)
        run_concurrently(
            self.spark,
            *(
                partial(self._output(name).publish, batch_id, writers[name])
                for name in writers
            ),
        )

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations and return the new rows of each micro-batch."""

    @abstractmethod
    def _writes(self, batch_df: DataFrame, batch_id: int) -> OutputWriters:
        """Return the output writers for one micro-batch."""
