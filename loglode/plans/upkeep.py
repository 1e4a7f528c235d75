"""Stored aggregates that are updated incrementally, without rescanning the archive.

Each update atomically publishes a new version and skips input whose id has already been ingested. Updates are
therefore idempotent: they can safely be interrupted, retried or given overlapping batches.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.operators.core.snapshots import snapshot
from loglode.operators.logs.kinds import with_kind
from loglode.operators.logs.syslog import LogCalendar, with_header
from loglode.operators.logs.tfidf import BUCKETS, compute_document_frequencies, with_idf
from loglode.session import run_concurrently
from loglode.sources.files import require_absent
from loglode.sources.versions import VersionedFolder


class IncrementalSummary(ABC):
    """Base class for a versioned summary of log lines that new batches can be merged into.

    Version 0 summarizes the archive. Each later version stores the cumulative ``summary`` and its new ``feed_ids``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def create(self, archive: DataFrame) -> None:
        """Summarize the archive's lines into a new store."""
        require_absent(self._folder.spark, self._folder.location(0))
        self._folder.publish(
            0,
            lambda folder: self._summarize(archive).write.parquet(f"{folder}/summary"),
        )

    def merge(self, feed: DataFrame) -> None:
        """Merge the lines whose ``feed_id`` has not been ingested yet. Does nothing if there are none."""
        spark = self._folder.spark
        latest_version = self._folder.require_latest()
        unseen = feed.select("feed_id", "line").dropDuplicates(["feed_id"])
        if latest_version:
            id_paths = [
                f"{self._folder.location(version)}/feed_ids"
                for version in range(1, latest_version + 1)
            ]
            unseen = unseen.join(
                spark.read.schema("feed_id long").parquet(*id_paths),
                "feed_id",
                "left_anti",
            )
        new_lines = snapshot(unseen)

        def write_version(folder: str) -> None:
            summary = self._combine(
                self.read(latest_version), self._summarize(new_lines.df)
            )
            run_concurrently(
                spark,
                lambda: summary.write.parquet(f"{folder}/summary"),
                lambda: new_lines.df.select("feed_id").write.parquet(
                    f"{folder}/feed_ids"
                ),
            )

        if new_lines.rows:
            self._folder.publish(latest_version + 1, write_version)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the summary as of the given version, defaulting to the latest."""
        return self._folder.read(
            self._folder.require_latest() if version is None else version, "summary"
        )

    @abstractmethod
    def _summarize(self, lines: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _combine(self, stored: DataFrame, new: DataFrame) -> DataFrame: ...


class KindCatalog(IncrementalSummary):
    """Catalog of each message ``kind`` with its line count, time range and ``change`` status from the last merge."""

    def __init__(self, spark: SparkSession, path: str, log_calendar: LogCalendar):
        super().__init__(spark, path)
        self._calendar = log_calendar

    def _summarize(self, lines: DataFrame) -> DataFrame:
        return (
            with_kind(with_header(lines, self._calendar))
            .groupBy("kind")
            .agg(
                F.count("*").alias("n_lines"),
                F.min("epoch_s").alias("first_epoch_s"),
                F.max("epoch_s").alias("last_epoch_s"),
                F.lit("unchanged").alias("change"),
            )
        )

    def _combine(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        combined = stored.withColumn("change", F.lit("unchanged")).unionByName(
            new.withColumn("change", F.lit("inserted"))
        )
        return combined.groupBy("kind").agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_epoch_s").alias("first_epoch_s"),
            F.max("last_epoch_s").alias("last_epoch_s"),
            F.when(F.count("*") > 1, "updated")
            .otherwise(F.min("change"))
            .alias("change"),
        )


class IdfStore(IncrementalSummary):
    """Document frequencies and line counts for TF-IDF. Unlike the IDF weights, these are additive across batches."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        super().__init__(spark, path)
        self._buckets = buckets

    def weights(self) -> DataFrame:
        """Return each ``bucket`` with its counts, its current ``idf`` and the ``old_idf`` from the archive alone."""
        baseline_idf = with_idf(self.read(0), "old_idf").select("bucket", "old_idf")
        return with_idf(self.read().join(baseline_idf, "bucket"))

    def _summarize(self, lines: DataFrame) -> DataFrame:
        return compute_document_frequencies(lines, self._buckets)

    def _combine(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        return (
            stored.unionByName(new)
            .groupBy("bucket")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("df").alias("df"))
        )
