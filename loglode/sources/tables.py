"""Schemas and readers for the Parquet input tables, and the standard views shared by the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector
from loglode.operators.core.snapshots import spread
from loglode.operators.logs.syslog import LogCalendar, filter_long_lines
from loglode.operators.logs.terms import StopList, with_terms
from loglode.sources.text_files import load_stop_list

SCHEMAS = {
    "syslog_lines": "line_id long, source_path string, line string",
    "syslog_feed": "feed_id long, received_at timestamp, line string",
    "stopword_lines": "line_no long, line string",
    "point_lines": "point_id long, line string",
    "metric_points": "point_id long, coords array<double>",
    "probe_points": "probe_id long, seen_at timestamp, coords array<double>",
    "point_links": "src_id long, dst_id long",
    "matrix_cells": "matrix_id long, n_rows long, pos long, cell double",
    "imported_vectors": "term string, vector array<float>",
    "imported_topics": "topic_id long, term string, weight double",
    "start_centers": "center_id long, coords array<double>",
    "embeddings": "vec_id long, embedding array<float>",
}

# The year and time zone of the logs in these tables, and the number of dimensions per metric point.
CALENDAR = LogCalendar(2025, "UTC")
POINT_DIMS = 3


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``SCHEMAS``, each a file or directory named ``<table>.parquet`` in ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def raw_lines(self) -> DataFrame:
        """Return all rows of the log archive."""
        return spread(self.read("syslog_lines"), "line_id")

    def lines(self) -> DataFrame:
        """Return ``line_id`` and ``line`` for archive lines that meet the minimum length for mining."""
        return filter_long_lines(self.raw_lines()).select("line_id", "line")

    def raw_feed(self) -> DataFrame:
        """Return the log feed, deduplicated by ``feed_id`` to drop redeliveries."""
        return spread(self.read("syslog_feed"), "feed_id").dropDuplicates(["feed_id"])

    def feed(self) -> DataFrame:
        """Return ``feed_id`` and ``line`` for deduplicated feed lines that meet the minimum length for mining."""
        return filter_long_lines(self.raw_feed()).select("feed_id", "line")

    def stop_list(self) -> StopList:
        """Load the curated stop words."""
        return load_stop_list(self.spark, self.read("stopword_lines"))

    def documents(self) -> DataFrame:
        """Return ``line_id`` and ``terms`` for the archive's mined lines."""
        return with_terms(self.lines(), self.stop_list()).drop("line")

    def points(self, table_name: str = "metric_points") -> DataFrame:
        """Return the rows whose ``coords`` contain exactly ``POINT_DIMS`` values, all finite."""
        return self.read(table_name).where(
            is_finite_vector(F.col("coords"), POINT_DIMS)
        )

    def probes(self) -> DataFrame:
        """Return ``probe_id`` and ``coords`` for valid probes (later readings), deduplicated by ``probe_id``."""
        return (
            self.points("probe_points")
            .select("probe_id", "coords")
            .dropDuplicates(["probe_id"])
        )
