"""Streaming jobs over a log feed of ``feed_id``, ``received_at`` and ``line``, deduplicated by ``feed_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import materialize, snapshot
from loglode.operators.logs.kinds import with_kind
from loglode.operators.logs.series import (
    METRIC_NAME,
    parse_series_records,
    format_series_record,
)
from loglode.operators.logs.syslog import (
    LogCalendar,
    filter_valid_headers,
    filter_long_lines,
    utc_day,
    window_start,
    with_header,
)
from loglode.operators.logs.terms import StopList, with_terms
from loglode.operators.logs.topics import TopicScorer
from loglode.sources.versions import RunningSummary
from loglode.streaming.feeds import deduplicate_stream
from loglode.streaming.job import StreamJob, OutputWriters


class LogIngest(StreamJob):
    """Writes valid lines to ``lines``, partitioned by the header's UTC day, and invalid lines to ``quarantine``."""

    _SCHEMA = "feed_id long, received_at timestamp, line string, status string"

    def __init__(self, spark: SparkSession, path: str, log_calendar: LogCalendar):
        super().__init__(spark, path)
        self._calendar = log_calendar

    def lines(self) -> DataFrame:
        """Return the valid lines with ``epoch_s``, ``host``, ``day`` and the arrival delay ``delay_s``."""
        return self._output("lines").read_all(
            f"{self._SCHEMA}, epoch_s long, host string, delay_s long, day date"
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid rows, with the rejection reason in ``status``."""
        return self._output("quarantine").read_all(self._SCHEMA)

    def _changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "feed_id").withColumn(
            "status", self._calendar.status(F.col("line"))
        )

    def _writes(self, batch_df: DataFrame, batch_id: int) -> OutputWriters:
        time_columns = {
            "delay_s": F.unix_seconds("received_at") - F.col("epoch_s"),
            "day": utc_day(),
        }
        valid_df = with_header(
            batch_df.where("status = 'ok'"), self._calendar
        ).withColumns(time_columns)
        return {
            "lines": valid_df.write.partitionBy("day").parquet,
            "quarantine": batch_df.where("status != 'ok'").write.parquet,
        }


class KindCounts(StreamJob):
    """Maintains line and distinct host counts per message kind and event-time window in ``counts``.

    Totals are stored in that table rather than the state store. They are kept per host, so no row holds a set of hosts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log_calendar: LogCalendar,
        window_seconds: int = 600,
    ):
        super().__init__(spark, path)
        self._calendar = log_calendar
        self._window_seconds = window_seconds
        self._by_host = RunningSummary(
            self._output("counts"),
            "window_s long, kind string, host string, n_lines long",
            lambda df: df.groupBy("window_s", "kind", "host").agg(
                F.sum("n_lines").alias("n_lines")
            ),
        )

    def counts(self) -> DataFrame:
        """Return the current ``n_lines`` and ``n_hosts`` per ``window_s`` and ``kind``. Totals never decrease."""
        aggregations = F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_hosts")
        return self._by_host.read().groupBy("window_s", "kind").agg(*aggregations)

    def _changes(self, stream: DataFrame) -> DataFrame:
        lines_df = with_kind(
            filter_valid_headers(_deduplicate_long_lines(stream), self._calendar)
        )
        return lines_df.select(
            window_start(self._window_seconds).alias("window_s"), "kind", "host"
        )

    def _writes(self, batch_df: DataFrame, batch_id: int) -> OutputWriters:
        return {
            "counts": self._by_host.version_for(
                batch_id, batch_df.withColumn("n_lines", F.lit(1))
            ).write.parquet
        }


class NewKindMonitor(StreamJob):
    """Writes to ``alerts`` when a message kind missing from the archive first appears, and its totals to ``kinds``.

    No totals are tracked for kinds that are already in the archive.
    """

    _SCHEMA = "kind string, n_lines long, first_feed_id long, example string"

    def __init__(self, spark: SparkSession, path: str, archive: DataFrame):
        super().__init__(spark, path)
        self._known = snapshot(with_kind(archive).select("kind").distinct())
        self._kinds = RunningSummary(
            self._output("kinds"), self._SCHEMA, self._per_kind
        )

    def alerts(self) -> DataFrame:
        """Return each new kind as of the micro-batch in which it first appeared, with the batch id as ``version``."""
        return self._output("alerts").read_all(self._SCHEMA)

    def kinds(self) -> DataFrame:
        """Return each new ``kind`` with its running ``n_lines``, its ``first_feed_id`` and that line as ``example``."""
        return self._kinds.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        lines_df = with_kind(_deduplicate_long_lines(stream))
        return lines_df.selectExpr(
            "kind", "1L AS n_lines", "feed_id AS first_feed_id", "line AS example"
        )

    def _writes(self, batch_df: DataFrame, batch_id: int) -> OutputWriters:
        new_kinds_df = materialize(
            self._per_kind(lookup(batch_df, self._known, "kind", "left_anti"))
        )
        return {
            "alerts": new_kinds_df.join(
                self._kinds.read(before=batch_id), "kind", "left_anti"
            ).write.parquet,
            "kinds": self._kinds.version_for(batch_id, new_kinds_df).write.parquet,
        }

    @staticmethod
    def _per_kind(df: DataFrame) -> DataFrame:
        return df.groupBy("kind").agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_feed_id").alias("first_feed_id"),
            F.min_by("example", "first_feed_id").alias("example"),
        )


class TopicSeries(StreamJob):
    """Scores lines against stored topics and appends one metric record per line to the ``series`` text output."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log_calendar: LogCalendar,
        topics: DataFrame,
        stop_list: StopList,
        metric_name: str = METRIC_NAME,
    ):
        super().__init__(spark, path)
        self._calendar = log_calendar
        self._scorer = TopicScorer(topics)
        self._stop_list = stop_list
        self._metric_name = metric_name

    def series(self) -> DataFrame:
        """Return every ``record`` written, with its ``feed_id``, ``epoch_s``, ``host`` and ``topic_id``."""
        records_df = parse_series_records(
            self._output("series").read_all("record string", "text")
        )
        return records_df.selectExpr(
            "unique_id AS feed_id",
            "epoch_s",
            "host",
            "bigint(label) AS topic_id",
            "record",
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return filter_valid_headers(_deduplicate_long_lines(stream), self._calendar)

    def _writes(self, batch_df: DataFrame, batch_id: int) -> OutputWriters:
        scored_df = self._scorer.score(
            with_terms(batch_df, self._stop_list).drop("line")
        )
        return {
            "series": scored_df.select(
                format_series_record(self._metric_name, "topic_id", "feed_id")
            ).write.text
        }


def _deduplicate_long_lines(stream: DataFrame) -> DataFrame:
    return deduplicate_stream(
        filter_long_lines(stream).select("feed_id", "line"), "feed_id"
    )
