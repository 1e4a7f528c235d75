"""Queries that backfill a stored feed through a streaming job in micro-batches and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from loglode.operators.clustering.dbscan import DbscanModel
from loglode.plans.density_model import train_density_model
from loglode.queries import sql_parts
from loglode.queries.density import SETTINGS
from loglode.queries.sql_parts import (
    ARCHIVE_CTE,
    FEED_CTE,
    DBSCAN_MODEL_CTE,
    PROBES_CTE,
    STOP_LIST_CTE,
    build_query,
)
from loglode.session import scratch_path
from loglode.sources.tables import CALENDAR, POINT_DIMS, Tables
from loglode.streaming.logs import KindCounts, LogIngest, NewKindMonitor, TopicSeries
from loglode.streaming.probes import ProbePredictions


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and store each line by day with its header and delay, or quarantine it with a reason."""
    job = LogIngest(spark, scratch_path(spark, "log-ingest"), CALENDAR)
    job.backfill(Tables(spark, data_dir).read("syslog_feed"))
    ingested_df = job.lines().unionByName(job.quarantine(), allowMissingColumns=True)
    return ingested_df.select("feed_id", "status", "epoch_s", "host", "delay_s")


STREAM_LOG_INGEST_SQL = build_query(
    FEED_CTE,
    """SELECT feed_id,
        CASE WHEN line IS NULL THEN 'missing' WHEN NOT is_long THEN 'short' WHEN feed.host IS NULL THEN 'bad_header'
            ELSE 'ok' END AS status,
        if(is_long, epoch_s, NULL) AS epoch_s, if(is_long, host, NULL) AS host,
        if(is_long, floor(epoch(received_at))::BIGINT - feed.epoch_s, NULL) AS delay_s
    FROM feed""",
)


def stream_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and distinct hosts per message kind in ten-minute tumbling windows."""
    job = KindCounts(
        spark, scratch_path(spark, "kind-counts"), CALENDAR, window_seconds=600
    )
    job.backfill(Tables(spark, data_dir).read("syslog_feed"))
    return job.counts()


STREAM_KIND_COUNTS_SQL = build_query(
    FEED_CTE,
    """SELECT epoch_s // 600 * 600 AS window_s, kind, count(*) AS n_lines, count(DISTINCT host) AS n_hosts
    FROM long_feed WHERE host IS NOT NULL GROUP BY ALL""",
)


def stream_new_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message kinds in the feed that are absent from the archive. Each raises one alert on arrival."""
    tables = Tables(spark, data_dir)
    job = NewKindMonitor(spark, scratch_path(spark, "new-kinds"), tables.lines())
    job.backfill(tables.read("syslog_feed"))
    return job.kinds()


STREAM_NEW_KINDS_SQL = build_query(
    ARCHIVE_CTE,
    FEED_CTE,
    """SELECT kind, count(*) AS n_lines, min(feed_id) AS first_feed_id, arg_min(line, feed_id) AS example
    FROM long_feed WHERE kind NOT IN (SELECT kind FROM long_archive) GROUP BY kind""",
)


def stream_topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming feed lines against the stored topics and return them as a metric time series."""
    tables = Tables(spark, data_dir)
    topics_df = tables.read("imported_topics")
    output_dir = scratch_path(spark, "topic-series")
    job = TopicSeries(spark, output_dir, CALENDAR, topics_df, tables.stop_list())
    job.backfill(tables.read("syslog_feed"))
    return job.series()


STREAM_TOPIC_SERIES_SQL = build_query(
    FEED_CTE,
    STOP_LIST_CTE,
    sql_parts.documents("feed_terms", "long_feed"),
    sql_parts.best_topics("feed_terms", "feed_id"),
    """SELECT feed_id, epoch_s, host, topic_id,
        format('log.clustering {} 1 clusterId={} ip={} uniqueId={}', epoch_s, topic_id, host, feed_id) AS record
    FROM long_feed JOIN best_topics USING (feed_id) WHERE host IS NOT NULL""",
)


def stream_dbscan_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming probes against a stored DBSCAN model and return running counts per predicted cluster."""
    tables = Tables(spark, data_dir)
    output_dir = scratch_path(spark, "probe-verdicts")
    train_density_model(
        tables.read("metric_points"), POINT_DIMS, SETTINGS, f"{output_dir}/model"
    )
    job = ProbePredictions(
        spark, output_dir, DbscanModel.load(spark, f"{output_dir}/model"), POINT_DIMS
    )
    job.backfill(tables.read("probe_points"))
    return job.tally()


STREAM_DBSCAN_PREDICT_SQL = build_query(
    DBSCAN_MODEL_CTE,
    PROBES_CTE,
    sql_parts.predictions_cte("verdicts", "probes", "model", 2, 5),
    """SELECT cluster_id, count(DISTINCT id) AS n_probes, floor(epoch(min(seen_at)))::BIGINT AS first_seen_s,
        floor(epoch(max(seen_at)))::BIGINT AS last_seen_s
    FROM verdicts JOIN probe_points ON probe_id = id GROUP BY cluster_id""",
)
