"""Queries that sample, label and aggregate DBSCAN clusters of the archive's TF-IDF vectors. Noise is one cluster."""

from pyspark.sql import DataFrame, SparkSession

from loglode.operators.core.snapshots import materialize
from loglode.operators.logs import labels, series
from loglode.operators.logs.fleet import summarize_noise_by_host
from loglode.operators.logs.syslog import with_header
from loglode.plans.mining import (
    MiningSettings,
    build_events,
    cluster_by_tfidf,
    build_series_writes,
)
from loglode.queries.sql_parts import (
    CLUSTERED_LINES_CTE,
    STOP_LIST_CTE,
    shared_fields,
    build_query,
    words,
)
from loglode.session import run_concurrently, scratch_path
from loglode.sources.tables import CALENDAR, Tables

_SAMPLE_RANKS_CTE = """
draws AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY md5('42:' || line_id))::INT AS draw,
        count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM clustered QUALIFY draw <= 5
)"""

_LABELLED_CTE = f"""{CLUSTERED_LINES_CTE}, {STOP_LIST_CTE}, {_SAMPLE_RANKS_CTE}, {shared_fields("draws", "cluster_id", "draw")},
names AS (
    SELECT cluster_id,
        list_filter({words("array_to_string(common, ' ')")}, lambda word: NOT list_contains(stopped, word)) AS terms,
        if(len(terms) > 0, array_to_string(terms, '_'), 'unidentified_group') AS label
    FROM shared_fields, stop_list
),
labelled AS (SELECT clustered.*, label FROM clustered JOIN names USING (cluster_id))"""


def _cluster_and_materialize(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    return materialize(
        cluster_by_tfidf(lines, MiningSettings("tfidf", "dbscan"), keep_text)
    )


def _labelled(tables: Tables, lines: DataFrame) -> DataFrame:
    return labels.label_lines(
        _cluster_and_materialize(lines), tables.stop_list(), texts=lines
    )


def sample_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of up to five lines per cluster."""
    clustered = _cluster_and_materialize(lines := Tables(spark, data_dir).lines())
    sample = labels.sample_clusters(clustered).join(
        labels.cluster_sizes(clustered, "cluster_size"), "cluster_id"
    )
    return labels.with_sampled_text(sample, lines).select(
        "cluster_id", "draw", "cluster_size", "line_id", "line"
    )


SAMPLE_PER_CLUSTER_SQL = build_query(
    CLUSTERED_LINES_CTE,
    _SAMPLE_RANKS_CTE,
    "SELECT cluster_id, draw, cluster_size, line_id, line FROM draws",
)


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's dense ID, size and a label built from the words common to up to five sampled lines."""
    tables = Tables(spark, data_dir)
    clustered = _cluster_and_materialize(lines := tables.lines())
    label_df = labels.generate_cluster_labels(
        clustered, tables.stop_list(), texts=lines
    )
    sizes = labels.cluster_sizes(clustered, "n_lines")
    return labels.with_dense_ids(label_df.join(sizes, "cluster_id")).select(
        "cluster_id", "dense_id", "n_lines", "label"
    )


CLUSTER_LABELS_SQL = build_query(
    _LABELLED_CTE,
    """SELECT cluster_id, row_number() OVER (ORDER BY cluster_id) - 1 AS dense_id, count(*) AS n_lines, label
    FROM labelled GROUP BY cluster_id, label""",
)


def label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mined line with its cluster ID and cluster label."""
    tables = Tables(spark, data_dir)
    labelled = labels.label_lines(
        _cluster_and_materialize(tables.lines(), keep_text=True), tables.stop_list()
    )
    return labelled.select("line_id", "cluster_id", "label", "line")


LABEL_LINES_SQL = build_query(
    _LABELLED_CTE, "SELECT line_id, cluster_id, label, line FROM labelled"
)


def event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled lines as metric records numbered in time order, and export them for a time-series database."""
    tables = Tables(spark, data_dir)
    events = build_events(_labelled(tables, lines := tables.lines()), lines, CALENDAR)
    run_concurrently(spark, *build_series_writes(events, scratch_path(spark, "series")))
    records = events.where("epoch_s IS NOT NULL").withColumn(
        "record", series.format_series_record()
    )
    return records.select("unique_id", "line_id", "epoch_s", "host", "label", "record")


EVENT_SERIES_SQL = build_query(
    _LABELLED_CTE,
    """events AS (
        SELECT row_number() OVER (ORDER BY epoch_s, line_id) - 1 AS unique_id, line_id, epoch_s, host, label
        FROM labelled WHERE host IS NOT NULL
    )""",
    """SELECT *, format('log.clustering {} 1 clusterId={} ip={} uniqueId={}', epoch_s, label, host, unique_id) AS record
    FROM events""",
)


def label_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by label, host and hour, for dashboards."""
    tables = Tables(spark, data_dir)
    return series.hourly_counts(
        _labelled(tables, with_header(tables.lines(), CALENDAR))
    )


LABEL_HOURLY_COUNTS_SQL = build_query(
    _LABELLED_CTE,
    """SELECT label, host, epoch_s // 3600 * 3600 AS hour_s, count(*) AS n_events,
        count(DISTINCT cluster_id) AS n_clusters
    FROM labelled WHERE host IS NOT NULL GROUP BY ALL""",
)


def noise_lines_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each host's lines classified as noise, to identify hosts with anomalous logs."""
    return summarize_noise_by_host(
        _cluster_and_materialize(with_header(Tables(spark, data_dir).lines(), CALENDAR))
    )


NOISE_LINES_BY_HOST_SQL = build_query(
    CLUSTERED_LINES_CTE,
    """SELECT host, count(*) AS n_lines, count(*) FILTER (cluster_id = 0) AS n_noise,
        count(DISTINCT nullif(cluster_id, 0)) AS n_clusters, n_noise / n_lines AS noise_share
    FROM clustered WHERE host IS NOT NULL GROUP BY host""",
)
