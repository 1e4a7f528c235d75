"""Reports on log source files and hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.operators.clustering.dbscan import NOISE
from loglode.operators.core.joins import fill_missing_keys, lookup
from loglode.operators.core.ordering import with_preceding_max
from loglode.operators.core.snapshots import materialize, snapshot
from loglode.operators.logs.syslog import (
    LogCalendar,
    filter_valid_headers,
    filter_long_lines,
    with_header,
)
from loglode.operators.logs.tfidf import TfidfCorpus
from loglode.operators.spatial.nearest import nearest_neighbors

_STATUS_COUNT_COLUMNS = {
    "missing": "n_null",
    "short": "n_short",
    "ok": "n_good",
    "bad_header": "n_bad_header",
}


def summarize_file_quality(lines: DataFrame, log_calendar: LogCalendar) -> DataFrame:
    """Count rows by status, duplicate lines and valid out-of-order lines for each ``source_path``."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(name)
        for status, name in _STATUS_COUNT_COLUMNS.items()
    ]
    counts = (
        lines.withColumn("status", log_calendar.status(F.col("line")))
        .groupBy("source_path")
        .agg(
            F.count("*").alias("n_rows"),
            *status_counts,
            (F.count("line") - F.count_distinct("line")).alias("n_repeats"),
        )
    )
    timestamps = materialize(
        filter_valid_headers(filter_long_lines(lines), log_calendar).select(
            "source_path", "line_id", "epoch_s"
        )
    )
    late_counts = (
        with_preceding_max(
            timestamps, ["source_path"], ["line_id"], "epoch_s", "latest"
        )
        .groupBy("source_path")
        .agg(F.count_if(F.col("epoch_s") < F.col("latest")).alias("n_late"))
    )
    return fill_missing_keys(counts, late_counts, "source_path", {"n_late": 0})


def summarize_host_activity(
    archive: DataFrame, feed: DataFrame, log_calendar: LogCalendar
) -> DataFrame:
    """Return the archive and feed line counts and the last-seen time for each host in the archive."""

    def aggregate_by_host(lines: DataFrame, suffix: str) -> DataFrame:
        by_host = filter_valid_headers(lines, log_calendar).groupBy("host")
        return by_host.agg(
            F.count("*").alias(f"n_{suffix}"), F.max("epoch_s").alias(f"last_{suffix}")
        )

    return fill_missing_keys(
        aggregate_by_host(archive, "archive"),
        aggregate_by_host(feed, "feed"),
        "host",
        {"n_feed": 0},
    ).select(
        "host",
        "n_archive",
        "n_feed",
        (F.col("n_feed") == 0).alias("silent"),
        F.greatest("last_archive", "last_feed").alias("last_epoch_s"),
    )


def summarize_noise_by_host(clustered: DataFrame) -> DataFrame:
    """Count total lines, lines labeled as noise by DBSCAN and distinct clusters for each ``host``."""
    cluster_id = F.col("cluster_id")
    return (
        clustered.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(cluster_id == NOISE).alias("n_noise"),
            F.count_distinct(F.when(cluster_id != NOISE, cluster_id)).alias(
                "n_clusters"
            ),
        )
        .withColumn("noise_share", F.col("n_noise") / F.col("n_lines"))
    )


def find_nearest_peers(lines: DataFrame, log_calendar: LogCalendar) -> DataFrame:
    """Find each host's nearest ``peer`` by mean TF-IDF vector, and the ``distance`` to it."""
    corpus = TfidfCorpus.fit(with_header(lines, log_calendar).drop("epoch_s"))
    mean_tfidf = F.array(
        *(
            F.avg(F.col("counts")[bucket]) * idf
            for bucket, idf in enumerate(corpus.weights.idf)
        )
    )
    host_vectors = snapshot(
        corpus.lines.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_id").alias("point_id"),
            mean_tfidf.alias("coords"),
        )
    )
    peer_names = host_vectors.select(
        F.col("point_id").alias("neighbor_id"), F.col("host").alias("peer")
    )
    peers = lookup(
        nearest_neighbors(host_vectors.df), peer_names, "neighbor_id", "left"
    )
    return peers.select("host", "n_lines", "peer", "distance")
