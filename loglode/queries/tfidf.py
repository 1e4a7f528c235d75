"""Queries on the hashed TF-IDF vectors of log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.operators.clustering.dbscan import DbscanSettings
from loglode.operators.clustering.kmeans import sweep_k
from loglode.operators.clustering.leader import SQUARED_THRESHOLD
from loglode.operators.logs.fleet import find_nearest_peers
from loglode.operators.logs.syslog import utc_day
from loglode.operators.logs.tfidf import (
    TfidfCorpus,
    compute_document_frequencies,
    with_bucket_counts,
    with_idf,
)
from loglode.operators.wide.close_counts import with_close_counts
from loglode.plans import held_out
from loglode.queries.sql_parts import (
    CLUSTERED_LINES_CTE,
    EUCLIDEAN_DISTANCE,
    FEED_CTE,
    TFIDF_CTE,
    hashed,
    predictions_cte,
    build_query,
    tfidf_vectors_cte,
)
from loglode.session import scratch_path
from loglode.sources.tables import CALENDAR, Tables


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each mined line's message fields into ten buckets and return the counts per bucket."""
    return with_bucket_counts(Tables(spark, data_dir).lines()).select(
        "line_id", "counts"
    )


HASHING_TF_SQL = build_query(TFIDF_CTE, "SELECT line_id, counts FROM hashed")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each hash bucket over the archive."""
    return with_idf(
        compute_document_frequencies(Tables(spark, data_dir).lines())
    ).select("bucket", "df", "idf")


IDF_WEIGHTS_SQL = build_query(TFIDF_CTE, "SELECT bucket, df, idf FROM idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mined line's TF-IDF vector from its bucket counts and the archive's IDF weights."""
    corpus = TfidfCorpus.fit(Tables(spark, data_dir).lines())
    return corpus.lines.selectExpr("line_id", "coords AS vector")


TFIDF_VECTORS_SQL = build_query(
    TFIDF_CTE, "SELECT line_id, coords AS vector FROM vectors"
)


def tfidf_close_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each mined line's neighbors at a squared distance below 20 and find the lowest neighbor ID."""
    corpus = TfidfCorpus.fit(Tables(spark, data_dir).lines())
    neighbor_counts_df = with_close_counts(
        corpus.lines, corpus.sites(), SQUARED_THRESHOLD, "line_id"
    )
    return neighbor_counts_df.select("line_id", "n_close", "first_close_id")


TFIDF_CLOSE_COUNTS_SQL = build_query(
    TFIDF_CTE,
    """spots AS (
        SELECT coords, count(*) AS weight, min(line_id) AS id, min(line_id, 2)[2] AS second FROM vectors GROUP BY 1
    )""",
    """close AS (
        SELECT a.id, sum(b.weight) AS total, min(b.id) FILTER (b.id != a.id) AS elsewhere
        FROM spots a JOIN spots b ON list_distance(a.coords, b.coords) < sqrt(20) GROUP BY a.id
    )""",
    """SELECT line_id, (total - 1)::BIGINT AS n_close, least(elsewhere, if(line_id = id, second, id)) AS first_close_id
    FROM vectors JOIN spots USING (coords) JOIN close USING (id)""",
)


def host_nearest_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's nearest neighbor by mean TF-IDF vector. A large distance indicates an outlier host."""
    return find_nearest_peers(Tables(spark, data_dir).lines(), CALENDAR)


HOST_NEAREST_PEER_SQL = build_query(
    TFIDF_CTE,
    f"""hosts AS (
        SELECT host, count(*) AS n_lines, min(line_id) AS id,
            [{", ".join(f"avg(coords[{dim}])" for dim in range(1, 11))}] AS coords
        FROM vectors WHERE host IS NOT NULL GROUP BY host
    )""",
    f"""SELECT a.host, a.n_lines, b.host AS peer, {EUCLIDEAN_DISTANCE} AS distance
    FROM hosts a LEFT JOIN hosts b ON a.host != b.host
    QUALIFY row_number() OVER (PARTITION BY a.host ORDER BY distance, b.id) = 1""",
)


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost of the TF-IDF vectors for k = 25, 50, 100 and 200, to help choose k."""
    corpus = TfidfCorpus.fit(Tables(spark, data_dir).lines())
    return sweep_k(corpus.sites(), [25, 50, 100, 200]).withColumnRenamed(
        "n_points", "n_lines"
    )


def score_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feed lines to 100 k-means clusters trained on the archive, and write them out by cluster."""
    tables = Tables(spark, data_dir)
    feed_df = tables.raw_feed().withColumnRenamed("feed_id", "line_id")
    scored_df = _compute_held_out_scores(tables, feed_df).with_centers()
    return scored_df.selectExpr(
        "line_id AS feed_id", "coords AS vector", "cluster_id", "center", "sq_distance"
    )


def held_out_corpora_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster distribution and fit for the archive and each feed day, using 100 archive k-means clusters."""
    tables = Tables(spark, data_dir)
    feed_df = tables.raw_feed().selectExpr(
        "feed_id AS line_id", "line", "unix_seconds(received_at) AS epoch_s"
    )
    day = F.coalesce(utc_day().cast("string"), F.lit("undated"))
    return _compute_held_out_scores(tables, feed_df.withColumn("corpus", day)).drift()


def _compute_held_out_scores(
    tables: Tables, test_df: DataFrame
) -> held_out.HeldOutScores:
    output_dir = scratch_path(tables.spark, "held-out")
    return held_out.score_held_out(
        tables.spark, tables.read("syslog_lines"), test_df, 100, output_dir
    )


def held_out_dbscan_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed line's DBSCAN cluster in the archive: -1 if it would form a new cluster, 0 for noise."""
    tables = Tables(spark, data_dir)
    return held_out.predict_held_out(
        tables.lines(), tables.feed(), "feed_id", DbscanSettings()
    )


HELD_OUT_DBSCAN_PREDICT_SQL = build_query(
    CLUSTERED_LINES_CTE,
    FEED_CTE,
    hashed("hashed_feed", "long_feed"),
    tfidf_vectors_cte("feed_vectors", "hashed_feed"),
    "probes AS (SELECT feed_id AS id, coords FROM feed_vectors)",
    predictions_cte("verdicts", "probes", "line_model", 0.0001, 3),
    "SELECT id AS feed_id, n_neighbors, cluster_id FROM verdicts",
)
