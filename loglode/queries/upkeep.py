"""Incremental update queries: store a result for the archive, merge in new data and return the updated state."""

from pyspark.sql import DataFrame, SparkSession

from loglode.operators.clustering.dbscan import dbscan
from loglode.plans.growing_model import IncrementalDbscanModel
from loglode.plans.upkeep import IdfStore, KindCatalog
from loglode.queries import sql_parts
from loglode.queries.density import SETTINGS
from loglode.queries.sql_parts import (
    ARCHIVE_CTE,
    FEED_CTE,
    DBSCAN_MODEL_CTE,
    PROBES_CTE,
    TFIDF_CTE,
    build_query,
)
from loglode.session import scratch_path
from loglode.sources.tables import CALENDAR, Tables


def kind_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the archive's message kind catalog and return each kind with its change type."""
    tables = Tables(spark, data_dir)
    catalog = KindCatalog(spark, scratch_path(spark, "kind-catalog"), CALENDAR)
    catalog.create(tables.lines())
    catalog.merge(tables.feed())
    return catalog.read()


KIND_CATALOG_UPSERT_SQL = build_query(
    ARCHIVE_CTE,
    FEED_CTE,
    """SELECT kind, count(*) AS n_lines, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s,
        if(count(feed_id) = 0, 'unchanged', if(count(line_id) = 0, 'inserted', 'updated')) AS change
    FROM (SELECT kind, epoch_s, line_id FROM long_archive
        UNION ALL BY NAME SELECT kind, epoch_s, feed_id FROM long_feed)
    GROUP BY kind""",
)


def idf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the archive's stored document frequencies and return the old and new IDF weights."""
    tables = Tables(spark, data_dir)
    store = IdfStore(spark, scratch_path(spark, "idf-store"))
    store.create(tables.lines())
    store.merge(tables.feed())
    return store.weights()


IDF_REFRESH_SQL = build_query(
    TFIDF_CTE,
    FEED_CTE,
    sql_parts.hashed("hashed_feed", "long_feed"),
    """totals AS (
        SELECT bucket, n_lines + (SELECT count(*) FROM hashed_feed) AS n_lines,
            df + (SELECT count(*) FROM hashed_feed WHERE counts[bucket + 1] > 0) AS df, idf AS old_idf
        FROM idf
    )""",
    "SELECT *, ln((n_lines + 1) / (df + 1)) AS idf FROM totals",
)


def dbscan_add_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the probes to the stored DBSCAN model and return each point's current and previous cluster."""
    tables = Tables(spark, data_dir)
    model = IncrementalDbscanModel(spark, scratch_path(spark, "growing-model"))
    model.create(dbscan(tables.points(), SETTINGS))
    model.add(tables.probes())
    return model.members().select("origin", "id", "cluster", "old_cluster_id")


DBSCAN_ADD_POINTS_SQL = build_query(
    DBSCAN_MODEL_CTE,
    PROBES_CTE,
    """members AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY origin DESC, own_id) AS id, *
        FROM (SELECT 'stored' AS origin, id AS own_id, coords, weight, cluster_id AS old_cluster_id FROM model
            UNION ALL SELECT 'probe', id, coords, weight, NULL FROM probes)
    )""",
    sql_parts.dbscan("grown", "members", 2, 5),
    """SELECT grown.origin, grown.own_id AS id, head.origin || ':' || head.own_id AS cluster, grown.old_cluster_id
    FROM grown LEFT JOIN members head ON head.id = grown.cluster_id - 1""",
)
