"""K-means and leader clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from loglode.operators.clustering import kmeans, leader
from loglode.operators.spatial.sites import Sites
from loglode.queries.sql_parts import (
    COORD_DIFFS,
    POINTS_CTE,
    build_query,
    valid_points_cte,
)
from loglode.sources.tables import Tables


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest stored center and the squared distance to it."""
    tables = Tables(spark, data_dir)
    return kmeans.assign_to_centers(
        tables.points(), tables.points("start_centers")
    ).drop("coords")


KMEANS_ASSIGN_SQL = build_query(
    POINTS_CTE,
    valid_points_cte("centers", "start_centers", "center_id"),
    f"""SELECT a.id AS point_id, b.id AS center_id, {" + ".join(f"{diff} * {diff}" for diff in COORD_DIFFS)} AS sq_distance
    FROM points a, centers b QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY sq_distance, b.id) = 1""",
)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 k-means centers to the points and return them with the size and cost of each cluster."""
    return kmeans.fit_kmeans(
        Sites.of(Tables(spark, data_dir).points()), k=100
    ).clusters(spark)


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored centers with 20 k-means iterations on the current points, preserving their ids."""
    tables = Tables(spark, data_dir)
    return kmeans.refine_centers(
        tables.points(), tables.points("start_centers"), iterations=20
    )


def leader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the earliest leader at a squared distance below 20. The cluster count is not fixed."""
    return leader.leader_clusters(Tables(spark, data_dir).points()).select(
        "point_id", "cluster_id", "leader_id"
    )
