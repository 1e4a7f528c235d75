"""Radius search and nearest-neighbor queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector
from loglode.operators.clustering.density_tuning import core_distance_quantiles
from loglode.operators.spatial import neighbors
from loglode.operators.spatial.nearest import nearest_neighbors
from loglode.operators.wide.approximate_nearest import approximate_nearest
from loglode.plans import point_jobs
from loglode.queries.sql_parts import (
    DISTANCE_EXPRESSIONS,
    POINT_LINES_CTE,
    POINTS_CTE,
    PROBES_CTE,
    histogram_cte,
    build_query,
    within,
)
from loglode.session import scratch_path
from loglode.sources.tables import Tables

RADIUS = 2.0
EMBEDDING_SIZE = 64

_PAIRS_CTE = within("pairs", "points", "points", RADIUS)


def radius_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unordered pair of points within ``RADIUS`` of each other."""
    return neighbors.radius_self_join(Tables(spark, data_dir).points(), RADIUS)


RADIUS_SELF_JOIN_SQL = build_query(
    POINTS_CTE,
    _PAIRS_CTE,
    "SELECT a AS left_id, b AS right_id, distance FROM pairs WHERE a < b",
)


def radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored points within ``RADIUS`` of each probe."""
    tables = Tables(spark, data_dir)
    return neighbors.radius_search(tables.probes(), tables.points(), RADIUS)


RADIUS_SEARCH_SQL = build_query(
    POINTS_CTE,
    PROBES_CTE,
    within("pairs", "probes", "points", RADIUS),
    "SELECT a AS probe_id, b AS point_id, distance FROM pairs",
)


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local density by counting the points within ``RADIUS`` of each point, including itself."""
    return neighbors.neighbor_counts(Tables(spark, data_dir).points(), RADIUS).select(
        "point_id", "n_neighbors"
    )


NEIGHBOR_COUNTS_SQL = build_query(
    POINTS_CTE,
    _PAIRS_CTE,
    "SELECT a AS point_id, count(*) AS n_neighbors FROM pairs GROUP BY a",
)


def nearest_neighbor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's exact nearest neighbor and its distance, for outlier detection and tuning eps."""
    return nearest_neighbors(Tables(spark, data_dir).points()).select(
        "point_id", "neighbor_id", "distance"
    )


NEAREST_NEIGHBOR_DISTANCE_SQL = build_query(
    POINTS_CTE,
    f"""pairs AS NOT MATERIALIZED (
        SELECT a.id AS point_id, b.id AS other, {DISTANCE_EXPRESSIONS["euclidean"]} AS distance
        FROM points a JOIN points b ON a.id != b.id
    )""",
    """nearest AS (
        SELECT point_id, distance, min(other) AS neighbor_id
        FROM pairs JOIN (SELECT point_id, min(distance) AS distance FROM pairs GROUP BY 1) USING (point_id, distance)
        GROUP BY ALL
    )""",
    "SELECT id AS point_id, neighbor_id, distance FROM points LEFT JOIN nearest ON id = point_id",
)


def nearest_neighbor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of nearest-neighbor distances in the point file, for tuning eps, and write it as text."""
    source = Tables(spark, data_dir).read("point_lines")
    return point_jobs.nearest_neighbor_histogram(
        spark, source, scratch_path(spark, "nearest-histogram")
    )


NEAREST_NEIGHBOR_HISTOGRAM_SQL = build_query(
    POINT_LINES_CTE,
    """nearest AS (
        SELECT 0 AS dim, min(list_distance(a.coords, b.coords)) AS value
        FROM points a JOIN points b ON a.id != b.id GROUP BY a.id
    )""",
    histogram_cte("nearest"),
    "SELECT bucket, lo, hi, n FROM histogram",
)


def neighbor_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the point file's neighbor counts at ``RADIUS``, for tuning min_pts; write it as text."""
    source = Tables(spark, data_dir).read("point_lines")
    return point_jobs.neighbor_count_histogram(
        spark, source, scratch_path(spark, "count-histogram"), RADIUS
    )


NEIGHBOR_COUNT_HISTOGRAM_SQL = build_query(
    POINT_LINES_CTE,
    _PAIRS_CTE,
    "counts AS (SELECT 0 AS dim, count(*) AS value FROM pairs GROUP BY a)",
    histogram_cte("counts"),
    "SELECT bucket, lo, hi, n FROM histogram",
)


def approx_core_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th to 95th percentiles of the core distance for min_pts=5, as candidate eps values."""
    return core_distance_quantiles(
        Tables(spark, data_dir).points(), min_pts=5, percents=(10, 25, 50, 75, 90, 95)
    )


def approx_nearest_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's approximate nearest neighbor, within 10% of the minimum distance with high probability."""
    embeddings = Tables(spark, data_dir).read("embeddings")
    points = embeddings.selectExpr(
        "vec_id AS point_id", "CAST(embedding AS ARRAY<DOUBLE>) AS coords"
    )
    nearest = approximate_nearest(
        points.where(is_finite_vector(F.col("coords"), EMBEDDING_SIZE)), ratio=1.1
    )
    return nearest.selectExpr("point_id AS vec_id", "neighbor_id", "distance")
