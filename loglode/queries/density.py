"""DBSCAN queries on points. Unless stated otherwise, they use Euclidean distance with eps=2 and min_pts=5."""

import math
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.metrics import Metric, squared_distance
from loglode.operators.clustering import dbscan as density
from loglode.operators.clustering.dbscan import DbscanModel, DbscanSettings
from loglode.operators.clustering.density_tuning import sweep_dbscan_params
from loglode.operators.clustering.silhouettes import mean_silhouettes, silhouettes
from loglode.operators.spatial.sites import Sites
from loglode.plans import point_jobs
from loglode.plans.density_model import train_density_model
from loglode.queries import sql_parts
from loglode.queries.sql_parts import (
    DISTANCE_EXPRESSIONS,
    COORD_DIFFS,
    DBSCAN_MODEL_CTE,
    POINT_LINES_CTE,
    POINTS_CTE,
    PROBES_CTE,
    build_query,
)
from loglode.session import run_concurrently, scratch_path
from loglode.sources.sinks import write_point_clusters
from loglode.sources.tables import POINT_DIMS, Tables

SETTINGS = DbscanSettings(eps=2.0, min_pts=5)

_COMPARED_METRICS = ("manhattan", "chebyshev", "earth_movers")
_SWEEP_EPS_VALUES = (1, 2, 3)
_SWEEP_MIN_PTS_VALUES = (3, 5, 10)


def _train_dbscan(spark: SparkSession, data_dir: str, **changes) -> DbscanModel:
    return density.dbscan(
        Tables(spark, data_dir).points(), replace(SETTINGS, **changes)
    )


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's cluster ID and role (core, border or noise), and save the model for later prediction."""
    raw_points = Tables(spark, data_dir).read("metric_points")
    model = train_density_model(
        raw_points, POINT_DIMS, SETTINGS, scratch_path(spark, "density-model")
    )
    return model.points.select("point_id", "cluster_id", "role")


DBSCAN_SQL = build_query(
    DBSCAN_MODEL_CTE,
    "SELECT id AS point_id, cluster_id, if(is_core, 'core', if(cluster_id > 0, 'border', 'noise')) AS role FROM model",
)


def dbscan_border_as_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with border points treated as noise, so that clusters contain only core points."""
    return _train_dbscan(spark, data_dir, border_as_noise=True).points.select(
        "point_id", "cluster_id"
    )


DBSCAN_BORDER_AS_NOISE_SQL = build_query(
    DBSCAN_MODEL_CTE,
    "SELECT id AS point_id, if(is_core, cluster_id, 0) AS cluster_id FROM model",
)


def dbscan_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with the Manhattan, Chebyshev and earth mover's distances, and union the results."""
    points = Tables(spark, data_dir).points()
    sites = Sites.of(points)

    def run_dbscan(metric: str) -> DataFrame:
        model = density.dbscan(points, replace(SETTINGS, metric=metric), sites)
        return model.points.select(
            F.lit(metric).alias("metric"), "point_id", "cluster_id"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(run_dbscan, metric) for metric in _COMPARED_METRICS)
        ),
    )


DBSCAN_BY_METRIC_SQL = build_query(
    POINTS_CTE,
    *(
        sql_parts.dbscan(metric, "points", 2, 5, DISTANCE_EXPRESSIONS[metric])
        for metric in _COMPARED_METRICS
    ),
    " UNION ALL ".join(
        f"SELECT '{metric}' AS metric, id AS point_id, cluster_id FROM {metric}"
        for metric in _COMPARED_METRICS
    ),
)


def dbscan_canberra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with the Canberra distance and eps=0.001, to cluster by relative differences."""
    model = _train_dbscan(spark, data_dir, eps=0.001, metric="canberra")
    return model.with_neighbor_counts().select("point_id", "n_neighbors", "cluster_id")


DBSCAN_CANBERRA_SQL = build_query(
    POINTS_CTE,
    sql_parts.dbscan(
        "model",
        "points",
        0.001,
        5,
        DISTANCE_EXPRESSIONS["canberra"],
        band="abs(a.coords[1]) / 100",
    ),
    "SELECT id AS point_id, n_neighbors, cluster_id FROM model",
)


def _cylinder_distance(a: Column, b: Column) -> Column:
    return F.greatest(F.sqrt(squared_distance(a, b, dims=2)), 2 * F.abs(a[2] - b[2]))


def dbscan_custom_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with a user-defined metric: the greater of the Euclidean distance in (x, y) and ``2 * |dz|``."""
    cylinder_metric = Metric(
        _cylinder_distance,
        axes=lambda coords: F.array(coords[0], coords[1], 2 * coords[2]),
        cube_diameter=math.sqrt(2),
    )
    return _train_dbscan(spark, data_dir, metric=cylinder_metric).points.select(
        "point_id", "cluster_id"
    )


DBSCAN_CUSTOM_DISTANCE_SQL = build_query(
    POINTS_CTE,
    sql_parts.dbscan(
        "model",
        "points",
        2,
        5,
        "greatest(sqrt({0} * {0} + {1} * {1}), 2 * abs{2})".format(*COORD_DIFFS),
    ),
    "SELECT id AS point_id, cluster_id FROM model",
)


def dbscan_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate DBSCAN with a 10% tolerance on eps, which bounds the cost in dense regions."""
    clustered = density.approximate_dbscan(
        Tables(spark, data_dir).points(), SETTINGS.eps, SETTINGS.min_pts, slack=0.1
    )
    return clustered.select("point_id", "is_core", "cluster_id")


def noise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers (points not assigned to any cluster) with their neighbor counts."""
    return (
        _train_dbscan(spark, data_dir)
        .noise_points()
        .select("point_id", "coords", "n_neighbors")
    )


NOISE_POINTS_SQL = build_query(
    DBSCAN_MODEL_CTE,
    "SELECT id AS point_id, coords, n_neighbors FROM model WHERE cluster_id = 0",
)


def clustered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core and border points with their cluster IDs."""
    return (
        _train_dbscan(spark, data_dir)
        .clustered_points()
        .select("point_id", "coords", "cluster_id", "is_core")
    )


CLUSTERED_POINTS_SQL = build_query(
    DBSCAN_MODEL_CTE,
    "SELECT id AS point_id, coords, cluster_id, is_core FROM model WHERE cluster_id > 0",
)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, centroid, bounding box and radius, and write out the clustered points."""
    model = _train_dbscan(spark, data_dir)
    write_points = partial(
        write_point_clusters,
        model.clustered_points(),
        scratch_path(spark, "clustered-points"),
    )
    profiles, _ = run_concurrently(
        spark, partial(density.cluster_profiles, model), write_points
    )
    return profiles


CLUSTER_PROFILES_SQL = build_query(
    DBSCAN_MODEL_CTE,
    """shapes AS (
        SELECT cluster_id, count(*) AS n_points, count(*) FILTER (is_core) AS n_core,
            [avg(coords[1]), avg(coords[2]), avg(coords[3])] AS centroid,
            [min(coords[1]), min(coords[2]), min(coords[3])] AS lo,
            [max(coords[1]), max(coords[2]), max(coords[3])] AS hi
        FROM model WHERE cluster_id > 0 GROUP BY cluster_id
    )""",
    """SELECT shapes.*, max(list_distance(coords, centroid)) AS radius
    FROM shapes JOIN model USING (cluster_id) GROUP BY ALL""",
)


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette coefficient of each clustered point, and write the mean scores to CSV."""
    scores = silhouettes(_train_dbscan(spark, data_dir)).drop("coords")
    mean_silhouettes(scores).write.csv(
        scratch_path(spark, "mean-silhouettes"), header=True
    )
    return scores


CLUSTER_SILHOUETTES_SQL = build_query(
    DBSCAN_MODEL_CTE,
    f"""means AS (
        SELECT a.id, a.cluster_id, b.cluster_id AS other, count(*) AS size,
            sum({" + ".join(f"{diff} * {diff}" for diff in COORD_DIFFS)}) AS total
        FROM model a, model b WHERE a.cluster_id > 0 AND b.cluster_id > 0 GROUP BY ALL
    )""",
    """rivals AS (
        SELECT id, other AS rival_id, total / size AS rival FROM means WHERE other != cluster_id
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY rival, other) = 1
    )""",
    """contrasts AS (
        SELECT *, total / greatest(size - 1, 1) AS own, (rival - own) / greatest(rival, own) AS contrast
        FROM means LEFT JOIN rivals USING (id) WHERE other = cluster_id
    )""",
    """SELECT id AS point_id, cluster_id, own, rival_id, rival,
        if(rival IS NOT NULL AND (size = 1 OR abs(contrast) < 1e-6), 0, contrast) AS silhouette FROM contrasts""",
)


def dbscan_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each probe's cluster ID, with and without border points. -1 means a new cluster and 0 means noise."""
    predictions = _train_dbscan(spark, data_dir).predict(
        Tables(spark, data_dir).probes()
    )
    return predictions.select("probe_id", "cluster_id", "strict_cluster_id")


DBSCAN_PREDICT_SQL = build_query(
    DBSCAN_MODEL_CTE,
    PROBES_CTE,
    sql_parts.predictions_cte("lenient", "probes", "model", 2, 5),
    sql_parts.predictions_cte("core_only", "probes", "model", 2, 5, borders=False),
    """SELECT id AS probe_id, lenient.cluster_id, core_only.cluster_id AS strict_cluster_id
    FROM lenient JOIN core_only USING (id)""",
)


def dbscan_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the DBSCAN results for each combination of eps in (1, 2, 3) and min_pts in (3, 5, 10)."""
    report = sweep_dbscan_params(
        Tables(spark, data_dir).points(), _SWEEP_EPS_VALUES, _SWEEP_MIN_PTS_VALUES
    )
    return report.withColumns(
        {name: F.col(name).cast("int") for name in ("eps", "min_pts")}
    )


DBSCAN_PARAMETER_SWEEP_SQL = build_query(
    POINTS_CTE,
    *(
        sql_parts.dbscan(f"run_{eps}_{min_pts}", "points", eps, min_pts)
        for eps in _SWEEP_EPS_VALUES
        for min_pts in _SWEEP_MIN_PTS_VALUES
    ),
    " UNION ALL ".join(
        f"""SELECT {eps} AS eps, {min_pts} AS min_pts, count(DISTINCT nullif(cluster_id, 0)) AS n_clusters,
            count(*) FILTER (is_core) AS n_core, count(*) FILTER (cluster_id > 0 AND NOT is_core) AS n_border,
            count(*) FILTER (cluster_id = 0) AS n_noise, coalesce(max(cores), 0) AS largest_core
        FROM (SELECT *, count(*) FILTER (is_core) OVER (PARTITION BY cluster_id) AS cores FROM run_{eps}_{min_pts})"""
        for eps in _SWEEP_EPS_VALUES
        for min_pts in _SWEEP_MIN_PTS_VALUES
    ),
)


def cluster_point_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the point file with eps=2 and min_pts=3, and write out each point with its cluster ID."""
    source = Tables(spark, data_dir).read("point_lines")
    return point_jobs.cluster_point_file(
        spark, source, scratch_path(spark, "point-clusters"), eps=2.0, min_pts=3
    )


CLUSTER_POINT_FILE_SQL = build_query(
    POINT_LINES_CTE,
    sql_parts.dbscan("model", "points", 2, 3),
    "SELECT id AS point_id, coords, cluster_id FROM model",
)
