"""File-to-file jobs for comma-separated points: DBSCAN clustering and two histograms for tuning its parameters.

Each job takes a table of ``point_id`` and ``line``, or text files, and fails if the output folder already exists.
Results are written to the ``clusters`` or ``histogram`` subfolder, and invalid lines to ``rejected``.
"""

from pyspark.sql import DataFrame, SparkSession

from loglode.functions.metrics import MetricLike, resolve_metric
from loglode.operators.clustering.dbscan import DbscanSettings, dbscan
from loglode.operators.clustering.silhouettes import mean_silhouettes, silhouettes
from loglode.operators.core.snapshots import materialize
from loglode.operators.spatial.extent import BUCKETS, histogram
from loglode.operators.spatial.nearest import nearest_neighbors
from loglode.operators.spatial.neighbors import neighbor_counts
from loglode.session import run_concurrently
from loglode.sources.files import require_absent
from loglode.sources.sinks import write_histogram, write_point_clusters
from loglode.sources.text_files import (
    LineSource,
    load_lines,
    parse_point_lines,
    get_rejected_lines,
)


def cluster_point_file(
    spark: SparkSession,
    source: LineSource,
    output: str,
    eps: float,
    min_pts: int,
    metric: MetricLike = "euclidean",
    border_as_noise: bool = False,
    with_silhouettes: bool = False,
) -> DataFrame:
    """Write each point with its DBSCAN cluster. Returns ``point_id``, ``coords`` and ``cluster_id``.

    If ``with_silhouettes`` is set, also write the overall and per-cluster mean silhouette scores to ``silhouettes``.
    """
    settings = DbscanSettings(eps, min_pts, metric, border_as_noise)
    points, rejected = _load_points(spark, source, output, metric)
    model = dbscan(points, settings)
    clustered = model.points.select("point_id", "coords", "cluster_id")
    if with_silhouettes:
        mean_silhouettes(silhouettes(model)).write.csv(
            f"{output}/silhouettes", header=True
        )
    run_concurrently(
        spark,
        lambda: write_point_clusters(clustered, f"{output}/clusters"),
        lambda: rejected.write.json(f"{output}/rejected"),
    )
    return clustered


def nearest_neighbor_histogram(
    spark: SparkSession,
    source: LineSource,
    output: str,
    metric: MetricLike = "euclidean",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Write the histogram of each point's distance to its nearest neighbor, for choosing ``eps``."""
    points, rejected = _load_points(spark, source, output, metric)
    return _write_histogram_outputs(
        histogram(nearest_neighbors(points, metric), "distance", buckets),
        rejected,
        output,
    )


def neighbor_count_histogram(
    spark: SparkSession,
    source: LineSource,
    output: str,
    eps: float,
    metric: MetricLike = "euclidean",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Write the histogram of each point's neighbor count within ``eps``, for choosing ``min_pts``."""
    points, rejected = _load_points(spark, source, output, metric)
    return _write_histogram_outputs(
        histogram(neighbor_counts(points, eps, metric), "n_neighbors", buckets),
        rejected,
        output,
    )


def _load_points(
    spark: SparkSession, source: LineSource, output: str, metric: MetricLike
) -> tuple[DataFrame, DataFrame]:
    """Validate the arguments up front, then split the input into parsed points and rejected lines."""
    resolve_metric(metric, 1)
    require_absent(spark, output)
    parsed = parse_point_lines(load_lines(spark, source, "point_id"))
    return parsed.where("coords IS NOT NULL").select(
        "point_id", "coords"
    ), get_rejected_lines(parsed)


def _write_histogram_outputs(
    histogram_df: DataFrame, rejected: DataFrame, output: str
) -> DataFrame:
    bucket_counts = materialize(histogram_df)
    run_concurrently(
        bucket_counts.sparkSession,
        lambda: write_histogram(bucket_counts, f"{output}/histogram"),
        lambda: rejected.write.json(f"{output}/rejected"),
    )
    return bucket_counts
