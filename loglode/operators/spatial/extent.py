"""Range and distribution statistics: bounding boxes and equal-width histograms."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector
from loglode.functions.bins import Bins
from loglode.operators.core.snapshots import snapshot

BUCKETS = 16


def bounding_box(df: DataFrame, dims: int) -> DataFrame:
    """Return the bounds ``lo`` and ``hi`` of each ``dim``, over the rows with exactly ``dims`` finite coordinates.

    ``n_points`` counts those rows and ``n_rejected`` counts the rest.
    """
    valid_coords = F.when(
        is_finite_vector(F.col("coords"), dims), F.col("coords")
    ).alias("coords")
    spans = [
        F.expr(
            f"struct({dim} AS dim, min(coords[{dim}]) AS lo, max(coords[{dim}]) AS hi)"
        )
        for dim in range(dims)
    ]
    counts = [
        F.count("coords").alias("n_points"),
        F.count_if(F.isnull("coords")).alias("n_rejected"),
    ]
    box = df.select(valid_coords).agg(F.array(*spans).alias("sides"), *counts)
    return box.where("n_points > 0").select(F.inline("sides"), "n_points", "n_rejected")


def coordinate_histograms(
    points: DataFrame, dims: int, buckets: int = BUCKETS
) -> DataFrame:
    """Compute a ``histogram`` for each ``dim``, using two scans in total."""
    box = bounding_box(points, dims).collect()
    if not box:
        raise ValueError("A histogram needs at least one point.")
    return _count_bins(
        points,
        [(F.col("coords")[span.dim], _bins(span.lo, span.hi, buckets)) for span in box],
    )


def histogram(df: DataFrame, column: str, buckets: int = BUCKETS) -> DataFrame:
    """Count non-null values in equal-width buckets from min to max, returning ``bucket``, ``lo``, ``hi`` and ``n``.

    Buckets are half-open, ``[lo, hi)``, except the last, which includes ``hi``. Empty buckets are included.
    A constant column yields a single bucket.
    """
    values = snapshot(
        df.select(F.col(column).cast("double").alias("value")),
        lo=F.min("value"),
        hi=F.max("value"),
    )
    if values.stats["lo"] is None:
        raise ValueError(f"A histogram of {column} needs at least one value.")
    bins = _bins(values.stats["lo"], values.stats["hi"], buckets)
    return _count_bins(
        values.df.where("value IS NOT NULL"), [(F.col("value"), bins)]
    ).drop("dim")


def _bins(lo: float, hi: float, buckets: int) -> Bins:
    if buckets < 1 or not hi - lo < float("inf"):
        raise ValueError(
            f"Can't divide the values from {lo} to {hi} into {buckets} buckets."
        )
    return Bins(lo, hi, buckets if lo < hi else 1)


def _count_bins(df: DataFrame, axes: Sequence[tuple[Column, Bins]]) -> DataFrame:
    indexes = F.posexplode(F.array(*(bins.index(value) for value, bins in axes))).alias(
        "dim", "bucket"
    )
    counts = df.select(indexes).groupBy("dim", "bucket").agg(F.count("*").alias("n"))
    edges = [
        _edges(df.sparkSession, bins).withColumn("dim", F.lit(dim))
        for dim, (_, bins) in enumerate(axes)
    ]
    all_buckets = reduce(DataFrame.union, edges).join(counts, ["dim", "bucket"], "left")
    return all_buckets.select(
        "dim", F.col("bucket").cast("int"), "lo", "hi", F.zeroifnull("n").alias("n")
    )


def _edges(spark: SparkSession, bins: Bins) -> DataFrame:
    bucket = F.col("bucket")
    buckets = spark.range(bins.count, numPartitions=1).toDF("bucket")
    return buckets.withColumns({"lo": bins.edge(bucket), "hi": bins.edge(bucket + 1)})
