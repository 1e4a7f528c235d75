"""Text sinks. Each writes to a new directory, and reading its part files in name order preserves row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.logs.series import METRIC_NAME, format_series_record


def write_clustered_lines(
    lines: DataFrame,
    path: str,
    key: str = "cluster_id",
    id_column: str = "line_id",
    compression: str | None = None,
) -> None:
    """Write ``(key,line)`` records sorted by cluster. Also sorting by ID lets a large cluster span many files."""
    text = F.concat(
        F.lit("("), F.col(key).cast("string"), F.lit(","), "line", F.lit(")")
    )
    # Set the partition count explicitly: repeated lines compress so well that AQE would coalesce the range partitions.
    n_partitions = max(
        lines.rdd.getNumPartitions(), lines.sparkSession.sparkContext.defaultParallelism
    )
    sort_cols = ("cluster_id", id_column)
    lines.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    ).select(text).write.text(path, compression)


def write_series(
    events: DataFrame,
    path: str,
    metric: str = METRIC_NAME,
    with_log: bool = False,
    compression: str | None = None,
) -> None:
    """Write numbered events as series records in their existing row order, optionally appending ``log=<line>``."""
    record = format_series_record(metric)
    text = F.concat(record, F.lit(" log="), "line") if with_log else record
    events.where("epoch_s IS NOT NULL").select(text).write.text(path, compression)


def write_point_clusters(points: DataFrame, path: str) -> None:
    """Write each point's coordinates and ``cluster_id`` as comma-separated values."""
    points.select(
        _concat_as_strings(",", F.col("coords").cast("array<string>"), "cluster_id")
    ).write.text(path)


def write_histogram(histogram_df: DataFrame, path: str) -> None:
    """Write ``lo,hi,count`` in bucket order."""
    histogram_df.orderBy("bucket").select(
        _concat_as_strings(",", "lo", "hi", "n")
    ).write.text(path)


def write_topic_report(
    topic_terms_df: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write topic, rank, term, raw weight and share as tab-separated values, preserving row order."""
    topic_terms_df.select(
        _concat_as_strings("\t", "topic_id", "rank", "term", "weight", "share")
    ).write.text(path, compression)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write all columns as unquoted tab-separated values, preserving row order."""
    df.select(_concat_as_strings("\t", *df.columns)).write.text(path)


def write_summary(summary: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as one ``name: value`` line per column."""
    lines = [_concat_as_strings(": ", F.lit(name), name) for name in summary.columns]
    summary.select(F.explode(F.array(*lines))).write.text(path)


def _concat_as_strings(separator: str, *cols: str | Column) -> Column:
    return F.concat_ws(
        separator,
        *(F.col(col).cast("string") if isinstance(col, str) else col for col in cols)
    )
