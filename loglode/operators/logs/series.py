"""Convert log lines with ``label``, ``epoch_s`` and ``host`` columns to a metric time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.ordering import Order, with_row_number
from loglode.operators.logs.syslog import window_start

METRIC_NAME = "log.clustering"


def time_order() -> Order:
    """Return the chronological sort order: ``epoch_s`` with nulls last, then ``line_id``."""
    return [F.asc_nulls_last("epoch_s"), "line_id"]


def with_event_ids(lines: DataFrame) -> DataFrame:
    """Add ``unique_id``, a zero-based row number ordered by ``epoch_s`` and then ``line_id``.

    The output is sorted in that order. Lines without a timestamp come last and get a null ID.
    """
    numbered = with_row_number(lines, time_order(), "unique_id")
    return numbered.withColumn(
        "unique_id", F.when(F.col("epoch_s").isNotNull(), F.col("unique_id"))
    )


def format_series_record(
    metric: str = METRIC_NAME, cluster_col: str = "label", id_col: str = "unique_id"
) -> Column:
    """Format an OpenTSDB import record: ``<metric> <epoch_s> 1 clusterId=<cluster> ip=<host> uniqueId=<id>``."""
    tag_cols = {"clusterId": cluster_col, "ip": "host", "uniqueId": id_col}
    tags = [
        F.concat(F.lit(f"{tag}="), F.col(col_name).cast("string"))
        for tag, col_name in tag_cols.items()
    ]
    return F.concat_ws(
        " ", F.lit(metric), F.col("epoch_s").cast("string"), F.lit("1"), *tags
    )


def parse_series_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into ``epoch_s``, ``label``, ``host`` and ``unique_id``."""
    parts = F.split("record", " ")
    label, host, unique_id = (F.split(parts[index], "=", 2)[1] for index in (3, 4, 5))
    columns = {
        "epoch_s": parts[1].cast("long"),
        "label": label,
        "host": host,
        "unique_id": unique_id.cast("long"),
    }
    return records.withColumns(columns)


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Count events and distinct clusters per ``label``, ``host`` and hour."""
    return (
        lines.where("epoch_s IS NOT NULL")
        .groupBy("label", "host", window_start(3600).alias("hour_s"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("cluster_id").alias("n_clusters"),
        )
    )
