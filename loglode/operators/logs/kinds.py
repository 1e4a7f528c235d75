"""Reports by message kind: the template that remains after removing a message's numbers and identifiers."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.functions.arrays import filter_allowed_values
from loglode.functions.text import message_fields, message_kind, with_letters
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import materialize, snapshot
from loglode.operators.logs.labels import shared_fields
from loglode.operators.logs.syslog import (
    LogCalendar,
    filter_valid_headers,
    window_start,
    with_header,
)

# A frequent-items sketch that tracks n items has a count error of at most _SKETCH_ERROR * total rows / n.
_SKETCH_ERROR = 3.5
_SKETCH_GROUPS = 1000


def with_kind(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind``."""
    return lines.withColumn("kind", message_kind(F.col("line")))


def summarize_kinds(lines: DataFrame, log_calendar: LogCalendar) -> DataFrame:
    """Return each kind's line count and first line id, plus the host count and time range of its valid headers."""
    return (
        with_kind(with_header(lines, log_calendar))
        .groupBy("kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("host").alias("n_hosts"),
            F.min("epoch_s").alias("first_epoch_s"),
            F.max("epoch_s").alias("last_epoch_s"),
        )
    )


def find_bursts(
    lines: DataFrame, log_calendar: LogCalendar, min_lines: int = 5, factor: int = 10
) -> DataFrame:
    """Find the hours in which a kind has at least ``min_lines`` lines and at least ``factor`` times its baseline.

    The baseline, ``usual``, is the kind's mean count over all hours with any log activity. All header timestamps fall
    within one year, which bounds both the set of hours and the size of each kind's window partition.
    """
    hourly_counts = snapshot(
        with_kind(filter_valid_headers(lines, log_calendar))
        .groupBy("kind", window_start(3600).alias("hour_s"))
        .agg(F.count("*").alias("n_lines"), F.count_distinct("host").alias("n_hosts")),
        hours=F.size(F.collect_set("hour_s")),
    )
    num_hours = hourly_counts.stats["hours"]
    n_lines = F.col("n_lines")
    total = F.col("total")
    return (
        hourly_counts.df.withColumn(
            "total", F.sum(n_lines).over(Window.partitionBy("kind"))
        )
        .where((n_lines >= min_lines) & (n_lines * num_hours >= total * factor))
        .select(*hourly_counts.df.columns, (total / num_hours).alias("usual"))
    )


def find_frequent_kinds(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the kinds that make up at least ``min_share`` of all lines, in one pass with a fixed-size sketch.

    There are no false negatives, and no kind below ``min_share - tolerance`` is reported. The error in ``n_lines`` is
    at most ``tolerance`` times the exact ``n_total``. Per-partition sketches are merged in two stages, so that no
    single task has to read them all.
    """
    threshold = min_share - tolerance / 2
    max_kinds = math.ceil(1 / threshold)
    max_items_tracked = max(max_kinds, math.ceil(2 * _SKETCH_ERROR / tolerance))
    top_kinds = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_kinds})"
    )
    return (
        with_kind(lines)
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(kind, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_total"),
        )
        # Spark can't combine sketches in an empty partition; grouping by a key, even a constant, avoids that case.
        .groupBy(F.lit(True))
        .agg(top_kinds.alias("top"), F.sum("n_total").alias("n_total"))
        .select(F.inline("top").alias("kind", "n_lines"), "n_total")
        .where(F.col("n_lines") >= F.col("n_total") * threshold)
    )


def find_constant_fields(lines: DataFrame) -> DataFrame:
    """Return each kind's ``n_lines`` and the ``common`` fields found in all its lines, ordered as in its first line.

    Dropping the fields absent from the first line makes most lines of a kind identical, so they are deduplicated
    before comparison.
    """
    tokenized = materialize(
        with_kind(lines).select(
            "line_id", "kind", message_fields(F.col("line")).alias("fields")
        )
    )
    kinds = snapshot(
        tokenized.groupBy("kind").agg(
            F.min("line_id").alias("kind_id"),
            F.count("*").alias("n_lines"),
            with_letters(F.min_by("fields", "line_id")).alias("candidates"),
        )
    )
    candidate_fields = filter_allowed_values(
        F.col("fields"), F.col("candidates")
    ).alias("fields")
    variants = (
        lookup(tokenized, kinds, "kind")
        .groupBy("kind_id", "n_lines", candidate_fields)
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("weight"))
    )
    return kinds.df.join(
        shared_fields(variants, "kind_id", "line_id"), "kind_id"
    ).select("kind", "n_lines", "common")
