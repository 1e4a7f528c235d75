"""Queries that parse raw log lines and aggregate them by message kind, file and host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions import text
from loglode.operators.logs import fleet, kinds
from loglode.operators.logs.syslog import filter_long_lines, parse_records
from loglode.queries.sql_parts import ARCHIVE_CTE, FEED_CTE, shared_fields, build_query
from loglode.sources.tables import CALENDAR, Tables


def filter_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows that meet the minimum line length for mining."""
    return filter_long_lines(Tables(spark, data_dir).read("syslog_lines"))


FILTER_SHORT_LINES_SQL = build_query(
    ARCHIVE_CTE, "SELECT line_id, source_path, line FROM long_archive"
)


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into timestamp, host and message. All three are null if the header is invalid."""
    records = parse_records(Tables(spark, data_dir).raw_lines(), CALENDAR)
    return records.select("line_id", "valid", "epoch_s", "host", "message")


PARSE_SYSLOG_SQL = build_query(
    ARCHIVE_CTE,
    "SELECT line_id, host IS NOT NULL AS valid, epoch_s, host, if(valid, message, NULL) AS message FROM archive",
)


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, short, valid, malformed, duplicate and out-of-order lines in each log file."""
    return fleet.summarize_file_quality(Tables(spark, data_dir).raw_lines(), CALENDAR)


LOG_QUALITY_REPORT_SQL = build_query(
    ARCHIVE_CTE,
    """timed AS (
        SELECT *, max(epoch_s) FILTER (is_long) OVER (PARTITION BY source_path ORDER BY line_id) AS latest FROM archive
    )""",
    """SELECT source_path, count(*) AS n_rows,
        count(*) FILTER (line IS NULL) AS n_null,
        count(*) FILTER (NOT is_long) AS n_short,
        count(*) FILTER (is_long AND host IS NOT NULL) AS n_good,
        count(*) FILTER (is_long AND host IS NULL) AS n_bad_header,
        count(line) - count(DISTINCT line) AS n_repeats,
        count(*) FILTER (is_long AND epoch_s < latest) AS n_late
    FROM timed GROUP BY source_path""",
)


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each mined line's message into fields, and add the non-numeric and letter-containing subsets."""
    fields_df = (
        Tables(spark, data_dir)
        .lines()
        .select("line_id", text.message_fields(F.col("line")).alias("fields"))
    )
    fields = F.col("fields")
    subsets = {
        "without_numbers": text.without_numbers(fields),
        "with_letters": text.with_letters(fields),
    }
    return fields_df.withColumns(subsets)


MESSAGE_FIELDS_SQL = build_query(
    ARCHIVE_CTE,
    """SELECT line_id, fields,
        list_filter(fields, lambda field: NOT regexp_full_match(field, '[0-9]+')) AS without_numbers,
        list_filter(fields, lambda field: regexp_matches(field, '[A-Za-z]')) AS with_letters
    FROM long_archive""",
)


def message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, distinct host count and time range of each message kind in the archive."""
    return kinds.summarize_kinds(Tables(spark, data_dir).lines(), CALENDAR)


MESSAGE_KINDS_SQL = build_query(
    ARCHIVE_CTE,
    """SELECT kind, count(*) AS n_lines, min(line_id) AS first_line_id, count(DISTINCT host) AS n_hosts,
        min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
    FROM long_archive GROUP BY kind""",
)


def common_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constant fields of each message kind: those common to all of its lines."""
    return kinds.find_constant_fields(Tables(spark, data_dir).lines())


COMMON_FIELDS_SQL = build_query(
    ARCHIVE_CTE,
    shared_fields("long_archive", "kind", "line_id"),
    "SELECT kind, n_lines, common FROM shared_fields",
)


def kind_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a message kind has at least five lines across all hosts and at least 10x its mean."""
    return kinds.find_bursts(
        Tables(spark, data_dir).lines(), CALENDAR, min_lines=5, factor=10
    )


KIND_BURSTS_SQL = build_query(
    ARCHIVE_CTE,
    """hourly AS (
        SELECT kind, epoch_s // 3600 * 3600 AS hour_s, count(*) AS n_lines, count(DISTINCT host) AS n_hosts
        FROM long_archive WHERE host IS NOT NULL GROUP BY ALL
    )""",
    """totals AS (
        SELECT *, sum(n_lines) OVER (PARTITION BY kind) AS total, count(DISTINCT hour_s) OVER () AS n_hours FROM hourly
    )""",
    """SELECT kind, hour_s, n_lines, n_hosts, total / n_hours AS usual
    FROM totals WHERE n_lines >= 5 AND n_lines * n_hours >= 10 * total""",
)


def approx_frequent_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message kinds with at least 0.5% of all lines, to within 0.1%, without tracking every rare kind."""
    return kinds.find_frequent_kinds(
        Tables(spark, data_dir).lines(), min_share=0.005, tolerance=0.001
    )


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive and feed lines for each host in the archive, and flag hosts missing from the feed."""
    tables = Tables(spark, data_dir)
    return fleet.summarize_host_activity(
        tables.raw_lines(), tables.raw_feed(), CALENDAR
    )


SILENT_HOSTS_SQL = build_query(
    ARCHIVE_CTE,
    FEED_CTE,
    """SELECT host, count(line_id) AS n_archive, count(feed_id) AS n_feed, n_feed = 0 AS silent,
        max(epoch_s) AS last_epoch_s
    FROM (SELECT host, epoch_s, line_id FROM archive UNION ALL BY NAME SELECT host, epoch_s, feed_id FROM feed)
    WHERE host IS NOT NULL GROUP BY host HAVING n_archive > 0""",
)
