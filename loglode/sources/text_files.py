"""Plain-text sources: log files, stop-word files and point files."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector
from loglode.operators.core.joins import lookup
from loglode.operators.core.ordering import with_row_number, with_preceding_sum
from loglode.operators.core.snapshots import materialize, snapshot, spread
from loglode.operators.logs.terms import StopList
from loglode.sources.files import find_hidden_paths

# A DataFrame with a ``line`` column, or one or more text files, directories or glob patterns.
LineSource = DataFrame | str | Sequence[str]

_BYTE_ORDER_MARK = "\ufeff"
_NUMBER_PATTERN = r"[ \t]*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+[ \t]*+"
_NUMBER_LIST_PATTERN = rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+,*+\z"


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files and directories recursively as ``position``, ``source_path``, ``line_no`` and ``line``.

    ``line_no`` is the zero-based index within a file and ``position`` is the index across all files in path order,
    regardless of input splits. Only the per-split row counts are sorted; the lines stay in their input partitions.
    Warns about files that Spark skips as hidden.
    """
    raw_df = materialize(
        _read_text(spark, paths).select(
            F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            F.monotonically_increasing_id().alias("place"),
            F.make_valid_utf8("value").alias("line"),
        )
    )
    path = F.url_decode(F.replace(F.col("split.file_path"), F.lit("+"), F.lit("%2B")))
    splits_df = raw_df.groupBy("split").agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )
    starts_df = with_preceding_sum(
        splits_df.withColumn("source_path", path),
        [],
        ["source_path", "split"],
        "lines",
        "start",
    )
    offsets_df = starts_df.withColumn(
        "file_start", F.min("start").over(Window.partitionBy("source_path"))
    )
    position = F.col("start") + F.col("place") - F.col("first_place")
    return lookup(raw_df, offsets_df, "split").select(
        position.alias("position"),
        "source_path",
        (position - F.col("file_start")).alias("line_no"),
        "line",
    )


def write_log_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one text file per ``source_path``, in ``line_id`` order, to ``output_dir/source=<number>``.

    Partitions use a surrogate key because paths may be too long for a file name or differ only in case. The keys
    sort in path order. Returns the mapping from ``source_path`` to ``source``. Lines that are null or contain a
    line break are dropped, as a text file can't represent them. Each file is written by a single task, which
    streams it from a sort that can spill to disk.
    """
    valid_df = lines_df.where(~F.col("line").rlike(r"[\r\n]"))
    first_ids_df = valid_df.groupBy("source_path").agg(
        F.min("line_id").alias("first_id")
    )
    numbered_df = with_row_number(first_ids_df, ["source_path"], "source")
    sources = snapshot(
        numbered_df.withColumn("source", F.format_string("%012d", "source"))
    )
    sorted_df = (
        lookup(valid_df, sources, "source_path")
        .repartition("source")
        .sortWithinPartitions("source", "line_id")
    )
    # Readers strip one byte order mark from the start of a file, so a first line that begins with one needs two.
    needs_bom = (F.col("line_id") == F.col("first_id")) & F.col("line").startswith(
        _BYTE_ORDER_MARK
    )
    line = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "line")).otherwise(
        F.col("line")
    )
    sorted_df.select("source", line.alias("line")).write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("source").text(output_dir)
    return sources.df.drop("first_id")


def load_lines(spark: SparkSession, source: LineSource, id_column: str) -> DataFrame:
    """Load ``id_column`` and ``line`` from a DataFrame or text files. For files, the ID is the line's position."""
    if not isinstance(source, DataFrame):
        source = read_numbered_lines(spark, source).withColumnRenamed(
            "position", id_column
        )
    return spread(source.select(id_column, "line"), id_column)


def load_stop_list(spark: SparkSession, source: LineSource | None) -> StopList:
    """Load whitespace-separated stop words, stripping an optional leading ``|`` margin from each line."""
    if source is None:
        return StopList()
    lines_df = (
        source
        if isinstance(source, DataFrame)
        else _read_text(spark, source).toDF("line")
    )
    tokens = F.split(F.regexp_replace("line", r"\A[ \t]*+\|", ""), r"\s+")
    return StopList(lines_df.select(F.explode(tokens).alias("term")))


def parse_point_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` of comma-separated numbers, adding ``status`` and, if that is ``ok``, ``coords``.

    Rejected lines have status ``blank``, ``bad_number`` (a value is not a finite decimal) or ``bad_width`` (the
    number of values differs from that of the first well-formed line by ``point_id``).
    """
    line, coords = F.col("line"), F.col("coords")
    fields = F.array_remove(F.split(line, ","), "")
    numbers = F.when(line.rlike(_NUMBER_LIST_PATTERN), fields.cast("array<double>"))
    expected_width = F.min_by(
        F.size(coords), F.when(is_finite_vector(coords), F.col("point_id"))
    )
    parsed = snapshot(lines_df.withColumn("coords", numbers), width=expected_width)
    is_valid = is_finite_vector(coords, parsed.stats["width"])
    status = (
        F.when(is_valid, "ok")
        .when(is_finite_vector(coords), "bad_width")
        .when(line.rlike(r"[^ \t]"), "bad_number")
        .otherwise("blank")
    )
    return parsed.df.withColumns({"status": status, "coords": F.when(is_valid, coords)})


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the point lines that failed validation, each with its ``status``."""
    return parsed_df.where("coords IS NULL").select("point_id", "status", "line")


def _read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    unique_paths = [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))
    if hidden_paths := [
        path for pattern in unique_paths for path in find_hidden_paths(spark, pattern)
    ]:
        warnings.warn(
            f"Spark can't read what starts with _ or . and skips: {', '.join(hidden_paths)}",
            stacklevel=2,
        )
    return spark.read.text(unique_paths, recursiveFileLookup=True)
