"""Label clusters of log lines with the terms their lines have in common.

These operators take *clustered lines*: rows with ``line_id`` and ``cluster_id``. The ``line`` text is either a column
of those rows or is joined from a separate ``texts`` table, of which only a few rows per cluster are needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.functions.arrays import run_lengths
from loglode.functions.text import message_fields, with_letters
from loglode.operators.core.joins import lookup, sparse_lookup
from loglode.operators.core.ordering import with_row_number
from loglode.operators.logs.terms import StopList, with_terms

SEED = 42
SAMPLE_LINES = 5
LABEL_FIELDS = 20
DEFAULT_LABEL = "unidentified_group"


def cluster_sizes(clustered: DataFrame, output_col: str) -> DataFrame:
    """Count the rows for each ``cluster_id``."""
    return clustered.groupBy("cluster_id").agg(F.count("*").alias(output_col))


def sample_clusters(
    clustered: DataFrame, sample_size: int = SAMPLE_LINES, seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` lines from each cluster, numbered from 1 in the ``draw`` column.

    Taking the lines with the smallest hash of seed and id makes the sample uniform and deterministic. Spark also
    applies the limit before the shuffle, so a huge cluster shuffles only ``sample_size`` lines per input partition.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("line_id").cast("string")))
    sample_rank = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy(digest, "line_id")
    )
    return clustered.withColumn("draw", sample_rank).where(F.col("draw") <= sample_size)


def with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the ``line`` text onto rows with a unique ``line_id``."""
    return lookup(texts.select("line_id", "line"), df, "line_id")


def with_sampled_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Like ``with_text``, but for a small fraction of all lines. Avoids shuffling the text of unmatched lines."""
    return sparse_lookup(texts.select("line_id", "line"), df, "line_id")


def shared_fields(
    lines: DataFrame, group_col: str, order_col: str, limit: int = LABEL_FIELDS
) -> DataFrame:
    """Return up to ``limit`` ``fields`` found in every line of each group as ``common``, ordered as in its first line.

    Each row represents ``weight`` lines and has its group's total in ``n_lines``. This is a multiset intersection: a
    second ``error`` is shared only if every line has a second one. Numbering the duplicates reduces it to a count.
    """
    indexed_fields = F.transform(
        "fields",
        lambda field, index: F.struct(field.alias("field"), index.alias("place")),
    )
    occurrence_numbers = F.flatten(
        F.transform(
            run_lengths(F.col("placed.field")), lambda n: F.sequence(F.lit(1), n)
        )
    )
    occurrences = F.inline_outer(F.arrays_zip("placed", occurrence_numbers)).alias(
        "at", "repeat"
    )
    is_shared = (F.col("holders") == F.col("n_lines")) & F.col("field").isNotNull()
    common_fields = F.sort_array(
        F.collect_list(F.when(is_shared, F.struct("place", "field")))
    )["field"]
    return (
        lines.select(
            group_col,
            order_col,
            "weight",
            "n_lines",
            F.sort_array(indexed_fields).alias("placed"),
        )
        .select(group_col, order_col, "weight", "n_lines", occurrences)
        .groupBy(group_col, "n_lines", F.col("at.field").alias("field"), "repeat")
        .agg(
            F.sum("weight").alias("holders"),
            F.min_by("at.place", order_col).alias("place"),
        )
        .groupBy(group_col)
        .agg(F.slice(common_fields, 1, limit).alias("common"))
    )


def generate_cluster_labels(
    clustered: DataFrame,
    stop_list: StopList,
    seed: int = SEED,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Build a ``label`` for each ``cluster_id`` from the terms in the fields common to a sample of its lines."""
    sampled_rows = sample_clusters(clustered, seed=seed)
    sampled_lines = (
        sampled_rows if texts is None else with_sampled_text(sampled_rows, texts)
    ).withColumns(
        {
            "weight": F.lit(1),
            "n_lines": F.count("*").over(Window.partitionBy("cluster_id")),
            "fields": with_letters(message_fields(F.col("line"))),
        }
    )
    shared_terms = with_terms(
        shared_fields(sampled_lines, "cluster_id", "draw"),
        stop_list,
        F.array_join("common", " "),
    )
    label = F.when(F.size("terms") > 0, F.array_join("terms", "_")).otherwise(
        DEFAULT_LABEL
    )
    return shared_terms.select("cluster_id", label.alias("label"))


def with_dense_ids(clusters: DataFrame) -> DataFrame:
    """Add ``dense_id``, the zero-based rank of ``cluster_id``, to a table with one row per cluster."""
    return with_row_number(clusters, ["cluster_id"], "dense_id")


def label_lines(
    clustered: DataFrame,
    stop_list: StopList,
    seed: int = SEED,
    renumber: bool = False,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Add each line's cluster ``label``. With ``renumber``, cluster ids are remapped to consecutive integers from 0."""
    labels = generate_cluster_labels(clustered, stop_list, seed, texts)
    if not renumber:
        return lookup(clustered, labels, "cluster_id")
    labeled_lines = lookup(clustered, with_dense_ids(labels), "cluster_id")
    return labeled_lines.drop("cluster_id").withColumnRenamed("dense_id", "cluster_id")
