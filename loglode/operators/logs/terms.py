"""Term processing for log lines: stop word removal, term counts, vocabulary building and count vectors.

A *document* is a row with a ``terms`` array. Its other columns form its key and pass through unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template, run_lengths
from loglode.functions.text import words
from loglode.functions.vocabulary import count_vector
from loglode.operators.core.joins import (
    fits_broadcast,
    lookup,
    shuffled_lookup,
    weighted_lookup,
)
from loglode.operators.core.ordering import with_row_number, with_preceding_sum
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.session import INLINE_STOPWORDS

VOCABULARY_SIZE = 10_000

# Maximum vocabulary size selected with a top-k query; larger vocabularies use a distributed sort.
_TOP_K_TERMS = 200_000

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14

# Per-bag results above this size are many times larger than a line's ID and digest.
_WIDE_RESULT_BYTES = 256


class StopList:
    """A stop word list. Matching is exact and case-sensitive, so capitalized entries never match lowercase words.

    A short list is inlined into the filter expression to avoid a shuffle. A longer one is applied with a join.
    """

    def __init__(self, stop_words: DataFrame | None = None):
        self._inline: list[str] = []
        self._table: Snapshot | None = None
        if stop_words is not None:
            # Only alphabetic entries can match a word, and they need no escaping in SQL.
            terms = stop_words.select("term").where(F.col("term").rlike(r"\A\p{L}++\z"))
            limit = INLINE_STOPWORDS.of(stop_words)
            head = terms.take(limit + 1)
            if len(head) <= limit:
                self._inline = sorted({row.term for row in head})
            else:
                self._table = snapshot(
                    terms.distinct().withColumn("_stopped", F.lit(True))
                )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove stop words from ``terms``, preserving the order and duplicates of the remaining terms."""
        if self._table is not None:
            key_cols = _key_columns(documents)
            tokens = documents.select(
                *key_cols, F.posexplode_outer("terms").alias("_place", "term")
            )
            valid_token = F.when(
                F.col("_stopped").isNull() & F.col("term").isNotNull(),
                F.struct("_place", "term"),
            )
            flagged = lookup(tokens, self._table, "term", "left")
            return flagged.groupBy(*key_cols).agg(
                F.sort_array(F.collect_list(valid_token))["term"].alias("terms")
            )
        if not self._inline:
            return documents
        sql_literals = ", ".join(f"'{term}'" for term in self._inline)
        return documents.withColumn(
            "terms", F.expr(f"filter(terms, term -> term NOT IN ({sql_literals}))")
        )


@dataclass(frozen=True)
class Bags:
    """Lines deduplicated by their bag of words. Logs are repetitive, so models process far fewer rows.

    ``table`` has ``bag_id`` (the minimum ``line_id``), ``terms`` and ``weight`` (the line count).
    """

    lines: DataFrame
    table: Snapshot
    n_lines: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Bags":
        """Group documents by their sorted terms. Requires a ``line_id`` column."""
        lines = materialize(documents)
        grouped = lines.groupBy(F.sort_array("terms").alias("terms"))
        bags = grouped.agg(
            F.min("line_id").alias("bag_id"), F.count("*").alias("weight")
        )
        table = snapshot(bags, n_lines=F.sum("weight"))
        return cls(lines, table, table.stats["n_lines"] or 0)

    def to_lines(
        self, results: DataFrame, documents: DataFrame | None = None
    ) -> DataFrame:
        """Join ``results``, keyed by ``bag_id``, back to the individual lines.

        ``documents`` may hold the same lines with extra columns, such as their text, which avoids a later join by ID.

        Otherwise, wide results that are too large to broadcast, such as topic mixtures, use a shuffle join that
        bypasses the driver. Its output is clustered by bag, so repeated results also compress well.
        """
        lines = self.lines if documents is None else documents
        bags = self.table.df.select(
            "bag_id", _bag_digest(), F.col("weight").alias("_lines")
        )
        # Force a sort-merge join: Spark badly underestimates these checkpoints and would broadcast an oversized one.
        by_digest = snapshot(bags.join(results.hint("merge"), "bag_id").drop("bag_id"))
        keyed_lines = lines.select(*_key_columns(lines), _bag_digest())
        is_wide = by_digest.size > _WIDE_RESULT_BYTES * by_digest.rows
        if is_wide and documents is None and not fits_broadcast(by_digest):
            return shuffled_lookup(
                keyed_lines, by_digest.df.drop("_lines"), "_bag"
            ).drop("_bag")
        return weighted_lookup(keyed_lines, by_digest, "_bag", "_lines").drop("_bag")


def with_terms(
    lines: DataFrame, stop_list: StopList, text: Column | None = None
) -> DataFrame:
    """Add ``terms`` by tokenizing ``text`` (default: the whole ``line``) and removing stop words."""
    return stop_list.remove(
        lines.withColumn("terms", words(F.col("line") if text is None else text))
    )


def occurrences(documents: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per ``term`` occurrence. An empty document yields one row with a null term."""
    return documents.select(
        *_key_columns(documents), F.explode_outer("terms").alias("term")
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Count the occurrences ``n`` of each ``term``, weighting documents by the ``weight`` column if present."""
    weight = F.col("weight") if "weight" in documents.columns else F.lit(1)
    return (
        occurrences(documents)
        .groupBy("term")
        .agg(F.sum(weight).alias("n"))
        .dropna(subset="term")
    )


def ranked_terms(documents: DataFrame) -> DataFrame:
    """Return each term with its count ``n``, document frequency ``n_lines`` and frequency rank ``term_id``."""
    sorted_terms = documents.select(F.sort_array("terms").alias("terms"))
    is_first_occurrence = ~F.get("terms", F.col("place") - 1).eqNullSafe(F.col("term"))
    counts = (
        sorted_terms.select("terms", F.posexplode_outer("terms").alias("place", "term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.count_if(is_first_occurrence).alias("n_lines"))
        .dropna(subset="term")
    )
    return with_row_number(counts, [F.desc("n"), "term"], "term_id")


def build_vocabulary(
    documents: DataFrame, size: int | None = VOCABULARY_SIZE
) -> Snapshot:
    """Return the ``size`` most frequent terms (all if None) as ``term_id``, ``term``, ``n`` and ``coverage``.

    Ties are broken by code point order. ``coverage`` is the cumulative fraction of all occurrences up to and
    including each term. The snapshot's ``n_tokens`` statistic is the sum of ``n``.
    """
    cumulative_histogram = array_from_template(
        "count(CASE WHEN n >= shiftleft(1L, {i}) THEN 1 END)", 32
    )
    counts = snapshot(
        term_counts(documents), total=F.sum("n"), reaching=cumulative_histogram
    )
    size = counts.rows if size is None else size
    # Prune the long tail before ranking, since those terms are too rare to enter the vocabulary.
    min_count = max(
        (
            1 << power
            for power, n_terms in enumerate(counts.stats["reaching"])
            if n_terms >= size
        ),
        default=1,
    )
    top_terms = _select_top_terms(counts.df.where(F.col("n") >= min_count), size)
    coverage = (F.col("covered") / F.lit(counts.stats["total"] or 1)).alias("coverage")
    vocabulary = top_terms.select(F.col("term_id").cast("int"), "term", "n", coverage)
    return snapshot(vocabulary, n_tokens=F.coalesce(F.sum("n"), F.lit(0)))


def to_count_vectors(documents: DataFrame, vocabulary: Snapshot) -> DataFrame:
    """Replace ``terms`` with a sparse vector of ascending ``term_ids`` and their ``counts``. Both can be empty.

    A vocabulary small enough to broadcast is applied row by row, without a shuffle. A larger one is joined.
    """
    key_cols = _key_columns(documents)
    term_index = vocabulary.select("term", "term_id")
    if fits_broadcast(term_index):
        vector = count_vector(
            F.col("terms"),
            term_index.df.toArrow().sort_by("term_id")["term"].combine_chunks(),
        )
        return documents.select(*key_cols, vector.alias("_vector")).select(
            *key_cols, "_vector.*"
        )
    return (
        lookup(occurrences(documents), term_index, "term", "left")
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list("term_id")).alias("ids"))
        .select(
            *key_cols,
            F.array_distinct("ids").alias("term_ids"),
            run_lengths(F.col("ids")).alias("counts"),
        )
    )


def corpus_summary(n_lines: int, vocabulary: Snapshot) -> DataFrame:
    """Return one row with ``n_lines``, the vocabulary size ``n_terms`` and its total occurrences ``n_tokens``."""
    return vocabulary.df.agg(
        F.lit(n_lines).cast("long").alias("n_lines"),
        F.count("*").alias("n_terms"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"),
    )


def vocabulary_coverage(
    documents: DataFrame, vocabulary: Snapshot, group_col: str
) -> DataFrame:
    """Compute out-of-vocabulary counts and vocabulary coverage for new documents, grouped by ``group_col``."""
    per_term_counts = (
        documents.select(group_col, F.posexplode_outer("terms").alias("place", "term"))
        .groupBy(group_col, "term")
        .agg(
            F.count("term").alias("n"),
            F.count_if(F.zeroifnull("place") == 0).alias("n_lines"),
        )
    )
    is_unknown = F.col("term").isNotNull() & F.col("term_id").isNull()
    return (
        lookup(per_term_counts, vocabulary.select("term", "term_id"), "term", "left")
        .groupBy(group_col)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(is_unknown, F.col("n")).otherwise(0)).alias("n_unknown"),
            F.count_if(is_unknown).alias("n_unknown_terms"),
        )
        .withColumn(
            "coverage", F.try_divide(F.col("n_tokens") - F.col("n_unknown"), "n_tokens")
        )
    )


def estimate_distinct_terms(documents: DataFrame) -> DataFrame:
    """Return exact ``n_tokens`` and approximate ``n_terms`` per ``source_path`` (scope ``file``) and overall (``all``).

    Only HyperLogLog sketches are shuffled, and the overall estimate comes from the union of the per-file sketches.
    """
    sketches = (
        occurrences(documents.select("source_path", "terms"))
        .groupBy("source_path")
        .agg(
            F.count("term").alias("n_tokens"),
            F.hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
    )
    file_stats = sketches.select(
        F.lit("file").alias("scope"),
        "source_path",
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("n_terms"),
    )
    n_tokens = F.coalesce(F.sum("n_tokens"), F.lit(0))
    n_terms = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return file_stats.union(sketches.agg(F.lit("all"), F.lit(""), n_tokens, n_terms))


def _select_top_terms(counts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent terms with their ``term_id`` and cumulative count ``covered``."""
    order = [F.desc("n"), "term"]
    if size > _TOP_K_TERMS:
        ranked = with_row_number(counts, order, "term_id").where(
            F.col("term_id") < size
        )
        return with_preceding_sum(ranked, [], ["term_id"], "n", "before").withColumn(
            "covered", F.expr("before + n")
        )
    running_window = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    top = counts.orderBy(*order).limit(size)
    return top.withColumns(
        {
            "term_id": F.row_number().over(running_window) - 1,
            "covered": F.sum("n").over(running_window),
        }
    )


def _bag_digest() -> Column:
    return (
        F.unhex(F.sha2(F.array_join(F.sort_array("terms"), " "), 256))
        .substr(1, 16)
        .alias("_bag")
    )


def _key_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "terms"]
