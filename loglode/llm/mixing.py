"""Mix sources to target weights using Pareto order sampling (Rosén, "On Sampling with Probability Proportional to
Size", 1997).

Each source is assigned a target word count and is copied in full as many times as fits within that target. The
remainder is filled with a fixed-size sample: each document has an inclusion probability proportional to its priority,
documents that reach probability 1 are always selected, and the others are ranked by the ratio of their random odds to
their inclusion odds. The sample is the prefix of that ranking whose word count is closest to the remainder, so a source
misses its target by at most half a document.

Per-source state stays in DataFrames, and each source's ranking is distributed across tasks regardless of its size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.llm.common.documents import doc_id, text, row_struct
from loglode.llm.common.words import WORD_PATTERN
from loglode.operators.core.joins import lookup
from loglode.operators.core.ordering import with_row_number, with_preceding_sum
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot

_PRIORITY_STEPS_PER_DOUBLING = 16


@dataclass(frozen=True)
class MixSettings:
    """Settings for allocating ``budget`` times the corpus word count across sources in proportion to ``weights``.

    Each source is capped at ``max_repeats`` times its size, and any excess is redistributed among the other sources.
    ``weights`` is either a mapping from source name to weight, where missing sources default to 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame, settings: MixSettings, priority: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for each document.

    Sizes count words delimited by ASCII whitespace, and ``taken`` is ``copies`` times ``size``. ``priority`` is any
    expression over ``docs`` and defaults to the size; documents with a null or non-positive priority are sampled last.

    A null ``source`` is treated as a separate source. Documents with no words are included only in full copies of their
    source. Duplicate rows are sampled consecutively. The result is deterministic for a given seed, regardless of row
    order. Long texts are never split. Other columns are ignored, and empty input produces no rows.
    """
    rows = _with_row_ids(_with_sampling_columns(docs, settings, priority))
    plan = _sample_by_rank(
        _with_sampling_rank(rows, _plan_source_targets(rows, settings))
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame, settings: MixSettings, priority: Column | None = None
) -> DataFrame:
    """Replicate each row of ``docs`` according to the ``copies`` that ``plan_mix`` assigns to it.

    Each row's rank is compared with its source's cutoff rank, so no text is shuffled as long as the sources table can
    be broadcast. If the cutoff falls among duplicate rows, only those rows are resolved with a running total.
    """
    rows = _with_row_ids(_with_sampling_columns(docs, settings, priority))
    sources = _with_cutoff_rank(_plan_source_targets(rows, settings), rows)
    ranked = _with_sampling_rank(
        _with_sampling_columns(docs, settings, priority, row_struct()), sources
    )
    is_tied = F.col("ends_in_tie") & (F.col("rank") == F.col("last_rank"))
    row_copies = ranked.where(~is_tied).select(
        "row", _copy_count(F.col("rank") <= F.col("last_rank"))
    )
    if sources.stats["ties"]:
        before_cutoff = (
            _with_sampling_rank(rows, sources)
            .where("ends_in_tie AND rank < last_rank")
            .groupBy("source_key")
        )
        tied_rows = lookup(
            ranked.where(is_tied),
            before_cutoff.agg(F.sum("size").alias("ahead")),
            "source_key",
            "left",
        )
        tied_rows = _with_row_ids(
            tied_rows.withColumn("rest", F.col("rest") - F.zeroifnull("ahead"))
        )
        row_copies = row_copies.union(
            _sample_by_rank(tied_rows).select("row", "copies")
        )
    return row_copies.select(
        "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    ).select("row.*")


def _with_sampling_columns(
    docs: DataFrame, settings: MixSettings, priority: Column | None, *extra_cols: Column
) -> DataFrame:
    """Compute each row's ``size``, ``priority`` (quantized on a log scale) and deterministic, hash-based ``draw``."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), doc_id(), text()), 12
    )
    rows = docs.select(
        doc_id(),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.lit(priority).cast("double").alias("priority"),
        ((random_bits + 0.5) / 2.0**52).alias("draw"),
        *extra_cols,
    )
    log_priority = F.log2(
        "size" if priority is None else F.nanvl("priority", F.lit(0.0))
    )
    log_priority = F.least(F.greatest(log_priority, F.lit(-100.0)), F.lit(100.0))
    quantized_priority = F.pow(
        2.0,
        F.rint(log_priority * _PRIORITY_STEPS_PER_DOUBLING)
        / _PRIORITY_STEPS_PER_DOUBLING,
    )
    # source_key is a non-null join key that sorts in the same order as source, with nulls last.
    return rows.withColumns(
        {
            "priority": quantized_priority,
            "source_key": F.expr("coalesce('0' || source, '1')"),
        }
    )


def _with_row_ids(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("number", F.monotonically_increasing_id()))


def _plan_source_targets(rows: DataFrame, settings: MixSettings) -> Snapshot:
    """Compute each source's ``target``, split into ``whole`` copies of the source and a remainder ``rest`` to sample."""
    sources = _with_targets(_compute_source_weights(rows, settings), settings)
    full_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sources = sources.withColumns(
        {
            "whole": full_copies,
            "rest": F.col("target") - full_copies * F.col("source_size"),
        }
    )
    return snapshot(_with_inclusion_scale(sources, rows))


def _with_sampling_rank(rows: DataFrame, sources: Snapshot) -> DataFrame:
    """Join each row to its source and add ``rank``: random odds over inclusion odds, with ``draw`` as a tiebreaker."""
    inclusion_prob = F.least(F.col("scale") * F.col("priority"), F.lit(1.0))
    random_odds = F.col("draw") / (1 - F.col("draw"))
    pareto_score = F.try_divide(
        random_odds * (1 - inclusion_prob), inclusion_prob
    ).alias("pareto")
    return lookup(rows, sources, "source_key").withColumn(
        "rank", F.struct(pareto_score, "draw")
    )


def _sample_by_rank(ranked: DataFrame) -> DataFrame:
    """Add ``copies`` by sampling each source's rows in rank order until its ``rest`` is filled. Requires row ids."""
    cumulative = with_preceding_sum(
        ranked, ["source_number"], ["rank.pareto", "draw", "number"], "size", "before"
    )
    return cumulative.select(
        "*", _copy_count(F.col("before") + F.col("size") / 2 < F.col("rest"))
    )


def _copy_count(is_sampled: Column) -> Column:
    return (
        (F.col("whole") + F.when((F.col("size") > 0) & is_sampled, 1).otherwise(0))
        .cast("int")
        .alias("copies")
    )


def _with_cutoff_rank(sources: Snapshot, rows: DataFrame) -> Snapshot:
    """Add each source's highest sampled rank (``last_rank``) and whether an unsampled row ties it (``ends_in_tie``)."""
    is_sampled = F.col("copies") > F.col("whole")
    last_rank = F.max(F.when(is_sampled, F.col("rank")))
    next_rank = F.min(F.when(~is_sampled, F.col("rank")))
    cutoffs = _sample_by_rank(
        _with_sampling_rank(rows.where("size > 0"), sources)
    ).groupBy("source_key")
    cutoffs = cutoffs.agg(
        last_rank.alias("last_rank"), (last_rank == next_rank).alias("ends_in_tie")
    )
    sources_with_cutoffs = sources.df.join(cutoffs, "source_key", "left").fillna(
        {"ends_in_tie": False}
    )
    return snapshot(sources_with_cutoffs, ties=F.count_if("ends_in_tie"))


def _compute_source_weights(rows: DataFrame, settings: MixSettings) -> DataFrame:
    source_sizes = rows.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    if isinstance(settings.weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(F.lit(name)), float(value))
            for name, value in settings.weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight_index = (F.col("source_number") % len(settings.weights)).cast("int")
        weight = F.lit([float(value) for value in settings.weights])[weight_index]
    return (
        with_row_number(source_sizes, ["source_key"], "source_number")
        .withColumn("weight", weight)
        .drop("source")
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: repeatedly redistribute the excess of capped sources to the rest by weight."""
    budget = settings.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * settings.max_repeats
    fair_share, prev_capped_count = F.lit(0.0), None
    while True:
        is_capped = fair_share > cap
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        capped_count, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if not uncapped_weight or (
            prev_capped_count is not None and capped_count <= prev_capped_count
        ):
            return sources.withColumn("target", F.least(fair_share, cap.cast("double")))
        fair_share = (
            float(budget - (capped_words or 0)) * F.col("weight") / uncapped_weight
        )
        prev_capped_count = capped_count


def _with_inclusion_scale(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the ``scale`` at which inclusion probabilities ``min(1, scale * priority)`` yield ``rest`` expected words.

    Each candidate number of priority levels capped at probability 1 gives a lower bound on the scale, and the largest
    bound is exact.
    """
    priority_levels = rows.groupBy("source_key", "priority").agg(
        F.sum("size").alias("words")
    )
    desc_window = Window.partitionBy("source_key").orderBy(F.desc("priority"))
    asc_window = Window.partitionBy("source_key").orderBy("priority")
    candidates = priority_levels.select(
        "source_key",
        (F.sum("words").over(desc_window) - F.col("words")).alias("certain"),
        F.sum(F.col("words") * F.col("priority")).over(asc_window).alias("uncertain"),
    )
    scale = F.zeroifnull(
        F.max(F.try_divide(F.col("rest") - F.col("certain"), "uncertain"))
    ).alias("scale")
    return sources.join(candidates, "source_key").groupBy(*sources.columns).agg(scale)
