"""Mine collocations: frequent phrases whose parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.llm.phrases.counting import CountingLayout, count_phrases
from loglode.operators.core.joins import lookup, shuffled_lookup
from loglode.operators.core.ordering import with_preceding_sum
from loglode.operators.core.snapshots import materialize

# Score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationRule:
    """Selection criteria for collocations.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped as a
    fragment if a longer candidate containing it has at least ``fragment_percent`` percent of its count. ``top`` limits
    the number of phrases per language; None means no limit.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80
    top: int | None = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "A collocation has at least two words and occurs at least once."
            )


def mine_collocations(
    docs: DataFrame,
    rule: CollocationRule = CollocationRule(),
    layout: CountingLayout = CountingLayout(),
) -> DataFrame:
    """Return the top-scoring phrases for each ``lang``, with words and phrases as defined by ``count_phrases``.

    Each row has a 1-based ``rank``, the ``phrase`` and its ``count``, the ``left_count`` and ``right_count`` of the two
    parts at its lowest-scoring split (the earliest on ties), the language's ``n_words``, and the ``score``: the Dice
    coefficient of those parts in millionths, rounded down. Score ties are broken by higher count, then by UTF-8 order.

    Only ``lang`` and ``text`` are read; IDs and other columns are ignored. A null ``lang`` is treated as ``und`` and a
    null text as empty. Long texts are not truncated and duplicate rows are each counted. Languages with no candidates
    produce no rows, so empty input produces an empty result.
    """
    phrases, langs = count_phrases(docs, rule.max_words, rule.min_count, layout)
    scored = materialize(
        _find_weakest_splits(
            _drop_fragments(phrases.df.where("length > 1"), rule), phrases.df
        )
    )
    rank_order = [F.desc("score"), F.desc("count"), "phrase"]
    ranked = with_preceding_sum(
        scored.withColumn("one", F.lit(1)), ["lang"], rank_order, "one", "better"
    )
    top_phrases = (
        ranked if rule.top is None else ranked.where(F.col("better") < rule.top)
    )
    columns = [
        "lang",
        "better + 1 AS rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n_words",
        "score",
    ]
    return lookup(top_phrases, langs, "lang").selectExpr(*columns)


def _drop_fragments(candidates: DataFrame, rule: CollocationRule) -> DataFrame:
    """Drop candidates that are fragments of a longer candidate, according to ``rule.fragment_percent``.

    Only one-word extensions need to be compared, since any longer extension is at most as frequent as one of them.
    """
    subphrases = F.expr(
        "array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length))"
    )
    extension_counts = candidates.where("length > 2").select(
        "lang", F.explode(subphrases).alias("phrase"), "count"
    )
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )
    is_fragment = 100 * _as_decimal(
        "longer_count"
    ) >= rule.fragment_percent * _as_decimal("count")
    joined = candidates.join(
        max_extension_counts.hint("merge"), ["lang", "phrase"], "left"
    )
    return materialize(
        joined.where(~F.coalesce(is_fragment, F.lit(False))).drop("longer_count")
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find each candidate's two-part split with the lowest Dice score.

    Every part of a frequent phrase is itself frequent, so the lookup in ``phrases`` always matches.
    """
    splits = candidates.selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
    sides = splits.selectExpr("*", "explode(array(cut, cut - length)) AS words")
    parts = sides.selectExpr(
        "*", "(lang, substring_index(phrase, ' ', words) AS phrase) AS part"
    )
    part_counts = phrases.selectExpr("(lang, phrase) AS part", "count AS part_count")
    count_aggs = (
        F.max(F.when(is_side, F.col("part_count"))).alias(name)
        for name, is_side in {
            "left_count": F.col("words") > 0,
            "right_count": F.col("words") < 0,
        }.items()
    )
    score = F.call_function(
        "div",
        2 * MAX_SCORE * _as_decimal("count"),
        _as_decimal("left_count") + _as_decimal("right_count"),
    )
    return (
        shuffled_lookup(parts, part_counts, "part")
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(*count_aggs)
        .groupBy("lang", "phrase", "count")
        .agg(
            F.min(
                F.struct(score.alias("score"), "cut", "left_count", "right_count")
            ).alias("weakest")
        )
        .select("lang", "phrase", "count", "weakest.*")
    )


def _as_decimal(name: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond 64 bits."""
    return F.col(name).cast("decimal(20, 0)")
