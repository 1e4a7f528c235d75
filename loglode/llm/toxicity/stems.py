"""Count word forms by shared prefix to find stems whose inflections and compounds are abusive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.llm.toxicity.automata import STEM_WILDCARD
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import snapshot

# Common prefixes that exceed the maximum stem length are truncated.
_SHORTEST_STEM, _LONGEST_STEM = 4, 31


def find_unexplained_forms(occurrences: DataFrame, known_terms: list[str]) -> DataFrame:
    """Return each ``stem`` of each ``word`` in a toxic ``example``.

    A stem is skipped if the example's label is already explained by a known term that does not share that stem.
    """
    known_term = F.when(F.col("word").isin(known_terms), F.col("word"))
    example_window = Window.partitionBy("example")
    term_range_df = occurrences.withColumns(
        {
            "first": F.min(known_term).over(example_window),
            "last": F.max(known_term).over(example_window),
        }
    )
    # If the alphabetically first and last known terms share the word's prefix, then all of them do.
    all_share_prefix = " AND ".join(
        f"left({bound}, letters) = left(word, letters)" for bound in ("first", "last")
    )
    return (
        _explode_stems(term_range_df)
        .where(f"first IS NULL OR {all_share_prefix}")
        .select("example", "word", "letters", "stem")
    )


def count_stem_forms(
    forms: DataFrame, vocabulary: DataFrame, toxic_share: float, min_forms: int
) -> DataFrame:
    """Return each ``stem`` with its ``toxic`` and ``clean`` form counts and its baseline toxic rate (``chance``).

    Each form counts once regardless of frequency, since the goal is to predict unseen forms. A stem is included only
    if it is the longest common prefix of at least ``min_forms`` toxic forms that come from more than one example.

    The baseline is estimated from the other words in those examples. If a language or topic occurs only in toxic
    examples, all of its stems are equally associated with toxicity, so none exceeds the baseline.
    """
    clean_words = vocabulary.where("clean > toxic").select("word")
    next_letter = F.expr(
        f"if(letters < {_LONGEST_STEM}, substring(word, letters + 1, 1), word)"
    )
    is_family = (F.min("example") < F.max("example")) & (
        F.min(next_letter) < F.max(next_letter)
    )
    toxic_counts = (
        forms.join(clean_words, "word", "left_anti")
        .groupBy("stem")
        .agg(F.count_distinct("word").alias("toxic"), is_family.alias("is_family"))
    )
    clean_counts = (
        _explode_stems(clean_words).groupBy("stem").agg(F.count("*").alias("clean"))
    )
    stem_counts = snapshot(
        toxic_counts.join(clean_counts, "stem", "left").fillna({"clean": 0})
    )

    forms_with_counts = lookup(forms, stem_counts, "stem", "left")
    baseline_rate = F.expr(
        f"avg(coalesce(toxic / (toxic + clean), 0)) FILTER (WHERE letters = {_SHORTEST_STEM}) AS usual"
    )
    candidates = forms_with_counts.where(
        F.col("is_family") & (F.col("toxic") >= min_forms)
    )
    return (
        candidates.join(
            forms_with_counts.groupBy("example").agg(baseline_rate), "example"
        )
        .groupBy("stem", "toxic", "clean")
        .agg(F.greatest(F.round(F.avg("usual"), 9), F.lit(toxic_share)).alias("chance"))
    )


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each row into one row per ``stem`` of its word, with the stem length in ``letters``."""
    stem_length = F.explode(
        F.sequence(
            F.lit(_SHORTEST_STEM), F.least(F.length("word"), F.lit(_LONGEST_STEM))
        )
    )
    exploded_df = words.where(F.length("word") >= _SHORTEST_STEM).withColumn(
        "letters", stem_length
    )
    return exploded_df.withColumn(
        "stem", F.concat(F.left("word", "letters"), F.lit(STEM_WILDCARD))
    )
