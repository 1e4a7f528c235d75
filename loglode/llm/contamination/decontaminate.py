"""Measure benchmark contamination per document and filter contaminated documents out of a corpus.

Each distinct window (word n-gram) is searched once, however many items contain it. Matches are encoded as 64-word
bitmasks before aggregation, and items are joined separately from match positions to avoid a positions x items blowup.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.documents import drop_documents, select_keyed_texts, text
from loglode.llm.contamination.phrase_index import (
    PhraseIndex,
    count_words,
    tokenize_words,
)
from loglode.operators.core.joins import lookup, match, bloom_filter_rows
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.core.workspace import Workspace


@dataclass(frozen=True)
class ContaminationRule:
    """Flag a document if at least 1 in ``one_in`` of its words is covered by a ``window``-word n-gram of an item.

    A *near* match has all of a window's words, in any order, within a span up to ``slack`` words longer than the
    window. Near matches help find paraphrased items but do not affect the contamination flag.
    """

    window: int = 13
    one_in: int = 20
    slack: int = 3


class _BenchmarkWindows(NamedTuple):
    """A benchmark's windows as search ``queries``, plus the ``query_id`` to ``item_id`` mapping in ``items``."""

    queries: DataFrame
    items: Snapshot

    @classmethod
    def of(cls, benchmark: DataFrame, window: int, with_near: bool) -> Self:
        """Build an ``in_order`` query per sliding window. An item shorter than ``window`` yields a single query.

        If ``with_near`` is set, also build unordered queries from the full-length windows that tile each item, with the
        last tile aligned to the end of the item.
        """
        items = benchmark.select(
            "item_id", tokenize_words(text()).alias("words")
        ).where(F.size("words") > 0)
        window_starts = items.selectExpr(
            "*", f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS at"
        )
        is_tile = f"size(words) >= {window} AND ((at - 1) % {window} = 0 OR at + {window} > size(words))"
        in_order_expr = f"explode(if({with_near} AND {is_tile}, array(true, false), array(true))) AS in_order"
        windows = window_starts.selectExpr(
            "item_id", f"slice(words, at, {window}) AS words", in_order_expr
        ).distinct()
        digest = F.unhex(
            F.sha2(F.concat_ws(" ", F.col("in_order").cast("string"), "words"), 256)
        ).substr(1, 16)
        windows_snapshot = snapshot(windows.withColumn("query_id", digest))
        return cls(
            windows_snapshot.df.drop("item_id"),
            windows_snapshot.select("query_id", "item_id"),
        )


def contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated`` for each document.

    ``benchmark`` must have ``item_id`` and ``text``. ``n_hit`` counts the words covered by any matching window,
    ``spans`` lists the merged ranges of covered word positions, and ``items`` is the sorted set of matching item ids.
    ``n_near``, ``near_spans`` and ``near_items`` are the equivalents for proximity matches of the full-length windows
    that tile each item.

    Items with no words never match, items with a null id count toward hits but are not listed, and duplicate items
    count once. Null or empty texts are clean, and long texts are not truncated. Duplicate rows and rows with null ids
    each produce an output row. Other columns of either table are ignored. An empty benchmark produces no hits, and an
    empty corpus produces no rows.
    """
    windows = _BenchmarkWindows.of(benchmark, rule.window, with_near=True)
    with Workspace(docs.sparkSession, "phrase-index") as workspace:
        index = PhraseIndex.build(docs, workspace.store)
        match_stats = snapshot(
            _aggregate_matches(
                workspace.store(
                    index.matches(windows.queries, rule.window + rule.slack)
                ),
                windows,
            )
        )
    doc_stats = lookup(
        materialize(_word_counts(select_keyed_texts(docs))), match_stats, "doc", "left"
    )
    array_defaults = {
        name: F.coalesce(name, F.array())
        for name in ("spans", "items", "near_spans", "near_items")
    }
    flagged = _flag_contaminated(
        doc_stats.fillna(0, ["n_hit", "n_near"]).withColumns(array_defaults), rule
    )
    return flagged.selectExpr("doc.doc_id", "* EXCEPT (doc)")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that ``contamination`` does not flag, preserving all columns."""
    with Workspace(docs.sparkSession, "phrase-index") as workspace:
        index = PhraseIndex.build(docs, workspace.store)
        matches = index.matches(
            _BenchmarkWindows.of(benchmark, rule.window, with_near=False).queries
        )
        hits = snapshot(_compute_coverage(matches).select("doc", "n_hit"))
    word_counts = materialize(
        _word_counts(bloom_filter_rows(select_keyed_texts(docs), hits, "doc"))
    )
    return drop_documents(
        docs,
        _flag_contaminated(lookup(word_counts, hits, "doc"), rule).where(
            "contaminated"
        ),
    )


def _word_counts(texts: DataFrame) -> DataFrame:
    return texts.select("doc", count_words(F.col("text")).alias("n_words"))


def _flag_contaminated(doc_stats: DataFrame, rule: ContaminationRule) -> DataFrame:
    return doc_stats.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND {rule.one_in} * n_hit >= n_words")
    )


def _aggregate_matches(matches: DataFrame, windows: _BenchmarkWindows) -> DataFrame:
    """Aggregate hit counts, spans and items per matched ``doc``. Columns for a match type with no hits are null."""
    item_matches = match(
        matches.select("doc", "in_order", "query_id").distinct(),
        windows.items,
        "query_id",
    )
    items = item_matches.groupBy("doc", "in_order").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    by_match_type = _compute_coverage(matches).join(
        items.hint("merge"), ["doc", "in_order"]
    )
    pivoted = by_match_type.groupBy("doc").agg(
        F.expr("first(if(in_order, (n_hit, spans, items), NULL), true) AS exact"),
        F.expr("first(if(in_order, NULL, (n_hit, spans, items)), true) AS near"),
    )
    return pivoted.selectExpr(
        "doc",
        "exact.*",
        "near.n_hit n_near",
        "near.spans near_spans",
        "near.items near_items",
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Compute ``n_hit`` and ``spans`` per document and match type, merging runs that cross bitmask boundaries."""
    match_blocks = matches.selectExpr(
        "*", "explode(sequence(start - start % 64, stop - 1, 64)) AS first"
    )
    mask_expr = "shiftleft(-1L, greatest(start - first, 0)) & shiftrightunsigned(-1L, greatest(first + 64 - stop, 0))"
    masks = match_blocks.groupBy("doc", "in_order", "first").agg(
        F.expr(f"bit_or({mask_expr}) AS mask")
    )
    starts, stops = (
        F.expr(
            f"flatten(collect_list(transform(filter(sequence(0, 63), i -> getbit({edges}, i) = 1), i -> {position})))"
        )
        for edges, position in [
            ("mask & ~(mask << 1)", "first + i"),
            ("mask & ~(mask >>> 1)", "first + i + 1"),
        ]
    )
    n_hit = F.sum(F.bit_count("mask")).alias("n_hit")
    runs = masks.groupBy("doc", "in_order").agg(
        n_hit, starts.alias("a"), stops.alias("b")
    )
    span_bounds = (
        F.sort_array(F.array_except(left, right)) for left, right in ("ab", "ba")
    )
    spans = F.arrays_zip(*span_bounds).cast("array<struct<start: int, stop: int>>")
    return runs.select("doc", "in_order", "n_hit", spans.alias("spans"))
