"""Positional inverted index with phrase and proximity search.

The index is partitioned by document, as is common in search engines: each file holds the posting lists for one shard
of the corpus, sorted by term. Building it requires no shuffle, and a frequent term's postings are spread across files.

A search reads the posting lists of each query's rarest terms, shifts them by the terms' offsets in the query, and
intersects them. The remaining candidates are verified against the document text, which avoids reading the long posting
lists of frequent terms and rules out false positives from hash collisions. Only short passages around the candidates
are extracted and shuffled, and each candidate is verified as a separate row.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import evaluate_once
from loglode.llm.common.documents import select_keyed_texts
from loglode.operators.core.joins import (
    semi_join,
    lookup,
    match,
    shuffled_lookup,
    sparse_lookup,
)
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.core.workspace import write_table

# A word is a run of ASCII alphanumerics or non-ASCII characters.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
_NUM_RAREST_TERMS = 2
_STARTS_PER_PASSAGE = 16


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), _lower_ascii
    )


def count_words(text: Column) -> Column:
    """Count the words that ``tokenize_words`` would return."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def _lower_ascii(word: Column) -> Column:
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index over ``docs``, with one ``postings`` row (``term``, ``doc_hash``, ``position``) per word.

    Queries must have a ``query_id`` and ``words`` as produced by ``tokenize_words``; empty queries never match.
    Searches return ``doc_id``, the document key ``doc``, ``query_id``, and the zero-based word positions ``start``
    (inclusive) and ``stop`` (exclusive). Duplicate documents or queries do not produce duplicate matches.
    """

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, store: str | Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Build the index. ``store`` is either an output path or a function that persists the postings."""
        words = F.posexplode(
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        ).alias("position", "word")
        postings = (
            select_keyed_texts(docs)
            .select(F.xxhash64("doc").alias("doc_hash"), "text")
            .select("doc_hash", words)
            .select(
                F.xxhash64(_lower_ascii(F.col("word"))).alias("term"),
                "doc_hash",
                "position",
            )
            .sortWithinPartitions("term")
        )
        return cls(
            docs,
            write_table(postings, store) if isinstance(store, str) else store(postings),
        )

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> Self:
        """Load an index previously built from the same documents."""
        return cls(docs, docs.sparkSession.read.parquet(path))

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Find every occurrence of each query's words as an exact phrase."""
        return self.matches(queries.withColumn("in_order", F.lit(True))).drop(
            "in_order"
        )

    def proximity_matches(self, queries: DataFrame, within: int) -> DataFrame:
        """Find every minimal span of at most ``within`` words that contains all of a query's words."""
        return (
            self.matches(queries.withColumn("in_order", F.lit(False)), within)
            .drop("in_order")
            .distinct()
        )

    def matches(self, queries: DataFrame, within: int = 1) -> DataFrame:
        """Run phrase search for ``in_order`` queries and proximity search for the rest, keeping the flag in the output.

        Both search types share all scans of the postings and document texts.
        """
        in_order = F.col("in_order")
        proximity_length = 2 * within - 1
        probed_queries = self._with_probes(
            queries.withColumn(
                "words", F.expr("if(in_order, words, array_distinct(words))")
            )
        )
        block = F.floor(F.col("position") / within).cast("int")
        anchors = F.when(
            in_order, F.array(F.col("position") - F.col("shift"))
        ).otherwise(F.array(block - 1, block))
        candidates = self._intersect(probed_queries, F.explode(anchors))
        starts = candidates.withColumn(
            "start", F.expr(f"if(in_order, place - lead, place * {within})")
        ).where("start >= 0")
        length = F.when(in_order, F.size("words")).otherwise(proximity_length)
        snippets = self._with_stretch(
            starts,
            probed_queries,
            length,
            max(probed_queries.stats["longest"] or 0, proximity_length),
        )
        spans = F.when(
            in_order, F.expr("array((0 AS skipped, size(words) AS length))")
        ).otherwise(_minimal_covering_spans(within))
        return (
            snippets.where(
                "if(in_order, stretch = words, size(array_except(words, stretch)) = 0)"
            )
            .select("doc", "query_id", "in_order", "start", F.inline(spans))
            .withColumn("start", F.col("start") + F.col("skipped"))
            .selectExpr(
                "doc.doc_id",
                "doc",
                "query_id",
                "in_order",
                "start",
                "start + length AS stop",
            )
        )

    def _with_probes(self, queries: DataFrame) -> Snapshot:
        """Add a ``probe`` to each query: its rarest terms, each with a ``shift`` from the rarest (at offset ``lead``).

        Overlapping queries usually get the same probe and so share one posting list intersection.
        """
        unique_queries = (
            queries.where(F.size("words") > 0)
            .select("query_id", "in_order", "words")
            .distinct()
        )
        terms = unique_queries.select(
            "*", F.posexplode("words").alias("offset", "word")
        ).withColumn("term", F.xxhash64("word"))
        frequencies = semi_join(self.postings, terms, "term").groupBy("term").count()
        by_frequency = F.sort_array(
            F.collect_list(
                F.struct(F.zeroifnull("count").alias("count"), "offset", "term")
            )
        )
        rarest_terms = (
            lookup(terms, frequencies, "term", "left")
            .groupBy(*unique_queries.columns)
            .agg(F.slice(by_frequency, 1, _NUM_RAREST_TERMS).alias("rarest"))
            .where(F.col("rarest")[0]["count"] > 0)
        )
        lead_offset = F.col("rarest")[0]["offset"]

        def to_probe_entry(rare_term: Column) -> Column:
            shift = F.when(
                F.col("in_order"), rare_term["offset"] - lead_offset
            ).otherwise(0)
            return F.struct(rare_term["term"].alias("term"), shift.alias("shift"))

        probed_queries = rarest_terms.select(
            *unique_queries.columns,
            lead_offset.alias("lead"),
            F.transform("rarest", to_probe_entry).alias("probe"),
        )
        id_columns = {
            "probe_id": F.xxhash64("probe", "in_order"),
            "number": F.monotonically_increasing_id(),
        }
        return snapshot(
            probed_queries.withColumns(id_columns), longest=F.max(F.size("words"))
        )

    def _intersect(self, probed_queries: Snapshot, anchor: Column) -> DataFrame:
        """Intersect each probe's posting lists, returning ``doc_hash`` and ``place`` candidates by query ``number``."""
        probes = probed_queries.df.select("probe_id", "in_order", "probe").distinct()
        entries = probes.select(
            "*",
            F.size("probe").alias("lists"),
            F.posexplode("probe").alias("list", "entry"),
        )
        probe_terms = entries.select("probe_id", "in_order", "lists", "list", "entry.*")
        # Intersect by aggregating, so postings from duplicate rows are combined map-side before the shuffle.
        candidates = materialize(
            match(self.postings, probed_queries.derive(probe_terms), "term")
            .select("doc_hash", "probe_id", "lists", "list", anchor.alias("place"))
            .groupBy("doc_hash", "probe_id", "lists", "place")
            .agg(F.expr("bit_count(bit_or(shiftleft(1, list))) AS found"))
            .where("found = lists")
            .select("doc_hash", "probe_id", "place")
        )
        return match(
            candidates,
            probed_queries.select("probe_id", "number", "in_order", "lead"),
            "probe_id",
        )

    def _with_stretch(
        self,
        starts: DataFrame,
        probed_queries: Snapshot,
        length: Column,
        max_length: int,
    ) -> DataFrame:
        """Join each candidate to its ``doc`` and query, adding ``stretch``: up to ``length`` words from ``start``."""
        passage_key = F.struct(
            "doc_hash",
            (F.col("start") - F.col("start") % _STARTS_PER_PASSAGE).alias("first"),
        )
        starts = starts.select("number", "start", passage_key.alias("passage"))
        passage_offsets = starts.groupBy("passage.doc_hash").agg(
            F.collect_set("passage.first").alias("firsts")
        )
        texts = sparse_lookup(
            select_keyed_texts(self.docs).withColumn("doc_hash", F.xxhash64("doc")),
            passage_offsets,
            "doc_hash",
        )

        def extract_passages(words: Column) -> Column:
            def slice_passage(offset: Column) -> Column:
                content = F.transform(
                    F.slice(words, offset + 1, _STARTS_PER_PASSAGE + max_length - 1),
                    _lower_ascii,
                )
                return F.struct(
                    F.struct("doc_hash", offset.alias("first")).alias("passage"),
                    content.alias("content"),
                )

            return F.transform("firsts", slice_passage)

        all_words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        passages = texts.select(
            "doc", F.inline(evaluate_once(all_words, extract_passages))
        ).distinct()
        snippet = F.slice(
            "content", F.col("start") - F.col("passage.first") + 1, length
        ).alias("stretch")
        with_passages = shuffled_lookup(starts, passages, "passage")
        with_queries = lookup(
            with_passages,
            probed_queries.select("number", "query_id", "in_order", "words"),
            "number",
        )
        return with_queries.select(
            "doc", "query_id", "in_order", "words", "start", snippet
        )


def _minimal_covering_spans(within: int) -> Column:
    """Return the minimal spans of ``stretch`` that contain all ``words`` and start in its first ``within`` words."""
    lookahead = f"slice(stretch, skipped + 1, {within})"
    return F.expr(
        f"""
        filter(
            transform(slice(stretch, 1, {within}), (head, skipped) -> (skipped AS skipped, CASE
                WHEN array_contains(words, head) AND size(array_except(words, {lookahead})) = 0
                THEN array_max(transform(words, word -> int(array_position({lookahead}, word))))
            END AS length)),
            part -> if(part.length IS NULL, false,
                NOT array_contains(slice(stretch, part.skipped + 2, part.length - 1), stretch[part.skipped])))"""
    )
