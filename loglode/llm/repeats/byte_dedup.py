"""Byte-level deduplication: remove all occurrences of long repeated substrings, using one suffix array per shard."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import evaluate_once
from loglode.llm.common.batches import run_offsets, rebatch_by_group
from loglode.llm.common.documents import select_keyed_texts
from loglode.llm.common.words import flatten_bytes
from loglode.llm.repeats.candidates import GroupLimits, find_candidates
from loglode.llm.repeats.segments import WindowConfig
from loglode.llm.repeats.spans import (
    FINDINGS_SCHEMA,
    build_findings_batch,
    merge_spans,
    with_spans,
)
from loglode.llm.repeats.suffix_array import compute_permuted_lcp, build_suffix_array
from loglode.operators.core.workspace import Workspace

_END, _SEPARATOR, _FIRST_BYTE = range(3)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 1 << 20,
    limits: GroupLimits = GroupLimits(),
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All occurrences are
    removed, so duplicate rows lose their entire text unless it is shorter than ``length``. Null text is treated as
    empty, and long text is searched in full. Null ids are allowed, other columns are ignored, and empty input
    produces no rows.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the removed byte ``spans``, the remaining
    ``kept_bytes``, and ``text``, which is ``kept_bytes`` with partial UTF-8 characters dropped.
    """
    texts_df = select_keyed_texts(docs)

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_spans(shard, length)
            for shard in rebatch_by_group(batches, "group", "content", shard_bytes)
        )

    with Workspace(docs.sparkSession, "suffix-arrays") as workspace:
        pieces_df, duplicates_df = find_candidates(
            texts_df,
            WindowConfig(length, of_words=False),
            limits,
            workspace,
            join_segments=True,
        )
        shards_df = (
            pieces_df.select("group", "doc", "origins", "content")
            .repartition("group")
            .sortWithinPartitions("group")
        )
        spans = merge_spans(
            shards_df.mapInArrow(search_shards, FINDINGS_SCHEMA), duplicates_df
        )

    kept_parts = evaluate_once(F.col("text").cast("binary"), _split_around_spans)
    valid_utf8_parts = F.transform(
        kept_parts, lambda part: F.btrim(F.make_valid_utf8(part), F.lit("�"))
    )
    return with_spans(texts_df, spans).select(
        "doc.doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        "spans",
        F.array_join(kept_parts, "").cast("binary").alias("kept_bytes"),
        F.when(F.size("spans") > 0, F.array_join(valid_utf8_parts, ""))
        .otherwise(F.col("text"))
        .alias("text"),
    )


def _find_repeated_spans(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the spans of a shard's pieces covered by ``length``-byte substrings that repeat within the shard."""
    data, offsets = flatten_bytes(shard["content"])
    text = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text[-1] = _END
    offsets = offsets + np.arange(len(offsets))

    plcp, predecessors = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = plcp >= length
    is_repeated[predecessors[is_repeated]] = True
    starts = np.flatnonzero(is_repeated)
    piece_idx = np.repeat(np.arange(shard.num_rows, dtype=np.int32), np.diff(offsets))[
        starts
    ]
    in_bounds = starts + length < offsets[piece_idx + 1]
    starts = starts[in_bounds]
    piece_idx = piece_idx[in_bounds]

    runs = run_offsets(starts - np.arange(len(starts)))
    first = starts[runs[:-1]]
    last = starts[runs[1:] - 1]
    piece_idx = piece_idx[runs[:-1]]
    return build_findings_batch(
        shard, piece_idx, first - offsets[piece_idx], last + length - offsets[piece_idx]
    )


def _split_around_spans(data: Column) -> Column:
    """Return the parts of ``data`` outside ``spans``, as strings that may not be valid UTF-8."""
    starts = F.array_prepend("spans.stop", 0)
    stops = F.array_append("spans.start", F.octet_length(data))
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
    )
