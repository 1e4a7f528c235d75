"""Remove passages that already occur in an earlier document, using prefix-partitioned suffix trees.

The trees are sparse: they index only suffixes that start at an anchor, truncated to the extent of their windows. Every
repeated window contains such a suffix, at the same offset in all its occurrences. A repeat is therefore a deep internal
node, extended to the left by the words its leaves have in common.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.batches import split_batches, rebatch_by_group
from loglode.llm.common.documents import select_keyed_texts
from loglode.llm.common.words import split_words
from loglode.llm.repeats.candidates import GroupLimits, find_candidates
from loglode.llm.repeats.segments import WindowConfig
from loglode.llm.repeats.spans import (
    FINDINGS_SCHEMA,
    build_findings_batch,
    merge_spans,
    with_spans,
)
from loglode.llm.repeats.suffix_trees import Subtrees, partition_by_prefix
from loglode.operators.core.workspace import Workspace

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, stop: int>>, text string"
_BATCH_BYTES = 4 << 20


def remove_repeated_words(
    docs: DataFrame,
    length: int = 50,
    subtree_leaves: int = 2048,
    limits: GroupLimits = GroupLimits(),
) -> DataFrame:
    """Remove every sequence of ``length`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Rows with equal ids are not deduplicated
    against each other, and rows with a null id are excluded from matching. Null text is treated as empty, and long
    texts are searched in full. Other columns are ignored, and empty input returns no rows.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` as word
    positions, and the remaining ``text`` with its original whitespace.
    """
    texts = select_keyed_texts(docs)
    window_config = WindowConfig(length, of_words=True)

    def search_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_spans(batch, length)
            for batch in rebatch_by_group(batches, "subtree", "content", _BATCH_BYTES)
        )

    with Workspace(docs.sparkSession, "suffix-trees") as workspace:
        texts_with_id = texts.where("doc.doc_id IS NOT NULL")
        segments, duplicates = find_candidates(
            texts_with_id, window_config, limits, workspace, join_segments=False
        )
        suffix = F.expr("string(substring(content, lead + 1))")
        prefix_lengths = [
            4**power
            for power in range(length)
            if 4**power < window_config.anchor_lengths[0]
        ]
        prefixes = [
            *(
                F.xxhash64(F.substring_index(suffix, " ", n_words))
                for n_words in prefix_lengths
            ),
            F.col("group"),
        ]
        assigned = partition_by_prefix(segments, prefixes, subtree_leaves).drop(
            "group", "length"
        )
        partitioned = assigned.repartition("subtree").sortWithinPartitions("subtree")
        spans = merge_spans(
            partitioned.mapInArrow(search_subtrees, FINDINGS_SCHEMA),
            duplicates.where("first_id < doc.doc_id"),
        )
    return (
        with_spans(texts, spans)
        .select("doc.doc_id", "spans", "text")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_repeated_spans(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return each segment's span of windows that also occur in a segment with a smaller doc_id, if it has any."""
    words = split_words(segments["content"])
    codes, _ = words.encoded()
    starts = words.bounds[:-1]
    stops = words.bounds[1:]
    anchors = np.searchsorted(
        words.starts, words.text_bounds[:-1] + segments["lead"].to_numpy()
    )
    forward_trees = Subtrees.build(codes, anchors, stops)
    reverse_trees = Subtrees.build(
        codes[::-1].copy(), len(codes) - anchors, len(codes) - starts
    )

    doc_ids = segments["doc"].field("doc_id").to_numpy()
    first_start = stops.copy()
    last_start = starts.copy()
    for left_length in range((anchors - starts).max() + 1):
        window_keys = forward_trees.nodes_at(length - left_length) * (
            len(doc_ids) + 1
        ) + reverse_trees.nodes_at(left_length)
        group_ids, unique_keys = pd.factorize(window_keys)
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        duplicate_rows = np.flatnonzero(min_doc_ids[group_ids] < doc_ids)
        first_start[duplicate_rows] = anchors[duplicate_rows] - left_length
        last_start[duplicate_rows] = np.maximum(
            last_start[duplicate_rows], first_start[duplicate_rows]
        )

    matched_rows = np.flatnonzero(first_start < stops)
    return build_findings_batch(
        segments,
        matched_rows,
        (first_start - starts)[matched_rows],
        (last_start + length - starts)[matched_rows],
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span and its trailing whitespace from the text."""
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        words = split_words(batch["text"])
        data = words.data.tobytes()
        cleaned_texts, removed_counts = [], []
        for row, spans in enumerate(batch["spans"].to_pylist()):
            text_start, text_end = words.text_bounds[row : row + 2]
            offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
            )
            boundaries = [
                text_start,
                *(
                    offsets[span[field]]
                    for span in spans
                    for field in ("start", "stop")
                ),
                text_end,
            ]
            cleaned_texts.append(
                b"".join(
                    data[start:stop]
                    for start, stop in zip(boundaries[::2], boundaries[1::2])
                )
            )
            removed_counts.append(sum(span["stop"] - span["start"] for span in spans))
        columns = [
            batch["doc_id"],
            np.diff(words.bounds),
            removed_counts,
            batch["spans"],
            pa.array(cleaned_texts).view(pa.string()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "spans", "text"]
        )
