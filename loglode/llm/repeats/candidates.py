"""Candidate generation: find the pieces of text that may contain a repeated window, in groups of bounded size.

The first pass shuffles only anchors. Text with a unique anchor, which is most of a corpus, cannot repeat and is never
extracted. For a hot anchor (flagged ``busy``), identical pieces are deduplicated, keeping those with the lowest
doc_id. If the group is still skewed, for example at the boundaries of a passage shared by a third of all documents,
its pieces are split again using longer anchors. No repeated window is missed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.batches import run_offsets, split_batches
from loglode.llm.common.documents import KEY_TYPE
from loglode.llm.repeats.segments import Segments, Symbols, WindowConfig, find_segments
from loglode.operators.core.joins import shuffled_lookup
from loglode.operators.core.workspace import Workspace

_PIECE_SCHEMA = f"doc {KEY_TYPE}, origins array<int>, length int, group long, busy boolean, lead int, content binary"
_BATCH_BYTES = 1 << 20
_LOCALITY_BLOCK_SYMBOLS = 8192
_SEGMENTS_PER_PIECE = 128
_SEGMENTS_PER_BATCH = 32_768


@dataclass(frozen=True)
class GroupLimits:
    """Skew limits: deduplicate anchors with over ``busy`` segments, and re-split if over ``crowded`` pieces remain."""

    busy: int = 64
    crowded: int = 2048


class Candidates(NamedTuple):
    """Candidate substrings of ``length`` symbols, each starting at the sorted ``origins`` offsets in its ``doc``.

    ``pieces`` includes the ``content``, where the first anchor starts at byte offset ``lead``. Equal windows in
    ``pieces`` are always in the same ``group``. ``copies`` lists every occurrence of the deduplicated pieces that occur
    more than once. The occurrences with the lowest doc_id, ``first_id``, represent them in ``pieces``.
    """

    pieces: DataFrame
    copies: DataFrame


def find_candidates(
    texts_df: DataFrame,
    config: WindowConfig,
    limits: GroupLimits,
    workspace: Workspace,
    join_segments: bool,
) -> Candidates:
    """Find the candidate pieces in ``texts_df`` (``doc``, ``text``).

    With ``join_segments``, anchors that first occur in the same block of the same document share a group, so a copied
    passage stays in one piece. Otherwise each anchor is its own group and each segment is its own piece.
    """
    shared_anchors_df = _find_shared_anchors(
        texts_df, config, limits, workspace, join_segments
    )
    pieces_df = workspace.store(
        _split_documents(
            texts_df.join(shared_anchors_df.hint("merge"), "doc"), config, join_segments
        )
    )
    columns = pieces_df.drop("busy").columns
    final_dfs = [pieces_df.where("NOT busy").select(columns)]
    duplicate_dfs = []
    hot_df = pieces_df.where("busy")
    for next_anchor_length in [*config.anchor_lengths[1:], None]:
        deduped_df = _deduplicate_pieces(hot_df, workspace)
        duplicate_dfs.append(
            deduped_df.where("copies > 1").select(
                "doc", "origins", "length", "first_id"
            )
        )
        canonical_df = deduped_df.where("content IS NOT NULL")
        group_aggs = F.count("*").alias("size"), F.expr(
            "min(digest) != max(digest) AS is_varied"
        )
        group_sizes_df = workspace.store(
            canonical_df.groupBy("group").agg(*group_aggs).where("is_varied")
        )
        sized_df = shuffled_lookup(canonical_df, group_sizes_df, "group")
        is_oversized = F.col("size") > limits.crowded
        if next_anchor_length is None or group_sizes_df.where(is_oversized).isEmpty():
            final_dfs.append(sized_df.select(columns))
            break
        final_dfs.append(sized_df.where(~is_oversized).select(columns))
        hot_df = workspace.store(
            _resplit_pieces(sized_df.where(is_oversized), config, next_anchor_length)
        )
    return Candidates(
        reduce(DataFrame.union, final_dfs), reduce(DataFrame.union, duplicate_dfs)
    )


def _find_shared_anchors(
    texts_df: DataFrame,
    config: WindowConfig,
    limits: GroupLimits,
    workspace: Workspace,
    join_segments: bool,
) -> DataFrame:
    """For each ``doc``, collect the ``anchors`` that occur more than once in the corpus, along with their groups."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            symbols = config.symbols(batch["text"])
            segments = find_segments(symbols, config.length, config.anchor_lengths[0])
            segments = segments.take(np.lexsort([segments.anchor, segments.text]))
            offsets = run_offsets(segments.text, segments.anchor)
            first_segments = segments.take(offsets[:-1])
            block = (
                first_segments.first - symbols.bounds[first_segments.text]
            ) // _LOCALITY_BLOCK_SYMBOLS
            columns = [
                batch["doc"].take(first_segments.text),
                first_segments.anchor,
                block,
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, ["doc", "anchor", "block", "segments"])

    anchors_df = workspace.store(
        texts_df.mapInArrow(
            extract_anchors, f"doc {KEY_TYPE}, anchor long, block long, segments long"
        )
    )
    is_hot = F.col("segments") > limits.busy
    group = (
        F.when(is_hot, F.col("anchor")).otherwise(F.col("home"))
        if join_segments
        else F.col("anchor")
    )
    # The high bits select the same document for every anchor in a passage; the low bits select the block within it.
    locality_key = F.shiftleft(F.xxhash64("doc"), 20) + F.col("block")
    shared_df = workspace.store(
        anchors_df.groupBy("anchor")
        .agg(F.sum("segments").alias("segments"), F.min(locality_key).alias("home"))
        .where("segments > 1")
        .select("anchor", group.alias("group"), is_hot.alias("busy"))
    )
    doc_anchors_df = shuffled_lookup(
        anchors_df.select("doc", "anchor"), shared_df, "anchor"
    )
    return workspace.store(
        doc_anchors_df.groupBy("doc").agg(
            F.collect_set(F.struct("anchor", "group", "busy")).alias("anchors")
        )
    )


def _split_documents(
    texts_df: DataFrame, config: WindowConfig, join_segments: bool
) -> DataFrame:
    """Extract the pieces of each ``text`` whose anchor is listed in ``anchors``."""

    def extract_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            sorted_anchors = batch["anchors"].flatten().sort(by="anchor")
            anchors, groups, is_hot = (
                column.to_numpy(zero_copy_only=False)
                for column in sorted_anchors.flatten()
            )
            symbols = config.symbols(batch["text"])
            segments = find_segments(symbols, config.length, config.anchor_lengths[0])
            segments = segments.take(np.isin(segments.anchor, anchors))
            anchor_idx = np.searchsorted(anchors, segments.anchor)
            if join_segments:
                labels = np.where(
                    is_hot[anchor_idx], np.arange(len(anchor_idx)), groups[anchor_idx]
                )
                segments, first_idx = segments.merged(labels, _SEGMENTS_PER_PIECE)
                anchor_idx = anchor_idx[first_idx]
            origins = [[0]] * batch.num_rows
            yield from _build_piece_batches(
                batch["doc"],
                origins,
                symbols,
                segments,
                config,
                groups[anchor_idx],
                is_hot[anchor_idx],
            )

    return texts_df.mapInArrow(extract_pieces, _PIECE_SCHEMA)


def _resplit_pieces(
    pieces_df: DataFrame, config: WindowConfig, anchor_length: int
) -> DataFrame:
    """Split pieces into shorter ones that cover the same windows, grouped by a longer anchor."""

    def resplit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "content", _BATCH_BYTES):
            symbols = config.symbols(batch["content"])
            segments = find_segments(symbols, config.length, anchor_length)
            is_hot = np.ones(len(segments.anchor), bool)
            origins = batch["origins"].to_pylist()
            yield from _build_piece_batches(
                batch["doc"],
                origins,
                symbols,
                segments,
                config,
                segments.anchor,
                is_hot,
            )

    return pieces_df.select("doc", "origins", "content").mapInArrow(
        resplit, _PIECE_SCHEMA
    )


def _build_piece_batches(
    doc_keys: pa.Array,
    origins: list[list[int]],
    symbols: Symbols,
    segments: Segments,
    config: WindowConfig,
    groups: np.ndarray,
    is_hot: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Convert segments to piece rows, given each text's offsets in its document (``origins``).

    Identical hot segments from the same text share one row per output batch.
    """
    data = symbols.data.tobytes()
    for batch_start in range(0, len(groups), _SEGMENTS_PER_BATCH):
        batch_idx = np.arange(
            batch_start, min(batch_start + _SEGMENTS_PER_BATCH, len(groups))
        )
        text_idx, first, last, anchor_pos, _ = segments.take(batch_idx)
        byte_starts = symbols.offset_of(first)
        byte_stops = symbols.offset_of(last + config.length)
        text_offsets = first - symbols.bounds[text_idx]
        first_row_by_key, origins_by_row = {}, defaultdict(list)
        for row, (text_id, start, stop, offset, row_is_hot) in enumerate(
            np.stack(
                [text_idx, byte_starts, byte_stops, text_offsets, is_hot[batch_idx]],
                axis=1,
            ).tolist()
        ):
            first_row = first_row_by_key.setdefault(
                (data[start:stop], text_id, None if row_is_hot else row), row
            )
            origins_by_row[first_row] += (
                origin + offset for origin in origins[text_id]
            )
        rows = list(origins_by_row)
        yield pa.record_batch(
            {
                "doc": doc_keys.take(text_idx[rows]),
                "origins": pa.array(
                    map(sorted, origins_by_row.values()), pa.list_(pa.int32())
                ),
                "length": pa.array((last - first + config.length)[rows], pa.int32()),
                "group": groups[batch_idx[rows]],
                "busy": is_hot[batch_idx[rows]],
                "lead": pa.array(
                    (symbols.offset_of(anchor_pos) - byte_starts)[rows], pa.int32()
                ),
                "content": pa.array(
                    [content for content, *_ in first_row_by_key], pa.binary()
                ),
            }
        )


def _deduplicate_pieces(pieces_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add ``digest``, ``copies`` and ``first_id`` to each piece, keeping ``content`` only in document ``first_id``."""
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    aggs = F.min("doc.doc_id").alias("first_id"), F.sum(F.size("origins")).alias(
        "copies"
    )
    distinct_df = (
        pieces_df.groupBy("group", "length", "lead", "content")
        .agg(*aggs)
        .select("*", digest)
    )
    occurrences_df = shuffled_lookup(
        pieces_df.select(digest, "doc", "origins"),
        workspace.store(distinct_df),
        "digest",
    )
    return workspace.store(
        occurrences_df.withColumn(
            "content", F.expr("if(doc.doc_id <=> first_id, content, NULL)")
        )
    )
