"""Count the frequent phrases of a corpus exactly, without materializing the text of rare phrases.

The corpus is stored as blocks. Each block pre-aggregates its phrases into a fingerprint, a count and a pointer to one
occurrence. A shuffle sums the counts by fingerprint. Only the pointers of frequent fingerprints are joined back to
their blocks and resolved to text. The final aggregation groups by that text, which resolves any hash collisions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.batches import release_memory, run_offsets, split_batches
from loglode.llm.common.documents import text
from loglode.llm.common.words import to_binary_array, flatten_bytes
from loglode.llm.phrases.blocks import BLOCK_SCHEMA, Block, encode_block
from loglode.operators.core.batches import meet_groups
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.core.workspace import Workspace

UNKNOWN_LANG = "und"

_POINTER_SCHEMA = "block long, count binary, position binary"
_PARTIAL_COUNT_SCHEMA = f"bucket long, {_POINTER_SCHEMA}, fingerprint binary"


@dataclass(frozen=True)
class CountingLayout:
    """Tuning options: bytes of text per block, fingerprints a task aggregates at a time, and fingerprint width.

    None of these affects the resulting counts.
    """

    block_bytes: int = 8 << 20
    bucket_entries: int = 2_000_000
    fingerprint_bits: int = 64


class PhraseCounts(NamedTuple):
    """The frequent ``phrases`` (``lang``, ``phrase``, ``length``, ``count``) and the total ``n_words`` per ``lang``."""

    phrases: Snapshot
    langs: Snapshot


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    layout: CountingLayout = CountingLayout(),
) -> PhraseCounts:
    """Count the phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in each ``lang``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Phrases may overlap but never span line
    breaks or the punctuation marks ``.,;:!?``. A null ``lang`` is treated as ``und`` and a null text as empty.
    Duplicate rows are each counted.
    """
    spark = docs.sparkSession
    tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with Workspace(spark, "phrases") as workspace:
        blocks = workspace.store(_blocks(docs, layout.block_bytes))
        by_lang = blocks.select(
            F.inline(F.arrays_zip(F.col("langs").alias("lang"), "n_words"))
        ).groupBy("lang")
        langs = snapshot(
            by_lang.agg(F.sum("n_words").alias("n_words")), words=F.sum("n_words")
        )
        num_buckets = tasks * math.ceil(
            (langs.stats["words"] or 1) / (tasks * layout.bucket_entries)
        )
        # Process one phrase length at a time so that only one length's fingerprints are on disk.
        pointers = []
        for length in range(1, max_words + 1):
            partial_counts = _compute_partial_counts(
                blocks, length, num_buckets, layout.fingerprint_bits
            )
            frequent_pointers = _find_frequent_pointers(
                partial_counts, tasks, min_count, layout.bucket_entries
            )
            pointers.append(
                workspace.store(frequent_pointers).withColumn("length", F.lit(length))
            )
        schema = "lang string, phrase binary, length int, count long"
        resolved = meet_groups(
            blocks,
            reduce(DataFrame.union, pointers),
            ["block"],
            tasks,
            _resolve_phrases,
            schema,
        )
        by_phrase = resolved.groupBy(
            "lang", F.col("phrase").cast("string").alias("phrase"), "length"
        )
        phrase_counts = by_phrase.agg(F.sum("count").alias("count"))
        return PhraseCounts(
            snapshot(phrase_counts.where(F.col("count") >= min_count)), langs
        )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(encode_block, split_batches(batches, "text", block_bytes))

    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
        text(),
    )
    return texts.mapInArrow(encode, BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _compute_partial_counts(
    blocks: DataFrame, length: int, num_buckets: int, fingerprint_bits: int
) -> DataFrame:
    """Count phrases within each block, returning one row per block and ``bucket``.

    A fingerprint's upper 32 bits determine its bucket, and only its lower 32 bits are shuffled.
    """

    def count_block_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                fingerprints, counts, positions = Block.decode(batch, row_idx).tally(
                    length, fingerprint_bits
                )
                bucket_ids = ((fingerprints >> 32) * num_buckets >> 32).view(np.int64)
                offsets = run_offsets(bucket_ids)
                keys = {
                    "bucket": bucket_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block_id),
                }
                yield pa.record_batch(
                    keys
                    | _packed(
                        offsets,
                        count=counts,
                        position=positions,
                        fingerprint=fingerprints,
                    )
                )
        release_memory()

    return blocks.mapInArrow(count_block_phrases, _PARTIAL_COUNT_SCHEMA)


def _find_frequent_pointers(
    partial_counts: DataFrame, tasks: int, min_count: int, bucket_entries: int
) -> DataFrame:
    """Return the pointers of fingerprints whose total count is at least ``min_count``."""

    def filter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch[a:b]
            for batch in batches
            for a, b in pairwise(run_offsets(batch["bucket"].to_numpy()))
        )
        for _, bucket_parts in groupby(parts, lambda part: part["bucket"][0].as_py()):
            for frequent in _filter_frequent(
                _explode_partial_counts(bucket_parts, bucket_entries), min_count
            ):
                block_ids, counts, positions = (
                    frequent[name].to_numpy() for name in ("block", "count", "position")
                )
                offsets = run_offsets(block_ids)
                yield pa.record_batch(
                    {"block": block_ids[offsets[:-1]]}
                    | _packed(offsets, count=counts, position=positions)
                )
        release_memory()

    by_bucket = partial_counts.repartitionById(
        tasks, (F.col("bucket") % tasks).cast("int")
    ).sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(filter_buckets, _POINTER_SCHEMA)


def _explode_partial_counts(
    partial_counts: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[list[pa.Table]]:
    """Explode partial counts into one row per pointer, yielding chunks of about ``chunk_size`` rows."""
    buffer, num_rows = [], 0
    for batch in partial_counts:
        columns = {
            name: _unpacked(batch[name])
            for name in ("fingerprint", "count", "position")
        }
        block_ids = np.repeat(
            batch["block"].to_numpy(), pc.binary_length(batch["count"]).to_numpy() // 4
        )
        buffer.append(pa.table({"block": block_ids, **columns}))
        num_rows += len(block_ids)
        if num_rows >= chunk_size:
            yield buffer
            buffer, num_rows = [], 0
    if buffer:
        yield buffer


def _filter_frequent(
    chunks: Iterable[list[pa.Table]], min_count: int
) -> Iterator[pa.Table]:
    """Yield a fingerprint's entries as soon as it reaches ``min_count``, so hot keys are never fully buffered."""
    pending, frequent = [], np.empty(0, np.uint32)
    for chunk in chunks:
        entries = pa.concat_tables(pending + chunk)
        sorted_keys = np.sort(
            entries["fingerprint"].to_numpy().astype(np.uint64) << 32
            | entries["count"].to_numpy()
        )
        fingerprints = (sorted_keys >> 32).astype(np.uint32)
        run_starts = run_offsets(fingerprints)[:-1]
        frequent = np.union1d(
            frequent,
            fingerprints[
                run_starts[
                    np.add.reduceat(sorted_keys & 0xFFFFFFFF, run_starts) >= min_count
                ]
            ],
        )
        is_frequent = pc.is_in(entries["fingerprint"], pa.array(frequent))
        pending = [entries.filter(pc.invert(is_frequent))]
        yield entries.filter(is_frequent)


def _resolve_phrases(stored: pa.Table, pointers: pa.Table) -> pa.Table:
    block, tables = Block.decode(stored, 0), []
    for length in pc.unique(pointers["length"]).to_pylist():
        length_group = pointers.filter(pc.field("length") == length)
        positions, counts = (
            _unpacked(length_group[name].combine_chunks())
            for name in ("position", "count")
        )
        columns = [
            *block.spell(positions, length),
            np.full(len(counts), length),
            counts,
        ]
        tables.append(pa.table(columns, ["lang", "phrase", "length", "count"]))
    return pa.concat_tables(tables)


def _packed(offsets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack each run of 32-bit integers into one binary value, which Spark transfers much faster than an array."""
    packed = {
        name: to_binary_array(values.astype(np.uint32), 4 * offsets)
        for name, values in columns.items()
    }
    return {name: values.cast(pa.binary()) for name, values in packed.items()}


def _unpacked(values: pa.Array) -> np.ndarray:
    return flatten_bytes(values)[0].view(np.uint32)
