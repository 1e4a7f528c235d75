"""Tokenize a corpus and pack it into fixed-length sequences without truncation or unnecessary splits.

Only documents longer than a sequence are split, into full-length segments and a remainder. Segments are
hash-partitioned into shards, which also shuffles the corpus, and each shard is packed and written by one task.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.llm.common.batches import sizes_to_offsets, byte_lengths, split_batches
from loglode.llm.common.documents import select_keyed_texts
from loglode.llm.common.task_files import qualify_path, resolve_new_folder
from loglode.llm.packing.best_fit import best_fit_decreasing
from loglode.llm.packing.encoders import Vocabulary
from loglode.llm.packing.shards import SEQUENCE_SCHEMA, Shard
from loglode.operators.core.workspace import write_table

_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20


def pack_documents(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one ``Shard`` per ``shard_bytes`` of text to a new folder, then write and return the ``manifest``.

    Each row's tokens are written exactly once, followed by an end-of-text token, which is also used for padding. A
    null or empty text produces only that token. Duplicate rows are packed once per occurrence, and null IDs are
    preserved. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    base_path = resolve_new_folder(spark, folder)
    encoder = vocabulary.encoder()
    dtype, end_id = encoder.dtype, encoder.end_id
    # Adding a fixed per-row overhead bounds a shard's segment count as well as its token count.
    num_shards = math.ceil(
        (texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1) / shard_bytes
    )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard_id = batches[0]["shard"][0].as_py()
            shard = _packed(
                pa.Table.from_batches(batches), sequence_length, dtype, end_id
            )
            shard.save(_shard_path_prefix(base_path, shard_id))
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "n_sequences": [len(shard.ids)],
                    "n_tokens": shard.cu_seqlens[-1:],
                }
            )

    segments = _tokenize_into_segments(texts, vocabulary, sequence_length)
    sharded = segments.withColumn(
        "shard",
        F.pmod(F.xxhash64("doc_hash", "repeat", "offset"), F.lit(num_shards)).cast(
            "int"
        ),
    )
    manifest = sharded.repartitionById(num_shards, "shard").mapInArrow(
        write_shard, "shard long, n_sequences long, n_tokens long"
    )
    metadata_columns = {
        "sequence_length": F.lit(sequence_length),
        "end_id": F.lit(end_id),
    }
    return write_table(manifest.withColumns(metadata_columns), f"{base_path}/manifest")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sequences written by ``pack_documents``, with a ``shard`` column followed by ``SEQUENCE_SCHEMA``."""
    base_path = qualify_path(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["shard"].to_pylist()
        ):
            shard = Shard.load(_shard_path_prefix(base_path, shard_id))
            batch_size = math.ceil(_BATCH_TOKENS / shard.ids.shape[1])
            for start in range(0, len(shard.ids), batch_size):
                rows = shard.sequences(start, batch_size)
                yield rows.add_column(0, "shard", pa.repeat(shard_id, rows.num_rows))

    shards = spark.read.parquet(f"{base_path}/manifest").selectExpr("int(shard)")
    return shards.repartitionById(shards.count() or 1, "shard").mapInArrow(
        read_shards, f"shard long, {SEQUENCE_SCHEMA}"
    )


def _shard_path_prefix(base_path: str, shard_id: int) -> str:
    return f"{base_path}/shard-{shard_id:07d}"


def _tokenize_into_segments(
    texts: DataFrame, vocabulary: Vocabulary, sequence_length: int
) -> DataFrame:
    """Tokenize each document and split its ``ids`` into segments of at most ``sequence_length`` tokens.

    ``repeat`` is an occurrence number that distinguishes duplicate rows.
    """
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary.content)
    encoder_cls = vocabulary.kind

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, occurrences = None, Counter()
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            encoder = encoder or encoder_cls(vocab_broadcast.value)
            itemsize = encoder.dtype.itemsize
            end_token = np.array(encoder.end_id, encoder.dtype).tobytes()
            segments = []
            for row_idx, (doc_hash, ids) in enumerate(
                zip(batch["doc_hash"].to_pylist(), encoder.encode(batch["text"]))
            ):
                occurrences[doc_hash] += 1
                token_bytes = ids.as_py() + end_token
                for offset in range(0, len(token_bytes) // itemsize, sequence_length):
                    segments.append(
                        (
                            row_idx,
                            occurrences[doc_hash],
                            offset,
                            token_bytes[
                                offset
                                * itemsize : (offset + sequence_length)
                                * itemsize
                            ],
                        )
                    )
            row_indices, *columns = map(pa.array, zip(*segments))
            keys = batch.drop_columns("text").take(row_indices)
            yield pa.record_batch(
                [*keys.columns, *columns],
                [*keys.column_names, "repeat", "offset", "ids"],
            )

    hashed_docs = texts.select(
        "doc.doc_id", F.xxhash64("doc").alias("doc_hash"), "text"
    )
    return hashed_docs.mapInArrow(
        tokenize, "doc_id long, doc_hash long, repeat long, offset long, ids binary"
    )


def _packed(
    segments: pa.Table, sequence_length: int, dtype: np.dtype, end_id: int
) -> Shard:
    """Pack segments into one shard. The result is independent of the input row order."""
    offsets = segments["offset"].to_numpy()
    sizes = byte_lengths(segments["ids"]) // dtype.itemsize
    canonical_order = np.lexsort([offsets, segments["doc_hash"].to_numpy()])
    starts = np.empty_like(sizes)
    starts[canonical_order] = best_fit_decreasing(
        sizes[canonical_order].tolist(), sequence_length
    )

    ids = np.full((starts.max() // sequence_length + 1, sequence_length), end_id, dtype)
    for start, size, tokens in zip(starts, sizes, segments["ids"]):
        ids.ravel()[start : start + size] = np.frombuffer(tokens.as_buffer(), dtype)
    order = np.argsort(starts)
    doc_ids = segments["doc_id"].take(order)
    filled_doc_ids = doc_ids.fill_null(0).to_numpy()
    has_doc_id = doc_ids.is_valid().to_numpy()
    return Shard(
        ids,
        sizes_to_offsets(sizes[order]),
        starts[order],
        filled_doc_ids,
        has_doc_id,
        offsets[order],
    )
