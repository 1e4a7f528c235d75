"""Near-duplicate detection with SimHash: find texts whose 64-bit fingerprints differ in only a few bits.

Each text is read once and never shuffled. Identical fingerprints are deduplicated before the search, and each task
reduces its matches to star edges before emitting them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.batches import (
    sizes_to_offsets,
    byte_lengths,
    slice_by_size,
    concat_ranges,
)
from loglode.llm.common.documents import document_key, drop_documents, text
from loglode.llm.common.words import split_words
from loglode.llm.similarity.multi_index import BUCKET_SIZE, find_hamming_matches
from loglode.operators.core.components import label_components, compute_star_edges
from loglode.operators.core.joins import shuffled_lookup
from loglode.operators.core.snapshots import materialize

_HASH_BATCH_BYTES = 1 << 19
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashSettings:
    """Shingles have ``shingle`` words, and fingerprints match if their Hamming distance is at most ``radius``.

    Buckets with more than ``bucket_size`` fingerprints are indexed recursively, which does not affect the results.
    """

    shingle: int = 3
    radius: int = 3
    seed: int = 42
    bucket_size: int = BUCKET_SIZE


def simhash(texts: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in the XXH64 of more than half of the text's shingles.

    Words are split on ASCII whitespace, ASCII-lowercased, and joined with single spaces to form shingles. Every
    occurrence of a shingle is counted. A text with too few words is one shingle; a null or blank text hashes to 0.
    """

    @F.arrow_udf("long")
    def fingerprint(batch: pa.Array) -> pa.Array:
        chunks = (
            batch[rows].fill_null("")
            for rows in slice_by_size(byte_lengths(batch), _HASH_BATCH_BYTES)
        )
        return pa.array(
            np.concatenate(
                [_majority_bits(*_shingle_hashes(chunk, settings)) for chunk in chunks]
            )
        )

    return fingerprint(texts)


def simhash_components(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Texts of any length are hashed in full. Null and empty texts have fingerprint 0 and match like any other. Duplicate
    rows get the same result, and ``component_id`` is null only if all ids in the component are null. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    return _compute_components(docs, settings).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the rows whose ``doc_id`` equals their ``component_id`` in ``simhash_components``, with all their columns."""
    return drop_documents(
        docs,
        _compute_components(docs, settings).where("NOT doc.doc_id <=> component_id"),
    )


def _compute_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    doc_fingerprints = materialize(
        docs.select(document_key(), simhash(text(), settings).alias("fingerprint"))
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc.doc_id").alias("first_id")
        )
    )
    matches = find_hamming_matches(
        nodes.select("fingerprint"), settings.radius, settings.bucket_size
    )
    roots = label_components(
        matches.mapInArrow(_to_star_edges, "src long, dst long")
    ).toDF("fingerprint", "root")
    joined = nodes.join(roots.hint("merge"), "fingerprint", "left")
    with_roots = materialize(
        joined.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    labeled = shuffled_lookup(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    return shuffled_lookup(
        doc_fingerprints, labeled.select("fingerprint", "component_id"), "fingerprint"
    )


def _to_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = batch["matches"]
        endpoints = np.stack(
            [
                np.repeat(batch["fingerprint"], matches.value_lengths()),
                matches.flatten(),
            ]
        )
        yield compute_star_edges(endpoints, level=0).rename_columns(["src", "dst"])


def _shingle_hashes(
    texts: pa.Array, settings: SimHashSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in text order, and the shingle count per text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = words.stops - words.starts
    n_words = np.diff(words.bounds)
    normalized = np.insert(
        words.data[words.inside], np.cumsum(lengths), ord(" ")
    ).tobytes()
    word_starts = sizes_to_offsets(lengths + 1)
    counts = np.minimum(n_words, np.maximum(n_words - settings.shingle + 1, 1))
    first_words = concat_ranges(words.bounds[:-1], counts)
    stops = (
        word_starts[
            first_words + np.repeat(np.minimum(n_words, settings.shingle), counts)
        ]
        - 1
    )
    shingles = map(
        normalized.__getitem__,
        map(slice, memoryview(word_starts[first_words]), memoryview(stops)),
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)),
            np.uint64,
            len(first_words),
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counted one byte at a time from histograms of byte values."""
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(counts))
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
