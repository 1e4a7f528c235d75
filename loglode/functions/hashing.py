"""Term frequencies via feature hashing, which needs no vocabulary."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 31
_INVERSE_BASE = pow(_BASE, -1, 1 << 32)


def bucket_counts(text: Column, num_buckets: int) -> Column:
    """Count a text's whitespace-separated fields per hash bucket. A null text yields all zeros.

    A field's bucket is its Java ``String.hashCode`` modulo ``num_buckets``. With few buckets, hash collisions
    determine the clusters, so Spark's ``HashingTF``, which uses a different hash, is not a drop-in replacement.
    Hashing the characters with SQL higher-order functions is several times slower than this Arrow UDF.
    """

    @F.arrow_udf("array<int>")
    def count_buckets(texts: pa.Array) -> pa.Array:
        counts = np.bincount(
            _cells(texts, num_buckets), minlength=len(texts) * num_buckets
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_buckets, counts.astype(np.int32)
        )

    return count_buckets(_encode_utf16(text))


def field_buckets(text: Column, num_buckets: int) -> Column:
    """Return the hash bucket of each field in ascending order, as a sparse form of ``bucket_counts``."""

    @F.arrow_udf("array<int>")
    def list_buckets(texts: pa.Array) -> pa.Array:
        flat_indices = np.sort(_cells(texts, num_buckets))
        return pa.ListArray.from_arrays(
            flat_indices.searchsorted(np.arange(len(texts) + 1) * num_buckets),
            np.int32(flat_indices % num_buckets),
        )

    return list_buckets(_encode_utf16(text))


def _encode_utf16(text: Column) -> Column:
    return F.encode(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), "UTF-16LE")


def _cells(texts: pa.Array, num_buckets: int) -> np.ndarray:
    """Return each field's flat index into the count matrix: ``row * num_buckets + bucket``."""
    _, offsets_buffer, data = texts.cast(pa.large_binary()).buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        // 2
    )
    starts, hashes = _hash_fields(np.frombuffer(data, "<u2", offsets[-1])[offsets[0] :])
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets - offsets[0]))
    )
    return rows * num_buckets + hashes % num_buckets


def _hash_fields(code_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and signed 32-bit hash of each field in UTF-16 text, which must end in whitespace.

    The base is odd and thus invertible modulo 2**32, so each hash can be computed from a difference of prefix sums.
    """
    in_field = (code_units != 32) & ((code_units < 9) | (code_units > 13))
    starts, ends = np.flatnonzero(np.diff(in_field, prepend=False)).reshape(-1, 2).T
    prefix_sums = np.zeros(len(code_units) + 1, np.uint32)
    np.cumsum(
        code_units * _powers(_INVERSE_BASE, len(code_units)),
        dtype=np.uint32,
        out=prefix_sums[1:],
    )
    return starts, (
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_BASE, len(code_units))[ends - 1]
    ).view(np.int32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint32), dtype=np.uint32)
