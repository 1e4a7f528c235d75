"""Size-bounded batching of task input, and index arithmetic for ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous range, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each slice's last row, is below ``target_size``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches, each with about ``target_bytes`` of data in ``column``."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(byte_lengths(batch[column]), target_bytes)
    )
    release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    target_bytes: int,
    min_row_bytes: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` without splitting groups. Input must be sorted by the numeric ``key``."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        sizes = np.maximum(byte_lengths(batch[column]), min_row_bytes)
        keys = batch[key].to_numpy()
        for rows in slice_by_size(sizes, target_bytes // 8 + 1):
            if buffered_bytes >= target_bytes and keys[rows][-1] != last_key:
                next_group_start = rows.start + int(np.argmax(keys[rows] != last_key))
                yield pa.concat_batches([*buffer, batch[rows.start : next_group_start]])
                buffer = []
                buffered_bytes = 0
                rows = slice(next_group_start, rows.stop)
            buffer.append(batch[rows])
            buffered_bytes += sizes[rows].sum()
            last_key = keys[rows][-1]
    if buffer:
        yield pa.concat_batches(buffer)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers left idle in later stages still count toward executor memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
