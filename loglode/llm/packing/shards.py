"""Shards of packed sequences, stored as NumPy files that a trainer can memory-map without Spark."""

import io
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from loglode.llm.common.batches import sizes_to_offsets
from loglode.llm.common.task_files import create_file, open_file

SEQUENCE_SCHEMA = (
    "sequence long, n_tokens int, doc_ids array<long>, token_offsets array<long>, cu_seqlens array<int>, "
    "position_resets array<int>, input_ids array<int>"
)


class Shard(NamedTuple):
    """A matrix of token ``ids`` with one sequence per row, plus segment metadata in row-major order.

    Segment ``i`` starts at ``position_resets[i]`` in the flattened matrix and has ``cu_seqlens[i + 1] - cu_seqlens[i]``
    tokens, taken from document ``doc_ids[i]`` starting at ``token_offsets[i]``. All other positions are padding.
    """

    ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray
    doc_ids: np.ndarray
    has_doc_id: np.ndarray
    token_offsets: np.ndarray

    def save(self, path_prefix: str) -> None:
        """Write ``<path_prefix>.ids.npy`` and ``<path_prefix>.segments.npz``."""
        segments_buffer = io.BytesIO()
        np.savez(
            segments_buffer,
            **{
                name: values for name, values in self._asdict().items() if name != "ids"
            },
        )
        with create_file(f"{path_prefix}.ids.npy") as ids_file, create_file(
            f"{path_prefix}.segments.npz"
        ) as segments_file:
            np.save(ids_file, self.ids)
            segments_file.write(segments_buffer.getbuffer())

    @classmethod
    def load(cls, path_prefix: str) -> Self:
        with open_file(f"{path_prefix}.ids.npy") as ids_file, open_file(
            f"{path_prefix}.segments.npz"
        ) as segments_file:
            return cls(np.load(ids_file), **np.load(io.BytesIO(segments_file.read())))

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment, shaped like ``ids``. Padding gets position 0."""
        positions = np.zeros(self.ids.size, np.int32)
        for start, length in zip(self.position_resets, np.diff(self.cu_seqlens)):
            positions[start : start + length] = np.arange(length)
        return positions.reshape(self.ids.shape)

    def sequences(self, start: int, count: int) -> pa.RecordBatch:
        """Return up to ``count`` sequences from index ``start`` as a batch matching ``SEQUENCE_SCHEMA``.

        ``cu_seqlens`` and ``position_resets`` are relative to the start of each sequence.
        """
        ids = self.ids[start : start + count]
        sequence_length = self.ids.shape[1]
        sequence_ids = start + np.arange(len(ids) + 1)
        bounds = np.searchsorted(self.position_resets, sequence_ids * sequence_length)
        segment_slice = slice(bounds[0], bounds[-1])
        n_tokens = np.diff(self.cu_seqlens[bounds]).astype(np.int32)
        resets = (self.position_resets[segment_slice] % sequence_length).astype(
            np.int32
        )

        def to_list_array(
            values: np.ndarray | pa.Array, sizes: np.ndarray = np.diff(bounds)
        ) -> pa.Array:
            return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)

        return pa.record_batch(
            {
                "sequence": sequence_ids[:-1],
                "n_tokens": n_tokens,
                "doc_ids": to_list_array(
                    pa.array(
                        self.doc_ids[segment_slice],
                        mask=~self.has_doc_id[segment_slice],
                    )
                ),
                "token_offsets": to_list_array(self.token_offsets[segment_slice]),
                "cu_seqlens": to_list_array(
                    np.insert(resets, bounds[1:] - bounds[0], n_tokens),
                    np.diff(bounds) + 1,
                ),
                "position_resets": to_list_array(resets),
                "input_ids": to_list_array(
                    ids.ravel().astype(np.int32), np.full(len(ids), sequence_length)
                ),
            }
        )
