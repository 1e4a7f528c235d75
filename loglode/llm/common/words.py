"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loglode.llm.common.batches import sizes_to_offsets, concat_ranges

# A word is a run of anything but ASCII whitespace, defined both as a regex and as a byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# SplitMix64 constants, all odd-valued.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = texts.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word ``i`` is ``data[starts[i]:stops[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the dictionary of distinct words."""
        dict_array = to_binary_array(
            self.data[self.inside], sizes_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
            return mix64(
                (uint64_view[starts] << unused_bits) + lengths.view(np.uint64) * _GAMMA
            )

        lengths = self.stops - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], n_tail_blocks) + 8 * concat_ranges(
            np.ones_like(n_tail_blocks), n_tail_blocks
        )
        tail_hashes = hash_blocks(
            starts, np.repeat(self.stops[long_words], n_tail_blocks) - starts
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes


def split_words(texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE) -> Words:
    """Tokenize each text into maximal runs of word bytes."""
    data, text_offsets = flatten_bytes(texts)
    in_word = is_word_byte.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return Words(
        data,
        text_offsets,
        in_word,
        starts,
        stops,
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Generate ``count`` deterministic, pseudorandom odd 64-bit multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GAMMA) | 1


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols."""
    multipliers = iter(odd_multipliers(width.bit_length()))
    return mix64(
        reduce_windows(
            symbols.astype(np.uint64), width, lambda a, b: a * next(multipliers) + b
        )
    )


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
