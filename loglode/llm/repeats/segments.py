"""Content-defined chunking, used to co-locate equal windows without shuffling every window.

A window's *anchor* is its minimizer: the minimum hash over its substrings of a given length (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Equal windows have equal anchors regardless of position, and adjacent windows usually share
an anchor. A *segment* is a run of consecutive windows with the same anchor at the same position.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from loglode.llm.common.batches import (
    sizes_to_offsets,
    changes,
    concat_ranges,
    run_offsets,
)
from loglode.llm.common.words import (
    flatten_bytes,
    reduce_windows,
    split_words,
    window_hashes,
)

_WINDOWS_PER_CHUNK = 1 << 15


class Symbols(NamedTuple):
    """A batch of texts encoded as ``values``, one integer per byte or word, with text boundaries in ``bounds``.

    ``data`` holds the symbols' bytes. Symbol ``i`` starts at byte ``offsets[i]``, or at ``i`` if ``offsets`` is None.
    """

    values: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray | None

    def offset_of(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.offsets is None else self.offsets[positions]


@dataclass(frozen=True)
class WindowConfig:
    """The comparison window: ``length`` consecutive bytes, or ``length`` words ignoring whitespace differences."""

    length: int
    of_words: bool

    @property
    def anchor_lengths(self) -> list[int]:
        """Increasing anchor lengths, to separate windows that collide on shorter ones. The last is the full window."""
        return sorted(
            {self.length - self.length // divisor for divisor in (2, 12, 72)}
            | {self.length}
        )

    def symbols(self, texts: pa.Array) -> Symbols:
        if not self.of_words:
            data, bounds = flatten_bytes(texts)
            return Symbols(data, bounds, data, None)
        words = split_words(texts)
        offsets = sizes_to_offsets(words.stops - words.starts + 1)
        normalized = np.full(offsets[-1], ord(" "), np.uint8)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        normalized[is_word_byte] = words.data[words.inside]
        return Symbols(words.hashes(), words.bounds, normalized, offsets)


class Segments(NamedTuple):
    """Runs of windows in ``text``, starting at symbols ``first`` through ``last``, with ``anchor`` at symbol ``at``."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    anchor: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        return type(self)(*(column[rows] for column in self))

    def merged(self, labels: np.ndarray, max_segments: int) -> tuple[Self, np.ndarray]:
        """Merge up to ``max_segments`` adjacent segments with the same label; also return each result's first index."""
        run_ids = np.cumsum(self.first != np.roll(self.last, 1) + 1)
        sizes = np.diff(run_offsets(self.text, labels, run_ids))
        first_idx = np.flatnonzero(
            concat_ranges(np.zeros_like(sizes), sizes) % max_segments == 0
        )
        last_idx = np.append(first_idx, len(labels))[1:] - 1
        return self.take(first_idx)._replace(last=self.last[last_idx]), first_idx


def find_segments(symbols: Symbols, window_length: int, anchor_length: int) -> Segments:
    """Return the segments of all texts, in order. Every window within a single text belongs to exactly one segment."""
    window_counts = np.diff(symbols.bounds) - window_length + 1
    if not (window_counts > 0).any():
        return Segments(*np.zeros((5, 0), np.int64))
    chunk_starts = range(0, len(symbols.values) - window_length + 1, _WINDOWS_PER_CHUNK)
    runs = np.hstack(
        [
            _find_anchor_runs(symbols.values, start, window_length, anchor_length)
            for start in chunk_starts
        ]
    )
    run_starts, anchor_pos, anchors = runs[:, changes(runs[1])]

    text_starts = symbols.bounds[:-1]
    text_stops = text_starts + np.maximum(window_counts, 0)
    boundaries = np.unique(np.concatenate([run_starts, text_starts, text_stops]))
    first, last = boundaries[:-1], boundaries[1:] - 1
    text_idx = np.searchsorted(text_starts, first, "right") - 1
    run_idx = np.searchsorted(run_starts, first, "right") - 1
    return Segments(text_idx, first, last, anchor_pos[run_idx], anchors[run_idx]).take(
        first < text_stops[text_idx]
    )


def _find_anchor_runs(
    values: np.ndarray, start: int, window_length: int, anchor_length: int
) -> np.ndarray:
    """Return the start, anchor position and anchor hash of each run of windows sharing an anchor in one chunk."""
    hashes = window_hashes(
        values[start : start + _WINDOWS_PER_CHUNK + window_length - 1], anchor_length
    )
    # Pack the position into the low bits so the minimum also yields its position, with ties going to the leftmost.
    position_mask = np.uint64(
        (1 << (_WINDOWS_PER_CHUNK + window_length).bit_length()) - 1
    )
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = reduce_windows(packed, window_length - anchor_length + 1, np.minimum)
    run_starts = np.flatnonzero(changes(minimizers))
    anchor_pos = (minimizers[run_starts] & position_mask).view(np.int64)
    return np.stack(
        [start + run_starts, start + anchor_pos, hashes[anchor_pos].view(np.int64)]
    )
