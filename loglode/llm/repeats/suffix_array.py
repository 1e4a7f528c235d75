"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP (PLCP) array, for a single shard.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction" (2011), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A text is an array of small
non-negative symbols terminated by a unique 0 sentinel.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loglode.llm.common.batches import sizes_to_offsets, concat_ranges

_EMPTY = -1
_MAX_COMPARISON_WIDTH = 1024


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    counts = np.bincount(text)
    if len(counts) == len(text) and counts.all():
        suffix_array = np.empty(len(text), np.int32)
        suffix_array[text] = np.arange(len(text))
        return suffix_array
    is_s_type = _is_s_type(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    # Inducing from any order of the leftmost S-type (LMS) suffixes sorts them by their LMS substrings.
    partial_order = _induced_sort(
        text,
        counts,
        is_s_type,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    reduced_text = _name_lms_substrings(text, lms_positions, partial_order)
    return _induced_sort(
        text, counts, is_s_type, lms_positions[build_suffix_array(reduced_text)]
    )


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type, i.e. smaller than the suffix to its right. The sentinel is S-type."""
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    symbols = text[run_ends]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_ends, prepend=-1)
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, partial_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank."""
    lms_idx = np.full(len(text), _EMPTY, np.int32)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_idx[partial_order]
    lms_order = lms_order[lms_order != _EMPTY]
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    positions = concat_ranges(starts[same_length], lengths[same_length])
    mismatches = (
        text[positions]
        != text[
            positions
            + np.repeat(
                starts[same_length + 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[same_length + 1] = np.logical_or.reduceat(
        mismatches, sizes_to_offsets(lengths[same_length])[:-1]
    )
    names = np.empty(len(lms_order), np.min_scalar_type(np.count_nonzero(is_new)))
    names[lms_order] = np.cumsum(is_new) - 1
    return names


def _induced_sort(
    text: np.ndarray,
    counts: np.ndarray,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    s_counts = np.bincount(text[is_s_type], minlength=len(counts))
    l_counts = counts - s_counts
    l_order = _induce_pass(text, ~is_s_type, l_counts, lms_positions)

    # The right-to-left pass is the same pass with the alphabet reversed. Skip the sentinel, which always sorts first.
    is_target = np.append(is_s_type[:-1], False)
    s_counts[0] = 0
    seeds = l_order[is_target[l_order - 1]][::-1]
    s_order = _induce_pass(len(counts) - 1 - text, is_target, s_counts[::-1], seeds)[
        ::-1
    ]

    is_l_slot = _first_part_mask(l_counts, s_counts)
    order = np.full(len(text), len(text) - 1, np.int32)
    order[1:][is_l_slot] = l_order
    order[1:][~is_l_slot] = s_order
    return order


def _induce_pass(
    text: np.ndarray,
    is_target: np.ndarray,
    target_counts: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Sort the ``is_target`` suffixes: scanning suffix ``i`` appends suffix ``i - 1`` to its bucket if it is a target.

    All slots before the first empty one are final, so they are processed as one vectorized block.
    """
    seed_counts = np.bincount(text[seeds], minlength=len(target_counts))
    is_induced = _first_part_mask(target_counts, seed_counts)
    slots = np.full(len(is_induced), _EMPTY, np.int32)
    slots[~is_induced] = seeds
    bucket_heads = sizes_to_offsets(target_counts + seed_counts)
    cursor, block_size = 0, 1
    while cursor < len(slots):
        block = slots[cursor : cursor + block_size]
        if block[first_empty := block.argmin()] == _EMPTY:
            block = block[:first_empty]
        cursor = cursor + len(block)
        block_size = 2 * len(block) + 1024
        induced = block - 1
        induced = induced[is_target.take(induced)]
        buckets = text.take(induced)
        bucket_order = buckets.argsort(kind="stable")
        buckets = buckets.take(bucket_order)
        slot_idx = np.arange(len(buckets))
        slot_idx[1:] -= np.maximum.accumulate(
            slot_idx[1:] * (buckets[1:] != buckets[:-1])
        )
        slot_idx += bucket_heads.take(buckets)
        slots[slot_idx] = induced.take(bucket_order)
        bucket_heads[buckets] = slot_idx + 1
    return slots[is_induced]


def _first_part_mask(first_sizes: np.ndarray, second_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the slots in the first part of each bucket, given the sizes of both parts."""
    return np.repeat(
        np.tile([True, False], len(first_sizes)),
        np.stack([first_sizes, second_sizes], axis=1).ravel(),
    )


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's LCP with its lexicographic predecessor and that predecessor's position."""
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    # Only compute irreducible values: if both suffixes are preceded by the same symbol, PLCP[i] = PLCP[i - 1] - 1.
    pending = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    padded = np.append(text, np.zeros(_MAX_COMPARISON_WIDTH, text.dtype))
    match_stops = np.arange(len(text), dtype=np.int32)
    matched_length, width = 0, 8
    while len(pending):
        windows = sliding_window_view(padded[matched_length:], width)
        mismatches = windows[pending] != windows[predecessors[pending]]
        has_mismatch = mismatches.any(axis=1)
        match_stops[pending[has_mismatch]] += matched_length + mismatches[
            has_mismatch
        ].argmax(axis=1)
        pending = pending[~has_mismatch]
        matched_length = matched_length + width
        width = min(max(8, 4 * len(text) // (len(pending) + 1)), _MAX_COMPARISON_WIDTH)
    return (
        np.maximum.accumulate(match_stops) - np.arange(len(text), dtype=np.int32),
        predecessors,
    )
