"""The last levels of a Euclidean dual-tree count, computed for two blocks of sites within a single task.

Given two leaves whose centers differ by ``c``, and sites at offsets ``p`` and ``q`` from those centers, the squared
distance is ``|p - c|^2 + |q + c|^2 - |c|^2 - 2 dot(p, q)``: a term in ``p`` only, a term in ``q`` only, and a small
cross term. Once one leaf is sorted by its term, a binary search for each site of the other leaf accepts or rejects
all but a narrow band of candidates, and only those need an exact distance check.
"""

from functools import reduce
from typing import NamedTuple, Self

import numpy as np

from loglode.operators.core.batches import concat_ranges, row_chunks
from loglode.operators.spatial.grid import TOLERANCE_FACTOR

_LEAF_SIZE = 64


class SiteBlock(NamedTuple):
    """A block of sites, ordered so that each aligned run of ``_LEAF_SIZE`` sites is spatially compact."""

    coords: np.ndarray
    weights: np.ndarray


class _PaddedLeaves(NamedTuple):
    """A block padded to full leaves with zero-weight sites. ``centers``, ``offsets`` and ``lengths`` are in radii."""

    coords: np.ndarray
    weights: np.ndarray
    centers: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: SiteBlock, origin: np.ndarray, radius: float) -> Self:
        padding = -len(block.weights) % _LEAF_SIZE
        coords = np.pad(block.coords, [(0, padding), (0, 0)], "edge")
        scaled = ((coords - origin) / radius).reshape(-1, _LEAF_SIZE, coords.shape[1])
        centers = scaled.mean(axis=1)
        offsets = scaled - centers[:, None]
        return cls(
            coords,
            np.pad(block.weights, (0, padding)),
            centers,
            offsets,
            np.linalg.norm(offsets, axis=2),
        )


def sum_block_weights(
    left: SiteBlock, right: SiteBlock, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each site in either block, sum the weights of the other block's sites within ``radius`` (inclusive)."""
    a, b = (_PaddedLeaves.of(block, left.coords[0], radius) for block in (left, right))
    center_dists = np.sqrt(_squared_lengths(b.centers - a.centers[:, None]))
    radius_sums = a.lengths.max(axis=1)[:, None] + b.lengths.max(axis=1)
    is_inside = (center_dists + radius_sums) * TOLERANCE_FACTOR <= 1
    a_sums = np.repeat(
        is_inside @ b.weights.reshape(-1, _LEAF_SIZE).sum(axis=1), _LEAF_SIZE
    )
    b_sums = np.repeat(
        a.weights.reshape(-1, _LEAF_SIZE).sum(axis=1) @ is_inside, _LEAF_SIZE
    )
    boundary_pairs = np.argwhere(
        ~is_inside & (center_dists <= (1 + radius_sums) * TOLERANCE_FACTOR)
    )
    for chunk in row_chunks(
        len(boundary_pairs), _LEAF_SIZE**2 * a.coords.shape[1] // 16, least_rows=1
    ):
        _accumulate_leaf_weights(a, b, *boundary_pairs[chunk].T, radius, a_sums, b_sums)
    return a_sums[: len(left.weights)], b_sums[: len(right.weights)]


def _accumulate_leaf_weights(
    a: _PaddedLeaves,
    b: _PaddedLeaves,
    i: np.ndarray,
    j: np.ndarray,
    radius: float,
    a_sums: np.ndarray,
    b_sums: np.ndarray,
) -> None:
    """Add the neighbor weights between each leaf ``i`` of ``a`` and leaf ``j`` of ``b`` to both sums, in place."""
    center_diffs = (b.centers[j] - a.centers[i])[:, None]
    thresholds = (
        1
        + _squared_lengths(center_diffs)
        - _squared_lengths(a.offsets[i] - center_diffs)
    )
    terms = _squared_lengths(b.offsets[j] + center_diffs)
    error_bounds = 2 * a.lengths[i] * b.lengths[j].max(axis=1, keepdims=True) + (
        TOLERANCE_FACTOR - 1
    )

    # Shift each leaf pair into a disjoint key range, so that a single searchsorted call handles all pairs.
    key_limit = terms.max() + 1
    key_offsets = 2 * key_limit * np.arange(len(i))[:, None]
    order = terms.argsort(axis=1)
    sorted_keys = (np.take_along_axis(terms, order, axis=1) + key_offsets).ravel()
    search_bounds = (
        np.stack([thresholds - error_bounds, thresholds + error_bounds]).clip(
            0, key_limit
        )
        + key_offsets
    )
    band_start, band_end = sorted_keys.searchsorted(search_bounds.reshape(2, -1))
    leaf_start = np.repeat(_LEAF_SIZE * np.arange(len(i)), _LEAF_SIZE)
    a_idx = (_LEAF_SIZE * i[:, None] + np.arange(_LEAF_SIZE)).ravel()
    b_idx = (_LEAF_SIZE * j[:, None] + order).ravel()

    prefix_sums = np.cumulative_sum(b.weights[b_idx], include_initial=True)
    np.add.at(a_sums, a_idx, prefix_sums[band_start] - prefix_sums[leaf_start])
    deltas = np.zeros(len(sorted_keys) + 1, np.int64)
    np.add.at(deltas, leaf_start, a.weights[a_idx])
    np.subtract.at(deltas, band_start, a.weights[a_idx])
    np.add.at(b_sums, b_idx, deltas[:-1].cumsum())

    a_idx = np.repeat(a_idx, band_end - band_start)
    b_idx = b_idx[concat_ranges(band_start, band_end - band_start)]
    is_neighbor = (
        np.sqrt(
            _squared_lengths(
                a.coords.take(a_idx, axis=0) - b.coords.take(b_idx, axis=0)
            )
        )
        <= radius
    )
    np.add.at(a_sums, a_idx, b.weights[b_idx] * is_neighbor)
    np.add.at(b_sums, b_idx, a.weights[a_idx] * is_neighbor)


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return squared norms, summed in the same order as in Spark so that pairs exactly at the radius round alike."""
    return reduce(np.add, np.moveaxis(vectors * vectors, -1, 0))
