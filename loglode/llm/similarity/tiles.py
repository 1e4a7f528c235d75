"""Find similar pairs within tiles of candidate texts: prune by signature, then verify the exact similarity."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loglode.llm.common.batches import (
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    run_offsets,
)
from loglode.llm.common.words import flatten_bytes
from loglode.llm.similarity.minhash import (
    JaccardSettings,
    ngram_sets,
    prune_candidate_pairs,
)

# A tile either self-joins one block of texts (BOTH) or cross-joins a LEFT block with a RIGHT block.
BOTH, LEFT, RIGHT = range(3)

_PAIRS_PER_BATCH = 1 << 14


class Links(NamedTuple):
    """Pairs of row indices, with their exact ``similarity``."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def find_tile_links(tiles: pa.RecordBatch, settings: JaccardSettings) -> Links:
    """Return the similar pairs in a batch of complete tiles, whose rows must be sorted by ``tile`` and ``side``.

    A pair may occur in several tiles. To avoid duplicates, only the tile with its first matching band emits it.
    """
    signatures = (
        flatten_bytes(tiles["signature"])[0].view(np.uint32).reshape(tiles.num_rows, -1)
    )
    band_values = signatures.view(f"V{4 * settings.band_hashes}")
    buckets = (
        np.unique(band_values, return_inverse=True)[1]
        .astype(np.int32)
        .reshape(band_values.shape)
    )
    band_masks = tiles["bands"].to_numpy()
    candidate_pairs = [np.zeros((2, 0), np.int64)]
    for pairs in _pairs(tiles):
        pairs = pairs[:, band_masks[pairs[0]] & band_masks[pairs[1]] != 0]
        first_band = (buckets[pairs[0]] == buckets[pairs[1]]).argmax(axis=1)
        pairs = pairs[:, band_masks[pairs[0]] >> first_band & 1 == 1]
        candidate_pairs.append(
            pairs[:, prune_candidate_pairs(signatures, *pairs, settings)]
        )
    left, right = np.hstack(candidate_pairs)
    similarity = _exact_similarities(tiles["text"], left, right, settings.ngram)
    return Links(
        *(
            column[similarity >= settings.threshold]
            for column in (left, right, similarity)
        )
    )


def _pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row pairs within each tile, in chunks of about ``_PAIRS_PER_BATCH``."""
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    rows = np.arange(len(tile))
    tile_stop, side_stop = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (run_offsets(tile), run_offsets(tile, side))
    )
    right_start = np.where(side == BOTH, rows + 1, side_stop)
    pair_counts = tile_stop - right_start
    for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        yield np.stack(
            [
                np.repeat(rows[chunk], pair_counts[chunk]),
                concat_ranges(right_start[chunk], pair_counts[chunk]),
            ]
        )


def _exact_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram: int
) -> np.ndarray:
    """Compute the Jaccard similarity of row pairs, which must be sorted by ``left``. Only paired texts are tokenized."""
    is_paired = np.zeros(len(texts), bool)
    is_paired[left] = is_paired[right] = True
    ngrams, bounds = ngram_sets(texts.filter(is_paired), ngram)
    filtered_index = np.cumsum(is_paired) - 1
    sizes = np.diff(bounds)
    in_left = np.zeros(ngrams.max(initial=0) + 1, bool)
    similarity = np.empty(len(left))
    for start, stop in pairwise(run_offsets(left).tolist()):
        left_row = filtered_index[left[start]]
        right_rows = filtered_index[right[start:stop]]
        left_ngrams = ngrams[bounds[left_row] : bounds[left_row + 1]]
        in_left[left_ngrams] = True
        is_shared = in_left[
            ngrams[concat_ranges(bounds[right_rows], sizes[right_rows])]
        ]
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[right_rows])[:-1], dtype=np.int32
        )
        similarity[start:stop] = intersection_sizes / (
            sizes[left_row] + sizes[right_rows] - intersection_sizes
        )
        in_left[left_ngrams] = False
    return similarity
