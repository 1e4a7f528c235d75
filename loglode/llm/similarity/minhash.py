"""Word n-grams, MinHash signatures, and signature-based pruning of candidate pairs.

The pruning rule follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loglode.llm.common.batches import sizes_to_offsets, changes, concat_ranges
from loglode.llm.common.words import (
    Words,
    reduce_windows,
    odd_multipliers,
    split_words,
    window_hashes,
)


@dataclass(frozen=True)
class JaccardSettings:
    """Texts match if the Jaccard similarity of their lowercased ``ngram``-word shingles is at least ``threshold``.

    Candidates must agree in at least one of ``bands`` LSH bands of ``band_hashes`` MinHash values. Their signatures are
    then compared ``step`` values at a time, and a pair is pruned once its probability of reaching the threshold falls
    below ``tolerance``. With the defaults, the false negative rate is about one in a million for a pair exactly at the
    threshold, and far lower for more similar pairs.
    """

    ngram: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_hashes: int = 4
    step: int = 32
    tolerance: float = 3e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.bands < 64:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and there must be 1 to 63 bands."
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the number of values compared to the minimum number of matches a pair needs to avoid pruning."""
        return {
            n_compared: sum(
                probability_above_threshold(self.threshold, n_matches, n_compared)
                < self.tolerance
                for n_matches in range(n_compared)
            )
            for n_compared in [*range(self.step, self.hashes, self.step), self.hashes]
        }


def probability_above_threshold(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, given a uniform prior.

    The posterior is a beta distribution with integer parameters, so its tail is a binomial sum.
    """
    trials = n_compared + 1
    return sum(
        math.comb(trials, i) * threshold**i * (1 - threshold) ** (trials - i)
        for i in range(n_matches + 1)
    )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    settings: JaccardSettings,
) -> np.ndarray:
    """Return the indices of the row pairs that pass the incremental signature comparison."""
    remaining = np.arange(len(left))
    n_matches = np.zeros(len(left), np.int64)
    offset = 0
    for n_compared, min_matches in settings.least_matches.items():
        values = signatures[:, offset:n_compared]
        n_matches += np.count_nonzero(
            values[left[remaining]] == values[right[remaining]], axis=1
        )
        remaining = remaining[n_matches >= min_matches]
        n_matches = n_matches[n_matches >= min_matches]
        offset = n_compared
    return remaining


def minhash_signatures(texts: pa.Array, settings: JaccardSettings) -> np.ndarray:
    """Return one row of 32-bit MinHash values per text. Every text must contain at least one word."""
    ngrams, counts = ngram_hashes(texts, settings.ngram)
    offsets = sizes_to_offsets(counts)[:-1]
    min_hashes = [
        np.minimum.reduceat(ngrams * multiplier, offsets)
        for multiplier in odd_multipliers(settings.hashes)
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint32)


def ngram_hashes(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all n-grams in text order, including duplicates, and the n-gram count per text."""
    words = split_words(pc.utf8_lower(texts))
    padded, starts, counts = _pad_symbols(words, words.hashes(), ngram)
    return window_hashes(padded, ngram)[starts], counts


def ngram_sets(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as small, collision-free integer ids, and the offsets of each text's ids."""

    def encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return pd.factorize(first << 32 | second)[0]

    words = split_words(pc.utf8_lower(texts))
    padded, starts, counts = _pad_symbols(
        words, words.encoded()[0].astype(np.int64) + 1, ngram
    )
    packed_keys = np.sort(
        np.repeat(np.arange(len(texts)), counts) << 32
        | reduce_windows(padded, ngram, encode_pairs)[starts]
    )
    packed_keys = packed_keys[changes(packed_keys)]
    return packed_keys.astype(np.uint32), np.searchsorted(
        packed_keys, np.arange(len(texts) + 1) << 32
    )


def _pad_symbols(
    words: Words, symbols: np.ndarray, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols zero-padded after each text, the n-gram start positions, and the n-gram count per text."""
    sizes = np.diff(words.bounds)
    counts = np.maximum(sizes - ngram + 1, sizes > 0)
    padded = np.insert(symbols, np.repeat(words.bounds[1:], ngram - 1), 0)
    return (
        padded,
        concat_ranges(sizes_to_offsets(sizes + ngram - 1)[:-1], counts),
        counts,
    )
