"""Dictionary-encoded text blocks and Rabin-Karp fingerprints of their phrases."""

import zlib
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglode.llm.common.batches import sizes_to_offsets, run_offsets
from loglode.llm.common.words import (
    IS_NON_WHITESPACE,
    Words,
    to_binary_array,
    flatten_bytes,
    odd_multipliers,
    mix64,
    split_words,
)

BLOCK_SCHEMA = (
    "langs array<string>, n_words array<long>, vocabulary binary, symbols binary"
)

# Phrases never span these punctuation marks or line breaks.
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))

_BASE = int(odd_multipliers(1)[0])
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_CHUNK_SIZE = 1 << 14
_SPACE = pa.scalar(b" ", pa.large_binary())


class BlockPhraseCounts(NamedTuple):
    """The fingerprint, count and position of one occurrence for each phrase in a block."""

    fingerprints: np.ndarray
    counts: np.ndarray
    positions: np.ndarray


def encode_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of ``lang`` and ``text`` rows as one ``BLOCK_SCHEMA`` row, lowercasing ASCII letters.

    Words are grouped by language. A word's symbol is twice its vocabulary index, plus 1 if it follows a phrase
    delimiter or starts a text.
    """
    texts = texts.sort_by("lang")
    words = split_words(
        pc.ascii_lower(texts["text"]), IS_NON_WHITESPACE & ~_IS_PHRASE_DELIMITER
    )
    codes, vocabulary = words.encoded()
    follows_boundary = np.zeros(len(codes) + 1, np.int32)
    follows_boundary[
        np.searchsorted(words.starts, np.flatnonzero(_IS_PHRASE_DELIMITER[words.data]))
    ] = 1
    follows_boundary[words.bounds] = 1
    langs = texts["lang"].dictionary_encode()
    delimited_words = pc.binary_join_element_wise(
        vocabulary, pa.scalar(b"", pa.large_binary()), _SPACE
    )
    block = {
        "langs": pa.ListArray.from_arrays([0, len(langs.dictionary)], langs.dictionary),
        "n_words": [np.diff(words.bounds[run_offsets(langs.indices.to_numpy())])],
        "vocabulary": [flatten_bytes(delimited_words)[0].tobytes()],
        "symbols": [(2 * codes + follows_boundary[:-1]).tobytes()],
    }
    return pa.record_batch(block)


@dataclass(frozen=True)
class Block:
    """A decoded block with each word's ``vocabulary`` index, language index and delimited-span ID (``pieces``)."""

    vocabulary: Words
    langs: pa.Array
    codes: np.ndarray
    lang_codes: np.ndarray
    pieces: np.ndarray

    @classmethod
    def decode(cls, batch: pa.RecordBatch | pa.Table, row_idx: int) -> Self:
        """Decode one row produced by ``encode_block``."""
        symbols = np.frombuffer(batch["symbols"][row_idx].as_buffer(), np.int32)
        langs = batch["langs"][row_idx].values
        lang_codes = np.repeat(
            np.arange(len(langs), dtype=np.int32),
            batch["n_words"][row_idx].values.to_numpy(),
        )
        vocabulary = split_words(
            pa.array([batch["vocabulary"][row_idx].as_py()], pa.binary())
        )
        return cls(
            vocabulary,
            langs,
            symbols >> 1,
            lang_codes,
            np.cumsum(symbols & 1, dtype=np.int32),
        )

    def fingerprints(self, length: int) -> np.ndarray:
        """Compute the polynomial rolling hash of each window of ``length`` words from differences of prefix sums."""
        lang_hashes = np.uint64([zlib.crc32(lang.as_buffer()) for lang in self.langs])
        terms = self.vocabulary.hashes().take(self.codes)
        terms ^= mix64(lang_hashes).take(self.lang_codes)
        prefix_sums = np.cumulative_sum(
            _multiply_by_powers(terms, _BASE), include_initial=True
        )
        return _multiply_by_powers(
            prefix_sums[length:] - prefix_sums[:-length], _INVERSE_BASE
        )

    def tally(self, length: int, fingerprint_bits: int) -> BlockPhraseCounts:
        """Count the phrases of ``length`` words, ordered by fingerprint.

        Occurrences are grouped only if their words match, so a hash collision never merges two phrases' counts.
        """
        fingerprints = self.fingerprints(length)
        fingerprints &= (1 << 64) - (1 << 64 - fingerprint_bits)
        starts = np.flatnonzero(
            self.pieces[: len(fingerprints)] == self.pieces[length - 1 :]
        )
        # Store each position in the low bits of its fingerprint so that a single sort orders both.
        position_mask = np.uint64((1 << len(fingerprints).bit_length()) - 1)
        keys = fingerprints[starts]
        keys &= ~position_mask
        keys |= starts.view(np.uint64)
        keys.sort()
        starts = (keys & position_mask).view(np.int64)
        keys |= position_mask
        is_run_start = np.ones(len(keys) + 1, bool)
        duplicate_indices = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        is_run_start[duplicate_indices] = self._differ(
            starts[duplicate_indices], starts[duplicate_indices - 1], length
        )
        offsets = np.flatnonzero(is_run_start)
        first_positions = starts[offsets[:-1]]
        return BlockPhraseCounts(
            fingerprints[first_positions], np.diff(offsets), first_positions
        )

    def spell(self, positions: np.ndarray, length: int) -> tuple[pa.Array, pa.Array]:
        """Return the language and space-joined text of the phrases starting at ``positions``."""
        words = self.vocabulary
        word_texts = to_binary_array(
            words.data[words.inside], sizes_to_offsets(words.stops - words.starts)
        )
        parts = (word_texts.take(self.codes[positions + i]) for i in range(length))
        return self.langs.take(self.lang_codes[positions]), pc.binary_join_element_wise(
            *parts, _SPACE
        )

    def _differ(
        self, left_starts: np.ndarray, right_starts: np.ndarray, length: int
    ) -> np.ndarray:
        is_different = self.lang_codes[left_starts] != self.lang_codes[right_starts]
        for shifted_codes in (self.codes[i:] for i in range(length)):
            is_different |= shifted_codes[left_starts] != shifted_codes[right_starts]
        return is_different


def _multiply_by_powers(values: np.ndarray, base: int) -> np.ndarray:
    """Multiply ``values[i]`` by ``base ** (i + 1)`` modulo 2**64, in place and in cache-sized chunks."""
    powers = np.cumprod(np.full(_CHUNK_SIZE, base, np.uint64))
    for start in range(0, len(values), _CHUNK_SIZE):
        values[start : start + _CHUNK_SIZE] *= powers[: len(values) - start]
        powers *= pow(base, _CHUNK_SIZE, 1 << 64)
    return values
