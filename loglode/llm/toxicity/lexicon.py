"""The lexicon of abusive terms, with text normalization and fuzzy matching."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglode.llm.common.words import Words, to_binary_array, flatten_bytes, split_words
from loglode.llm.toxicity.automata import STEM_WILDCARD, FuzzyMatches, TermTrie

# Default lexicon of common English insults. Training on labelled documents can override their weights.
INSULTS = "asshole bastard cretin dumbass halfwit idiot imbecile jackass loser moron scum scumbag stupid".split()

# Leetspeak digits and symbols, and the letters they replace. An asterisk can mask any letter.
_DISGUISES = b"013457@$!"
_DISGUISED = b"oieastasi"
_IS_IN_WORD_SYMBOL = np.isin(np.arange(256), list(b"@$!*"))
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(_DISGUISES, _DISGUISED), np.uint8)
_ORDINARY_LETTERS = 15
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_IS_WORD_BYTE = _IS_LETTER | np.isin(np.arange(256), list(b"0123456789*"))


class Term(NamedTuple):
    """A lowercase word, the confidence that it is abusive (``weight``), and the decay factor applied ``per_edit``.

    A stem such as ``idiot-`` matches all its inflections and compounds, so it allows no edits.
    """

    word: str
    weight: float = 0.9
    per_edit: float = 0.85

    @property
    def is_stem(self) -> bool:
        return self.word.endswith(STEM_WILDCARD)

    @property
    def allowed_edits(self) -> int:
        return 0 if self.is_stem else (len(self.word) >= 5) + (len(self.word) >= 9)


@dataclass(frozen=True)
class Lexicon:
    """Abusive ``terms`` and an allowlist of ``ordinary`` words, which resemble a term but are not misspellings."""

    terms: tuple[Term, ...] = tuple(map(Term, INSULTS))
    ordinary: frozenset[str] = frozenset(
        "baron boron closer idiom laser loner looser lose loses lover lower mormon poser".split()
    )

    @cached_property
    def _trie(self) -> TermTrie:
        return TermTrie.of(
            [term.word for term in self.terms],
            [term.allowed_edits for term in self.terms],
        )

    def near_matches(self, words: pa.Array) -> FuzzyMatches:
        """Find the words that match a term exactly, as a misspelling, or by stem.

        A word too long for any term can only match a stem, so truncating it does not change the result. Words are
        bucketed by length so that short words are not padded to the length of long ones.
        """
        max_width = 1 + max(
            (len(term.word) + term.allowed_edits for term in self.terms), default=0
        )
        is_allowlisted = pc.is_in(words, pa.array(self.ordinary, words.type)).to_numpy(
            zero_copy_only=False
        )
        lengths = pc.utf8_length(words).to_numpy()
        widths = np.minimum(
            (1 << np.frexp(lengths.clip(_ORDINARY_LETTERS))[1].astype(int)) - 1,
            max_width,
        )
        matches = [np.zeros((3, 0), np.int64)]
        for width in np.unique(widths).tolist():
            candidate_idx = np.flatnonzero((widths == width) & ~is_allowlisted)
            word_idx, *rest = self._trie.near_matches(
                words.take(candidate_idx)
                .to_numpy(zero_copy_only=False)
                .astype(f"U{width}")
            )
            matches.append(np.stack([candidate_idx[word_idx], *rest]))
        return FuzzyMatches(*np.hstack(matches))

    def weigh(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's weight (0 if unmatched) and the index of its closest term."""
        word_idx, term_idx, edits = self.near_matches(words)
        base_weight, per_edit = (
            np.array([term[1:] for term in self.terms]).reshape(-1, 2)[term_idx].T
        )
        worst_to_best = np.lexsort([term_idx, base_weight, -edits])
        weights = np.zeros(len(words))
        best_term_idx = np.zeros(len(words), np.int64)
        weights[word_idx[worst_to_best]], best_term_idx[word_idx[worst_to_best]] = (
            base_weight * per_edit**edits
        )[worst_to_best], term_idx[worst_to_best]
        return weights, best_term_idx


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, decoding leetspeak and normalizing quotation marks to ASCII."""
    ascii_double_quoted = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"\pZ»(\PL|$)|[“”„«»]", r'"\1'
    )
    ascii_quoted = pc.replace_substring_regex(ascii_double_quoted, "[‘’‚‹›]", "'")
    data, bounds = flatten_bytes(
        pc.replace_substring_regex(ascii_quoted, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    data = data.copy()
    leet_offsets = np.flatnonzero(
        (_DEOBFUSCATION_TABLE != np.arange(256)).take(data) | (data == ord("*"))
    )
    after_letter = _IS_LETTER[data[leet_offsets - 1]] & ~np.isin(leet_offsets, bounds)
    before_letter = _IS_LETTER[data.take(leet_offsets + 1, mode="clip")] & ~np.isin(
        leet_offsets + 1, bounds
    )
    in_word = np.where(
        _IS_IN_WORD_SYMBOL[data[leet_offsets]],
        after_letter & before_letter,
        after_letter | before_letter,
    )
    data[leet_offsets[in_word]] = _DEOBFUSCATION_TABLE[data[leet_offsets[in_word]]]
    data[leet_offsets[~in_word & (data[leet_offsets] == ord("*"))]] = ord(" ")
    return split_words(to_binary_array(data, bounds), _IS_WORD_BYTE)
