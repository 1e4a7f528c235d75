"""Fuzzy term matching by intersecting Levenshtein automata with a trie.

Each word has an automaton that accepts the strings within a bounded edit distance of it. Its state is one bitset per
edit count (Wu and Manber, "Fast Text Searching Allowing Errors", 1992): bit ``j`` is set if the input so far is within
that many edits of the word's first ``j`` characters. All automata traverse the trie together, and each is pruned from
a branch as soon as it has no active state. Transposing two adjacent characters also counts as one edit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np

# A term with this suffix is a stem, which matches every word that starts with it.
STEM_WILDCARD = "-"


class FuzzyMatches(NamedTuple):
    """Parallel arrays of ``word`` index, ``term`` index and ``edits`` (edit distance, including transpositions)."""

    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray


@dataclass
class TermTrie:
    """A trie node: the index of the ``term`` ending here, its allowed ``edits``, and the maximum over its subtree."""

    children: dict[str, Self] = field(default_factory=dict)
    term: int | None = None
    edits: int = 0
    most_edits: int = 0

    @classmethod
    def of(cls, terms: Sequence[str], allowed_edits: Sequence[int]) -> Self:
        root = cls(most_edits=max(allowed_edits, default=0))
        for term_idx, (term, edits) in enumerate(zip(terms, allowed_edits)):
            node = root
            for char in term:
                node = node.children.setdefault(char, cls())
                node.most_edits = max(node.most_edits, edits)
            node.term, node.edits = term_idx, edits
        return root

    def near_matches(self, words: np.ndarray) -> FuzzyMatches:
        """Return all word-term pairs within the term's allowed edit distance. Words may have any nonzero length."""
        matches = [np.zeros((3, 0), np.int64)]
        stack = [
            (self, _LevenshteinAutomata.of(words, self._letters(), self.most_edits))
        ]
        while stack:
            node, automata = stack.pop()
            if node.term is not None:
                is_match = (edits := automata.edits()) <= node.edits
                matches.append(
                    np.stack(
                        [
                            automata.words[is_match],
                            np.full(is_match.sum(), node.term),
                            edits[is_match],
                        ]
                    )
                )
            for char, child in node.children.items():
                if len((next_automata := automata.read(char, child.most_edits)).words):
                    stack.append((child, next_automata))
        return FuzzyMatches(*np.hstack(matches))

    def _letters(self) -> list[str]:
        alphabet, stack = set(), [self]
        while stack:
            children = stack.pop().children
            alphabet.update(children)
            stack += children.values()
        return sorted(alphabet)


class _LevenshteinAutomata(NamedTuple):
    """The automata of the ``words`` that are still active, with one array of ``states`` per edit count.

    ``halfway`` holds pending transpositions per edit count: the positions skipped if the last character started one.
    ``fits`` maps each character to a match mask for every word, marking the prefixes that end with that character.
    """

    fits: dict[str, np.ndarray]
    accepting: np.ndarray
    words: np.ndarray
    states: list[np.ndarray]
    halfway: list[np.ndarray]

    @classmethod
    def of(cls, words: np.ndarray, alphabet: list[str], most_edits: int) -> Self:
        """Build the initial automata. Bitsets use native integers if wide enough, and Python integers otherwise."""
        code_points = words.view(np.uint32).reshape(len(words), words.itemsize // 4)
        bitset_dtype = np.min_scalar_type(
            (2 << max(code_points.shape[1], most_edits)) - 1
        )
        char_to_row = np.full(max(map(ord, alphabet), default=0) + 2, len(alphabet))
        char_to_row[list(map(ord, alphabet))] = np.arange(len(alphabet))
        match_masks = np.zeros((len(alphabet) + 1, len(words)), bitset_dtype)
        word_idx = np.arange(len(words))
        for position, chars in enumerate(code_points.T):
            match_masks[char_to_row.take(chars, mode="clip"), word_idx] |= 2 << position
        accepting = 1 << np.strings.str_len(words).astype(bitset_dtype)
        states = [
            np.full(len(words), (2 << edits) - 1, bitset_dtype)
            for edits in range(most_edits + 1)
        ]
        return cls(
            dict(zip(alphabet, match_masks)),
            accepting,
            word_idx,
            states,
            [np.zeros_like(accepting)] * most_edits,
        )

    def edits(self) -> np.ndarray:
        """Return each word's edit distance from the input so far, capped at the maximum tracked distance plus one."""
        return sum(state & self.accepting[self.words] == 0 for state in self.states)

    def read(self, char: str, most_edits: int) -> Self:
        """Consume one character and return the automata that are still within ``most_edits``."""
        states, transpositions = (
            self.states[: most_edits + 1],
            self.halfway[:most_edits],
        )
        if char == STEM_WILDCARD:
            # Once an automaton has matched any prefix of its word, the wildcard matches the rest at no cost.
            accepting = self.accepting[self.words]
            next_states = [
                accepting * (state & (accepting | accepting - 1) != 0)
                for state in states
            ]
        else:
            match_mask = self.fits[char].take(self.words)
            next_states = [states[0] << 1 & match_mask]
            for state, lower_state, transposition in zip(
                states[1:], states, transpositions
            ):
                next_states.append(
                    state << 1 & match_mask
                    | lower_state
                    | (lower_state | next_states[-1] | transposition & match_mask) << 1
                )
            transpositions = [state << 1 & match_mask >> 1 for state in states[:-1]]
        if len(active_idx := np.flatnonzero(next_states[-1] != 0)) == len(self.words):
            return self._replace(states=next_states, halfway=transpositions)
        next_states, transpositions = (
            [bits[active_idx] for bits in bitsets]
            for bitsets in (next_states, transpositions)
        )
        return self._replace(
            words=self.words[active_idx], states=next_states, halfway=transpositions
        )
