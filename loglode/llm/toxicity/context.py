"""Classify lexicon hits as direct, quoted or reported abuse based on the surrounding words and punctuation."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglode.llm.common.words import IS_NON_WHITESPACE, Words

# Cue words for direct address and for reported or mentioned speech, in English, German, French and Spanish.
SECOND_PERSON_CUES = (
    "you your youre yourself du dich dein toi tu vous eres tú usted".split()
)
REPORTED_SPEECH_CUES = (
    "said says wrote called calls quote quoted word term slur insult "
    "sagte nannte wort zitat dit traité mot citation dijo llamó palabra cita"
).split()

# Context types of a hit. The first two are combinable flags, so there are five types including the default, 0.
ADDRESSED, REPORTED, QUOTED = 1, 2, 4
NUM_CONTEXT_TYPES = 5

_BLOCK_QUOTE_PREFIX = re.compile(rb"(?:\A|[\n:])[ \t]*\Z")
_MAX_INDENT = 8


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for a hit's weight. Quoted hits use ``quoted``; for all others, ``addressed`` and ``reported`` each
    apply if a corresponding cue occurs within ``cue_words`` words.

    A hit is quoted if its line starts with ``>``, or if it lies between opening and closing quotation marks that are at
    most ``quote_words`` words away. Quotes around the entire text are ignored, since there is no other speaker.
    """

    cue_words: int = 4
    quote_words: int = 25
    quoted: float = 0.05
    reported: float = 0.2
    addressed: float = 2.0

    @property
    def factors(self) -> np.ndarray:
        """The multipliers, indexed by context type."""
        return np.array(
            [
                1,
                self.addressed,
                self.reported,
                self.addressed * self.reported,
                self.quoted,
            ]
        )

    def settings(
        self, words: Words, codes: np.ndarray, vocabulary: pa.Array, hits: np.ndarray
    ) -> np.ndarray:
        """Return the context type for each word position in ``hits``."""
        text_idx = np.searchsorted(words.bounds, hits, "right") - 1
        window_start = np.maximum(hits - self.cue_words, words.bounds[text_idx])
        window_stop = np.minimum(hits + self.cue_words + 1, words.bounds[text_idx + 1])

        def has_nearby_cue(cues: list[str]) -> np.ndarray:
            is_cue = pc.is_in(vocabulary, pa.array(cues, vocabulary.type)).to_numpy(
                zero_copy_only=False
            )
            cue_positions = np.flatnonzero(is_cue.take(codes))
            return np.searchsorted(cue_positions, window_stop) > np.searchsorted(
                cue_positions, window_start
            )

        is_quoted = _in_block_quote(words, hits)
        for quote_char in b"\"'":
            is_quoted |= self._between_marks(quote_char, words, hits, text_idx)
        return np.where(
            is_quoted,
            QUOTED,
            ADDRESSED * has_nearby_cue(SECOND_PERSON_CUES)
            + REPORTED * has_nearby_cue(REPORTED_SPEECH_CUES),
        )

    def _between_marks(
        self, quote_char: int, words: Words, hits: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Check whether each hit is enclosed in quotation marks.

        Each mark is classified as opening or closing from its adjacent characters alone, so an inch mark or an
        apostrophe does not affect how other marks are classified.
        """
        quote_offsets = np.flatnonzero(words.data == quote_char)
        is_first = np.isin(quote_offsets, words.text_bounds)
        is_last = np.isin(quote_offsets + 1, words.text_bounds)
        precedes_word = words.inside.take(quote_offsets + 1, mode="clip") & ~is_last
        is_apostrophe = precedes_word & words.inside[quote_offsets - 1] & ~is_first
        is_opening = np.append(
            (
                precedes_word
                | is_first
                | ~IS_NON_WHITESPACE[words.data[quote_offsets - 1]]
            )[~is_apostrophe],
            False,
        )
        quote_offsets = np.append(quote_offsets[~is_apostrophe], len(words.data))

        next_quote = np.searchsorted(quote_offsets, words.starts[hits])
        in_same_text = (
            quote_offsets[next_quote - 1] >= words.text_bounds[text_idx]
        ) & (quote_offsets[next_quote] < words.text_bounds[text_idx + 1])
        start, stop = np.searchsorted(
            words.starts, [quote_offsets[next_quote - 1], quote_offsets[next_quote]]
        )
        is_in_range = np.maximum(hits - start, stop - hits - 1) <= self.quote_words
        return (
            is_opening[next_quote - 1]
            & ~is_opening[next_quote]
            & in_same_text
            & is_in_range
            & (stop - start < np.diff(words.bounds)[text_idx])
        )


def _in_block_quote(words: Words, hits: np.ndarray) -> np.ndarray:
    """Check whether each hit is preceded on its line by a ``>`` that starts the line or follows a colon."""
    marker_offsets = np.flatnonzero(words.data == ord(">"))
    text_idx = np.searchsorted(words.text_bounds, marker_offsets, "right") - 1
    prefix_spans = zip(
        np.maximum(marker_offsets - _MAX_INDENT, words.text_bounds[text_idx]).tolist(),
        marker_offsets.tolist(),
    )
    is_quote = np.array(
        [
            bool(_BLOCK_QUOTE_PREFIX.search(words.data[start:stop]))
            for start, stop in prefix_spans
        ],
        bool,
    )
    line_ends = np.union1d(np.flatnonzero(words.data == ord("\n")), words.text_bounds)
    quote_ends = np.append(
        line_ends[np.searchsorted(line_ends, marker_offsets[is_quote], "right")], 0
    )
    return (
        words.starts[hits]
        < quote_ends[np.searchsorted(marker_offsets[is_quote], words.starts[hits]) - 1]
    )
