"""Compute a toxicity score for each document from lexicon hits and their context."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.batches import byte_lengths, slice_by_size, release_memory
from loglode.llm.common.documents import doc_id, text
from loglode.llm.toxicity.context import NUM_CONTEXT_TYPES, ContextWeights
from loglode.llm.toxicity.lexicon import Lexicon, normalize_words

BATCH_BYTES = 2 << 20

# Added to the word count when computing density, so that a single hit does not dominate a very short text.
_MIN_WORDS = 40


class ToxicityFeatures(NamedTuple):
    """Per-text features: the total hit weight by context type (``amounts``), ``n_words``, and the list of ``hits``."""

    amounts: np.ndarray
    n_words: np.ndarray
    hits: pa.Array


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with ``coefficients`` for the intercept, total abuse weight and abuse density."""

    lexicon: Lexicon = Lexicon()
    context: ContextWeights = ContextWeights()
    coefficients: tuple[float, ...] = (-4.0, 2.0, 2.0)

    def log_odds(self, weight_sums: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the log odds that each text is toxic, given its features."""
        total_weight, (bias, weight_coef, density_coef) = (
            weight_sums * self.context.factors
        ).sum(axis=1), self.coefficients
        return (
            bias
            + weight_coef * np.log1p(total_weight)
            + density_coef * np.log1p(100 * total_weight / (n_words + _MIN_WORDS))
        )

    def evidence(self, texts: pa.Array) -> ToxicityFeatures:
        batch_features = [
            self._evidence(texts[rows])
            for rows in slice_by_size(byte_lengths(texts), BATCH_BYTES)
        ]
        release_memory()
        weight_sums, n_words, hits = zip(*batch_features)
        return ToxicityFeatures(
            np.vstack(weight_sums), np.concatenate(n_words), pa.concat_arrays(hits)
        )

    def _evidence(self, texts: pa.Array) -> ToxicityFeatures:
        words = normalize_words(texts)
        codes, unique_words = words.encoded()
        vocabulary = unique_words.cast(pa.string())
        weights, term_idx = self.lexicon.weigh(vocabulary)
        hits = np.flatnonzero((weights > 0).take(codes))
        context_types = self.context.settings(words, codes, vocabulary, hits)
        hit_weights = weights[codes[hits]] * self.context.factors[context_types]

        hit_offsets = np.searchsorted(hits, words.bounds)
        weight_sums = np.zeros((len(texts), NUM_CONTEXT_TYPES))
        np.add.at(
            weight_sums,
            (np.repeat(np.arange(len(texts)), np.diff(hit_offsets)), context_types),
            weights[codes[hits]],
        )
        matched_terms = pa.array(
            [term.word for term in self.lexicon.terms], pa.string()
        ).take(term_idx[codes[hits]])
        hit_structs = pa.StructArray.from_arrays(
            [vocabulary.take(codes[hits]), matched_terms, hit_weights],
            ["word", "term", "abuse"],
        )
        return ToxicityFeatures(
            weight_sums,
            np.diff(words.bounds),
            pa.ListArray.from_arrays(hit_offsets, hit_structs),
        )

    def judge(self, texts: Column) -> Column:
        """Return a struct column with each text's ``score`` and ``hits``."""

        @F.arrow_udf(
            "score double, hits array<struct<word: string, term: string, abuse: double>>"
        )
        def score_batch(batch: pa.Array) -> pa.Array:
            weight_sums, n_words, hits = self.evidence(batch)
            return pa.StructArray.from_arrays(
                [logistic(self.log_odds(weight_sums, n_words)), hits], ["score", "hits"]
            )

        return score_batch(texts)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each document's ``doc_id``, a ``score`` between 0 and 1, and its ``hits`` (``word``, ``term``, ``abuse``).

    The score depends only on the text, so identical texts score the same. Null or empty text scores like any text with
    no hits. There is no length limit on texts or words, other columns are ignored, and an empty input returns no rows.
    No shuffle is required.
    """
    return docs.select(doc_id(), model.judge(text()).alias("judged")).select(
        "doc_id", "judged.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold."""
    return docs.where(model.judge(text())["score"] < threshold)
