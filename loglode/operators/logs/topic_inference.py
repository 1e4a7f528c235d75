"""NumPy routines for topic inference, applied by each task to one batch of count vectors at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loglode.operators.core.batches import as_list_array, row_chunks

# A document has converged once an iteration changes its topic counts by less than this (L1 norm, in tokens).
_CONVERGENCE_TOLERANCE = 0.02

# Binomial distributions up to this mean are sampled by inverting the CDF term by term.
_SMALL_MEAN = 16

# Limits block size for short documents too, because each block is expanded into a dense document-term matrix.
_MIN_VALUES_PER_BAG = 800


class TermCounts(NamedTuple):
    """Expected ``counts`` per topic for the observed ``term_ids``, sorted in ascending order."""

    term_ids: np.ndarray
    counts: np.ndarray

    def plus(self, other: "TermCounts") -> "TermCounts":
        term_ids = np.union1d(self.term_ids, other.term_ids)
        counts = np.zeros((len(term_ids), self.counts.shape[1]), self.counts.dtype)
        counts[term_ids.searchsorted(self.term_ids)] = self.counts
        counts[term_ids.searchsorted(other.term_ids)] += other.counts
        return TermCounts(term_ids, counts)


class _DocumentBlock(NamedTuple):
    """Batch ``rows`` with the same number of distinct terms, so that ``terms`` and ``counts`` are matrices."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Topics:
    """Unnormalized, smoothed ``weights`` with one row per term in the sorted ``term_ids`` and one column per topic.

    The terms may be a subset of the vocabulary; ``totals`` sums each topic over the full vocabulary.

    Expectation maximization and ``variational`` Bayes differ only in how they turn counts into factors (Asuncion,
    Welling, Smyth and Teh, "On Smoothing and Inference for Topic Models", 2009).
    """

    term_ids: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    line_prior: float
    variational: bool

    def expected_counts(self, batch: pa.RecordBatch) -> TermCounts:
        """Compute the expected topic counts per term (the E-step), counting each document ``weight`` times."""
        term_ids, blocks = self._blocks(batch)
        factors = self._term_factors(term_ids)
        doc_weights = batch["weight"].to_numpy()
        totals = np.zeros_like(factors)
        for block in blocks:
            block_factors = factors[block.terms]
            doc_factors = self._line_factors(self._topic_counts(block, block_factors))
            terms, columns = np.unique(block.terms, return_inverse=True)
            doc_term_matrix = np.zeros((len(doc_factors), len(terms)))
            np.put_along_axis(
                doc_term_matrix,
                columns,
                block.counts / np.matvec(block_factors, doc_factors),
                axis=1,
            )
            totals[terms] += doc_term_matrix.T @ (
                doc_factors * doc_weights[block.rows, None]
            )
        return TermCounts(term_ids, (totals * factors).astype(np.float32))

    def mixes(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each document's token count, smoothed topic distribution and log-likelihood under that distribution."""
        term_ids, blocks = self._blocks(batch)
        factors = self._term_factors(term_ids)
        probabilities = self._rows(term_ids) / self.totals
        pseudo_count = self.line_prior if self.variational else self.line_prior - 1
        for block in blocks:
            mix = self._topic_counts(block, factors[block.terms]) + pseudo_count
            mix /= mix.sum(axis=1, keepdims=True)
            likelihood = (
                block.counts * np.log(np.matvec(probabilities[block.terms], mix))
            ).sum(axis=1)
            docs = {name: batch[name].take(block.rows) for name in ("bag_id", "weight")}
            n_tokens = block.counts.sum(axis=1, dtype=np.int32)
            yield pa.record_batch(
                {
                    **docs,
                    "n_tokens": n_tokens,
                    "mix": as_list_array(mix),
                    "log_likelihood": likelihood,
                }
            )

    def best_scoring(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each document's topic with the highest sum of count times raw weight. Ties go to the first topic."""
        term_ids, blocks = self._blocks(batch)
        weights = self._rows(term_ids)
        best_topics = np.empty(batch.num_rows, np.int32)
        for block in blocks:
            best_topics[block.rows] = np.vecmat(
                block.counts, weights[block.terms]
            ).argmax(axis=1)
        yield pa.record_batch({"bag_id": batch["bag_id"], "topic": best_topics})

    def _blocks(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list[_DocumentBlock]]:
        """Return the batch's distinct term ids and its document blocks, whose ``terms`` index into those ids."""
        term_ids, terms = np.unique(
            batch["term_ids"].flatten().to_numpy(), return_inverse=True
        )
        counts = batch["counts"].flatten().to_numpy()
        lengths = batch["counts"].value_lengths().to_numpy()
        offsets, blocks = lengths.cumsum() - lengths, []
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            values_per_doc = max(
                _MIN_VALUES_PER_BAG, int(length) * self.weights.shape[1]
            )
            for chunk in row_chunks(len(row_indices), values_per_doc, least_rows=1):
                flat_indices = offsets[row_indices[chunk], None] + np.arange(length)
                blocks.append(
                    _DocumentBlock(
                        row_indices[chunk], terms[flat_indices], counts[flat_indices]
                    )
                )
        return term_ids, blocks

    def _topic_counts(self, block: _DocumentBlock, factors: np.ndarray) -> np.ndarray:
        """Alternately update each document's topic counts and topic factors until that document converges."""
        result = np.empty((len(factors), factors.shape[2]))
        rows = np.arange(len(factors))
        tokens = block.counts
        counts = np.ones_like(result)
        while len(rows):
            doc_factors = self._line_factors(counts)
            counts, prev_counts = (
                doc_factors
                * np.vecmat(tokens / np.matvec(factors, doc_factors), factors),
                counts,
            )
            if not (
                active := np.abs(counts - prev_counts).sum(axis=1)
                >= _CONVERGENCE_TOLERANCE
            ).all():
                result[rows] = counts
                rows = rows[active]
                tokens = tokens[active]
                counts = counts[active]
                factors = factors[active]
        return result

    def _rows(self, term_ids: np.ndarray) -> np.ndarray:
        return self.weights[self.term_ids.searchsorted(term_ids)].astype(np.float64)

    def _term_factors(self, term_ids: np.ndarray) -> np.ndarray:
        weights = self._rows(term_ids)
        return (
            _exp_digamma(weights) / _exp_digamma(self.totals)
            if self.variational
            else weights / self.totals
        )

    def _line_factors(self, counts: np.ndarray) -> np.ndarray:
        return (
            _exp_digamma(counts + self.line_prior)
            if self.variational
            else counts + (self.line_prior - 1)
        )


def sample_line_counts(
    line_counts: np.ndarray, fraction: float, uniforms: np.ndarray
) -> np.ndarray:
    """Draw from ``Binomial(line_counts, fraction)`` per document, deterministically given ``uniforms`` in [0, 1)."""
    if fraction == 1:
        return line_counts
    sampled = np.zeros_like(line_counts)
    has_small_mean = line_counts * -np.log1p(-fraction) <= _SMALL_MEAN
    for i in np.flatnonzero(~has_small_mean):
        sampled[i] = np.random.default_rng(int(uniforms[i] * 2**53)).binomial(
            line_counts[i], fraction
        )
    pmf = (1 - fraction) ** line_counts
    residual = np.where(has_small_mean, uniforms - pmf, -1)
    while len(
        active := np.flatnonzero((residual >= 0) & (pmf > 0) & (sampled < line_counts))
    ):
        pmf[active] *= (
            (line_counts[active] - sampled[active])
            / (sampled[active] + 1)
            * fraction
            / (1 - fraction)
        )
        residual[active] -= pmf[active]
        sampled[active] += 1
    return sampled


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to 0.03% using two recurrence steps and a series, clamped to stay positive."""
    shifted = x + 1.5
    return (shifted + (1 / 24 - 37 / 5760 / shifted**2) / shifted) * np.exp(
        -np.minimum(1 / x + 1 / (x + 1), 200)
    )
