"""Skip-gram word embeddings with negative sampling, for vocabularies of any size.

The objective depends on the text only through term-context co-occurrence counts (Levy and Goldberg, "Neural Word
Embedding as Implicit Matrix Factorization", 2014), which are computed in one pass over the sentences. With the context
vectors fixed, fitting each term vector is an independent logistic regression. The counts are symmetric, so term and
context vectors swap roles in each iteration, as in alternating least squares.

Vectors stay in DataFrames. Each block of terms receives only its own context vectors and the negative samples, which
are resampled in each iteration. Hub terms, which have too many contexts for one task, follow the same update steps
with gradients aggregated across tasks. The vectors therefore don't depend on size limits, blocking or cluster size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.operators.core.batches import (
    as_list_array,
    as_matrix,
    meet_groups,
    row_chunks,
)
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.logs.hub_terms import HubTerms, sigmoid

_PAIRS_PER_BLOCK = 100_000
_NOISE_POWER = 0.75

# Approximate norm of the random initial vectors, and the fraction of a term's initial vector that each fit starts from.
_INITIAL_NORM = 2.0
_WARM_START_SHARE = 0.02


@dataclass(frozen=True)
class Word2VecSettings:
    """Hyperparameters for training ``size``-dimensional vectors for terms that occur at least ``min_count`` times.

    ``negatives`` is the number of negative samples per context. Training runs ``turns`` alternating iterations of
    ``steps`` gradient steps each, with weight decay ``decay``. A term with more than ``contexts_per_fit`` contexts is
    treated as a hub, which affects only the execution plan. In each iteration, the negative weight is distributed over
    ``noise_terms`` terms resampled from the full vocabulary.
    """

    size: int = 100
    window: int = 5
    min_count: int = 5
    negatives: int = 5
    turns: int = 4
    steps: int = 15
    decay: float = 0.03
    contexts_per_fit: int = 65_536
    seed: int = 42
    noise_terms: int = 256


class _NegativeSamples(NamedTuple):
    """Negative sample ``vectors`` and their ``weights`` relative to one positive context."""

    vectors: np.ndarray
    weights: np.ndarray


class _TrainingBlocks(NamedTuple):
    """Training data hash-partitioned into blocks of terms, with the skewed ``hubs`` handled separately.

    ``table`` has each non-hub ``term`` with its ``block``, initial vector ``start`` and list of ``contexts``.
    ``needed`` lists the distinct context terms of each block.
    """

    table: DataFrame
    needed: DataFrame
    blocks: int
    hubs: list[HubTerms]

    @classmethod
    def of(cls, pairs: Snapshot, start: str, settings: Word2VecSettings) -> Self:
        n_blocks = max(pairs.tasks, math.ceil(pairs.rows / _PAIRS_PER_BLOCK))
        term_stats = pairs.df.groupBy("term").agg(
            F.count("*").alias("n"), F.sum("weight").alias("total")
        )
        hubs = snapshot(
            term_stats.where(F.col("n") > settings.contexts_per_fit).drop("n")
        )
        contexts = F.sort_array(F.collect_list(F.struct("context", "weight"))).alias(
            "contexts"
        )
        non_hubs = (
            lookup(pairs.df, hubs, "term", "left_anti").groupBy("term").agg(contexts)
        )
        table = materialize(
            non_hubs.selectExpr(
                "*", f"pmod(xxhash64(term), {n_blocks}) AS block", f"{start} AS start"
            )
        )
        block_contexts = table.select(
            "block", F.explode("contexts.context").alias("term")
        ).distinct()
        return cls(
            table,
            materialize(block_contexts),
            n_blocks,
            HubTerms.in_groups(hubs, pairs.df, start, settings.size),
        )


def train_word_vectors(
    sentences: DataFrame, vocabulary: Snapshot, settings: Word2VecSettings
) -> DataFrame:
    """Train a ``vector`` for each ``term`` in a vocabulary with counts ``n``, from rows of ordered ``terms``."""
    scale = _INITIAL_NORM * math.sqrt(3 / settings.size) / 2**31
    random_vector = f"transform(sequence(1, {settings.size}), i -> float(hash(term, i, {settings.seed}) * {scale!r}D))"
    vectors = vocabulary.df.selectExpr("term", f"{random_vector} AS vector")
    if vocabulary.rows:
        blocks = _TrainingBlocks.of(
            snapshot(count_cooccurrences(sentences, vocabulary, settings.window)),
            random_vector,
            settings,
        )
        for iteration in range(settings.turns):
            vectors = _fit_side(
                blocks,
                vectors,
                _sample_negative_terms(vocabulary.df, settings, iteration),
                settings,
            )
    return vectors.selectExpr("term", "cast(vector AS array<double>)")


def count_cooccurrences(
    sentences: DataFrame, vocabulary: Snapshot, window: int
) -> DataFrame:
    """Return the distance-weighted co-occurrence count, ``weight``, of each ``term`` and ``context`` pair.

    Adjacent terms contribute ``window`` per occurrence, and each intervening term reduces that by one.
    Out-of-vocabulary terms are skipped. Every term is also paired with itself, possibly with weight 0.
    """
    distinct_sentences = (
        sentences.groupBy("terms")
        .count()
        .select("*", F.unhex(F.sha2(F.array_join("terms", " "), 256)).alias("id"))
    )
    tokens = distinct_sentences.select(
        "id", "count", F.posexplode("terms").alias("place", "term")
    )
    sentence_window = Window.partitionBy("id").orderBy("place")
    following = F.array(
        "term",
        *(
            F.lead("term", offset).over(sentence_window)
            for offset in range(1, window + 1)
        ),
    )
    forward_pairs = (
        lookup(tokens, vocabulary.select("term"), "term", "left_semi")
        .select("term", "count", following.alias("following"))
        .select("term", "count", F.posexplode("following").alias("gap", "context"))
        .where("context IS NOT NULL")
    )
    symmetric_pairs = (
        "inline(array((term, context), (context AS term, term AS context)))"
    )
    weighted = forward_pairs.selectExpr(
        symmetric_pairs, f"if(gap = 0, 0, count * ({window + 1} - gap)) AS weight"
    )
    return weighted.groupBy("term", "context").agg(F.sum("weight").alias("weight"))


def _sample_negative_terms(
    vocabulary: DataFrame, settings: Word2VecSettings, iteration: int
) -> dict[str, float]:
    """Sample one iteration's negative terms and return their normalized weights.

    Uses priority sampling (Duffield, Lund and Thorup, 2007) to approximate the smoothed unigram distribution.
    """
    mass = F.pow("n", _NOISE_POWER)
    uniform = (
        F.shiftrightunsigned(
            F.xxhash64("term", F.lit(settings.seed), F.lit(iteration)), 11
        )
        + 1
    ) / float(1 << 53)
    ranked = vocabulary.select(
        "term", mass.alias("mass"), (mass / uniform).alias("priority")
    ).orderBy(F.desc("priority"))
    top_rows = ranked.take(settings.noise_terms + 1)
    threshold = top_rows[-1].priority if len(top_rows) > settings.noise_terms else 0.0
    weights = {
        row.term: max(row.mass, threshold) for row in top_rows[: settings.noise_terms]
    }
    total = sum(weights.values())
    return {term: weight / total for term, weight in weights.items()}


def _fit_side(
    fits: _TrainingBlocks,
    other_side: DataFrame,
    noise_shares: dict[str, float],
    settings: Word2VecSettings,
) -> DataFrame:
    """Fit each term's ``vector`` while holding the context vectors in ``other_side`` fixed."""
    is_noise = F.array_contains(
        F.split(F.lit("\0".join(noise_shares)), "\0"), F.col("term")
    )
    contexts = snapshot(
        other_side, noise=F.collect_set(F.when(is_noise, F.struct("term", "vector")))
    )
    terms, vectors = zip(*sorted(contexts.stats["noise"]))
    noise = _NegativeSamples(
        np.float32(vectors),
        settings.negatives * np.float32([noise_shares[term] for term in terms]),
    )
    optimizer = _AcceleratedGradientDescent(noise, settings)

    def fit_block(block: pa.Table, context_table: pa.Table) -> pa.Table:
        context_lists = block["contexts"].combine_chunks()
        context_terms, weights = context_lists.flatten().flatten()
        context_ids = pc.index_in(context_terms, context_table["term"]).to_numpy()
        embeddings = as_matrix(context_table["vector"], np.float32)
        lengths = context_lists.value_lengths().to_numpy()
        weights = weights.to_numpy()
        offsets = lengths.cumsum() - lengths
        totals = np.add.reduceat(weights, offsets).clip(1)
        fitted = _WARM_START_SHARE * as_matrix(block["start"], np.float32)
        # Bucket terms by context count and pad each bucket to the same width so they can be fitted in batches.
        for width in np.unique(widths := 1 << np.ceil(np.log2(lengths)).astype(int)):
            bucket = np.flatnonzero(widths == width)
            for batch in (
                bucket[chunk]
                for chunk in row_chunks(
                    len(bucket), width * settings.size, least_rows=1
                )
            ):
                indices = np.minimum(
                    offsets[batch, None] + np.arange(width), len(context_ids) - 1
                )
                context_weights = (
                    (np.arange(width) < lengths[batch, None])
                    * weights[indices]
                    / totals[batch, None]
                )
                fitted[batch] = optimizer.among(
                    fitted[batch],
                    embeddings[context_ids[indices]],
                    context_weights.astype(np.float32),
                )
        return pa.table({"term": block["term"], "vector": as_list_array(fitted)})

    def fit_hubs(hubs: HubTerms) -> DataFrame:
        initial = hubs.starts()
        hub_contexts = hubs.among(contexts)
        fitted = optimizer(
            _WARM_START_SHARE * as_matrix(initial["start"], np.float32),
            hub_contexts.mean_squares(),
            hub_contexts.pull,
        )
        hub_vectors = pa.table(
            {
                "term": initial["term"],
                "vector": as_list_array(fitted.astype(np.float32)),
            }
        )
        return materialize(other_side.sparkSession.createDataFrame(hub_vectors))

    block_contexts = lookup(fits.needed, contexts, "term")
    fitted = meet_groups(
        fits.table,
        block_contexts,
        ["block"],
        fits.blocks,
        fit_block,
        "term string, vector array<float>",
    )
    return reduce(DataFrame.union, map(fit_hubs, fits.hubs), fitted)


class _AcceleratedGradientDescent:
    """Nesterov accelerated gradient descent on the skip-gram loss, preconditioned by a bound on its curvature."""

    def __init__(self, noise: _NegativeSamples, settings: Word2VecSettings):
        self._noise, self._settings = noise, settings
        self._curvatures, self._directions = np.linalg.eigh(
            noise.vectors.T * noise.weights @ noise.vectors / 4
        )

    def among(
        self, start: np.ndarray, contexts: np.ndarray, context_weights: np.ndarray
    ) -> np.ndarray:
        """Fit each row of ``start`` to its own matrix of ``contexts``, weighted by normalized ``context_weights``."""

        def compute_positive_grad(vectors: np.ndarray) -> np.ndarray:
            return np.vecmat(
                context_weights * sigmoid(-np.matvec(contexts, vectors)), contexts
            )

        return self(
            start,
            np.vecdot(context_weights, np.vecdot(contexts, contexts)),
            compute_positive_grad,
        )

    def __call__(
        self,
        start: np.ndarray,
        mean_sq_norms: np.ndarray,
        positive_grad_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Fit each row of ``start``, given its positive contexts' mean squared norm and gradient contribution."""
        (noise, noise_weights), decay = self._noise, self._settings.decay
        curvature_bound = self._curvatures + mean_sq_norms[:, None] / 4 + decay
        fitted = lookahead = start
        for step in range(self._settings.steps):
            negative_grad = noise_weights * sigmoid(lookahead @ noise.T) @ noise
            update = (
                (
                    positive_grad_fn(lookahead)
                    - negative_grad
                    - decay * (lookahead - start)
                )
                @ self._directions
                / curvature_bound
                @ self._directions.T
            )
            fitted, previous = lookahead + update, fitted
            lookahead = fitted + step / (step + 3) * (fitted - previous)
        return fitted
