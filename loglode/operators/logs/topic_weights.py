"""Storage for the term-topic matrix: a broadcast variable when it is small enough, otherwise a distributed table.

Both implementations use the same initial weights and the same arithmetic.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.arrays import constant_array, array_from_template
from loglode.operators.core.batches import (
    as_list_array,
    as_matrix,
    meet_groups,
    reduce_batches,
)
from loglode.operators.core.joins import lookup, split_by_bloom_filter
from loglode.operators.core.ordering import with_row_number
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.logs.topic_inference import TermCounts, Topics

DescribeFn = Callable[[Topics, pa.RecordBatch], Iterator[pa.RecordBatch]]

_TERMS_PER_SEED = 4096
_TERMS_PER_BLOCK = 200_000
_WEIGHTS_PER_SORT = 2_000_000
_WEIGHTS_SCHEMA = "term_id long, weights array<float>"


class InferenceSettings(NamedTuple):
    """Settings for inferring a document's topic distribution; see ``Topics``."""

    line_prior: float
    variational: bool


class WeightUpdate(NamedTuple):
    """A step with learning rate ``rate`` toward ``smoothing`` plus the sum of ``count`` over all ``vectors``."""

    vectors: DataFrame
    count: Callable[[Topics, pa.RecordBatch], TermCounts]
    rate: float
    smoothing: float


class TopicWeights(ABC):
    """Raw weights for each vocabulary term and topic."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return one row per ``term_id`` with its ``weights`` in topic order."""

    @abstractmethod
    def updated(self, update: WeightUpdate) -> Self:
        """Return the weights after one pass over the update's count vectors."""

    @abstractmethod
    def per_bag(
        self, vectors: DataFrame, describe_fn: DescribeFn, schema: str
    ) -> DataFrame:
        """Apply ``describe_fn`` to each batch of count vectors, passing weights that cover the batch's terms."""

    @abstractmethod
    def ranked_terms(self, vocabulary: Snapshot) -> DataFrame:
        """Return sorted rows of ``topic_id``, ``term``, count ``n``, raw ``weight``, ``share`` and ``rank``."""


@dataclass(frozen=True)
class BroadcastTopicWeights(TopicWeights):
    """Weights held in a broadcast matrix, so that a pass needs no shuffle."""

    spark: SparkSession
    weights: np.ndarray
    inference: InferenceSettings

    @classmethod
    def random(
        cls,
        spark: SparkSession,
        n_terms: int,
        k: int,
        seed: int,
        inference: InferenceSettings,
    ) -> Self:
        starts = range(0, n_terms + 1, _TERMS_PER_SEED)
        return cls(
            spark,
            np.vstack(
                [_init_random_weights(start, n_terms, k, seed) for start in starts]
            ),
            inference,
        )

    @classmethod
    def of(cls, table: DataFrame, inference: InferenceSettings) -> Self:
        return cls(
            table.sparkSession,
            as_matrix(table.toArrow().sort_by("term_id")["weights"], np.float32),
            inference,
        )

    def table(self) -> DataFrame:
        columns = {
            "term_id": np.arange(len(self.weights)),
            "weights": as_list_array(self.weights),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def updated(self, update: WeightUpdate) -> Self:
        bc_topics, count_fn = self._shared(), update.count
        term_counts = reduce_batches(
            update.vectors,
            lambda batch: count_fn(Topics(*bc_topics.value), batch),
            TermCounts.plus,
            self.weights.nbytes,
        )
        bc_topics.destroy()
        weights = (1 - update.rate) * self.weights + update.rate * update.smoothing
        if term_counts is not None:
            weights[term_counts.term_ids] += update.rate * term_counts.counts
        return replace(self, weights=weights)

    def per_bag(
        self, vectors: DataFrame, describe_fn: DescribeFn, schema: str
    ) -> DataFrame:
        bc_topics = self._shared()

        def describe_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from describe_fn(Topics(*bc_topics.value), batch)

        return vectors.mapInArrow(describe_batches, schema)

    def ranked_terms(self, vocabulary: Snapshot) -> DataFrame:
        sorted_vocab = (
            vocabulary.df.select("term_id", "term", "n").toArrow().sort_by("term")
        )
        weights_by_topic = np.ascontiguousarray(
            self.weights[sorted_vocab["term_id"].to_numpy()].T
        )
        bc_model = self.spark.sparkContext.broadcast(
            (sorted_vocab.drop("term_id"), weights_by_topic)
        )

        def rank_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, all_weights = bc_model.value
            for topic in (
                topic for batch in batches for topic in batch["id"].to_pylist()
            ):
                weights = all_weights[topic].astype(np.float64)
                shares = weights / weights.sum()
                order = np.argsort(-shares, kind="stable")
                ranks = np.arange(1, len(order) + 1, dtype=np.int32)
                columns = [
                    np.full_like(ranks, topic),
                    *terms.take(order).columns,
                    weights[order],
                    shares[order],
                    ranks,
                ]
                yield from pa.table(
                    columns, ["topic_id", "term", "n", "weight", "share", "rank"]
                ).to_batches()

        schema = (
            "topic_id int, term string, n long, weight double, share double, rank int"
        )
        return self.spark.range(len(weights_by_topic)).mapInArrow(rank_terms, schema)

    def _shared(self) -> Broadcast:
        totals = self.weights.sum(axis=0, dtype=np.float64)
        return self.spark.sparkContext.broadcast(
            (np.arange(len(self.weights)), self.weights, totals, *self.inference)
        )


@dataclass(frozen=True)
class DistributedTopicWeights(TopicWeights):
    """Weights in a table of any size. Documents are hashed into blocks, and each block gets its terms' rows once.

    Rows of terms absent from an update, which is most of them in online learning, are decayed without a shuffle.
    """

    stored: Snapshot
    inference: InferenceSettings

    @classmethod
    def random(
        cls,
        spark: SparkSession,
        n_terms: int,
        k: int,
        seed: int,
        inference: InferenceSettings,
    ) -> Self:
        def init_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                rows = _init_random_weights(start, n_terms, k, seed)
                yield pa.record_batch(
                    {
                        "term_id": start + np.arange(len(rows)),
                        "weights": as_list_array(rows),
                    }
                )

        return cls.of(
            spark.range(0, n_terms, _TERMS_PER_SEED).mapInArrow(
                init_rows, _WEIGHTS_SCHEMA
            ),
            inference,
            k,
        )

    @classmethod
    def of(
        cls, table: DataFrame, inference: InferenceSettings, k: int | None = None
    ) -> Self:
        return cls(
            snapshot(
                table,
                totals=array_from_template(
                    "sum(weights[{i}])", k or len(table.first().weights)
                ),
            ),
            inference,
        )

    def table(self) -> DataFrame:
        return self.stored.df

    def updated(self, update: WeightUpdate) -> Self:
        count_fn = update.count
        rate = update.rate
        k = len(self.stored.stats["totals"])

        def compute_deltas(
            topics: Topics, batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            expected = count_fn(topics, batch)
            yield pa.record_batch(
                {
                    "term_id": expected.term_ids,
                    "weights": as_list_array(rate * expected.counts),
                }
            )

        decayed = array_from_template(
            f"float({1 - rate!r}D * weights[{{i}}] + {rate * update.smoothing!r}D)", k
        )
        terms = snapshot(
            update.vectors.select(F.explode("term_ids").alias("term_id")).distinct()
        )
        matched, unmatched = split_by_bloom_filter(self.stored.df, terms, "term_id")
        deltas = replace(self, stored=self.stored.derive(matched)).per_bag(
            update.vectors, compute_deltas, _WEIGHTS_SCHEMA
        )
        partials = deltas.union(matched.select("term_id", decayed))
        summed = partials.groupBy("term_id").agg(
            array_from_template("float(sum(weights[{i}]))", k).alias("weights")
        )
        return self.of(
            summed.union(unmatched.select("term_id", decayed)).coalesce(
                self.stored.tasks
            ),
            self.inference,
            k,
        )

    def per_bag(
        self, vectors: DataFrame, describe_fn: DescribeFn, schema: str
    ) -> DataFrame:
        totals = np.array(self.stored.stats["totals"])
        inference = self.inference

        def describe_block(documents: pa.Table, terms: pa.Table) -> pa.Table:
            terms = terms.drop_null().sort_by("term_id")
            weights = (
                terms["weights"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(totals))
            )
            topics = Topics(terms["term_id"].to_numpy(), weights, totals, *inference)
            return pa.Table.from_batches(
                describe_fn(topics, pa.concat_batches(documents.to_batches()))
            )

        n_entries = vectors.agg(F.sum(F.size("term_ids") + 1)).first()[0] or 0
        n_blocks = max(
            vectors.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_entries / _TERMS_PER_BLOCK),
        )
        bucketed = vectors.withColumn(
            "block", F.pmod(F.xxhash64("bag_id"), F.lit(n_blocks))
        )
        block_terms = bucketed.select(
            "block", F.explode_outer("term_ids").alias("term_id")
        ).distinct()
        return meet_groups(
            bucketed,
            lookup(block_terms, self.stored, "term_id", "left"),
            ["block"],
            n_blocks,
            describe_block,
            schema,
        )

    def ranked_terms(self, vocabulary: Snapshot) -> DataFrame:
        joined = self.stored.df.join(vocabulary.df, "term_id")
        exploded = joined.selectExpr(
            "posexplode(weights) AS (topic_id, weight)", "term", "n"
        )
        n_terms = self.stored.rows
        totals = self.stored.stats["totals"]
        order = ["topic_id", F.desc("weight"), "term"]
        n_partitions = max(
            self.stored.tasks, math.ceil(n_terms * len(totals) / _WEIGHTS_PER_SORT)
        )
        # Every topic has every term and a known total, so a single global sort is enough for both ranks and shares.
        numbered = with_row_number(
            exploded.repartitionByRange(n_partitions, *order), order, "number"
        )
        weight = F.col("weight").cast("double")
        rank = F.expr(f"int(number - topic_id * {n_terms}L + 1) AS rank")
        share = weight / constant_array(totals, "double")[F.col("topic_id")]
        return numbered.select(
            "topic_id", "term", "n", weight, share.alias("share"), rank
        )


def _init_random_weights(start: int, n_terms: int, k: int, seed: int) -> np.ndarray:
    shape = (min(_TERMS_PER_SEED, n_terms - start), k)
    return (
        np.random.default_rng([seed, start])
        .gamma(100, 1 / 100, shape)
        .astype(np.float32)
    )
