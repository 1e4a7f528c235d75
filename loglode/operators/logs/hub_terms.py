"""Skip-gram gradients for hub terms, which have too many contexts to fit in a single task.

A hub's gradient is a sum over its contexts. Each context vector is stored once, along with the hubs it occurs with, so
each training step scans that table once and adds up the per-task partial sums. No shuffle is needed between steps.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.batches import as_matrix, reduce_batches, row_chunks
from loglode.operators.core.joins import lookup
from loglode.operators.core.ordering import with_row_number
from loglode.operators.core.snapshots import Snapshot, materialize
from loglode.session import MODEL_VALUES

# Maximum number of partial sums that one process may receive at a time.
_MAX_PARTIAL_SUMS = 32


@dataclass(frozen=True)
class HubTerms:
    """A group of ``count`` hub ``terms``, small enough for their vectors to fit in each task's memory.

    ``contexts`` has one row per context ``term``, whose ``links`` list each ``hub`` and normalized weight (``share``).
    """

    terms: DataFrame
    count: int
    contexts: DataFrame

    @classmethod
    def in_groups(
        cls, hubs: Snapshot, pairs: DataFrame, initial_vector_sql: str, vector_size: int
    ) -> list[Self]:
        """Split ``hubs`` into groups that fit in memory. Each hub must have its ``total`` weight in ``pairs``."""
        if not hubs.rows:
            return []
        group_size = max(1, MODEL_VALUES.of(pairs) // (vector_size * _MAX_PARTIAL_SUMS))
        indexed_hubs = with_row_number(hubs.df, ["term"], "hub")
        groups = []
        links = F.expr(
            "collect_list((hub, weight / greatest(total, 1) AS share)) AS links"
        )
        for offset in range(0, hubs.rows, group_size):
            terms = indexed_hubs.withColumn("hub", F.col("hub") - offset).where(
                F.col("hub").between(0, group_size - 1)
            )
            contexts = (
                lookup(pairs, hubs.derive(terms), "term")
                .groupBy(F.col("context").alias("term"))
                .agg(links)
            )
            initial_vectors = terms.selectExpr(
                "hub", "term", f"{initial_vector_sql} AS start"
            )
            groups.append(
                cls(
                    initial_vectors,
                    min(group_size, hubs.rows - offset),
                    materialize(contexts),
                )
            )
        return groups

    def starts(self) -> pa.Table:
        """Collect each hub's ``term`` and initial vector (``start``), in the row order used by this class's matrices."""
        return self.terms.toArrow().sort_by("hub")

    def among(self, vectors: Snapshot) -> Self:
        """Return a copy with each context joined to its ``vector``."""
        return replace(
            self,
            contexts=materialize(lookup(self.contexts, vectors, "term").drop("term")),
        )

    def mean_squares(self) -> np.ndarray:
        """Return the weighted mean squared norm of each hub's context vectors."""
        return self._mean(
            lambda _, context_vectors: np.vecdot(context_vectors, context_vectors)[
                :, None
            ],
            1,
        ).ravel()

    def pull(self, hub_vectors: np.ndarray) -> np.ndarray:
        """Return the positive-context term of the gradient at each hub's vector."""

        def compute_gradients(
            hub_ids: np.ndarray, context_vectors: np.ndarray
        ) -> np.ndarray:
            return (
                sigmoid(-np.vecdot(context_vectors, hub_vectors[hub_ids]))[:, None]
                * context_vectors
            )

        return self._mean(compute_gradients, hub_vectors.shape[1])

    def _mean(
        self, value_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], output_dim: int
    ) -> np.ndarray:
        """Return each hub's mean of ``value_fn(hub_ids, context_vectors)``, weighted by ``share``."""
        num_hubs = self.count

        def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
            vectors = as_matrix(batch["vector"])
            sums = np.zeros((num_hubs, output_dim))
            hub_ids, weights = (
                field.to_numpy() for field in batch["links"].flatten().flatten()
            )
            row_ids = np.repeat(
                np.arange(batch.num_rows), batch["links"].value_lengths()
            )
            hub_order = hub_ids.argsort()
            for indices in (
                hub_order[chunk] for chunk in row_chunks(len(hub_ids), vectors.shape[1])
            ):
                unique_hubs, offsets = np.unique(hub_ids[indices], return_index=True)
                sums[unique_hubs] += np.add.reduceat(
                    weights[indices, None]
                    * value_fn(hub_ids[indices], vectors[row_ids[indices]]),
                    offsets,
                )
            return sums

        return reduce_batches(
            self.contexts,
            compute_partial_sums,
            np.add,
            summary_bytes=8 * num_hubs * output_dim,
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(x / 2)) / 2
