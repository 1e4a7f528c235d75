"""Build suffix trees that do not fit in memory by partitioning them into one subtree per prefix.

See Mansour, Allam, Skiadopoulos and Kalnis, "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very
Long Strings" (2011).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import snapshot

_UNKNOWN = np.iinfo(np.int32).max
_BUFFER_SYMBOLS = 1 << 19


def partition_by_prefix(
    suffixes_df: DataFrame, prefixes: Sequence[Column], capacity: int
) -> DataFrame:
    """Add a ``subtree`` partition key: the shortest of a row's ``prefixes`` shared by at most ``capacity`` rows.

    ``prefixes`` must be ordered by increasing length, and prefixes of different lengths must not collide. The last
    prefix is the fallback, even if it exceeds ``capacity``.
    """
    counts_df = (
        suffixes_df.select(
            F.explode(F.array(*prefixes[:-1] or prefixes)).alias("subtree")
        )
        .groupBy("subtree")
        .count()
    )
    hot_prefixes = snapshot(counts_df.where(F.col("count") > capacity))
    assigned_df = suffixes_df.withColumn("subtree", prefixes[0])
    for next_prefix in prefixes[1:]:
        subtree = F.when(F.isnull("count"), F.col("subtree")).otherwise(next_prefix)
        assigned_df = (
            lookup(assigned_df, hot_prefixes, "subtree", "left")
            .withColumn("subtree", subtree)
            .drop("count")
        )
    return assigned_df


@dataclass(frozen=True)
class Subtrees:
    """A compacted trie, stored as its ordered ``leaves`` and each leaf's LCP with the previous one (``branches``).

    An internal node at depth ``d`` corresponds to a maximal run of leaves with a common prefix of at least ``d``.
    """

    leaves: np.ndarray
    branches: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Self:
        """Build the trie of the strings ``symbols[start:stop]`` top-down.

        Each iteration reads the next symbols of the leaves that are still tied, reading more as fewer leaves remain.
        """
        leaves = np.arange(len(starts))
        branches = np.where(leaves > 0, _UNKNOWN, 0)
        depth = 0
        while (is_tied := branches == _UNKNOWN).any():
            slots = np.flatnonzero(is_tied | np.roll(is_tied, -1))
            active = leaves[slots]
            width = int(
                np.clip(
                    _BUFFER_SYMBOLS // len(active),
                    1,
                    (stops - starts)[active].max() - depth + 1,
                )
            )
            positions = (starts[active] + depth)[:, None] + np.arange(width)
            sort_keys = np.empty((len(active), 1 + width), ">i4")
            sort_keys[:, 0] = np.cumsum(~is_tied)[slots]
            # Pad each string past its end with a unique sentinel.
            sort_keys[:, 1:] = np.where(
                positions < stops[active, None],
                symbols.take(positions, mode="clip"),
                -1 - active[:, None],
            )
            order = np.argsort(
                sort_keys.view(f"V{4 * (1 + width)}").ravel(), kind="stable"
            )
            leaves[slots], sort_keys = active[order], sort_keys[order].view(np.int32)
            mismatches = sort_keys[1:, 1:] != sort_keys[:-1, 1:]
            is_resolved = is_tied[slots[1:]] & mismatches.any(axis=1)
            branches[slots[1:][is_resolved]] = depth + mismatches[is_resolved].argmax(
                axis=1
            )
            depth += width
        return cls(leaves, branches)

    def nodes_at(self, depth: int) -> np.ndarray:
        """For each string, return the id of the first node on its path at or below ``depth``, or else of its leaf."""
        node_ids = np.empty_like(self.leaves)
        node_ids[self.leaves] = np.cumsum(self.branches < depth)
        return node_ids
