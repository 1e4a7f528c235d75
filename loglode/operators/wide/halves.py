"""Meet-in-the-middle neighbor counting, for use within a single task.

The squared distance between two vectors is the sum of those between their first halves (*heads*) and their second
halves (*tails*). Vectors of small counts have far fewer distinct heads and tails than there are vectors. Targets are
therefore grouped by head, and for each distinct probe tail, an index sorts every group by distance from that tail and
stores prefix sums. A probe subtracts its distance to a group's head from the threshold and looks up the remainder in
the index, which counts the whole group in one step. Only targets that floating-point error could put on either side of
the threshold are checked individually.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from loglode.functions.geometry import squared_distances
from loglode.operators.core.batches import concat_ranges, row_chunks
from loglode.operators.wide.spots import NO_ID, PointSet


class SplitVectors(NamedTuple):
    """Points with integer codes for their heads and tails. Equal halves have equal codes."""

    ids: np.ndarray
    coords: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, points: PointSet) -> Self:
        """Split each vector into a head and a tail, and factorize both."""
        return cls(
            *points,
            *map(
                _factorize,
                np.hsplit(points.coords, [head_width(points.coords.shape[1])]),
            )
        )

    def take(self, rows: np.ndarray) -> Self:
        """Return the points at the given row indices."""
        return type(self)(*(values[rows] for values in self))


def head_width(dims: int) -> int:
    """Return the number of dimensions in a vector's head."""
    return dims // 2


def estimate_steps(probe_tails: np.ndarray, target_heads: np.ndarray) -> int:
    """Estimate the cost of ``count_by_halves``: a lookup per probe and head group, plus an entry per index and target."""
    return len(probe_tails) * len(np.unique(target_heads)) + len(
        np.unique(probe_tails)
    ) * len(target_heads)


def count_by_halves(
    probes: SplitVectors, targets: SplitVectors, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and minimum id of the targets strictly in range of each probe, excluding self-matches."""
    head_groups = _HeadGroups(targets, weights)
    totals, min_ids = np.empty((2, len(probes.ids)), np.int64)
    for rows in _group_rows_by_tail(probes.tails):
        index = _TailDistanceIndex(
            head_groups, probes.coords[rows[0], head_groups.middle :]
        )
        for chunk in row_chunks(len(rows), len(head_groups.heads), least_rows=1):
            totals[rows[chunk]], min_ids[rows[chunk]] = index.read(
                probes.take(rows[chunk]), threshold
            )
    return totals, min_ids


class _HeadGroups:
    """Targets sorted by id, each with an index into the distinct heads (``family``) and distinct tails (``tail``)."""

    def __init__(self, targets: SplitVectors, weights: np.ndarray) -> None:
        id_order = targets.ids.argsort()
        self.hosts = targets.take(id_order)
        self.weights = weights[id_order]
        self.middle = head_width(targets.coords.shape[1])
        _, head_rows, self.family, sizes = np.unique_all(self.hosts.heads)
        _, tail_rows, self.tail, _ = np.unique_all(self.hosts.tails)
        self.heads = self.hosts.coords[head_rows, : self.middle]
        self.tails = self.hosts.coords[tail_rows, self.middle :]
        self.starts = sizes.cumsum() - sizes
        self.stops = sizes.cumsum()


class _TailDistanceIndex:
    """An index of all targets, sorted by head group and then by the distance from their tail to a given tail."""

    def __init__(self, head_groups: _HeadGroups, tail: np.ndarray) -> None:
        self._families = head_groups
        distances = np.square(head_groups.tails - tail).sum(axis=1)
        self._distances, distance_ranks = np.unique(distances, return_inverse=True)
        sort_keys = (
            head_groups.family * len(self._distances) + distance_ranks[head_groups.tail]
        )
        self._rungs = sort_keys.argsort()
        self._heights = sort_keys[self._rungs]
        self._distance_at = np.append(distances[head_groups.tail[self._rungs]], np.inf)
        self._weight_below = np.concatenate(
            [[0], head_groups.weights[self._rungs].cumsum()]
        )
        # Offset each group below all previous ones so that a single running minimum resets at every group boundary.
        offsets = head_groups.family[self._rungs] * len(self._rungs)
        self._least_id_up_to = head_groups.hosts.ids[
            np.minimum.accumulate(self._rungs - offsets) + offsets
        ]

    def read(
        self, probes: SplitVectors, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and minimum id of each probe's neighbors. All probes must have this index's tail."""
        head_groups = self._families
        probe_ids = probes.ids[:, None]
        head_distances, error = squared_distances(
            probes.coords[:, : head_groups.middle], head_groups.heads
        )
        margin = error + 1e-12 * abs(threshold)
        confirmed_stops = self._climb(threshold - margin - head_distances)

        # If a probe is itself a group's minimum id, the running minimum hides the next smallest, so recheck that group.
        group_min_ids = np.where(
            confirmed_stops > head_groups.starts,
            self._least_id_up_to[confirmed_stops - 1],
            NO_ID,
        )
        self_matches = np.nonzero(group_min_ids == probe_ids)
        confirmed_stops[self_matches], group_min_ids[self_matches] = (
            head_groups.starts[self_matches[1]],
            NO_ID,
        )
        totals = (
            self._weight_below[confirmed_stops].sum(axis=1)
            - self._weight_below[head_groups.starts].sum()
        )
        min_ids = group_min_ids.min(axis=1)

        for probe_rows, target_rows in self._pairs_in_doubt(
            confirmed_stops, threshold + margin - head_distances
        ):
            is_close = (
                np.square(
                    probes.coords[probe_rows] - head_groups.hosts.coords[target_rows]
                ).sum(axis=1)
                < threshold
            )
            is_not_self = head_groups.hosts.ids[target_rows] != probes.ids[probe_rows]
            np.add.at(totals, probe_rows, head_groups.weights[target_rows] * is_close)
            np.minimum.at(
                min_ids,
                probe_rows,
                np.where(
                    is_close & is_not_self, head_groups.hosts.ids[target_rows], NO_ID
                ),
            )
        return totals - self._own_weights(probes.ids) * (threshold > 0), min_ids

    def _climb(self, limits: np.ndarray) -> np.ndarray:
        """For each probe and head group, return the first index position whose distance is not below the limit."""
        starts = self._families.starts
        stops = self._families.stops
        fully_in_range = limits > self._distance_at[stops - 1]
        positions = np.where(fully_in_range, stops, starts)
        partly_in_range = np.nonzero(
            ~fully_in_range & (limits > self._distance_at[starts])
        )
        positions[partly_in_range] = self._first_rung(
            partly_in_range[1], self._distances.searchsorted(limits[partly_in_range])
        )
        return positions

    def _pairs_in_doubt(
        self, confirmed_stops: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of probe-target pairs, from ``confirmed_stops`` on, that may be within ``limits``."""
        rows, groups = np.nonzero(
            (confirmed_stops < self._families.stops)
            & ~(self._distance_at[confirmed_stops] > limits)
        )
        starts = confirmed_stops[rows, groups]
        sizes = (
            self._first_rung(
                groups, self._distances.searchsorted(limits[rows, groups], "right")
            )
            - starts
        )
        for chunk in row_chunks(len(rows), sizes.max(initial=1), least_rows=1):
            yield rows[chunk].repeat(sizes[chunk]), self._rungs[
                concat_ranges(starts[chunk], sizes[chunk])
            ]

    def _first_rung(self, groups: np.ndarray, distance_ranks: np.ndarray) -> np.ndarray:
        return self._heights.searchsorted(
            groups * len(self._distances) + distance_ranks
        )

    def _own_weights(self, ids: np.ndarray) -> np.ndarray:
        target_ids = self._families.hosts.ids
        positions = target_ids.searchsorted(ids).clip(max=len(target_ids) - 1)
        return np.where(
            target_ids[positions] == ids, self._families.weights[positions], 0
        )


def _group_rows_by_tail(tails: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct tail."""
    order = tails.argsort()
    return np.split(order, np.flatnonzero(np.diff(tails[order])) + 1)


def _factorize(halves: np.ndarray) -> np.ndarray:
    codes = np.zeros(len(halves), np.int64)
    for values in halves.T:
        distinct, inverse = np.unique_inverse(values)
        codes = np.unique_inverse(codes * len(distinct) + inverse).inverse_indices
    return codes
