"""Bounding-box trees (k-d trees) over a bounded number of sites, for use within a single task."""

from collections.abc import Iterator

import numpy as np

from loglode.functions.geometry import closer_than
from loglode.operators.spatial.grid import TOLERANCE_FACTOR
from loglode.operators.wide.halves import SplitVectors, count_by_halves, estimate_steps
from loglode.operators.wide.spots import NO_ID, PointSet

_LEAF_SIZE = 32

# Use meet-in-the-middle counting instead of splitting a box if each step covers at least this many pairs.
PAIRS_PER_STEP = 16


def classify_against_box(
    coords: np.ndarray, lo: np.ndarray, hi: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the rows that have the entire box in range and of the rows that must descend into it.

    Rows inside the box must always descend.
    """
    max_sq_distance = np.square(np.maximum(coords - lo, hi - coords)).sum(axis=1)
    min_sq_distance = np.square(coords - coords.clip(lo, hi)).sum(axis=1)
    fully_in_range = (max_sq_distance * TOLERANCE_FACTOR < threshold) & (
        min_sq_distance > 0
    )
    return fully_in_range, ~fully_in_range & (
        min_sq_distance <= threshold * TOLERANCE_FACTOR
    )


def partition_into_boxes(
    coords: np.ndarray, sample: PointSet, most: int, leading: int = 0
) -> np.ndarray:
    """Bisect space until each box contains at most ``most`` sample points, and return each row's box id.

    A box's id is the minimum id of its sample points. The first ``leading`` axes are split first, as long as the sample
    varies along them.
    """
    box_ids = np.empty(len(coords), np.int64)
    stack = [(np.arange(len(sample.ids)), np.arange(len(coords)))]
    while stack:
        sample_rows, rows = stack.pop()
        if len(sample_rows) <= most:
            box_ids[rows] = sample.ids[sample_rows].min()
        else:
            axis, midpoint = _choose_split(sample.coords[sample_rows], leading)
            sample_is_left = sample.coords[sample_rows, axis] <= midpoint
            row_is_left = coords[rows, axis] <= midpoint
            stack += (sample_rows[sample_is_left], rows[row_is_left]), (
                sample_rows[~sample_is_left],
                rows[~row_is_left],
            )
    return box_ids


def count_close_neighbors(
    probes: PointSet, targets: PointSet, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and minimum id of the targets in range of each probe, excluding self-matches."""
    totals = np.zeros(len(probes.ids), np.int64)
    min_ids = np.full(len(probes.ids), NO_ID)
    for rows, weight, min_id in _iter_close_matches(
        SplitVectors.of(probes), SplitVectors.of(targets), weights, threshold
    ):
        totals[rows] += weight
        min_ids[rows] = np.minimum(min_ids[rows], min_id)
    return totals, min_ids


def _iter_close_matches(
    probes: SplitVectors, targets: SplitVectors, weights: np.ndarray, threshold: float
) -> Iterator[tuple]:
    stack = [(np.arange(len(targets.ids)), np.arange(len(probes.ids)))]
    while stack:
        target_rows, probe_rows = stack.pop()
        ids = targets.ids[target_rows]
        coords = targets.coords[target_rows]
        fully_in_range, undecided = classify_against_box(
            probes.coords[probe_rows], coords.min(axis=0), coords.max(axis=0), threshold
        )
        yield probe_rows[fully_in_range], weights[target_rows].sum(), ids.min()
        if not len(probe_rows := probe_rows[undecided]):
            continue
        if len(target_rows) <= _LEAF_SIZE:
            is_close = closer_than(probes.coords[probe_rows], coords, threshold) & (
                probes.ids[probe_rows, None] != ids
            )
            yield probe_rows, is_close @ weights[target_rows], np.where(
                is_close, ids, NO_ID
            ).min(axis=1)
        elif PAIRS_PER_STEP * estimate_steps(
            probes.tails[probe_rows], targets.heads[target_rows]
        ) <= len(probe_rows) * len(target_rows):
            yield probe_rows, *count_by_halves(
                probes.take(probe_rows),
                targets.take(target_rows),
                weights[target_rows],
                threshold,
            )
        else:
            axis, midpoint = _choose_split(coords)
            stack += (target_rows[coords[:, axis] <= midpoint], probe_rows), (
                target_rows[coords[:, axis] > midpoint],
                probe_rows,
            )


def _choose_split(coords: np.ndarray, leading: int = 0) -> tuple[int, float]:
    """Return the widest axis and its midpoint, which separates outliers from dense regions sooner than a median."""
    extents = np.ptp(coords, axis=0)
    axis = (extents[:leading] if extents[:leading].any() else extents).argmax()
    lo = coords[:, axis].min()
    hi = coords[:, axis].max()
    return axis, min(lo / 2 + hi / 2, np.nextafter(hi, lo))
