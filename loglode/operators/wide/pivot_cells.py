"""Pivot-based Voronoi cells and distance bounds for pruning k-nearest-neighbor searches."""

import math
from typing import NamedTuple

import numpy as np

from loglode.operators.core.batches import row_chunks
from loglode.operators.wide.spots import NO_ID, PointSet

_CELLS_PER_ROOT = 2
_PROBE_BATCH_SIZE = 4096

# Upper bound on the rounding error of a matrix product, relative to the squared norms of its inputs.
_RELATIVE_ERROR = 1e-12

# Above this squared norm, a matrix product may overflow and gives no usable bound.
_OVERFLOW_THRESHOLD = 1e300


class Nearest(NamedTuple):
    """The ``squared`` distances and ``ids`` of each probe's nearest targets so far, sorted by distance, then id."""

    squared: np.ndarray
    ids: np.ndarray

    @classmethod
    def within(cls, limits: np.ndarray, count: int) -> "Nearest":
        """Create an empty result with ``count`` slots per probe, bounded by each probe's squared distance limit."""
        return cls(
            np.repeat(limits[:, None], count, axis=1),
            np.full((len(limits), count), NO_ID),
        )

    def improve(self, rows: np.ndarray, probes: PointSet, targets: PointSet) -> None:
        """Update the nearest targets of the given probe rows in place, excluding targets with the probe's own id."""
        for chunk in row_chunks(len(rows), len(targets.ids), least_rows=16):
            self._improve(rows[chunk], probes, targets)

    def _improve(self, rows: np.ndarray, probes: PointSet, targets: PointSet) -> None:
        """Prune targets using matrix-product bounds, then compute exact distances to the remaining candidates."""
        lower, margins = squared_bounds(probes.coords[rows], targets.coords)
        active = np.flatnonzero(lower.min(axis=1) <= self.squared[rows, -1])
        rows = rows[active]
        lower = lower[active]
        count = self.ids.shape[1]
        is_allowed = probes.ids[rows, None] != targets.ids
        upper = np.where(is_allowed, lower + margins.between(active), np.inf)
        cutoff = np.partition(
            np.hstack([self.squared[rows], upper]), count - 1, axis=1
        )[:, count - 1, None]
        row_idx, col_idx = np.nonzero(is_allowed & (lower <= cutoff))

        probe_idx = np.append(np.repeat(np.arange(len(rows)), count), row_idx)
        squared = np.append(
            self.squared[rows],
            _squared_distances(probes.coords, rows[row_idx], targets.coords, col_idx),
        )
        ids = np.append(self.ids[rows], targets.ids[col_idx])
        order = np.lexsort([ids, squared, probe_idx])
        top_k = order[
            probe_idx[order].searchsorted(np.arange(len(rows)))[:, None]
            + np.arange(count)
        ]
        self.squared[rows], self.ids[rows] = squared[top_k], ids[top_k]


class PivotCells(NamedTuple):
    """Voronoi cells around ``pivots``. ``radii`` bounds the distance from each pivot to the targets in its cell."""

    pivots: np.ndarray
    radii: np.ndarray

    def least_squared(self, coords: np.ndarray, own_cells: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance from each row to each cell's targets, based on the cell's
        radius and on the bisecting hyperplane between its pivot and the pivot of the row's own cell.
        """
        lower, margins = squared_bounds(coords, self.pivots)
        unique_cells, inverse = np.unique(own_cells, return_inverse=True)
        pivot_lower, pivot_margins = squared_bounds(
            self.pivots[unique_cells], self.pivots
        )
        with np.errstate(all="ignore"):
            denominators = 2 * np.sqrt(pivot_lower + pivot_margins.between(slice(None)))
            own_upper = (
                lower[np.arange(len(own_cells)), own_cells]
                + margins.rows
                + margins.columns[own_cells]
            )
            squared_diffs = lower - own_upper[:, None] - _RELATIVE_ERROR * self.radii**2
            bounds = np.fmax(
                np.sqrt(lower) - self.radii * (1 + _RELATIVE_ERROR),
                squared_diffs / denominators[inverse],
            )
            return np.square(np.fmax(bounds, 0))


class ErrorMargins(NamedTuple):
    """How far squared distances may exceed their lower bounds, as additive terms for ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray

    def between(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return the pairwise error margins between the given rows and all columns."""
        return self.rows[rows, None] + self.columns


def squared_bounds(
    coords: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, ErrorMargins]:
    """Return lower bounds on the pairwise squared distances, and their error margins, using one matrix product.

    Margins are per pair, so a distant outlier only loosens the bounds on its own distances.
    """
    sample = np.sort(others[:: len(others) // 5 + 1], axis=0)
    with np.errstate(all="ignore"):
        left = coords - sample[len(sample) // 2]
        right = others - sample[len(sample) // 2]
        left_sq = np.vecdot(left, left)
        right_sq = np.vecdot(right, right)
        padded_left = np.column_stack(
            [left, (1 - _RELATIVE_ERROR) * left_sq, np.ones(len(left))]
        )
        lower = (
            padded_left
            @ np.column_stack(
                [-2 * right, np.ones(len(right)), (1 - _RELATIVE_ERROR) * right_sq]
            ).T
        )
    lower[left_sq > _OVERFLOW_THRESHOLD] = lower[:, right_sq > _OVERFLOW_THRESHOLD] = 0
    return np.maximum(lower, 0, out=lower), ErrorMargins(
        *(_error_margin(sq_norms) for sq_norms in (left_sq, right_sq))
    )


def assign_to_pivots(
    coords: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest pivot and the distance to it."""
    nearest = Nearest.within(np.full(len(coords), np.inf), 1)
    probes = PointSet(np.full(len(coords), NO_ID), coords)
    targets = PointSet(np.arange(len(pivots)), pivots)
    nearest.improve(np.arange(len(coords)), probes, targets)
    return nearest.ids[:, 0], np.sqrt(nearest.squared[:, 0])


class PivotIndex:
    """In-memory index of one task's targets. The number of cells scales with the expected number of searches."""

    def __init__(self, targets: PointSet, n_searches: int):
        count = min(
            len(targets.ids),
            _CELLS_PER_ROOT * math.isqrt(min(len(targets.ids), 16 * n_searches + 1)),
        )
        pivots = targets.coords[
            np.random.default_rng(0).choice(len(targets.ids), count, replace=False)
        ]
        cells, distances = assign_to_pivots(targets.coords, pivots)
        self._cells = PivotCells(pivots, np.zeros(count))
        np.maximum.at(self._cells.radii, cells, distances)
        self._residents = {
            cell: PointSet(*(column[cells == cell] for column in targets))
            for cell in np.unique(cells)
        }

    def search(self, probes: PointSet, limits: np.ndarray, count: int) -> Nearest:
        """Find the ``count`` nearest targets within each probe's squared distance limit, breaking ties by smallest id.

        Each probe searches its own cell first, then only the cells that could still contain a nearer target.
        """
        nearest = Nearest.within(limits, count)
        own_cells = assign_to_pivots(probes.coords, self._cells.pivots)[0]
        for rows in np.array_split(
            own_cells.argsort(), math.ceil(len(own_cells) / _PROBE_BATCH_SIZE)
        ):
            for cell in self._residents.keys() & own_cells[rows].tolist():
                nearest.improve(
                    rows[own_cells[rows] == cell], probes, self._residents[cell]
                )
            batches = (
                rows[chunk] for chunk in row_chunks(len(rows), len(self._cells.pivots))
            )
            lower = np.hstack(
                [
                    self._cells.least_squared(probes.coords[batch], own_cells[batch]).T
                    for batch in batches
                ]
            )
            for cell, cell_targets in self._residents.items():
                if len(
                    active_rows := rows[
                        (lower[cell] <= nearest.squared[rows, -1])
                        & (own_cells[rows] != cell)
                    ]
                ):
                    nearest.improve(active_rows, probes, cell_targets)
        return nearest


def _error_margin(sq_norms: np.ndarray) -> np.ndarray:
    return np.where(
        sq_norms > _OVERFLOW_THRESHOLD, np.inf, 2 * _RELATIVE_ERROR * sq_norms
    )


def _squared_distances(
    coords: np.ndarray, rows: np.ndarray, others: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    """Compute the exact squared distance between each pair of rows in ``coords[rows]`` and ``others[other_rows]``."""
    squared = np.empty(len(rows))
    with np.errstate(over="ignore"):
        for chunk in row_chunks(len(rows), coords.shape[1]):
            squared[chunk] = np.square(
                coords[rows[chunk]] - others[other_rows[chunk]]
            ).sum(axis=1)
    return squared
