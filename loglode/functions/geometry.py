"""Pairwise Euclidean distances between the rows of two matrices, computed per batch inside a task."""

import numpy as np

_CHUNK_ROWS = 1024


def squared_distances(
    coords: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return pairwise squared distances, computed with one matrix product, and their floating-point error bound."""
    origin = coords[0]
    left, right = coords - origin, others - origin
    left_norms = np.vecdot(left, left)
    right_norms = np.vecdot(right, right)
    augmented_left = np.column_stack([-2 * left, left_norms, np.ones(len(left))])
    augmented_right = np.column_stack([right, np.ones(len(right)), right_norms])
    return augmented_left @ augmented_right.T, 1e-12 * (
        left_norms.max() + right_norms.max()
    )


def closer_than(coords: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Mask the pairs with squared distance strictly below ``threshold``, recomputing borderline pairs directly."""
    sq_dists, tolerance = squared_distances(coords, others)
    is_close = sq_dists < threshold - tolerance
    rows, columns = np.nonzero(~is_close & ~(sq_dists > threshold + tolerance))
    is_close[rows, columns] = (
        np.square(coords[rows] - others[columns]).sum(axis=1) < threshold
    )
    return is_close


def nearest_centers(
    coords: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest center and the squared distance to it. Ties go to the lowest index."""
    chunks = (
        coords[start : start + _CHUNK_ROWS]
        for start in range(0, len(coords), _CHUNK_ROWS)
    )
    nearest = np.concatenate([_nearest(chunk, centers) for chunk in chunks])
    return nearest, np.square(coords - centers[nearest]).sum(axis=1)


def _nearest(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Find each row's nearest center, recomputing distances directly for ties within floating-point error."""
    sq_dists, tolerance = squared_distances(coords, centers)
    nearest = sq_dists.argmin(axis=1)
    candidates = (
        sq_dists
        <= np.take_along_axis(sq_dists, nearest[:, None], axis=1) + 2 * tolerance
    )
    if np.count_nonzero(candidates) == len(coords):
        return nearest
    rows, columns = np.nonzero(candidates)
    sq_dists.fill(np.inf)
    sq_dists[rows, columns] = np.square(coords[rows] - centers[columns]).sum(axis=1)
    return sq_dists.argmin(axis=1)
