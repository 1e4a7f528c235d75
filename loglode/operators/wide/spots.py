"""In-memory representation of the sites (distinct points) in a single task."""

from typing import NamedTuple

import numpy as np

# Sentinel for the minimum id of an empty set of sites.
NO_ID = np.iinfo(np.int64).max


class PointSet(NamedTuple):
    """Distinct ``coords`` with their ``ids``."""

    ids: np.ndarray
    coords: np.ndarray
