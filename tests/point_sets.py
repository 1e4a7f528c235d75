"""Small point sets covering edge cases for spatial operators."""

import numpy as np


def mixed_points(seed=0, dims=3):
    """Generate Gaussian blobs, dense clusters at varying gaps, duplicate points, noise and an extreme outlier.

    Coordinates are snapped to a grid to produce exact distance ties.
    """
    rng = np.random.default_rng(seed)
    first_axis = np.eye(dims)[0]
    parts = [
        rng.normal(10, 1.5, (60, dims)),
        rng.normal(-8, 1, (40, dims)),
        *(
            30 + offset * first_axis + rng.uniform(0, 0.5, (25, dims))
            for offset in (0, 1, 3.4, 6)
        ),
        30 + rng.uniform(-2, 3, (20, dims)),
        np.zeros((90, dims)),
        rng.uniform(-40, 40, (30, dims)),
        np.full((1, dims), 1e7),
    ]
    return rng.permutation(np.rint(np.vstack(parts) * 16) / 16)
