"""Distance metrics over coordinate arrays, with the bounds that neighbor searches use to prune distant pairs."""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglode.functions.arrays import running_totals

Distance = Callable[[Column, Column], Column]

# Distances are unrolled for codegen up to this many dimensions; more would exceed the JVM method size limit.
MAX_UNROLLED_DIMS = 16

# Makes the shifted log of every positive double positive, so its sign can encode the sign of the input.
_LOG_SHIFT = 800.0


@dataclass(frozen=True)
class Metric:
    """A distance function that is symmetric and satisfies the triangle inequality.

    ``axes`` projects coords to a numeric array such that two points at distance ``r`` differ by at most
    ``reach(r)`` on each axis. If unset, searches use the distances to a few pivot points as axes.

    ``cube_diameter`` is the maximum distance between two points that differ by at most 1 on every axis. If set,
    dense groups of points are found in one pass; otherwise points are grouped around pivots.

    At radii of ``horizon`` or more, no axis can prune a pair, so searches partition around vantage points instead.
    """

    distance: Distance
    axes: Callable[[Column], Column] | None = None
    cube_diameter: float | None = None
    reach: Callable[[Column], Column] = lambda radius: radius
    horizon: float = math.inf

    @cached_property
    def on_axes(self) -> Column:
        """The ``coords`` column projected onto the metric's axes."""
        return self.axes(F.col("coords"))


MetricLike = str | Distance | Metric


def _zip_aggregate(
    a: Column, b: Column, dims: int, term: Distance, merge: Distance = operator.add
) -> Column:
    if dims <= MAX_UNROLLED_DIMS:
        return reduce(merge, (term(a[i], b[i]) for i in range(dims)))
    return F.aggregate(F.zip_with(a, b, term), F.lit(0.0), lambda acc, x: merge(acc, x))


def _gap(x: Column, y: Column) -> Column:
    return F.abs(x - y)


def _unchanged(coords: Column) -> Column:
    return coords


def squared_distance(a: Column, b: Column, dims: int) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return _zip_aggregate(a, b, dims, lambda x, y: (diff := x - y) * diff)


def euclidean(dims: int) -> Metric:
    """Return the Euclidean (L2) metric: the square root of the sum of squared differences."""
    return Metric(
        lambda a, b: F.sqrt(squared_distance(a, b, dims)), _unchanged, math.sqrt(dims)
    )


def manhattan(dims: int) -> Metric:
    """Return the Manhattan (L1) metric: the sum of absolute differences."""
    return Metric(lambda a, b: _zip_aggregate(a, b, dims, _gap), _unchanged, dims)


def chebyshev(dims: int) -> Metric:
    """Return the Chebyshev (L-infinity) metric: the maximum absolute difference."""
    return Metric(
        lambda a, b: _zip_aggregate(a, b, dims, _gap, F.greatest), _unchanged, 1
    )


def earth_movers(dims: int) -> Metric:
    """Return the 1-D earth mover's metric: the Manhattan distance between cumulative sums."""

    def distance(a: Column, b: Column) -> Column:
        if dims <= MAX_UNROLLED_DIMS:
            return reduce(
                operator.add, map(F.abs, accumulate(a[i] - b[i] for i in range(dims)))
            )
        cumulative_diffs = running_totals(F.zip_with(a, b, lambda x, y: x - y))
        return F.aggregate(cumulative_diffs, F.lit(0.0), lambda acc, x: acc + F.abs(x))

    return Metric(distance, running_totals, dims)


def canberra(dims: int) -> Metric:
    """Return the Canberra metric: the sum of ``|x - y| / (|x| + |y|)``, treating 0/0 as 0.

    A term is 1 if the signs differ and ``tanh(|ln x - ln y| / 2)`` otherwise, so nearby points are also close on a
    signed log scale. At radii of 1 or more, no single dimension can prune a pair.
    """

    def term(x: Column, y: Column) -> Column:
        return F.when(x == y, 0.0).otherwise(F.abs(x - y) / (F.abs(x) + F.abs(y)))

    def signed_log(x: Column) -> Column:
        return F.when(x == 0, 0.0).otherwise(
            F.signum(x) * (F.log(F.abs(x)) + _LOG_SHIFT) / 2
        )

    pruning_limit = 0.999
    return Metric(
        distance=lambda a, b: _zip_aggregate(a, b, dims, term),
        axes=lambda coords: F.transform(coords, signed_log),
        cube_diameter=dims,
        reach=lambda radius: F.when(
            radius < pruning_limit, F.atanh(radius) + 1e-12
        ).otherwise(2 * _LOG_SHIFT),
        horizon=pruning_limit,
    )


METRICS = {
    metric.__name__: metric
    for metric in (euclidean, manhattan, chebyshev, canberra, earth_movers)
}


def resolve_metric(metric: MetricLike, dims: int) -> Metric:
    """Resolve a name in ``METRICS``, a distance function over two coords columns or a ``Metric`` to a ``Metric``."""
    if isinstance(metric, Metric):
        return metric
    if callable(metric):
        return Metric(metric)
    if metric not in METRICS:
        raise ValueError(
            f"Unknown distance {metric!r}; choose from {', '.join(METRICS)}."
        )
    return METRICS[metric](dims)
