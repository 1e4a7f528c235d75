"""Spatial grids that map coordinates to cell keys, so that proximity searches can run as equi-joins."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.metrics import Metric, MetricLike, resolve_metric
from loglode.operators.spatial.sites import Sites

# Search radii are scaled by this factor so that no pair is lost to floating-point error.
TOLERANCE_FACTOR = 1 + 1e-6

GRID_AXES = 3

_AXIS_SAMPLE_SIZE = 2000


class Axis(NamedTuple):
    """One of a metric's axes, with the range of the sites along it, excluding outliers."""

    index: int
    lo: float
    hi: float


@dataclass(frozen=True)
class Grid:
    """A uniform grid over a subset of a metric's axes. Grids with different ``layer`` values share no cells.

    ``shift`` offsets the cell boundaries from zero and other round numbers, where data tends to cluster.
    """

    metric: Metric
    axes: tuple[int, ...]
    width: Column
    layer: Column | int = 0
    shift: float = 0.382

    def own_cell(self, df: DataFrame, output_col: str = "_cell") -> DataFrame:
        """Add the key of the cell that contains each row's ``coords``."""
        indexes = ", ".join(self._step(f"_axes[{axis}]") for axis in self.axes)
        return self._placed(df).selectExpr(
            *_quote_columns(df), f"xxhash64(_grid, {indexes}) AS {output_col}"
        )

    def cells_within(self, df: DataFrame, radius: Column) -> DataFrame:
        """Explode each row into one row per ``_cell`` that may contain a point within ``radius`` of its ``coords``."""
        exploded = self._placed(
            df, (self.metric.reach(radius) * TOLERANCE_FACTOR).alias("_reach")
        )
        for axis in self.axes:
            first = self._step(f"_axes[{axis}] - _reach")
            last = self._step(f"_axes[{axis}] + _reach")
            exploded = exploded.selectExpr(
                "*", f"explode_outer(sequence({first}, {last}, 1L)) AS _step{axis}"
            )
        indexes = ", ".join(f"_step{axis}" for axis in self.axes)
        return exploded.selectExpr(
            *_quote_columns(df), f"xxhash64(_grid, {indexes}) AS _cell"
        )

    def _placed(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        columns = {
            "_axes": self.metric.on_axes,
            "_width": self.width,
            "_grid": F.lit(self.layer),
        }
        return df.select(
            "*", *(column.alias(name) for name, column in columns.items()), *extra_cols
        )

    def _step(self, value_expr: str) -> str:
        return f"floor(({value_expr}) / _width + {self.shift!r}D)"


def resolve_metric_with_axes(metric_spec: MetricLike, sites: Sites) -> Metric:
    """Resolve a metric. If it has no axes, use the distances to a few extreme sites (pivots) as its axes.

    By the triangle inequality, the distances from two points to a pivot differ by at most the distance between them.
    """
    metric = resolve_metric(metric_spec, sites.dims)
    if metric.axes is not None:
        return metric
    extremes = [
        F.min_by("coords", F.col("coords")[dim])
        for dim in range(min(sites.dims, GRID_AXES))
    ]
    pivots = [
        F.lit(pivot).cast("array<double>") for pivot in sites.df.agg(*extremes).first()
    ]
    return replace(
        metric,
        axes=lambda coords: F.array(
            *(metric.distance(coords, pivot) for pivot in pivots)
        ),
        cube_diameter=None,
    )


def measure_axes(sites: Sites, metric: Metric) -> list[Axis]:
    """Return the metric's axes, widest range first. The ranges only affect performance, so a sample is enough."""
    sample = sites.df.sample(min(1.0, _AXIS_SAMPLE_SIZE / max(1, sites.rows)), seed=1)
    values = sample.select(F.posexplode(metric.on_axes).alias("axis", "value"))
    spans = (
        values.groupBy("axis")
        .agg(F.percentile_approx("value", [0.02, 0.98], 200).alias("span"))
        .collect()
    )
    axes = [Axis(row.axis, *row.span) for row in spans] or [Axis(0, 0.0, 0.0)]
    return sorted(axes, key=lambda axis: (axis.lo - axis.hi, axis.index))


def _quote_columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns]
