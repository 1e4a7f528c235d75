"""Cells around vantage points, for radii at which a metric's axes rule nothing out.

A target belongs to its nearest vantage point, and lies in one of the thin shells around it. By the triangle inequality
alone, a probe can skip the shells whose distance from that point differs too much from its own, and all of them if
another vantage point is nearer to it by more than twice its reach (Yianilos, "Data Structures and Algorithms for
Nearest Neighbor Search in General Metric Spaces", 1993).
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import constant_array
from loglode.functions.metrics import Metric
from loglode.operators.core.snapshots import materialize
from loglode.operators.spatial.grid import TOLERANCE_FACTOR
from loglode.operators.spatial.sites import Sites

# Every row is measured against all vantage points. With no more than these, the cells of a huge table just grow.
_MAX_VANTAGE_POINTS = 4096
_POINTS_PER_ROOT = 3
_SHELLS_PER_RADIUS = 8


@dataclass(frozen=True)
class VantagePoints:
    """The ``distances`` from the column ``coords`` to each of ``count`` points."""

    distances: Column
    count: int

    @classmethod
    def among(cls, sites: Sites, metric: Metric) -> Self:
        """Draw sites at random, so that dense places get small cells. Their number grows with the root of the rows."""
        count = min(_POINTS_PER_ROOT * math.isqrt(sites.rows), _MAX_VANTAGE_POINTS)
        drawn = sites.df.orderBy(F.xxhash64("site_id")).select("coords").take(count)
        points = constant_array([row.coords for row in drawn], "array<double>")
        return cls(
            F.transform(points, lambda point: metric.distance(F.col("coords"), point)),
            len(drawn),
        )

    def cells(
        self, probes: DataFrame, targets: DataFrame, radius: float
    ) -> tuple[DataFrame, DataFrame]:
        """Each probe once for every ``_cell`` that can hold a target within the radius, and each target in its own."""

        def shell(distance: Column) -> Column:
            return F.floor(
                F.greatest(distance, F.lit(0.0)) * (_SHELLS_PER_RADIUS / radius)
            )

        own = F.expr("int(array_position(_views, _nearest)) - 1 AS _point")
        placed = materialize(self._seen(targets).select("*", own).drop("_views"))
        farthest = dict(placed.groupBy("_point").agg(F.max("_nearest")).collect())
        edge = constant_array(
            [farthest.get(point) for point in range(self.count)], "double"
        )[F.col("_point")]

        view = F.col("_view")
        reach = radius * TOLERANCE_FACTOR
        views = self._seen(probes).selectExpr(
            "* EXCEPT (_views)", "posexplode(_views) AS (_point, _view)"
        )
        in_reach = views.where(
            (view <= edge + reach) & (view <= F.col("_nearest") + 2 * reach)
        )
        shells = F.explode(
            F.sequence(shell(view - reach), shell(F.least(view + reach, edge)))
        )
        searches = in_reach.withColumn("_shell", shells).withColumn(
            "_cell", F.xxhash64("_point", "_shell")
        )
        residents = placed.withColumn(
            "_cell", F.xxhash64("_point", shell(F.col("_nearest")))
        )
        return tuple(
            side.drop("_point", "_view", "_nearest", "_shell")
            for side in (searches, residents)
        )

    def _seen(self, rows: DataFrame) -> DataFrame:
        """Add all ``_views`` and the ``_nearest``. Behind a generator, they aren't computed again for every use."""
        seen = rows.withColumn("_views", F.explode(F.array(self.distances)))
        return seen.withColumn("_nearest", F.array_min("_views"))
