"""Z-order (Morton) curve, on which consecutive sites are usually close in space."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.metrics import Metric
from loglode.operators.spatial.grid import Axis

_MAX_AXES = 8


def with_curve_position(
    sites: DataFrame, metric: Metric, axes: list[Axis]
) -> DataFrame:
    """Add each site's Z-order value, with the high-order bits in ``_coarse`` and the low-order bits in ``_fine``."""
    axes = axes[:_MAX_AXES]
    bits = min(24, 62 // len(axes))
    span = min(16 * (axes[0].hi - axes[0].lo), sys.float_info.max) or 1.0
    normalized = [
        f"greatest(0, least(1, (_axes[{axis.index}] - {axis.lo!r}D) / {span!r}D + 0.5))"
        for axis in axes
    ]
    quantized = [
        f"floor({coord} * {4**bits - 1}) AS _at{i}"
        for i, coord in enumerate(normalized)
    ]

    def interleave_bits(extract_sql: str) -> Column:
        """Interleave ``n`` axes. Parsing binary digits in base ``2 ** n`` inserts ``n - 1`` zero bits between them."""
        dilated = (
            f"bigint(conv(bin(_at{i} {extract_sql}), {2 ** len(axes)}, 10)) * {2**i}"
            for i in range(len(axes))
        )
        return F.expr(" + ".join(dilated))

    return (
        sites.withColumn("_axes", metric.on_axes)
        .selectExpr(*sites.columns, *quantized)
        .withColumns(
            {
                "_coarse": interleave_bits(f"div {2**bits}"),
                "_fine": interleave_bits(f"% {2**bits}"),
            }
        )
    )
