"""Equal-width bins over a closed interval."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """``count`` bins from ``lo`` to ``hi``. Each includes its lower edge; the last also includes its upper edge."""

    lo: float
    hi: float
    count: int

    @property
    def width(self) -> float:
        return (self.hi - self.lo) / self.count

    def edge(self, index: Column) -> Column:
        """Return the lower edge of a bin, or exactly ``hi`` for index ``count``."""
        return F.when(index >= self.count, self.hi).otherwise(
            index * self.width + self.lo
        )

    def index(self, value: Column) -> Column:
        """Return the bin index of an in-range value, consistent with ``edge`` despite floating-point rounding."""
        if self.count == 1 or self.width == 0:
            return F.lit(0).cast("long")
        nearest_edge = F.least(
            F.floor((value - self.lo) / self.width + 0.5), F.lit(self.count - 1)
        )
        return nearest_edge - (value < nearest_edge * self.width + self.lo).cast("long")
