"""Adaptive tiling: partition space into boxes that are smaller where the points are dense.

Starting from the bounding box, each tile is split into equal parts along its longest side. All tiles at one depth
have the same shape, so the bounding box alone determines the split order, and each point's finest-level cell can be
computed arithmetically. One count per cell then determines the whole tiling. A tile's path is ``r`` followed by one
digit per split.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template
from loglode.functions.bins import Bins
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.spatial.extent import bounding_box

ROOT_PATH = "r"


@dataclass(frozen=True)
class TileSettings:
    """A tile is split into ``splits`` children if any of them would contain at least ``points_per_tile`` points.

    Splitting stops at depth ``levels``, or when a child would have a side shorter than ``2 * eps``.
    """

    eps: float
    points_per_tile: int = 50_000
    levels: int = 10
    splits: int = 2

    def __post_init__(self):
        if not (
            self.eps > 0
            and self.points_per_tile > 0
            and 2 <= self.splits <= 10
            and 0 <= self.levels
        ):
            raise ValueError(
                f"Need a positive eps and tile size, 2 to 10 splits and no negative levels: {self}."
            )
        if self.splits**self.levels > 2**52:
            raise ValueError(
                f"{self.levels} levels are finer than doubles can tell apart."
            )


@dataclass(frozen=True)
class Tiling:
    """The finest-level ``cells`` per dimension, the split dimensions ``cuts``, and the ``tree`` of non-empty nodes.

    ``tree`` has one row per ``path`` at any depth, with its point count ``n`` and an ``is_cut`` flag marking split
    nodes. Paths at the maximum depth also have their ``cell`` ID.
    """

    settings: TileSettings
    cells: list[Bins]
    cuts: list[int]
    tree: Snapshot

    @classmethod
    def fit(cls, points: DataFrame, dims: int, settings: TileSettings) -> "Tiling":
        """Fit a tiling in two scans: one for the bounding box and one for the cell counts."""
        box = [(span.lo, span.hi) for span in bounding_box(points, dims).collect()] or [
            (0.0, 0.0)
        ] * dims
        cuts = _plan_cuts([hi - lo for lo, hi in box], settings)
        cells = [
            Bins(lo, hi, settings.splits ** cuts.count(dim))
            for dim, (lo, hi) in enumerate(box)
        ]
        counts = points.groupBy(_cell(cells)).agg(F.count("*").alias("n"))
        cell_paths = counts.withColumn(
            "path", _encode_tile_path(cells, cuts, settings.splits)
        )
        prefix_length = F.explode(F.sequence(F.lit(1), F.lit(len(cuts) + 1))).alias(
            "length"
        )
        aggregates = [F.sum("n").alias("n"), F.min("cell").alias("cell")]
        # If a node has a child at the split threshold, so do all its ancestors, so no top-down traversal is needed.
        tree = (
            cell_paths.select("*", prefix_length)
            .groupBy(
                F.left("path", "length").alias("path"),
                F.expr("substr(path, length + 1, 1)").alias("part"),
            )
            .agg(*aggregates)
            .groupBy("path")
            .agg(
                *aggregates,
                F.expr(
                    f"bool_or(part != '' AND n >= {settings.points_per_tile}) AS is_cut"
                ),
            )
        )
        return cls(settings, cells, cuts, snapshot(tree))

    def tiles(self) -> DataFrame:
        """Return every leaf ``tile``, including empty ones, with its corners ``lo``, ``hi`` and point count ``n``."""
        digits = F.explode(
            F.lit([str(digit) for digit in range(self.settings.splits)])
        ).alias("digit")
        children = (
            self.tree.df.where("is_cut")
            .select("path", digits)
            .select(F.concat("path", "digit").alias("path"))
        )
        nodes = children.union(
            self.tree.df.where(F.col("path") == ROOT_PATH).select("path")
        )
        leaves = lookup(nodes, self.tree, "path", "left").where("is_cut IS NOT TRUE")
        tiles = leaves.select(F.col("path").alias("tile"), F.zeroifnull("n").alias("n"))
        return self._with_corners(tiles).select("tile", "lo", "hi", "n")

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the containing ``tile`` and its corners ``lo`` and ``hi`` to each fitted point."""
        cell_paths = self.tree.df.where(F.length("path") == len(self.cuts) + 1)
        prefixes = F.explode(
            F.expr("transform(sequence(1, length(path)), size -> left(path, size))")
        ).alias("path")
        unsplit = lookup(
            cell_paths.select("cell", prefixes),
            self.tree.where("NOT is_cut").select("path"),
            "path",
        )
        cell_to_tile = self._with_corners(
            unsplit.groupBy("cell").agg(F.min("path").alias("tile"))
        )
        return lookup(points.select("*", _cell(self.cells)), cell_to_tile, "cell").drop(
            "cell"
        )

    def boundary_points(self, points: DataFrame) -> DataFrame:
        """Return the fitted points whose distance ``margin`` to the nearest face of their tile is at most ``eps``."""
        gaps = array_from_template(
            "least(coords[{i}] - lo[{i}], hi[{i}] - coords[{i}])", len(self.cells)
        )
        return (
            self.assign(points)
            .withColumn("margin", F.array_min(gaps))
            .where(F.col("margin") <= self.settings.eps)
        )

    def _with_corners(self, tiles: DataFrame) -> DataFrame:
        """Add ``lo`` and ``hi``. Padding a tile path with the lowest or highest digit gives its first or last cell."""
        splits = self.settings.splits

        def corner(pad_digit: int, offset: int) -> Column:
            path = f"rpad(tile, {len(self.cuts) + 1}, '{pad_digit}')"
            edges = []
            for dim, bins in enumerate(self.cells):
                digits = "".join(
                    f" || substr({path}, {pos}, 1)"
                    for pos, cut in enumerate(self.cuts, 2)
                    if cut == dim
                )
                edges.append(
                    bins.edge(
                        F.expr(f"bigint(conv('0'{digits}, {splits}, 10)) + {offset}")
                    )
                )
            return F.array(*edges)

        return tiles.withColumns({"lo": corner(0, 0), "hi": corner(splits - 1, 1)})


def _plan_cuts(extents: list[float], settings: TileSettings) -> list[int]:
    cuts = []
    while len(cuts) < settings.levels:
        longest_dim = extents.index(max(extents))
        extents = [
            extent / settings.splits if dim == longest_dim else extent
            for dim, extent in enumerate(extents)
        ]
        if min(extents) < 2 * settings.eps:
            break
        cuts.append(longest_dim)
    return cuts


def _strides(cells: list[Bins]) -> list[int]:
    return [math.prod(bins.count for bins in cells[:dim]) for dim in range(len(cells))]


def _cell(cells: list[Bins]) -> Column:
    """Return the ID of the finest-level cell that contains each point."""
    indexes = (bins.index(F.col("coords")[dim]) for dim, bins in enumerate(cells))
    return F.zeroifnull(
        sum(index * stride for index, stride in zip(indexes, _strides(cells)))
    ).alias("cell")


def _encode_tile_path(cells: list[Bins], cuts: list[int], splits: int) -> Column:
    """Encode ``cell`` as a path. Each split takes the next digit of its dimension's bin, most significant first."""
    strides = _strides(cells)
    divisors = [
        strides[dim] * splits ** cuts[depth:].count(dim)
        for depth, dim in enumerate(cuts, 1)
    ]
    return F.concat(
        F.lit(ROOT_PATH),
        *(F.expr(f"string(cell div {divisor} % {splits})") for divisor in divisors),
    )
