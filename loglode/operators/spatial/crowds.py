"""Dense groups (crowds): large sets of distinct sites that are all neighbors of one another.

The number of pairs in a dense group is quadratic in its size. Each group is therefore summarized by a bounding ball,
and the triangle inequality answers most distance queries without reading its members. Ungrouped (``loose``) sites are
sparse by definition, so any site has only a bounded number of them nearby.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template
from loglode.operators.core.components import label_components
from loglode.operators.core.joins import extend, lookup, match
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.spatial.grid import TOLERANCE_FACTOR
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.session import DENSE_CELL_PAIRS, DENSE_CELL_SITES

_SAMPLES_PER_DENSE_GROUP = 8
_MIN_GROUPED_SHARE = 0.1


@dataclass(frozen=True)
class Crowds:
    """All ``sites`` with a ``crowd_id`` (the group's smallest ``site_id``, null if ungrouped), and one ball per group.

    A ball is represented as a site at the group's centroid with the group's total weight. Its ``n_sites`` members lie
    at distances between ``inner`` and ``outer`` from the centroid. ``balls`` is None if there are no dense groups.
    """

    hood: Neighborhood
    sites: Snapshot
    balls: Snapshot | None

    @classmethod
    def find(
        cls, hood: Neighborhood, min_sites: int = 1, diameter: float | None = None
    ) -> "Crowds":
        """Find dense groups whose sites are at most ``diameter`` apart, which defaults to the neighborhood radius."""
        group_fn = (
            _group_by_pivots if hood.metric.cube_diameter is None else _group_by_cubes
        )
        labeled = (
            None
            if hood.isolated
            else group_fn(hood, (diameter or hood.radius) / TOLERANCE_FACTOR, min_sites)
        )
        if labeled is None:
            return cls(
                hood, hood.sites.select("*", F.expr("bigint(NULL) AS crowd_id")), None
            )
        sites = snapshot(labeled.sortWithinPartitions("crowd_id"))
        return cls(
            hood,
            sites,
            summarize_dense_groups(hood, sites.df.where("crowd_id IS NOT NULL")),
        )

    @property
    def loose(self) -> Snapshot:
        return self.sites.where("crowd_id IS NULL")

    @property
    def members(self) -> Snapshot:
        return self.sites.where("crowd_id IS NOT NULL")

    def links(self, radius: float) -> DataFrame:
        """Return enough ``src``-``dst`` edges between group ids to connect all groups with members within ``radius``.

        Most edges follow from the bounding balls alone. Members are compared only for groups that those edges leave
        in different connected components. Requires at least one dense group.
        """
        distance = F.col("distance")
        max_distance = (radius + 2 * self.balls.stats["outer"]) * TOLERANCE_FACTOR
        candidates = materialize(
            self.hood.pairs(self.balls.spread("crowd_id"), self.balls, max_distance)
            .where(
                distance
                <= (F.col("outer") + F.col("near_outer") + radius) * TOLERANCE_FACTOR
            )
            .withColumn(
                "certain",
                (distance + F.col("inner") + F.col("near_inner")) * TOLERANCE_FACTOR
                <= radius,
            )
            .selectExpr(
                "crowd_id AS src",
                "near_crowd_id AS dst",
                "certain",
                "near_coords AS center",
                "near_outer",
            )
        )
        components = snapshot(
            label_components(candidates.where("certain OR src = dst"))
        )
        uncertain = candidates.where("NOT certain")
        for endpoint in ("src", "dst"):
            uncertain = lookup(
                uncertain,
                components.derive(components.df.toDF(endpoint, f"{endpoint}_group")),
                endpoint,
            )
        cross_component = snapshot(uncertain.where("src_group != dst_group"))
        edges = components.df.toDF("src", "dst")
        return (
            edges.union(self._touching(cross_component, radius))
            if cross_component.rows
            else edges
        )

    def _touching(self, candidates: Snapshot, radius: float) -> DataFrame:
        """Return the candidate group pairs that have members within ``radius`` of each other.

        Only members within ``radius`` of the other group's bounding ball are compared.
        """
        distance_to_other_center = self.hood.metric.distance(
            F.col("coords"), F.col("center")
        )
        boundary_sites = snapshot(
            match(
                self.members.df.selectExpr("crowd_id AS src", "coords"),
                candidates,
                "src",
            )
            .where(
                distance_to_other_center
                <= (F.col("near_outer") + radius) * TOLERANCE_FACTOR
            )
            .select(
                "src",
                "dst",
                "coords",
                F.sort_array(F.array("src", "dst")).alias("_pair"),
            )
        )
        left = boundary_sites.where("src < dst").spread("coords")
        right = boundary_sites.where("src > dst")
        return (
            self.hood.meter.pairs(left, right, "_pair", radius)
            .select("src", "dst")
            .distinct()
        )


def _group_by_cubes(
    hood: Neighborhood, diameter: float, min_sites: int
) -> DataFrame | None:
    """Return the sites with one ``crowd_id`` per dense grid cube, or None if no cube is dense."""
    binned = hood.sites.df.withColumn(
        "_cube", _cube(hood, F.lit(diameter / hood.metric.cube_diameter))
    )
    # A cube key has one value per dimension, so count by its hash. The groups are then formed on the exact key.
    hashed = binned.withColumn("_hash", F.xxhash64("_cube"))
    dense = _find_dense_cubes(hood.sites.derive(hashed), min_sites, "_hash")
    return dense and assign_dense_group_ids(
        binned, lookup(hashed, dense, "_hash"), min_sites
    ).drop("_cube")


def _group_by_pivots(
    hood: Neighborhood, diameter: float, min_sites: int
) -> DataFrame | None:
    """Like ``_group_by_cubes``, for metrics with no bound on a cube's diameter.

    Under any metric, sites within half the diameter of a pivot are within the diameter of each other. Each round picks
    one pivot per dense cube, and rounds continue while they group a large enough share of the sites left in such cubes.
    """
    ungrouped = hood.sites
    grouped_dfs = []
    pivot = F.min_by("coords", "site_id").alias("_pivot")
    while True:
        binned = ungrouped.df.withColumn(
            "_cube", _cube(hood, hood.metric.reach(F.lit(diameter / 2)))
        )
        if not (
            dense := _find_dense_cubes(
                ungrouped.derive(binned), min_sites, "_cube", pivot
            )
        ):
            break
        is_near = (
            hood.metric.distance(F.col("coords"), F.coalesce("_pivot", "coords"))
            <= diameter / 2
        )
        with_pivot = lookup(binned, dense.select("_cube", "_pivot"), "_cube", "left")
        keyed = materialize(
            with_pivot.withColumn(
                "_cube", F.when(F.isnotnull("_pivot") & is_near, F.col("_cube"))
            )
        )
        with_ids = assign_dense_group_ids(
            keyed, keyed.where("_cube IS NOT NULL"), min_sites
        ).select(*ungrouped.df.columns, "crowd_id")
        labeled = snapshot(with_ids, taken=F.count("crowd_id"))
        if labeled.stats["taken"] < _MIN_GROUPED_SHARE * dense.stats["sites"]:
            break
        grouped_dfs.append(labeled.df.where("crowd_id IS NOT NULL"))
        ungrouped = ungrouped.derive(
            labeled.df.where("crowd_id IS NULL").drop("crowd_id")
        )
    return (
        reduce(DataFrame.union, grouped_dfs).unionByName(
            ungrouped.df, allowMissingColumns=True
        )
        if grouped_dfs
        else None
    )


def _cube(hood: Neighborhood, width: Column) -> Column:
    return F.transform(hood.metric.on_axes, lambda value: F.rint(value / width))


def _find_dense_cubes(
    sites: Snapshot, min_sites: int, cube_col: str, *extra_aggs: Column
) -> Snapshot | None:
    """Return the dense cubes with any ``extra_aggs``, or None if enumerating their pairs directly is cheaper.

    Sampling is safe: the sampled count is a lower bound on a cube's size, and missing a dense group only costs time.
    """
    dense_threshold = max(min_sites, DENSE_CELL_SITES.of(sites.df))
    if sites.rows < dense_threshold or sites.rows**2 < DENSE_CELL_PAIRS.of(sites.df):
        return None
    min_samples = min(dense_threshold, max(min_sites, _SAMPLES_PER_DENSE_GROUP))
    fraction = min_samples / dense_threshold
    aggs = F.count("*").alias("_sampled"), *extra_aggs
    counts = (
        sites.df.sample(fraction, seed=1)
        .groupBy(cube_col)
        .agg(*aggs)
        .where(F.col("_sampled") >= min_samples)
    )
    estimated_size = F.col("_sampled") / fraction
    dense = snapshot(
        counts,
        sites=F.sum(estimated_size),
        pairs=F.sum(estimated_size * estimated_size),
    )
    return (
        dense
        if dense.rows and dense.stats["pairs"] >= DENSE_CELL_PAIRS.of(sites.df)
        else None
    )


def assign_dense_group_ids(
    sites: DataFrame, members: DataFrame, min_sites: int = 1
) -> DataFrame:
    """Add a ``crowd_id`` to the sites in each ``_cube`` with at least ``min_sites`` members, and null to all others."""
    groups = members.groupBy("_cube").agg(
        F.min("site_id").alias("crowd_id"), F.count("*").alias("_size")
    )
    return lookup(
        sites, groups.where(F.col("_size") >= min_sites).drop("_size"), "_cube", "left"
    )


def summarize_dense_groups(hood: Neighborhood, members: DataFrame) -> Snapshot:
    """Return one bounding ball per ``crowd_id``, with stats ``outer`` (max radius) and ``fullest`` (max size)."""
    center = array_from_template("avg(coords[{i}])", hood.sites.dims).alias("coords")
    other_aggs = [
        F.min(name).alias(name)
        for name in members.columns
        if name not in ("crowd_id", "coords", "weight")
    ]
    size_aggs = F.sum("weight").alias("weight"), F.count("*").alias("n_sites")
    centers = snapshot(members.groupBy("crowd_id").agg(center, *size_aggs, *other_aggs))
    distance_to_center = hood.metric.distance(F.col("member"), F.col("coords"))
    radii = (
        lookup(members.selectExpr("crowd_id", "coords AS member"), centers, "crowd_id")
        .groupBy("crowd_id")
        .agg(
            F.min(distance_to_center).alias("inner"),
            F.max(distance_to_center).alias("outer"),
        )
    )
    return snapshot(
        extend(centers, radii, "crowd_id").df,
        outer=F.max("outer"),
        fullest=F.max("n_sites"),
    )
