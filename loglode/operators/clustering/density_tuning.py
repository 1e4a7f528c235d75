"""Parameter tuning for density-based clustering."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.metrics import MetricLike
from loglode.operators.core.components import label_components
from loglode.operators.core.joins import extend
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.spatial.crowds import Crowds
from loglode.operators.spatial.nearest import core_distances
from loglode.operators.spatial.neighborhood import Neighborhood
from loglode.operators.spatial.sites import Sites

_MAX_SETTINGS = 63
_QUANTILE_ACCURACY = 1000
_SUMMARY_COLUMNS = ("n_clusters", "n_core", "n_border", "n_noise", "largest_core")


def core_distance_quantiles(
    points: DataFrame,
    min_pts: int,
    percents: Sequence[int],
    metric: MetricLike = "euclidean",
) -> DataFrame:
    """For each ``percent``, return the ``eps`` at which that percentage of all ``n_points`` would be core points.

    Core distances are exact, but the quantiles are approximated with a mergeable sketch to avoid a sort.
    """
    quantiles = F.percentile_approx(
        "core_distance", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        core_distances(points, min_pts, metric)
        .agg(quantiles.alias("eps"), F.count("*").alias("n_points"))
        .select(
            F.inline(F.arrays_zip(F.lit(list(percents)), "eps")).alias(
                "percent", "eps"
            ),
            "n_points",
        )
    )


def sweep_dbscan_params(
    points: DataFrame,
    eps_values: Sequence[float],
    min_pts_values: Sequence[int],
    metric: MetricLike = "euclidean",
) -> DataFrame:
    """Summarize the DBSCAN result for every combination of ``eps_values`` and ``min_pts_values``.

    Each row holds ``n_clusters``, the core, border and noise counts, and ``largest_core``, the highest number of core
    points in any cluster. All settings share the same joins, run at the largest ``eps``, and a single
    connected-components run.
    """
    param_grid = _ParamGrid(list(product(eps_values, min_pts_values)))
    sites = Sites.of(points)
    # Space the ids so that each (site, setting) pair gets a unique graph node id.
    reindexed_df = sites.df.withColumn(
        "site_id", F.monotonically_increasing_id() * len(param_grid.pairs)
    )
    neighborhood = Neighborhood(
        sites.derive(materialize(reindexed_df)), max(eps_values), metric
    )
    crowds = Crowds.find(neighborhood, max(min_pts_values), diameter=min(eps_values))
    marked_sites = _mark_core_sites(crowds, param_grid)
    return (
        points.sparkSession.createDataFrame(param_grid.to_arrow())
        .join(
            _compute_cluster_stats(crowds, marked_sites, param_grid), "setting", "left"
        )
        .join(
            _compute_role_counts(neighborhood, marked_sites, param_grid),
            "setting",
            "left",
        )
        .select(
            "eps",
            "min_pts",
            *(F.zeroifnull(name).alias(name) for name in _SUMMARY_COLUMNS),
        )
    )


@dataclass(frozen=True)
class _ParamGrid:
    """A grid of ``(eps, min_pts)`` settings. Bitmasks over it have one bit per setting, set where a condition holds."""

    pairs: list[tuple[float, int]]

    def __post_init__(self):
        if not 0 < len(self.pairs) <= _MAX_SETTINGS:
            raise ValueError(
                f"A sweep takes 1 to {_MAX_SETTINGS} settings, not {len(self.pairs)}."
            )

    @property
    def all(self) -> int:
        return (1 << len(self.pairs)) - 1

    def with_radius(self, radius: float) -> int:
        return sum(1 << bit for bit, (eps, _) in enumerate(self.pairs) if eps == radius)

    def mask(self, condition: str) -> Column:
        """Build the bitmask of a SQL condition, substituting each setting's ``{eps}`` and ``{min_pts}``."""
        predicates = (
            condition.format(eps=f"{float(eps)!r}D", min_pts=int(min_pts))
            for eps, min_pts in self.pairs
        )
        return F.expr(
            " + ".join(
                f"if({predicate}, {1 << bit}L, 0L)"
                for bit, predicate in enumerate(predicates)
            )
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``setting``."""
        return df.withColumn(
            "setting", F.explode(F.sequence(F.lit(0), F.lit(len(self.pairs) - 1)))
        )

    def to_arrow(self) -> pa.Table:
        eps_values, min_pts_values = zip(*self.pairs)
        return pa.table(
            {
                "setting": range(len(self.pairs)),
                "eps": eps_values,
                "min_pts": min_pts_values,
            }
        )


def _mark_core_sites(crowds: Crowds, param_grid: _ParamGrid) -> Snapshot:
    """Add each site's graph ``node`` and ``core`` bitmask. Sites in a crowd (dense group) are core in every setting."""
    core_mask = param_grid.mask(
        "sum(if(distance <= {eps}, near_weight, 0)) >= {min_pts}"
    ).alias("core")
    masks_df = (
        crowds.hood.pairs(crowds.loose.spread("site_id"), crowds.sites)
        .groupBy("site_id")
        .agg(core_mask)
    )
    columns = {
        "core": F.coalesce("core", F.lit(param_grid.all)),
        "node": F.coalesce("crowd_id", "site_id"),
    }
    return snapshot(extend(crowds.sites, masks_df, "site_id").df.withColumns(columns))


def _compute_cluster_stats(
    crowds: Crowds, marked_sites: Snapshot, param_grid: _ParamGrid
) -> DataFrame:
    core_sites = marked_sites.where("core != 0")
    links_df = (
        crowds.hood.pairs(
            core_sites.where("crowd_id IS NULL").spread("site_id"), core_sites
        )
        .where("node <= near_node OR near_crowd_id IS NOT NULL")
        .withColumn("in_reach", param_grid.mask("distance <= {eps}"))
        .selectExpr("node", "near_node", "core & near_core & in_reach AS linked")
    )
    if crowds.balls is not None:
        links_df = links_df.distinct()
        for radius in {eps for eps, _ in param_grid.pairs}:
            links_df = links_df.union(
                crowds.links(radius).withColumn(
                    "linked", F.lit(param_grid.with_radius(radius))
                )
            )
    edges_df = param_grid.repeat(links_df).where("getbit(linked, setting) = 1")
    components_df = label_components(
        edges_df.selectExpr("node + setting AS src", "near_node + setting AS dst")
    )
    node_weights_df = (
        param_grid.repeat(
            core_sites.df.groupBy("node", "core").agg(F.sum("weight").alias("weight"))
        )
        .where("getbit(core, setting) = 1")
        .selectExpr("node + setting AS node_id", "setting", "weight")
    )
    return (
        components_df.join(node_weights_df, "node_id")
        .groupBy("setting", "component_id")
        .agg(F.sum("weight").alias("size"))
        .groupBy("setting")
        .agg(F.count("*").alias("n_clusters"), F.max("size").alias("largest_core"))
    )


def _compute_role_counts(
    neighborhood: Neighborhood, marked_sites: Snapshot, param_grid: _ParamGrid
) -> DataFrame:
    near_core_df = (
        neighborhood.pairs(
            marked_sites.where(F.col("core") != param_grid.all).spread("site_id"),
            marked_sites.where("core != 0"),
        )
        .withColumn("in_reach", param_grid.mask("distance <= {eps}"))
        .groupBy("site_id")
        .agg(F.expr("bit_or(near_core & in_reach) AS beside_core"))
    )
    role = (
        F.when(F.getbit("core", "setting") == 1, "core")
        .when(F.getbit("beside_core", "setting") == 1, "border")
        .otherwise("noise")
    )
    counts = [
        F.sum(F.when(role == name, F.col("weight"))).alias(f"n_{name}")
        for name in ("core", "border", "noise")
    ]
    return (
        param_grid.repeat(extend(marked_sites, near_core_df, "site_id").df)
        .groupBy("setting")
        .agg(*counts)
    )
