"""Silhouette scores for density-based clusters, using squared distances.

The mean squared distance from a point to a cluster is the squared distance to its centroid plus the cluster's variance.
Appending the standard deviation to each centroid as an extra dimension turns that sum into a plain squared distance.
Finding a point's nearest other cluster (``rival_id``) is then a nearest-neighbor search, which avoids comparing all
point-point or point-cluster pairs. Points in a cluster mostly share a few neighboring clusters, so one search per
cluster replaces nearly all per-point searches.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template
from loglode.functions.metrics import squared_distance
from loglode.operators.clustering.dbscan import NOISE, DbscanModel
from loglode.operators.core.joins import extend, lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.spatial.grid import TOLERANCE_FACTOR
from loglode.operators.wide.nearest_join import nearest_join

# Silhouettes below this magnitude are treated as rounding error.
_TOLERANCE = 1e-6

_SHORTLIST_SIZE = 12


def silhouettes(model: DbscanModel) -> DataFrame:
    """Return the clustered points with ``cluster_id``, ``own``, ``rival_id``, ``rival`` and ``silhouette``.

    ``own`` is the mean squared distance to the other points in the same cluster, and ``rival`` is the lowest such mean
    over the other clusters. The silhouette is ``(rival - own) / max(rival, own)``, or 0 for a single-point cluster.
    Both ``rival`` and ``silhouette`` are null if there is no other cluster.
    """
    members_df = model.sites.df.where(F.col("cluster_id") != NOISE)
    dims = model.sites.dims
    # Clamp the mean, since rounding can shift it off a value that all members share.
    mean_template = "greatest(min(coords[{i}]), least(max(coords[{i}]), sum(coords[{i}] * weight) / sum(weight)))"
    aggregates = F.sum("weight").alias("size"), array_from_template(
        mean_template, dims
    ).alias("centroid")
    centroids = snapshot(members_df.groupBy("cluster_id").agg(*aggregates))
    sq_distance = squared_distance(F.col("coords"), F.col("centroid"), dims)
    member_sites = snapshot(
        lookup(members_df, centroids, "cluster_id")
        .withColumn("offset", sq_distance)
        .drop("centroid")
    )
    variances_df = member_sites.df.groupBy("cluster_id").agg(
        F.expr("sum(weight * offset) / sum(weight) AS variance")
    )
    clusters = snapshot(extend(centroids, variances_df, "cluster_id").df)

    intra_distance = F.zeroifnull(
        F.try_divide(F.expr("size * (offset + variance)"), F.col("size") - 1)
    )
    raw_score = F.try_divide(
        F.col("rival") - intra_distance, F.greatest("rival", intra_distance)
    )
    is_significant = (F.col("size") > 1) & (F.abs(raw_score) >= _TOLERANCE)
    silhouette = (
        F.when(is_significant, raw_score)
        .when(F.col("rival").isNotNull(), 0.0)
        .alias("silhouette")
    )
    enriched_df = lookup(
        _with_nearest_other_cluster(member_sites, clusters, dims),
        clusters.select("cluster_id", "variance"),
        "cluster_id",
    )
    scored_df = enriched_df.select(
        "coords",
        "cluster_id",
        intra_distance.alias("own"),
        "rival_id",
        "rival",
        silhouette,
    )
    return lookup(model.training, scored_df, "coords")


def mean_silhouettes(scored_df: DataFrame) -> DataFrame:
    """Return ``n_points`` and the mean ``silhouette`` per cluster, plus an overall row with a null ``cluster_id``."""
    means_df = scored_df.rollup("cluster_id").agg(
        F.count("*").alias("n_points"), F.avg("silhouette").alias("silhouette")
    )
    return means_df.orderBy("cluster_id")


def _with_nearest_other_cluster(
    member_sites: Snapshot, clusters: Snapshot, dims: int
) -> DataFrame:
    """Add each site's nearest other cluster (``rival_id``) and the mean squared distance to it (``rival``).

    A shortlist's ``horizon`` is a lower bound on the distance from the centroid to any cluster not on the list. A site
    falls back to its own search only if the triangle inequality can't rule out those clusters.
    """
    augmented_centroids = clusters.select(
        F.expr("cluster_id AS site_id"),
        F.expr("centroid || array(sqrt(variance)) AS coords"),
    )

    def score_candidate(candidate: Column) -> Column:
        sq_distance = (
            squared_distance(F.col("coords"), candidate["centroid"], dims)
            + candidate["lift"] * candidate["lift"]
        )
        return F.struct(
            sq_distance.alias("rival"), candidate["near_site_id"].alias("rival_id")
        )

    shortlisted_df = lookup(
        member_sites.df,
        _build_shortlists(clusters, augmented_centroids),
        "cluster_id",
        "left",
    )
    best_match_df = shortlisted_df.withColumn(
        "best", F.array_min(F.transform("shortlist", score_candidate))
    )
    needs_search = (
        (F.sqrt("best.rival") + F.sqrt("offset")) * TOLERANCE_FACTOR >= F.col("horizon")
    ).alias("is_unsure")
    flagged = snapshot(
        best_match_df.select(*member_sites.df.columns, "best", needs_search),
        unsure=F.count_if("is_unsure"),
    )
    sites_df = flagged.df
    if num_unresolved := flagged.stats["unsure"]:
        unresolved = replace(
            flagged.where("is_unsure"),
            rows=num_unresolved,
            size=flagged.size * num_unresolved // flagged.rows,
        )
        nearest_df = nearest_join(
            _to_probes(unresolved, "site_id", "coords"), augmented_centroids
        )
        nearest_df = nearest_df.selectExpr(
            "site_id", "struct(sq_distance AS rival, near_site_id AS rival_id) AS found"
        )
        sites_df = lookup(sites_df, nearest_df, "site_id", "left").withColumn(
            "best", F.coalesce("found", "best")
        )
    return sites_df.select(*member_sites.df.columns, "best.*")


def _build_shortlists(clusters: Snapshot, augmented_centroids: Snapshot) -> DataFrame:
    """For each ``cluster_id``, return a ``shortlist`` of the nearest other clusters and its ``horizon`` bound."""
    nearest_df = materialize(
        nearest_join(
            _to_probes(clusters, "cluster_id", "centroid"),
            augmented_centroids,
            _SHORTLIST_SIZE,
        )
    )
    candidates = clusters.select(
        F.expr("cluster_id AS near_site_id"),
        "centroid",
        F.expr("sqrt(variance) AS lift"),
    )
    neighbors_df = lookup(nearest_df, candidates, "near_site_id")
    return neighbors_df.groupBy(F.col("site_id").alias("cluster_id")).agg(
        F.collect_list(F.struct("near_site_id", "centroid", "lift")).alias("shortlist"),
        F.expr(
            f"if(count(*) < {_SHORTLIST_SIZE}, double('inf'), sqrt(max(sq_distance))) AS horizon"
        ),
    )


def _to_probes(table: Snapshot, site_id: str, coords: str) -> Snapshot:
    columns = (
        f"{site_id} AS site_id",
        f"{coords} || array(0D) AS coords",
        "cluster_id AS except_id",
    )
    return table.select(*map(F.expr, columns))
