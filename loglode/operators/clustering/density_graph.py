"""The three joins of density-based clustering: count neighbors, connect core sites and assign border sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.components import label_components
from loglode.operators.core.joins import extend, lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.spatial.crowds import Crowds
from loglode.operators.spatial.neighborhood import Neighborhood


def assign_cluster_roots(
    neighborhood: Neighborhood, min_pts: int, with_borders: bool
) -> DataFrame:
    """Add ``n_neighbors``, ``is_core`` and ``root``: the smallest core ``site_id`` of the cluster, null for noise.

    In an incremental update, existing core sites carry their previous root as ``known_root``. They remain
    core and connected, so their neighbor counts and searches are skipped.
    """
    if neighborhood.isolated:
        is_core = F.col("weight") >= min_pts
        root = F.when(is_core, F.col("site_id"))
        return neighborhood.sites.df.withColumns(
            {"n_neighbors": F.col("weight"), "is_core": is_core, "root": root}
        )

    dense_groups = Crowds.find(neighborhood, min_pts)
    marked_sites = _mark_core_sites(dense_groups, min_pts)
    core_sites = marked_sites.where("is_core")
    roots = marked_sites.derive(
        label_components(_build_core_edges(dense_groups, core_sites)).toDF(
            "node", "root"
        )
    )
    with_roots = snapshot(
        lookup(marked_sites.df, roots, "node", "left").drop(
            "crowd_id", "known_root", "node"
        )
    )
    return (
        _assign_border_sites(neighborhood, with_roots)
        if with_borders
        else with_roots.df
    )


def _mark_core_sites(dense_groups: Crowds, min_pts: int) -> Snapshot:
    """Add ``n_neighbors``, ``is_core`` and ``node``: the graph node ID of the site or its dense group."""
    sites = dense_groups.sites
    if "known_root" not in sites.df.columns:
        sites = sites.select("*", F.expr("bigint(NULL) AS known_root"))
    sites_to_count = sites.where("crowd_id IS NULL AND known_root IS NULL")
    counts = (
        dense_groups.hood.pairs(sites_to_count, sites)
        .groupBy("site_id")
        .agg(F.sum("near_weight").alias("n_neighbors"))
    )
    columns = {
        "is_core": F.isnull("n_neighbors") | (F.col("n_neighbors") >= min_pts),
        "node": F.coalesce("crowd_id", "site_id"),
    }
    return snapshot(extend(sites, counts, "site_id").df.withColumns(columns))


def _build_core_edges(dense_groups: Crowds, core_sites: Snapshot) -> DataFrame:
    """Build the edges between the nodes of neighboring core sites.

    Only sites outside dense groups are used as queries, which keeps the number of pairs linear. The edges keep the
    join's partitioning, so nearby edges are co-located and contract to a much smaller set.
    """
    neighborhood = dense_groups.hood
    edge_columns = ("node AS src", "near_node AS dst")
    query_sites = core_sites.where("crowd_id IS NULL AND known_root IS NULL")
    dedup_condition = (
        "node <= near_node OR near_crowd_id IS NOT NULL OR near_known_root IS NOT NULL"
    )
    edges = (
        neighborhood.pairs(query_sites, core_sites)
        .where(dedup_condition)
        .selectExpr(*edge_columns)
    )
    if dense_groups.balls is not None:
        edges = edges.union(dense_groups.links(neighborhood.radius))
    if "known_root" in dense_groups.sites.df.columns:
        known_cores = core_sites.df.where("known_root IS NOT NULL")
        edges = edges.union(known_cores.select("node", "known_root"))
        if dense_groups.balls is not None:
            new_dense_cores = core_sites.where(
                "crowd_id IS NOT NULL AND known_root IS NULL"
            )
            edges = edges.union(
                neighborhood.pairs(
                    known_cores.where("crowd_id IS NULL"), new_dense_cores
                ).selectExpr(*edge_columns)
            )
    return edges


def _assign_border_sites(neighborhood: Neighborhood, sites: Snapshot) -> DataFrame:
    """Assign each non-core site the lowest root among its core neighbors. Non-core sites have only a few neighbors."""
    is_border_candidate = F.expr("NOT is_core AND n_neighbors > weight")
    candidates = sites.derive(sites.df.where(is_border_candidate).drop("root"))
    core_neighbors = neighborhood.pairs(candidates, sites.where("is_core"))
    min_roots = core_neighbors.groupBy("site_id").agg(F.min("near_root").alias("root"))
    return sites.df.where(~is_border_candidate).unionByName(
        materialize(extend(candidates, min_roots, "site_id").df)
    )
