"""Connected components by iterative local contraction.

Each task runs union-find on its own chunks of the edges. A node that is assigned different roots in different
chunks links those roots, which yields a much smaller graph, and the process repeats until no such links remain.
Roots are chosen by a hash that changes at each level, so the graph shrinks by a constant factor regardless of
its topology or node ids (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.session import EDGES_PER_TASK


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node_id`` found in ``src_id`` or ``dst_id``, with its ``component_id`` and component ``size``.

    A link with one null endpoint contributes only its non-null node.
    """
    edges = links.selectExpr(
        "coalesce(src_id, dst_id) AS src", "coalesce(dst_id, src_id) AS dst"
    ).dropna()
    nodes = materialize(label_components(edges))
    component_sizes = nodes.groupBy("component_id").agg(F.count("*").alias("size"))
    return lookup(nodes, component_sizes, "component_id").select(
        "node_id", "component_id", "size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node_id`` of the undirected ``src``-``dst`` edges with its smallest reachable id, ``component_id``."""
    edges_per_task = EDGES_PER_TASK.of(edges)
    star_edges = snapshot(
        _contract_edges(edges.selectExpr("bigint(src)", "bigint(dst)"), edges_per_task)
    )
    if star_edges.rows <= edges_per_task:
        return _roots(star_edges, edges_per_task, level=0).toDF(
            "node_id", "component_id"
        )
    roots = materialize(_merge_roots(star_edges.df, edges_per_task, level=0))
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    return lookup(roots, component_ids, "root").selectExpr(
        "node AS node_id", "component_id"
    )


def _roots(edges: Snapshot, edges_per_task: int, level: int) -> DataFrame:
    """Map each ``node`` to its component's ``root``, which is the smallest node id if all edges fit in one chunk."""
    if edges.rows <= edges_per_task:
        return _contract_edges(edges.df.coalesce(1), edges_per_task)
    # Co-locating a node's edges only speeds up convergence, so Spark is free to split a high-degree node's partition.
    # Sorting keeps the chunks deterministic if a task is retried.
    symmetric_edges = edges.df.union(edges.df.select("root", "node"))
    edges_by_node = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
        "node", "root"
    )
    return _merge_roots(
        _contract_edges(edges_by_node, edges_per_task, level), edges_per_task, level
    )


def _merge_roots(star_edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    """Resolve conflicting roots from different chunks by recursing on the smaller graph that links those roots."""
    # A node has at most one row per chunk, which bounds the window size even for a high-degree node.
    chosen_root = F.min_by("root", F.xxhash64("root", F.lit(level))).over(
        Window.partitionBy("node")
    )
    candidates = materialize(
        star_edges.repartition("node").distinct().withColumn("parent", chosen_root)
    )
    root_edges = snapshot(
        candidates.where("root != parent")
        .selectExpr("root AS node", "parent AS root")
        .distinct()
    )
    parents = candidates.where("root = parent").select("node", "parent")
    parent_roots = _roots(root_edges, edges_per_task, level + 1).withColumnRenamed(
        "node", "parent"
    )
    return lookup(parents, parent_roots, "parent", "left").select(
        "node", F.coalesce("root", "parent").alias("root")
    )


def _contract_edges(edges: DataFrame, edges_per_task: int, level: int = 0) -> DataFrame:
    """Contract each chunk of about ``edges_per_task`` edges into one edge from each of its nodes to that node's root."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += batch.num_rows
            if num_edges > edges_per_task:
                yield compute_star_edges(np.hstack(chunk), level)
                chunk, num_edges = [], 0
        if num_edges:
            yield compute_star_edges(np.hstack(chunk), level)

    return edges.mapInArrow(contract_partition, "node long, root long")


def compute_star_edges(endpoints: np.ndarray, level: int) -> pa.RecordBatch:
    """Run union-find on a 2-by-n edge array. Each root is the minimum node: by id at level 0, by hash otherwise."""
    codes, nodes = pd.factorize(endpoints.ravel())
    order = np.argsort(pd.util.hash_array(nodes ^ level) if level else nodes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    src, dst = rank[codes].reshape(2, -1)
    parent = np.arange(len(order))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return pa.record_batch({"node": nodes[order], "root": nodes[order[parent]]})
