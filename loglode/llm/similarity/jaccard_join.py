"""Self-join a corpus on the Jaccard similarity of word n-grams.

Exact duplicates are collapsed first, so every distinct text is one *node*. Nodes whose signatures match in an LSH band
share a bucket, and buckets with the same minimum node form a bucket group (the ``home`` column). No text is shuffled up
to this point. Each text is then shuffled once per bucket group, rather than once per band or pair. Large groups first
go through a prefix filter, which drops most of their texts or splits them. Groups that are still large are divided into
blocks, and each pair of blocks forms a *tile* of bounded size. Candidate pairs exist only within a tile's task.

Words are split on ASCII whitespace. A text with fewer words than an n-gram counts as a single n-gram. Null texts and
texts without words never match.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.llm.common.batches import split_batches, rebatch_by_group
from loglode.llm.common.documents import doc_id, text, row_struct
from loglode.llm.common.words import WORD_PATTERN
from loglode.llm.similarity.minhash import JaccardSettings, minhash_signatures
from loglode.llm.similarity.prefix_filter import find_prefix_families
from loglode.llm.similarity.tiles import BOTH, LEFT, RIGHT, Links, find_tile_links
from loglode.operators.core.components import label_components, compute_star_edges
from loglode.operators.core.joins import lookup, shuffled_lookup, sparse_lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot
from loglode.operators.core.workspace import Workspace

_SIGNATURE_BATCH_BYTES = 1 << 18
_TILE_BATCH_BYTES = 1 << 20

# Every text counts as at least this many bytes of a block, which bounds a tile's pair count as well as its size.
_MIN_TEXT_BYTES = 4096

# Up to this many blocks, replicating a bucket group's texts to all its tiles is cheaper than prefix filtering.
_MAX_UNFILTERED_BLOCKS = 2


def find_similar_pairs(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each similar pair of distinct texts once: ``left_id``, ``right_id`` and their exact ``similarity``.

    Each distinct text is identified by its minimum ``doc_id``.
    """

    def to_id_pairs(tiles: pa.RecordBatch, links: Links) -> pa.RecordBatch:
        ids = tiles["first_id"]
        return pa.record_batch(
            {
                "a": ids.take(links.left),
                "b": ids.take(links.right),
                "similarity": links.similarity,
            }
        )

    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        tiles = _assign_tiles(
            docs,
            workspace.store(_build_nodes(docs, settings)),
            settings,
            block_bytes,
            workspace,
        )
        pairs = _search(
            tiles, settings, to_id_pairs, "a long, b long, similarity double"
        )
        return materialize(
            pairs.selectExpr(
                "if(b < a, b, a) AS left_id",
                "if(b < a, a, b) AS right_id",
                "similarity",
            )
        )


def near_duplicate_classes(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id``, ``n_links`` and ``class_size``.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact copies and duplicate rows. A
    class is a connected component of the similarity graph. Its id is its minimum ``doc_id``, which is null only if all
    its ids are null.

    A null or empty text forms a singleton class, and long texts are compared in full. Other columns are ignored, and
    empty input returns no rows.
    """
    rows = docs.select(doc_id(), _digest(text()))
    return shuffled_lookup(
        rows, _find_linked_texts(docs, settings, block_bytes).df, "digest", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Keep exactly one row per class of ``near_duplicate_classes``: a row with the class's id, with all its columns."""
    linked = _find_linked_texts(docs, settings, block_bytes)
    rows = docs.select(doc_id(), _digest(text()), row_struct())
    singletons = sparse_lookup(rows, linked.select("digest"), "digest", "left_anti")
    representatives = sparse_lookup(
        rows, linked.where("is_first").select("digest", "class_id"), "digest"
    )
    return singletons.select("row.*").union(
        representatives.where("doc_id <=> class_id")
        .dropDuplicates(["digest"])
        .select("row.*")
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256)).substr(1, 16).alias("digest")


def _find_linked_texts(
    docs: DataFrame, settings: JaccardSettings, block_bytes: int
) -> Snapshot:
    """Return the class and link count per ``digest``, for texts that have an exact or near duplicate."""
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        nodes = workspace.store(_build_nodes(docs, settings))
        tiles = _assign_tiles(docs, nodes, settings, block_bytes, workspace)
        star_edges = workspace.store(
            _search(
                tiles, settings, _summarize_links, "src long, dst long, partners long"
            )
        )
        components = label_components(star_edges).withColumnRenamed("node_id", "node")
        neighbor_counts = star_edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("partners").alias("partners")
        )
        linked = workspace.store(
            nodes.join(components.join(neighbor_counts, "node"), "node", "left")
            .withColumns(
                {
                    "component_id": F.coalesce("component_id", "node"),
                    "partners": F.zeroifnull("partners"),
                }
            )
            .selectExpr(
                "digest",
                "first_id",
                "copies",
                "component_id",
                "partners + copies - 1 AS n_links",
            )
            .where("n_links > 0")
        )
        representative = F.min(
            F.struct(F.col("first_id").isNull().alias("is_last"), "first_id", "digest")
        ).alias("first")
        classes = linked.groupBy("component_id").agg(
            representative, F.sum("copies").alias("class_size")
        )
        output_columns = [
            "digest",
            "n_links",
            "first.first_id AS class_id",
            "class_size",
            "first.digest = digest AS is_first",
        ]
        return snapshot(
            lookup(linked, classes, "component_id").selectExpr(*output_columns)
        )


def _build_nodes(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the ``digest``, ``signature``, number of ``copies`` and minimum id of each distinct non-blank text."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
            signatures = [
                row.tobytes() for row in minhash_signatures(batch["text"], settings)
            ]
            yield batch.drop_columns("text").append_column(
                "signature", pa.array(signatures, pa.binary())
            )

    non_blank = docs.select(doc_id(), text()).where(F.col("text").rlike(WORD_PATTERN))
    with_digests = non_blank.select(
        "*", _digest(F.col("text")), F.octet_length("text").alias("n_bytes")
    )
    with_signatures = with_digests.mapInArrow(
        compute_signatures, "doc_id long, digest binary, n_bytes int, signature binary"
    )
    aggregations = F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    distinct_texts = with_signatures.groupBy("digest", "n_bytes", "signature").agg(
        *aggregations
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _assign_tiles(
    docs: DataFrame,
    nodes: DataFrame,
    settings: JaccardSettings,
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per node and ``tile``, with its ``side`` and its ``bands`` bitmask for the tile's bucket group."""
    memberships = workspace.store(
        _build_memberships(nodes, settings, block_bytes, workspace)
    )
    candidate_nodes = nodes.join(memberships.hint("merge"), "node", "left_semi")
    texts = sparse_lookup(
        docs.select(_digest(text()), text()),
        candidate_nodes.select("digest"),
        "digest",
        "left_semi",
    )
    candidates = workspace.store(
        candidate_nodes.join(texts.dropDuplicates(["digest"]).hint("merge"), "digest")
    )

    group_sizes = memberships.groupBy("home").agg(F.sum("fill").alias("fill"))
    large_groups = snapshot(
        group_sizes.where(F.col("fill") > _MAX_UNFILTERED_BLOCKS).select("home")
    )
    retained_members = lookup(
        memberships, large_groups, "home", "left_anti"
    ).withColumn("is_active", F.lit(True))
    if large_groups.rows:
        large_group_members = lookup(memberships, large_groups, "home", "left_semi")
        families = find_prefix_families(
            candidates.join(large_group_members.hint("merge"), "node", "left_semi"),
            settings,
        )
        regrouped = large_group_members.join(families.hint("merge"), "node").withColumn(
            "home", F.xxhash64("home", "family")
        )
        retained_members = workspace.store(
            retained_members.unionByName(regrouped.drop("family"))
        )
    tiles_by_node = (
        _in_tiles(retained_members)
        .groupBy("node")
        .agg(F.collect_list(F.struct("tile", "side", "bands")).alias("tiles"))
    )
    assigned = candidates.join(tiles_by_node.hint("merge"), "node")
    return assigned.select(
        F.inline("tiles"), "node", "first_id", "copies", "signature", "text"
    )


def _build_memberships(
    nodes: DataFrame, settings: JaccardSettings, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return one row per ``node`` and bucket group, with its ``bands`` bitmask and fraction of a block (``fill``)."""
    band_bytes = 4 * settings.band_hashes
    banded = nodes.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1))).alias("band")
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = banded.select("node", "n_bytes", "band", bucket.alias("bucket"))
    bucket_groups = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("home"), F.count("*").alias("size"))
        .where("size > 1")
    )
    block_fraction = F.expr(
        f"least(greatest(n_bytes, {_MIN_TEXT_BYTES}) / {block_bytes}, 1) AS fill"
    )
    with_groups = shuffled_lookup(
        banded, workspace.store(bucket_groups.drop("size")), "bucket"
    )
    return with_groups.groupBy("node", "home", block_fraction).agg(
        F.expr("bit_or(shiftleft(1L, band)) AS bands")
    )


def _in_tiles(memberships: DataFrame) -> DataFrame:
    """Assign members to tiles. A group's active blocks come first and pair with all blocks; passive ones only with active."""
    count_exprs = (
        F.expr(f"ceil(sum(if(is_active = {is_active}, fill, 0)))")
        for is_active in (True, False)
    )
    block_counts = (
        memberships.groupBy("home")
        .agg(*count_exprs)
        .toDF("home", "active", "passive")
        .where("active != 1 OR passive > 0")
    )
    with_counts = (
        lookup(memberships, block_counts, "home", "left")
        .fillna({"active": 1, "passive": 0})
        .where("active > 0")
    )
    own_block = F.expr(
        "if(is_active, pmod(xxhash64(node), active), active + pmod(xxhash64(node), passive))"
    )
    block_pairs = with_counts.selectExpr(
        "*", "explode(sequence(0L, active + if(is_active, passive, 0) - 1)) AS other"
    )
    other_block = F.col("other")
    tile = F.xxhash64(
        "home", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    side = (
        F.when(own_block == other_block, BOTH)
        .when(own_block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return block_pairs.select("node", tile.alias("tile"), side.alias("side"), "bands")


def _search(
    tiles: DataFrame,
    settings: JaccardSettings,
    report: Callable[[pa.RecordBatch, Links], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Find the similar pairs in each batch of tiles and convert them to output rows with ``report``."""

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            batches, "tile", "text", _TILE_BATCH_BYTES, _MIN_TEXT_BYTES
        ):
            yield report(batch, find_tile_links(batch, settings))

    # Cost scales with the number of pairs rather than bytes, so Spark must not coalesce partitions that look small.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(search_tiles, schema)
    )


def _summarize_links(tiles: pa.RecordBatch, links: Links) -> pa.RecordBatch:
    """Reduce links to one row per node: a star edge to its local root, and its count of directly linked documents."""
    rows = np.stack([links.left, links.right])
    endpoints = tiles["node"].to_numpy()[rows]
    star_edges = compute_star_edges(endpoints, level=0)
    neighbor_counts = np.zeros(star_edges.num_rows, np.int64)
    np.add.at(
        neighbor_counts,
        np.searchsorted(star_edges["node"].to_numpy(), endpoints.ravel()),
        tiles["copies"].to_numpy()[rows[::-1]].ravel(),
    )
    return pa.record_batch(
        {
            "src": star_edges["node"],
            "dst": star_edges["root"],
            "partners": neighbor_counts,
        }
    )
