"""Unsupervised log template mining.

Each message's fields are sorted by descending frequency, which puts its constant text first, and the sorted messages
form a prefix tree (Zhang et al., "Syslog Processing for Switch Failure Diagnosis and Prediction in Datacenter
Networks", 2017). Constant words co-occur, so each strongly predicts the next, whereas parameter values don't. A
message is therefore grouped by the deepest node on its path that has enough support and a high conditional probability
given its parent.

The tree is never materialized. Each node is identified by a cumulative hash, and its support is aggregated by hash.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.functions.text import message_fields
from loglode.operators.core.joins import lookup, sparse_lookup
from loglode.operators.core.snapshots import Snapshot, materialize, snapshot


@dataclass(frozen=True)
class TemplateSettings:
    """Support and confidence thresholds for template mining.

    A group is split off only if it has at least ``least_lines`` lines and a fraction ``least_share`` of all lines.
    A field is constant if it appears in at least a fraction ``certainty`` of the lines sharing its more frequent fields.
    """

    least_lines: int = 3
    least_share: float = 0.0005
    certainty: float = 0.9


class Templates(NamedTuple):
    """The template ``catalog`` (``template_id``, ``n_fields``, ``n_lines``, ``template``) and the parsed ``lines``.

    Each line has its ``line_id``, its template's columns, and ``parameters``: its fields where the template is null.
    """

    catalog: DataFrame
    lines: DataFrame


def discover_templates(
    lines: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> Templates:
    """Split each ``line``'s message fields into a template and parameters. A template's ID is its minimum ``line_id``.

    Fields containing a digit are ignored for grouping, but are treated as constant if identical across a group.
    """
    tokenized = lines.select("line_id", message_fields(F.col("line")).alias("fields"))
    messages = snapshot(
        tokenized.withColumn("shape", F.xxhash64(F.size("fields"), _hash_word_fields()))
    )
    min_support = max(
        settings.least_lines, math.ceil(settings.least_share * messages.rows)
    )
    grouped = lookup(
        messages.df,
        _group_shapes(messages.df, min_support, settings.certainty),
        "shape",
    )
    group_templates, catalog = _build_template_catalog(
        grouped, messages.df.drop("shape")
    )
    parameters = F.filter(
        "fields", lambda _, index: F.col("template")[index].isNull()
    ).alias("parameters")
    return Templates(
        catalog,
        lookup(grouped, group_templates, "group").select(
            "line_id", *catalog.columns, parameters
        ),
    )


def _hash_word_fields() -> Column:
    """Hash each digit-free element of ``fields`` together with its position and the field count."""
    hashes = "transform(fields, (field, place) -> if(field RLIKE '[0-9]', NULL, xxhash64(size(fields), place, field)))"
    return F.expr(f"array_compact({hashes})")


def _group_shapes(
    lines: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Assign a ``group`` to each ``shape``, the hash shared by all lines with the same digit-free fields."""
    shapes = snapshot(
        lines.groupBy(
            "shape",
            F.size("fields").alias("n_fields"),
            _hash_word_fields().alias("words"),
        ).count()
    )
    shape_words = shapes.df.select("shape", "count", F.explode("words").alias("word"))
    frequent_words = (
        shape_words.groupBy("word")
        .agg(F.sum("count").alias("uses"))
        .where(F.col("uses") >= min_support)
    )
    path_window = Window.partitionBy("shape").orderBy(F.desc("uses"), "word")
    path_cols = {
        "node": F.bit_xor("word").over(path_window),
        "depth": F.row_number().over(path_window),
    }
    paths = materialize(
        lookup(shape_words, frequent_words, "word").withColumns(path_cols).drop("uses")
    )

    node_support = paths.groupBy("node", F.expr("node ^ word AS parent")).agg(
        F.sum("count").alias("size")
    )
    nodes = snapshot(node_support.where(F.col("size") >= min_support))
    with_parents = lookup(
        nodes.df,
        nodes.derive(nodes.df.selectExpr("node AS parent", "size AS above")),
        "parent",
    )
    confident_nodes = with_parents.where(
        F.col("size") >= min_confidence * F.col("above")
    ).select("node")
    deepest = (
        lookup(paths, confident_nodes, "node")
        .groupBy("shape")
        .agg(F.max_by("node", "depth").alias("node"))
    )
    shape_nodes = shapes.df.join(deepest.hint("merge"), "shape", "left")
    return shape_nodes.select("shape", F.xxhash64("n_fields", "node").alias("group"))


def _build_template_catalog(
    lines: DataFrame, messages: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Return a mapping from ``group`` to catalog row, and the catalog. Groups with identical templates share a row."""
    field_hashes = F.posexplode_outer(
        F.transform("fields", lambda field: F.xxhash64(field))
    ).alias("place", "value")
    agg_exprs = [
        "min(value) = max(value) AS agrees",
        "min(line_id) AS line_id",
        "count(*) AS size",
    ]
    field_stats = (
        lines.select("group", "line_id", field_hashes)
        .groupBy("group", "place")
        .agg(*map(F.expr, agg_exprs))
    )
    constant_mask = F.sort_array(F.collect_list(F.struct("place", "agrees")))[
        "agrees"
    ].alias("agrees")
    group_stats = field_stats.groupBy("group", "line_id", "size").agg(constant_mask)
    first_lines = sparse_lookup(messages, group_stats, "line_id")
    template = F.transform(
        "fields", lambda field, index: F.when(F.col("agrees")[index], field)
    )
    groups = materialize(
        first_lines.select("group", "line_id", "size", template.alias("template"))
    )
    merged = groups.groupBy("template").agg(
        F.min("line_id").alias("template_id"), F.sum("size").alias("n_lines")
    )
    catalog = snapshot(
        merged.select(
            "template_id", F.size("template").alias("n_fields"), "n_lines", "template"
        )
    )
    return (
        snapshot(lookup(groups.select("group", "template"), catalog, "template")),
        catalog.df,
    )
