"""Represent conversations as sequences of turn hashes and fingerprint every prefix after grafting."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.llm.conversations.monoid import SequenceHash
from loglode.operators.core.joins import lookup, shuffled_lookup
from loglode.operators.core.ordering import with_preceding_sum
from loglode.operators.core.snapshots import materialize, snapshot


class Graft(NamedTuple):
    """Rule that replaces a conversation's first ``head`` turns with those of the conversation whose id is ``base``.

    Both fields are expressions over ``conv_id``. Turns are copied from the original, ungrafted base. If the base has
    fewer than ``head`` turns, all of them are copied; if it does not exist, none are.
    """

    base: Column
    head: Column


def with_turn_refs(conversations: DataFrame) -> DataFrame:
    """Drop rows with a null ``conv_id``, fill null role and text with "", and add their SHA-256 as ``turn_ref``."""
    content_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", *content_cols
    ).where("conv_id IS NOT NULL")
    return turns.withColumn(
        "turn_ref", F.expr("unhex(sha2(concat(length(role), ':', role, text), 256))")
    )


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, zero-based position ``place``, ``turn_ref`` and text length ``n_chars``.

    Role and text are only needed to break ties on ``turn``, so the text of all other turns is kept out of the sort.
    """
    turns = with_turn_refs(conversations).withColumn(
        "slot", F.xxhash64("conv_id", "turn")
    )
    duplicate_slots = turns.groupBy("slot").count().where("count > 1")
    derived_exprs = [
        "if(count > 1, (role, text), NULL) AS said",
        "length(text) AS n_chars",
        "1 AS one",
    ]
    projected = lookup(turns, duplicate_slots, "slot", "left").selectExpr(
        "conv_id", "turn", "turn_ref", *derived_exprs
    )
    numbered = with_preceding_sum(
        materialize(projected), ["conv_id"], ["turn", "said"], "one", "place"
    )
    return numbered.select("conv_id", "place", "turn_ref", "n_chars")


def prefixes(turns: DataFrame, graft: Graft, monoid: SequenceHash) -> DataFrame:
    """Return one row per ``conv_id`` and ``depth``, from 0 to the conversation's turn count after grafting.

    Each row has the fingerprints of the prefix (``node``) and its ``parent``, the last turn's ``turn_ref`` and
    ``n_chars``, and the total ``chars`` in the prefix. Each base's head is hashed once, however many conversations
    reuse it, and is then combined with the prefix products of each conversation's remaining turns.
    """
    turn_counts = snapshot(turns.groupBy("conv_id").count(), longest=F.max("count"))
    graft_requests = turn_counts.df.select(
        "conv_id",
        graft.base.cast("long").alias("base"),
        _head_turn_count(graft).alias("wanted"),
    )
    matched_requests = shuffled_lookup(
        graft_requests.where("wanted > 0"), turn_counts.df.toDF("base", "count"), "base"
    )
    resolved_grafts = materialize(
        matched_requests.select(
            "conv_id", "base", F.least("wanted", "count").alias("lent")
        )
    )

    max_head_lengths = resolved_grafts.groupBy(F.col("base").alias("conv_id")).agg(
        F.max("lent").alias("lent")
    )
    heads = (
        lookup(turns, max_head_lengths, "conv_id").where("place < lent").drop("lent")
    )
    suffixes = turns.withColumn(
        "place", F.col("place") - _head_turn_count(graft)
    ).where("place >= 0")
    segments = heads.withColumn("is_head", F.lit(True)).unionByName(
        suffixes.withColumn("is_head", F.lit(False))
    )
    factors = segments.withColumn(
        "factor", monoid.of_item(F.col("turn_ref"), F.col("n_chars"))
    ).drop("n_chars")
    products = monoid.products_before(
        factors, ["conv_id", "is_head"], turn_counts.stats["longest"] or 0
    )

    inclusive_product = monoid.combine(F.col("before"), F.col("factor"))
    base_turns = products.where("is_head").selectExpr(
        "(conv_id AS base, place) AS at", "turn_ref", "before", "factor"
    )
    head_positions = resolved_grafts.selectExpr(
        "*", "explode(sequence(0L, lent - 1)) AS place"
    ).withColumn("at", F.expr("(base, place)"))
    grafted_turns = materialize(shuffled_lookup(head_positions, base_turns, "at"))
    head_products = grafted_turns.where("place = lent - 1").select(
        "conv_id", inclusive_product.alias("head")
    )
    suffix_turns = shuffled_lookup(
        products.where("NOT is_head"), head_products, "conv_id", "left"
    ).withColumn(
        "before", monoid.combine(F.coalesce("head", monoid.identity()), F.col("before"))
    )
    root_cols = {
        "turn_ref": F.lit(b""),
        "before": monoid.identity(),
        "factor": monoid.identity(),
    }
    prefix_dfs = [
        df.select("conv_id", *root_cols)
        for df in (turn_counts.df.withColumns(root_cols), grafted_turns, suffix_turns)
    ]
    return (
        prefix_dfs[0]
        .union(prefix_dfs[1])
        .union(prefix_dfs[2])
        .withColumn("through", inclusive_product)
        .select(
            "conv_id",
            F.col("through.items").alias("depth"),
            monoid.fingerprint(F.col("through")).alias("node"),
            F.when(
                F.col("through.items") > 0, monoid.fingerprint(F.col("before"))
            ).alias("parent"),
            "turn_ref",
            F.col("factor.size").alias("n_chars"),
            F.col("through.size").alias("chars"),
        )
    )


def _head_turn_count(graft: Graft) -> Column:
    return F.greatest(graft.head.cast("long"), F.lit(0))
