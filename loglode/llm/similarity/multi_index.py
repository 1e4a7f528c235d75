"""Find all pairs of 64-bit fingerprints within a small Hamming distance, using multi-index hashing.

Fingerprints are split into enough segments that any matching pair differs by at most one bit in some segment. Each
segment has a hash table, which a fingerprint probes with the radius-1 Hamming ball around its value (Norouzi, Punjani
and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Oversized buckets are never scanned. Their remaining bits are split and indexed recursively until every bucket is small.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.joins import lookup, shuffled_lookup
from loglode.operators.core.snapshots import materialize, snapshot

BUCKET_SIZE = 256

_BIT_MASKS = np.int64(1) << np.arange(64)


def find_hamming_matches(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return rows of a ``fingerprint`` and up to ``bucket_size`` ``matches`` within Hamming distance ``radius``.

    Input ``fingerprint`` values must be unique. Every matching pair is listed at least once, under either fingerprint.
    """
    if radius < 0 or bucket_size < 2 ** (radius // 2):
        raise ValueError(
            "The radius can't be negative, and a bucket must hold 2 ** (radius // 2) fingerprints."
        )
    return reduce(DataFrame.union, _matches_by_level(fingerprints, radius, bucket_size))


def _matches_by_level(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the matches per index level. A query looks up fingerprints equal to its ``target`` on its ``mask`` bits."""
    n_segments = radius // 2 + 1
    queries, masks = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS target", "0L AS mask"
    ), {0}
    while True:
        segments = {mask: _split_unmasked_bits(mask, n_segments) for mask in masks}
        segment_queries = queries.withColumn(
            "segment", F.explode(_lookup_by_mask(segments))
        )
        entries = (
            _with_bucket(segment_queries.where("target = fingerprint"))
            .select("bucket", "fingerprint")
            .distinct()
        )
        probes = _with_bucket(
            segment_queries.withColumn(
                "target", F.explode(_hamming_ball(spare_bits=radius - n_segments))
            )
        )
        oversized_buckets = snapshot(
            entries.groupBy("bucket")
            .count()
            .where(F.col("count") > bucket_size)
            .select("bucket")
        )
        small_bucket_entries = lookup(entries, oversized_buckets, "bucket", "left_anti")
        hash_table = small_bucket_entries.groupBy("bucket").agg(
            F.collect_list("fingerprint").alias("entries")
        )
        yield _verify_matches(
            shuffled_lookup(probes.drop("mask"), hash_table, "bucket"), radius
        )
        if not oversized_buckets.rows:
            return
        queries = materialize(
            lookup(probes, oversized_buckets, "bucket", "left_semi")
            .drop("bucket")
            .distinct()
        )
        masks = {mask | segment for mask in masks for segment in segments[mask]}


def _split_unmasked_bits(mask: int, n_segments: int) -> list[int]:
    """Split the bits outside ``mask`` into segments. An oversized bucket has enough bits that no segment is empty."""
    unmasked_bits = _BIT_MASKS[_BIT_MASKS & mask == 0]
    return [
        int(np.bitwise_or.reduce(part))
        for part in np.array_split(unmasked_bits, n_segments)
    ]


def _lookup_by_mask(segments: dict[int, list[int]]) -> Column:
    map_entries = (
        f"{mask}L, array({', '.join(f'{part}L' for part in parts)})"
        for mask, parts in segments.items()
    )
    return F.expr(f"map({', '.join(map_entries)})[mask]")


def _hamming_ball(spare_bits: int) -> Column:
    """Return ``target`` plus its one-bit neighbors in ``segment``, omitting them if over ``spare_bits`` are flipped.

    The first flip only ever clears a bit, so that each pair is found from one side rather than both.
    """
    flippable = f"""segment & CASE WHEN bit_count(target ^ fingerprint) > {spare_bits} THEN 0
                                   WHEN target = fingerprint THEN fingerprint ELSE -1 END"""
    bits = f"filter(array({', '.join(f'{bit}L' for bit in _BIT_MASKS)}), bit -> bit & {flippable} != 0)"
    return F.expr(f"array(target) || transform({bits}, bit -> target ^ bit)")


def _with_bucket(queries: DataFrame) -> DataFrame:
    masked = queries.selectExpr("fingerprint", "target", "mask | segment AS mask")
    return masked.selectExpr("*", "xxhash64(mask, target & mask) AS bucket")


def _verify_matches(candidates: DataFrame, radius: int) -> DataFrame:
    is_match = f"bit_count(other ^ fingerprint) <= {radius} AND (other < fingerprint OR target != fingerprint)"
    return candidates.selectExpr(
        "fingerprint", f"filter(entries, other -> {is_match}) AS matches"
    ).where(F.size("matches") > 0)
