"""Greedy k-means++ seeding: on the driver for up to a few hundred seeds, or distributed for any number.

Seeds are selected from an importance sample that favors high-weight and outlying sites (Bachem, Lucic and Krause,
"Scalable k-Means Clustering via Lightweight Coresets", 2018). A site's ``importance`` is its sampling weight, and the
importances of all sites sum to 2.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import constant_array
from loglode.operators.core.batches import as_matrix
from loglode.operators.core.ordering import with_row_number, with_preceding_sum
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.spatial.sites import Sites
from loglode.operators.wide.nearest_join import nearest_join

CANDIDATES_PER_CENTER = 20

_POOL_FACTOR = 100

# Target number of candidates per region. Oversized regions are split into slabs.
_SITES_PER_REGION = 500
_SITES_PER_SLAB = 2000


def select_seeds_local(
    sites: Sites, importance: Column, k_values: Sequence[int], seed: int
) -> dict[int, np.ndarray]:
    """Select ``k`` seeds on the driver for each ``k`` in ``k_values``, or fewer if there are not enough sites."""
    candidates, weights = _priority_sample(
        sites, importance, max(k_values) * CANDIDATES_PER_CENTER, seed
    )
    return {
        k: candidates[
            [
                index
                for index, _ in islice(
                    _greedy_kmeans_plus_plus(candidates, weights, k, seed), k
                )
            ]
        ]
        for k in k_values
    }


def select_seeds_distributed(
    sites: Sites, importance: Column, k: int, seed: int
) -> DataFrame:
    """Return up to ``k`` seeds as a DataFrame of 0-based ``site_id`` and ``coords``.

    A seed has little effect on distant candidates, so each region is seeded to completion independently, recording
    each seed's cost reduction (``gain``). The top ``k`` seeds by gain across all regions are selected.
    """

    def seed_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("site_id")
        indices, gains = zip(
            *_greedy_kmeans_plus_plus(
                as_matrix(region["coords"]), region["weight"].to_numpy(), k, seed
            )
        )
        # Make the gains non-increasing so that each seed ranks above those selected after it.
        monotonic_gains = np.maximum.accumulate(gains[::-1])[::-1]
        selected = region.select(["site_id", "coords"]).take(list(indices))
        return selected.append_column("gain", pa.array(monotonic_gains)).append_column(
            "turn", pa.array(range(len(indices)))
        )

    if sites.rows <= k:
        return with_row_number(sites.df, ["site_id"], "rank").selectExpr(
            "rank AS site_id", "coords"
        )
    candidates = _distributed_priority_sample(
        sites, importance, k * CANDIDATES_PER_CENTER, seed
    )
    partitioned_df = _assign_slabs(candidates, sites.dims, seed).repartition(
        candidates.tasks, "region", "slab"
    )
    schema = "site_id long, coords array<double>, gain double, turn long"
    regional_seeds = snapshot(
        partitioned_df.groupBy("region", "slab").applyInArrow(seed_region, schema)
    )
    ranked_df = with_row_number(
        regional_seeds.df, [F.desc("gain"), "turn", "site_id"], "rank"
    )
    return ranked_df.where(F.col("rank") < k).selectExpr("rank AS site_id", "coords")


def _uniform_hash(seed: int) -> Column:
    return (F.shiftrightunsigned(F.xxhash64("site_id", F.lit(seed)), 11) + 1) / float(
        1 << 53
    )


def _priority_sample(
    sites: Sites, importance: Column, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``size`` candidate sites, reweighted to represent the full dataset."""
    priority = (importance / _uniform_hash(seed)).alias("priority")
    scored_df = sites.df.select(
        "coords", "weight", importance.alias("importance"), priority
    )
    if sites.rows > _POOL_FACTOR * size:
        # Prefilter so that the input to the top-k doesn't grow with the table.
        scored_df = scored_df.where(F.col("priority") > 2 / (_POOL_FACTOR * size))
    top_rows = scored_df.orderBy(F.desc("priority")).limit(size + 1).toArrow()
    threshold = top_rows["priority"][size].as_py() if top_rows.num_rows > size else 0.0
    sample = top_rows.slice(0, size)
    return as_matrix(sample["coords"]), sample["weight"].to_numpy() * np.maximum(
        1, threshold / sample["importance"].to_numpy()
    )


def _distributed_priority_sample(
    sites: Sites, importance: Column, size: int, seed: int
) -> Snapshot:
    """Like ``_priority_sample``, but return a snapshot. Sorts only the priorities, to find the highest one excluded."""
    priority = importance / _uniform_hash(seed)
    threshold = 0.0
    if sites.rows > size:
        priorities_df = sites.df.select("site_id", priority.alias("priority"))
        threshold = (
            with_row_number(priorities_df, [F.desc("priority"), "site_id"], "rank")
            .where(f"rank = {size}")
            .first()
            .priority
        )
    weight = (F.col("weight") * F.greatest(F.lit(1.0), threshold / importance)).alias(
        "weight"
    )
    return snapshot(
        sites.df.where(priority > threshold).select("site_id", "coords", weight)
    )


def _assign_slabs(candidates: Snapshot, dims: int, seed: int) -> DataFrame:
    """Add each candidate's ``region`` (its nearest sampled pivot) and ``slab`` (a bucket along a random projection)."""
    is_pivot = _uniform_hash(seed + 1) <= 1 / _SITES_PER_REGION
    pivots = snapshot(candidates.df.where(is_pivot))
    nearest_df = nearest_join(candidates, pivots).selectExpr(
        "site_id", "near_site_id AS region"
    )
    regions_df = candidates.df.join(nearest_df.hint("merge"), "site_id", "left")
    direction = constant_array(
        np.random.default_rng(seed).normal(size=dims).tolist(), "double"
    )
    projection = F.aggregate(
        F.zip_with("coords", direction, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    projected = snapshot(
        regions_df.fillna({"region": 0}).withColumns(
            {"along": projection, "one": F.lit(1)}
        )
    )
    ranked_df = with_preceding_sum(
        projected.df, ["region"], ["along", "site_id"], "one", "before"
    )
    return ranked_df.selectExpr(
        "site_id", "coords", "weight", "region", f"before div {_SITES_PER_SLAB} AS slab"
    )


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> Iterator[tuple[int, float]]:
    """Yield each seed's index and cost reduction. Each step samples a few candidates by cost and keeps the best."""
    rng = np.random.default_rng(seed)
    first_index = rng.choice(len(candidates), p=weights / weights.sum())
    yield first_index, math.inf
    offsets = candidates - candidates[first_index]
    sq_norms = np.vecdot(offsets, offsets)
    sq_distances = sq_norms.copy()
    while (cost := weights @ sq_distances) > 0:
        trials = rng.choice(
            len(candidates), 2 + int(math.log(k)), p=weights * sq_distances / cost
        )
        estimates = sq_norms[trials, None] + sq_norms - 2 * offsets[trials] @ offsets.T
        best = (np.minimum(sq_distances, estimates) @ weights).argmin()
        # The matrix product is too imprecise, so compute distances directly wherever the new seed may be closer.
        affected = np.flatnonzero(
            estimates[best] - 1e-12 * (sq_norms + sq_norms[trials[best]]) < sq_distances
        )
        sq_distances[affected] = np.minimum(
            sq_distances[affected],
            np.square(candidates[affected] - candidates[trials[best]]).sum(axis=1),
        )
        yield trials[best], cost - weights @ sq_distances
