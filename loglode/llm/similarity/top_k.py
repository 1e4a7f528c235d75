"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and the corpus into shards, and each block-shard pair is scored in one task. Neither
side is broadcast. Each task keeps only ``k`` candidates per query, and the lists are combined by tree aggregation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loglode.functions.arrays import is_finite_vector
from loglode.operators.core.batches import row_chunks
from loglode.operators.core.snapshots import Snapshot, snapshot

_MAX_LONG = 2**63 - 1
_MAX_EXACT_DOUBLE = 2**53


@dataclass(frozen=True)
class Tiling:
    """Approximate number of values per query block and per corpus shard, and the fan-in of each merge step."""

    block_values: int = 1 << 20
    shard_values: int = 1 << 20
    fan_in: int = 64


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite component."""
    return is_finite_vector(vector.cast("array<double>")) | F.array_size(
        vector
    ).eqNullSafe(0)


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each query's top ``k`` corpus rows (all if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. Ranks start at 1, and ties go to the smaller
    id. If both inputs hold integers, scores are exact longs that saturate on overflow; otherwise they are doubles.
    Rows with a null id or an invalid vector are dropped, and short vectors are zero-padded. Duplicate corpus rows are
    separate candidates, and duplicate queries each get their own results. An empty input returns no rows.
    """
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    element_type = "long" if is_integral else "double"
    query_snapshot = _number_vectors(queries, element_type)
    corpus_snapshot = _number_vectors(corpus, element_type)
    dim = max(query_snapshot.stats["width"] or 1, corpus_snapshot.stats["width"] or 1)
    num_blocks = math.ceil(query_snapshot.rows * dim / tiling.block_values) or 1
    num_shards = max(
        math.ceil(corpus_snapshot.rows * dim / tiling.shard_values),
        math.ceil(corpus_snapshot.tasks / num_blocks),
    )

    def search_shard(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        query_idx, vec_ids, scores = _top_k_in_shard(
            block, shard.sort_by("vec_id"), k, skip_own_id, dim
        )
        branch_ids = np.full(len(query_idx), key[1].as_py())
        columns = [
            block["row"].take(query_idx),
            block["vec_id"].take(query_idx),
            branch_ids,
            vec_ids,
            scores,
        ]
        return pa.table(columns, ["row", "query_id", "branch", "vec_id", "score"])

    grouped_queries = _partition_and_replicate(
        query_snapshot.df, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    grouped_corpus = _partition_and_replicate(
        corpus_snapshot.df, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    schema = f"row long, query_id long, branch long, vec_id long, score {element_type}"
    return _tree_merge_top_k(
        grouped_queries.cogroup(grouped_corpus).applyInArrow(search_shard, schema),
        num_shards,
        k,
        tiling.fan_in,
    )


def _number_vectors(vectors: DataFrame, element_type: str) -> Snapshot:
    valid_df = vectors.where(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    numbered_df = valid_df.selectExpr(
        "bigint(vec_id)",
        f"cast(vector AS array<{element_type}>)",
        "monotonically_increasing_id() AS row",
    )
    return snapshot(numbered_df, width=F.max(F.size("vector")))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row to a hash partition and replicate it once per partition of the other side."""
    replica_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1)))
    return df.select(
        "*",
        F.pmod(F.xxhash64("row"), F.lit(num_partitions)).alias(partition_col),
        replica_id.alias(replica_col),
    )


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, dim: int
) -> list[np.ndarray]:
    """Return the block row index, vec_id and score of each query's top candidates. The shard must be sorted by id."""
    queries = _to_padded_matrix(block["vector"], dim)
    corpus = _to_padded_matrix(shard["vector"], dim)
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    score_dtype = corpus.dtype
    compute_dtype = _choose_exact_dtype(queries, corpus)
    queries = queries.astype(compute_dtype)
    corpus = corpus.astype(compute_dtype)
    results = [(np.zeros(0, np.int64), corpus_ids[:0], np.zeros(0, score_dtype))]
    for tile in row_chunks(
        len(queries) if len(corpus) else 0, len(corpus), least_rows=min(dim, 64)
    ):
        scores = queries[tile] @ corpus.T
        if compute_dtype is object:
            scores = scores.clip(-_MAX_LONG, _MAX_LONG)
        is_eligible = (
            query_ids[tile, None] != corpus_ids
            if skip_own_id
            else np.ones(scores.shape, bool)
        )
        rows, columns = _select_top_k(
            scores := scores.astype(score_dtype), is_eligible, min(k, len(corpus))
        )
        results.append((rows + tile.start, corpus_ids[columns], scores[rows, columns]))
    return [np.concatenate(parts) for parts in zip(*results)]


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    combined = vectors.combine_chunks()
    values = combined.flatten().to_numpy()
    matrix = np.zeros((len(combined), dim), values.dtype)
    matrix[np.arange(dim) < combined.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _choose_exact_dtype(queries: np.ndarray, corpus: np.ndarray) -> type:
    """Return the fastest dtype that computes integer dot products exactly. Floating-point inputs use float64."""
    score_bound = (
        math.prod(
            float(np.abs(matrix.astype(float)).max(initial=0))
            for matrix in (queries, corpus)
        )
        * corpus.shape[1]
    )
    if corpus.dtype.kind == "f" or score_bound < _MAX_EXACT_DOUBLE:
        return np.float64
    return np.int64 if score_bound < _MAX_LONG / 2 else object


def _select_top_k(
    scores: np.ndarray, is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's top ``k`` eligible scores without a full sort. Ties go to the lower index."""
    min_score = -np.inf if scores.dtype.kind == "f" else -_MAX_LONG
    kth_score = np.partition(np.where(is_eligible, scores, min_score), -k, axis=1)[
        :, -k, None
    ]
    is_above = is_eligible & (scores > kth_score)
    is_tied = is_eligible & (scores == kth_score)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


def _tree_merge_top_k(
    candidates: DataFrame, num_branches: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's candidates, ``fan_in`` branches at a time, until a single top-k list remains."""
    entry = F.struct((-F.col("score")).alias("cost"), "vec_id")
    top_k_df = candidates.select(
        "row", "query_id", "branch", F.array(entry).alias("best")
    )
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        top_k_df = top_k_df.groupBy(
            "row", "query_id", F.expr(f"branch div {fan_in} AS branch")
        ).agg(merged_top_k)
        num_branches = math.ceil(num_branches / fan_in)
        if num_branches == 1:
            ranked_df = top_k_df.select(
                "query_id", F.posexplode("best").alias("place", "entry")
            )
            return ranked_df.selectExpr(
                "query_id", "place + 1 AS rank", "entry.vec_id", "-entry.cost AS score"
            )
