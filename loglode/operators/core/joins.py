"""Equi-joins that handle data skew in the join key."""

from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loglode.operators.core.snapshots import (
    Snapshot,
    materialize,
    snapshot,
    total_bytes,
)
from loglode.session import BROADCAST_BYTES, KEY_SLICE_ROWS, PAIR_SLICE_ROWS

_SALT_COLUMNS = ("_left_slice", "_right_slice")
_SAMPLES_PER_SLICE = 100

# The list of salted keys is broadcast, so it is capped. A key with this many hotter keys above it can't skew a join.
_MAX_SALTED_KEYS = 200_000

# The Bloom filter is also broadcast, so its word count is capped. Extra keys only raise the false positive rate.
_BLOOM_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4

# Keys are binned by weight on a log scale with this many bins per doubling, which gives at most 512 bins.
_WEIGHT_BINS_PER_DOUBLING = 8

# A partial broadcast costs a second scan of the rows, and pays off if this fraction of them avoids the shuffle.
_MIN_BROADCAST_WEIGHT_SHARE = 0.25


class SaltedTables(NamedTuple):
    """The two sides of a join and their join ``keys``, including any salt columns."""

    left: DataFrame
    right: DataFrame
    keys: list[str]

    def join(self, how: str) -> DataFrame:
        return _equi_join(self.left, self.right.hint("merge"), self.keys, how).drop(
            *_SALT_COLUMNS
        )


def lookup(
    rows: DataFrame, table: DataFrame | Snapshot, on: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with unique keys. ``how`` is inner, left, left_semi or left_anti.

    The table is broadcast if its measured size allows; otherwise hot keys are salted.
    """
    table_snapshot = table if isinstance(table, Snapshot) else snapshot(table)
    if fits_broadcast(table_snapshot):
        return _equi_join(rows, F.broadcast(table_snapshot.df), [on], how)
    return shuffled_lookup(rows, table_snapshot.df, on, how)


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` as a shuffle join, skipping the broadcast size check for a table about as large as ``rows``."""
    return salt_hot_keys(
        rows, table, on, KEY_SLICE_ROWS.of(rows), keep_right_whole=True
    ).join(how)


def sparse_lookup(
    rows: DataFrame, table: DataFrame | Snapshot, on: str, how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` for wide rows with a low match rate. Only likely matches are shuffled, at any table size."""
    table_snapshot = table if isinstance(table, Snapshot) else snapshot(table)
    if fits_broadcast(table_snapshot):
        return lookup(rows, table_snapshot, on, how)
    flagged = _with_bloom_match(rows, table_snapshot, on)
    joined = shuffled_lookup(
        flagged.where("_may_match").drop("_may_match"), table_snapshot.df, on, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.where("NOT _may_match").drop("_may_match"), allowMissingColumns=True
    )


def weighted_lookup(
    rows: DataFrame, table: Snapshot, on: str, weight_col: str = "weight"
) -> DataFrame:
    """Run an inner ``lookup`` where ``weight_col``, dropped from the result, is an upper bound on each key's row count.

    If the table is too large to broadcast, the heaviest keys that fit are still broadcast. Their rows, usually the
    majority in log data, avoid the shuffle. The rest are shuffled, and salted only if their weights indicate skew.
    """
    if fits_broadcast(table):
        return lookup(rows, table.derive(table.df.drop(weight_col)), on)
    max_tail_weight, has_head = _find_broadcast_cutoff(table.df, weight_col)
    is_tail = F.zeroifnull(weight_col) <= max_tail_weight
    head = F.broadcast(table.df.where(~is_tail).drop(weight_col))
    tail = table.df.where(is_tail).drop(weight_col)
    if max_tail_weight < 0:
        return _equi_join(rows, head, [on], "inner")
    tail_rows = (
        _equi_join(rows, head.select(on), [on], "left_anti") if has_head else rows
    )
    is_skewed = max_tail_weight > KEY_SLICE_ROWS.of(rows)
    shuffled = (
        shuffled_lookup(tail_rows, tail, on)
        if is_skewed
        else SaltedTables(tail_rows, tail, [on]).join("inner")
    )
    return (
        _equi_join(rows, head, [on], "inner").unionByName(shuffled)
        if has_head
        else shuffled
    )


def bloom_filter_rows(rows: DataFrame, keys: Snapshot, on: str) -> DataFrame:
    """Return the rows whose key is in ``keys``, possibly with false positives, without shuffling ``rows``."""
    if fits_broadcast(keys):
        return lookup(rows, keys.select(on), on, "left_semi")
    return _with_bloom_match(rows, keys, on).where("_may_match").drop("_may_match")


def split_by_bloom_filter(
    rows: DataFrame, keys: Snapshot, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling them."""
    flagged = _with_bloom_match(rows, keys, on)
    return flagged.where("_may_match").drop("_may_match"), flagged.where(
        "NOT _may_match"
    ).drop("_may_match")


def extend(table: Snapshot, values: DataFrame, on: str) -> Snapshot:
    """Left join a few numeric columns from ``values`` onto a table by its unique key; unmatched rows get nulls.

    ``values`` has at most one row per table row, so the table's size bounds it and the join can't be skewed.
    """
    joined = table.df.join(
        F.broadcast(values) if fits_broadcast(table) else values.hint("merge"),
        on,
        "left",
    )
    return table.derive(joined)


def match(left: DataFrame | Snapshot, right: Snapshot, on: str) -> DataFrame:
    """Run a many-to-many inner join. Work per key is the product of both row counts, so salted slices are kept small.

    If either side is a snapshot small enough to broadcast, the other side isn't shuffled.
    """
    if isinstance(left, Snapshot):
        if fits_broadcast(left):
            return _equi_join(F.broadcast(left.df), right.df, [on], "inner")
        left = left.df
    if fits_broadcast(right):
        return _equi_join(left, F.broadcast(right.df), [on], "inner")
    return salt_hot_keys(left, right.df, on, PAIR_SLICE_ROWS.of(left)).join("inner")


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: str,
    slice_rows: int,
    keep_right_whole: bool = False,
    together: str | None = None,
) -> SaltedTables:
    """Salt each side of a hot key into slices of about ``slice_rows``, so that each left-right slice pair joins once.

    Hot keys are detected from a sample and checkpointed, and a row's salt is a hash of its values. Sampling therefore
    affects only load balancing, and task retries are deterministic. Rows with the same value in the ``together``
    column get the same salt; the caller must ensure that each such group is smaller than a slice.
    """
    key_hash = _key_hash(left, right, on).alias("_key")
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    sample = left.select(key_hash, F.lit(0).alias("side")).sample(fraction, seed=1)
    if not keep_right_whole:
        sample = sample.union(right.select(key_hash, F.lit(1)).sample(fraction, seed=2))
    slice_counts = [
        F.expr(f"ceil(count_if(side = {i}) / {slice_rows * fraction}D) AS {salt}")
        for i, salt in enumerate(_SALT_COLUMNS)
    ]
    max_slices = F.greatest(*_SALT_COLUMNS)
    hot_keys = snapshot(
        sample.groupBy("_key")
        .agg(*slice_counts)
        .where(max_slices > 1)
        .orderBy(max_slices.desc())
        .limit(_MAX_SALTED_KEYS)
    )
    if not hot_keys.rows:
        return SaltedTables(left, right, [on])

    def add_salt(side: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        with_slice_counts = side.select("*", key_hash).join(
            F.broadcast(hot_keys.df), "_key", "left"
        )
        salt_hash = (
            F.xxhash64(together) if together in side.columns else _row_hash(side)
        )
        return with_slice_counts.select(
            *side.columns,
            F.pmod(salt_hash, F.greatest(own_salt, F.lit(1))).alias(own_salt),
            F.explode(F.sequence(F.lit(0), F.greatest(other_salt, F.lit(1)) - 1)).alias(
                other_salt
            ),
        )

    return SaltedTables(
        add_salt(left, *_SALT_COLUMNS),
        add_salt(right, *reversed(_SALT_COLUMNS)),
        [on, *_SALT_COLUMNS],
    )


def semi_join(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys``. Duplicates in ``keys`` don't duplicate rows."""
    return lookup(rows, keys.select(on).dropna().distinct(), on, "left_semi")


def fill_missing_keys(
    keys: DataFrame, values: DataFrame, on: str, defaults: dict[str, object]
) -> DataFrame:
    """Left join ``values`` onto ``keys`` and fill nulls with ``defaults``. Both sides must have unique keys."""
    filled_columns = {
        name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
    }
    return keys.join(values.hint("merge"), on, "left").withColumns(filled_columns)


def fits_broadcast(table: Snapshot) -> bool:
    """Return whether a table's measured size is within the broadcast threshold."""
    return table.size <= BROADCAST_BYTES.of(table.df)


def _find_broadcast_cutoff(table: DataFrame, weight_col: str) -> tuple[int, bool]:
    """Return the largest weight that isn't broadcast (-1 if all keys are), and whether any key is broadcast."""
    weight = F.zeroifnull(weight_col)
    aggregates = (
        total_bytes(table.drop(weight_col)).alias("size"),
        F.sum(weight).alias("rows"),
        F.max(weight).alias("top"),
    )
    histogram = table.groupBy(
        F.floor(_WEIGHT_BINS_PER_DOUBLING * F.log2(weight + 1))
    ).agg(*aggregates)
    bins = sorted(histogram.collect(), key=lambda row: -row.top)
    max_bytes = BROADCAST_BYTES.of(table)
    num_head_bins = sum(
        size <= max_bytes for size in accumulate(row.size for row in bins)
    )
    if sum(
        row.rows for row in bins[:num_head_bins]
    ) < _MIN_BROADCAST_WEIGHT_SHARE * sum(row.rows for row in bins):
        num_head_bins = 0
    return (
        bins[num_head_bins].top if num_head_bins < len(bins) else -1
    ), num_head_bins > 0


def _with_bloom_match(rows: DataFrame, keys: Snapshot, on: str) -> DataFrame:
    """Add ``_may_match`` using a blocked Bloom filter: a table of 64-bit words, where each key sets four bits of one."""
    key_hash = _key_hash(rows, keys.df, on)
    word_index = F.pmod(
        F.shiftright(key_hash, 24),
        min(keys.rows // _KEYS_PER_WORD + 1, _BLOOM_FILTER_WORDS),
    ).alias("_word")
    bitmask = reduce(
        lambda mask, shift: mask.bitwiseOR(
            F.call_function("shiftleft", F.expr("1L"), shift.cast("int"))
        ),
        (F.shiftright(key_hash, offset).bitwiseAND(63) for offset in range(0, 24, 6)),
        F.expr("0L"),
    )
    bloom_filter = materialize(
        keys.df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        "_may_match", F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")


def _key_hash(left: DataFrame, right: DataFrame, on: str) -> Column:
    """Hash the join key after casting it to a common type, so that both sides agree even if their types differ."""
    return F.xxhash64(
        F.col(on).cast(left.select(on).union(right.select(on)).schema[0].dataType)
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns. Spark can't hash maps or variants, so columns that contain them are cast to strings."""
    return F.xxhash64(
        *(
            (
                F.col(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else name
            )
            for name, dtype in rows.dtypes
        )
    )


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run an equi-join. Spark sorts and hashes nested keys slowly, so they are joined by hash and then verified."""
    key, *salts = keys
    if not isinstance(left.schema[key].dataType, ArrayType | StructType):
        return left.join(right, keys, how)
    right_aliases = {name: f"_other_{name}" for name in keys}
    # Write the equality check as a range condition so that Spark doesn't treat it as another join key.
    conditions = [
        f"xxhash64(`{key}`) = xxhash64(`{right_aliases[key]}`)",
        f"`{key}` <= `{right_aliases[key]}` AND `{key}` >= `{right_aliases[key]}`",
        *(f"{salt} = {right_aliases[salt]}" for salt in salts),
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())
