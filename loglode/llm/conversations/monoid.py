"""Composable polynomial hashes: the hash of a concatenation is the monoid product of the hashes of its parts.

In each lane, an item represents the affine map ``x -> hash + power * x`` modulo a prime, and a sequence represents the
composition of its items' maps. Composition is associative, so partial products can be computed in parallel and
combined in any grouping.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.operators.core.snapshots import materialize

_CHUNK_ITEMS = 32


@dataclass(frozen=True)
class SequenceHash:
    """Hash monoid over structs holding the number of ``items``, their total ``size``, and a hash and power per lane.

    ``prime`` must be below 2 ** 31 to avoid overflow during multiplication.
    """

    seed: int = 0
    lanes: int = 4
    prime: int = 2**31 - 1

    def identity(self) -> Column:
        """Return the identity element, which represents the empty sequence."""
        return self._product(F.lit(0), F.lit(0), [(F.lit(0), F.lit(1))] * self.lanes)

    def of_item(self, item: Column, size: Column) -> Column:
        """Return the monoid element for a single item."""
        powers = random.Random(self.seed).choices(range(2, self.prime), k=self.lanes)
        hashes = (
            F.pmod(F.xxhash64(item, F.lit(self.seed), F.lit(lane)), self.prime)
            for lane in range(self.lanes)
        )
        return self._product(F.lit(1), size, list(zip(hashes, map(F.lit, powers))))

    def combine(self, left: Column, right: Column) -> Column:
        """Return the product representing the sequence ``left`` followed by ``right``."""
        lanes = [
            (
                (left[f"hash{lane}"] + left[f"power{lane}"] * right[f"hash{lane}"])
                % self.prime,
                left[f"power{lane}"] * right[f"power{lane}"] % self.prime,
            )
            for lane in range(self.lanes)
        ]
        return self._product(
            left["items"] + right["items"], left["size"] + right["size"], lanes
        )

    def fingerprint(self, product: Column) -> Column:
        """Encode a product's hashes and item count as a single binary key."""
        hashes = (
            F.lpad(F.hex(product[f"hash{lane}"]), 8, "0") for lane in range(self.lanes)
        )
        return F.concat(F.unhex(F.concat(*hashes)), F.unhex(F.hex(product["items"])))

    def products_before(
        self, df: DataFrame, partition_cols: list[str], max_length: int
    ) -> DataFrame:
        """Add ``before``: the exclusive prefix product of ``factor`` within each sequence, ordered by ``place``.

        ``place`` must be contiguous from 0 and less than ``max_length``. Each sequence is scanned in short chunks, and
        the chunk totals are then scanned recursively, so no single task has to process an entire long sequence.
        """
        chunked = df.withColumn("chunk", F.expr(f"place div {_CHUNK_ITEMS}"))
        preceding_window = (
            Window.partitionBy(*partition_cols, "chunk")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        product = F.aggregate(
            F.collect_list("factor").over(preceding_window),
            self.identity(),
            self.combine,
        )
        local_scan = materialize(chunked.withColumn("before", product))
        if max_length <= _CHUNK_ITEMS:
            return local_scan.drop("chunk")
        inclusive_product = self.combine(F.col("before"), F.col("factor"))
        chunk_ends = local_scan.where((F.col("place") + 1) % _CHUNK_ITEMS == 0)
        chunk_totals = chunk_ends.select(
            *partition_cols,
            F.col("chunk").alias("place"),
            inclusive_product.alias("factor"),
        )
        carries = self.products_before(
            chunk_totals, partition_cols, max_length // _CHUNK_ITEMS
        ).select(
            *partition_cols,
            (F.col("place") + 1).alias("chunk"),
            inclusive_product.alias("carried"),
        )
        exclusive_product = self.combine(
            F.coalesce("carried", self.identity()), F.col("before")
        ).alias("before")
        return local_scan.join(
            carries.hint("merge"), [*partition_cols, "chunk"], "left"
        ).select(*df.columns, exclusive_product)

    @staticmethod
    def _product(
        item_count: Column, size: Column, lanes: list[tuple[Column, Column]]
    ) -> Column:
        fields = {"items": item_count, "size": size}
        for lane, (hash_value, power) in enumerate(lanes):
            fields |= {f"hash{lane}": hash_value, f"power{lane}": power}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )
