"""Exact prefix filtering for texts that overlap heavily without being near duplicates, such as templated pages.

N-grams are ordered by ascending frequency. If two texts meet the threshold, their first shared n-gram occurs early in
both: within a *short* prefix of the smaller text, and a longer prefix of the other (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Template n-grams are frequent, so they sort last.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglode.llm.common.batches import changes, split_batches
from loglode.llm.similarity.minhash import JaccardSettings, ngram_hashes
from loglode.operators.core.components import label_components
from loglode.operators.core.joins import lookup
from loglode.operators.core.snapshots import materialize
from loglode.operators.core.workspace import Workspace

_BATCH_BYTES = 1 << 19


def find_prefix_families(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each ``node`` whose ``text`` may be similar to another, with its ``family`` and ``is_active`` flag.

    A family is a connected component of nodes that share prefix n-grams. Any two similar texts are in the same family,
    and at least one of them is active.
    """
    with Workspace(texts.sparkSession, "prefix-filter") as workspace:
        ngrams = workspace.store(_distinct_ngrams(texts, settings.ngram))
        repeated_ngrams = lookup(
            ngrams, ngrams.groupBy("ngram").count().where("count > 1"), "ngram"
        )
        # An n-gram's rank by descending frequency is an upper bound on the text's overlap from that n-gram onward.
        frequency_rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "ngram")
        )

        def can_reach_overlap(fraction: float) -> Column:
            return F.col("place") >= (fraction - 1e-9) * F.col("size")

        threshold = settings.threshold
        prefix_ngrams = repeated_ngrams.withColumn("place", frequency_rank).where(
            can_reach_overlap(threshold)
        )
        in_short_prefix = can_reach_overlap(2 * threshold / (1 + threshold)).alias(
            "is_short"
        )
        prefixes = workspace.store(
            prefix_ngrams.select("node", "ngram", in_short_prefix)
        )
        min_node = F.expr(
            "if(count(*) > 1 AND any(is_short), min(node), NULL) AS first"
        )
        shared_ngrams = prefixes.groupBy("ngram").agg(min_node).dropna()
        edges = workspace.store(
            lookup(prefixes, shared_ngrams, "ngram").drop("ngram").distinct()
        )
        families = label_components(
            edges.selectExpr("node AS src", "first AS dst")
        ).toDF("node", "family")
        return materialize(
            families.join(
                edges.groupBy("node").agg(F.bool_or("is_short").alias("is_active")),
                "node",
            )
        )


def _distinct_ngrams(texts: DataFrame, ngram: int) -> DataFrame:
    """Return one row per ``node`` and distinct ``ngram`` hash, with the ``size`` of the node's n-gram set."""

    def explode_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            hashes, counts = ngram_hashes(batch["text"], ngram)
            rows = np.repeat(np.arange(batch.num_rows), counts)
            hashes = hashes[np.lexsort([hashes, rows])].view(np.int64)
            is_first = changes(rows, hashes)
            rows, hashes = rows[is_first], hashes[is_first]
            yield pa.record_batch(
                {
                    "node": batch["node"].take(rows),
                    "size": np.bincount(rows)[rows],
                    "ngram": hashes,
                }
            )

    return texts.select("node", "text").mapInArrow(
        explode_ngrams, "node long, size long, ngram long"
    )
