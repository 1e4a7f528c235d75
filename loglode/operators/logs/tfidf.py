"""Hashed TF-IDF vectors of log lines."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import array_from_template
from loglode.functions.hashing import bucket_counts
from loglode.functions.text import extract_message
from loglode.operators.core.snapshots import snapshot
from loglode.operators.spatial.sites import Sites

BUCKETS = 10


@dataclass(frozen=True)
class IdfWeights:
    """Inverse document frequency of each hash bucket: ``ln((line count + 1) / (document frequency + 1))``."""

    idf: tuple[float, ...]

    @property
    def spacing(self) -> float:
        """Counts are integers, so distinct vectors differ by at least this much in some dimension."""
        return min((weight for weight in self.idf if weight > 0), default=math.inf)

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Add ``coords``: the bucket ``counts`` multiplied by their IDF weights."""
        products = ", ".join(
            f"counts[{bucket}] * {weight!r}D" for bucket, weight in enumerate(self.idf)
        )
        return counts_df.withColumn("coords", F.expr(f"array({products})"))

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add the TF-IDF vectors of new lines as ``coords``."""
        return self.weigh(with_bucket_counts(lines, len(self.idf))).drop("counts")


@dataclass(frozen=True)
class TfidfCorpus:
    """IDF weights, and lines whose text is replaced by bucket ``counts`` and unnormalized vectors ``coords``."""

    lines: DataFrame
    weights: IdfWeights

    @classmethod
    def fit(cls, lines: DataFrame, buckets: int = BUCKETS) -> "TfidfCorpus":
        """Hash every line once and compute each bucket's document frequency in the same pass."""
        hashed = snapshot(
            with_bucket_counts(lines, buckets).drop("line"),
            users=_document_frequency_column(buckets),
        )
        weights = IdfWeights(
            tuple(
                math.log((hashed.rows + 1) / (doc_freq + 1))
                for doc_freq in hashed.stats["users"]
            )
        )
        return cls(weights.weigh(hashed.df), weights)

    def sites(self) -> Sites:
        """Return the distinct vectors, each weighted by its line count."""
        return Sites.of(self.lines, "line_id", self.weights.spacing)


def with_bucket_counts(lines: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add ``counts``: the number of the line's message fields in each hash bucket."""
    return lines.withColumn(
        "counts", bucket_counts(extract_message(F.col("line")), buckets)
    )


def compute_document_frequencies(lines: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Return the total ``n_lines`` and document frequency ``df`` per ``bucket``. Both are additive across batches."""
    counts_df = with_bucket_counts(lines, buckets)
    totals = counts_df.agg(
        F.count("*").alias("n_lines"),
        _document_frequency_column(buckets).alias("users"),
    )
    return totals.select("n_lines", F.posexplode("users").alias("bucket", "df")).select(
        "bucket", "n_lines", "df"
    )


def with_idf(doc_freqs: DataFrame, output_col: str = "idf") -> DataFrame:
    """Add the IDF weight computed from each bucket's document frequency."""
    return doc_freqs.withColumn(
        output_col, F.log((F.col("n_lines") + 1) / (F.col("df") + 1))
    )


def _document_frequency_column(buckets: int) -> Column:
    return array_from_template("count(CASE WHEN counts[{i}] > 0 THEN 1 END)", buckets)
