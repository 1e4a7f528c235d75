"""Word vectors, and line embeddings computed by summing them."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.functions.arrays import is_finite_vector, array_from_template
from loglode.functions.vocabulary import vector_sum
from loglode.operators.core.batches import as_matrix
from loglode.operators.core.joins import fits_broadcast, lookup
from loglode.operators.core.snapshots import Snapshot, snapshot
from loglode.operators.logs.skip_gram import Word2VecSettings, train_word_vectors
from loglode.operators.logs.terms import Bags, occurrences, term_counts


@dataclass(frozen=True)
class WordVectors:
    """A ``table`` with one ``vector`` of ``size`` doubles per ``term``."""

    table: Snapshot
    size: int

    @classmethod
    def of(cls, stored: DataFrame, size: int) -> "WordVectors":
        """Load the stored vectors, keeping only those with exactly ``size`` values, all finite."""
        vectors = stored.withColumn("vector", F.col("vector").cast("array<double>"))
        return cls(
            snapshot(vectors.where(is_finite_vector(F.col("vector"), size))), size
        )

    @classmethod
    def fit(
        cls, bags: Bags, settings: Word2VecSettings = Word2VecSettings()
    ) -> "WordVectors":
        """Train a vector per frequent term, treating each line as a sentence. The table includes term counts ``n``."""
        vocabulary = snapshot(
            term_counts(bags.table.df).where(F.col("n") >= settings.min_count)
        )
        vectors = train_word_vectors(bags.lines.select("terms"), vocabulary, settings)
        return cls(snapshot(lookup(vectors, vocabulary, "term")), settings.size)

    def embed(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``vector``, the sum over the ``n_known`` occurrences of in-vocabulary terms.

        A table small enough to broadcast is applied row by row, without a shuffle. Larger tables are joined.
        """
        keys = documents.drop("terms").columns
        if self.table.rows and fits_broadcast(self.table):
            return documents.select(*keys, self._row_by_row.alias("_sum")).select(
                *keys, "_sum.*"
            )
        sum_col = array_from_template("coalesce(sum(vector[{i}]), 0)", self.size).alias(
            "vector"
        )
        joined = lookup(
            occurrences(documents), self.table.select("term", "vector"), "term", "left"
        )
        return joined.groupBy(*keys).agg(
            F.count("vector").cast("int").alias("n_known"), sum_col
        )

    @cached_property
    def _row_by_row(self) -> Column:
        stored = self.table.df.select("term", "vector").toArrow().sort_by("term")
        return vector_sum(
            F.col("terms"), stored["term"].combine_chunks(), as_matrix(stored["vector"])
        )
