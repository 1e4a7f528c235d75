"""Applying a vocabulary that fits in memory to arrays of terms, row by row and so without a shuffle.

These are Arrow functions because SQL has no hashed lookup that works inside an array.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def count_vector(terms: Column, vocabulary: pa.Array) -> Column:
    """A struct of the ascending ``term_ids``, which are places in the vocabulary, and their ``counts``."""

    @F.arrow_udf("struct<term_ids: array<int>, counts: array<int>>")
    def count_terms(documents: pa.Array) -> pa.Array:
        offsets, *columns = _build_csr_counts(documents, vocabulary)
        arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in columns
        ]
        return pa.StructArray.from_arrays(arrays, ["term_ids", "counts"])

    return count_terms(terms)


def vector_sum(terms: Column, vocabulary: pa.Array, vectors: np.ndarray) -> Column:
    """A struct of the ``n_known`` occurrences of vocabulary terms and the sum ``vector`` of their rows of ``vectors``.

    Terms are added in vocabulary order, so word order can't change even the last bit.
    """
    positions = np.ascontiguousarray(vectors.T)

    @F.arrow_udf("struct<n_known: int, vector: array<double>>")
    def sum_vectors(documents: pa.Array) -> pa.Array:
        offsets, term_ids, counts = _build_csr_counts(documents, vocabulary)
        rows = np.repeat(np.arange(len(documents)), np.diff(offsets))
        n_known = np.bincount(rows, counts, len(documents)).astype(np.int32)
        sums = np.array(
            [
                np.bincount(rows, values[term_ids] * counts, len(documents))
                for values in positions
            ],
            float,
        )
        vector = pa.ListArray.from_arrays(
            np.arange(len(documents) + 1) * len(positions), sums.T.ravel()
        )
        return pa.StructArray.from_arrays([n_known, vector], ["n_known", "vector"])

    return sum_vectors(terms)


def _build_csr_counts(
    documents: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents as compressed sparse rows: offsets, term ids and counts."""
    term_ids = pc.index_in(documents.flatten(), vocabulary).fill_null(-1).to_numpy()
    rows = np.repeat(np.arange(len(documents)), documents.value_lengths().fill_null(0))
    cells, counts = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return (
        cells.searchsorted(np.arange(len(documents) + 1) << 32),
        cells % (1 << 32),
        counts,
    )
