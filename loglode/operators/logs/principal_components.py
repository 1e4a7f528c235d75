"""Principal component analysis (PCA) of high-dimensional, sparse TF-IDF vectors.

The covariance matrix is derived from the co-occurrence counts of hash buckets, which are computed exactly in one pass
over the lines. Lines are never converted to dense vectors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglode.functions.hashing import field_buckets
from loglode.functions.text import extract_message
from loglode.operators.core.batches import as_list_array, reduce_batches
from loglode.operators.core.snapshots import snapshot
from loglode.operators.spatial.sites import Sites
from loglode.session import MODEL_VALUES

# Residuals below this threshold are floating-point error and are set to zero.
_MIN_RESIDUAL = 1e-6


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: per-bucket ``idf``, the ``mean`` vector, and the top components as rows of ``axes``."""

    idf: np.ndarray
    mean: np.ndarray
    axes: np.ndarray

    def transform(self, lines: DataFrame) -> DataFrame:
        """Add each ``line``'s projection onto the axes as ``coords``, and its reconstruction error as ``residual``.

        The coordinates are those of the uncentered vector, and are bitwise identical for identical lines. The residual
        is the squared distance from the centered vector to the span of the axes.
        """
        return self.project(_with_buckets(lines, len(self.idf)))

    def project(self, hashed_lines: DataFrame) -> DataFrame:
        """Like ``transform``, but for lines already hashed into a ``buckets`` column, which is dropped."""
        idf, mean, axes = self.idf, self.mean, self.axes

        @F.arrow_udf("coords array<double>, residual double")
        def project_batch(bucket_lists: pa.Array) -> pa.Array:
            row_ids, bucket_ids, counts = _to_sparse_counts(bucket_lists, len(idf))
            tfidf = counts * idf[bucket_ids]
            projections = [
                np.bincount(row_ids, tfidf * axis[bucket_ids], len(bucket_lists))
                for axis in axes
            ]
            coords = np.column_stack(projections).astype(float)
            centered_sq_norm = (
                np.bincount(
                    row_ids, tfidf * (tfidf - 2 * mean[bucket_ids]), len(bucket_lists)
                )
                + mean @ mean
            )
            residual = centered_sq_norm - np.square(coords - axes @ mean).sum(axis=1)
            columns = [
                as_list_array(coords),
                np.where(residual < _MIN_RESIDUAL, 0.0, residual),
            ]
            return pa.StructArray.from_arrays(columns, ["coords", "residual"])

        key_cols = hashed_lines.drop("buckets").columns
        return hashed_lines.select(
            *key_cols, project_batch("buckets").alias("_reduced")
        ).select(*key_cols, "_reduced.*")


@dataclass(frozen=True)
class ReducedCorpus:
    """Lines with their text replaced by ``coords`` and ``residual``, plus the fitted PCA model in ``weights``."""

    lines: DataFrame
    weights: PrincipalComponents

    @classmethod
    def fit(cls, lines: DataFrame, buckets: int, components: int) -> Self:
        """Hash each line once, fit the top principal components, and project the lines onto them."""
        if not components <= buckets <= MODEL_VALUES.of(lines) ** 0.5:
            constraint = (
                f"at least the components, and their square at most {MODEL_VALUES.key}"
            )
            raise ValueError(f"The buckets must be {constraint}.")
        hashed_lines = snapshot(_with_buckets(lines, buckets).drop("line"))
        stats = reduce_batches(
            hashed_lines.df.select("buckets"),
            lambda batch: _compute_sufficient_stats(batch["buckets"], buckets),
            np.add,
        )
        doc_freqs, total_counts, *gram = (
            np.zeros((buckets + 2, buckets)) if stats is None else stats
        )
        idf = np.log((hashed_lines.rows + 1) / (doc_freqs + 1))
        n_lines = max(1, hashed_lines.rows)
        mean = idf * total_counts / n_lines
        covariance = np.outer(idf, idf) * gram / n_lines - np.outer(mean, mean)
        model = PrincipalComponents(
            idf,
            mean,
            np.linalg.eigh(covariance).eigenvectors.T[::-1][:components].copy(),
        )
        return cls(model.project(hashed_lines.df), model)

    def sites(self) -> Sites:
        """Return the distinct projections, each weighted by its line count."""
        return Sites.of(self.lines, "line_id")


def _with_buckets(lines: DataFrame, buckets: int) -> DataFrame:
    return lines.withColumn(
        "buckets", field_buckets(extract_message(F.col("line")), buckets)
    )


def _to_sparse_counts(
    bucket_lists: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bucket counts in COO format as (row indices, bucket indices, counts), sorted by row and bucket."""
    flat_indices = (
        bucket_lists.value_parent_indices().to_numpy() * buckets
        + bucket_lists.flatten().to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return *np.divmod(flat_indices, buckets), counts


def _compute_sufficient_stats(bucket_lists: pa.Array, buckets: int) -> np.ndarray:
    """Stack the per-bucket document frequencies (row 0), total counts (row 1) and the Gram matrix of the counts."""
    row_ids, bucket_ids, counts = _to_sparse_counts(bucket_lists, buckets)
    gram = np.zeros((buckets, buckets))
    left, offset = np.arange(len(row_ids)), 0
    while len(left):
        np.add.at(
            gram,
            (bucket_ids[left], bucket_ids[left + offset]),
            counts[left] * counts[left + offset],
        )
        offset += 1
        left = left[
            (left + offset < len(row_ids))
            & (row_ids.take(left + offset, mode="clip") == row_ids[left])
        ]
    marginals = np.bincount(bucket_ids, minlength=buckets), np.bincount(
        bucket_ids, counts, buckets
    )
    return np.vstack([*marginals, gram + np.triu(gram, 1).T])
