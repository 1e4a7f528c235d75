"""Operations on matrices stored as DataFrames."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglode.operators.core.batches import as_list_array, as_matrix, reduce_batches
from loglode.operators.core.joins import lookup

SINGULAR_RATIO = 1e-6

_WELL_CONDITIONED_RATIO = 1e-2


class SingularMatrixError(ValueError):
    """Raised when a matrix cannot be inverted because its columns are linearly dependent."""


def pseudo_inverse(
    rows: DataFrame, singular_ratio: float = SINGULAR_RATIO
) -> DataFrame:
    """Add ``inverse_column``: the column of the Moore-Penrose inverse that corresponds to each row's ``coords``.

    A tall-skinny QR factorization reduces the rows to a small triangular factor with the same singular values, without
    squaring the condition number as the normal equations would. The inverse itself stays distributed.
    """
    r_factor = _compute_r_factor(rows, lambda matrix: matrix)
    if r_factor is None or r_factor.shape[0] < r_factor.shape[1]:
        raise SingularMatrixError(
            "The matrix is singular: it has fewer rows than columns."
        )
    _, sigma, vt = np.linalg.svd(r_factor)
    if sigma[-1] <= singular_ratio * sigma[0]:
        raise SingularMatrixError(
            f"The matrix is singular: its singular values span {sigma[-1]:g} to {sigma[0]:g}."
        )
    whitening = vt.T / sigma
    back_transform = whitening.T
    if sigma[-1] < _WELL_CONDITIONED_RATIO * sigma[0]:
        # Ill-conditioned input leaves the whitened columns not quite orthonormal; a second QR pass corrects for this.
        whitened_r = _compute_r_factor(rows, lambda matrix: matrix @ whitening)
        back_transform = np.linalg.solve(whitened_r.T @ whitened_r, whitening.T)

    @F.arrow_udf("array<double>")
    def inverse_column(coords: pa.Array) -> pa.Array:
        return as_list_array((as_matrix(coords) @ whitening) @ back_transform)

    return rows.withColumn("inverse_column", inverse_column("coords"))


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Convert column-major cells (``matrix_id``, ``n_rows``, ``pos``, ``cell``) to rows of ``row_idx`` and ``cells``.

    Every row is padded to the matrix width, with nulls for missing cells. Cells are deduplicated, and those with a
    negative position or no positive ``n_rows`` are dropped. Each aggregation group holds only one row of one matrix.
    """
    valid_cells = cells.where("pos >= 0 AND n_rows >= 1")
    shapes = valid_cells.groupBy("matrix_id").agg(
        F.max("n_rows").alias("height"), F.max("pos").alias("last_pos")
    )
    return (
        lookup(valid_cells, shapes, "matrix_id")
        .groupBy(
            "matrix_id",
            F.expr("last_pos div height + 1 AS width"),
            F.expr("pos % height AS row_idx"),
        )
        .agg(
            F.expr(
                "sort_array(collect_set(struct(pos div height AS place, cell))) AS stored"
            )
        )
        .select(
            "matrix_id",
            "row_idx",
            _to_dense_array(F.col("stored"), F.col("width")).alias("cells"),
        )
    )


def _to_dense_array(entries: Column, width: Column) -> Column:
    """Build a dense array from sparse (``place``, ``cell``) entries sorted by ``place``."""

    def nulls(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), count.cast("int"))

    def left_pad(entry: Column, index: Column) -> Column:
        gap = entry.place - F.coalesce(F.get(entries, index - 1).place + 1, F.lit(0))
        return F.when(gap >= 0, F.array_append(nulls(gap), entry.cell)).otherwise(
            F.array()
        )

    return F.concat(
        F.flatten(F.transform(entries, left_pad)),
        nulls(width - 1 - F.element_at(entries, -1).place),
    )


def _compute_r_factor(
    rows: DataFrame, preprocess: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    return reduce_batches(
        rows.select("coords"),
        lambda batch: np.linalg.qr(preprocess(as_matrix(batch["coords"])), mode="r"),
        lambda upper, lower: np.linalg.qr(np.vstack([upper, lower]), mode="r"),
    )
