"""PCA and truncated SVD for feature matrices narrow enough that the components fit in memory.

Block Lanczos iteration finds a few components of sparse or wide data without materialising the Gram matrix.
When the components are themselves comparable in size to that matrix, Spark aggregates it instead and a single
task decomposes it. Both methods are exact. For matrices of arbitrary width, see ``block_lanczos``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from featureloom.functions.arrays import (
    binary_column_to_matrix,
    matrix_to_binary_column,
)
from featureloom.learning.blocks import Block
from featureloom.learning.training_set import TrainingSet, FoldView
from featureloom.operators.ordering import union_batches
from featureloom.runtime import TooLargeError, broadcasting, get_task_count

# Maximum Gram matrix width, and the number of partial sums merged per stripe across all tasks.
MAX_WIDTH = 10_000
STRIPE_CELLS = 1 << 20
PIVOT_BATCH_SIZE = 256

# Eigenvalues below this fraction of the largest are numerical noise and do not count towards the rank.
RANK_TOLERANCE = 1e-7

STRIPE_SCHEMA = "view int, size long, first long, cells binary, sums binary"
DIRECTION_SCHEMA = (
    "view long, direction long, mean_square double, dtype string, loadings binary"
)

# Limits on the vectors and total values multiplied per Lanczos pass, and the number of passes between restarts.
PASS_VECTORS = 32
VALUES_PER_PASS = 1 << 22
PASSES_PER_RESTART = 10
# Convergence tolerance for residuals, relative to the largest eigenvalue, and the pass limit before failing.
RESIDUAL_TOLERANCE = 1e-11
MAX_PASSES = 2_000
# A variance below this fraction of the squared mean may be rounding error from centring.
CENTRING_ERROR = 1e-18


class Directions(NamedTuple):
    """Orthonormal row ``vectors`` in descending eigenvalue order, each with its largest loading positive.

    ``mean_squares`` holds the mean squared projections of the training rows, relative to ``origin``.
    """

    vectors: np.ndarray
    mean_squares: np.ndarray
    origin: np.ndarray

    @classmethod
    def oriented(
        cls, vectors: np.ndarray, mean_squares: np.ndarray, origin: np.ndarray
    ) -> Directions:
        """Build ``Directions`` by normalising the length and sign of each vector."""
        signs = np.where(
            vectors.max(axis=1, initial=0) >= -vectors.min(axis=1, initial=0), 1, -1
        )
        return cls(
            vectors * (signs / np.linalg.norm(vectors, axis=1))[:, None],
            mean_squares,
            origin,
        )

    @classmethod
    def of_view(cls, table: DataFrame, view: int) -> Directions:
        """Collect one view's components from a ``direction_table``."""
        rows = table.where(col("view") == view).toArrow().sort_by("direction")
        loadings = binary_column_to_matrix(
            rows["loadings"], len(rows["loadings"][0].as_py())
        ).view(rows["dtype"][0].as_py())
        return cls(loadings[1:], rows["mean_square"].to_numpy()[1:], loadings[0])


def _top_eigenpairs(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, and their eigenvectors as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvalues[::-1][:k], eigenvectors.T[::-1][:k]


def _top_eigenpairs_within_rank(
    gram: np.ndarray, k: int, rtol: float = RANK_TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = _top_eigenpairs(gram, k)
    within_rank = eigenvalues > rtol * eigenvalues.max(initial=0)
    return eigenvalues[within_rank], eigenvectors[within_rank]


def _orthonormalize_against(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthonormalise the rows of ``vectors`` against ``basis``. A second iteration corrects rounding error."""
    vectors = vectors[: basis.shape[1] - len(basis)]
    for _ in range(2):
        vectors = np.linalg.qr((vectors - vectors @ basis.T @ basis).T).Q.T
    return vectors


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], width: int, k: int, atol: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute up to ``k`` leading eigenpairs of a Gram matrix using only its products with row vectors.

    Uses thick-restart block Lanczos (Zhou and Saad, 2008). Repeated eigenvalues are found at least up to the block
    size. Residuals and eigenvalues up to ``atol``, the possible rounding error of the products, are treated as 0.
    """
    rng = np.random.default_rng(0)
    block_size = min(PASS_VECTORS, max(VALUES_PER_PASS // width, 1))
    basis = np.empty((0, width))
    projected = np.empty((0, 0))
    block = _orthonormalize_against(basis, rng.normal(size=(block_size, width)))
    for _ in range(MAX_PASSES):
        block_start = len(basis)
        basis = np.vstack([basis, block])
        products = multiply(block)
        coefficients = products @ basis.T
        projected = np.block(
            [[projected, coefficients[:, :block_start].T], [coefficients]]
        )
        eigenvalues, eigenvectors = _top_eigenpairs(projected, k + k // 2 + block_size)
        residual = products - coefficients @ basis
        # Small random noise supplies a new search direction when the products do not extend the basis.
        noise = rng.normal(
            0,
            (abs(eigenvalues[0]) or 1) * RESIDUAL_TOLERANCE / 100 / np.sqrt(width),
            residual.shape,
        )
        block = _orthonormalize_against(basis, residual + noise)
        residual_norms = np.linalg.norm(
            eigenvectors[:k, block_start:] @ (residual @ block.T), axis=1
        )
        if len(basis) >= min(k, width) and residual_norms.max() <= max(
            RESIDUAL_TOLERANCE * eigenvalues[0], atol
        ):
            eigenvalues, eigenvectors = _top_eigenpairs_within_rank(projected, k)
            return (
                eigenvalues[eigenvalues > atol],
                eigenvectors[eigenvalues > atol] @ basis,
            )
        if len(basis) >= 2 * k + PASSES_PER_RESTART * block_size:
            basis = eigenvectors @ basis
            projected = np.diag(eigenvalues)
    raise RuntimeError(f"the directions have not settled after {MAX_PASSES:,} passes")


def _multiply_gram(
    rows: TrainingSet, origin: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply ``vectors`` by the Gram matrix of the rows centred on ``origin``, without materialising it."""
    width = rows.width

    def compute_partial_sums(
        blocks: Iterator[Block],
    ) -> Iterator[tuple[str, np.ndarray]]:
        local_vectors, offsets = broadcast.value
        for matrix in (FoldView().of(block, width)[0].in_double() for block in blocks):
            projections = matrix.scores(local_vectors) - offsets[:, None]
            yield from {
                "rows": matrix.weighted_sums(projections),
                "weights": projections.sum(axis=1),
            }.items()

    with broadcasting(
        rows.blocks.frame.sparkSession,
        (np.ascontiguousarray(vectors), vectors @ origin),
    ) as broadcast:
        sums = rows.blocks.total(compute_partial_sums, vectors.nbytes)
    if not np.isfinite(sums["rows"]).all():
        raise ValueError("directions need finite features")
    return sums["rows"] - np.outer(sums["weights"], origin)


def _mean(rows: TrainingSet) -> np.ndarray:
    width = rows.width

    def compute_partial_sums(
        blocks: Iterator[Block],
    ) -> Iterator[tuple[str, np.ndarray]]:
        for matrix in (FoldView().of(block, width)[0].in_double() for block in blocks):
            yield "rows", matrix.weighted_sums(np.ones((1, matrix.shape[0])))[0]

    return rows.blocks.total(compute_partial_sums, 8 * width)["rows"] / rows.n_rows


def measure_directions(rows: TrainingSet, vectors: np.ndarray) -> Directions:
    """Build ``Directions`` from orthonormal ``vectors``, computing uncentred mean squared projections in one pass."""
    width = rows.width

    def compute_partial_sums(
        blocks: Iterator[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for matrix in (FoldView().of(block, width)[0].in_double() for block in blocks):
            for start in range(0, len(broadcast.value), PASS_VECTORS):
                yield start, np.square(
                    matrix.scores(broadcast.value[start : start + PASS_VECTORS])
                ).sum(axis=1)

    with broadcasting(rows.blocks.frame.sparkSession, vectors) as broadcast:
        sums_of_squares = [
            sums for _, sums in sorted(rows.blocks.total(compute_partial_sums).items())
        ]
    return Directions(
        vectors, np.concatenate([[], *sums_of_squares]) / rows.n_rows, np.zeros(width)
    )


def lanczos_directions(rows: TrainingSet, k: int, centred: bool) -> Directions:
    """Compute up to ``k`` principal components if ``centred``, or singular vectors otherwise, capped at the rank.

    Each pass over the data updates a whole block of vectors, so a few components take about ten passes. Sparse rows
    stay sparse even if ``centred``, since centring is applied only to their projections.
    """
    origin = _mean(rows) if centred else np.zeros(rows.width)
    atol = CENTRING_ERROR * rows.n_rows * (origin @ origin)
    eigenvalues, vectors = leading_eigenpairs(
        partial(_multiply_gram, rows, origin), rows.width, k, atol
    )
    return Directions.oriented(vectors, eigenvalues / rows.n_rows, origin)


def _pivoted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Return a pivoted Cholesky factor of shape (rank, width) such that ``factor.T @ factor`` equals ``gram``."""
    factor = np.empty((0, len(gram)))
    residual_diag = gram.diagonal().copy()
    while residual_diag.max() > RANK_TOLERANCE**1.5 * gram.diagonal().max():
        pivots = np.argsort(-residual_diag, kind="stable")[:PIVOT_BATCH_SIZE]
        panel = gram[pivots] - factor[:, pivots].T @ factor
        eigenvalues, eigenvectors = _top_eigenpairs_within_rank(
            panel[:, pivots], len(pivots), RANK_TOLERANCE**0.5
        )
        factor = np.vstack(
            [factor, new_rows := eigenvectors / np.sqrt(eigenvalues)[:, None] @ panel]
        )
        residual_diag -= np.einsum("ij,ij->j", new_rows, new_rows)
    return factor


def _decompose(upper: np.ndarray, k: int, centred: bool) -> Directions:
    """Compute components from the upper triangle of the Gram matrix of the features plus a final column of ones."""
    gram = upper[:-1, :-1] + np.triu(upper[:-1, :-1], 1).T
    sums = upper[:-1, -1]
    n_rows = max(upper[-1, -1], 1)
    if centred:
        eigenvalues, vectors = _top_eigenpairs(
            gram - np.outer(sums, sums / n_rows), min(k, int(n_rows) - 1)
        )
    elif n_rows < len(gram):
        factor = _pivoted_cholesky(gram)
        eigenvalues, left_singular_vectors = _top_eigenpairs_within_rank(
            factor @ factor.T, k
        )
        vectors = left_singular_vectors @ factor
    else:
        eigenvalues, vectors = _top_eigenpairs_within_rank(gram, k)
    return Directions.oriented(
        vectors, eigenvalues / n_rows, sums / n_rows if centred else np.zeros(len(gram))
    )


def _serialize_stripe(
    view: int, size: int, first: int, sums: np.ndarray
) -> pa.RecordBatch:
    indices = np.flatnonzero(sums).astype(np.int32)
    columns = {
        "size": [size],
        "first": [first],
        "cells": [indices.tobytes()],
        "sums": [sums[indices].tobytes()],
    }
    return pa.record_batch({"view": pa.array([view], pa.int32())} | columns)


def _products(rows: TrainingSet, number: int, view: FoldView, stripe: int) -> DataFrame:
    """Compute each task's partial Gram matrix for one view, emitting its non-zero cells in stripes."""
    width = rows.width

    def compute_partial_gram(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        upper = None
        for matrix in (view.of(block, width)[0].in_double() for block in blocks):
            if matrix.shape[1] > MAX_WIDTH:
                raise TooLargeError(
                    f"cannot sum the products of more than {MAX_WIDTH:,} features"
                )
            upper = np.zeros((matrix.shape[1] + 1,) * 2) if upper is None else upper
            matrix.add_products(upper)
            upper[:, -1] += np.append(
                matrix.weighted_sums(np.ones((1, matrix.shape[0]))), matrix.shape[0]
            )
        for start in range(0, 0 if upper is None else upper.size, stripe):
            yield _serialize_stripe(
                number, len(upper), start, upper.ravel()[start : start + stripe]
            )

    return rows.blocks.of_source(view.source).map(compute_partial_gram, STRIPE_SCHEMA)


def _sum_stripes(
    stripes: Iterator[pa.RecordBatch], stripe: int | None = None
) -> tuple[dict, np.ndarray]:
    """Return the last input row and the sum of the stripes: ``stripe`` cells if given, else the flattened matrix."""
    total, is_full_matrix = None, stripe is None
    for row in (row for batch in stripes for row in batch.to_pylist()):
        total = (
            np.zeros(row["size"] ** 2 if is_full_matrix else stripe)
            if total is None
            else total
        )
        total[
            row["first"] * is_full_matrix + np.frombuffer(row["cells"], np.int32)
        ] += np.frombuffer(row["sums"])
    return row, total


def direction_table(
    rows: TrainingSet,
    views: Sequence[FoldView],
    k: int,
    centred: bool,
    dtype: str = "<f8",
) -> DataFrame:
    """Return each view's origin followed by up to ``k`` principal components if ``centred``, else singular vectors.

    Singular vectors are capped at the rank, and principal components at the row count minus one. Each task
    holds one view's Gram matrix at a time, and the views are decomposed in parallel.
    """

    def merge_stripes(stripes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, total = _sum_stripes(stripes, stripe_size)
        yield _serialize_stripe(row["view"], row["size"], row["first"], total)

    def decompose_view(stripes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, total = _sum_stripes(stripes)
        components = _decompose(total.reshape(row["size"], -1), k, centred)
        loadings = np.ascontiguousarray(
            np.vstack([components.origin, components.vectors]), dtype
        )
        yield pa.record_batch(
            {
                "view": np.full(len(loadings), row["view"]),
                "direction": np.arange(len(loadings)) - 1,
                "mean_square": np.append(0.0, components.mean_squares),
                "dtype": pa.repeat(dtype, len(loadings)),
                "loadings": matrix_to_binary_column(loadings.view(np.uint8)),
            }
        )

    stripe_size = max(
        1,
        STRIPE_CELLS
        // get_task_count(rows.blocks.frame.sparkSession, rows.blocks.shards),
    )
    stripes_df = union_batches(
        [
            _products(rows, view_id, view, stripe_size)
            for view_id, view in enumerate(views)
        ]
    )
    merged_df = stripes_df.groupBy("view", "first").applyInArrow(
        merge_stripes, STRIPE_SCHEMA
    )
    by_view = merged_df.repartitionById(
        get_task_count(merged_df.sparkSession, len(views)), "view"
    ).groupBy("view")
    return by_view.applyInArrow(decompose_view, DIRECTION_SCHEMA)


def leading_directions(
    rows: TrainingSet, k: int, centred: bool, dtype: str = "<f8"
) -> Directions:
    """Compute ``direction_table`` on the full, untransformed training set and collect it to the driver."""
    return Directions.of_view(direction_table(rows, [FoldView()], k, centred, dtype), 0)
