"""Batched operations on several column subsets of a sparse matrix, sharing computation on frequent columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from featureloom.learning.matrices import Matrix, SparseRowMatrix

# Columns above this density are faster to multiply in dense form.
DENSITY_THRESHOLD = 0.03
# Values per dense chunk, sized to fit in the CPU cache.
DENSE_VALUES = 1 << 16


@dataclass(frozen=True)
class TermWeighting:
    """Derives one candidate's features from term counts over the combined vocabulary of all candidates."""

    columns: np.ndarray
    idf: np.ndarray | None

    def __call__(self, counts: SparseRowMatrix) -> SparseRowMatrix:
        rows = counts.select(self.columns)
        return rows if self.idf is None else rows.unit_rows(self.idf)


def _iter_dense_chunks(rows: SparseRowMatrix) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, dense chunk) pairs. The buffer is reused, so each chunk is overwritten by the next."""
    n_rows, width = rows.shape
    chunk_size = max(1, DENSE_VALUES // max(width, 1))
    buffer = np.zeros((chunk_size, width))
    flat_indices = rows.rows * width + rows.columns
    offsets = rows.rows.searchsorted(np.arange(0, n_rows + chunk_size, chunk_size))
    for start_row, (start, stop) in zip(
        range(0, n_rows, chunk_size), pairwise(offsets)
    ):
        chunk_indices = flat_indices[start:stop] - start_row * width
        buffer.ravel()[chunk_indices] = rows.values[start:stop]
        yield slice(start_row, start_row + chunk_size), buffer[: n_rows - start_row]
        buffer.ravel()[chunk_indices] = 0


def _spans(arrays: Sequence[np.ndarray]) -> list[slice]:
    return [
        slice(*bounds) for bounds in pairwise(accumulate(map(len, arrays), initial=0))
    ]


@dataclass(frozen=True)
class Alone:
    """Adapts a single matrix to the ``WeightedMatrixGroup`` interface."""

    matrix: Matrix

    def scores(self, weights: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [self.matrix.scores(*weights)]

    def weighted_sums(self, row_weights: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [self.matrix.weighted_sums(*row_weights)]


class WeightedMatrixGroup:
    """The matrices obtained by applying each of ``weightings`` to ``counts``.

    The most frequent terms appear in nearly every vocabulary and account for most entries. All matrices share one
    dense product over those columns, so each stores only its rare terms in sparse form.
    """

    def __init__(self, counts: SparseRowMatrix, weightings: Sequence[TermWeighting]):
        n_rows, width = counts.shape
        is_common = (
            np.bincount(counts.columns, minlength=width) > DENSITY_THRESHOLD * n_rows
        )
        rare_idx = np.flatnonzero(~is_common[counts.columns])
        rare = SparseRowMatrix(
            counts.rows[rare_idx],
            counts.columns[rare_idx],
            counts.values[rare_idx],
            counts.shape,
        )
        self._common = counts.select(np.flatnonzero(is_common))
        self._rare = [rare.select(w.columns) for w in weightings]
        # Indices of each matrix's common columns, within that matrix (_own) and within the shared matrix (_shared).
        self._own = [np.flatnonzero(is_common[w.columns]) for w in weightings]
        self._shared = [
            (np.cumsum(is_common) - 1)[w.columns[cols]]
            for w, cols in zip(weightings, self._own)
        ]
        self._idf = [
            np.ones(len(w.columns)) if w.idf is None else w.idf for w in weightings
        ]
        self._row_scales = self._inverse_lengths(weightings)

    def scores(self, weights: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Compute ``scores`` for each matrix with its corresponding weights."""
        products = self._products(
            self._common, self._rare, [w * idf for w, idf in zip(weights, self._idf)]
        )
        return [
            np.multiply(product, scale, out=product)
            for product, scale in zip(products, self._row_scales)
        ]

    def weighted_sums(self, row_weights: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Compute ``weighted_sums`` for each matrix with its corresponding row weights."""
        scaled = np.vstack(
            [w * scale for w, scale in zip(row_weights, self._row_scales)]
        )
        spans = _spans(row_weights)
        common_sums = np.zeros((len(scaled), self._common.shape[1]))
        for rows, chunk in _iter_dense_chunks(self._common):
            common_sums += scaled[:, rows] @ chunk
        sums = [
            rare.weighted_sums(scaled[span]) for rare, span in zip(self._rare, spans)
        ]
        for matrix_sums, span, local_cols, shared_cols, idf in zip(
            sums, spans, self._own, self._shared, self._idf
        ):
            matrix_sums[:, local_cols] = common_sums[span, shared_cols]
            matrix_sums *= idf
        return sums

    def _products(
        self,
        common: SparseRowMatrix,
        rare: list[SparseRowMatrix],
        weights: list[np.ndarray],
    ) -> list[np.ndarray]:
        spans = _spans(weights)
        stacked = np.zeros((spans[-1].stop, common.shape[1]))
        products = np.empty((spans[-1].stop, common.shape[0]))
        for matrix_weights, span, local_cols, shared_cols in zip(
            weights, spans, self._own, self._shared
        ):
            stacked[span, shared_cols] = matrix_weights[:, local_cols]
        for rows, chunk in _iter_dense_chunks(common):
            np.matmul(stacked, chunk.T, out=products[:, rows])
        for matrix, matrix_weights, span in zip(rare, weights, spans):
            if len(matrix.values):
                products[span] += matrix.scores(matrix_weights)
        return [products[span] for span in spans]

    def _inverse_lengths(
        self, weightings: Sequence[TermWeighting]
    ) -> list[np.ndarray | float]:
        """Return the inverse L2 norms of each matrix's IDF-weighted rows, or 1 for raw counts."""
        if all(w.idf is None for w in weightings):
            return [1.0] * len(weightings)
        common, *rare = (
            SparseRowMatrix(x.rows, x.columns, x.values**2, x.shape)
            for x in (self._common, *self._rare)
        )
        squared_norms = self._products(
            common, rare, [idf[None] ** 2 for idf in self._idf]
        )
        return [
            1.0 if w.idf is None else 1 / np.sqrt(sums + (sums == 0))
            for w, sums in zip(weightings, squared_norms)
        ]
