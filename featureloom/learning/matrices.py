"""Dense and sparse matrix representations of a block's feature rows.

Weights and scores have one row per output, so each output's values are contiguous in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unwrap_udt

from featureloom.functions.arrays import to_contiguous_array, flatten_list_column

# Sorting entries by column is only worthwhile above this number of weighted sums.
MAX_UNSORTED_SUMS = 12
# Minimum average number of entries per row for a segmented sum to be worthwhile.
MIN_SEGMENT_ENTRIES = 20
# Entries per chunk, sized so that their products fit in the CPU cache.
ENTRIES_AT_ONCE = 1 << 14


class DenseRowMatrix:
    """A feature matrix backed by a dense array."""

    def __init__(self, values: np.ndarray):
        self.values, self.shape = values, values.shape

    def where(self, keep: np.ndarray) -> DenseRowMatrix:
        """Filter rows with a boolean mask."""
        return DenseRowMatrix(self.values[keep])

    def dense(self, dtype: type) -> np.ndarray:
        """Return the matrix as a dense array of the given dtype."""
        return self.values.astype(dtype, copy=False)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``weights`` with each row of the matrix."""
        return weights.astype(self.values.dtype, copy=False) @ self.values.T

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return one weighted sum of the matrix rows for each row of ``row_weights``."""
        return row_weights.astype(self.values.dtype, copy=False) @ self.values

    def column_squares(self) -> np.ndarray:
        """Return the sum of squares of each column."""
        return np.einsum("ij,ij->j", self.values, self.values, dtype=np.float64)

    def add_products(self, upper: np.ndarray) -> None:
        """Add the upper triangle of the columns' Gram matrix to the square matrix ``upper`` in place."""
        upper[: self.shape[1], : self.shape[1]] += np.triu(self.values.T @ self.values)

    def in_double(self) -> DenseRowMatrix:
        """Return the matrix in double precision."""
        return DenseRowMatrix(self.dense(np.float64))


def _scatter_add(
    slots: np.ndarray,
    weight_indices: np.ndarray,
    values: np.ndarray,
    n_slots: int,
    weights: np.ndarray,
) -> np.ndarray:
    """For each ``row`` of ``weights``, sum ``values * row[weight_indices]`` by output slot."""
    result = np.zeros((len(weights), n_slots))
    weights = weights.astype(np.float64, copy=False)
    for chunk in (
        slice(start, start + ENTRIES_AT_ONCE)
        for start in range(0, len(values), ENTRIES_AT_ONCE)
    ):
        for result_row, weight_row in zip(result, weights):
            products = weight_row[weight_indices[chunk]]
            np.add.at(
                result_row,
                slots[chunk],
                np.multiply(products, values[chunk], out=products),
            )
    return result


class _SegmentedSum:
    """A segmented sum of products over entries sorted by output slot."""

    def __init__(
        self,
        slots: np.ndarray,
        weight_indices: np.ndarray,
        values: np.ndarray,
        n_slots: int,
    ):
        self.starts = np.flatnonzero(np.append(slots[:1] >= 0, slots[1:] != slots[:-1]))
        self.filled = slots[self.starts]
        self.lookups = weight_indices
        self.values = values
        self.n_slots = n_slots

    def sums(self, weights: np.ndarray) -> np.ndarray:
        result = np.zeros((len(weights), self.n_slots))
        products = np.empty(len(self.values))
        for result_row, weight_row in zip(
            result, weights.astype(np.float64, copy=False)
        ):
            weight_row.take(self.lookups, out=products, mode="clip")
            result_row[self.filled] = np.add.reduceat(
                np.multiply(products, self.values, out=products), self.starts
            )
        return result


class SparseRowMatrix:
    """A sparse matrix in coordinate (COO) format, sorted by row, with the ``DenseRowMatrix`` interface."""

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        self.rows = rows
        self.columns = columns
        self.values = values
        self.shape = shape
        self._by_row = self._by_column = None

    def select(self, columns: np.ndarray) -> SparseRowMatrix:
        """Select the given columns, in the given order."""
        column_map = np.full(self.shape[1], -1)
        column_map[columns] = np.arange(len(columns))
        indices = np.flatnonzero((column_map >= 0).take(self.columns))
        new_cols = column_map.take(self.columns.take(indices))
        return SparseRowMatrix(
            self.rows.take(indices),
            new_cols,
            self.values.take(indices),
            (self.shape[0], len(columns)),
        )

    def unit_rows(self, column_weights: np.ndarray) -> SparseRowMatrix:
        """Apply the column weights, then L2-normalise each row."""
        weighted = self.values * column_weights[self.columns]
        norms = np.sqrt(np.bincount(self.rows, weighted * weighted, self.shape[0]))
        return SparseRowMatrix(
            self.rows, self.columns, weighted / norms[self.rows], self.shape
        )

    def where(self, keep: np.ndarray) -> SparseRowMatrix:
        mask = keep[self.rows]
        rows = (np.cumsum(keep) - 1)[self.rows[mask]]
        return SparseRowMatrix(
            rows,
            self.columns[mask],
            self.values[mask],
            (int(keep.sum()), self.shape[1]),
        )

    def dense(self, dtype: type) -> np.ndarray:
        values = np.zeros(self.shape, dtype)
        values[self.rows, self.columns] = self.values
        return values

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if len(self.values) < MIN_SEGMENT_ENTRIES * self.shape[0]:
            return _scatter_add(
                self.rows, self.columns, self.values, self.shape[0], weights
            )
        self._by_row = self._by_row or _SegmentedSum(
            self.rows, self.columns, self.values, self.shape[0]
        )
        return self._by_row.sums(weights)

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        if len(row_weights) <= MAX_UNSORTED_SUMS:
            return _scatter_add(
                self.columns, self.rows, self.values, self.shape[1], row_weights
            )
        if self._by_column is None:
            order = np.argsort(
                self.columns.astype(np.min_scalar_type(self.shape[1])), kind="stable"
            )
            self._by_column = _SegmentedSum(
                self.columns[order], self.rows[order], self.values[order], self.shape[1]
            )
        return self._by_column.sums(row_weights)

    def column_squares(self) -> np.ndarray:
        return np.bincount(self.columns, self.values * self.values, self.shape[1])

    def add_products(self, upper: np.ndarray) -> None:
        row_end = np.searchsorted(self.rows, self.rows, side="right")
        left = np.arange(len(self.rows))
        offset = 0
        # Pair each entry with itself, then with each later entry in its row, one offset per iteration.
        while len(left := left[left + offset < row_end[left]]):
            right, offset = left + offset, offset + 1
            left_cols = self.columns[left]
            right_cols = self.columns[right]
            flat_indices = np.minimum(left_cols, right_cols) * len(upper) + np.maximum(
                left_cols, right_cols
            )
            np.add.at(
                upper.reshape(-1), flat_indices, self.values[left] * self.values[right]
            )

    def in_double(self) -> SparseRowMatrix:
        return self


Matrix = DenseRowMatrix | SparseRowMatrix


def arrow_features(df: DataFrame, name: str) -> Column:
    """Return an array or MLlib vector column in the format that ``feature_matrix`` expects."""
    return (
        unwrap_udt(name)
        if isinstance(df.schema[name].dataType, VectorUDT)
        else col(name)
    )


def feature_matrix(
    column: pa.Array | pa.ChunkedArray, width: int
) -> DenseRowMatrix | SparseRowMatrix:
    """Convert an ``arrow_features`` column to a matrix: dense for arrays and sparse for vectors."""
    column = to_contiguous_array(column)
    if column.null_count:
        raise ValueError("a row has no features")
    if not pa.types.is_struct(column.type):
        values, lengths = flatten_list_column(column)
        if (lengths != width).any():
            raise ValueError(f"a row doesn't have {width} features")
        return DenseRowMatrix(
            values.astype(np.result_type(values, np.float32), copy=False).reshape(
                len(column), width
            )
        )
    values, lengths = flatten_list_column(column.field("values"))
    rows = np.repeat(np.arange(len(column)), lengths)
    columns = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[rows]
    has_indices = column.field("indices").is_valid().to_numpy(zero_copy_only=False)
    columns[has_indices[rows]] = flatten_list_column(column.field("indices"))[0]
    return SparseRowMatrix(rows, columns, values, (len(column), width))
