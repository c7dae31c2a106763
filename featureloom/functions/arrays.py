"""Column expressions for feature arrays, and Arrow/NumPy conversions for use inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    greatest,
    lit,
    log1p,
)

from featureloom.functions.values import ColumnOrName, as_column


def arg_max(values: ColumnOrName) -> Column:
    """Return the zero-based index of the maximum value, taking the first on ties."""
    return (array_position(as_column(values), array_max(as_column(values))) - 1).cast(
        "int"
    )


def log_sum_exp(values: ColumnOrName) -> Column:
    """Compute ``ln(sum(exp(values)))`` without overflowing on large values."""

    def log_add_exp(acc: Column, value: Column) -> Column:
        return greatest(acc, value) + log1p(exp(-F.abs(acc - value)))

    return aggregate(as_column(values), lit(float("-inf")), log_add_exp)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single contiguous array."""
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return column


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    column = to_contiguous_array(column)
    return (
        column.flatten().to_numpy(zero_copy_only=False),
        column.value_lengths().fill_null(0).to_numpy(),
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def build_sparse_vectors(
    lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, size: int
) -> pa.Array:
    """Build a column of MLlib sparse vectors. Row i takes the next ``lengths[i]`` values and ascending indices."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    fields = {
        "type": np.zeros(len(lengths), np.int8),
        "size": np.full(len(lengths), size, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values.astype(np.float64)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_column_to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert a binary column with exactly ``width`` bytes per value to a uint8 matrix."""
    fixed = to_contiguous_array(column).cast(pa.binary(width))
    if not len(fixed):
        return np.empty((0, width), np.uint8)
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Convert a uint8 matrix to a binary column with one value per row."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, np.uint8))
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, buffer]
    ).cast(pa.binary())
