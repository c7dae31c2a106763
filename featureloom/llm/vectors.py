"""Helpers for validating embedding columns and converting them to NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
)

from featureloom.functions.arrays import to_contiguous_array


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether an array of doubles is valid for cosine similarity: non-null, nonzero and entirely finite."""
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    has_no_nulls = array_contains(vector, lit(float("inf"))).isNotNull()
    return coalesce(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), lit(False))


def downcast_vectors(df: DataFrame) -> DataFrame:
    """Cast the ``vector`` column of a materialized DataFrame to single precision if the cast is lossless.

    This halves the shuffle size of the vectors. :func:`vector_matrix` casts them back to double precision.
    """
    float_vector = col("vector").cast("array<float>")
    is_lossless = df.where(
        col("vector") != float_vector.cast("array<double>")
    ).isEmpty()
    return df.withColumn("vector", float_vector) if is_lossless else df


def vector_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to avoid overflow without changing cosines."""
    matrix = (
        to_contiguous_array(vectors)
        .flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def split_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split a batch into groups of rows with the same ``vector`` dimension."""
    dims = to_contiguous_array(batch["vector"]).value_lengths().to_numpy()
    return (batch.filter(dims == dim) for dim in np.unique(dims))
