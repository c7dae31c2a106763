"""Read and write network weights and vocabularies, with size limits on tables collected to the driver."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from pyspark.sql.pandas.types import to_arrow_schema

from featureloom.functions.arrays import flatten_list_column, matrix_to_list_column
from featureloom.functions.subwords import END, PADDING, START, UNKNOWN
from featureloom.runtime import TooLargeError, collect_bounded
from featureloom.sources import files
from featureloom.sources.tables import (
    NET_WEIGHTS,
    STOP_WORDS,
    WORD_PIECES,
    DataLocation,
    Table,
)

MAX_WEIGHTS = 1 << 27
MAX_WORDS = 1 << 20

Tensors = dict[str, np.ndarray]


def _fetch(df: DataFrame, array_col: str) -> pa.Table:
    if (df.agg(F.sum(size(array_col) + 1)).first()[0] or 0) > MAX_WEIGHTS:
        raise TooLargeError(f"{array_col} holds more than {MAX_WEIGHTS:,} values")
    return df.toArrow()


def _store(spark: SparkSession, folder: str, table: Table, columns: list) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns, schema=to_arrow_schema(table.schema())), buffer)
    files.write_bytes(
        spark, f"{folder}/{table.name}.parquet", buffer.getvalue().to_pybytes()
    )


def read_stop_words(spark: SparkSession, location: DataLocation) -> tuple[str, ...]:
    """Read stop words sorted by code point, defaulting to Spark's English list if the path mapping omits the table."""
    if isinstance(location, Mapping) and STOP_WORDS.name not in location:
        return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))
    return tuple(
        sorted(
            row.word
            for row in collect_bounded(
                STOP_WORDS.read(spark, location), MAX_WORDS, "stop words"
            )
        )
    )


def read_tensors(spark: SparkSession, location: DataLocation) -> Tensors:
    """Read the ``net_weights`` table as tensors keyed by name."""
    table = _fetch(NET_WEIGHTS.read(spark, location), "weights").sort_by("tensor_name")
    return {
        name.as_py(): values.values.to_numpy().reshape(dims.as_py())
        for name, dims, values in zip(*table.columns)
    }


def write_tensors(spark: SparkSession, folder: str, tensors: Tensors) -> None:
    """Write tensors to ``folder`` as a ``net_weights`` input table."""
    shapes = [tensor.shape for tensor in tensors.values()]
    values = [tensor.ravel() for tensor in tensors.values()]
    _store(spark, folder, NET_WEIGHTS, [list(tensors), shapes, values])


def read_piece_ids(spark: SparkSession, location: DataLocation) -> dict[str, int]:
    """Read the subword-to-ID mapping from the ``word_pieces`` table."""
    return dict(
        collect_bounded(
            WORD_PIECES.read(spark, location, ["piece", "piece_id"]),
            MAX_WORDS,
            "word pieces",
        )
    )


def read_vocabulary(spark: SparkSession, path: str) -> dict[str, int]:
    """Read the subword-to-ID mapping from a ``.json`` object or a text file with one subword per line."""
    if not files.exists(spark, path):
        raise ValueError(f"there is no vocabulary at {path}")
    text = files.read_bytes(spark, path).decode()
    lines = (line.removesuffix("\r") for line in text.removesuffix("\n").split("\n"))
    piece_ids = (
        json.loads(text)
        if path.endswith(".json")
        else {piece: index for index, piece in enumerate(lines)}
    )
    if missing := [
        piece for piece in (PADDING, UNKNOWN, START, END) if piece not in piece_ids
    ]:
        raise ValueError(f"the vocabulary {path} lacks {', '.join(missing)}")
    return piece_ids


def read_word_pieces(
    spark: SparkSession, location: DataLocation
) -> tuple[dict[str, int], np.ndarray]:
    """Read the subword-to-ID mapping and the embedding matrix, both in ascending ID order."""
    table = _fetch(WORD_PIECES.read(spark, location), "piece_vector").sort_by(
        "piece_id"
    )
    piece_ids = dict(zip(table["piece"].to_pylist(), table["piece_id"].to_pylist()))
    return piece_ids, flatten_list_column(table["piece_vector"])[0].reshape(
        len(piece_ids), -1
    )


def write_word_pieces(
    spark: SparkSession, folder: str, piece_ids: dict[str, int], embeddings: np.ndarray
) -> None:
    """Write subwords and their embeddings to ``folder`` as a ``word_pieces`` input table."""
    _store(
        spark,
        folder,
        WORD_PIECES,
        [list(piece_ids), list(piece_ids.values()), matrix_to_list_column(embeddings)],
    )
