"""Persist completed trial scores so that an interrupted search can resume."""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass
from types import CodeType, FunctionType
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom import __version__
from featureloom.functions.values import named
from featureloom.runtime import collect_bounded, run_concurrently
from featureloom.sources import files
from featureloom.sources.outputs import Outputs

MAX_SCORES = 1_000_000
SCORE_SCHEMA = "candidate string, fold int, score double, seconds double, run int"


class Score(NamedTuple):
    """A candidate's accuracy on one fold, and its share of the time spent on that fold."""

    accuracy: float
    seconds: float


FAILED_SCORE = Score(-1.0, 0.0)


class Trial(NamedTuple):
    """A single fit, identified by its candidate (serialised by :func:`describe`) and fold index."""

    candidate: str
    fold: int


def describe(settings: Any) -> str:
    """Serialise settings to JSON that is stable across processes. Supports stages, functions, arrays and DataFrames."""

    def to_serialisable(obj: Any) -> Any:
        match obj:
            case Params():
                return {
                    type(obj).__name__: {
                        param.name: value
                        for param, value in obj.extractParamMap().items()
                    }
                }
            case FunctionType():
                closure_values = [
                    cell.cell_contents
                    for cell in obj.__closure__ or ()
                    if cell.cell_contents is not obj
                ]
                return [
                    obj.__module__,
                    obj.__qualname__,
                    obj.__code__,
                    obj.__defaults__,
                    closure_values,
                ]
            case CodeType():
                return [obj.co_code.hex(), obj.co_names, obj.co_consts]
            case DataFrame():
                return fingerprint(obj)
            case np.ndarray() | np.generic():
                return obj.tolist()
            case set() | frozenset():
                return sorted(map(describe, obj))
        return (
            asdict(obj)
            if is_dataclass(obj) and not isinstance(obj, type)
            else repr(obj)
        )

    return json.dumps(settings, sort_keys=True, default=to_serialisable)


def digest(settings: Any) -> str:
    """Return a short, stable hash of the settings."""
    return hashlib.sha256(describe(settings).encode()).hexdigest()[:24]


def fingerprint(df: DataFrame) -> list[str]:
    """Return the schema, row count and sum of row hashes in one scan, independent of row order and partitioning."""
    columns = [named(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    return [
        df.schema.simpleString(),
        *map(str, df.agg(count("*"), F.sum(row_hash)).first()),
    ]


class ScoreBook:
    """Store of a search's completed scores and the ``run`` that recorded each. In-memory only without ``outputs``.

    Each batch of scores is written atomically as one small Parquet file, so a search can be interrupted at any point.
    """

    def __init__(self, outputs: Outputs | None = None):
        self.outputs, self._lock, rows = outputs, threading.Lock(), []
        if outputs and files.list_names(outputs.spark, outputs.path("scores")):
            rows = sorted(
                collect_bounded(outputs.read("scores"), MAX_SCORES, "scores"),
                key=lambda row: -row.run,
            )
        self.scores = {
            Trial(row.candidate, row.fold): Score(row.score, row.seconds)
            for row in rows
        }
        self.runs = {Trial(row.candidate, row.fold): row.run for row in rows}
        self.run = max(self.runs.values(), default=0) + 1

    @classmethod
    def open(
        cls, outputs: Outputs, input_dfs: Sequence[DataFrame], *settings: Any
    ) -> ScoreBook:
        """Open the store for ``input_dfs`` and ``settings``, which cover everything except the candidate parameters.

        The directory is named by their hash, so scores for other data or settings are never read or modified.
        """
        fingerprints = run_concurrently(outputs.spark, fingerprint, input_dfs)
        return cls(
            outputs.child(f"searches/{digest([__version__, fingerprints, settings])}")
        )

    def record(self, scores: Mapping[Trial, Score]) -> None:
        """Record a batch of completed trial scores."""
        if self.outputs and scores:
            schema = to_arrow_schema(StructType.fromDDL(SCORE_SCHEMA))
            buffer = pa.BufferOutputStream()
            rows = [
                dict(zip(schema.names, (*trial, *score, self.run)))
                for trial, score in scores.items()
            ]
            pq.write_table(pa.Table.from_pylist(rows, schema), buffer)
            path = self.outputs.path(
                f"scores/run-{self.run:04d}-{uuid.uuid4().hex}.parquet"
            )
            files.write_bytes(self.outputs.spark, path, buffer.getvalue().to_pybytes())
        with self._lock:
            self.scores |= scores
            self.runs |= dict.fromkeys(scores, self.run)
