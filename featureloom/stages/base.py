"""Base classes for ML stages: keyword params, persistence, and aggregation-based fitting."""

from __future__ import annotations

import io
import pkgutil
from abc import abstractmethod
from types import SimpleNamespace
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from featureloom.operators.columns import cast_to_doubles, require_columns
from featureloom.sources import files


class Setting(Param):
    """A ``Param`` with a default value, named after the class attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """Base stage that declares its params and fitted state as ``Setting`` attributes."""

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**values)

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every param, as a namespace."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )

    def fitted(self, model: type[Stage], **learned: Any) -> Any:
        """Instantiate ``model`` with the fitted values and the params it shares with this stage."""
        shared_params = {
            name: value
            for name, value in vars(self.settings).items()
            if hasattr(model, name)
        }
        return model(**{**shared_params, **learned})

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def _contains_stages(value: Any) -> bool:
    return isinstance(value, list | tuple) and any(
        isinstance(item, Params) or _contains_stages(item) for item in value
    )


class _StageWriter(MLWriter):
    """Saves DataFrames as Parquet, arrays in NumPy format, functions by qualified name and plain values as JSON."""

    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        class_name = f"{type(self.stage).__module__}.{type(self.stage).__name__}"
        param_map = {
            name: self._store(value, f"{path}/{name}")
            for name, value in vars(self.stage.settings).items()
        }
        metadata = {"class": class_name, "uid": self.stage.uid, "paramMap": param_map}
        files.write_json(self.sparkSession, f"{path}/metadata/part-00000", metadata)

    def _store(self, value: Any, path: str) -> tuple[str, Any]:
        """Serialize a value, writing to ``path`` if needed, and return its type tag and metadata payload."""
        if isinstance(value, DataFrame):
            value.write.parquet(path)
            return "table", None
        if isinstance(value, np.ndarray):
            np.save(buffer := io.BytesIO(), value)
            files.write_bytes(self.sparkSession, path, buffer.getvalue())
            return "array", None
        if isinstance(value, MLWritable):
            value.save(path)
            return "stage", None
        if callable(value):
            if "<" in value.__qualname__:
                raise ValueError(
                    f"only module-level functions can be saved, not {value.__qualname__}"
                )
            return "function", f"{value.__module__}:{value.__qualname__}"
        if _contains_stages(value):
            return "list", [
                self._store(item, f"{path}/{index}") for index, item in enumerate(value)
            ]
        return "plain", value


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        param_map = files.read_json(self.sparkSession, f"{path}/metadata/part-00000")[
            "paramMap"
        ]
        return self.kind(
            **{
                name: self._fetch(*entry, f"{path}/{name}")
                for name, entry in param_map.items()
            }
        )

    def _fetch(self, type_tag: str, payload: Any, path: str) -> Any:
        match type_tag:
            case "table":
                return self.sparkSession.read.parquet(path)
            case "array":
                return np.load(io.BytesIO(files.read_bytes(self.sparkSession, path)))
            case "stage":
                return DefaultParamsReader.loadParamsInstance(path, self.sparkSession)
            case "function":
                return pkgutil.resolve_name(payload)
            case "list":
                return [
                    self._fetch(*entry, f"{path}/{index}")
                    for index, entry in enumerate(payload)
                ]
        return payload


def model_roundtrip(model: Model, path: str) -> Model:
    """Save a fitted model or pipeline to ``path`` and return the reloaded copy."""
    model.save(path)
    return type(model).load(path)


class OnColumns(Stage):
    """Base stage that applies the same operation to several numeric columns. NaN is treated as missing."""

    inputCols = Setting("the numeric columns to read")
    outputCols = Setting("where to put the results; by default in place of the inputs")


class ColumnModel(OnColumns, Model):
    """Transforms each input column with an expression built from its fitted statistics."""

    learned = Setting("for each input column, what was learned about it")

    @abstractmethod
    def expression(self, value: Column, learned: dict[str, Any]) -> Column:
        """Return the output expression for one input column."""

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        require_columns(df, params.inputCols)
        exprs = (
            self.expression(col, params.learned[name])
            for name, col in cast_to_doubles(params.inputCols).items()
        )
        return df.withColumns(
            dict(zip(params.outputCols or params.inputCols, exprs, strict=True))
        )


class AggregateEstimator(OnColumns, Estimator):
    """Computes statistics for all input columns in a single aggregation.

    Subclasses implement ``statistics`` and set ``model`` to the ``ColumnModel`` that applies them.
    """

    model: ClassVar[type[ColumnModel]]

    @abstractmethod
    def statistics(self, value: Column) -> dict[str, Column]:
        """Return the aggregate expressions for one column, keyed by statistic name."""

    def _fit(self, df: DataFrame) -> ColumnModel:
        input_cols = self.settings.inputCols
        require_columns(df, input_cols)
        structs = (
            struct(
                *(
                    statistic.alias(key)
                    for key, statistic in self.statistics(col).items()
                )
            )
            for col in cast_to_doubles(input_cols).values()
        )
        column_stats = df.agg(*structs).first()
        return self.fitted(
            self.model,
            learned={name: row.asDict() for name, row in zip(input_cols, column_stats)},
        )


class OnFeatures(Stage):
    """Base stage that fits on or transforms a single column of feature arrays or vectors."""

    featuresCol = Setting("the column of feature arrays or vectors", "features")


class Learner(OnFeatures, Estimator):
    """Base estimator that repartitions by row ID, so results don't depend on input partitioning or order."""

    idCols = Setting("the columns that identify a row")
