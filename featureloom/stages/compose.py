"""Pipeline composition. Branches add columns to the same DataFrame, so combining their outputs needs no join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, struct
from pyspark.sql.types import ArrayType

from featureloom.functions.values import named
from featureloom.runtime import run_concurrently
from featureloom.stages.base import Setting, Stage

Step = Estimator | Transformer


class FunctionTransformer(Stage, Transformer):
    """Applies a function to a DataFrame. The stage can be saved only if the function is importable."""

    function = Setting("a function from DataFrame to DataFrame")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.transform(self.settings.function)


class FeatureAssembler(Stage, Transformer):
    """Concatenates numeric, boolean and array columns into an array of doubles; null if any input array is null."""

    inputCols = Setting("the columns to join, in order")
    outputCol = Setting("the column of feature arrays", "features")

    def _transform(self, df: DataFrame) -> DataFrame:
        def to_double_array(name: str) -> Column:
            is_array = isinstance(df.schema[name].dataType, ArrayType)
            return (named(name) if is_array else array(named(name))).cast(
                "array<double>"
            )

        params = self.settings
        return df.withColumn(
            params.outputCol, concat(*map(to_double_array, params.inputCols))
        )


def _get_output_columns(step: Step) -> list[str]:
    for name in ("outputCols", "outputCol", "inputCols"):
        if (
            step.hasParam(name)
            and step.isDefined(name)
            and (value := step.getOrDefault(name))
        ):
            return [value] if isinstance(value, str) else list(value)
    raise ValueError(f"{step} names no output columns")


class FeatureUnionModel(Stage, Model):
    """Applies the fitted branches, preserving the input columns and keeping any columns they add."""

    branches = Setting("the fitted steps of each branch")
    outputCol = Setting("the column of feature arrays", "features")

    def _transform(self, df: DataFrame) -> DataFrame:
        params, backup_col = self.settings, f"_{self.uid}"
        branch_cols = [f"{backup_col}_{index}" for index in range(len(params.branches))]
        result_df = df.withColumn(backup_col, struct(*map(named, df.columns)))
        original_cols = {name: col(backup_col)[name] for name in df.columns}
        for steps, branch_col in zip(params.branches, branch_cols):
            assembler = FeatureAssembler(
                inputCols=_get_output_columns(steps[-1]), outputCol=branch_col
            )
            result_df = (
                PipelineModel([*steps, assembler])
                .transform(result_df)
                .withColumns(original_cols)
            )
        return result_df.withColumn(params.outputCol, concat(*branch_cols)).drop(
            backup_col, *branch_cols
        )


class FeatureUnion(Stage, Estimator):
    """Fits branches concurrently on the same DataFrame and concatenates the outputs of their final steps."""

    branches = Setting("the steps of each branch; no branch sees what another changes")
    outputCol = Setting("the column of feature arrays", "features")

    def _fit(self, df: DataFrame) -> FeatureUnionModel:
        def fit(steps: Sequence[Step]) -> list[Transformer]:
            return Pipeline(stages=list(steps)).fit(df).stages

        return self.fitted(
            FeatureUnionModel,
            branches=run_concurrently(df.sparkSession, fit, self.settings.branches),
        )


def build_column_transformer(
    transformers: Sequence[tuple[Stage, Sequence[str]]], output: str = "features"
) -> FeatureUnion:
    """Build a ``FeatureUnion`` from ``(stage, columns)`` pairs. Unlisted columns are excluded from the features."""
    branches = [
        [stage.copy({stage.inputCols: list(columns)})]
        for stage, columns in transformers
    ]
    return FeatureUnion(branches=branches, outputCol=output)
