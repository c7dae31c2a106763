"""Hourly prediction of the end-of-day price change."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from featureloom.catalog import job
from featureloom.operators.metrics import r_squared, rmse
from featureloom.plans.evaluation import get_test_split, get_train_split, tune_pipeline
from featureloom.plans.prices.bars import BAR_KEY, read_bars
from featureloom.plans.prices.direction import forward_folds, hourly_examples
from featureloom.plans.prices.features import base_features
from featureloom.runtime import materialize
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import DataLocation
from featureloom.stages.regression import RidgeRegressor
from featureloom.stages.scaling import ArrayScaler
from featureloom.tuning.search import build_param_grid

TARGET = "pct_change_eod"
CANDIDATES = build_param_grid(penalty=[0.1, 1.0, 10.0])


@job
def price_change_regression_job(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Predict the end-of-day price change with a tuned ridge regression, and report the test RMSE."""
    outputs = Outputs.of(spark, output)
    scaler = ArrayScaler()
    examples = materialize(
        hourly_examples(base_features(read_bars(spark, data)), degree=1, label=TARGET)
    )
    train_df = get_train_split(examples)

    def build_pipeline(penalty: float) -> Pipeline:
        return Pipeline(
            stages=[scaler, RidgeRegressor(labelCol=TARGET, penalty=penalty)]
        )

    search, model = tune_pipeline(
        outputs,
        train_df,
        build_pipeline,
        CANDIDATES,
        forward_folds(train_df),
        TARGET,
        r_squared,
    )
    predictions = outputs.write(
        "predictions",
        model.transform(get_test_split(examples)).select(*BAR_KEY, TARGET, "predicted"),
    )
    test_rmse = (
        outputs.write("rmse", predictions.agg(rmse(TARGET, "predicted").alias("rmse")))
        .first()
        .rmse
    )
    return predictions.withColumns(
        {"penalty": lit(search.best["penalty"]), "rmse": lit(test_rmse).cast("double")}
    )
