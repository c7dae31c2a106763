"""Linear regression stages."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    lit,
    size,
    stddev_pop,
    zip_with,
)

from featureloom.functions.values import literal_array
from featureloom.stages.base import OnFeatures, Setting


class LinearModel(OnFeatures, Model):
    """Adds ``predicted``: the dot product of the feature array and the weights, plus the intercept."""

    weights = Setting("one weight per feature")
    intercept = Setting("the prediction for features that are all 0")

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        terms = zip_with(
            params.featuresCol,
            literal_array(params.weights, "double"),
            lambda x, weight: x * weight,
        )
        return df.withColumn(
            "predicted", aggregate(terms, lit(params.intercept), lambda acc, x: acc + x)
        )


class RidgeRegressor(OnFeatures, Estimator):
    """Minimizes the sum of squared errors plus ``penalty`` times the squared L2 norm, via MLlib's normal equations."""

    labelCol = Setting("the number to predict", "label")
    penalty = Setting(
        "the weight of the summed squared weights; the intercept is free", 1.0
    )

    def _fit(self, df: DataFrame) -> LinearModel:
        params = self.settings
        label = col(params.labelCol).cast("double")
        n_rows, n_features, mean, stddev = df.agg(
            count("*"), F.max(size(params.featuresCol)), avg(label), stddev_pop(label)
        ).first()
        if not n_rows:
            raise ValueError("training needs at least one row")
        if not stddev:
            return self.fitted(LinearModel, weights=[0.0] * n_features, intercept=mean)
        # Rescale the penalty: MLlib averages the errors and divides regParam by the label's standard deviation.
        regression = LinearRegression(
            regParam=params.penalty * stddev / n_rows,
            solver="normal",
            standardization=False,
        )
        model = regression.fit(
            df.select(
                array_to_vector(params.featuresCol).alias("features"),
                label.alias("label"),
            )
        )
        return self.fitted(
            LinearModel,
            weights=model.coefficients.toArray().tolist(),
            intercept=model.intercept,
        )
