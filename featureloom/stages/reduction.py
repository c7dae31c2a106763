"""Dimensionality reduction with truncated SVD and PCA."""

from __future__ import annotations

from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from featureloom.functions.arrays import matrix_to_list_column
from featureloom.learning.blocks import RowTransform
from featureloom.learning.matrices import arrow_features, feature_matrix
from featureloom.learning.spectral import (
    MAX_WIDTH,
    Directions,
    lanczos_directions,
    leading_directions,
)
from featureloom.learning.training_set import BLOCK_ROWS, described_set, training_set
from featureloom.runtime import TooLargeError
from featureloom.stages.base import Learner, OnFeatures, Setting

# For sparse input, Lanczos iteration is faster once there are this many features and rows per component.
LANCZOS_WIDTH_PER_COMPONENT = 20
MAX_LOADINGS = 1 << 27


class ProjectionModel(OnFeatures, Model):
    """Projects each row's features, relative to ``origin``, onto the fitted components."""

    outputCol = Setting("the array of coordinates", "coordinates")
    directions = Setting(
        "orthonormal rows, strongest first, each with its largest loading positive"
    )
    origin = Setting("the point whose coordinates are all 0")

    def direction_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component, with its ``direction`` index and ``loadings`` array."""
        components = self.settings.directions
        indices = np.arange(len(components), dtype=np.int32)
        return spark.createDataFrame(
            pa.table(
                {"direction": indices, "loadings": matrix_to_list_column(components)}
            )
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        components = params.directions
        offset = params.directions @ params.origin

        @arrow_udf("array<double>")
        def project(column: pa.Array) -> pa.Array:
            return matrix_to_list_column(
                feature_matrix(column, components.shape[1])
                .in_double()
                .scores(components)
                .T
                - offset
            )

        return df.withColumn(
            params.outputCol, project(arrow_features(df, params.featuresCol))
        )


class _ProjectionEstimator(Learner):
    outputCol = Setting("the array of coordinates", "coordinates")
    k = Setting("how many directions to learn, if the rows have so many")
    blockRows = Setting("the most rows in one block", BLOCK_ROWS)
    centred: ClassVar[bool]

    def fit_described(self, df: DataFrame, featurize: RowTransform) -> ProjectionModel:
        """Fit on the feature arrays that ``featurize`` adds to ``df``. They are stored once and never shuffled."""
        return self._fit(df, featurize)

    def _fit(
        self, df: DataFrame, featurize: RowTransform | None = None
    ) -> ProjectionModel:
        components = self._directions(df, featurize)
        return self.fitted(
            ProjectionModel, directions=components.vectors, origin=components.origin
        )

    def _directions(self, df: DataFrame, featurize: RowTransform | None) -> Directions:
        params = self.settings
        is_sparse = not featurize and isinstance(
            df.schema[params.featuresCol].dataType, VectorUDT
        )
        build_training_set = (
            partial(described_set, df, featurize)
            if featurize
            else partial(training_set, df)
        )
        with build_training_set(
            params.featuresCol, params.idCols, block_rows=params.blockRows
        ) as train:
            is_small_k = (
                min(train.width, train.n_rows) >= LANCZOS_WIDTH_PER_COMPONENT * params.k
            )
            if train.width <= MAX_WIDTH and not (is_sparse and is_small_k):
                return leading_directions(train, params.k, self.centred)
            if params.k * train.width > MAX_LOADINGS:
                raise TooLargeError(
                    f"{params.k:,} directions of {train.width:,} features are too many to hold"
                )
            return lanczos_directions(train, params.k, self.centred)


class TruncatedSVD(_ProjectionEstimator):
    """Computes the top right singular vectors. The data is not centered, so sparse input stays sparse.

    ``k`` times the number of features is limited by ``MAX_LOADINGS``. For wider input, see ``WideTermSVD``.
    """

    centred = False


class PCA(_ProjectionEstimator):
    """Computes the mean and the top principal components, without whitening.

    Input may be dense or sparse. ``k`` times the number of features is limited by ``MAX_LOADINGS``.
    """

    centred = True
