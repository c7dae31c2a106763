"""Classifiers that accept labels of any type and add ``predicted``, ``confidence`` and ``probabilities``."""

from __future__ import annotations

import math
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    lit,
    when,
)

from featureloom.functions.arrays import arg_max, matrix_to_list_column
from featureloom.functions.values import literal_array
from featureloom.learning.bins import BINS, Coding
from featureloom.learning.conditioning import FeatureStats, RandomRotation
from featureloom.learning.forest import HANDOVER_ROWS, grow_forests
from featureloom.learning.groves import SHUFFLE_COPIES
from featureloom.learning.logistic import (
    StoppingCriteria,
    RegressionSpec,
    MultiRegressionTrainer,
    class_probabilities,
)
from featureloom.learning.matrices import arrow_features, feature_matrix
from featureloom.learning.training_set import (
    FoldView,
    class_index,
    get_classes_and_row_count,
    training_set,
)
from featureloom.learning.trees import Growth, Size, Trees
from featureloom.learning.voting import Forests
from featureloom.runtime import cached, materialize, get_task_count
from featureloom.stages.base import Learner, OnFeatures, Setting

ROWS_PER_TREE_TASK = 20_000
MAX_TREE_TASKS = 20_000
VALUES_PER_REGRESSION_TASK = 1 << 20
REGRESSION_TOLERANCE = 1e-5
# Above this row count, regressions train on packed blocks, which takes far fewer iterations and tasks than MLlib.
MAX_MLLIB_ROWS = 100_000
# MLlib measures loss improvement over this many iterations, whereas the block solver measures it over one.
CONVERGENCE_WINDOW = 20


class Classifier(Learner):
    """Base estimator for predicting the class in ``labelCol``."""

    labelCol = Setting("the column of classes", "label")

    def _label_type(self, df: DataFrame) -> str:
        return df.schema[self.settings.labelCol].dataType.simpleString()


class ClassifierModel(OnFeatures, Model):
    """Base model that scores each row with a probability for each of ``classes``."""

    classes = Setting("the training classes in ascending order")
    labelType = Setting("their Spark type")

    def predict_with_confidence(self, df: DataFrame) -> DataFrame:
        """Add the most probable class and its probability from ``probabilities``. Ties go to the first class."""
        params = self.settings
        predicted = literal_array(params.classes, params.labelType)[
            arg_max("probabilities")
        ]
        return df.withColumns(
            {"predicted": predicted, "confidence": array_max("probabilities")}
        )


class LogisticModel(ClassifierModel):
    """Logistic regression model. Scoring needs no shuffle, so it also supports streaming DataFrames."""

    weights = Setting(
        "one row per class: a weight for each feature, then the intercept"
    )

    def importances(self) -> np.ndarray:
        """Return each feature's absolute weights summed over classes (its absolute coefficient, if binary)."""
        return np.abs(self.settings.weights[:, :-1]).sum(axis=0)

    def _transform(self, df: DataFrame) -> DataFrame:
        weights = self.settings.weights

        @arrow_udf("array<double>")
        def predict_proba(column: pa.Array) -> pa.Array:
            matrix = feature_matrix(column, weights.shape[1] - 1).in_double()
            return matrix_to_list_column(class_probabilities(matrix, weights).T)

        features = arrow_features(df, self.settings.featuresCol)
        return self.predict_with_confidence(
            df.withColumn("probabilities", predict_proba(features))
        )


class LogisticClassifier(Classifier):
    """L2-regularized logistic regression on unscaled features, where C weights the summed cross-entropy."""

    c = Setting("the weight of the loss against half the squared weights", 1.0)
    family = Setting(
        "multinomial, or binomial to penalise two classes as one weight vector",
        "multinomial",
    )
    maxIter = Setting("the most iterations", StoppingCriteria.max_passes)
    tol = Setting(
        "about how far above its least value the loss may end, relatively",
        REGRESSION_TOLERANCE,
    )
    blockRows = Setting("about how many rows one task sums over", 10_000)

    def _fit(self, df: DataFrame) -> LogisticModel:
        params = self.settings
        if not params.c > 0:
            raise ValueError("the regression needs a positive c")
        if df.count() > MAX_MLLIB_ROWS:
            return self._fit_on_blocks(df)
        is_vector = isinstance(df.schema[params.featuresCol].dataType, VectorUDT)
        vector = (
            col(params.featuresCol)
            if is_vector
            else array_to_vector(params.featuresCol)
        ).alias("_vector")
        with cached(df.select(*params.idCols, vector, params.labelCol)) as train_df:
            classes, n_rows = get_classes_and_row_count(train_df, params.labelCol)
            self._check_family(classes)
            labeled_df = train_df.withColumn(
                "_label", class_index(train_df, params.labelCol, classes)
            )
            stats = FeatureStats.of(labeled_df, "_vector", params.c * n_rows)
            if not is_vector and stats.gains_by_rotation():
                rotation = RandomRotation(len(stats.reach))
                rotated_df = rotation.apply(labeled_df, "_vector")
                stats = FeatureStats.of(rotated_df, "_vector", params.c * n_rows)
                weights = rotation.undo(
                    self._weights(rotated_df, stats, len(classes), n_rows)
                )
            else:
                weights = self._weights(labeled_df, stats, len(classes), n_rows)
        return self.fitted(
            LogisticModel,
            classes=classes,
            labelType=self._label_type(df),
            weights=weights,
        )

    def _check_family(self, classes: list) -> None:
        if self.settings.family == "binomial" and len(classes) > 2:
            raise ValueError(
                f"a binomial regression cannot tell {len(classes)} classes apart"
            )

    def _fit_on_blocks(self, df: DataFrame) -> LogisticModel:
        params = self.settings
        label_type = self._label_type(df)
        # Halve C for binomial: a single weight vector w has twice the L2 penalty of the pair (-w/2, w/2).
        spec = RegressionSpec(
            0, params.c / 2 if params.family == "binomial" else params.c
        )
        with training_set(
            df, params.featuresCol, params.idCols, params.labelCol
        ) as train:
            self._check_family(train.classes)
            trainer = MultiRegressionTrainer(train, [FoldView()], [spec], {})
            for fits in trainer.fit(
                StoppingCriteria(params.maxIter, params.tol / CONVERGENCE_WINDOW)
            ):
                return self.fitted(
                    LogisticModel,
                    classes=train.classes,
                    labelType=label_type,
                    weights=fits[0].weights,
                )
        raise ValueError("the regression needs finite features")

    def _weights(
        self, rows: DataFrame, stats: FeatureStats, n_classes: int, n_rows: int
    ) -> np.ndarray:
        params = self.settings
        feature_mask = stats.can_matter()
        if n_classes == 1 or not feature_mask.any():
            class_counts = np.array(
                [count for _, count in sorted(rows.groupBy("_label").count().collect())]
            )
            return np.column_stack(
                [
                    np.zeros((n_classes, len(feature_mask))),
                    np.log(class_counts / n_rows),
                ]
            )

        regression = LogisticRegression(
            featuresCol="_masked",
            labelCol="_label",
            family=params.family,
            standardization=False,
        )
        # MLlib stops on small improvements, so tighten the tolerance when poor conditioning slows convergence.
        scaled_tol = params.tol / math.sqrt(stats.unevenness())
        regression.setParams(
            regParam=1 / (params.c * n_rows), maxIter=params.maxIter, tol=scaled_tol
        )
        n_blocks = math.ceil(
            max(n_rows / params.blockRows, stats.n_values / VALUES_PER_REGRESSION_TASK)
        )
        sorted_df = rows.repartition(
            get_task_count(rows.sparkSession, n_blocks), *params.idCols
        ).sortWithinPartitions(*params.idCols)
        masker = ElementwiseProduct(
            scalingVec=Vectors.dense(feature_mask),
            inputCol="_vector",
            outputCol="_masked",
        )
        # Truncate the lineage first, since it would be sent to the tasks on every iteration.
        model = regression.fit(
            materialize(masker.transform(sorted_df).select("_masked", "_label"))
        )
        weights = np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )
        return (
            np.vstack([-weights, weights]) / 2
            if params.family == "binomial"
            else weights
        )


class ShallowForestModel(ClassifierModel):
    """Scores rows with an MLlib random forest. Null features yield null predictions."""

    forest = Setting("the MLlib model")

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total impurity decrease."""
        return self.settings.forest.featureImportances.toArray()

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        features = col(params.featuresCol)
        vectors = array_to_vector(
            coalesce(features, array_repeat(lit(0.0), params.forest.numFeatures))
        )
        scored_df = params.forest.transform(df.withColumn("_vector", vectors))
        probabilities = when(features.isNotNull(), vector_to_array("_votes")).alias(
            "probabilities"
        )
        return self.predict_with_confidence(
            scored_df.select(*df.columns, probabilities)
        )


class ShallowForestClassifier(Classifier):
    """Wraps MLlib's random forest, for trees shallow enough to keep the model small."""

    numTrees = Setting("how many trees to grow", 20)
    maxDepth = Setting("the most splits from root to leaf, up to 30", 10)
    criterion = Setting("gini or entropy", "gini")
    maxBins = Setting("the most thresholds to try per feature", 32)
    seed = Setting("the seed of the bootstrap samples and feature subsets", 0)

    def _fit(self, df: DataFrame) -> ShallowForestModel:
        params = self.settings
        forest = RandomForestClassifier(
            featuresCol="_vector",
            labelCol="_label",
            probabilityCol="_votes",
            rawPredictionCol="",
            predictionCol="",
            numTrees=params.numTrees,
            maxDepth=params.maxDepth,
            impurity=params.criterion,
            maxBins=params.maxBins,
            seed=params.seed,
        )
        with cached(
            df.select(*params.idCols, params.featuresCol, params.labelCol)
        ) as train_df:
            classes, n_rows = get_classes_and_row_count(train_df, params.labelCol)
            # MLlib's sampling depends on partition and row order, so repartition and sort by ID for determinism.
            n_tasks = min(n_rows // ROWS_PER_TREE_TASK + 1, MAX_TREE_TASKS)
            sorted_df = train_df.repartition(
                n_tasks, *params.idCols
            ).sortWithinPartitions(*params.idCols)
            label = class_index(train_df, params.labelCol, classes).alias("_label")
            model = forest.fit(
                sorted_df.select(
                    array_to_vector(params.featuresCol).alias("_vector"), label
                )
            )
        return self.fitted(
            ShallowForestModel,
            classes=classes,
            labelType=self._label_type(df),
            forest=model,
        )


class DeepForestModel(ClassifierModel):
    """Scores rows with a forest whose lower subtrees are stored in a table and read by the tasks."""

    numTrees = Setting("how many trees there are")
    criterion = Setting("the impurity that the splits lower")
    width = Setting("the number of features")
    edges = Setting(
        "the bin edges of each feature; None if the trees split on the values themselves"
    )
    tops = Setting("the upper levels of all trees, as bytes")
    places = Setting("the tree and the grove of each of those nodes")
    subtrees = Setting("the lower levels, a grove in each row")

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total impurity decrease."""
        return self._forests().importances(self.settings.criterion)

    def _forests(self) -> Forests:
        params = self.settings
        top_trees = Trees.from_bytes(params.tops.tobytes())
        encoding = Coding(params.width or len(params.edges), params.edges)
        return Forests(
            encoding,
            params.classes,
            params.numTrees,
            top_trees,
            params.places,
            params.subtrees,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        votes_df = self._forests().vote(
            df, params.featuresCol, df.columns, [Size(params.numTrees)]
        )
        return self.predict_with_confidence(
            votes_df.select(*df.columns, col("votes")[0].alias("probabilities"))
        )


class DeepForestClassifier(Classifier):
    """Trains a random forest or extremely randomized trees of any depth on feature arrays."""

    numTrees = Setting("how many trees to grow", 100)
    maxDepth = Setting("the most splits from root to leaf; None for no limit")
    minSplit = Setting("the least number of rows in a node that is split", 2)
    criterion = Setting("gini or entropy", "gini")
    maxFeatures = Setting("the features tried per split: sqrt or all", "sqrt")
    randomized = Setting(
        "whether to draw thresholds at random and use no bootstrap samples", False
    )
    maxBins = Setting(
        "the most bins per feature, up to 256; randomised trees use no bins", BINS
    )
    handoverRows = Setting(
        "the most distinct rows in a node that one task finishes; changes no tree",
        HANDOVER_ROWS,
    )
    shuffleCopies = Setting(
        "the most copies of a large table in a shuffle; changes no tree", SHUFFLE_COPIES
    )
    seed = Setting("the seed of all random draws", 0)

    @classmethod
    def of(cls, candidate: dict[str, Any], **kwargs: Any) -> DeepForestClassifier:
        """Create a classifier from a ``score_forests`` hyperparameter candidate."""
        names = {
            "n_trees": "numTrees",
            "max_depth": "maxDepth",
            "min_split": "minSplit",
            "max_features": "maxFeatures",
        }
        return cls(
            **{names.get(name, name): value for name, value in candidate.items()},
            **kwargs,
        )

    def _fit(self, df: DataFrame) -> DeepForestModel:
        params = self.settings
        growth = Growth(params.criterion, params.maxFeatures, params.randomized)
        size = Size(params.numTrees, params.maxDepth, params.minSplit)
        options = {
            "seed": params.seed,
            "handover_rows": params.handoverRows,
            "shuffle_copies": params.shuffleCopies,
        }
        forests = grow_forests(
            df,
            params.featuresCol,
            params.labelCol,
            [growth],
            size,
            params.maxBins,
            **options,
        )
        return self.fitted(
            DeepForestModel,
            classes=forests.classes,
            labelType=self._label_type(df),
            width=forests.coding.width,
            edges=forests.coding.edges,
            tops=np.frombuffer(forests.tops.to_bytes(), np.uint8),
            places=forests.places,
            subtrees=forests.subtrees,
        )
