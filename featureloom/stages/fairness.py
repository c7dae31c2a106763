"""Fair representation learning: encode rows as mixtures of prototypes balanced across two protected groups."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, size, when, xxhash64

from featureloom.functions.arrays import matrix_to_list_column
from featureloom.learning.blocks import packed
from featureloom.learning.matrices import feature_matrix
from featureloom.learning.prototypes import (
    PrototypeObjective,
    learn_prototypes,
    compute_memberships,
)
from featureloom.learning.training_set import BLOCK_ROWS, MIN_BLOCKS
from featureloom.runtime import cached
from featureloom.stages.base import OnFeatures, Setting


class FairRepresentationModel(OnFeatures, Model):
    """Reconstructs each row as a membership-weighted sum of the prototypes. No group or label is required."""

    outputCol = Setting("the array that holds the representation", "representation")
    prototypes = Setting("one row of coordinates per prototype")
    outcomeWeights = Setting("each prototype's probability of the label 1")
    loss = Setting("the loss over all training rows")
    passes = Setting("how many passes over the rows the descent took")

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        prototypes = params.prototypes

        @arrow_udf("array<double>")
        def reconstruct(column: pa.Array) -> pa.Array:
            x = np.ascontiguousarray(
                feature_matrix(column, prototypes.shape[1]).values.T
            )
            # Unlike a matrix product, this sum is bitwise identical for equal rows at any position in a batch.
            return matrix_to_list_column(
                sum(map(np.outer, compute_memberships(x, prototypes)[0], prototypes))
            )

        return df.withColumn(params.outputCol, reconstruct(params.featuresCol))


class FairRepresentation(OnFeatures, Estimator):
    """Learns prototypes from the rows whose group and label are each 0 or 1.

    The loss weights control the trade-off between accuracy and parity; no level of fairness is guaranteed.
    """

    outputCol = Setting("the array that holds the representation", "representation")
    groupCol = Setting(
        "the protected group: 0 or 1, or anything else for rows that take no part"
    )
    labelCol = Setting("the outcome, 0 or 1", "label")
    k = Setting("how many prototypes to learn", 5)
    reconstructionWeight = Setting("the weight of the reconstruction error", 0.5)
    predictionWeight = Setting("the weight of the cross-entropy", 0.2)
    parityWeight = Setting("the weight of the gap between the groups", 0.2)
    maxEvaluations = Setting(
        "the most evaluations of the loss, over all starts and passes", 5_000
    )
    maxPasses = Setting(
        "the most passes of the descent; drawing its starts takes k more", 40
    )
    blockRows = Setting("the most distinct rows in one block", BLOCK_ROWS)
    seed = Setting("the seed of the starting points", 0)

    def _fit(self, df: DataFrame) -> FairRepresentationModel:
        params = self.settings
        group = col(params.groupCol)
        label = col(params.labelCol)
        valid_df = df.where(group.isin(0, 1) & label.isin(0, 1)).select(
            col(params.featuresCol).alias("features"),
            group.cast("int").alias("group"),
            label.cast("int").alias("label"),
        )
        with cached(
            valid_df.groupBy(*valid_df.columns)
            .count()
            .withColumn("ticket", xxhash64(*valid_df.columns))
        ) as deduped_df:
            count_exprs = (
                F.sum(when(col("group") == group_id, col("count")).otherwise(0))
                for group_id in (0, 1)
            )
            n_distinct, n_features, *group_counts = deduped_df.agg(
                count("*"), F.max(size("features")), *count_exprs
            ).first()
            if not n_distinct:
                raise ValueError("no training row has a group and a label of 0 or 1")
            loss_weights = (
                params.reconstructionWeight,
                params.predictionWeight,
                params.parityWeight,
            )
            objective = PrototypeObjective(
                params.k, n_features, tuple(group_counts), *loss_weights
            )
            with packed(
                deduped_df, max(MIN_BLOCKS, math.ceil(n_distinct / params.blockRows))
            ) as blocks:
                loss, solution, passes = learn_prototypes(
                    blocks,
                    objective,
                    params.maxEvaluations,
                    params.maxPasses,
                    params.seed,
                )
        prototypes, outcome_weights = objective.unpack(solution)
        learned = {
            "prototypes": prototypes,
            "outcomeWeights": outcome_weights.tolist(),
            "loss": float(loss),
        }
        return self.fitted(FairRepresentationModel, passes=passes, **learned)
