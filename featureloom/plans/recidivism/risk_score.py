"""Evaluate how well an external screening tool's risk score predicts recidivism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from featureloom.catalog import job
from featureloom.operators.metrics import (
    binary_classification_metrics,
    classification_report,
)
from featureloom.plans.recidivism.features import LABEL
from featureloom.sources.tables import DEFENDANTS, DataLocation

DECISION_THRESHOLD = 0.5


@job
def risk_score_class_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report per-class and average precision, recall and F1 at the default decision threshold."""
    scored_df = DEFENDANTS.read(spark, data, ["risk_score", LABEL])
    predicted = (col("risk_score") >= DECISION_THRESHOLD).cast("int")
    return classification_report(
        scored_df.withColumn("predicted", predicted), LABEL, "predicted"
    )


@job
def risk_score_performance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the risk score's recall, precision, F1, accuracy and exact ROC AUC, overall and per race."""
    scored_df = DEFENDANTS.read(spark, data, ["race", "risk_score", LABEL])
    scopes = create_map(lit("all"), lit(""), lit("race"), col("race"))
    scoped_df = scored_df.select(
        explode(scopes).alias("scope", "race"), "risk_score", LABEL
    ).dropna(subset=["race"])
    return binary_classification_metrics(
        scoped_df, LABEL, "risk_score", DECISION_THRESHOLD, ["scope", "race"]
    )
