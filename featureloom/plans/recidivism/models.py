"""Three recidivism models that differ only in how they handle the protected attribute."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from featureloom.catalog import job
from featureloom.functions.values import any_flag
from featureloom.operators.columns import drop_missing
from featureloom.operators.metrics import binary_classification_metrics
from featureloom.operators.ordering import union_batches
from featureloom.operators.splits import stratified_split
from featureloom.plans.evaluation import (
    get_test_split,
    save_and_reload_model,
    get_train_split,
    write_predictions,
)
from featureloom.plans.recidivism.features import (
    CATEGORICAL_COLUMNS,
    JUVENILE_COUNT_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    build_feature_encoder,
    fair_representation,
    read_defendants,
    with_codes,
)
from featureloom.runtime import materialize, run_concurrently, repartition_if_small
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import DEFENDANTS, DataLocation
from featureloom.stages.classifiers import ShallowForestClassifier
from featureloom.stages.compose import FunctionTransformer, Step
from featureloom.stages.power import GroupNormalizer
from featureloom.stages.scaling import ArrayScaler

TEST_SIZE = 0.3


def _build_baseline_steps() -> list[Step]:
    return [build_feature_encoder()]


def _build_group_normalized_steps() -> list[Step]:
    return [
        GroupNormalizer(inputCol="priors_count", groupCol="race"),
        build_feature_encoder(),
    ]


def _build_fair_representation_steps() -> list[Step]:
    normalizer = GroupNormalizer(inputCol="priors_count", groupCol="race_code")
    return [
        FunctionTransformer(function=with_codes),
        normalizer,
        fair_representation(),
        ArrayScaler(),
    ]


VARIANTS = {
    "baseline": _build_baseline_steps,
    "group_normalized": _build_group_normalized_steps,
    "fair_representation": _build_fair_representation_steps,
}


def split_defendants(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign defendants with a label, age and prior offence count to a stratified train/test split in ``side``."""
    valid_df = drop_missing(read_defendants(spark, data), NUMERIC_COLUMNS).where(
        col(LABEL).isin(0, 1)
    )
    split_df = stratified_split(
        repartition_if_small(valid_df, "defendant_id"), LABEL, "defendant_id", TEST_SIZE
    )
    return materialize(split_df.drop("class_test_rows"))


def build_recidivism_pipeline(variant: str) -> Pipeline:
    """Build a pipeline of the variant's feature stages followed by a 20-tree random forest."""
    forest = ShallowForestClassifier(
        labelCol=LABEL, idCols=["defendant_id"], numTrees=20, maxDepth=10
    )
    return Pipeline(stages=[*VARIANTS[variant](), forest])


def with_scores(model: PipelineModel, defendants: DataFrame) -> DataFrame:
    """Add the recidivism probability as ``score``, and a ``predicted`` label that is 1 when it exceeds 0.5."""
    classes = model.stages[-1].settings.classes
    score = (
        col("probabilities")[classes.index(1)]
        if 1 in classes
        else 1 - col("confidence")
    )
    return model.transform(defendants).withColumns(
        {"score": score, "predicted": (score > 0.5).cast("int")}
    )


def run_variant(
    variant: str, split_df: DataFrame, outputs: Outputs, save: bool = False
) -> DataFrame:
    """Fit a variant on the training split, optionally save it, score all rows, and evaluate on the test split."""
    model = build_recidivism_pipeline(variant).fit(get_train_split(split_df))
    scored_df = with_scores(
        save_and_reload_model(outputs, model) if save else model, split_df
    )
    scored_df = scored_df.select("defendant_id", LABEL, "side", "score", "predicted")
    predictions = write_predictions(outputs, scored_df, LABEL)
    outputs.write(
        "performance",
        binary_classification_metrics(get_test_split(predictions), LABEL, "score"),
    )
    return predictions


@job
def recidivism_baseline_job(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Predict recidivism with a baseline random forest and no bias mitigation."""
    outputs = Outputs.of(spark, output)
    return run_variant("baseline", split_defendants(spark, data), outputs, save=True)


@job
def recidivism_group_normalized_job(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Predict recidivism after normalising prior offence counts by race."""
    outputs = Outputs.of(spark, output)
    return run_variant(
        "group_normalized", split_defendants(spark, data), outputs, save=True
    )


@job
def recidivism_fair_representation_job(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Predict recidivism from a learned representation that trades accuracy against statistical parity."""
    outputs = Outputs.of(spark, output)
    return run_variant(
        "fair_representation", split_defendants(spark, data), outputs, save=True
    )


@job
def recidivism_variant_comparison(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Evaluate the three models on the same holdout set to compare the performance cost of bias mitigation."""
    outputs = Outputs.of(spark, output)
    split_df = split_defendants(spark, data)
    split_counts = dict(split_df.groupBy("side").count().collect())
    count_cols = [
        lit(split_counts.get(split, 0)).cast("bigint").alias(f"n_{split}")
        for split in ("train", "test")
    ]

    def evaluate_variant(variant: str) -> DataFrame:
        metrics_df = outputs.step(
            variant, lambda store: run_variant(variant, split_df, store)
        ).read("performance")
        return metrics_df.drop("n_rows").select(
            lit(variant).alias("variant"), *count_cols, "*"
        )

    return union_batches(run_concurrently(spark, evaluate_variant, VARIANTS))


@job
def score_defendants(
    spark: SparkSession, data: DataLocation, model: str, output: str | None = None
) -> DataFrame:
    """Score raw records with a model saved by one of the three training jobs. No label column is required."""
    outputs = Outputs.of(spark, output)
    raw_df = DEFENDANTS.read(
        spark,
        data,
        [
            "defendant_id",
            *CATEGORICAL_COLUMNS,
            *NUMERIC_COLUMNS,
            *JUVENILE_COUNT_COLUMNS,
        ],
    )
    scored_df = with_scores(
        PipelineModel.load(model),
        repartition_if_small(drop_missing(raw_df, NUMERIC_COLUMNS), "defendant_id"),
    )
    outputs.write(
        "incomplete_records",
        raw_df.where(any_flag([isnull(name) for name in NUMERIC_COLUMNS])),
    )
    return outputs.write(
        "scored_defendants", scored_df.select("defendant_id", "score", "predicted")
    )


@job
def recidivism_model_scoring(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Train and save the fair representation model, then reload it to score defendants, including pending cases."""
    outputs = Outputs.of(spark, output)
    split_df = recidivism_fair_representation_job(spark, data, outputs.folder).select(
        "defendant_id", "side"
    )
    scored_df = score_defendants(
        spark, data, outputs.path("model"), outputs.path("scoring")
    )
    joined_df = scored_df.join(
        DEFENDANTS.read(spark, data, ["defendant_id", LABEL]), "defendant_id"
    )
    side = coalesce("side", lit("pending")).alias("side")
    return joined_df.join(split_df, "defendant_id", "left").select(
        "defendant_id", LABEL, side, "score", "predicted"
    )
