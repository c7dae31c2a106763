"""Defendant features. Transformers are fitted on labelled rows and applied to all rows."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featureloom.catalog import job
from featureloom.functions.values import map_values, row_sum
from featureloom.operators.columns import drop_missing
from featureloom.operators.joins import join_null_safe
from featureloom.operators.profiling import distinct_groups
from featureloom.runtime import create_local_df
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import DEFENDANTS, DataLocation
from featureloom.stages.base import model_roundtrip
from featureloom.stages.compose import (
    FeatureAssembler,
    FeatureUnion,
    build_column_transformer,
)
from featureloom.stages.encoding import OneHotEncoder
from featureloom.stages.fairness import FairRepresentation
from featureloom.stages.power import YEO_JOHNSON, GroupNormalizer, PowerTransformer
from featureloom.stages.scaling import ColumnScaler

LABEL = "two_year_recid"
CATEGORICAL_COLUMNS = ("race", "sex", "c_charge_degree")
NUMERIC_COLUMNS = ("age", "priors_count")
JUVENILE_COUNT_COLUMNS = ("juv_fel_count", "juv_misd_count", "juv_other_count")

# Encoded column -> (source column, category-to-code mapping, default code).
CATEGORY_ENCODINGS = {
    "sex_code": ("sex", {"Male": 0, "Female": 1}, 0),
    "race_code": (
        "race",
        {"Caucasian": 0, "African-American": 1, "Hispanic": 2, "Other": 3},
        3,
    ),
    "charge_code": ("c_charge_degree", {"M": 0, "F": 1}, 0),
}
ENCODED_INPUT_COLUMNS = (
    "sex_code",
    "age",
    "race_code",
    "priors_count",
    "charge_code",
    "juv_count",
)


def read_defendants(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the defendant columns used by the models."""
    return DEFENDANTS.read(
        spark,
        data,
        [
            "defendant_id",
            *CATEGORICAL_COLUMNS,
            *NUMERIC_COLUMNS,
            *JUVENILE_COUNT_COLUMNS,
            LABEL,
        ],
    )


def labelled(defendants: DataFrame) -> DataFrame:
    """Return defendants with a non-null label, meaning their follow-up period has ended."""
    return defendants.where(col(LABEL).isNotNull())


def with_codes(defendants: DataFrame) -> DataFrame:
    """Add integer-encoded categorical columns and the total juvenile offence count."""
    encoded_cols = {
        name: map_values(*encoding) for name, encoding in CATEGORY_ENCODINGS.items()
    }
    return defendants.withColumns(
        {**encoded_cols, "juv_count": row_sum(JUVENILE_COUNT_COLUMNS)}
    )


def build_feature_encoder() -> FeatureUnion:
    """Build a stage that one-hot encodes categories and standardises numerics. Unseen categories give null features."""
    scaler = ColumnScaler(outputCols=["age_scaled", "priors_scaled"])
    return build_column_transformer(
        [(OneHotEncoder(unseen="null"), CATEGORICAL_COLUMNS), (scaler, NUMERIC_COLUMNS)]
    )


def fair_representation() -> Pipeline:
    """Build a pipeline that represents the encoded inputs as a mixture of five prototypes in ``features``.

    Race codes 0 and 1 define the protected groups.
    """
    estimator = FairRepresentation(
        featuresCol="coded", groupCol="race_code", labelCol=LABEL, outputCol="features"
    )
    return Pipeline(
        stages=[
            FeatureAssembler(inputCols=ENCODED_INPUT_COLUMNS, outputCol="coded"),
            estimator,
        ]
    )


@job
def protected_groups(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the protected groups and whether each appears in the training data, as a check before per-group fitting."""
    defendants = DEFENDANTS.read(spark, data, ["race", LABEL])
    train_groups = distinct_groups(labelled(defendants), "race").withColumn(
        "in_training", lit(True)
    )
    return join_null_safe(
        distinct_groups(defendants, "race"), train_groups, ["race"], "left"
    ).na.fill(False)


@job
def defendant_codes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return six numeric features and the label for each defendant with a known age and prior offence count."""
    return with_codes(
        drop_missing(read_defendants(spark, data), NUMERIC_COLUMNS)
    ).select("defendant_id", *ENCODED_INPUT_COLUMNS, LABEL)


@job
def defendant_saved_encoder(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Fit and save the encoder, encode all defendants with the reloaded model, and report unseen values."""
    outputs = Outputs.of(spark, output)
    defendants = read_defendants(spark, data)
    encoder_model = model_roundtrip(
        build_feature_encoder().fit(labelled(defendants)), outputs.path("rules")
    )
    (one_hot_model,), _ = encoder_model.settings.branches
    outputs.write("unseen_values", one_hot_model.unseen_values(defendants))
    return encoder_model.transform(defendants).select(
        "defendant_id", "indicators", "age_scaled", "priors_scaled"
    )


@job
def screening_delay_yeo_johnson(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Apply Yeo-Johnson to make the skewed, possibly negative screening delay approximately standard normal."""
    defendants = DEFENDANTS.read(
        spark, data, ["defendant_id", "days_to_screening", LABEL]
    )
    transformer = PowerTransformer(
        inputCols=["days_to_screening"], outputCols=["scaled"], method=YEO_JOHNSON
    )
    model = transformer.fit(labelled(defendants))
    power = lit(model.settings.learned["days_to_screening"]["power"]).cast("double")
    return model.transform(defendants).select(
        "defendant_id", power.alias("power"), "scaled"
    )


@job
def priors_normalized_by_race(
    spark: SparkSession, data: DataLocation, strict: bool = False
) -> DataFrame:
    """Normalise prior offence counts by race. Unseen races pass through unchanged, or raise an error if ``strict``."""
    defendants = read_defendants(spark, data)
    normalizer = GroupNormalizer(
        inputCol="priors_count",
        groupCol="race",
        outputCol="priors_normalized",
        powerCol="power",
        unseen="error" if strict else "keep",
    )
    normalized_df = normalizer.fit(labelled(defendants)).transform(defendants)
    return normalized_df.select("defendant_id", "race", "power", "priors_normalized")


@job
def defendant_fair_prototypes(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Learn five fair prototypes, write every defendant's representation, and return the prototypes."""
    encoded_df = defendant_codes(spark, data)
    model = fair_representation().fit(encoded_df)
    representations = model.transform(encoded_df).select(
        "defendant_id", col("features").alias("representation")
    )
    Outputs.of(spark, output).write("representations", representations)
    params = model.stages[-1].settings
    rows = [
        (i, *prototype, params.loss)
        for i, prototype in enumerate(zip(params.prototypes, params.outcomeWeights))
    ]
    return create_local_df(
        spark,
        rows,
        "prototype int, coordinates array<double>, outcome_weight double, loss double",
    )
