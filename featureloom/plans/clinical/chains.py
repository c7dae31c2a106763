"""Grid search over the preprocessing stages and classifier hyperparameters of a pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from featureloom.catalog import job
from featureloom.operators.splits import stratified_folds
from featureloom.plans.clinical.records import LABS, diagnosed
from featureloom.plans.evaluation import C_VALUES, FOLDS, tune_pipeline
from featureloom.runtime import materialize
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import CASES, DataLocation
from featureloom.stages.classifiers import LogisticClassifier
from featureloom.stages.compose import FeatureAssembler, FunctionTransformer
from featureloom.stages.imputation import EndTailImputer, MedianImputer
from featureloom.stages.power import BOX_COX, YEO_JOHNSON, PowerTransformer
from featureloom.stages.scaling import ColumnScaler
from featureloom.tuning.search import build_param_grid, build_k_folds

MEASUREMENT_COLUMNS = ["age", *LABS]
CANDIDATES = build_param_grid(
    fill=["median", "end_tail"],
    transform=["none", "yeo_johnson", "box_cox"],
    c=C_VALUES,
)


def require_positive_measures(cases: DataFrame) -> DataFrame:
    """Fail on zero or negative measurements, for which Box-Cox is undefined."""
    return cases.withColumns(
        {
            name: when(
                col(name) <= 0, raise_error(f"{name} must be positive")
            ).otherwise(col(name))
            for name in MEASUREMENT_COLUMNS
        }
    )


def make_pipeline_factory() -> Callable[..., Pipeline]:
    """Return a factory for candidate pipelines. They share stage instances so a search can reuse fitted stages."""
    imputers = {
        "median": MedianImputer(inputCols=MEASUREMENT_COLUMNS),
        "end_tail": EndTailImputer(inputCols=MEASUREMENT_COLUMNS),
    }
    transforms = {
        "none": [],
        "yeo_johnson": [
            PowerTransformer(inputCols=MEASUREMENT_COLUMNS, method=YEO_JOHNSON)
        ],
        "box_cox": [
            FunctionTransformer(function=require_positive_measures),
            PowerTransformer(inputCols=MEASUREMENT_COLUMNS, method=BOX_COX),
        ],
    }
    common_stages = [
        ColumnScaler(inputCols=MEASUREMENT_COLUMNS),
        FeatureAssembler(inputCols=MEASUREMENT_COLUMNS),
    ]

    def build_pipeline(fill: str, transform: str, c: float) -> Pipeline:
        classifier = LogisticClassifier(labelCol="diagnosis", idCols=["case_id"], c=c)
        return Pipeline(
            stages=[imputers[fill], *transforms[transform], *common_stages, classifier]
        )

    return build_pipeline


@job
def case_chain_search(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Tune the imputer, power transform and C together, save the best pipeline, and return all candidate scores."""
    cases = diagnosed(
        CASES.read(spark, data, ["case_id", "diagnosis", *MEASUREMENT_COLUMNS])
    )
    folds_df = materialize(stratified_folds(cases, "diagnosis", "case_id", FOLDS))
    output_store = Outputs.of(spark, output)
    folds = build_k_folds(folds_df, FOLDS)
    search, _ = tune_pipeline(
        output_store,
        folds_df,
        make_pipeline_factory(),
        CANDIDATES,
        folds,
        "diagnosis",
        strict=True,
    )
    return search.candidate_scores(spark)
