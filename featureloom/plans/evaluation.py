"""Tuning and evaluation helpers shared by all classification jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, ceil, count

from featureloom.learning.blocks import RowTransform
from featureloom.learning.logistic import StoppingCriteria, RegressionSpec
from featureloom.learning.training_set import (
    TrainingSet,
    FoldView,
    described_set,
    infer_feature_width,
    count_stored_values,
    training_set,
)
from featureloom.operators.metrics import accuracy, classification_report
from featureloom.operators.splits import stratified_folds
from featureloom.runtime import materialized
from featureloom.sources.outputs import Outputs
from featureloom.stages.base import model_roundtrip
from featureloom.stages.classifiers import LogisticClassifier, LogisticModel
from featureloom.tuning.score_book import ScoreBook, Trial, describe
from featureloom.tuning.search import (
    Candidate,
    Fold,
    SearchResult,
    build_param_grid,
    grid_search,
    build_k_folds,
    load_search_result,
)
from featureloom.tuning.terms import MAX_COPIED_VALUES, refit_weights, regression_scores

# Number of cross-validation folds, and the grid of C values for logistic regression.
FOLDS = 3
C_VALUES = (0.1, 1.0, 10.0)
# Fits scored only on accuracy can stop early, once the relative loss improvement over 20 iterations is below this.
SEARCH_TOLERANCE = 1e-2
# Every pass copies each fold out of a block, so blocks must be small to keep the copy fast.
PASS_BLOCK_VALUES = 1 << 20

# Packs the training rows into blocks, given the fold views and the maximum number of rows per block.
TrainingSetFactory = Callable[
    [Sequence[FoldView], int], AbstractContextManager[TrainingSet]
]


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where("side = 'train'")


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.where("side = 'test'")


def with_folds(split_df: DataFrame, label: str, id_col: str) -> DataFrame:
    """Assign a stratified ``fold`` to each training row. Only the id and label columns go through the sort."""
    folds = stratified_folds(
        get_train_split(split_df).select(id_col, label), label, id_col, FOLDS
    )
    return split_df.join(folds.select(id_col, "fold"), id_col, "left")


def write_predictions(
    outputs: Outputs, predictions: DataFrame, label: str
) -> DataFrame:
    """Write ``predictions`` and a classification ``report`` for the test split, and return the saved predictions."""
    saved_df = outputs.write("predictions", predictions)
    test_df = get_test_split(saved_df) if "side" in saved_df.columns else saved_df
    outputs.write("report", classification_report(test_df, label, "predicted"))
    return saved_df


def save_and_reload_model(outputs: Outputs, model: Model) -> Model:
    """Save and reload a job's ``model``, so that predictions come from the persisted copy."""
    return model_roundtrip(model, outputs.path("model"))


def tune_pipeline(
    outputs: Outputs,
    rows: DataFrame,
    build_estimator: Callable[..., Estimator],
    candidates: Sequence[Candidate],
    folds: Sequence[Fold],
    label: str,
    measure: Callable[[str, str], Column] = accuracy,
    strict: bool = False,
) -> tuple[SearchResult, Model]:
    """Grid-search a pipeline over ``folds``, refit the best candidate on all ``rows``, and write the scores and model.

    Result tables are written after the refit, so a job interrupted while refitting can be rerun into the same directory.
    """
    score_store = ScoreBook.open(
        outputs, [split_df for fold in folds for split_df in fold]
    )
    search = grid_search(
        build_estimator,
        candidates,
        folds,
        label,
        measure=measure,
        book=score_store,
        strict=strict,
    )
    model = build_estimator(**search.best).fit(rows)
    search.write(outputs)
    return search, save_and_reload_model(outputs, model)


def _tune_in_shared_passes(
    build_training_set: TrainingSetFactory,
    label_type: str,
    max_passes: int,
    width: int,
    book: ScoreBook,
) -> tuple[SearchResult, LogisticModel]:
    """Cross-validate every C and refit the best on all rows, reusing a single packed training set."""
    candidates = build_param_grid(c=C_VALUES)
    views = [FoldView(fold=fold) for fold in range(FOLDS)]
    specs = {
        Trial(describe(params), fold): RegressionSpec(fold, **params)
        for params in candidates
        for fold in range(FOLDS)
    }
    pending_trials = [trial for trial in specs if trial not in book.scores]
    with build_training_set(views, max(1, PASS_BLOCK_VALUES // width)) as dataset:
        specs_by_index = {
            index: specs[trial] for index, trial in enumerate(pending_trials)
        }
        for scores in regression_scores(
            dataset, views, specs_by_index, effort=StoppingCriteria(max_passes)
        ):
            book.record(
                {pending_trials[index]: score for index, score in scores.items()}
            )
        search = load_search_result(book, candidates, FOLDS)
        weights = refit_weights(dataset, search.best["c"], max_passes)
    return search, LogisticModel(
        classes=dataset.classes, labelType=label_type, weights=weights
    )


def tune_logistic(
    outputs: Outputs,
    train_df: DataFrame,
    label: str,
    id_col: str,
    max_passes: int = StoppingCriteria.max_passes,
) -> LogisticModel:
    """Cross-validate C on precomputed ``features`` using the ``fold`` column, refit on all rows, and write the scores."""
    build_estimator = partial(
        LogisticClassifier, labelCol=label, idCols=[id_col], maxIter=max_passes
    )
    folds = build_k_folds(train_df, FOLDS)
    score_store = ScoreBook.open(outputs, [train_df])
    n_rows, width = train_df.agg(
        count("*"), ceil(avg(count_stored_values(train_df, "features")))
    ).first()
    if n_rows * (width or 0) > MAX_COPIED_VALUES:
        build_training_set = partial(
            training_set, train_df, "features", [id_col], label
        )
        search, model = _tune_in_shared_passes(
            build_training_set,
            dict(train_df.dtypes)[label],
            max_passes,
            width,
            score_store,
        )
    else:
        search = grid_search(
            partial(build_estimator, tol=SEARCH_TOLERANCE),
            build_param_grid(c=C_VALUES),
            folds,
            label,
            book=score_store,
        )
        model = build_estimator(**search.best).fit(train_df)
    search.write(outputs)
    return model


def tune_logistic_from_raw(
    outputs: Outputs,
    raw_df: DataFrame,
    add_features: RowTransform,
    label: str,
    id_col: str,
    max_passes: int,
) -> LogisticModel:
    """Like ``tune_logistic``, for feature arrays far larger than the raw rows. Large feature sets are stored only once."""
    width = infer_feature_width(raw_df, add_features, "features")
    train_df = add_features(raw_df).select(id_col, label, "fold", "features")
    if raw_df.count() * width <= MAX_COPIED_VALUES:
        with materialized(train_df) as materialized_df:
            return tune_logistic(outputs, materialized_df, label, id_col, max_passes)
    build_training_set = partial(
        described_set, raw_df, add_features, "features", [id_col], label
    )
    score_store = ScoreBook.open(outputs, [train_df])
    search, model = _tune_in_shared_passes(
        build_training_set, dict(raw_df.dtypes)[label], max_passes, width, score_store
    )
    search.write(outputs)
    return model
