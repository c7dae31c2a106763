"""Test that searches persist scores, resume, and never score infrastructure failures. All failures are simulated."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from featureloom.operators.splits import stratified_folds
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import POSTS
from featureloom.stages.base import Learner, Setting
from featureloom.stages.compose import FunctionTransformer
from featureloom.tuning import terms
from featureloom.tuning.failures import is_data_error
from featureloom.tuning.score_book import (
    FAILED_SCORE,
    Score,
    ScoreBook,
    describe,
    fingerprint,
)
from featureloom.tuning.search import (
    SearchResult,
    build_param_grid,
    grid_search,
    build_k_folds,
)
from tests.support import make_features_df


class ThresholdClassifier(Learner):
    """Predicts whether the first feature exceeds the threshold ``at``, and records each fit in ``fits``."""

    at, unused = Setting("the threshold"), Setting(
        "a setting that no candidate names", 0
    )
    fits, trouble = [], {}

    def _fit(self, df):
        threshold = self.settings.at
        self.trouble.get(threshold, lambda df: None)(df)
        self.fits.append(threshold)
        return FunctionTransformer(
            function=lambda input_df: input_df.withColumn(
                "predicted", col("features")[0] > threshold
            )
        )


@pytest.fixture
def rows(spark):
    x = np.linspace(-3, 3, 60)[:, None]
    ThresholdClassifier.fits, ThresholdClassifier.trouble = [], {}
    return make_features_df(spark, x, label=x[:, 0] > 1, fold=np.arange(60) % 2)


def make_worker_action(action):
    return (
        lambda df: df.coalesce(1)
        .mapInArrow(lambda batches: [action()], df.schema)
        .collect()
    )


def make_failing_action(error):
    def raise_error():
        raise error

    return raise_error


def regression_on_negative_labels(df):
    LogisticRegression().fit(
        df.select(
            array_to_vector("features").alias("features"), lit(-1.5).alias("label")
        )
    )


@pytest.mark.parametrize(
    ("fail", "is_of_the_data"),
    [
        (lambda df: df.select(F.raise_error("not positive")).collect(), True),
        (lambda df: df.select(col("id") / 0).collect(), True),
        (regression_on_negative_labels, True),
        (
            make_worker_action(
                make_failing_action(
                    ValueError("a row has no features\nOSError: only quoted")
                )
            ),
            True,
        ),
        (make_worker_action(lambda: np.linalg.inv(np.zeros((2, 2)))), True),
        (lambda df: df.rdd.map(lambda row: 1 // 0).collect(), True),
        (make_worker_action(make_failing_action(MemoryError())), False),
        (
            make_worker_action(
                make_failing_action(OSError(28, "No space left on device"))
            ),
            False,
        ),
        (make_worker_action(lambda: os._exit(1)), False),
        (lambda df: df.rdd.map(lambda row: os._exit(1)).collect(), False),
        (lambda df: df.sparkSession.read.parquet("/no/such/table"), False),
    ],
)
def test_distinguishes_data_errors_from_infrastructure_errors(
    rows, fail, is_of_the_data
):
    with pytest.raises(Exception) as exc_info:
        fail(rows)
    assert is_data_error(exc_info.value) == is_of_the_data


def test_search_aborts_on_worker_crash_and_resumes_without_refitting(
    spark, rows, tmp_path
):
    def run_search(table=rows, **fixed_params):
        store = ScoreBook.open(Outputs.of(spark, tmp_path), [table])
        build_pipeline = lambda at: Pipeline(
            stages=[ThresholdClassifier(at=at, **fixed_params)]
        )
        folds = build_k_folds(table, 2)
        return (
            grid_search(
                build_pipeline,
                build_param_grid(at=[-1, 0, 1]),
                folds,
                "label",
                threads=1,
                book=store,
            ),
            store,
        )

    ThresholdClassifier.trouble = {
        -1: make_worker_action(make_failing_action(ValueError())),
        1: make_worker_action(lambda: os._exit(1)),
    }
    with pytest.raises(Exception, match="crashed"):
        run_search()
    ThresholdClassifier.trouble = {}
    result, store = run_search(rows.repartition(7))
    assert ThresholdClassifier.fits == [0, 0, 1, 1] and sorted(store.runs.values()) == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]
    assert result.means == pytest.approx([-1, 5 / 6, 1]) and result.best == {"at": 1}

    for overrides in ({"table": rows.where("id > 0")}, {"unused": 1}):
        ThresholdClassifier.fits = []
        assert (
            run_search(**overrides)[0].means[0] > 0
            and len(ThresholdClassifier.fits) == 6
        )


def test_fingerprint_and_describe_distinguish_different_inputs(spark):
    dfs = [
        spark.createDataFrame(records, "a int, b int")
        for records in ([(1, None)], [(None, 1)], [(1, None)] * 2, [])
    ]
    assert len({tuple(fingerprint(df)) for df in dfs}) == 4
    stages = [
        FunctionTransformer(function=fn)
        for fn in (lambda df: df.limit(1), lambda df: df.limit(2))
    ]
    assert describe(stages[0]) != describe(stages[1]) and describe(
        ThresholdClassifier(at=1)
    ) == describe(ThresholdClassifier(at=1))


def test_strict_search_fails_candidate_if_any_fold_fails():
    result = SearchResult(
        build_param_grid(c=[1, 2]),
        [[FAILED_SCORE, Score(0.9, 1), Score(0.9, 1)], [Score(0.2, 1)] * 3],
    )
    strict_result = replace(result, strict=True)
    assert (
        result.best == {"c": 1}
        and strict_result.best == {"c": 2}
        and strict_result.means == pytest.approx([-1, 0.2])
    )


def test_text_search_skips_candidates_with_stored_scores(spark, tiny_data, monkeypatch):
    posts = stratified_folds(
        POSTS.read(spark, tiny_data).dropna(subset=["sentiment"]),
        "sentiment",
        "post_id",
        2,
    )
    config = terms.TextPipelineConfig("sentiment", "post_id", c=0.1)
    candidates = build_param_grid(max_terms=[20, 40])
    store = ScoreBook()
    fit_counts = []
    original_score_fn = terms.regression_scores
    monkeypatch.setattr(
        terms,
        "regression_scores",
        lambda *args: fit_counts.append(len(args[2])) or original_score_fn(*args),
    )
    first_run, *later_runs = (
        terms.search_text_pipelines(posts, config, candidates[:n], 2, book=store).scores
        for n in (1, 2, 2)
    )
    assert (
        fit_counts == [2, 2]
        and later_runs[0] == later_runs[1]
        and first_run[0] == later_runs[0][0]
    )
