"""End-to-end tests for model jobs: holdout accuracy, outputs and restart behaviour."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from featureloom.plans.clinical.chains import MEASUREMENT_COLUMNS, case_chain_search
from featureloom.plans.prices.change import price_change_regression_job
from featureloom.plans.prices.sql import BASE_FEATURES
from featureloom.plans.recidivism import models
from featureloom.sources.tables import CASES
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql, stored


def check_test_accuracy(predictions: pd.DataFrame, label_col: str, folder) -> float:
    """Compute the test accuracy, assert that it matches the report in ``folder`` and return it."""
    test_rows = (
        predictions.query("side == 'test'") if "side" in predictions else predictions
    ).dropna()
    accuracy = (test_rows[label_col] == test_rows["predicted"]).mean()
    assert stored(folder, "report").set_index("entry")["f1"][
        "accuracy"
    ] == pytest.approx(accuracy)
    return accuracy


def attempt(folder, step: str):
    (attempt_dir,) = folder.glob(f"{step}/attempt-*")
    return attempt_dir


def test_pipeline_search_scores_match_reference_cross_validation(
    spark, tiny_data, tmp_path
):
    cases = (
        stored(tiny_data, "clinic_cases.parquet")
        .dropna(subset=["diagnosis"])
        .sort_values("case_id")
    )
    (classes, labels), folds = np.unique_inverse(
        cases["diagnosis"].to_numpy()
    ), np.zeros(len(cases), int)
    for label in range(len(classes)):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), 3)
        ):
            folds[indices] = fold

    def fit_predict(candidate, train_mask):
        def preprocess(values):
            observed = values[train_mask].dropna()
            x = values.fillna(
                observed.median()
                if candidate.fill == "median"
                else observed.mean() + 3 * observed.std()
            ).to_numpy()
            if candidate.transform == "yeo_johnson":
                return brute_force.power_transform(x[train_mask], x, "yeo-johnson")[1]
            return (x - x[train_mask].mean()) / x[train_mask].std()

        x = np.column_stack([preprocess(cases[name]) for name in MEASUREMENT_COLUMNS])
        return brute_force.fit_logistic_regression(
            x[train_mask], labels[train_mask], candidate.c
        )(x).argmax(axis=1)

    candidates = case_chain_search(spark, tiny_data, tmp_path).collect()
    assert len(candidates) == 18 and (cases[MEASUREMENT_COLUMNS] <= 0).any(axis=None)
    for candidate in candidates:
        accuracies = (
            np.mean((fit_predict(candidate, folds != fold) == labels)[folds == fold])
            for fold in range(3)
        )
        assert candidate.mean_accuracy == pytest.approx(
            -1 if candidate.transform == "box_cox" else sum(accuracies) / 3, abs=0.005
        )
    (best,) = (candidate for candidate in candidates if candidate.is_best)
    predictions_df = PipelineModel.load(f"{tmp_path}/model").transform(
        CASES.read(spark, tiny_data).dropna(subset="diagnosis")
    )
    assert [
        row[1] for row in collect_sorted_rows(predictions_df, "case_id", "predicted")
    ] == list(classes[fit_predict(best, folds >= 0)])


def test_recidivism_variants_share_same_test_set(spark, data, tmp_path):
    summary = models.recidivism_variant_comparison(spark, data, tmp_path).collect()
    test_sets = set()
    for row in summary:
        predictions = stored(attempt(tmp_path, row.variant), "predictions")
        min_accuracy = 0.55 if row.variant == "fair_representation" else 0.61
        assert (
            check_test_accuracy(
                predictions, "two_year_recid", attempt(tmp_path, row.variant)
            )
            > min_accuracy
            and row.auc >= 0.55
        )
        assert row.n_test == math.ceil(
            0.3 * len(predictions)
        ) and row.n_train + row.n_test == len(predictions)
        test_sets.add(frozenset(predictions.query("side == 'test'")["defendant_id"]))
    assert [row.variant for row in summary] == list(models.VARIANTS) and len(
        test_sets
    ) == 1


def test_pending_defendants_are_scored_by_the_saved_model(spark, data, tmp_path):
    scored = models.recidivism_model_scoring(spark, data, tmp_path).toPandas()
    assert len(scored) + len(stored(tmp_path, "scoring/incomplete_records")) == len(
        stored(data, "defendants.parquet")
    )
    assert scored["two_year_recid"].isin([0, 1]).equals(scored["side"] != "pending")
    assert scored["score"].between(0, 1).all() and list(scored["predicted"]) == list(
        scored["score"] > 0.5
    )
    assert (
        len(scored.merge(stored(tmp_path, "predictions")))
        == (scored["side"] != "pending").sum()
        < len(scored)
    )
    means = scored.groupby("side")["score"].mean()
    assert (
        stored(tmp_path, "performance")["auc"][0] >= 0.55
        and abs(means["pending"] - means["test"]) < 0.1
    )


def test_price_change_regression_matches_closed_form_ridge_solution(spark, data):
    bars = run_sql(BASE_FEATURES, data).to_pandas().sort_values(["symbol", "bar_ts"])
    bars = bars[bars["bar_ts"].dt.minute == 0]
    x = bars.filter(regex="feature").to_numpy(float)
    y = bars["pct_change_eod"].to_numpy()
    ts = bars["bar_ts"]
    is_train = (bars["trade_day"].astype(str) <= "2021-05-31").to_numpy()
    train_timestamps = ts[is_train].sort_values().unique()
    cutoff_1, cutoff_2 = (
        train_timestamps[len(train_timestamps) - n * (len(train_timestamps) // 3)]
        for n in (2, 1)
    )

    def fit_predict(penalty, train_mask, test_mask):
        scaled = (x - x[train_mask].mean(axis=0)) / x[train_mask].std(axis=0)
        weights = np.linalg.solve(
            scaled[train_mask].T @ scaled[train_mask] + penalty * np.eye(10),
            y[train_mask] @ scaled[train_mask],
        )
        return scaled[test_mask] @ weights + y[train_mask].mean()

    def compute_cv_error(penalty):
        folds = [
            (ts < cutoff_1, (ts >= cutoff_1) & (ts < cutoff_2)),
            (ts < cutoff_2, (ts >= cutoff_2) & is_train),
        ]
        return sum(
            np.mean((fit_predict(penalty, *fold) - y[fold[1]]) ** 2) / y[fold[1]].var()
            for fold in folds
        )

    best_penalty = min((0.1, 1.0, 10.0), key=compute_cv_error)
    expected = fit_predict(best_penalty, is_train, ~is_train)
    actual = (
        price_change_regression_job(spark, data).orderBy("symbol", "bar_ts").toPandas()
    )
    np.testing.assert_allclose(actual["predicted"], expected, atol=1e-9)
    np.testing.assert_allclose(
        actual["rmse"], np.sqrt(np.mean((expected - y[~is_train]) ** 2))
    )
    assert set(actual["penalty"]) == {best_penalty}
