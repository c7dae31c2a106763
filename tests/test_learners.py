"""Tests for regression, dimensionality reduction, forests and fair representations on single and multiple blocks."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, xxhash64

from featureloom.functions.draws import poisson
from featureloom.learning.blocks import packed
from featureloom.learning.conditioning import FeatureStats
from featureloom.plans.posts.sql import STRATIFIED_FOLDS
from featureloom.plans.posts.vectors import post_svd_projection
from featureloom.plans.recidivism.features import (
    ENCODED_INPUT_COLUMNS,
    defendant_fair_prototypes,
)
from featureloom.plans.recidivism.sql import CATEGORY_CODES
from featureloom.stages.classifiers import DeepForestClassifier, LogisticClassifier
from featureloom.stages.fairness import FairRepresentation
from featureloom.stages.reduction import PCA, TruncatedSVD
from tests import brute_force
from tests.support import (
    make_features_df,
    collect_matrix,
    collect_sorted_rows,
    run_sql,
    stored,
)


def make_checkerboard(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate an XOR dataset: two features determine the label, the third is noise and the last is constant."""
    x = np.column_stack(
        [np.random.default_rng(seed).normal(size=(n_rows, 3)), np.ones(n_rows)]
    )
    return x, (x[:, 0] > 0.3) ^ (x[:, 1] > -0.3)


def test_block_aggregation_is_correct_after_unpersist(spark):
    def compute_partial_sums(blocks):
        for block in blocks:
            yield 0, np.array([len(block.rows), block.rows["id"].to_numpy().sum()])
            yield 1 + block.shard % 2, np.ones(600_000, np.float32)

    with packed(
        spark.range(2000).withColumn("ticket", xxhash64("id")), shards=40
    ) as blocks:
        cached_total = blocks.total(compute_partial_sums)
        blocks.frame.unpersist(blocking=True)
        for total in (
            cached_total,
            blocks.total(compute_partial_sums, result_bytes=1 << 40),
        ):
            assert (
                total[0].tolist() == [2000, 1999000]
                and len(total[2]) == 600_000
                and set(total[2]) == {20}
            )


@pytest.mark.parametrize(
    ("block_rows", "as_vectors"), [(1000, False), (70, False), (70, True)]
)
def test_logistic_regression_matches_reference(spark, block_rows, as_vectors):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4)) * [1, 30, 0.01, 0] + [0, 200, 0, 5]
    labels = np.digitize(x[:, 0] + rng.normal(size=300), [-0.5, 2.4])
    df = make_features_df(spark, x, label=np.array(["a", "b", "rare"])[labels])
    df = df.withColumn("features", array_to_vector("features")) if as_vectors else df
    model = LogisticClassifier(
        idCols=["id"], c=0.5, tol=1e-7, blockRows=block_rows
    ).fit(df)
    expected = brute_force.fit_logistic_regression(x, labels, 0.5)(x)
    np.testing.assert_allclose(
        collect_matrix(model.transform(df), "probabilities", "id"), expected, atol=1e-4
    )


def test_binomial_regression_regularises_single_weight_vector(spark):
    x, _ = make_checkerboard(200, 0)
    labels = x[:, 0] + x[:, 2] > 0
    model = LogisticClassifier(idCols=["id"], family="binomial", tol=1e-8).fit(
        make_features_df(spark, x, label=labels)
    )
    *coefficients, intercept = np.diff(model.settings.weights, axis=0)[0]
    residuals = labels - 1 / (1 + np.exp(-x @ coefficients - intercept))
    np.testing.assert_allclose(residuals @ x, coefficients, atol=1e-4)
    np.testing.assert_allclose(model.importances(), np.abs(coefficients), atol=1e-9)


def test_logistic_regression_converges_with_near_zero_variance_features(spark):
    x = np.random.default_rng(0).normal(size=(200, 12)) * np.append(
        1, np.logspace(-16, -6, 11)
    )
    labels = (x[:, 0] > 0).astype(int)
    df = make_features_df(spark, x, label=labels)
    actual = collect_matrix(
        LogisticClassifier(idCols=["id"]).fit(df).transform(df), "probabilities", "id"
    )
    np.testing.assert_allclose(
        actual, brute_force.fit_logistic_regression(x, labels, 1.0)(x), atol=1e-4
    )


@pytest.mark.parametrize("width", [7, 16])
def test_logistic_regression_on_rotated_features_matches_reference(spark, width):
    rng = np.random.default_rng(0)
    x = 1 + rng.normal(size=(200, width)) * np.logspace(-0.5, -3, width)
    labels = np.digitize(x[:, 0] + x[:, 1] + rng.normal(0, 0.1, 200), [1.8, 2.2])
    assert FeatureStats(len(x) * x.var(axis=0), x.size).gains_by_rotation()
    df = make_features_df(spark, x, label=labels)
    actual = collect_matrix(
        LogisticClassifier(idCols=["id"], tol=1e-9).fit(df).transform(df),
        "probabilities",
        "id",
    )
    np.testing.assert_allclose(
        actual, brute_force.fit_logistic_regression(x, labels, 1.0)(x), atol=1e-4
    )


def test_rotation_is_skipped_for_high_variance_or_constant_features():
    assert not FeatureStats(np.logspace(2, 12, 5), 0).gains_by_rotation()
    assert not FeatureStats(np.zeros(3), 0).gains_by_rotation()


def test_logistic_regression_rejects_nan_features_and_empty_input(spark):
    df = make_features_df(spark, np.array([[1.0], [np.nan]]), label=[0, 1])
    with pytest.raises(ValueError, match="finite features"):
        LogisticClassifier(idCols=["id"]).fit(df)
    with pytest.raises(ValueError, match="at least one row"):
        LogisticClassifier(idCols=["id"]).fit(df.where("id < 0"))


@pytest.mark.parametrize("stage", [TruncatedSVD, PCA])
@pytest.mark.parametrize(("n_rows", "block_rows"), [(8, 1000), (200, 1000), (200, 30)])
def test_projections_match_full_svd(spark, stage, n_rows, block_rows):
    x = np.random.default_rng(2).normal(size=(n_rows, 12)) * np.arange(1, 13) + 3
    model = stage(k=10, idCols=["id"], blockRows=block_rows).fit(
        make_features_df(spark, x)
    )
    svd_input = x - x.mean(axis=0) * stage.centred
    components = np.linalg.svd(svd_input).Vh[: min(10, n_rows - stage.centred)]
    components *= np.sign([row[np.abs(row).argmax()] for row in components])[:, None]
    actual = collect_matrix(
        model.transform(make_features_df(spark, x)), "coordinates", "id"
    )
    np.testing.assert_allclose(actual, svd_input @ components.T, atol=1e-8)


def test_truncated_svd_is_exact_for_high_dimensional_input(spark):
    x = (
        np.random.default_rng(2).normal(size=(2700, 2600)).astype(np.float32)
        / np.arange(1, 2601) ** 0.5
    )
    components = (
        TruncatedSVD(k=50, idCols=["id"])
        .fit(make_features_df(spark, x))
        .settings.directions
    )
    np.testing.assert_allclose(
        ((x @ components.T) ** 2).sum(axis=0),
        np.linalg.eigvalsh(x.T @ x)[::-1][:50],
        rtol=1e-9,
    )
    np.testing.assert_allclose(components @ components.T, np.eye(50), atol=1e-9)


@pytest.mark.parametrize(
    "settings", [{}, {"randomized": True}, {"maxFeatures": "all", "handoverRows": 150}]
)
def test_deep_forest_is_accurate_and_invariant_to_partitioning_and_handover_rows(
    spark, settings
):
    (x, labels), (x_test, test_labels) = make_checkerboard(2000, 0), make_checkerboard(
        500, 1
    )
    forest = DeepForestClassifier(idCols=["id"], numTrees=20, **settings)
    df = make_features_df(spark, x, label=labels)
    model = forest.fit(df)
    predictions = collect_sorted_rows(
        model.transform(make_features_df(spark, x_test)),
        "id",
        "predicted",
        "confidence",
    )
    assert np.mean([predicted for _, predicted, _ in predictions] == test_labels) > 0.93
    importances = model.importances()
    assert (
        importances.sum() == pytest.approx(1)
        and importances[:2].sum() > 0.8
        and importances[3] == 0
    )
    refitted = forest.fit(
        df.repartition(5),
        {forest.handoverRows: 10**9 if "handoverRows" in settings else 100},
    )
    assert (
        collect_sorted_rows(
            refitted.transform(make_features_df(spark, x_test)),
            "id",
            "predicted",
            "confidence",
        )
        == predictions
    )
    assert refitted.importances() == pytest.approx(importances) and len(
        refitted.settings.tops
    ) != len(model.settings.tops)


def test_deep_forest_learns_rare_binary_features(spark):
    flags = [
        (col("id") % 10_000 == remainder).cast("double") for remainder in range(10)
    ]
    df = spark.range(200_000).select(
        array(*flags).alias("features"), (col("id") % 10_000 < 10).alias("label")
    )
    model = DeepForestClassifier(numTrees=5).fit(df)
    assert model.importances().min() > 0.05
    assert all(
        label == predicted
        for label, predicted in collect_sorted_rows(
            model.transform(df.distinct()), "label", "predicted"
        )
    )


def test_bootstrap_weights_are_poisson_distributed():
    means = np.array([1, 3, 10**9])
    samples = poisson(np.arange(60_000, dtype=np.uint64).reshape(-1, 3), means)
    assert samples.mean(axis=0) == pytest.approx(means, rel=0.02) and samples.var(
        axis=0
    ) == pytest.approx(means, rel=0.05)


def test_fair_prototype_loss_matches_reference_and_beats_mean_baseline(
    spark, tiny_data, tmp_path
):
    encoded = run_sql(CATEGORY_CODES, tiny_data).to_pandas()
    rows = encoded[
        encoded["race_code"].isin([0, 1]) & encoded["two_year_recid"].isin([0, 1])
    ]
    x = rows[list(ENCODED_INPUT_COLUMNS)].to_numpy(float)
    group = rows["race_code"]
    label = rows["two_year_recid"]
    actual = defendant_fair_prototypes(spark, tiny_data, tmp_path).toPandas()
    loss = brute_force.fair_representation_loss(
        x, group, label, np.stack(actual["coordinates"]), actual["outcome_weight"]
    )
    baseline_loss = brute_force.fair_representation_loss(
        x, group, label, np.tile(x.mean(axis=0), (5, 1)), np.full(5, label.mean())
    )
    assert (
        list(actual["loss"]) == pytest.approx([loss] * 5) and loss < 0.4 * baseline_loss
    )
    assert len(stored(tmp_path, "representations")) == len(encoded)


def test_multi_block_prototypes_minimise_loss_over_all_rows(spark):
    rng = np.random.default_rng(0)
    group, label = rng.integers(0, 2, (2, 400))
    x = rng.normal(size=(400, 2)) + np.column_stack([4 * group, label])
    estimator = FairRepresentation(
        groupCol="group", k=2, blockRows=150, maxEvaluations=80
    )
    df = make_features_df(spark, x, group=group, label=label)
    actual = estimator.fit(df).settings
    single_block = estimator.fit(df, {estimator.blockRows: 1000}).settings
    np.testing.assert_allclose(actual.prototypes, single_block.prototypes, atol=1e-6)
    assert actual.loss == pytest.approx(
        brute_force.fair_representation_loss(
            x, group, label, actual.prototypes, actual.outcomeWeights
        )
    )
    for noise in rng.normal(0, 0.03, (20, 2, 3)):
        perturbed = (
            actual.prototypes + noise[:, :2],
            actual.outcomeWeights + noise[:, 2],
        )
        assert (
            brute_force.fair_representation_loss(x, group, label, *perturbed)
            > actual.loss
        )
