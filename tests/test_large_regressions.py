"""Tests that the block-based logistic regression solver for large inputs converges to the same optimum as MLlib."""

import numpy as np
import pytest

from featureloom.stages import classifiers
from featureloom.stages.classifiers import LogisticClassifier
from tests.support import make_features_df, collect_matrix


@pytest.mark.parametrize(("family", "n_classes"), [("multinomial", 3), ("binomial", 2)])
def test_block_solver_matches_mllib(spark, monkeypatch, family, n_classes):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4))
    df = make_features_df(
        spark,
        x,
        label=(x[:, :n_classes] + rng.normal(size=(300, n_classes))).argmax(axis=1),
    )
    estimator = LogisticClassifier(idCols=["id"], c=0.05, family=family, tol=1e-9)
    expected = estimator.fit(df)
    monkeypatch.setattr(classifiers, "MAX_MLLIB_ROWS", 100)
    monkeypatch.setattr(classifiers, "LogisticRegression", None)
    actual = estimator.fit(df)
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-4)
    probabilities = (
        collect_matrix(model.transform(df), "probabilities", "id")
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*probabilities, atol=1e-4)


def test_block_solver_accepts_single_class_and_rejects_nan(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_MLLIB_ROWS", 10)
    x = np.random.default_rng(0).normal(size=(40, 2))
    estimator = LogisticClassifier(idCols=["id"])
    df = make_features_df(spark, x, label=["only"] * 40)
    assert set(
        estimator.fit(df).transform(df).select("predicted", "confidence").collect()
    ) == {("only", 1.0)}
    x[3, 1] = np.nan
    with pytest.raises(ValueError, match="finite"):
        estimator.fit(make_features_df(spark, x, label=np.arange(40) % 2))
