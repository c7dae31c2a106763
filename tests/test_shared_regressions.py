"""Test that tuning a regression on a large dataset materializes one copy and releases it when done."""

from pathlib import Path

import numpy as np
import pytest

from featureloom.plans import evaluation
from featureloom.runtime import materialized, get_checkpoint_dir
from featureloom.sources.outputs import Outputs
from featureloom.stages.classifiers import LogisticClassifier
from tests.support import make_features_df, collect_matrix, stored


def test_materialized_removes_checkpoint_files_on_exit(spark):
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.glob("**/rdd-*"))
    with materialized(spark.range(100).repartition(3)) as df:
        new_paths = set(checkpoint_dir.glob("**/rdd-*")) - existing_paths
        assert new_paths and sorted(row.id for row in df.collect()) == list(range(100))
    assert not any(path.exists() for path in new_paths)


def test_single_copy_tuning_resumes_and_matches_standalone_fit(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4))
    labels = (x[:, :3] + rng.normal(size=(300, 3))).argmax(axis=1)
    df = make_features_df(spark, x, label=labels, fold=np.arange(300) % 3)
    outputs = Outputs.of(spark, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(evaluation, "MAX_COPIED_VALUES", 1_000)
        patch.setattr(LogisticClassifier, "_fit", None)
        with monkeypatch.context() as failure_patch, pytest.raises(TypeError):
            failure_patch.setattr(evaluation, "refit_weights", None)
            evaluation.tune_logistic(outputs, df, "label", "id")
        tuned_model = evaluation.tune_logistic(outputs, df, "label", "id")

    (search_dir,) = tmp_path.glob("searches/*")
    assert stored(search_dir, "scores")["run"].tolist() == [1] * 9
    standalone_model = LogisticClassifier(
        idCols=["id"], c=float(stored(tmp_path, "best_parameters")["c"][0])
    ).fit(df)
    actual, expected = (
        collect_matrix(model.transform(df), "probabilities", "id")
        for model in (tuned_model, standalone_model)
    )
    np.testing.assert_allclose(actual, expected, atol=2e-3)
