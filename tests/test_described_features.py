"""Tests that features much larger than their raw rows are materialised once and never shuffled."""

import numpy as np
from pyspark.sql.functions import col, cos, sin

from featureloom.plans import evaluation
from featureloom.sources.outputs import Outputs
from tests.support import copied_columns, stored, with_waves


def test_tuning_from_raw_rows_gives_same_model_without_copying_features(
    spark, tmp_path, monkeypatch
):
    raw_df = spark.range(300).withColumns(
        {"label": sin("id") + cos(col("id") * 9) > 0, "fold": col("id") % 3}
    )
    monkeypatch.setattr(evaluation, "MAX_COPIED_VALUES", 100)
    expected = evaluation.tune_logistic(
        Outputs.of(spark, tmp_path / "a"), with_waves(raw_df), "label", "id", 5
    )
    with copied_columns(spark) as copied:
        actual = evaluation.tune_logistic_from_raw(
            Outputs.of(spark, tmp_path / "b"), raw_df, with_waves, "label", "id", 5
        )
    assert "id" in copied and "features" not in copied
    np.testing.assert_allclose(
        actual.settings.weights, expected.settings.weights, atol=1e-12
    )
    assert stored(tmp_path / "a", "candidate_scores").equals(
        stored(tmp_path / "b", "candidate_scores")
    )
