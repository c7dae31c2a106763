"""Tests for PCA on features computed lazily as rows are packed into blocks."""

import numpy as np

from featureloom.stages.reduction import PCA
from tests.support import copied_columns, with_waves


def test_pca_from_raw_rows_matches_fit_without_copying_features(spark):
    raw_df = spark.range(300)
    pca = PCA(k=2, idCols=["id"], outputCol="features")
    with copied_columns(spark) as copied:
        actual = pca.fit_described(raw_df, with_waves).settings
    assert (
        "id" in copied and "features" not in copied and actual.outputCol == "features"
    )
    np.testing.assert_allclose(
        actual.directions, pca.fit(with_waves(raw_df)).settings.directions, atol=1e-12
    )
