"""Test that the volume of Gram matrix partial sums read per task doesn't grow with the number of tasks."""

import numpy as np

from featureloom.learning import spectral
from featureloom.stages.reduction import PCA
from tests.support import make_features_df


def test_partial_sums_per_stripe_stay_within_limit(spark, monkeypatch):
    x = np.random.default_rng(0).normal(size=(200, 20))
    stripe_sizes = []
    original_products = spectral._products

    def spy_on_products(*args):
        stripes_df = original_products(*args)
        sizes_df = (
            stripes_df.selectExpr("first", "length(sums) / 8 AS n")
            .groupBy("first")
            .sum("n")
        )
        stripe_sizes.extend(size for _, size in sizes_df.collect())
        return stripes_df

    monkeypatch.setattr(spectral, "STRIPE_CELLS", 400)
    monkeypatch.setattr(spectral, "_products", spy_on_products)
    components = (
        PCA(k=3, idCols=["id"], blockRows=25)
        .fit(make_features_df(spark, x))
        .settings.directions
    )
    assert max(stripe_sizes) <= 400
    np.testing.assert_allclose(
        np.abs(components @ np.linalg.svd(x - x.mean(axis=0))[2][:3].T),
        np.eye(3),
        atol=1e-8,
    )
