"""Test fitting a classifier on projected terms without materializing the projection. The texts are synthetic."""

import random

import numpy as np

from featureloom.stages.reduction import ProjectionModel
from featureloom.tuning import terms
from tests.support import collect_matrix


def test_large_input_stays_sparse_and_matches_standard_fit(spark, monkeypatch):
    rng = random.Random(0)
    words = "late lost rude gate seat crew kind fast great".split()
    rows = [
        (n, " ".join(rng.choices(words[n % 3 :][:7], k=5)), n % 3) for n in range(120)
    ]
    posts = (
        spark.createDataFrame(rows, "id long, text string, label int")
        .coalesce(2)
        .localCheckpoint()
    )
    config = terms.TextPipelineConfig("label", "id", directions=4)
    with monkeypatch.context() as patch:
        patch.setattr(terms, "MAX_COPIED_VALUES", 100)
        patch.setattr(ProjectionModel, "_transform", None)
        sparse_model = config.fit(posts)
    models = sparse_model, config.classifier().fit(posts)
    np.testing.assert_allclose(
        *(
            collect_matrix(model.transform(posts), "probabilities", "id")
            for model in models
        ),
        atol=2e-3
    )
