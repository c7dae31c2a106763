"""Test that searches sharing data passes across candidates produce the same scores as independent fits."""

from dataclasses import replace

import numpy as np
import pytest

from featureloom.learning.logistic import RegressionSpec
from featureloom.learning.training_set import FoldView, training_set
from featureloom.operators.splits import stratified_folds
from featureloom.sources.tables import POSTS
from featureloom.stages.classifiers import LogisticClassifier
from featureloom.tuning.score_book import FAILED_SCORE
from featureloom.tuning.search import (
    SearchResult,
    build_param_grid,
    grid_search,
    build_k_folds,
)
from featureloom.tuning.terms import (
    TextPipelineConfig,
    regression_scores,
    search_text_pipelines,
)
from tests.support import make_features_df


@pytest.fixture
def noisy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 1))
    return make_features_df(
        spark, x, label=x[:, 0] + rng.normal(size=400) > 1, fold=np.arange(400) % 2
    )


def score_fits_jointly(df, views, specs):
    with training_set(df, "features", ["id"], "label", views) as dataset:
        groups = regression_scores(dataset, views, dict(enumerate(specs)))
        return [
            score
            for _, score in sorted(pair for group in groups for pair in group.items())
        ]


def test_shared_regularization_search_matches_independent_fits(noisy):
    c_values = [0.001, -1.0, 10.0]
    scores = score_fits_jointly(
        noisy,
        [FoldView(fold=0), FoldView(fold=1)],
        [RegressionSpec(n, c) for c in c_values for n in range(2)],
    )
    shared = SearchResult(
        build_param_grid(c=c_values), list(zip(scores[::2], scores[1::2]))
    )
    independent = grid_search(
        lambda c: LogisticClassifier(idCols=["id"], c=c),
        build_param_grid(c=c_values),
        build_k_folds(noisy, 2),
        "label",
    )
    assert (
        shared.means == pytest.approx(independent.means)
        and shared.means[1] == -1
        and shared.best == {"c": 10.0}
    )


def test_candidate_scores_raises_if_every_candidate_fails(spark):
    with pytest.raises(ValueError, match="every candidate failed"):
        SearchResult(
            build_param_grid(c=[1, 2]), [[FAILED_SCORE], [FAILED_SCORE]]
        ).candidate_scores(spark)


@pytest.mark.parametrize(
    "candidates",
    [
        [
            {"max_terms": 30, "tfidf": False, "lowercase": False},
            {
                "max_terms": 200,
                "max_words": 3,
                "drop_stop_words": True,
                "clean": True,
                "c": 10.0,
            },
            {"max_terms": 200, "max_words": 2, "stem": True},
        ],
        [{"max_terms": 100, "directions": 3}, {"max_terms": 100, "directions": 500}],
    ],
    ids=["terms", "directions"],
)
def test_shared_text_search_matches_independent_fits(spark, tiny_data, candidates):
    posts = stratified_folds(
        POSTS.read(spark, tiny_data).dropna(subset=["sentiment"]),
        "sentiment",
        "post_id",
        2,
    )
    config = TextPipelineConfig("sentiment", "post_id", stop_words=("the", "to", "not"))
    shared = search_text_pipelines(posts, config, candidates, 2)
    folds = build_k_folds(posts, 2)
    independent = grid_search(
        lambda **params: replace(config, **params).classifier(),
        candidates,
        folds,
        config.label,
    )
    assert (
        shared.means == pytest.approx(independent.means, abs=0.004)
        and min(shared.means) > 0.4
    )
    assert search_text_pipelines(
        posts, config, candidates, 2, block_rows=100
    ).means == pytest.approx(independent.means, abs=0.004)
