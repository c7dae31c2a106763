"""Test that vocabularies sharing their most frequent terms give the same sums as when computed individually."""

import numpy as np
import pyarrow as pa
import pytest

from featureloom.functions.arrays import build_sparse_vectors
from featureloom.learning import matrices, side_by_side
from featureloom.learning.blocks import Block
from featureloom.learning.side_by_side import TermWeighting
from featureloom.learning.training_set import FoldView, iter_view_groups, iter_views

VOCABULARIES = [
    np.array(term_ids, int)
    for term_ids in ([0, 1], range(59, -1, -1), [2, 40, 0, 57], [58], [])
]


def assert_shared_matches_individual(monkeypatch, weightings, n_rows):
    monkeypatch.setattr(side_by_side, "DENSE_VALUES", 700)
    monkeypatch.setattr(matrices, "ENTRIES_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    x = rng.poisson(0.8 / np.arange(1, 61), (n_rows, 60))
    features = build_sparse_vectors((x > 0).sum(axis=1), np.nonzero(x)[1], x[x > 0], 60)
    folds = np.arange(n_rows) % 3
    blocks = [
        Block(
            0, 0, 0, 1, pa.table({"features": features, "label": folds, "fold": folds})
        )
    ]
    views = {
        view_id: FoldView(0, 0, weighting)
        for view_id, weighting in enumerate(weightings)
    }
    dense_matrices = [
        matrix.dense(np.float64) for _, matrix, _ in iter_views(blocks, views, 60)
    ]

    ((view_ids, shared_matrix, labels),) = iter_view_groups(blocks, views, 60)
    weights = [
        rng.normal(size=(view_id + 1, dense_matrices[view_id].shape[1]))
        for view_id in view_ids
    ]
    row_weights = [rng.normal(size=(view_id + 1, len(labels))) for view_id in view_ids]
    assert view_ids == list(views)
    for dense, view_weights, actual in zip(
        dense_matrices, weights, shared_matrix.scores(weights), strict=True
    ):
        np.testing.assert_allclose(actual, view_weights @ dense.T, atol=1e-12)
    for dense, view_weights, actual in zip(
        dense_matrices,
        row_weights,
        shared_matrix.weighted_sums(row_weights),
        strict=True,
    ):
        np.testing.assert_allclose(actual, view_weights @ dense, atol=1e-12)


@pytest.mark.parametrize("n_rows", [1, 500])
def test_shared_columns_match_individual_results_for_term_counts(monkeypatch, n_rows):
    assert_shared_matches_individual(
        monkeypatch, [TermWeighting(vocab, None) for vocab in VOCABULARIES], n_rows
    )


@pytest.mark.parametrize("n_rows", [1, 500])
def test_shared_columns_match_individual_results_for_normalized_weights(
    monkeypatch, n_rows
):
    weightings = [
        TermWeighting(vocab, 1 + np.sqrt(vocab + len(vocab))) for vocab in VOCABULARIES
    ]
    assert_shared_matches_individual(
        monkeypatch, [*weightings, TermWeighting(VOCABULARIES[2], None)], n_rows
    )
