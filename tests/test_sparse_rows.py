"""Test sparse row matrices against their dense equivalents."""

import numpy as np

from featureloom.learning.matrices import SparseRowMatrix


def test_few_weighted_sums_over_selected_columns_avoid_sorting(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.random((30, 9)) * (rng.random((30, 9)) < 0.3)
    row_weights = rng.normal(size=(6, 30))
    submatrix = SparseRowMatrix(*np.nonzero(x), x[x > 0], x.shape).select(
        np.array([7, 0, 4])
    )
    with monkeypatch.context() as patch:
        patch.setattr(np, "argsort", None)
        sums = submatrix.weighted_sums(row_weights)
    np.testing.assert_allclose(sums, row_weights @ x[:, [7, 0, 4]])
    np.testing.assert_allclose(submatrix.scores(sums), sums @ x[:, [7, 0, 4]].T)
