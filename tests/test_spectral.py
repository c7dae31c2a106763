"""Test block Lanczos iteration against full decompositions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import SparseVector

from featureloom.functions.arrays import matrix_to_list_column
from featureloom.learning import spectral
from featureloom.stages.reduction import PCA, TruncatedSVD
from tests.support import collect_matrix

WIDE_NUM_FEATURES = spectral.MAX_WIDTH + 1
SPECTRA = {
    "word_like": 1 / np.arange(1, 801),
    "flat": np.linspace(1, 0.5, 800),
    "repeated": np.r_[np.ones(4), np.full(3, 0.5), 0.4 / np.arange(1, 294)],
    "low_rank": np.r_[3.0, 2.0, 1.0, np.zeros(297)],
    "zero": np.zeros(100),
    "narrower_than_a_block": np.arange(7.0, 0, -1),
    "ending_in_a_part_of_a_block": np.arange(45.0, 0, -1),
}


def make_gram_matrix(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return basis * eigenvalues @ basis.T


def make_wide_df(spark, x, is_sparse):
    if not is_sparse:
        return spark.createDataFrame(
            pa.table({"id": np.arange(len(x)), "features": matrix_to_list_column(x)})
        )
    rows = [
        (n, SparseVector(len(row), np.flatnonzero(row), row[row != 0]))
        for n, row in enumerate(x)
    ]
    return spark.createDataFrame(rows, ["id", "features"])


@pytest.mark.parametrize("block", [4, spectral.PASS_VECTORS])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_and_limited_to_matrix_rank(monkeypatch, name, block):
    monkeypatch.setattr(spectral, "PASS_VECTORS", block)
    gram = make_gram_matrix(SPECTRA[name])
    expected = SPECTRA[name][:10]
    eigenvalues, eigenvectors = spectral.leading_eigenpairs(
        lambda vectors: vectors @ gram, len(gram), 10
    )
    np.testing.assert_allclose(eigenvalues, expected[expected > 0], rtol=1e-10)
    np.testing.assert_allclose(
        eigenvectors @ gram, eigenvalues[:, None] * eigenvectors, atol=1e-9
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvectors)), atol=1e-12
    )


def test_top_ten_eigenpairs_of_zipf_spectrum_converge_within_ten_passes():
    gram = make_gram_matrix(SPECTRA["word_like"])
    passes = []
    spectral.leading_eigenpairs(
        lambda vectors: passes.append(len(vectors)) or vectors @ gram, len(gram), 10
    )
    assert len(passes) <= 10


@pytest.mark.parametrize(
    ("stage", "is_sparse"), [(PCA, True), (PCA, False), (TruncatedSVD, False)]
)
def test_input_too_wide_for_gram_matrix_matches_full_svd(spark, stage, is_sparse):
    rng = np.random.default_rng(2)
    x = rng.random((90, WIDE_NUM_FEATURES)) * (
        rng.random((90, WIDE_NUM_FEATURES)) < 0.01
    )
    x[:, :5] += 100
    df = make_wide_df(spark, x, is_sparse)
    svd_input = x - x.mean(axis=0) * stage.centred
    components = np.linalg.svd(svd_input, full_matrices=False).Vh[:4]
    components *= np.sign([row[np.abs(row).argmax()] for row in components])[:, None]
    actual = collect_matrix(
        stage(k=4, idCols=["id"]).fit(df).transform(df), "coordinates", "id"
    )
    np.testing.assert_allclose(actual, svd_input @ components.T, atol=1e-7)


def test_pca_of_identical_wide_rows_has_no_components(spark):
    df = make_wide_df(
        spark,
        np.tile(np.random.default_rng(3).random(WIDE_NUM_FEATURES), (7, 1)),
        is_sparse=False,
    )
    assert PCA(k=3, idCols=["id"]).fit(df).settings.directions.shape == (
        0,
        WIDE_NUM_FEATURES,
    )


def test_rejects_non_finite_values(spark):
    x = np.eye(3, WIDE_NUM_FEATURES)
    x[0, 0] = np.nan
    with pytest.raises(ValueError, match="finite"):
        TruncatedSVD(k=2, idCols=["id"]).fit(make_wide_df(spark, x, is_sparse=True))
