"""Feature preconditioning to speed up the convergence of MLlib's L2-regularised regression.

MLlib always divides each feature by its standard deviation. A penalty on the unscaled weights then has high
curvature along low-variance features, which makes the problem ill-conditioned and slow to converge.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import DCT, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from featureloom.learning.logistic import TYPICAL_CURVATURE

NEGLIGIBLE_LOGIT = 1e-5
# Factor by which a rotation must reduce the condition number to justify its extra pass over the data.
MIN_ROTATION_GAIN = 10


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature ``reach`` (C times the sum of squared deviations) and the total count of non-zero values."""

    reach: np.ndarray
    n_values: float

    @classmethod
    def of(cls, df: DataFrame, column: str, loss_weight: float) -> FeatureStats:
        """Compute statistics for a vector column in one pass. ``loss_weight`` is C times the row count."""
        summary_df = df.select(
            Summarizer.metrics("normL1", "variance", "numNonZeros").summary(df[column])
        )
        l1_norms, variances, nonzero_counts = (
            vector.toArray() for vector in summary_df.first()[0]
        )
        if not np.isfinite(l1_norms).all():
            raise ValueError("the regression needs finite features")
        return cls(loss_weight * variances, nonzero_counts.sum())

    def can_matter(self) -> np.ndarray:
        """Return a 0/1 mask excluding features whose combined effect on the logits is below ``NEGLIGIBLE_LOGIT``.

        A feature containing only rounding noise would make the penalty too steep for MLlib to take any step.
        """
        sorted_indices = np.argsort(self.reach, kind="stable")
        mask = np.ones(len(self.reach))
        mask[
            sorted_indices[np.cumsum(self.reach[sorted_indices]) < NEGLIGIBLE_LOGIT]
        ] = 0
        return mask

    def unevenness(self) -> float:
        """Estimate the condition number (ratio of highest to lowest feature curvature) under MLlib's scaling."""
        curvature = TYPICAL_CURVATURE + 1 / self.reach[self.can_matter() > 0]
        return float(curvature.max() / curvature.min()) if len(curvature) else 1.0

    def gains_by_rotation(self) -> bool:
        """Return whether uniform scaling improves conditioning enough over MLlib's scaling to justify a rotation."""
        scaled_variances = self.reach[self.can_matter() > 0]
        if not len(scaled_variances):
            return False
        curvature = TYPICAL_CURVATURE * scaled_variances + 1
        return bool(
            MIN_ROTATION_GAIN * curvature.max() / curvature.min() < self.unevenness()
        )


class RandomRotation:
    """Seeded random sign flips followed by a discrete cosine transform, which roughly equalise feature variances.

    The transform is orthogonal, so L2-regularised regression on the rotated features yields the rotated solution.
    """

    def __init__(self, width: int):
        self.signs = np.random.default_rng(0).choice([-1.0, 1.0], width)

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        """Return ``df`` with the vectors in ``column`` rotated."""
        sign_flip = ElementwiseProduct(
            scalingVec=Vectors.dense(self.signs), inputCol=column, outputCol="_signed"
        )
        return (
            DCT(inputCol="_signed", outputCol=column)
            .transform(sign_flip.transform(df).drop(column))
            .drop("_signed")
        )

    def undo(self, weights: np.ndarray) -> np.ndarray:
        """Map each row of weights back to the original feature space, preserving the intercept in the last column."""
        width = len(self.signs)
        frequencies = np.arange(width)
        twiddle_factors = np.sqrt(np.where(frequencies, 2, 1) / width) * np.exp(
            0.5j * np.pi * frequencies / width
        )
        restored = np.fft.ifft(
            weights[:, :-1] * twiddle_factors, 2 * width, norm="forward"
        )[:, :width].real
        return np.column_stack([restored * self.signs, weights[:, -1]])
