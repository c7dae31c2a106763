"""Fit the L2-regularised logistic regressions of a hyperparameter search in shared passes over one training set.

Each model minimises C times the summed cross-entropy plus half the squared weights, with a
weight vector and an unpenalised intercept per class. All models start from zero and are optimised together, using
gradients that Spark sums over all blocks. Single models and small grids use MLlib; see ``LogisticClassifier``.
"""

from __future__ import annotations

import logging
import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from featureloom.learning.blocks import Block
from featureloom.learning.descent import LBFGS, LossAndGradient
from featureloom.learning.matrices import Matrix
from featureloom.learning.side_by_side import Alone, WeightedMatrixGroup
from featureloom.learning.spectral import Directions
from featureloom.learning.training_set import (
    TrainingSet,
    FoldView,
    iter_view_groups,
    iter_views,
)
from featureloom.runtime import broadcasting

log = logging.getLogger(__name__)

# A typical value of p (1 - p). It affects only the speed of convergence.
TYPICAL_CURVATURE = 0.1
# Interval, in passes, at which finished models are yielded.
PASSES_PER_REPORT = 10

ArraysById = dict[int, np.ndarray]


class RegressionSpec(NamedTuple):
    """The settings for one model: its view index, its C, and the number of leading features it may use."""

    view: int
    c: float
    leading: int | None = None


class FitResult(NamedTuple):
    """The fitted weights (one row per class, intercept last) and the task time spent fitting them."""

    weights: np.ndarray
    seconds: float


@dataclass(frozen=True)
class StoppingCriteria:
    """A fit stops after ``max_passes``, or once the predicted relative decrease in loss is within ``tolerance``."""

    max_passes: int = 1_000
    tolerance: float = 1e-4


def class_probabilities(matrix: Matrix, weights: np.ndarray) -> np.ndarray:
    """Return the class probabilities for the rows of ``matrix``, with shape (classes, rows)."""
    return _softmax(*_compute_logits(Alone(matrix), [{0: weights}]))[0][0]


def _compute_logits(
    matrices: Alone | WeightedMatrixGroup, weights: Sequence[ArraysById]
) -> Iterator[np.ndarray]:
    """Yield each matrix's logits relative to the first class, with shape (models, classes, rows)."""
    relative_weights = [
        np.stack([w[1:] - w[:1] for w in view_weights.values()])
        for view_weights in weights
    ]
    for coefs, scores in zip(
        relative_weights,
        matrices.scores([np.concatenate(w[..., :-1]) for w in relative_weights]),
    ):
        logits = np.zeros((len(coefs), coefs.shape[1] + 1, scores.shape[1]))
        np.add(scores.reshape(logits[:, 1:].shape), coefs[..., -1:], out=logits[:, 1:])
        yield logits


def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax probabilities and the log-sum-exp of the logits."""
    max_logits = logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits - max_logits)
    exp_sum = exp_logits.sum(axis=1, keepdims=True)
    return exp_logits / exp_sum, (max_logits + np.log(exp_sum))[:, 0]


def _loss_sums(
    matrices: Alone | WeightedMatrixGroup,
    labels: np.ndarray,
    weights: Sequence[ArraysById],
) -> ArraysById:
    """Return the summed cross-entropy followed by its gradient, for each model on each matrix."""
    losses, residuals, sums = [], [], {}
    for logits in _compute_logits(matrices, weights):
        probabilities, log_sum_exp = _softmax(logits)
        one_hot = labels == np.arange(logits.shape[1])[:, None]
        losses.append((log_sum_exp - (logits * one_hot).sum(axis=1)).sum(axis=1))
        residuals.append(probabilities[:, 1:] - one_hot[1:])
    coef_grads = matrices.weighted_sums(
        [r.reshape(math.prod(r.shape[:2]), len(labels)) for r in residuals]
    )
    for model_ids, view_losses, view_residuals, view_grads in zip(
        weights, losses, residuals, coef_grads
    ):
        gradients = np.dstack(
            [
                view_grads.reshape(*view_residuals.shape[:2], view_grads.shape[1]),
                view_residuals.sum(axis=2),
            ]
        )
        for model_id, loss, gradient in zip(model_ids, view_losses, gradients):
            sums[model_id] = np.concatenate(
                [[loss], -gradient.sum(axis=0), gradient.ravel()]
            )
    return sums


def _compute_moments(matrix: Matrix) -> np.ndarray:
    """Return the per-column counts, sums and sums of squares as three rows, each ending in an intercept entry."""
    n_rows, width = matrix.shape
    sums = np.append(matrix.in_double().weighted_sums(np.ones((1, n_rows))), 0)
    return np.vstack(
        [
            np.full(width + 1, float(n_rows)),
            sums,
            np.append(matrix.column_squares(), n_rows),
        ]
    )


class _PreconditionedObjective:
    """A regression objective in centred and rescaled coordinates, for faster convergence.

    Preconditioning does not change the optimum for the raw features, or for their projections onto ``directions``.
    """

    def __init__(
        self, spec: RegressionSpec, moments: np.ndarray, directions: Directions | None
    ):
        self.n_rows, (self.means, mean_squares) = (
            moments[0, 0],
            moments[1:] / moments[0, 0],
        )
        if directions:
            self.means = np.append(
                directions.vectors @ self.means[:-1].astype(directions.vectors.dtype), 0
            )
            mean_squares = np.append(directions.mean_squares, 1)
        reg_param = 1 / (spec.c * self.n_rows)
        self.penalty = np.append(np.full(len(mean_squares) - 1, reg_param), 0)
        self.scale = (
            TYPICAL_CURVATURE * np.maximum(mean_squares - self.means**2, 0) + reg_param
        ) ** -0.5 * (mean_squares != 0)
        if spec.leading is not None:
            self.scale[spec.leading : -1] = 0

    def weights(self, point: np.ndarray) -> np.ndarray:
        weights = point.reshape(-1, len(self.scale)) * self.scale
        weights[:, -1] -= weights @ self.means
        return weights

    def objective(
        self, weights: np.ndarray, loss: float, gradient: np.ndarray
    ) -> LossAndGradient:
        penalty_gradient = weights * self.penalty
        gradient = gradient / self.n_rows + penalty_gradient
        gradient = (gradient - gradient[:, -1:] * self.means) * self.scale
        return (
            loss / self.n_rows + (penalty_gradient * weights).sum() / 2,
            gradient.ravel(),
        )


@dataclass(frozen=True)
class MultiRegressionTrainer:
    """Fits multiple regressions on views of one training set. A view with ``directions`` is projected onto them.

    A projected model is evaluated on the sparse rows, with weights that are a linear combination of the
    directions, so the directions never need to be sent to the executors.
    """

    rows: TrainingSet
    views: Sequence[FoldView]
    regressions: Sequence[RegressionSpec]
    directions: Mapping[int, Directions]

    def fit(
        self, criteria: StoppingCriteria = StoppingCriteria()
    ) -> Iterator[dict[int, FitResult]]:
        """Yield batches of fitted models, keyed by index, as they finish. All unfinished models share each pass.

        A model fails if its C isn't positive, its view is empty or its loss isn't finite. Failed models are
        omitted and don't affect the others.
        """
        objectives, seconds, finished = self._problems(), defaultdict(float), {}
        running = {
            model_id: LBFGS(
                np.zeros(len(self.rows.classes) * len(objective.scale)),
                criteria.tolerance,
            )
            for model_id, objective in objectives.items()
        }
        for n_passes in range(1, criteria.max_passes + 1 if running else 0):
            weights = {
                model_id: objectives[model_id].weights(*solver.trials())
                for model_id, solver in running.items()
            }
            sums = self._loss_sums(self._mixed(weights))
            gradients = self._mixed(
                {
                    i: total[2:].reshape(len(weights[i]), -1)
                    for i, total in sums.items()
                },
                back=True,
            )
            for model_id, solver in list(running.items()):
                seconds[model_id] += sums[model_id][0]
                solver.advance(
                    [
                        objectives[model_id].objective(
                            weights[model_id], sums[model_id][1], gradients[model_id]
                        )
                    ]
                )
                if (
                    solver.is_finished or n_passes == criteria.max_passes
                ) and math.isfinite(running.pop(model_id).loss):
                    finished[model_id] = objectives[model_id].weights(solver.point)
            if finished and (n_passes % PASSES_PER_REPORT == 0 or not running):
                log.info(
                    "%d regressions are unfinished after %d passes",
                    len(running),
                    n_passes,
                )
                yield {
                    model_id: FitResult(w, seconds[model_id])
                    for model_id, w in self._mixed(finished).items()
                }
                finished = {}
            if not running:
                return

    def held_out_accuracies(self, fitted: Mapping[int, FitResult]) -> dict[int, float]:
        """Compute each fitted model's accuracy on its view's held-out fold, in a single pass."""

        def count_correct(
            matrices: Alone | WeightedMatrixGroup,
            labels: np.ndarray,
            weights: Sequence[ArraysById],
        ) -> ArraysById:
            correct_counts = [
                (logits.argmax(axis=1) == labels).sum(axis=1)
                for logits in _compute_logits(matrices, weights)
            ]
            return {
                model_id: np.array([n, len(labels)])
                for model_id, n in zip(chain(*weights), chain(*correct_counts))
            }

        totals = self._total(
            {model_id: fit.weights for model_id, fit in fitted.items()},
            count_correct,
            held_out=True,
        )
        return {
            model_id: float(n_correct / n_rows)
            for model_id, (n_correct, n_rows) in totals.items()
            if n_rows
        }

    def _problems(self) -> dict[int, _PreconditionedObjective]:
        views = {
            spec.view: self.views[spec.view] for spec in self.regressions if spec.c > 0
        }
        width = self.rows.width
        moments = self.rows.blocks.total(
            lambda blocks: (
                (i, _compute_moments(x)) for i, x, _ in iter_views(blocks, views, width)
            )
        )
        return {
            model_id: _PreconditionedObjective(
                spec, moments[spec.view], self.directions.get(spec.view)
            )
            for model_id, spec in enumerate(self.regressions)
            if spec.c > 0 and moments[spec.view][0, 0]
        }

    def _loss_sums(self, weights: ArraysById) -> ArraysById:
        """Return each model's share of the task time in seconds, followed by its summed cross-entropy and gradient."""

        def compute_timed_loss(
            matrices: Alone | WeightedMatrixGroup,
            labels: np.ndarray,
            group_weights: Sequence[ArraysById],
        ) -> ArraysById:
            start_time = time.perf_counter()
            sums = _loss_sums(matrices, labels, group_weights)
            return {
                model_id: np.append(
                    (time.perf_counter() - start_time) / len(sums), sums[model_id]
                )
                for model_id in sums
            }

        return self._total(weights, compute_timed_loss, held_out=False)

    def _total(
        self, weights: ArraysById, metrics_fn: Callable[..., ArraysById], held_out: bool
    ) -> ArraysById:
        weights_by_view = self._by_view(weights)
        width = self.rows.width

        def evaluate_partition(
            blocks: Iterator[Block],
        ) -> Iterator[tuple[int, np.ndarray]]:
            views, broadcast_weights = broadcast.value
            for view_ids, matrices, labels in iter_view_groups(
                blocks, views, width, held_out
            ):
                yield from metrics_fn(
                    matrices, labels, [broadcast_weights[view] for view in view_ids]
                ).items()

        payload = {view: self.views[view] for view in weights_by_view}, weights_by_view
        with broadcasting(self.rows.blocks.frame.sparkSession, payload) as broadcast:
            return self.rows.blocks.total(
                evaluate_partition, sum(w.nbytes for w in weights.values())
            )

    def _by_view(self, arrays: ArraysById) -> dict[int, ArraysById]:
        arrays_by_view = defaultdict(dict)
        for model_id, array in arrays.items():
            arrays_by_view[self.regressions[model_id].view][model_id] = array
        return dict(arrays_by_view)

    def _mixed(self, weights: ArraysById, back: bool = False) -> ArraysById:
        """Map weights from the projected space to feature space or, if ``back`` is set, map gradients the other way."""
        result = dict(weights)
        for view, view_weights in self._by_view(weights).items():
            if view in self.directions:
                vectors = self.directions[view].vectors
                stacked = np.vstack(list(view_weights.values()))
                mapped = stacked[:, :-1].astype(vectors.dtype) @ (
                    vectors.T if back else vectors
                )
                result |= dict(
                    zip(
                        view_weights,
                        np.split(
                            np.column_stack([mapped, stacked[:, -1]]), len(view_weights)
                        ),
                    )
                )
        return result
