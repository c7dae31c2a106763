"""An optimiser whose caller evaluates the objective, so that many optimisations can share one Spark pass."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence

import numpy as np

HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKS = 12

LossAndGradient = tuple[float, np.ndarray]


class LBFGS:
    """L-BFGS (Liu and Nocedal, 1989), run until the predicted relative decrease in loss is within ``tolerance``.

    Each pass evaluates the next step at every scale in ``step_scales`` and takes the best, which avoids the
    extra passes of a sequential line search.
    """

    def __init__(
        self,
        initial_point: np.ndarray,
        tolerance: float,
        step_scales: Sequence[float] = (1.0,),
    ):
        self.point = initial_point
        self.loss = math.inf
        self.is_finished = False
        self._tolerance = tolerance
        self._stretches = step_scales
        self._gradient = np.zeros_like(initial_point)
        self._steps = [np.zeros_like(initial_point)]
        self._history: deque = deque(maxlen=HISTORY_SIZE)
        self._backtracks = 0

    def trials(self) -> list[np.ndarray]:
        """Return the trial points to evaluate next."""
        return [self.point + step for step in self._steps]

    def advance(self, evaluations: Sequence[LossAndGradient]) -> None:
        """Given each trial's loss and gradient, move to the best one that meets the Armijo condition, or backtrack."""
        acceptable_trials = [
            (loss, gradient, step)
            for (loss, gradient), step in zip(evaluations, self._steps, strict=True)
            if loss < self.loss + SUFFICIENT_DECREASE * (self._gradient @ step)
        ]
        if acceptable_trials:
            self.loss, gradient, step = min(
                acceptable_trials, key=lambda trial: trial[0]
            )
            if (curvature := step @ (gradient - self._gradient)) > 0:
                self._history.append((step, gradient - self._gradient, curvature))
            self.point, self._gradient, self._backtracks = (
                self.point + step,
                gradient,
                0,
            )
            step = self._direction()
            self.is_finished = not -(gradient @ step) > self._tolerance * self.loss
        else:
            step = min(self._steps, key=np.linalg.norm) / 3 / max(self._stretches)
            self._backtracks += 1
            self.is_finished = (
                self._backtracks > MAX_BACKTRACKS or self.loss == math.inf
            )
        self._steps = [scale * step for scale in self._stretches]

    def _direction(self) -> np.ndarray:
        if not self._history:
            return -self._gradient / max(1.0, np.linalg.norm(self._gradient))
        direction, alphas = -self._gradient, []
        for step, gradient_delta, curvature in reversed(self._history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * gradient_delta
        _, gradient_delta, curvature = self._history[-1]
        direction *= curvature / (gradient_delta @ gradient_delta)
        for (step, gradient_delta, curvature), alpha in zip(
            self._history, reversed(alphas)
        ):
            direction += (alpha - gradient_delta @ direction / curvature) * step
        return direction
