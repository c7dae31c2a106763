"""Prototype learning for fair representations (Zemel et al., 2013).

A row's prototype memberships are the softmax of its negative distances to the prototypes. Training
minimises a weighted sum of three losses: each group's mean squared error when reconstructing rows
as mixtures of prototypes, the cross-entropy of predicting the label from the mixture, and the mean
absolute difference between the two groups' average memberships (statistical parity).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np

from featureloom.functions.draws import uniform_from_keys
from featureloom.learning.blocks import Block, CachedBlocks
from featureloom.learning.descent import LBFGS, LossAndGradient
from featureloom.learning.matrices import feature_matrix

N_STARTS = 4
# Step size multipliers tried in each pass, and the minimum relative loss improvement that justifies a pass.
STEP_SCALES = (1.0, 0.3, 3.0)
TOLERANCE = 1e-6
# Outcome weight logits are stored in this unit, so the loss has similar curvature along all parameters.
LOGIT_SCALE = 4.0
EPSILON = 1e-12


def compute_memberships(
    x: np.ndarray, prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return memberships and distances of shape (prototypes, rows), given ``x`` of shape (features, rows)."""
    distances = np.sqrt(
        np.stack(
            [((x - prototype[:, None]) ** 2).sum(axis=0) for prototype in prototypes]
        )
    )
    similarities = np.exp(distances.min(axis=0) - distances)
    return similarities / similarities.sum(axis=0), distances


class _BlockArrays(NamedTuple):
    x: np.ndarray
    group: np.ndarray
    label: np.ndarray
    copies: np.ndarray
    tickets: np.ndarray

    @classmethod
    def of(cls, block: Block, width: int) -> _BlockArrays:
        x = np.ascontiguousarray(feature_matrix(block.rows["features"], width).values.T)
        return cls(
            x,
            *(
                block.rows[name].to_numpy()
                for name in ("group", "label", "count", "ticket")
            ),
        )


@dataclass(frozen=True)
class PrototypeObjective:
    """The objective for ``k`` prototypes, given the group sizes and the weight of each loss term."""

    k: int
    width: int
    group_rows: tuple[int, int]
    reconstruction: float
    prediction: float
    parity: float

    def unpack(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a parameter vector into prototypes and outcome weights, converting the latter from logits."""
        param_matrix = params.reshape(self.k, -1)
        return (
            param_matrix[:, :-1],
            (1 + np.tanh(LOGIT_SCALE * param_matrix[:, -1] / 2)) / 2,
        )

    def sums(self, params: np.ndarray, batch: _BlockArrays) -> np.ndarray:
        """Compute one block's partial sums of the smooth losses and of each membership gap, with gradients.

        The parity loss depends on the signs of the gaps over all rows, so it is finalised in ``combine``.
        """
        prototypes, outcomes = self.unpack(params)
        memberships, distances = compute_memberships(batch.x, prototypes)
        group_weights = batch.copies / np.maximum(self.group_rows, 1)[batch.group]
        scaled_memberships = memberships / np.maximum(distances, EPSILON)

        def backprop_memberships(upstream_grad: np.ndarray) -> np.ndarray:
            coefficients = scaled_memberships * (
                upstream_grad - (memberships * upstream_grad).sum(axis=0)
            )
            return (
                coefficients @ batch.x.T
                - coefficients.sum(axis=1, keepdims=True) * prototypes
            )

        error = prototypes.T @ memberships - batch.x
        error_grad = error * (2 * self.reconstruction / self.width * group_weights)
        sample_weights = self.prediction * batch.copies / sum(self.group_rows)
        likelihood = np.maximum(
            np.where(
                batch.label == 1, outcomes @ memberships, (1 - outcomes) @ memberships
            ),
            EPSILON,
        )
        outcome_grad = sample_weights * (1 - 2 * batch.label) / likelihood
        signed_weights = group_weights * (1 - 2 * batch.group)

        gradients = np.zeros((1 + self.k, self.k, self.width + 1))
        membership_grad = prototypes @ error_grad + np.outer(outcomes, outcome_grad)
        gradients[0, :, :-1] = memberships @ error_grad.T + backprop_memberships(
            membership_grad
        )
        gradients[0, :, -1] = (
            LOGIT_SCALE * (memberships @ outcome_grad) * outcomes * (1 - outcomes)
        )
        gradients[1:, :, :-1] = [
            backprop_memberships(np.outer(one_hot, signed_weights))
            for one_hot in np.eye(self.k)
        ]
        values = np.append(
            np.vdot(error_grad, error) / 2 - sample_weights @ np.log(likelihood),
            memberships @ signed_weights,
        )
        return np.column_stack([values, gradients.reshape(1 + self.k, -1)])

    def combine(self, sums: np.ndarray) -> LossAndGradient:
        """Return the loss and its gradient from ``sums`` aggregated over all blocks."""
        terms = sums.reshape(1 + self.k, -1)
        gap_weight = self.parity / self.k if all(self.group_rows) else 0.0
        total = np.append(1, gap_weight * np.sign(terms[1:, 0])) @ terms
        return total[0], total[1:]


def _total(
    blocks: CachedBlocks,
    width: int,
    map_fn: Callable[[_BlockArrays], dict],
    combine: Callable = np.add,
) -> dict:
    def map_partition(partition: Iterator[Block]) -> Iterator[tuple]:
        return (
            item
            for block in partition
            for item in map_fn(_BlockArrays.of(block, width)).items()
        )

    return blocks.total(map_partition, combine=combine)


def _starts(
    blocks: CachedBlocks, objective: PrototypeObjective, seed: int
) -> list[np.ndarray]:
    """Generate initial parameter vectors using k-means++ seeding (Arthur and Vassilvitskii, 2007) plus jitter.

    Each pass draws the next prototype for every run by weighted sampling: the row with the smallest
    exponentially distributed key is selected.
    """
    rng, centroids = np.random.default_rng(seed), np.empty(
        (N_STARTS, 0, objective.width)
    )

    def sample_rows(
        centroids: np.ndarray, salts: np.ndarray, batch: _BlockArrays
    ) -> dict[int, np.ndarray]:
        samples = {}
        for run, (run_centroids, salt) in enumerate(zip(centroids, salts)):
            sq_dist = (
                compute_memberships(batch.x, run_centroids)[1].min(axis=0) ** 2
                if len(run_centroids)
                else 1
            )
            keys = -np.log(uniform_from_keys(batch.tickets.view(np.uint64) ^ salt)) / (
                batch.copies * sq_dist + EPSILON
            )
            samples[run] = np.append(keys.min(), batch.x[:, keys.argmin()])
        return samples

    for salts in rng.integers(0, 1 << 63, (objective.k, N_STARTS), np.uint64):
        samples = _total(
            blocks,
            objective.width,
            partial(sample_rows, centroids, salts),
            partial(min, key=itemgetter(0)),
        )
        centroids = np.hstack(
            [centroids, [[samples[run][1:]] for run in range(N_STARTS)]]
        )
    return list(
        np.pad(
            centroids + rng.normal(0, 0.1, centroids.shape), ((0, 0), (0, 0), (0, 1))
        ).reshape(N_STARTS, -1)
    )


def learn_prototypes(
    blocks: CachedBlocks,
    objective: PrototypeObjective,
    max_evaluations: int,
    max_passes: int,
    seed: int,
) -> tuple[float, np.ndarray, int]:
    """Fit prototypes and return the lowest loss over all rows, its parameters, and the pass count excluding seeding.

    Each pass evaluates several step sizes for several L-BFGS runs. Once a third of the pass or evaluation
    budget is used, only the best run continues.
    """

    def evaluate(
        points: dict[tuple[int, int], np.ndarray], batch: _BlockArrays
    ) -> dict[tuple[int, int], np.ndarray]:
        return {key: objective.sums(point, batch) for key, point in points.items()}

    optimizers = [
        LBFGS(initial_params, TOLERANCE, STEP_SCALES)
        for initial_params in _starts(blocks, objective, seed)
    ]
    n_passes = n_evaluations = 0
    while n_passes < max_passes:
        if (
            n_passes
            and 3 * max(n_passes / max_passes, n_evaluations / max_evaluations) >= 1
        ):
            optimizers = [min(optimizers, key=attrgetter("loss"))]
        trials = {
            run: optimizer.trials()
            for run, optimizer in enumerate(optimizers)
            if not optimizer.is_finished
        }
        points = {
            (run, trial): point
            for run, run_trials in trials.items()
            for trial, point in enumerate(run_trials)
        }
        if not points or n_evaluations + len(points) > max_evaluations:
            break
        totals = _total(blocks, objective.width, partial(evaluate, points))
        for run, run_trials in trials.items():
            optimizers[run].advance(
                [
                    objective.combine(totals[run, trial])
                    for trial in range(len(run_trials))
                ]
            )
        n_passes = n_passes + 1
        n_evaluations = n_evaluations + len(points)
    best = min(optimizers, key=attrgetter("loss"))
    return best.loss, best.point, n_passes
