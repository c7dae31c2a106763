"""Data-parallel network training with periodic model averaging (local SGD; Stich, 2019).

Each mini-batch is split across the replicas. Every replica runs in its own task, reads the same state from
shared storage and takes several local steps. A shuffle then averages the weights and optimiser state chunk by
chunk, weighted by each replica's row count, and persists them for the next round. A state of only a few megabytes
is instead averaged on the driver, broadcast, and persisted once per epoch. Losing an executor costs only its part
of one round. The ``TrainingSchedule`` determines all of this, so the result is independent of the number of cores
and partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from featureloom.learning.blocks import Block, CachedBlocks, packed
from featureloom.runtime import broadcasting
from featureloom.sources import files
from featureloom.sources.scratch import ScratchSpace, iter_parquet_rows
from featureloom.sources.tensors import Tensors

UPDATE_CHUNK_SIZE = 1 << 15
# The momentum of a rarely used weight decays into subnormal numbers, on which arithmetic is many times slower.
# Flush it to zero before that happens, once it is already far too small to affect the weight.
SPENT_MOMENTUM, STEPS_PER_CLEARING = 1e-28, 32

# Number of values per chunk when storing and averaging the state.
STATE_CHUNK_SIZE = 1 << 17
# Collect replica states to the driver up to this combined size, since a shuffle would take longer than the round.
MAX_COLLECTED_BYTES = 8 << 20
STATE_CHUNK_SCHEMA = "piece int, replica long, n_rows long, loss double, content binary"

# Key prefixes that distinguish optimiser state from weights in a training state.
VELOCITY = "velocity/"
SQUARE = "square/"
ROW_SQUARE = "row_square/"
STEPS_KEY = "steps/"
# Optional key in the gradients that holds the batch's mean loss.
LOSS_KEY = "loss/"

GradientFn = Callable[[Tensors, pa.Table], Tensors]
StepFn = Callable[[Tensors], None]


@dataclass(frozen=True)
class TrainingSchedule:
    """The global batch size, the number of replicas, and the number of local steps per averaging round."""

    batch_size: int
    replicas: int = 4
    steps_per_round: int = 32


@dataclass(frozen=True)
class Momentum:
    """Stochastic gradient descent with momentum, which is averaged across replicas and kept between epochs."""

    rate: float
    momentum: float

    def stepper(self, state: Tensors) -> StepFn:
        """Return a function that applies one batch's gradients to ``state`` in place."""

        def step(gradients: Tensors) -> None:
            for name, gradient in gradients.items():
                state[VELOCITY + name] *= self.momentum
                state[VELOCITY + name] += gradient
                state[name] -= self.rate * state[VELOCITY + name]

        return step

    @staticmethod
    def at_rest(weights: Tensors) -> Tensors:
        """Return the initial training state for ``weights``."""
        return weights | {
            VELOCITY + name: np.zeros_like(tensor) for name, tensor in weights.items()
        }


def _advance_step(state: Tensors, *decays: float) -> list[float]:
    """Increment the step count and return the bias-corrected moving-average coefficient for each decay rate."""
    state[STEPS_KEY] += 1
    return [(1 - decay) / (1 - decay ** state[STEPS_KEY].item()) for decay in decays]


@dataclass(frozen=True)
class Adam:
    """Adam (Kingma and Ba, 2015), with moments averaged across replicas and kept between epochs."""

    rate: float
    decays: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-7

    def stepper(self, state: Tensors) -> StepFn:
        """Return a function that applies one batch's gradients to ``state`` in place."""

        def step(gradients: Tensors) -> None:
            first_coef, second_coef = _advance_step(state, *self.decays)
            for name, gradient in gradients.items():
                first_moment = state[VELOCITY + name]
                second_moment = state[SQUARE + name]
                if state[STEPS_KEY].item() % STEPS_PER_CLEARING == 0:
                    first_moment[np.abs(first_moment) < SPENT_MOMENTUM] = 0
                first_moment += first_coef * (gradient - first_moment)
                second_moment += second_coef * (gradient**2 - second_moment)
                state[name] -= (
                    self.rate * first_moment / (np.sqrt(second_moment) + self.epsilon)
                )

        return step

    @staticmethod
    def at_rest(weights: Tensors) -> Tensors:
        """Return the initial training state for ``weights``."""
        second_moments = {
            SQUARE + name: np.zeros_like(tensor) for name, tensor in weights.items()
        }
        return (
            Momentum.at_rest(weights)
            | second_moments
            | {STEPS_KEY: np.zeros(1, np.float32)}
        )


@dataclass(frozen=True)
class FactoredAdam:
    """Adam without momentum, with second moments factored into row and column means (Shazeer and Stern, 2018).

    The state is only slightly larger than the weights, whereas Adam's is three times their size.
    """

    rate: float
    decay: float = 0.999
    epsilon: float = 1e-7

    def stepper(self, state: Tensors) -> StepFn:
        """Return a function that applies one batch's gradients to ``state`` in place."""

        def step(gradients: Tensors) -> None:
            (coef,) = _advance_step(state, self.decay)
            for name, tensor in gradients.items():
                weights, gradient = np.atleast_2d(state[name], tensor)
                row_moments, col_moments = (
                    state[ROW_SQUARE + name],
                    state[SQUARE + name],
                )
                row_moments += coef * (
                    np.einsum("ij,ij->i", gradient, gradient) / len(col_moments)
                    - row_moments
                )
                col_moments += coef * (
                    np.einsum("ij,ij->j", gradient, gradient) / len(row_moments)
                    - col_moments
                )
                row_scale = np.sqrt(row_moments / (row_moments.mean() or 1))
                col_scale = np.sqrt(col_moments)
                rows_per_chunk = max(1, UPDATE_CHUNK_SIZE // len(col_moments))
                for chunk in (
                    slice(i, i + rows_per_chunk)
                    for i in range(0, len(row_moments), rows_per_chunk)
                ):
                    weights[chunk] -= (
                        self.rate
                        * gradient[chunk]
                        / (np.outer(row_scale[chunk], col_scale) + self.epsilon)
                    )

        return step

    @staticmethod
    def at_rest(weights: Tensors) -> Tensors:
        """Return the initial training state for ``weights``, which must be vectors or matrices."""
        state = weights | {STEPS_KEY: np.zeros(1, np.float32)}
        for name, tensor in weights.items():
            for prefix, length in zip(
                (ROW_SQUARE, SQUARE), np.atleast_2d(tensor).shape, strict=True
            ):
                state[prefix + name] = np.zeros(length, tensor.dtype)
        return state


Optimizer = Momentum | Adam | FactoredAdam


class SplitMetrics(NamedTuple):
    """The row count and mean metrics of the training or held-out split."""

    n_rows: int = 0
    loss: float | None = None
    accuracy: float | None = None


def _unflatten_tensors(flat: np.ndarray, shapes: dict[str, tuple[int, ...]]) -> Tensors:
    """Split ``flat`` into tensor views with the given ``shapes``."""
    parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes.values()]))
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


@dataclass(frozen=True)
class _StoredState:
    """Parquet files holding the concatenated tensors of the given ``shapes``, with one indexed chunk per row."""

    uris: list[str]
    shapes: dict[str, tuple[int, ...]]

    def read(self) -> tuple[np.ndarray, Tensors]:
        """Load the state and return the flat array along with tensor views into it."""
        flat = np.empty(sum(map(math.prod, self.shapes.values())), np.float32)
        for chunk_id, content in iter_parquet_rows(self.uris, ["piece", "content"]):
            flat[chunk_id.as_py() * STATE_CHUNK_SIZE :][:STATE_CHUNK_SIZE] = (
                np.frombuffer(content.as_buffer(), np.float32)
            )
        return flat, _unflatten_tensors(flat, self.shapes)


def _serialize_state_chunks(
    flat: np.ndarray, replica: int = 0, n_rows: int = 0, loss: float = 0.0
) -> Iterator[pa.RecordBatch]:
    for chunk_id, offset in enumerate(range(0, len(flat), STATE_CHUNK_SIZE)):
        metadata = {
            "piece": pa.array([chunk_id], pa.int32()),
            "replica": [replica],
            "n_rows": [n_rows],
            "loss": [loss],
        }
        yield pa.record_batch(
            metadata | {"content": [flat[offset : offset + STATE_CHUNK_SIZE].tobytes()]}
        )


def _average_replicas(copies: pa.Table) -> pa.Table:
    """Average one chunk across replicas, weighted by row count and summed in replica order for determinism."""
    copies = copies.sort_by("replica")
    n_rows = copies["n_rows"].to_numpy()
    weighted_sum = 0
    for weight, content in zip(
        n_rows / n_rows.sum() if n_rows.any() else [1], copies["content"]
    ):
        weighted_sum = weighted_sum + np.float32(weight) * np.frombuffer(
            content.as_buffer(), np.float32
        )
    metadata = {
        "replica": [0],
        "n_rows": [n_rows.sum()],
        "loss": [copies["loss"].to_numpy().sum()],
    }
    return pa.table(
        {"piece": copies["piece"][:1], **metadata, "content": [weighted_sum.tobytes()]}
    )


class DistributedTrainer:
    """Trains a network on cached blocks of examples, keeping its current state in shared storage."""

    def __init__(
        self, blocks: CachedBlocks, schedule: TrainingSchedule, scratch: ScratchSpace
    ):
        self._blocks = blocks
        self._schedule = schedule
        self._scratch = scratch
        self._table: DataFrame | None = None
        self._state: _StoredState | None = None

    def put(self, state: Tensors) -> None:
        """Set the current weights and any accompanying optimiser state."""
        flat = np.concatenate(
            [tensor.ravel() for tensor in state.values()], dtype=np.float32
        )
        state_df = self._scratch.put(
            pa.Table.from_batches(_serialize_state_chunks(flat))
        )
        self._keep(state_df, {name: tensor.shape for name, tensor in state.items()})

    def get(self) -> Tensors:
        """Return the current state."""
        return self._state.read()[1]

    def save(self, folder: str, progress: Any) -> None:
        """Checkpoint the current state to a new folder from the executors, and write ``progress`` there as JSON."""
        self._table.write.option("parquet.enable.dictionary", False).parquet(
            f"{folder}/pieces", compression="none"
        )
        files.write_json(
            self._table.sparkSession,
            f"{folder}/index.json",
            [self._state.shapes, progress],
        )

    def restore(self, folder: str) -> Any:
        """Resume from a copy of the checkpoint written by ``save`` and return its progress."""
        spark = self._blocks.frame.sparkSession
        shapes, progress = files.read_json(spark, f"{folder}/index.json")
        self._keep(
            self._scratch.write(
                spark.read.schema(STATE_CHUNK_SCHEMA).parquet(f"{folder}/pieces"),
                "none",
            ),
            shapes,
        )
        return progress

    def epoch(
        self, gradient_fn: GradientFn, optimizer: Optimizer, number: int
    ) -> float:
        """Train for one epoch on the rows that are not held out and return the mean training loss."""
        replicas = self._schedule.replicas
        round_ids = (
            np.random.default_rng(number)
            .permutation(self._blocks.shards // replicas)
            .tolist()
        )
        should_collect = 4 * self._n_values() * replicas <= MAX_COLLECTED_BYTES
        run_rounds = self._collected_rounds if should_collect else self._shuffled_rounds
        n_rows, loss = run_rounds(
            round_ids, self._replica(gradient_fn, optimizer, number)
        )
        return float(loss / n_rows) if n_rows else math.nan

    def measure(
        self,
        metrics_fn: Callable[[Tensors, pa.Table], np.ndarray],
        batch_size: int,
        only_held_out: bool = False,
    ) -> tuple[SplitMetrics, SplitMetrics]:
        """Evaluate the current weights on the training split (unless ``only_held_out``) and the held-out split.

        ``metrics_fn`` returns the loss for each row of a batch and, for classifiers, whether the prediction is correct.
        """
        state = self._state

        def evaluate_partition(
            partition: Iterator[Block],
        ) -> Iterator[tuple[int, np.ndarray]]:
            weights = None
            for block in partition:
                eval_rows = (
                    block.rows.filter(block.rows["held_out"])
                    if only_held_out
                    else block.rows
                )
                for batch in (
                    eval_rows.slice(offset, batch_size)
                    for offset in range(0, len(eval_rows), batch_size)
                ):
                    batch_metrics = metrics_fn(
                        weights := weights or state.read()[1], batch
                    )
                    held_out = batch["held_out"].to_numpy()
                    for split in np.unique(held_out):
                        row_metrics = batch_metrics[held_out == split]
                        yield int(split), np.append(
                            len(row_metrics), row_metrics.sum(axis=0, dtype=np.float64)
                        )

        split_metrics = [SplitMetrics(), SplitMetrics()]
        for split, sums in self._blocks.total(evaluate_partition).items():
            split_metrics[split] = SplitMetrics(
                int(sums[0]), *(sums[1:] / sums[0]).tolist()
            )
        return split_metrics[0], split_metrics[1]

    def _n_values(self) -> int:
        return sum(map(math.prod, self._state.shapes.values()))

    def _collected_rounds(self, round_ids: list[int], train_fn: Callable) -> np.ndarray:
        """Train a small state, averaging on the driver and persisting at the end. Return the row count and total loss."""
        flat, totals = self._state.read()[0], np.zeros(2)
        for round_id in round_ids:
            with broadcasting(self._blocks.frame.sparkSession, flat) as broadcast:
                train_round = partial(
                    train_fn, lambda broadcast=broadcast: broadcast.value.copy()
                )
                batches = self._blocks.collect_abreast(
                    round_id, self._schedule.replicas, train_round, STATE_CHUNK_SCHEMA
                )
            if any(map(len, batches)):
                chunks = pa.Table.from_batches(batches).sort_by("piece")
                n_replicas = len(chunks["replica"].unique())
                means = pa.concat_tables(
                    _average_replicas(chunks.slice(i, n_replicas))
                    for i in range(0, len(chunks), n_replicas)
                )
                flat = np.frombuffer(b"".join(means["content"].to_pylist()), np.float32)
                totals += [means[name][0].as_py() for name in ("n_rows", "loss")]
        self.put(_unflatten_tensors(flat, self._state.shapes))
        return totals

    def _shuffled_rounds(self, round_ids: list[int], train_fn: Callable) -> np.ndarray:
        """Produce the same result as ``_collected_rounds`` using a shuffle, keeping the state in shared storage."""
        replicas = self._schedule.replicas
        totals = np.zeros(2)
        for round_id in round_ids:
            train_round = partial(train_fn, lambda state=self._state: state.read()[0])
            chunks_df = self._blocks.abreast(round_id, replicas).map(
                train_round, STATE_CHUNK_SCHEMA
            )
            partitioned_df = chunks_df.repartitionById(
                min(math.ceil(self._n_values() / STATE_CHUNK_SIZE), replicas), "piece"
            )
            averaged_df = self._scratch.write(
                partitioned_df.groupBy("piece").applyInArrow(
                    _average_replicas, STATE_CHUNK_SCHEMA
                ),
                "none",
            )
            if metrics := next(
                iter_parquet_rows(averaged_df.inputFiles(), ["n_rows", "loss"]), None
            ):
                self._keep(averaged_df, self._state.shapes)
                totals += [metric.as_py() for metric in metrics]
        return totals

    def _keep(self, table: DataFrame, shapes: dict[str, tuple[int, ...]]) -> None:
        if self._table is not None:
            self._scratch.drop(self._table)
        self._table, self._state = table, _StoredState(table.inputFiles(), shapes)

    def _replica(
        self, gradient_fn: GradientFn, optimizer: Optimizer, epoch: int
    ) -> Callable:
        shapes = self._state.shapes
        local_batch_size = math.ceil(
            self._schedule.batch_size / self._schedule.replicas
        )

        def train_partition(
            load_state: Callable[[], np.ndarray], partition: Iterator[Block]
        ) -> Iterator[pa.RecordBatch]:
            for block in partition:
                flat, rows, loss = (
                    load_state(),
                    block.rows.filter(pc.invert(block.rows["held_out"])),
                    0.0,
                )
                state = _unflatten_tensors(flat, shapes)
                step, order = optimizer.stepper(state), np.random.default_rng(
                    [epoch, block.shard]
                ).permutation(len(rows))
                for batch in (
                    rows.take(order[i : i + local_batch_size])
                    for i in range(0, len(rows), local_batch_size)
                ):
                    gradients = gradient_fn(state, batch)
                    loss += len(batch) * float(gradients.pop(LOSS_KEY, math.nan))
                    step(gradients)
                yield from _serialize_state_chunks(flat, block.shard, len(rows), loss)

        return train_partition


@contextmanager
def training_on(
    examples: DataFrame, row_id: str, schedule: TrainingSchedule
) -> Iterator[DistributedTrainer]:
    """Pack ``examples`` into one block per replica and round of an epoch, and yield a trainer for them.

    ``examples`` must have a boolean ``held_out`` column.
    """
    n_rounds = math.ceil(
        examples.where("NOT held_out").count()
        / (schedule.batch_size * schedule.steps_per_round)
    )
    hashed_df = examples.withColumn("ticket", xxhash64(row_id)).drop(row_id)
    with (
        packed(
            hashed_df, max(n_rounds, 1) * schedule.replicas, abreast=schedule.replicas
        ) as blocks,
        ScratchSpace(examples.sparkSession, "weights") as scratch,
    ):
        yield DistributedTrainer(blocks, schedule, scratch)
