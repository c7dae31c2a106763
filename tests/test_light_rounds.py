"""Tests that training rounds for small networks avoid query planning, state writes and subnormal momentum values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from featureloom.learning import epochs
from featureloom.learning.blocks import CachedBlocks
from featureloom.learning.epochs import (
    LOSS_KEY,
    VELOCITY,
    Adam,
    Momentum,
    TrainingSchedule,
    training_on,
)
from featureloom.sources.scratch import ScratchSpace


@pytest.mark.parametrize("is_mounted", [True, False])
def test_state_is_saved_once_per_epoch(spark, monkeypatch, is_mounted):
    def compute_gradient(tensors, batch):
        return {"w": tensors["w"] - 7, LOSS_KEY: batch["x"].to_numpy().mean()}

    if is_mounted:
        monkeypatch.setattr(CachedBlocks, "map", None)
    else:
        monkeypatch.setattr(ScratchSpace, "mounted_folder", lambda _: None)
    df = spark.range(120).withColumns({"held_out": lit(False), "x": col("id")})
    with training_on(
        df, "id", TrainingSchedule(10, replicas=2, steps_per_round=3)
    ) as training:
        training.put(Momentum.at_rest({"w": np.zeros(3)}))
        write_sizes, original_put = [], ScratchSpace.put
        monkeypatch.setattr(
            ScratchSpace,
            "put",
            lambda scratch, table: write_sizes.append(len(table))
            or original_put(scratch, table),
        )
        assert training.epoch(compute_gradient, Momentum(1.0, 0.0), 1) == pytest.approx(
            59.5
        )
        assert training.get()["w"] == pytest.approx([7, 7, 7])
    assert write_sizes == [1]


def test_negligible_momentum_is_flushed_to_zero_without_changing_weights(monkeypatch):
    def train():
        state = Adam.at_rest({"w": np.ones(2, np.float32)})
        step = Adam(1e-3).stepper(state)
        for iteration in range(1_200):
            step({"w": np.array([iteration == 0, 1], np.float32)})
        return state

    flushed_state = train()
    assert flushed_state[VELOCITY + "w"].tolist() == [0, 1]
    monkeypatch.setattr(epochs, "SPENT_MOMENTUM", 0)
    unflushed_state = train()
    assert unflushed_state[VELOCITY + "w"].all() and np.array_equal(
        flushed_state["w"], unflushed_state["w"]
    )
