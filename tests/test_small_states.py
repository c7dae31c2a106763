"""Test that the replicas of a small network are averaged without a shuffle."""

import numpy as np
from pyspark.sql.functions import lit, sin

from featureloom.learning import epochs
from featureloom.learning.epochs import Momentum, TrainingSchedule, training_on
from featureloom.sources.scratch import ScratchSpace


def test_driver_and_distributed_averaging_give_same_weights(spark, monkeypatch):
    def compute_gradient(tensors, batch):
        return {"w": np.sin(tensors["w"] + float(batch["x"].to_numpy().sum()))}

    def train_weights():
        df = spark.range(200).withColumns({"held_out": lit(False), "x": sin("id")})
        with training_on(
            df, "id", TrainingSchedule(20, replicas=3, steps_per_round=5)
        ) as training:
            training.put(
                Momentum.at_rest({"w": np.linspace(0, 1, 70_000, dtype=np.float32)})
            )
            training.epoch(compute_gradient, Momentum(0.1, 0.5), 1)
            return training.get()["w"]

    with monkeypatch.context() as patch:
        patch.setattr(ScratchSpace, "write", None)
        driver_weights = train_weights()
    monkeypatch.setattr(epochs, "MAX_COLLECTED_BYTES", 0)
    assert np.array_equal(train_weights(), driver_weights)
