"""Test embeddings against reference computations, gradients against finite differences, and training on Spark."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from featureloom import runtime
from featureloom.learning.epochs import (
    Adam,
    FactoredAdam,
    Momentum,
    TrainingSchedule,
    training_on,
)
from featureloom.plans.posts.vectors import post_embeddings


def assert_gradients_match(tensors, batch, gradient_fn, metrics_fn):
    tensors, rng = {
        name: tensor.astype(np.float64) for name, tensor in tensors.items()
    }, np.random.default_rng(0)
    gradients = gradient_fn(tensors, batch)
    assert gradients.keys() == tensors.keys()
    for name, tensor in tensors.items():
        delta = rng.normal(0, 1e-8, tensor.shape)
        loss_plus, loss_minus = (
            metrics_fn(tensors | {name: tensor + sign * delta}, batch)[:, 0].mean()
            for sign in (1, -1)
        )
        assert np.vdot(gradients[name], delta) == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-3, abs=1e-15
        ), name


def test_optimizers_match_reference_updates():
    state = Momentum.at_rest({"w": np.zeros(1)})
    step = Momentum(0.1, 0.9).stepper(state)
    for _ in range(2):
        step({"w": np.ones(1)})
    assert state["w"] == pytest.approx(-0.1 - 0.19)

    state = Adam.at_rest({"w": np.zeros(1)})
    factored_state = FactoredAdam.at_rest({"w": np.zeros((2, 2))})
    for gradient in (1.0, 3.0):
        Adam(0.1).stepper(state)({"w": np.array([gradient])})
        FactoredAdam(0.1).stepper(factored_state)(
            {"w": gradient * np.outer([1, -2], [3, 5])}
        )
    root_mean_square = ((0.000999 + 0.009) / 0.001999) ** 0.5
    assert state["w"] == pytest.approx(-0.1 - 0.1 * (0.39 / 0.19) / root_mean_square)
    assert factored_state["w"] == pytest.approx(
        (0.1 + 0.3 / root_mean_square) * np.array([[-1, -1], [1, 1]])
    )


def test_epoch_counts_each_training_row_once(spark):
    def compute_gradient(tensors, batch):
        return {"w": np.array([batch["x"].to_numpy().mean()])}

    df = spark.range(1000).select(
        "id", col("id").alias("x"), (col("id") >= 900).alias("held_out")
    )
    with training_on(df, "id", TrainingSchedule(5000, replicas=5)) as training:
        training.put(Momentum.at_rest({"w": np.zeros(1)}))
        training.epoch(compute_gradient, Momentum(1.0, 0.9), 1)
        assert training.get()["w"] == pytest.approx(-449.5)


def test_sharded_weights_are_averaged_without_broadcast_and_keep_only_latest_checkpoint(
    spark, monkeypatch
):
    def compute_gradient(tensors, batch):
        return {"w": np.ones_like(tensors["w"])}

    def list_checkpoints():
        return list(
            Path(runtime.get_checkpoint_dir(spark).removeprefix("file:")).glob(
                "featureloom/weights-*/*"
            )
        )

    initial_weights = np.arange(300_000, dtype=np.float32) % 7
    df = spark.range(360).withColumn("held_out", lit(False))
    with training_on(
        df, "id", TrainingSchedule(1200, replicas=12, steps_per_round=1)
    ) as training:
        training.put(Momentum.at_rest({"w": initial_weights}))
        monkeypatch.setattr(spark.sparkContext, "broadcast", None)
        for epoch in (1, 2):
            training.epoch(compute_gradient, Momentum(1.0, 0.5), epoch)
        np.testing.assert_allclose(
            training.get()["w"], initial_weights - 2.5, atol=1e-5
        )
        assert len(list_checkpoints()) == 1
    assert not list_checkpoints()


def write_onnx_max_model(path, input_names, element_type, rank):
    """Write an ONNX model that takes the maximum of its first input along the second axis."""

    def encode_field(number, value):
        if isinstance(value, int):
            return bytes([number << 3, value])
        value = value.encode() if isinstance(value, str) else value
        return (
            bytes([number << 3 | 2, len(value) % 128 + 128, len(value) // 128]) + value
        )

    def encode_tensor(name, dtype):
        return encode_field(1, name) + encode_field(
            2,
            encode_field(
                1, encode_field(1, dtype) + encode_field(2, encode_field(1, b"") * rank)
            ),
        )

    def encode_node(operator, source, target, attribute):
        return encode_field(
            1,
            encode_field(1, source)
            + encode_field(2, target)
            + encode_field(4, operator)
            + encode_field(5, attribute),
        )

    graph = encode_node(
        "Cast",
        input_names[0],
        "x",
        encode_field(1, "to") + encode_field(3, 1) + b"\xa0\x01\x02",
    )
    graph += encode_node(
        "ReduceMax",
        "x",
        "y",
        encode_field(1, "axes") + encode_field(8, 1) + b"\xa0\x01\x07",
    ) + encode_field(2, "g")
    graph += b"".join(
        encode_field(11, encode_tensor(name, element_type)) for name in input_names
    ) + encode_field(12, encode_tensor("y", 1))
    path.write_bytes(
        encode_field(1, 7)
        + encode_field(8, encode_field(2, 13))
        + encode_field(7, graph)
    )
    return str(path)
