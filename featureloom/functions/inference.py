"""Model-agnostic batch inference for text and image embeddings. Runs on the executors without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from featureloom.functions.arrays import flatten_list_column, matrix_to_list_column
from featureloom.functions.images import (
    RGB_32_SHAPE,
    ImageShape,
    map_images,
    normalized,
)
from featureloom.functions.values import ColumnOrName, as_column

BATCH_SIZE = 256

# Supported ONNX input types and their NumPy dtypes.
ONNX_TYPES = {
    "tensor(bool)": np.bool_,
    "tensor(int32)": np.int32,
    "tensor(int64)": np.int64,
    "tensor(float16)": np.float16,
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
}

# Maps padded token ids and their attention mask to one embedding per row.
TextModel = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maps normalised channel-first tensors to one array of any shape per image.
ImageModel = Callable[[np.ndarray], np.ndarray]


def pad_batch(
    sequences: pa.Array | pa.ChunkedArray, padding_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad token id sequences to the longest in the batch and return them with their attention mask."""
    values, lengths = flatten_list_column(sequences)
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded_ids = np.full(mask.shape, padding_id, np.int64)
    padded_ids[mask] = values
    return padded_ids, mask.astype(np.int64)


def embed_text(
    token_ids: ColumnOrName,
    model: TextModel,
    padding_id: int,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Embed arrays of subword token ids. Sequences are batched by length to minimise padding."""

    @arrow_udf("array<float>")
    def embed(sequences: pa.Array) -> pa.Array:
        length_order = np.argsort(flatten_list_column(sequences)[1], kind="stable")
        batches = (
            sequences.take(length_order[i : i + batch_size])
            for i in range(0, len(sequences), batch_size)
        )
        embeddings = np.concatenate(
            [model(*pad_batch(batch, padding_id)) for batch in batches],
            dtype=np.float32,
        )
        return matrix_to_list_column(embeddings[np.argsort(length_order)])

    return embed(as_column(token_ids))


def embed_images(
    pixels: ColumnOrName,
    model: ImageModel,
    shape: ImageShape = RGB_32_SHAPE,
    batch_size: int = 32,
) -> Column:
    """Normalise images as pretrained models expect, run the model and flatten each image's output."""
    return map_images(
        pixels, lambda images: model(normalized(images)), shape, batch_size
    )


class OnnxModel:
    """A pretrained ONNX model for use with ``embed_text`` or ``embed_images``.

    ONNX files are limited to 2 GB. The model is broadcast once, and each task loads it lazily on its first batch.
    ``output`` selects the embedding output by name or index, and the result is flattened. An input with "mask" in
    its name receives the attention mask, and a token type input receives zeros. Other inputs are matched by position.
    """

    def __init__(self, spark: SparkSession, path: str, output: int | str = 0):
        self._path = path
        self._output = output
        self._session = None
        with self._refusing("is unreadable"):
            (row,) = (
                spark.read.format("binaryFile").load(path).select("content").take(2)
            )
            self._content = spark.sparkContext.broadcast(bytes(row.content))
            output_names = [
                spec.name for spec in self._open(bytes(row.content)).get_outputs()
            ]
        with self._refusing(f"has no output {output}, only {', '.join(output_names)}"):
            self._output = output_names[
                output_names.index(output) if isinstance(output, str) else output
            ]

    @classmethod
    def for_text(
        cls,
        spark: SparkSession,
        path: str,
        vocab: Mapping[str, int],
        output: int | str,
        max_length: int,
    ) -> OnnxModel:
        """Load a text model, validating that it supports ``vocab`` and ``max_length`` and has a fixed output size."""
        model = cls(spark, path, output)
        short_ids = np.full((2, 3), min(vocab.values()))
        long_ids = np.full((1, max_length), max(vocab.values()))
        with model._refusing("doesn't take batches of piece ids with their masks"):
            embedding_dims = {
                model(ids, np.ones_like(ids)).shape[1] for ids in (short_ids, long_ids)
            }
        if len(embedding_dims) > 1:
            raise ValueError(
                f"the output {model._output} of {path} has values for each piece; choose a pooled one"
            )
        if len(model._session.get_inputs()) < 2:
            raise ValueError(
                f"{path} takes no attention mask, so padding would change its embeddings"
            )
        return model

    @classmethod
    def for_images(
        cls,
        spark: SparkSession,
        path: str,
        output: int | str,
        shape: ImageShape = RGB_32_SHAPE,
    ) -> OnnxModel:
        """Load an image model, validating that it accepts batches of channel-first images of the given shape."""
        model = cls(spark, path, output)
        with model._refusing("doesn't take batches of images"):
            (input_spec,) = model._session.get_inputs()
            if not np.issubdtype(ONNX_TYPES[input_spec.type], np.floating):
                raise TypeError(f"its input is a {input_spec.type}")
            for n_images in (1, 2):
                model(
                    np.zeros(
                        (n_images, shape.channels, shape.height, shape.width),
                        np.float32,
                    )
                )
        return model

    def __getstate__(self) -> dict:
        return {**vars(self), "_session": None}

    def __call__(self, *inputs: np.ndarray) -> np.ndarray:
        session = self._session or self._open(self._content.value)
        input_specs = sorted(
            session.get_inputs(),
            key=lambda spec: ("type" in spec.name, "mask" in spec.name),
        )
        arrays = chain(inputs, repeat(np.zeros_like(inputs[0])))
        feed = {
            spec.name: array.astype(ONNX_TYPES[spec.type], copy=False)
            for spec, array in zip(input_specs, arrays)
        }
        (embeddings,) = session.run([self._output], feed)
        if len(embeddings) != len(inputs[0]):
            raise ValueError(
                f"{len(inputs[0])} items gave {len(embeddings)} embeddings"
            )
        return embeddings.reshape(len(embeddings), -1)

    def _open(self, model_bytes: bytes):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_bytes, options)
        return self._session

    @contextmanager
    def _refusing(self, message: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            raise ValueError(f"the network {self._path} {message}: {error}") from error
