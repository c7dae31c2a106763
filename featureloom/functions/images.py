"""Feature extraction for images stored as channel-first bytes, computed in vectorised Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length

from featureloom.functions.arrays import (
    binary_column_to_matrix,
    matrix_to_binary_column,
    matrix_to_list_column,
)
from featureloom.functions.values import ColumnOrName, as_column

# RGB means and standard deviations expected by pretrained image models.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# HOG block normalisation: the epsilon that prevents division by zero, and the clipping threshold.
BLOCK_EPSILON = 1e-10
BLOCK_CLIP = 0.2

# Maximum number of image batches a worker buffers before yielding results, regardless of Spark's batch size.
MAX_BUFFERED_BATCHES = 8


@dataclass(frozen=True)
class ImageShape:
    """Dimensions of an image stored with one unsigned byte per channel per pixel."""

    channels: int
    height: int
    width: int

    @property
    def size(self) -> int:
        """Bytes per image."""
        return self.channels * self.height * self.width


RGB_32_SHAPE = ImageShape(3, 32, 32)


def is_whole(pixels: ColumnOrName, shape: ImageShape = RGB_32_SHAPE) -> Column:
    """Check that the value's byte length matches ``shape``. Never returns null."""
    return length(as_column(pixels)).eqNullSafe(shape.size)


def to_image_batch(column: pa.Array, shape: ImageShape) -> np.ndarray:
    """Convert a column of valid images to an array of shape (batch, channels, height, width)."""
    return binary_column_to_matrix(column, shape.size).reshape(
        -1, shape.channels, shape.height, shape.width
    )


def map_images(
    pixels: ColumnOrName,
    transform: Callable[[np.ndarray], np.ndarray],
    shape: ImageShape = RGB_32_SHAPE,
    batch_size: int = 64,
    as_bytes: bool = False,
) -> Column:
    """Apply ``transform`` to batches of images and flatten each image's result.

    Returns an array of floats, or bytes if ``as_bytes``. Malformed images return null.
    """

    def to_column(result: np.ndarray) -> pa.Array:
        flat = result.reshape(len(result), -1)
        return (
            matrix_to_binary_column(flat)
            if as_bytes
            else matrix_to_list_column(flat.astype(np.float32, copy=False))
        )

    def transform_chunk(column: pa.Array) -> pa.Array:
        is_valid = (
            pc.equal(pc.binary_length(column), shape.size)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if not is_valid.any():
            return pa.nulls(
                len(column), pa.binary() if as_bytes else pa.list_(pa.float32())
            )
        images = to_image_batch(column.filter(is_valid), shape)
        starts = range(0, len(images), batch_size)
        results = pa.concat_arrays(
            [
                to_column(transform(images[start : start + batch_size]))
                for start in starts
            ]
        )
        return (
            results
            if is_valid.all()
            else results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))
        )

    @arrow_udf("binary" if as_bytes else "array<float>")
    def describe_images(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_size = MAX_BUFFERED_BATCHES * batch_size
        for column in columns:
            yield from (
                transform_chunk(column.slice(start, chunk_size))
                for start in range(0, len(column), chunk_size)
            )

    return describe_images(as_column(pixels))


def convert_image_layout(
    pixels: ColumnOrName, to: str, shape: ImageShape = RGB_32_SHAPE
) -> Column:
    """Reorder image bytes into the layout given by ``to``: "channels_last" or "channels_first"."""
    converters = {
        "channels_last": lambda images: images.transpose(0, 2, 3, 1),
        "channels_first": lambda images: images.reshape(
            len(images), -1, shape.channels
        ).transpose(0, 2, 1),
    }
    return map_images(pixels, converters[to], shape, as_bytes=True)


def channel_mean(pixels: ColumnOrName, shape: ImageShape = RGB_32_SHAPE) -> Column:
    """Convert images to greyscale using the unweighted mean of each pixel's channels."""
    return map_images(pixels, lambda images: images.mean(axis=1), shape)


def normalized(
    images: np.ndarray,
    means: Sequence[float] = CHANNEL_MEANS,
    stds: Sequence[float] = CHANNEL_STDS,
) -> np.ndarray:
    """Scale a batch of images to [0, 1] and standardise each channel."""
    return (
        (images / 255 - np.reshape(means, (-1, 1, 1))) / np.reshape(stds, (-1, 1, 1))
    ).astype(np.float32)


def channel_normalize(
    pixels: ColumnOrName,
    means: Sequence[float] = CHANNEL_MEANS,
    stds: Sequence[float] = CHANNEL_STDS,
    shape: ImageShape = RGB_32_SHAPE,
) -> Column:
    """Normalise images into flattened channel-first tensors for a pretrained model."""
    return map_images(pixels, lambda images: normalized(images, means, stds), shape)


def _dominant_gradients(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each pixel's gradient magnitude and unsigned angle, from the channel with the largest magnitude."""
    sqrt_images = np.sqrt(np.arange(256.0))[images]
    dy = np.zeros_like(sqrt_images)
    dx = np.zeros_like(sqrt_images)
    dy[:, :, 1:-1] = sqrt_images[:, :, 2:] - sqrt_images[:, :, :-2]
    dx[..., 1:-1] = sqrt_images[..., 2:] - sqrt_images[..., :-2]
    magnitude = np.sqrt(dy * dy + dx * dx)
    best = [plane[:, 0] for plane in (magnitude, dy, dx)]
    for channel in range(1, images.shape[1]):
        is_larger = magnitude[:, channel] > best[0]
        best = [
            np.where(is_larger, plane[:, channel], current)
            for plane, current in zip((magnitude, dy, dx), best)
        ]
    return best[0], np.degrees(np.arctan2(best[1], best[2])) % 180


def _cell_histograms(images: np.ndarray, orientations: int, cell: int) -> np.ndarray:
    n_images = len(images)
    n_rows = images.shape[2] // cell
    n_cols = images.shape[3] // cell
    magnitude, angle = (
        plane[:, : n_rows * cell, : n_cols * cell]
        for plane in _dominant_gradients(images)
    )
    orientation_bins = np.minimum(
        (angle / (180 / orientations)).astype(np.int64), orientations - 1
    )
    cell_ids = (
        np.arange(n_images * n_rows * n_cols)
        .reshape(n_images, n_rows, n_cols)
        .repeat(cell, 1)
        .repeat(cell, 2)
    )
    bin_indices = (cell_ids * orientations + orientation_bins).ravel()
    histograms = np.bincount(
        bin_indices, magnitude.ravel(), n_images * n_rows * n_cols * orientations
    )
    return histograms.reshape(n_images, n_rows, n_cols, orientations) / cell**2


def hog_features(
    pixels: ColumnOrName,
    shape: ImageShape = RGB_32_SHAPE,
    orientations: int = 8,
    cell: int = 4,
    block: int = 2,
) -> Column:
    """Compute histograms of oriented gradients (Dalal and Triggs, 2005) with square-root gamma compression.

    Overlapping blocks of ``block`` by ``block`` cells are normalised, clipped and renormalised
    (L2-Hys). Values are ordered by block row, block column, cell row, cell column and orientation.
    """
    if min(shape.height, shape.width) < cell * block:
        raise ValueError(f"{shape} is smaller than one block")

    def l2_normalize(blocks: np.ndarray) -> np.ndarray:
        return blocks / np.sqrt(
            (blocks * blocks).sum(axis=-1, keepdims=True) + BLOCK_EPSILON
        )

    def compute_hog(images: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(
            _cell_histograms(images, orientations, cell), (block, block), axis=(1, 2)
        )
        blocks = np.moveaxis(windows, 3, -1).reshape(
            len(images), -1, block * block * orientations
        )
        return l2_normalize(np.minimum(l2_normalize(blocks), BLOCK_CLIP))

    return map_images(pixels, compute_hog, shape, batch_size=16)
