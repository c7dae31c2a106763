"""Tests that worker memory stays bounded regardless of image count, using synthetic images."""

import io
import pickle

import numpy as np
import pytest

from featureloom.functions.images import RGB_32_SHAPE
from featureloom.sources.image_files import (
    ROWS_PER_BATCH,
    _iter_image_batches,
    scan_image_batches,
)


@pytest.mark.parametrize("name", ["batch 1%", "batch 1%é"])
@pytest.mark.parametrize("protocol", [3, 4, 5])
def test_large_batch_file_is_read_in_chunks(spark, tmp_path, protocol, name):
    class BoundedReader(io.BytesIO):
        def read(self, size):
            assert 0 <= size <= ROWS_PER_BATCH * RGB_32_SHAPE.size
            return super().read(size)

    pixels = np.random.default_rng(0).integers(
        0, 256, (2 * ROWS_PER_BATCH + 5, RGB_32_SHAPE.size), np.uint8
    )
    content = pickle.dumps(
        {b"data": pixels, b"labels": list(range(len(pixels)))}, protocol
    )
    assert sum(
        map(
            len, _iter_image_batches(BoundedReader(content), "batch", RGB_32_SHAPE.size)
        )
    ) == len(pixels)
    (tmp_path / name).write_bytes(content)
    actual = (
        scan_image_batches(spark, str(tmp_path))
        .toArrow()
        .sort_by("batch_offset")
        .to_pydict()
    )
    assert actual["batch_offset"] == actual["class_id"] == list(range(len(pixels)))
    assert b"".join(actual["pixels"]) == pixels.tobytes() and set(
        actual["batch_file"]
    ) == {name}
