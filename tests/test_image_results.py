"""Tests that image UDFs yield their results in small chunks, using synthetic images."""

import pyarrow as pa

from featureloom.functions import images


def test_image_udf_yields_results_in_chunks(monkeypatch):
    monkeypatch.setattr(images.F, "arrow_udf", lambda _: lambda func: func)
    monkeypatch.setattr(images, "as_column", lambda column: iter([column]))
    batch = pa.array(
        [
            None if n % 7 == 0 else bytes([n % 256]) * images.RGB_32_SHAPE.size
            for n in range(2_000)
        ]
    )
    chunks = list(images.channel_mean(batch))
    assert max(map(len, chunks)) <= 512
    greyscale_values = [row and row[0] for row in pa.concat_arrays(chunks).to_pylist()]
    assert greyscale_values == [None if n % 7 == 0 else n % 256 for n in range(2_000)]
