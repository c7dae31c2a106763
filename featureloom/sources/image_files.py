"""Read pickled image batch files as one row per image, without executing any code they contain."""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from featureloom.functions.images import RGB_32_SHAPE, ImageShape
from featureloom.runtime import create_local_df
from featureloom.sources.files import read_bytes
from featureloom.sources.scratch import can_read_in_tasks

ROWS_PER_BATCH = 1024
# Byte strings of at least this length are read lazily from the file.
MIN_EXTENT_BYTES = 1 << 20


@dataclass(frozen=True)
class _FileExtent:
    """A byte range in a file, read on demand."""

    file: BinaryIO
    start: int
    length: int

    def __len__(self) -> int:
        return self.length

    def __bytes__(self) -> bytes:
        return self.read(0, self.length)

    def read(self, offset: int, length: int) -> bytes:
        self.file.seek(self.start + offset)
        return self.file.read(min(length, self.length - offset))


@dataclass(frozen=True)
class _LazyRows:
    """A view of a file extent as rows of ``width`` bytes, read one slice at a time."""

    content: _FileExtent
    width: int

    def __len__(self) -> int:
        return len(self.content) // self.width

    def __getitem__(self, rows: slice) -> np.ndarray:
        content = self.content.read(
            rows.start * self.width, (rows.stop - rows.start) * self.width
        )
        return np.frombuffer(content, np.uint8).reshape(-1, self.width)


class _PickledType:
    """Captures the state of a pickled NumPy dtype without constructing it."""

    def __init__(self, code, *flags):
        self.code, self.byte_order = code, "|"

    def __setstate__(self, state):
        self.byte_order = state[1]

    def integer_type(self) -> np.dtype:
        parts = (
            part.decode() if isinstance(part, bytes) else part
            for part in (self.byte_order, self.code)
        )
        dtype = np.dtype("".join(parts))
        if dtype.kind not in "iu":
            raise ValueError(f"arrays of type {dtype} are not allowed")
        return dtype


class _PickledArray:
    """Captures the state of a pickled array in either of NumPy's two serialization formats."""

    def __init__(self, *parts):
        self.parts = parts

    def __setstate__(self, state):
        shape, dtype, column_major, content = state[-4:]
        self.parts = (content, dtype, shape, "F" if column_major else "C")

    def values(self) -> np.ndarray:
        content, dtype, shape, order = self.parts
        content = bytes(content) if isinstance(content, _FileExtent) else content
        return np.frombuffer(content, dtype.integer_type()).reshape(shape, order=order)

    def rows(self) -> np.ndarray | _LazyRows:
        """Like ``values``, but return a lazy view for a large, file-backed, row-major byte matrix."""
        content, dtype, shape, order = self.parts
        if (
            isinstance(content, _FileExtent)
            and order == "C"
            and len(shape) == 2
            and min(shape) > 0
        ):
            if dtype.integer_type().itemsize == 1 and shape[0] * shape[1] == len(
                content
            ):
                return _LazyRows(content, shape[1])
        return self.values()


class _DataOnlyUnpickler(pickle._Unpickler):
    """Restricted unpickler that loads containers, numbers, bytes and integer arrays and rejects other globals.

    Large byte strings are loaded as file extents, which requires the pure-Python unpickler.
    """

    LENGTH_BYTES = {
        pickle.BINSTRING: 4,
        pickle.BINBYTES: 4,
        pickle.BINBYTES8: 8,
        pickle.BYTEARRAY8: 8,
    }

    def __init__(self, file: BinaryIO):
        super().__init__(file, encoding="bytes")
        loaders = {
            code[0]: partial(type(self)._load_bytes, length_bytes=n)
            for code, n in self.LENGTH_BYTES.items()
        }
        self._file, self.dispatch = file, self.dispatch | loaders

    def _load_bytes(self, length_bytes: int) -> None:
        start = self._file.tell() + length_bytes
        length = int.from_bytes(self.read(length_bytes), "little")
        # Inside a pickle frame the file position does not advance, because the frame is already buffered.
        if length < MIN_EXTENT_BYTES or self._file.tell() != start:
            self.append(self.read(length))
        else:
            self.append(_FileExtent(self._file, start, length))
            self._file.seek(start + length)

    def find_class(self, module: str, name: str):
        if module.split(".")[0] == "numpy" and name in (
            "_reconstruct",
            "_frombuffer",
            "ndarray",
        ):
            return _PickledArray
        if module.split(".")[0] == "numpy" and name == "scalar":
            return (
                lambda dtype, content: _PickledArray(content, dtype, (), "C")
                .values()
                .item()
            )
        if (module, name) == ("numpy", "dtype"):
            return _PickledType
        if (module, name) == ("_codecs", "encode"):
            return lambda text, encoding: text.encode("latin-1")
        raise pickle.UnpicklingError(f"loading it would run {module}.{name}")


def _unpickle_batch(file: BinaryIO) -> dict:
    entries = _DataOnlyUnpickler(file).load()
    arrays = {
        key: value for key, value in entries.items() if isinstance(value, _PickledArray)
    }
    return entries | {
        key: value.rows() if key == b"data" else value.values()
        for key, value in arrays.items()
    }


def _iter_image_batches(
    file: BinaryIO, file_name: str, bytes_per_image: int
) -> Iterator[pa.RecordBatch]:
    batch = _unpickle_batch(file)
    rows = batch[b"data"]
    labels = pa.array(batch[b"labels"], pa.int64())
    if len(rows) != len(labels):
        raise ValueError(f"it has {len(rows)} pixel rows but {len(labels)} labels")
    for offset in range(0, len(rows), ROWS_PER_BATCH):
        chunk = rows[offset : offset + ROWS_PER_BATCH]
        pixels = [bytes(row) for row in chunk if len(row) == bytes_per_image]
        if len(pixels) != len(chunk) or any(
            len(row) != bytes_per_image for row in pixels
        ):
            raise ValueError(f"its pixel rows are not {bytes_per_image} bytes long")
        yield pa.record_batch(
            {
                "batch_file": pa.repeat(file_name, len(pixels)),
                "batch_offset": np.arange(offset, offset + len(pixels), dtype=np.int32),
                "class_id": labels.slice(offset, len(pixels)),
                "pixels": pa.array(pixels, pa.binary()),
            }
        )


def _open_file(row: pa.RecordBatch) -> BinaryIO:
    """Open the row's ``content`` if Spark has loaded it, otherwise the file at its ``file_path``."""
    if "content" in row.column_names:
        return io.BufferedReader(pa.BufferReader(row["content"][0].as_buffer()))
    file_system, path = pyarrow.fs.FileSystem.from_uri(row["file_path"][0].as_py())
    return io.BufferedReader(file_system.open_input_file(path))


def scan_image_batches(
    spark: SparkSession, path: str, shape: ImageShape = RGB_32_SHAPE
) -> DataFrame:
    """Read the batch files in ``path`` as rows of ``batch_file, batch_offset, class_id, pixels``.

    Each file is a pickled dictionary with channel-first pixel rows under ``b"data"`` and class IDs
    under ``b"labels"``. An unsafe or inconsistent file fails the job with an error naming the file.

    Tasks read the pixel matrix in chunks. Files are loaded in full only if PyArrow cannot access their file system.
    """
    bytes_per_image = shape.size
    schema = "batch_file string, batch_offset int, class_id bigint, pixels binary"

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            file_name = unquote(row["path"][0].as_py().rsplit("/", 1)[-1])
            with _open_file(row) as file:
                try:
                    yield from _iter_image_batches(file, file_name, bytes_per_image)
                except Exception as error:
                    raise ValueError(
                        f"refused batch file {file_name}: {error}"
                    ) from error

    files_df = spark.read.format("binaryFile").load(path)
    # Unlike the ``path`` column, ``_metadata.file_path`` is a percent-encoded URI.
    source_col = (
        "_metadata.file_path"
        if all(can_read_in_tasks([uri]) for uri in files_df.inputFiles())
        else "content"
    )
    return files_df.select("path", source_col).mapInArrow(parse_files, schema)


def scan_class_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``class_id, class_name`` rows from the pickled list of names under ``b"label_names"``."""
    raw_names = _unpickle_batch(io.BytesIO(read_bytes(spark, path)))[b"label_names"]
    class_names = (
        name.decode() if isinstance(name, bytes) else name for name in raw_names
    )
    return create_local_df(
        spark, enumerate(class_names), "class_id bigint, class_name string"
    )
