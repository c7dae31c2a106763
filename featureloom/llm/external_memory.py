"""Arrays and priority queues that spill to files when they exceed a task's memory budget."""

from __future__ import annotations

import uuid
import weakref
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from featureloom.llm.batches import stable_argsort

# Limit the fan-out when splitting a key range so that each bucket gets about this many rows per block.
ROWS_PER_BUCKET = 32
# Maximum number of rows processed at once.
MAX_BLOCK_ROWS = 1 << 16
# Approximate working memory per row of a block, including temporary arrays.
WORKING_BYTES_PER_ROW = 512
# Per-array overhead in bytes, and the number of arrays that share one queue's memory budget.
ARRAY_BYTES = 160
ARRAYS_PER_ALLOWANCE = 4


class SpillWorkspace:
    """A temporary directory under the URI ``folder`` for one task attempt, deleted when the ``with`` block exits.

    Each queue buffers up to ``memory_bytes``, and each array less. Nothing is written until a limit is exceeded.
    """

    def __init__(self, folder: str, memory_bytes: int):
        self.file_system, parent = pyarrow.fs.FileSystem.from_uri(folder)
        self.memory_bytes = memory_bytes
        self.block_rows = max(
            2, min(MAX_BLOCK_ROWS, memory_bytes // WORKING_BYTES_PER_ROW)
        )
        self.files_written = 0
        self._root = f"{parent}/{uuid.uuid4().hex}"
        self._is_open = True

    def __enter__(self) -> SpillWorkspace:
        return self

    def __exit__(self, *_) -> None:
        self._is_open = False
        if self.files_written:
            self.file_system.delete_dir(self._root)

    def write(self, blocks: Iterable[np.ndarray]) -> str:
        """Write the blocks sequentially to a new file and return its path."""
        self.file_system.create_dir(self._root)
        self.files_written += 1
        with self.file_system.open_output_stream(
            path := f"{self._root}/{self.files_written}"
        ) as file:
            for block in filter(len, blocks):
                file.write(pa.py_buffer(np.ascontiguousarray(block)))
        return path

    def release(self, path: str) -> None:
        """Delete a file created by ``write``."""
        if self._is_open:
            self.file_system.delete_file(path)

    def array(self, blocks: Iterable[np.ndarray], dtype: np.dtype | type) -> np.ndarray:
        """Concatenate the blocks. Large results are spilled, then memory-mapped if the file system supports it."""
        blocks, buffered, n_bytes = (
            (block.astype(dtype, copy=False) for block in blocks),
            [np.empty(0, dtype)],
            0,
        )
        for block in blocks:
            buffered.append(block)
            if (
                n_bytes := n_bytes + block.nbytes
            ) > self.memory_bytes / ARRAYS_PER_ALLOWANCE:
                path = self.write(chain(buffered, blocks))
                is_local = isinstance(self.file_system, pyarrow.fs.LocalFileSystem)
                with (
                    pa.memory_map(path)
                    if is_local
                    else self.file_system.open_input_file(path)
                ) as file:
                    return np.frombuffer(file.read_buffer(), dtype)
        return np.concatenate(buffered)


class _SpillFile:
    """A file of spilled queue rows, deleted once no unread chunk references it."""

    def __init__(self, workspace: SpillWorkspace, blocks: list[np.ndarray]):
        self._file_system = workspace.file_system
        self._width = blocks[0].shape[1]
        self._path = workspace.write(blocks)
        weakref.finalize(self, workspace.release, self._path)

    def read(self, start_row: int, n_rows: int) -> np.ndarray:
        with self._file_system.open_input_file(self._path) as file:
            content = file.read_at(
                8 * self._width * n_rows, 8 * self._width * start_row
            )
        return np.frombuffer(content, np.int64).reshape(n_rows, self._width)


class _SpilledChunk(NamedTuple):
    file: _SpillFile
    first: int
    n_rows: int


class RadixQueue:
    """A priority queue of integer rows keyed by their first column: an external radix heap (Brengel et al., 2000).

    Rows with equal keys are popped in insertion order. Pushed keys must not be smaller than the last key popped.
    ``boundaries`` partitions the keys into ranges, each of which must hold a single key or fit in memory.
    """

    def __init__(self, boundaries: np.ndarray, workspace: SpillWorkspace):
        self._borders = boundaries
        self._workspace = workspace
        self._edges = boundaries[[0, -1]]
        self._buckets = [deque()]
        self._n_rows = self._held_bytes = 0
        self._split_first_bucket()

    @classmethod
    def of_places(cls, size: int, workspace: SpillWorkspace) -> RadixQueue:
        """Create a queue for distinct keys below ``size``."""
        return cls(
            np.arange(0, size + workspace.block_rows + 1, workspace.block_rows),
            workspace,
        )

    def __len__(self) -> int:
        return self._n_rows

    def push(self, rows: np.ndarray, ahead: bool = False) -> None:
        """Insert rows after existing rows with the same key, or before them if ``ahead`` is true."""
        if (rows[1:, 0] < rows[:-1, 0]).any():
            rows = rows.take(stable_argsort(rows[:, 0]), axis=0)
        offsets = np.searchsorted(rows[:, 0], self._edges)
        enqueue = deque.appendleft if ahead else deque.append
        nonempty = np.flatnonzero(offsets[1:] > offsets[:-1])
        for bucket_idx, start, stop in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
        ):
            enqueue(self._buckets[bucket_idx], rows[start:stop].copy())
        self._n_rows += len(rows)
        self._held_bytes += rows.nbytes + ARRAY_BYTES * len(nonempty)
        if self._held_bytes > self._workspace.memory_bytes:
            self._spill()

    def pop(self) -> tuple[np.ndarray, int]:
        """Remove and return a sorted block of the lowest-key rows, along with a lower bound on the remaining keys."""
        while not self._buckets[0] or self._split_first_bucket():
            first_nonempty = next(
                bucket_idx for bucket_idx, bucket in enumerate(self._buckets) if bucket
            )
            self._buckets, self._edges = (
                self._buckets[first_nonempty:],
                self._edges[first_nonempty:],
            )
        bucket, (low, high) = self._buckets[0], self._edges[:2].tolist()
        rows = self._take(
            bucket, self._n_rows if high - low > 1 else self._workspace.block_rows
        )
        return (
            rows.take(stable_argsort(rows[:, 0]), axis=0) if high - low > 1 else rows
        ), (low if bucket else high)

    def drain(self) -> Iterator[np.ndarray]:
        """Pop and yield all rows in key order, one block at a time."""
        while self._n_rows:
            yield self.pop()[0]

    def _take(self, bucket: deque, target_rows: int) -> np.ndarray:
        """Pop and concatenate a bucket's leading blocks until ``target_rows`` is reached or the bucket is empty."""
        blocks, initial_count = [], self._n_rows
        while bucket and initial_count - self._n_rows < target_rows:
            block = bucket.popleft()
            if isinstance(block, _SpilledChunk):
                block = block.file.read(block.first, block.n_rows)
            else:
                self._held_bytes -= block.nbytes + ARRAY_BYTES
            self._n_rows -= len(block)
            blocks.append(block)
        return np.concatenate(blocks)

    def _split_first_bucket(self) -> bool:
        """Redistribute the first bucket into narrower buckets if it spans multiple key ranges."""
        first, last = np.searchsorted(self._borders, self._edges[:2]).tolist()
        if last - first == 1:
            return False
        fan_out = max(4, self._workspace.block_rows // ROWS_PER_BUCKET)
        edges = self._borders[first : last : -((first - last) // fan_out)]
        source_bucket = self._buckets[0]
        self._edges, self._buckets[:1] = np.append(edges, self._edges[1:]), [
            deque() for _ in edges
        ]
        while source_bucket:
            self.push(self._take(source_bucket, self._workspace.block_rows))
        return True

    def _spill(self) -> None:
        def is_in_memory(block: np.ndarray | _SpilledChunk) -> bool:
            return isinstance(block, np.ndarray)

        file = _SpillFile(
            self._workspace,
            list(filter(is_in_memory, chain.from_iterable(self._buckets))),
        )
        step, stop = self._workspace.block_rows, 0
        for bucket in filter(None, self._buckets):
            spilled_chunks = []
            for in_memory, blocks in groupby(bucket, is_in_memory):
                if in_memory:
                    start, stop = stop, stop + sum(map(len, blocks))
                    blocks = (
                        _SpilledChunk(file, offset, min(step, stop - offset))
                        for offset in range(start, stop, step)
                    )
                spilled_chunks += blocks
            bucket.clear()
            bucket += spilled_chunks
        self._held_bytes = 0
