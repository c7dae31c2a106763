"""Helpers for processing text and packed numeric arrays in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from featureloom.functions.arrays import to_contiguous_array

# Bytes of text a task processes at once. A larger document gets its own slice.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in a flattened array, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a flattened array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort integer keys, using radix sort when the key range is small."""
    if not len(keys):
        return np.empty(0, np.intp)
    keys = keys - keys.min()
    if keys.max() < 1 << 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    bits = len(keys).bit_length()
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def count_per_row(
    values: np.ndarray, lengths: np.ndarray, bound: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``(row, value, count)`` for each row's distinct values. Values must be less than ``bound``."""
    bits = int(bound - 1).bit_length()
    dtype = np.uint32 if len(lengths) << bits <= 1 << 32 else np.int64
    keys = np.repeat(
        np.arange(len(lengths), dtype=dtype) << bits, lengths
    ) | values.astype(dtype)
    keys, counts = np.unique(keys, return_counts=True)
    return (
        (keys >> bits).astype(np.intp),
        (keys & ((1 << bits) - 1)).astype(np.intp),
        counts,
    )


def pack_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack flattened ``values`` into a binary column with ``lengths[i]`` values in row ``i``."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, data]
    ).cast(pa.binary())


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flattened values and the value count per row."""
    column = to_contiguous_array(column).cast(pa.large_binary())
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def slices(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string or binary column into consecutive slices of about ``max_bytes``. Nulls become empty values."""
    column = to_contiguous_array(column).fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield column[start:stop]
        start = stop


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    distinct: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split ``texts`` into words, each stored as an index into ``distinct`` and a byte range in the batch."""
        data, lengths = unpack_rows(texts, np.uint8)
        offsets = lengths_to_offsets(lengths)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x04)
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        encoded = pc.dictionary_encode(pack_rows(data[in_word], ends - starts))
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            starts,
            ends,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct)
        )


def find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal numeric ``keys``, followed by the final end offset."""
    values = np.column_stack([batch[key].to_numpy() for key in keys])
    return np.concatenate(
        [[0], np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1, [len(batch)]]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that batches split only where the numeric ``keys`` change, roughly preserving batch size."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(find_group_boundaries(batch, keys)[-2])
        if last_group_start or (
            pending and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            yield _concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield _concat_batches(pending)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal numeric ``keys``. Faster than a grouped map for many small groups."""
    for batch in rebatch_by_key(batches, keys):
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise(find_group_boundaries(batch, keys).tolist())
        )


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
