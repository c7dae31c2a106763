"""Exact substring deduplication with one suffix array per shard (Lee et al., 2022).

A *window* is a substring of the minimum match length. Identical windows must be co-located in one shard:

1. A window's *anchor* is its minimizer (the minimum hash of its n-grams), so identical windows share an anchor.
   Anchors are counted across the corpus, and windows whose anchor occurs only once need not be routed to a shard.
2. The rest are routed by their anchor's *routing key* (``homes``): the minimum segment hash (``ticket``) among
   segments containing the anchor. The anchors of a duplicated passage share this key, so the passage stays intact.
3. Each shard sorts its suffixes in external memory. Among adjacent suffixes that start with the same window, all
   but the earliest are duplicates. Hashes therefore only affect routing; the suffix array decides what is removed.

Hot anchors are salted across several shards to limit skew. The first occurrences from each of those shards are
compared in another round, which hashes the whole window as its anchor. Each round divides a hot anchor's
occurrence count by the salting threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from featureloom.functions.draws import splitmix64
from featureloom.functions.values import named
from featureloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_rows,
    concat_ranges,
    find_group_boundaries,
    slices,
    sliding_minima,
    unpack_rows,
)
from featureloom.llm.external_memory import RadixQueue, SpillWorkspace
from featureloom.llm.induced_sorting import sorted_suffixes
from featureloom.llm.shards import (
    group_by_shard,
    scratch_tables,
    hash_to_shard,
    compute_num_shards,
)
from featureloom.operators.ordering import union_batches
from featureloom.runtime import cores, materialize_lookup, materialize, get_task_count
from featureloom.sources import files

# Texts are split into segments of this many windows so that long documents are distributed across tasks.
WINDOWS_PER_SEGMENT = 4096
# Batch sizes for hashing (in bytes) and copying (in passages).
HASH_BATCH_BYTES = 1 << 16
PASSAGE_BATCH_SIZE = 256
HASH_BASE = 0x9E3779B97F4A7C15
# Sentinel appended to each passage in a shard. It is outside the byte range, so no window matches across it.
SEPARATOR = 256
# Number of shards per chunk of text. Shard sizes depend on how much of the text is duplicated.
SHARDS_PER_CHUNK = 4
# The chunk size is divided by this factor when every window is its own anchor.
DENSE_CHUNK_SHARE = 16


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: segment index, first window, window count, anchor and its occurrence count."""

    stretch: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


@dataclass(frozen=True)
class _ShardRouting:
    """Routes ``length``-byte windows by ``gram``-byte minimizers, salting those that occur over ``crowd`` times."""

    length: int
    gram: int
    crowd: int
    chunk_bytes: int

    def runs(self, contents: pa.ChunkedArray) -> _AnchorRuns:
        """Compute the anchor runs of all segments using a polynomial rolling hash over ``gram`` bytes."""
        size = max(HASH_BATCH_BYTES, WINDOWS_PER_SEGMENT) + 2 * self.length
        run_batches = []
        n_segments = 0
        powers, inverses = (
            np.full(size, pow(HASH_BASE, sign, 1 << 64), np.uint64).cumprod()
            for sign in (1, -1)
        )
        inverses *= np.uint64(HASH_BASE)
        for batch in slices(contents, HASH_BATCH_BYTES):
            data, lengths = unpack_rows(batch, np.uint8)
            sums = np.zeros(len(data) + self.length, np.uint64)
            offsets = lengths_to_offsets(lengths)
            np.cumsum(data * powers[: len(data)], out=sums[1 : len(data) + 1])
            hashes = (sums[self.gram :] - sums[: -self.gram]) * inverses[
                : len(sums) - self.gram
            ]
            minima = sliding_minima(hashes, self.length - self.gram + 1)

            is_start = np.concatenate([[True], minima[1:] != minima[:-1], [True]])
            is_start[offsets] = is_start[offsets[1:] - self.length + 1] = True
            starts = np.flatnonzero(is_start)
            # If the minimum is unchanged after the anchor slides out of the window, the anchor has occurred again.
            recurrences = np.flatnonzero(
                (hashes[: len(data)] == minima) & ~is_start[1:]
            )
            occurrences = 1 + np.diff(np.searchsorted(recurrences, starts))
            windows, starts = np.diff(starts), starts[:-1]
            segment = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + self.length <= offsets[segment + 1]
            columns = (
                n_segments + segment,
                starts - offsets[segment],
                windows,
                splitmix64(minima[starts]),
                occurrences,
            )
            run_batches.append([column[in_bounds] for column in columns])
            n_segments += len(batch)
        return _AnchorRuns(*map(np.concatenate, zip(*run_batches)))

    def passages(self, segments: DataFrame, n_chunks: int, shards: int) -> DataFrame:
        """Return the passages that may contain duplicates, each with its ``shard`` and a ``salted`` flag.

        Each chunk of segments sends its distinct anchors, as packed arrays, to the partition that owns their hash
        range. The response holds each anchor's routing key (``homes``) and salt level (``spreads``), which is 0
        for an anchor that occurs once and otherwise 1 + the number of salt bits.
        """
        n_owners = compute_num_shards(n_chunks, 2)
        doc_ddl = segments.select("doc").schema.toDDL()

        def get_segment_hashes(rows: pa.Table, runs: _AnchorRuns) -> np.ndarray:
            return rows["ticket"].to_numpy().astype(np.uint32)[runs.stretch]

        def group_min(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
            minima = np.full(groups.max() + 1, np.iinfo(np.uint32).max, np.uint32)
            np.minimum.at(minima, groups, hashes)
            return minima

        def build_requests(rows: pa.Table) -> pa.Table:
            runs = self.runs(rows["content"])
            anchors, groups = np.unique(runs.anchor, return_inverse=True)
            owner, lengths = np.unique(
                ((anchors >> 32) * n_owners >> 32).astype(np.int32), return_counts=True
            )
            arrays = (
                anchors,
                np.bincount(groups, runs.occurrences),
                group_min(get_segment_hashes(rows, runs), groups),
            )
            packed = [pack_rows(array.astype(np.uint32), lengths) for array in arrays]
            names = ["owner", "asker", "anchors", "counts", "tickets"]
            return pa.table(
                [owner, pa.repeat(rows["chunk"][0], len(owner)), *packed], names
            )

        def resolve_requests(requests: pa.Table) -> pa.Table:
            anchors, lengths = unpack_rows(requests["anchors"], np.uint32)
            groups = np.unique(anchors, return_inverse=True)[1]
            counts = np.bincount(groups, unpack_rows(requests["counts"], np.uint32)[0])
            salt_levels = (
                (counts > 1)
                * (1 + np.ceil(np.log2(np.maximum(counts / self.crowd, 1))))
            ).astype(np.uint8)
            routing_keys = group_min(
                unpack_rows(requests["tickets"], np.uint32)[0], groups
            ) * (counts > 1)
            packed = [
                pack_rows(array[groups], lengths)
                for array in (salt_levels, routing_keys)
            ]
            return pa.table(
                [requests["asker"], requests["owner"], *packed],
                ["asker", "owner", "spreads", "homes"],
            )

        def extract_passages(rows: pa.Table, responses: pa.Table) -> pa.Table:
            runs, responses = self.runs(rows["content"]), responses.sort_by("owner")
            groups = np.unique(runs.anchor, return_inverse=True)[1]
            salt_levels = unpack_rows(responses["spreads"], np.uint8)[0]
            candidates = np.flatnonzero(salt_levels[groups])
            runs, salt_level = (
                _AnchorRuns(*(column[candidates] for column in runs)),
                salt_levels[groups[candidates]],
            )
            routing_key = unpack_rows(responses["homes"], np.uint32)[0][
                groups[candidates]
            ].astype(np.uint64)
            salt = get_segment_hashes(rows, runs) & (
                (np.uint64(1) << salt_level - 1) - 1
            )
            shard = (splitmix64(routing_key << 32 | salt) % shards).astype(np.int32)

            # Extend a passage across short gaps of unique windows, which is cheaper than starting a new one.
            stops = runs.first + runs.windows
            route = (runs.stretch * shards + shard) * 2 + (salt_level > 1)
            is_boundary = np.ones(len(route) + 1, bool)
            is_boundary[1:-1] = (route[1:] != route[:-1]) | (
                runs.first[1:] - stops[:-1] >= self.length
            )
            first_runs = np.flatnonzero(is_boundary[:-1])
            sizes = stops[is_boundary[1:]] - runs.first[first_runs] + self.length - 1
            segment = runs.stretch[first_runs]
            starts = runs.first[first_runs]
            data, lengths = unpack_rows(rows["content"], np.uint8)
            return pa.table(
                {
                    "shard": shard[first_runs],
                    "doc": rows["doc"].take(segment),
                    "start": rows["start"].to_numpy()[segment] + starts,
                    "salted": salt_level[first_runs] > 1,
                    "content": _slice_byte_ranges(
                        data, lengths_to_offsets(lengths)[segment] + starts, sizes
                    ),
                }
            )

        hashed = segments.withColumn("ticket", xxhash64("doc", "start"))
        chunks = group_by_shard(
            hashed.withColumn("chunk", hash_to_shard(n_chunks, "ticket")),
            "chunk",
            n_chunks,
        )
        requests = chunks.applyInArrow(
            build_requests,
            "owner int, asker int, anchors binary, counts binary, tickets binary",
        )
        responses = group_by_shard(requests, "owner", n_owners).applyInArrow(
            resolve_requests, "asker int, owner int, spreads binary, homes binary"
        )
        return chunks.cogroup(
            group_by_shard(responses, "asker", n_chunks)
        ).applyInArrow(
            extract_passages,
            f"shard int, {doc_ddl}, start long, salted boolean, content binary",
        )


def _slice_byte_ranges(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Extract the given byte ranges into an Arrow binary array."""
    batches = (
        slice(i, i + PASSAGE_BATCH_SIZE)
        for i in range(0, len(starts) + 1, PASSAGE_BATCH_SIZE)
    )
    buffers = [
        symbols[concat_ranges(starts[batch], sizes[batch])].astype(np.uint8)
        for batch in batches
    ]
    return pack_rows(np.concatenate(buffers), sizes)


def _find_duplicate_boundaries(
    text: np.ndarray, length: int, workspace: SpillWorkspace
) -> Iterator[np.ndarray]:
    """Yield, in ascending order, the start and stop of each run of positions whose window occurred earlier."""
    duplicates = RadixQueue.of_places(len(text), workspace)
    earliest = np.empty(0, np.int64)
    for positions, lcp in sorted_suffixes(text, SEPARATOR + 1, length, workspace):
        # The last group of identical windows may continue in the next block, so carry over its earliest position.
        starts = np.flatnonzero(np.append(np.ones(len(earliest), bool), lcp < length))
        positions = np.append(earliest, positions)
        minima = np.minimum.reduceat(positions, starts)
        duplicates.push(
            positions[
                positions != np.repeat(minima, np.diff(starts, append=len(positions))),
                None,
            ]
        )
        earliest = minima[-1:]
    for (positions,) in map(np.transpose, duplicates.drain()):
        gaps = np.flatnonzero(np.diff(positions) > 1)
        yield np.column_stack(
            [positions[np.append(0, gaps + 1)], positions[np.append(gaps, -1)] + 1]
        ).ravel()


def find_shard_duplicates(
    passages: Iterable[pa.RecordBatch], length: int, workspace: SpillWorkspace
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans (``repeated``), plus the remaining spans of salted passages with their bytes.

    ``passages`` must be in corpus order. Exact copies of an earlier passage skip the suffix sort, provided that
    passage could be cached within the memory budget.
    """
    metadata = []
    exact_duplicates = []
    seen = set()
    names = ["doc", "start", "end", "repeated", "content"]

    def is_exact_duplicate(content: bytes) -> bool:
        already_seen = content in seen
        if len(seen) * (WINDOWS_PER_SEGMENT + length) < workspace.memory_bytes:
            seen.add(content)
        return already_seen

    def encode_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        is_duplicate = np.fromiter(
            map(is_exact_duplicate, batch["content"].to_pylist()), bool
        )
        duplicates, batch = batch.filter(is_duplicate), batch.filter(~is_duplicate)
        ends = pc.add(duplicates["start"], pc.binary_length(duplicates["content"]))
        result_cols = pa.repeat(True, len(duplicates)), pa.repeat(b"", len(duplicates))
        exact_duplicates.append(
            pa.record_batch(
                [duplicates["doc"], duplicates["start"], ends, *result_cols], names
            )
        )
        # take() copies the rows so that they don't keep the whole batch in memory.
        metadata.append(
            (
                batch.drop_columns("content").take(np.arange(len(batch))),
                pc.binary_length(batch["content"]),
            )
        )
        for data, sizes in (
            unpack_rows(part, np.uint8) for part in slices(batch["content"])
        ):
            yield np.insert(data.astype(np.uint16), np.cumsum(sizes), SEPARATOR)

    text = workspace.array(
        chain(chain.from_iterable(map(encode_batch, passages)), [np.zeros(length - 1)]),
        np.uint16,
    )
    boundaries = chain(
        [np.zeros(1)],
        _find_duplicate_boundaries(text, length, workspace),
        [np.full(1, len(text))],
    )
    boundaries = workspace.array(boundaries, np.int64)
    offset = 0
    for rows, sizes in metadata:
        positions = offset + lengths_to_offsets(sizes.to_numpy() + 1)
        begin = positions[:-1]
        end = positions[1:] - length
        offset = positions[-1]
        first_span_idx = np.searchsorted(boundaries, begin, "right")
        n_spans = np.searchsorted(boundaries, end) - first_span_idx + 1
        row = lengths_to_row_indices(n_spans)
        span_idx = concat_ranges(first_span_idx, n_spans)
        first = np.maximum(begin[row], boundaries[span_idx - 1])
        stop = np.minimum(end[row], boundaries[span_idx])
        repeated = span_idx % 2 == 0
        mask = (stop > first) & (
            repeated | rows["salted"].to_numpy(zero_copy_only=False)[row]
        )
        row, first, size, repeated = (
            row[mask],
            first[mask],
            (stop - first + length - 1)[mask],
            repeated[mask],
        )
        start = rows["start"].to_numpy()[row] + first - begin[row]
        columns = [
            rows["doc"].take(row),
            start,
            start + size,
            repeated,
            _slice_byte_ranges(text, first, size * ~repeated),
        ]
        yield pa.record_batch(columns, names)
    yield from exact_duplicates


def _judged(
    passages: DataFrame, shards: int, length: int, folder: str, memory_bytes: int
) -> DataFrame:
    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(start, stop - start)
            for batch in filter(len, batches)
            for start, stop in pairwise(
                find_group_boundaries(batch, ["shard"]).tolist()
            )
        )
        for _, shard_batches in groupby(parts, lambda part: part["shard"][0].as_py()):
            with SpillWorkspace(folder, memory_bytes) as workspace:
                yield from find_shard_duplicates(shard_batches, length, workspace)

    partitioned = passages.repartitionById(
        get_task_count(passages.sparkSession, shards), "shard"
    )
    schema = (
        passages.select("doc").schema.toDDL()
        + ", start long, end long, repeated boolean, content binary"
    )
    return partitioned.sortWithinPartitions("shard", "doc", "start").mapInArrow(
        find_partition_duplicates, schema
    )


def _stretches(rows: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping segments so that each window falls in exactly one segment."""
    last_start = F.length("content").cast("long") - length
    starts = when(
        last_start >= 0,
        sequence(lit(0).cast("long"), last_start, lit(WINDOWS_PER_SEGMENT)),
    )
    segment = substring(
        "content", (col("start") + 1).cast("int"), lit(WINDOWS_PER_SEGMENT + length - 1)
    )
    return rows.withColumn("start", explode(starts)).select(
        "doc", "start", segment.alias("content")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no span nested in another."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    ends = F.filter(
        spans,
        lambda span, i: coalesce(span["end"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        starts,
        ends,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``content``. Texts with null ``spans`` are not serialized to Python."""

    def remove_ranges(content: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(position for span in spans for position in span.values()),
            len(content),
        ]
        return b"".join(
            content[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    @arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [remove_ranges(*pair) if pair[1] else None for pair in pairs], pa.binary()
        )

    return coalesce(remove_spans_udf(when(spans.isNotNull(), content), spans), content)


def deduplicate_substrings(
    docs: DataFrame,
    *,
    min_length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 16 << 20,
    crowd: int = 256,
    memory_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also starts earlier in the corpus.

    Corpus order is by id, then byte offset. Matches are found in the original input, may overlap their own
    earlier occurrence, and never cross documents. For each input row, returns ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` (``start`` and exclusive ``end``) and the remaining bytes in ``kept``. That column
    is binary because a span boundary may fall inside a multi-byte character.

    The tuning parameters do not affect the result. ``chunk_bytes`` is the amount of text a task routes at once.
    ``crowd`` is the salting threshold: roughly the maximum occurrences of one substring per shard.
    ``memory_bytes`` is how much each of a shard's queues holds before spilling to shared storage.

    Null text is treated as empty, and long texts are never truncated. Null ids sort first, and rows that share
    an id are ordered by text hash. Rows with the same id and text count as one document and all get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < 1 or crowd < 8:
        raise ValueError("min_length must be positive and crowd at least 8")
    spark = docs.sparkSession
    content = coalesce(named(text_col), lit("")).cast("binary")
    key = struct(named(id_col).alias("doc_id"), xxhash64(content).alias("digest"))
    rows = docs.select(key.alias("doc"), content.alias("content"))
    id_stats = rows.groupBy("doc.doc_id").agg(
        count("*").alias("rows"), F.sum(F.length("content")).alias("bytes")
    )
    max_rows_per_id, n_bytes = id_stats.agg(F.max("rows"), F.sum("bytes")).first()

    segments = _stretches(rows if max_rows_per_id == 1 else rows.distinct(), min_length)
    span_dfs = []
    routing = _ShardRouting(
        min_length, compute_num_shards(min_length, 3), crowd, chunk_bytes
    )
    with scratch_tables(spark, "suffixes") as scratch:
        spill_dir = files.qualify_path(spark, scratch.folder)
        while n_bytes or not span_dfs:
            n_chunks, n_shards = (
                max(compute_num_shards(n_bytes, size), cores(spark))
                for size in (
                    routing.chunk_bytes,
                    compute_num_shards(chunk_bytes, SHARDS_PER_CHUNK),
                )
            )
            passages = routing.passages(segments, n_chunks, n_shards)
            classified = materialize(
                _judged(passages, n_shards, min_length, spill_dir, memory_bytes)
            )
            span_dfs.append(
                classified.where("repeated").select(
                    "doc", struct("start", "end").alias("span")
                )
            )
            segments = classified.where("NOT repeated").select(
                "doc", "start", "content"
            )
            (n_bytes,) = segments.agg(F.sum(F.length("content"))).first()
            routing = replace(
                routing,
                gram=min_length,
                chunk_bytes=compute_num_shards(chunk_bytes, DENSE_CHUNK_SHARE),
            )

    spans = (
        union_batches(span_dfs)
        .groupBy("doc")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    with_spans = rows.join(
        materialize_lookup(spans.withColumn("spans", _merge_spans(col("spans")))),
        "doc",
        "left",
    )
    return with_spans.select(
        "doc.doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        coalesce("spans", F.array()).alias("spans"),
        _remove_spans(col("content"), col("spans")).alias("kept"),
    )
