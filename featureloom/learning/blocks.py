"""Pack training rows into cached Arrow blocks and aggregate arrays over those blocks."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from featureloom.runtime import cached, cores, materialized, get_task_count, trim_memory
from featureloom.sources.scratch import ScratchSpace

# Limits on the number and combined size of the partial aggregates merged by a single reducer.
REDUCE_FAN_IN = 32
MAX_COLLECT_BYTES = 384 << 20
REUSED_BYTES = 30 << 20
# Maximum number of shuffles used to pack widened rows. Each shuffle is released before the next one starts.
PACKING_WAVES = 8

BLOCK_SCHEMA = "source int, shard int, lane int, file string, payload binary"


class Block(NamedTuple):
    """A random ``shard`` of the rows from one ``source``, in deterministic order.

    When there are fewer blocks than cores, each block is replicated across several lanes, and its
    independent work items are distributed among those lanes.
    """

    source: int
    shard: int
    lane: int
    lanes: int
    rows: pa.Table

    def is_mine(self, number: int) -> bool:
        """Return whether work item ``number`` is assigned to this lane."""
        return number % self.lanes == self.lane


Totals = dict[Hashable, np.ndarray]
BlockTask = Callable[[Iterator[Block]], Iterable[tuple[Hashable, np.ndarray]]]
# A row-wise column transformation that does not add, drop or reorder rows.
RowTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CachedBlocks:
    """The cached blocks of a training set. If ``are_files`` is set, ``frame`` holds file paths instead of payloads."""

    frame: DataFrame
    shards: int
    lanes: int
    are_files: bool = False

    def abreast(self, number: int, width: int) -> CachedBlocks:
        """Select group ``number`` of ``width`` consecutive blocks, which were packed to run in parallel."""
        return CachedBlocks(
            self.frame.where(
                col("shard").between(number * width, (number + 1) * width - 1)
            ),
            width,
            1,
        )

    def collect_abreast(
        self, number: int, width: int, func: Callable, columns: str
    ) -> list[pa.RecordBatch]:
        """Apply ``func`` to a group of blocks, as in ``map``, and collect the results.

        File-backed blocks skip query planning and launch tasks only for the partitions that hold the group.
        """
        if not self.are_files:
            return self.abreast(number, width).map(func, columns).toArrow().to_batches()
        shards = range(number * width, (number + 1) * width)

        def process_partition(rows: Iterator[Row]) -> Iterable[pa.RecordBatch]:
            return func(
                Block(*row[:-2], 1, _deserialize_block(*row[-2:]))
                for row in rows
                if row.shard in shards
            )

        partitions = sorted(
            {
                self._partition_of[shard]
                for shard in shards
                if shard in self._partition_of
            }
        )
        return (
            self.frame.rdd.context.runJob(self.frame.rdd, process_partition, partitions)
            if partitions
            else []
        )

    @cached_property
    def _partition_of(self) -> dict[int, int]:
        return dict(
            self.frame.rdd.mapPartitionsWithIndex(
                lambda idx, rows: ((row.shard, idx) for row in rows)
            ).collect()
        )

    def of_source(self, source: int) -> CachedBlocks:
        """Select the blocks of ``source``, keeping only the first lane."""
        return replace(
            self,
            frame=self.frame.where((col("source") == source) & (col("lane") == 0)),
            lanes=1,
        )

    def map(
        self, func: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]], columns: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks and return a DataFrame with the schema ``columns``."""
        lanes = self.lanes

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(
                Block(
                    *(key.as_py() for key in keys),
                    lanes,
                    _deserialize_block(file.as_py(), payload.as_buffer()),
                )
                for batch in batches
                for *keys, file, payload in zip(*batch.columns)
            )

        return self.frame.mapInArrow(process_partition, columns)

    def total(
        self, func: BlockTask, result_bytes: int = 0, combine: Callable = np.add
    ) -> Totals:
        """Apply ``func`` to each partition's blocks and ``combine`` the arrays by key using ``treeAggregate``.

        ``result_bytes`` is the size of one partial result. The tree depth is chosen to limit how much each task merges.
        """
        lanes = self.lanes

        def accumulate(
            acc: Totals, items: Iterable[tuple[Hashable, np.ndarray]]
        ) -> Totals:
            for key, values in items:
                acc[key] = combine(acc[key], values) if key in acc else values
            return acc

        def merge_totals(left: Totals, right: Totals) -> Totals:
            return accumulate(dict(left), right.items())

        def aggregate_partition(rows: Iterator[Row]) -> Iterator[Totals]:
            yield accumulate(
                {},
                func(
                    Block(*row[:-2], lanes, _deserialize_block(*row[-2:]))
                    for row in rows
                ),
            )

        fan_in = min(REDUCE_FAN_IN, max(2, MAX_COLLECT_BYTES // max(result_bytes, 1)))
        depth = max(
            1,
            math.ceil(
                math.log(
                    min(self.frame.rdd.getNumPartitions(), self.shards) or 1, fan_in
                )
            ),
        )
        return self.frame.rdd.mapPartitions(aggregate_partition).treeAggregate(
            {}, merge_totals, merge_totals, depth
        )


def _deserialize_block(file: str, payload: bytes | pa.Buffer) -> pa.Table:
    # Freeing an array of this size makes the allocator reuse memory for smaller arrays instead of calling mmap for each.
    np.empty(REUSED_BYTES, np.uint8)
    with pa.memory_map(file) if file else pa.BufferReader(payload) as source:
        return pa.ipc.open_stream(
            source, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split the batches wherever ``_block`` changes and yield (block ID, slice) pairs."""
    for batch in batches:
        block_ids = batch["_block"].to_numpy()
        for start, stop in pairwise(
            np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
        ):
            yield int(block_ids[start]), batch.slice(start, stop - start)


@contextmanager
def packed(
    rows: DataFrame,
    shards: int,
    sources: int = 1,
    max_lanes: int = 1,
    abreast: int = 1,
    widen: RowTransform | None = None,
) -> Iterator[CachedBlocks]:
    """Shuffle ``rows`` into blocks and cache them for the duration of the context.

    ``rows`` must have a ``ticket`` column (a hash of the row ID), plus a ``source`` column if there are multiple
    ``sources``. The hash alone determines a row's shard and position. Blocks are reloaded from shared storage
    after an executor loss. ``max_lanes`` is the number of independent work items per block.
    Each group of ``abreast`` consecutive blocks is placed in the same number of consecutive partitions.
    ``widen`` is applied after the shuffle, so the data it adds is stored only in the blocks, in compressed form.

    Transferring a cached block to a worker costs more than most passes over it. When shared storage is
    mounted, the DataFrame therefore holds only a file path per block, and the workers memory-map the files.
    """
    spark = rows.sparkSession
    n_blocks = shards * sources
    compression = "lz4" if widen else None
    lanes = (
        min(max_lanes, math.ceil(2 * cores(spark) / n_blocks))
        if n_blocks < cores(spark)
        else 1
    )

    def serialize_block(block_id: int, table: pa.Table) -> pa.RecordBatch:
        block_table = table.drop_columns("_block").combine_chunks()
        file = f"{mount_dir}/{uuid.uuid4().hex}.arrows" if mount_dir else ""
        with pa.OSFile(file, "wb") if file else pa.BufferOutputStream() as sink:
            options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
            with pa.ipc.new_stream(sink, block_table.schema, options=options) as writer:
                writer.write_table(block_table)
            payload = b"" if file else sink.getvalue().to_pybytes()
        key_arrays = (
            pa.array([key], pa.int32()) for key in (*divmod(block_id, shards), 0)
        )
        return pa.record_batch(
            [*key_arrays, [file], [payload]],
            ["source", "shard", "lane", "file", "payload"],
        )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, group in groupby(_split_by_block(batches), itemgetter(0)):
            yield serialize_block(
                block_id, pa.Table.from_batches(batch for _, batch in group)
            )
        trim_memory()

    def build_blocks(df: DataFrame, n_tasks: int) -> DataFrame:
        partitioned_df = df.repartitionById(n_tasks, "_block").sortWithinPartitions(
            "_block", "ticket"
        )
        return (widen(partitioned_df) if widen else partitioned_df).mapInArrow(
            serialize_partition, BLOCK_SCHEMA
        )

    source = col("source") if sources > 1 else lit(0)
    keyed_df = rows.withColumn(
        "_block", (source * shards + pmod("ticket", lit(shards))).cast("int")
    )
    n_partitions = abreast * math.ceil(get_task_count(spark, n_blocks) / abreast)
    partition_key = (col("lane") * sources + col("source")) * shards + col("shard")
    with ScratchSpace(spark, "blocks") as scratch:
        mount_dir = scratch.mounted_folder()
        wave_size = cores(spark) * math.ceil(n_blocks / PACKING_WAVES / cores(spark))
        if widen and mount_dir and wave_size < n_blocks:
            wave_dfs = (
                keyed_df.where(col("_block").between(i, i + wave_size - 1))
                for i in range(0, n_blocks, wave_size)
            )
            blocks_df = scratch.union(
                [
                    scratch.write(build_blocks(df, get_task_count(spark, wave_size)))
                    for df in wave_dfs
                ]
            )
        else:
            blocks_df = build_blocks(keyed_df, n_partitions)
        if lanes > 1:
            replicated_df = blocks_df.withColumn(
                "lane", explode(sequence(lit(0), lit(lanes - 1)))
            )
            blocks_df = replicated_df.repartitionById(
                get_task_count(spark, n_blocks * lanes), partition_key
            )
        elif mount_dir and n_partitions > (
            max_partitions := abreast * math.ceil(cores(spark) / abreast)
        ):
            blocks_df = blocks_df.repartitionById(max_partitions, partition_key)
        with materialized(blocks_df) as materialized_df, cached(materialized_df):
            yield CachedBlocks(
                materialized_df, shards, lanes, are_files=bool(mount_dir)
            )
