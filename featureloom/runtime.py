"""Shared runtime helpers and size limits for checkpointing, collecting, broadcasting and partitioning."""

from __future__ import annotations

import ctypes
import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Size limits for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

# An input with fewer bytes per core has too few partitions to keep all cores busy.
BYTES_PER_CORE = 16 << 20

# Number of narrow numeric rows a task can sort or group in memory, and the minimum on-disk size of each row.
TASK_ROWS = 500_000
LEAST_ROW_BYTES = 5

Item = TypeVar("Item")
Result = TypeVar("Result")


class TooLargeError(ValueError):
    """Raised when data that must fit in a model, such as a list of classes, exceeds its size limit."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; that session gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="featureloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/featureloom/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` for a block, deleting upstream shuffle files immediately and the checkpoint on exit.

    Spark would keep both until a later garbage collection, so files from successive steps would accumulate.
    """
    spark = df.sparkSession
    checkpoint_df = materialize(df)
    path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
        yield checkpoint_df
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. An already cached DataFrame stays cached on exit."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


class _PickleByValue:
    """Wrapper that unpickles as ``value``, using cloudpickle to include its classes as Spark does for task closures."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast model parameters, which may be instances of this package's classes."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def broadcasting(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast model parameters for the actions inside the block, then destroy the broadcast variable."""
    broadcast_var = share(spark, value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising ``TooLargeError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"found more than {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_lookup(table: DataFrame, hint: bool = True) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the broadcast limits.

    A larger table is checkpointed instead and uses a shuffle join, where AQE
    splits skewed partitions. Disable ``hint`` for a table that isn't about to be joined.
    """
    arrow_table = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return materialize(table)
    local_df = table.sparkSession.createDataFrame(arrow_table, table.schema)
    return broadcast(local_df) if hint else local_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of numbers and strings if it fits in ``MAX_BROADCAST_BYTES``.

    Spark estimates an aggregate to be about as large as its input, and only corrects
    that estimate after shuffling the other side of the join.
    """
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    n_bytes = df.agg(F.sum(sum(string_sizes, lit(8 * len(df.columns))))).first()[0]
    return broadcast(df) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def cores(spark: SparkSession) -> int:
    """Return the session's default parallelism, used as the number of tasks it can run concurrently."""
    return spark.sparkContext.defaultParallelism


def trim_memory() -> None:
    """Release this process's freed memory to the OS. Its allocators would otherwise retain it for reuse."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def trim_workers(spark: SparkSession) -> None:
    """Run ``trim_memory`` in one Python worker per core so idle workers hold less memory while joins fill the heap."""

    def trim_worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trim_memory()
        yield from batches

    spark.range(cores(spark), numPartitions=cores(spark)).mapInArrow(
        trim_worker, "id long"
    ).collect()


def get_task_count(spark: SparkSession, pieces: int) -> int:
    """Return the partition count for ``pieces`` expensive work items.

    Uses one partition per item, capped at the larger of ``spark.sql.shuffle.partitions`` and four per core.
    """
    max_partitions = max(
        4 * cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(1, min(pieces, max_partitions))


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count targeting ``TASK_ROWS`` rows each, or None if ``df`` is too small for it to matter.

    ``spark.sql.shuffle.partitions`` is fixed, so relying on it would let partitions grow with the input and spill.
    """
    if (
        estimate_size_bytes(df) <= 2 * TASK_ROWS * LEAST_ROW_BYTES
        or (n_rows := df.count()) <= 2 * TASK_ROWS
    ):
        return None
    n_cores = cores(df.sparkSession)
    return n_cores * math.ceil(n_rows / TASK_ROWS / n_cores)


def repartition_if_large(
    df: DataFrame, partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` before grouping on them, if ``partitions`` (from ``estimate_num_partitions``) is set."""
    return df.repartition(partitions, *keys) if partitions else df


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough partitions and is returned without a shuffle.
    """
    n_cores = cores(df.sparkSession)
    if df.isStreaming or estimate_size_bytes(df) > n_cores * BYTES_PER_CORE:
        return df
    return df.repartition(n_cores, key)


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in the order of ``items``.

    After the first failure, jobs that have not started are cancelled.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]
