"""Helpers for partitioning work into bounded-size shards and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from featureloom.runtime import new_run_dir, get_task_count
from featureloom.sources.outputs import Outputs


def compute_num_shards(total: int | None, shard_size: int) -> int:
    """Return the number of shards of ``shard_size`` needed to hold ``total``, with a minimum of one."""
    return max(1, -(-(total or 0) // shard_size))


def hash_to_shard(n_shards: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic shard id in ``[0, n_shards)``."""
    return pmod(xxhash64(*keys), lit(n_shards)).cast("int")


def uniform(*keys: str | Column) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def group_by_shard(df: DataFrame, shard_col: str, n_shards: int) -> GroupedData:
    """Repartition and group by an integer column that identifies ``n_shards`` evenly sized shards.

    Shards are assigned to tasks round-robin. Hash partitioning so few keys would cause skew and leave tasks empty.
    """
    return df.repartitionById(
        get_task_count(df.sparkSession, n_shards), shard_col
    ).groupBy(shard_col)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Outputs]:
    """Yield an ``Outputs`` backed by a temporary directory on shared storage, and delete the directory on exit."""
    scratch_dir = new_run_dir(spark, name)
    try:
        yield Outputs(spark, scratch_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
