"""Append-only, merge-on-read Parquet tables partitioned by day."""

from __future__ import annotations

import math
import posixpath
import secrets
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    first,
    isnull,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from featureloom import runtime
from featureloom.operators.windows import latest_versions
from featureloom.runtime import (
    broadcast_if_small,
    repartition_if_large,
    materialize_lookup,
    create_local_df,
    materialize,
    estimate_num_partitions,
)
from featureloom.sources import files
from featureloom.sources.outputs import Outputs

TASK_COLUMN = "_task"


@dataclass(frozen=True)
class VersionedTable:
    """A table whose rows have a ``revision`` and a ``deleted`` tombstone flag. The latest revision per ``key`` wins.

    The key starts with the series name and includes the date column ``day``. Writes append only changed rows and
    never rewrite files. They are idempotent, even after a partial write, so an interrupted job can retry its last
    step without a transaction log. Concurrent writers are not supported.

    A large batch is shuffled once into ``partitions`` partitions, with each day hashed into ``day_parts`` buckets.
    Its rows share a ``change`` ID, which guarantees that their keys are unique within the batch.
    """

    spark: SparkSession
    folder: str
    columns: str
    key: Sequence[str]
    day: str
    partitions: int | None = None
    day_parts: int = 1

    def sized_for(self, rows: DataFrame) -> VersionedTable:
        """Return this table with partitioning sized for the daily volume of ``rows``, which should be cheap to scan."""
        if not (num_partitions := estimate_num_partitions(rows)):
            return self
        max_daily_rows = rows.groupBy(self.day).count().agg(F.max("count")).first()[0]
        return replace(
            self,
            partitions=num_partitions,
            day_parts=math.ceil(max_daily_rows / runtime.TASK_ROWS),
        )

    def read(self, scope_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the series or (series, day) pairs in ``scope_df``.

        ``scope_df`` should be small or materialized.
        """
        return self._current(self._latest(scope_df))

    def read_by_day(self, scope_df: DataFrame) -> DataFrame:
        """Like ``read``, but repartition large results by series and day into partitions of bounded size.

        An input split holds far more rows than a task can sort. A (series, day) group is split across partitions
        only if it is too large for one task.
        """
        rows = self._revisions(scope_df)
        series_day = [self.key[0], self.day]
        if not (num_partitions := estimate_num_partitions(rows)):
            return self._current(latest_versions(rows, self.key, "revision"))
        bucket_counts_df = rows.groupBy(*series_day).agg(
            ceil(count("*") / runtime.TASK_ROWS).alias("_parts")
        )
        joined_df = rows.join(
            materialize_lookup(bucket_counts_df.where("_parts > 1")), series_day, "left"
        )
        bucket = pmod(xxhash64(*self.key), coalesce("_parts", lit(1)))
        versions_df = repartition_if_large(
            joined_df.withColumn("_part", bucket), num_partitions, *series_day, "_part"
        )
        return self._current(
            latest_versions(versions_df, [*self.key, "_part"], "revision")
        )

    def append(
        self, rows: DataFrame, revision: Column, deleted: Column | bool = False
    ) -> None:
        """Append rows that supersede those with the same key and a lower ``revision``."""
        batch_df = rows.select(
            *self._names,
            revision.cast("bigint").alias("revision"),
            lit(deleted).alias("deleted"),
        )
        if TASK_COLUMN in rows.columns:
            clustered_df = batch_df.withColumn(
                "change", lit(secrets.randbits(63)).cast("bigint")
            )
        else:
            clustered_df = batch_df.hint("rebalance", self.day)
        sorted_df = clustered_df.sortWithinPartitions(*self._order)
        sorted_df.write.partitionBy(self.day).mode("append").parquet(
            self.folder, compression="zstd"
        )

    def upsert(self, rows: DataFrame, revision_col: str) -> None:
        """Upsert the row with the highest ``revision_col`` value for each key."""
        self.append(
            latest_versions(*self._grouped(rows), revision_col), col(revision_col)
        )

    def merge(self, rows: DataFrame, scope_df: DataFrame) -> None:
        """Insert, update and delete so that the table matches ``rows`` for the series and days in ``scope_df``."""
        values = struct(*(name for name in self._names if name not in self.key))
        target = self._latest(scope_df).select(
            *self.key, "revision", when(~col("deleted"), values).alias("stored")
        )
        filter_df = broadcast_if_small(scope_df) if self.partitions else scope_df
        source = rows.join(filter_df, scope_df.columns, "left_semi").select(
            *self.key, values.alias("wanted")
        )
        combined_df, group_cols = self._grouped(
            source.unionByName(target, allowMissingColumns=True)
        )
        agg_exprs = (
            first(name, ignorenulls=True).alias(name)
            for name in ("wanted", "stored", "revision")
        )
        changed_df = (
            combined_df.groupBy(*group_cols)
            .agg(*agg_exprs)
            .where("NOT wanted <=> stored")
        )
        next_revision = coalesce("revision", lit(0)) + 1
        self.append(
            changed_df.select("*", "wanted.*"), next_revision, deleted=isnull("wanted")
        )

    def compact_to(self, folder: str) -> VersionedTable:
        """Compact the table into a new directory with few files per day, dropping superseded and deleted rows.

        Revisions are preserved, so the copy can replace this table: new and replayed changes have the same
        effect on it. The copy is committed atomically, and this table is not modified.
        """
        if files.exists(self.spark, folder):
            raise FileExistsError(folder)
        staging_path = Outputs(
            self.spark, posixpath.dirname(folder.rstrip("/")) or "."
        ).draft()
        replace(self, folder=staging_path).append(
            self._latest(None).where(~col("deleted")), col("revision")
        )
        files.commit_path(self.spark, staging_path, folder)
        return replace(self, folder=folder)

    @property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @property
    def _order(self) -> list[str]:
        return list(dict.fromkeys([self.day, *self.key]))

    def _grouped(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return a batch and its grouping columns. A large batch is repartitioned so the write needs no new shuffle."""
        if not self.partitions:
            return rows, self._order
        bucket = pmod(xxhash64(*self.key), lit(self.day_parts))
        partition_id = pmod(
            unix_date(self.day).cast("bigint") * self.day_parts + bucket,
            lit(self.partitions),
        )
        return rows.withColumn(TASK_COLUMN, partition_id.cast("int")).repartitionById(
            self.partitions, TASK_COLUMN
        ), [*self._order, TASK_COLUMN]

    def _current(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.where(~col("deleted")).select(*self._names)

    def _revisions(self, scope_df: DataFrame | None) -> DataFrame:
        schema = f"{self.columns}, revision bigint, deleted boolean, change bigint"
        if not files.exists(self.spark, self.folder):
            return create_local_df(self.spark, [], schema)
        rows = self.spark.read.schema(schema).parquet(self.folder)
        if scope_df is not None:
            # Literal predicates enable partition pruning by day and row group skipping by series.
            series_col = self.key[0]
            days = [collect_set(self.day)] if self.day in scope_df.columns else []
            lower, upper, *days = scope_df.agg(
                F.min(series_col), F.max(series_col), *days
            ).first()
            rows = rows.where(
                col(series_col).between(lower, upper)
                & (col(self.day).isin(*days) if days else True)
            )
            rows = rows.join(
                broadcast_if_small(scope_df), scope_df.columns, "left_semi"
            )
        return rows

    def _latest(self, scope_df: DataFrame | None) -> DataFrame:
        rows = self._revisions(scope_df)
        if not estimate_num_partitions(rows):
            return latest_versions(rows.drop("change"), self.key, "revision")
        unique_df, revised_df = self._by_changes(rows)
        versions_df = repartition_if_large(
            revised_df, estimate_num_partitions(revised_df), *self.key
        )
        return latest_versions(versions_df, self.key, "revision").unionByName(unique_df)

    def _by_changes(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into (series, day) groups with a single ``change`` ID, which need no shuffle, and the rest."""
        rows = rows.withColumn("_group", xxhash64(self.key[0], self.day))
        is_single_change = (count("change") == count("*")) & (
            F.min("change") == F.max("change")
        )
        groups_df = rows.groupBy("_group").agg(is_single_change.alias("is_single"))
        revised = broadcast_if_small(
            materialize(groups_df.where("NOT is_single").select("_group"))
        )
        return tuple(
            rows.join(revised, "_group", how).drop("_group", "change")
            for how in ("left_anti", "left_semi")
        )
