"""Streaming per-minute mention counts with support for late-arriving data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from featureloom.catalog import job
from featureloom.operators.timeline import Timeline
from featureloom.plans.prices.mentions import minute_counts, unreadable_mentions
from featureloom.sources.outputs import Outputs
from featureloom.sources.revisions import VersionedTable
from featureloom.sources.tables import MENTIONS, DataLocation
from featureloom.streaming.running import build_append_sink, run_streams

MINUTE_TIMELINE = Timeline(("symbol",), "minute_ts")
# Partition by month: at up to 1,440 rows per symbol, daily partitions would get a tiny file from every late batch.
COUNT_KEY = ("symbol", "minute_ts", "month")
COUNT_SCHEMA = "symbol string, minute_ts timestamp, month date, n_mentions bigint, n_verified bigint"


@job
def keep_mention_counts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update per-minute mention counts for each symbol, and quarantine malformed rows.

    Counts are kept in Spark's state store. Each micro-batch appends its updated counts to the output table.
    """
    outputs = Outputs.of(spark, output)
    counts_table = VersionedTable(
        spark, outputs.path("counts"), COUNT_SCHEMA, COUNT_KEY, "month"
    )
    mentions_df = MENTIONS.read_stream(spark, data, files_per_batch)
    counts_df = MINUTE_TIMELINE.with_day(
        minute_counts(mentions_df.dropna(subset=["symbol"]), MINUTE_TIMELINE)
    )
    counts_df = counts_df.withColumn("month", trunc(MINUTE_TIMELINE.day, "month"))
    sinks = {
        "counts": counts_df.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: counts_table.append(df, lit(batch_id))
        ),
        "quarantine": build_append_sink(
            unreadable_mentions(mentions_df), outputs.path("quarantine")
        ),
    }
    run_streams(outputs, sinks, every)
    return counts_table.read().drop("month")
