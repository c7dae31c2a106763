"""Streaming price indicators with support for late-arriving bars and corrections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode

from featureloom.catalog import job
from featureloom.functions.clock import local_date, shift_timestamp
from featureloom.plans.prices.bars import BY_SYMBOL, ZONE, drop_null_keys
from featureloom.plans.prices.deliveries import BAR_COLUMNS, merge_bars, trading_table
from featureloom.plans.prices.indicators import (
    ROLLING_SPAN,
    daily_levels,
    daily_momentum,
    trailing_hour_stats,
)
from featureloom.runtime import cached, materialize_lookup
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import PRICE_BARS, DataLocation
from featureloom.streaming.running import run_streams

SYMBOL_DAY_KEY = ["symbol", "trade_day"]
ROLLING_SCHEMA = """symbol string, bar_ts timestamp, trade_day date, n_bars bigint,
    close_mean double, close_std double, volume_mean double, volume_std double"""
DAILY_SCHEMA = """symbol string, trade_day date, opening double, closing double,
    overnight_change double, macd_line double, macd_signal double"""


@job
def keep_rolling_stats(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update trailing-hour statistics, recomputing every window that contains a late bar."""
    outputs = Outputs.of(spark, output)
    bars_table = trading_table(outputs, "bars", BAR_COLUMNS)
    stats_table = trading_table(outputs, "stats", ROLLING_SCHEMA)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_bars(bars_table, batch_df)
        # Windows can span midnight, so a new bar may affect the next day and recomputing needs the previous day.
        affected_days = array(
            local_date("bar_ts", ZONE),
            local_date(shift_timestamp("bar_ts", ROLLING_SPAN), ZONE),
        )
        stale_keys = materialize_lookup(
            batch_df.select(
                "symbol", explode(affected_days).alias("trade_day")
            ).distinct()
        )
        required_keys = stale_keys.unionByName(
            stale_keys.withColumn("trade_day", date_sub("trade_day", 1))
        )
        with cached(bars_table.read(required_keys)) as bars_df:
            updated_df = trailing_hour_stats(bars_df, BY_SYMBOL.sized_for(bars_df))
            stats_table.sized_for(bars_df).merge(
                BY_SYMBOL.with_day(updated_df), stale_keys
            )

    stream_df = drop_null_keys(PRICE_BARS.read_stream(spark, data, files_per_batch))
    run_streams(
        outputs, {"stats": stream_df.writeStream.foreachBatch(upsert_batch)}, every
    )
    return stats_table.read().drop("trade_day")


@job
def keep_daily_features(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update daily levels, overnight change and MACD. A late bar also updates all later days.

    Bars are read only for the days affected by a micro-batch. Other days reuse their stored levels.
    """
    outputs = Outputs.of(spark, output)
    bars_table = trading_table(outputs, "bars", BAR_COLUMNS)
    daily_table = trading_table(outputs, "daily", DAILY_SCHEMA)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changed_keys = merge_bars(bars_table, batch_df)
        first_days_df = changed_keys.groupBy("symbol").agg(
            F.min("trade_day").alias("first_day")
        )
        updated_df = daily_levels(bars_table.read_by_day(changed_keys))
        stored_df = (
            daily_table.read(first_days_df.select("symbol"))
            .join(changed_keys, SYMBOL_DAY_KEY, "left_anti")
            .join(first_days_df, "symbol")
        )
        later_keys = stored_df.where(col("trade_day") > col("first_day")).select(
            *SYMBOL_DAY_KEY
        )
        levels_df = updated_df.unionByName(stored_df.select(*updated_df.columns))
        daily_table.merge(
            daily_momentum(levels_df),
            materialize_lookup(later_keys.unionByName(changed_keys)),
        )

    stream_df = drop_null_keys(PRICE_BARS.read_stream(spark, data, files_per_batch))
    run_streams(
        outputs, {"daily": stream_df.writeStream.foreachBatch(upsert_batch)}, every
    )
    return daily_table.read()
