"""Cleaning and deduplication of the price feed, and jobs that split, export and profile the bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from featureloom.catalog import job
from featureloom.functions.clock import to_local_time
from featureloom.operators.ordering import head, sort_rows
from featureloom.operators.profiling import profile_numeric_approx
from featureloom.operators.splits import time_series_folds, time_split
from featureloom.operators.timeline import Timeline
from featureloom.operators.windows import downsample_hourly, latest_versions
from featureloom.runtime import repartition_if_large, estimate_num_partitions
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import PRICE_BARS, DataLocation

# The exchange's time zone, the last local date in the training split, and the number of validation folds.
ZONE = "America/Los_Angeles"
LAST_TRAINING_DAY = date(2021, 5, 31)
FORWARD_FOLDS = 2

BAR_KEY = ("symbol", "bar_ts")
BY_SYMBOL = Timeline(("symbol",), "bar_ts", ZONE, "trade_day")


def drop_null_keys(raw_df: DataFrame) -> DataFrame:
    """Drop feed rows with a null symbol or timestamp, since both are needed to identify a bar."""
    return raw_df.where("symbol IS NOT NULL AND bar_ts IS NOT NULL")


def deduplicate_bars(raw_df: DataFrame) -> DataFrame:
    """Keep the row with the highest ``bar_id`` per symbol and timestamp, since the feed resends and corrects bars."""
    # Duplicates are rare, so partial aggregation before the shuffle would only hold a whole input split in memory.
    valid_df = repartition_if_large(
        drop_null_keys(raw_df), estimate_num_partitions(raw_df), *BAR_KEY
    )
    return latest_versions(valid_df, BAR_KEY, "bar_id").drop("bar_id")


def read_bars(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the valid, deduplicated bars from the price table."""
    return deduplicate_bars(PRICE_BARS.read(spark, data))


def split_hourly_bars(bars: DataFrame) -> DataFrame:
    """Downsample the bars to the top of each hour and add a chronological train/test split as ``side``."""
    return time_split(
        downsample_hourly(bars, BY_SYMBOL), "bar_ts", LAST_TRAINING_DAY, ZONE
    )


@job
def price_hourly_split(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Downsample the bars to the top of each hour and write a chronological train/test split."""
    hourly_bars = split_hourly_bars(read_bars(spark, data)).select(
        *BAR_KEY,
        to_local_time("bar_ts", ZONE).alias("local_time"),
        "side",
        "close_price",
        "volume",
    )
    return Outputs.of(spark, output).write_parts("hourly_bars", hourly_bars, by="side")


@job
def price_forward_folds(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign the bars to two walk-forward validation folds to avoid look-ahead bias."""
    bars = PRICE_BARS.read(spark, data, BAR_KEY).distinct()
    return time_series_folds(bars, "bar_ts", FORWARD_FOLDS).select(
        "fold", *BAR_KEY, "side"
    )


@job
def price_sorted_export(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write the bars globally sorted, so file name order matches time order, and return the first five rows."""
    sort_cols = ["bar_ts", "symbol"]
    num_partitions = estimate_num_partitions(PRICE_BARS.read(spark, data))
    saved_df = Outputs.of(spark, output).write(
        "bars", sort_rows(read_bars(spark, data), sort_cols, partitions=num_partitions)
    )
    return head(saved_df, 5, sort_cols)


@job
def price_profile_approx(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile the prices and volumes of the raw feed in one scan, using fixed-size sketches."""
    return profile_numeric_approx(
        PRICE_BARS.read(spark, data), ["close_price", "volume"]
    )
