"""Labels and indicators for each symbol's price series, with one job per feature type."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, max_by, trunc, when

from featureloom.catalog import job
from featureloom.functions.clock import MINUTE, calendar_features
from featureloom.functions.values import change_label, relative_change
from featureloom.operators.daily import (
    daily_edge_means,
    daily_last,
    join_daily,
    macd,
    overnight_change,
)
from featureloom.operators.events import aggregate_by_interval
from featureloom.operators.grouped import grouped_apply
from featureloom.operators.metrics import rmse_of_constant
from featureloom.operators.rolling import rolling_stats
from featureloom.operators.splits import time_split
from featureloom.operators.timeline import Timeline
from featureloom.operators.windows import ewma, expanding_mean, time_lag
from featureloom.plans.prices.bars import (
    BAR_KEY,
    BY_SYMBOL,
    LAST_TRAINING_DAY,
    ZONE,
    read_bars,
    deduplicate_bars,
)
from featureloom.runtime import materialize
from featureloom.sources.tables import PRICE_BARS, DataLocation

# Lookback settings and input columns for the indicators.
LAGS = {"lag_30_min": timedelta(minutes=30), "lag_7_day": timedelta(days=7)}
ROLLING_SPAN = timedelta(minutes=60)
EXPANDING_MIN_VALUES = 200
QUANTITIES = {"close": "close_price", "volume": "volume"}


def day_closes(bars: DataFrame) -> DataFrame:
    """Return the price of the last bar per symbol and day as ``day_close``.

    The result is materialized because AQE can split a skewed day when joining a table, but not an aggregate.
    """
    return materialize(daily_last(bars, BY_SYMBOL, "close_price", "day_close"))


def with_day_end_label(df: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the daily close from ``day_closes``, the relative change to that close, and whether the price rose."""
    return join_daily(df, closes, BY_SYMBOL).withColumns(
        {
            "pct_change_eod": relative_change("close_price", "day_close"),
            "price_rose": change_label("close_price", "day_close"),
        }
    )


def trailing_hour_stats(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the bar count and the mean and standard deviation of price and volume over each bar's trailing hour."""
    stats = rolling_stats(bars, timeline, QUANTITIES, ROLLING_SPAN, count="n_bars")
    return stats.select(
        *BAR_KEY, "n_bars", "close_mean", "close_std", "volume_mean", "volume_std"
    )


def daily_levels(bars: DataFrame) -> DataFrame:
    """Compute each day's opening and closing levels as the means of its first and last five prices."""
    return daily_edge_means(
        bars.where(col("close_price").isNotNull()), BY_SYMBOL, "close_price"
    )


def daily_momentum(levels: DataFrame) -> DataFrame:
    """Add the overnight change and the MACD of the opening level to ``daily_levels``."""
    return macd(overnight_change(levels, BY_SYMBOL), BY_SYMBOL, "opening")


@job
def price_day_end_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Label each bar by whether the price rose between that bar and the end of the local day."""
    bars = read_bars(spark, data)
    calendar = calendar_features("bar_ts", ZONE)
    return with_day_end_label(bars, day_closes(bars)).select(
        *BAR_KEY,
        "trade_day",
        calendar.day_of_week.alias("day_of_week"),
        calendar.morning.alias("morning"),
        "day_close",
        "pct_change_eod",
        "price_rose",
    )


@job
def price_time_lags(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the lagged prices from exactly 30 minutes and exactly 168 hours before each bar."""
    return time_lag(read_bars(spark, data), BY_SYMBOL, "close_price", LAGS).select(
        *BAR_KEY, *LAGS
    )


@job
def price_rolling_stats(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the one-hour rolling mean and standard deviation of price and volume for each bar."""
    raw_bars = PRICE_BARS.read(spark, data)
    return trailing_hour_stats(
        deduplicate_bars(raw_bars), BY_SYMBOL.sized_for(raw_bars)
    )


@job
def price_expanding_means(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute expanding means of price and volume per symbol, requiring at least 200 values."""
    raw_bars = PRICE_BARS.read(spark, data)
    mean_cols = {f"{prefix}_mean": name for prefix, name in QUANTITIES.items()}
    bars = expanding_mean(
        deduplicate_bars(raw_bars),
        BY_SYMBOL.sized_for(raw_bars),
        mean_cols,
        EXPANDING_MIN_VALUES,
    )
    return bars.select(*BAR_KEY, *mean_cols)


@job
def price_ewma(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute exponentially weighted moving averages of each symbol's price with spans of 12 and 26 bars."""
    priced_bars = read_bars(spark, data).where(col("close_price").isNotNull())
    spans = {"ewma_12": 12, "ewma_26": 26}
    return ewma(priced_bars, BY_SYMBOL, "close_price", spans).select(*BAR_KEY, *spans)


@job
def price_daily_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarise each trading day by its opening and closing level, overnight change and MACD."""
    return daily_momentum(daily_levels(read_bars(spark, data)))


@job
def price_minute_levels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the mean closing prices of each day's first and last five traded minutes.

    In a feed with many bars per second, five bars are too few to estimate the opening level.
    """

    def compute_levels(month_pdf: pd.DataFrame) -> pd.DataFrame:
        day_keys = ["symbol", "trade_day"]
        windows = {
            "opening": month_pdf.groupby(day_keys).head(5),
            "closing": month_pdf.groupby(day_keys).tail(5),
        }
        means = {
            name: pdf.groupby(day_keys)["close_price"].mean()
            for name, pdf in windows.items()
        }
        return pd.DataFrame(means).reset_index()

    bars = read_bars(spark, data).where(col("close_price").isNotNull())
    minute_bars = aggregate_by_interval(
        bars, BY_SYMBOL, MINUTE, {"close_price": max_by("close_price", "bar_ts")}
    )
    output_schema = "symbol string, trade_day date, opening double, closing double"
    dated_bars = BY_SYMBOL.with_day(minute_bars).withColumn(
        "month", trunc("trade_day", "month")
    )
    return grouped_apply(
        dated_bars, ["symbol", "month"], ["bar_ts"], compute_levels, output_schema
    )


@job
def price_forecast_rmse(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the test RMSE of forecasting each symbol's end-of-day change with its training mean."""
    bars = read_bars(spark, data)
    split_df = time_split(
        with_day_end_label(bars, day_closes(bars)), "bar_ts", LAST_TRAINING_DAY, ZONE
    )
    train_target, test_target = (
        when(col("side") == split, col("pct_change_eod")) for split in ("train", "test")
    )
    metrics_df = split_df.groupBy("symbol").agg(
        avg(train_target).alias("forecast"),
        count(test_target).alias("n_test"),
        rmse_of_constant(test_target, avg(train_target)).alias("rmse"),
    )
    return metrics_df.dropna(subset=["rmse"])
