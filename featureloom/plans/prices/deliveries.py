"""Incremental updates of the bar and feature tables from deliveries with late-arriving and corrected bars.

A delivery is a file or directory under the ``price_bars`` location. Each job checkpoints
its completed deliveries, so reruns are idempotent: they resume interrupted deliveries,
process new ones and skip completed ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from featureloom.catalog import job
from featureloom.functions.clock import DAY
from featureloom.operators.windows import sums_and_counts
from featureloom.plans.prices.bars import BAR_KEY, BY_SYMBOL, drop_null_keys
from featureloom.plans.prices.features import base_features
from featureloom.plans.prices.indicators import LAGS, QUANTITIES
from featureloom.runtime import cached, materialize_lookup, materialize
from featureloom.sources import files
from featureloom.sources.outputs import Outputs
from featureloom.sources.revisions import VersionedTable
from featureloom.sources.tables import PRICE_BARS, DataLocation

# Maximum feature lookback in local days; a DST transition can add one day to the longest lag.
LOOKBACK = max(LAGS.values()) + DAY

BAR_COLUMNS = "symbol string, bar_ts timestamp, trade_day date, bar_id bigint, close_price double, volume double"
TOTAL_COLUMNS = """symbol string, trade_day date, close_price_sum double, close_price_count bigint,
    volume_sum double, volume_count bigint"""
FEATURE_COLUMNS = """symbol string, bar_ts timestamp, trade_day date, close_price double, volume double,
    pct_change_eod double, price_rose boolean, feature_dayofweek int, feature_morning boolean,
    feature_lag_30_min double, feature_lag_7_day double,
    feature_rolling_close_mean double, feature_rolling_close_std double,
    feature_rolling_volume_mean double, feature_rolling_volume_std double,
    feature_expanding_close_mean double, feature_expanding_volume_mean double"""


def trading_table(outputs: Outputs, name: str, schema: str) -> VersionedTable:
    """Return a versioned table keyed by bar, or by symbol and trading day if the schema has no bar timestamp."""
    key_cols = BAR_KEY if BY_SYMBOL.ts in schema else BY_SYMBOL.keys
    return VersionedTable(
        outputs.spark,
        outputs.path(name),
        schema,
        (*key_cols, BY_SYMBOL.day),
        BY_SYMBOL.day,
    )


def merge_bars(stored: VersionedTable, delivered: DataFrame) -> DataFrame:
    """Upsert feed rows into the bar table, and return the affected (symbol, trading day) pairs.

    Bars are versioned by ``bar_id``, so the upsert is idempotent and independent of delivery order.
    """
    with cached(BY_SYMBOL.with_day(delivered)) as updates_df:
        stored.sized_for(updates_df).upsert(updates_df, "bar_id")
        return materialize_lookup(updates_df.select("symbol", "trade_day").distinct())


def refresh_features(outputs: Outputs, delivered: DataFrame) -> None:
    """Incrementally update the feature table from one delivery.

    Only the delivered symbols are recomputed, each from its earliest delivered day. Bars before
    the lookback window are not read; stored daily totals seed the expanding means instead.
    """
    bars = trading_table(outputs, "bars", BAR_COLUMNS)
    totals = trading_table(outputs, "totals", TOTAL_COLUMNS)
    agg_inputs = sums_and_counts(list(QUANTITIES.values()))
    affected_days = merge_bars(bars, delivered)
    sum_exprs = (F.sum(expr).alias(name) for name, expr in agg_inputs.items())
    totals.merge(
        bars.read(affected_days).groupBy("symbol", "trade_day").agg(*sum_exprs),
        affected_days,
    )

    affected_symbols = materialize_lookup(
        affected_days.groupBy("symbol").agg(F.min("trade_day").alias("first_day"))
    )
    in_lookback = col("trade_day") >= date_sub("first_day", LOOKBACK.days)
    history = materialize(
        totals.read(affected_symbols.select("symbol")).join(affected_symbols, "symbol")
    )
    recent_bars = bars.read(
        materialize_lookup(history.where(in_lookback).select("symbol", "trade_day"))
    )
    prior_totals = (
        history.where(~in_lookback)
        .groupBy("symbol")
        .agg(*(F.sum(name).alias(name) for name in agg_inputs))
    )
    features = base_features(
        recent_bars.select(*BAR_KEY, *QUANTITIES.values()), prior_totals
    )
    stale_days = materialize_lookup(
        history.where(col("trade_day") >= col("first_day")).select(
            "symbol", "trade_day"
        )
    )
    trading_table(outputs, "features", FEATURE_COLUMNS).sized_for(recent_bars).merge(
        features, stale_days
    )


def _apply_deliveries(
    data: DataLocation, checkpoints: Outputs, apply_batch: Callable[[DataFrame], object]
) -> None:
    """Apply each delivery not marked complete in ``checkpoints``: any interrupted one first, then the rest by name."""
    spark = checkpoints.spark
    input_dir = PRICE_BARS.locate(spark, data)
    started_steps = set(files.list_names(spark, checkpoints.folder))
    deliveries = {
        hashlib.sha256(path.encode()).hexdigest()[:24]: path
        for path in (
            f"{input_dir}/{name}" for name in files.list_names(spark, input_dir)
        )
    }

    def process_delivery(path: str, step_outputs: Outputs) -> None:
        files.write_json(spark, step_outputs.path("delivery.json"), path)
        apply_batch(drop_null_keys(PRICE_BARS.read(spark, {PRICE_BARS.name: path})))

    for step in sorted(deliveries, key=lambda step: step not in started_steps):
        checkpoints.step(step, partial(process_delivery, deliveries[step]))


@job
def upsert_price_deliveries(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert price deliveries one at a time into a table with one row per bar."""
    outputs = Outputs.of(spark, output)
    bars = trading_table(outputs, "bars", BAR_COLUMNS)
    _apply_deliveries(data, outputs.child("progress/bars"), partial(merge_bars, bars))
    return bars.read()


@job
def refresh_price_features(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Incrementally update the base feature table from each price delivery."""
    outputs = Outputs.of(spark, output)
    _apply_deliveries(
        data, outputs.child("progress/features"), partial(refresh_features, outputs)
    )
    return trading_table(outputs, "features", FEATURE_COLUMNS).read()
