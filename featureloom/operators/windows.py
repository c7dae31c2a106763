"""Lags, expanding means and EWMAs for series of any length, without processing a whole series in one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    exp,
    explode,
    first,
    lit,
    max_by,
    pmod,
    raise_error,
    sequence,
    try_divide,
    when,
)

from featureloom.functions.clock import local_minute, to_micros
from featureloom.functions.values import floor_div
from featureloom.operators.ordering import with_position
from featureloom.operators.timeline import BLOCK, Timeline
from featureloom.runtime import repartition_if_large

# Absolute natural logs of the largest scale factor within a chunk and of the smallest positive double.
CHUNK_LOG_RANGE = 400.0
UNDERFLOW_LOG = 745.0
MAX_CHUNK_ROWS = 100_000


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the highest ``version`` per key. Partial aggregation deduplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, version)]
    latest_values = (max_by(name, version).alias(name) for name in value_cols)
    return df.groupBy(*keys).agg(F.max(version).alias(version), *latest_values)


def downsample_hourly(df: DataFrame, timeline: Timeline, minute: int = 0) -> DataFrame:
    """Filter to rows at the given ``minute`` of each local hour, ignoring seconds. Rows are not aggregated."""
    return df.where(local_minute(timeline.ts, timeline.zone) == minute)


def join_on_time(
    df: DataFrame, other: DataFrame, timeline: Timeline, how: str = "inner"
) -> DataFrame:
    """Join on the series keys and the exact timestamp."""
    return df.join(other, [*timeline.keys, timeline.ts], how)


def time_lag(
    df: DataFrame,
    timeline: Timeline,
    value_col: str,
    offsets: Mapping[str, timedelta],
    version: str | None = None,
) -> DataFrame:
    """Add a lag column for each named offset, which is null if no row exists exactly that much earlier.

    Rows one offset apart have the same timestamp modulo that offset. Each series is therefore
    partitioned by this remainder, giving groups with at most one row per offset interval.
    Offsets that are multiples of a shorter offset reuse its shuffle. If ``version`` is set, rows
    are deduplicated with ``latest_versions`` in the same shuffle.
    """
    result_df = df
    offset_micros = {name: to_micros(offset) for name, offset in offsets.items()}
    steps = {
        name: min(other for other in offset_micros.values() if micros % other == 0)
        for name, micros in offset_micros.items()
    }
    for step in sorted(set(steps.values())):
        window = Window.partitionBy("_phase", *timeline.keys).orderBy("_at")
        step_offsets = {
            name: micros
            for name, micros in offset_micros.items()
            if steps[name] == step
        }
        lags = {
            name: first(value_col).over(window.rangeBetween(-micros, -micros))
            for name, micros in step_offsets.items()
        }
        phase_df = result_df.withColumn("_phase", pmod(timeline.instant(), lit(step)))
        partitioned_df = repartition_if_large(
            phase_df, timeline.partitions, "_phase", *timeline.keys
        )
        if version and step == min(steps.values()):
            partitioned_df = latest_versions(
                partitioned_df, ["_phase", *timeline.keys, timeline.ts], version
            )
        result_df = partitioned_df.withColumn("_at", timeline.instant()).withColumns(
            lags
        )
    return result_df.select(*df.columns, *offsets)


def running_totals(
    df: DataFrame,
    timeline: Timeline,
    exprs: Mapping[str, Column],
    history_df: DataFrame | None = None,
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Add a per-series cumulative sum, including the current row, for each named non-null expression.

    Totals for preceding segments come from a per-segment aggregate. It is computed from ``history_df``
    if provided, which has the same rows as ``df`` but is cheaper to read. ``initial_totals``
    contains the series keys and the totals before the first row, named as in ``exprs``.
    """
    keys = timeline.stretch_keys
    source_df = timeline.with_stretch(df if history_df is None else history_df)
    segment_totals = source_df.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    if initial_totals is not None:
        segment_totals = segment_totals.unionByName(
            initial_totals, allowMissingColumns=True
        )
    series_window = Window.partitionBy(*timeline.keys).orderBy(
        asc_nulls_first(keys[-1])
    )
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = segment_totals.select(
        *keys,
        *(F.sum(name).over(prior_window).alias(f"_before_{name}") for name in exprs),
    )

    order_cols = [name for name in (BLOCK, timeline.ts) if name not in keys]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (coalesce(f"_before_{name}", lit(0)) + F.sum(expr).over(running_window)).alias(
            name
        )
        for name, expr in exprs.items()
    )
    return (
        timeline.with_stretch(df)
        .join(prior_totals, keys, "left")
        .select(*df.columns, *totals)
    )


def sums_and_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Return the per-row increments to ``<column>_sum`` and ``<column>_count``, used to compute a mean."""
    increments = {}
    for name in columns:
        increments[f"{name}_sum"] = coalesce(col(name).cast("double"), lit(0.0))
        increments[f"{name}_count"] = col(name).isNotNull().cast("bigint")
    return increments


def expanding_mean(
    df: DataFrame,
    timeline: Timeline,
    columns: Mapping[str, str],
    min_values: int = 1,
    history_df: DataFrame | None = None,
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Add the expanding mean of non-null values, which is null until there are ``min_values`` observations.

    ``columns`` maps output names to input columns. ``history_df`` and ``initial_totals`` are passed to
    ``running_totals``, with totals named as in ``sums_and_counts``.
    """
    totals_df = running_totals(
        df,
        timeline,
        sums_and_counts(list(columns.values())),
        history_df,
        initial_totals,
    )
    means = (
        when(
            col(f"{name}_count") >= min_values,
            try_divide(f"{name}_sum", f"{name}_count"),
        ).alias(output_col)
        for output_col, name in columns.items()
    )
    return totals_df.select(*df.columns, *means)


def ewma(
    df: DataFrame, timeline: Timeline, value_col: str, spans: Mapping[str, float]
) -> DataFrame:
    """Add exponentially weighted moving averages, initialized to each series' first value and decayed per row.

    A span ``s`` corresponds to a smoothing factor of ``2 / (s + 1)``. Null values fail the job.

    The recurrence is linear, so each series can be split into fixed-size chunks. Within a chunk,
    it is a running sum of rescaled values. Each chunk's final state is then decayed and propagated
    to all later chunks until its weight underflows to zero.
    """
    if min(spans.values()) <= 1:
        raise ValueError("a span must be greater than 1")
    decay_rates = {name: -math.log1p(-2 / (span + 1)) for name, span in spans.items()}
    chunk_size = min(MAX_CHUNK_ROWS, int(CHUNK_LOG_RANGE / max(decay_rates.values())))
    n_carry_chunks = math.ceil(UNDERFLOW_LOG / (min(decay_rates.values()) * chunk_size))

    position = col("position")
    rows_to_end = col("_to_end")
    checked_value = coalesce(
        col(value_col),
        raise_error(f"{value_col} is null in an exponentially weighted mean"),
    )
    indexed_df = with_position(
        df.withColumn(value_col, checked_value), [timeline.ts], timeline.keys
    )
    indexed_df = indexed_df.withColumns(
        {
            "_chunk": floor_div(position, chunk_size),
            "_to_end": chunk_size - 1 - position % chunk_size,
        }
    )
    for name, span in spans.items():
        weight = when(position == 0, 1.0).otherwise(2 / (span + 1))
        indexed_df = indexed_df.withColumn(
            f"_at_end_{name}",
            col(value_col) * weight * exp(-decay_rates[name] * rows_to_end),
        )

    keys = [*timeline.keys, "_chunk"]
    gap = col("_gap")
    chunk_states = indexed_df.groupBy(*keys).agg(
        *(F.sum(f"_at_end_{name}").alias(name) for name in spans)
    )
    exploded_states = chunk_states.withColumn(
        "_gap", explode(sequence(lit(0), lit(n_carry_chunks - 1)))
    )
    carryover_df = exploded_states.groupBy(
        *timeline.keys, (col("_chunk") + gap + 1).alias("_chunk")
    ).agg(
        *(
            F.sum(col(name) * exp(-rate * chunk_size * gap)).alias(f"_carried_{name}")
            for name, rate in decay_rates.items()
        )
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_ewma(name: str, rate: float) -> Column:
        local_sum = F.sum(f"_at_end_{name}").over(running_window) * exp(
            rate * rows_to_end
        )
        return (
            local_sum
            + coalesce(f"_carried_{name}", lit(0.0))
            * exp(-rate * (chunk_size - rows_to_end))
        ).alias(name)

    return indexed_df.join(carryover_df, keys, "left").select(
        *df.columns, *(compute_ewma(name, rate) for name, rate in decay_rates.items())
    )
