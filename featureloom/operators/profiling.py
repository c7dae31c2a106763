"""Class balance and column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from featureloom.functions.values import named
from featureloom.operators.columns import cast_to_doubles, unpivot_columns
from featureloom.operators.joins import align_series
from featureloom.operators.ordering import exact_quantiles
from featureloom.runtime import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# These sketch sizes give about 0.8% error for distinct counts and 0.02% rank error for quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 5_000


def distinct_groups(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str, count: str = "n_rows") -> DataFrame:
    """Return the row count for each non-null value and its ``share`` of all non-null rows."""
    counts = (
        df.where(named(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count))
    )
    return counts.withColumn("share", col(count) / counts.agg(F.sum(count)).scalar())


def estimate_distinct_count(value: Column) -> Column:
    """Estimate the number of distinct non-null values with a fixed-size HyperLogLog aggregate."""
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))


def _aggregate_per_column(
    df: DataFrame, aggs_by_column: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute one row of named aggregates per column in a single pass, even if the input is empty."""
    structs = (
        struct(
            lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        for column, aggs in aggs_by_column.items()
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def _basic_stats(value: Column) -> dict[str, Column]:
    return {
        "n_rows": F.count("*"),
        "n_missing": F.count("*") - F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
    }


def _most_frequent_value() -> Column:
    """Return an aggregate for the non-null ``value`` with the highest ``n``, breaking ties by smallest value."""
    return F.min(when(col("value").isNotNull(), struct(-col("n"), "value")))["value"]


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, min, max, mean, sample standard deviation, quartiles and mode per column."""
    numeric_cols = cast_to_doubles(columns)
    stats_df = _aggregate_per_column(
        df,
        {
            name: _basic_stats(v) | {"std_value": stddev_samp(v)}
            for name, v in numeric_cols.items()
        },
    )
    counts = (
        unpivot_columns(df, numeric_cols)
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    extra_aggs = [
        F.count("*").alias("n_distinct"),
        _most_frequent_value().alias("top_value"),
    ]
    profile = align_series(
        [stats_df, exact_quantiles(counts, ["column_name"], QUARTILES, extra_aggs)],
        ["column_name"],
    )
    count_cols = ["n_rows", "n_missing", "n_distinct"]
    stat_cols = [
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
        *QUARTILES,
        "top_value",
    ]
    return profile.na.fill(0, ["n_distinct"]).select(
        "column_name", *count_cols, *stat_cols
    )


def profile_numeric_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, min, max and mean, plus approximate distinct counts and quartiles, in one scan."""

    def build_aggs(value: Column) -> dict[str, Column]:
        percentiles = percentile_approx(
            value, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
        quartiles = {name: percentiles[i] for i, name in enumerate(QUARTILES)}
        return (
            _basic_stats(value)
            | {"n_distinct": estimate_distinct_count(value)}
            | quartiles
        )

    return _aggregate_per_column(
        df,
        {name: build_aggs(value) for name, value in cast_to_doubles(columns).items()},
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mode and string length statistics per column.

    ``duplicate_rows`` is the number of rows that deduplicating on ``columns`` would remove.
    """
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    unpivoted_df = unpivot_columns(
        distinct_df, {name: named(name).cast("string") for name in columns}, ["_copies"]
    )
    placeholders = create_local_df(
        df.sparkSession,
        [(0, name, None) for name in columns],
        unpivoted_df.schema.toNullable(),
    )
    counts = (
        unpivoted_df.unionByName(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("_copies").alias("n"))
    )

    n, length = col("n"), F.length("value")
    n_non_null = when(col("value").isNotNull(), n).otherwise(0)
    profile = counts.groupBy("column_name").agg(
        F.sum(n).alias("n_rows"),
        F.sum(n - n_non_null).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        _most_frequent_value().alias("top_value"),
        F.max(n_non_null).alias("top_count"),
        F.min(length).alias("min_length"),
        try_divide(F.sum(length * n), F.sum(n_non_null)).alias("mean_length"),
        F.max(length).alias("max_length"),
    )
    duplicate_count = distinct_df.agg(coalesce(F.sum(col("_copies") - 1), lit(0)))
    return profile.withColumn("duplicate_rows", duplicate_count.scalar())
