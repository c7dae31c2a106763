"""Sorting, ranking and running totals that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from featureloom.functions.values import named
from featureloom.operators.joins import join_null_safe
from featureloom.runtime import materialize_lookup, materialize


def sort_rows(
    df: DataFrame,
    by: Sequence[str],
    ascending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Sort globally with nulls last. ``partitions`` overrides the session's default partition count."""
    order = [
        named(name).asc_nulls_last() if ascending else named(name).desc_nulls_last()
        for name in by
    ]
    return (
        df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
        if partitions
        else df.orderBy(*order)
    )


def head(
    df: DataFrame, n: int, by: Sequence[str | Column], number: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows with 1-based row numbers. Each task emits only its local top ``n``."""
    order = [named(key).asc_nulls_last() if isinstance(key, str) else key for key in by]
    return (
        df.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias(number), "*")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    salt: Column,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``.

    Groups are first partitioned by ``salt``, so only the top ``k`` rows for each salt value
    are shuffled to a single task for the final ranking.
    """

    def take_top_k(input_df: DataFrame, *keys: str | Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
        return input_df.withColumn("place", rank).where(col("place") <= k)

    return take_top_k(take_top_k(df, *group_cols, salt), *group_cols)


def union_batches(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows in balanced, sorted range partitions, along with the grouping keys.

    Spark resamples the range boundaries on every execution, so the result is materialized
    before any downstream use.
    """
    partitioned_df = df.repartitionByRange(
        *group_cols, *order_cols
    ).sortWithinPartitions(*group_cols, *order_cols)
    helper_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
        "_all": lit(0),
    }
    return materialize(partitioned_df.withColumns(helper_cols)), list(group_cols) or [
        "_all"
    ]


def with_position(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the group size as ``group_rows``."""
    partitioned_df, keys = _range_partition(df, group_cols, order_cols)
    group_window = Window.partitionBy(*keys)
    partition_stats = partitioned_df.groupBy(*keys, "_range").agg(
        count("*").alias("n"), F.min("_row").alias("first")
    )
    offsets = partition_stats.select(
        *keys,
        "_range",
        (
            F.sum("n").over(group_window.orderBy("_range")) - col("n") - col("first")
        ).alias("_shift"),
        F.sum("n").over(group_window).alias("group_rows"),
    )
    position = (col("_row") + col("_shift")).alias("position")
    joined_df = join_null_safe(
        partitioned_df, materialize_lookup(offsets), [*keys, "_range"]
    )
    return joined_df.select(*map(named, df.columns), position, "group_rows")


def with_preceding_weight(
    df: DataFrame,
    weight_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``weight_before``, the sum over the group's preceding rows, and ``group_weight``, the group total."""
    partitioned_df, keys = _range_partition(df, group_cols, order_cols)
    group_window = Window.partitionBy(*keys)
    partition_totals = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum(weight_col).alias("n")
    )
    offsets = partition_totals.select(
        *keys,
        "_range",
        (F.sum("n").over(group_window.orderBy("_range")) - col("n")).alias("_opening"),
        F.sum("n").over(group_window).alias("group_weight"),
    )
    local_sum = F.sum(weight_col).over(
        Window.partitionBy(*keys, "_range").orderBy("_row")
    ) - col(weight_col)
    return join_null_safe(
        partitioned_df.withColumn("_within", local_sum),
        materialize_lookup(offsets),
        [*keys, "_range"],
    ).select(
        *map(named, df.columns),
        (col("_opening") + col("_within")).alias("weight_before"),
        "group_weight",
    )


def exact_quantiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from distinct ``value`` rows with counts ``n``.

    This avoids Spark's ``percentile``, which holds all of a group's distinct values in one task's
    memory. ``extra_aggs`` are computed over the same rows.
    """

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("weight_before") <= position, col("value")))

    def compute_quantile(q: float) -> Column:
        position = (col("group_weight") - 1) * q
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    ranked_df = with_preceding_weight(counts_df, "n", ["value"], group_cols)
    return ranked_df.groupBy(*group_cols).agg(
        *(compute_quantile(q).alias(name) for name, q in quantiles.items()), *extra_aggs
    )
