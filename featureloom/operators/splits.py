"""Deterministic splits, samples and cross-validation folds with exact sizes.

Random selection is based on a hash of the seed and row ID, so results do not depend on row
order, file layout or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from featureloom.functions.clock import local_date
from featureloom.functions.values import floor_div
from featureloom.operators.joins import join_null_safe
from featureloom.operators.ordering import with_position
from featureloom.runtime import (
    MAX_BROADCAST_ROWS,
    cached,
    collect_bounded,
    estimate_size_bytes,
    materialize_lookup,
    create_local_df,
)

MAX_BUCKET_BITS = 18


def apportion(sizes: Sequence[int], n_samples: int) -> list[int]:
    """Allocate ``n_samples`` in proportion to ``sizes`` by the largest remainder method. Ties go to earlier entries."""
    total = sum(sizes)
    shares = [divmod(n_samples * size, total) for size in sizes]
    quotas = [quotient for quotient, _ in shares]
    by_remainder = sorted(range(len(sizes)), key=lambda i: -shares[i][1])
    for i in by_remainder[: n_samples - sum(quotas)]:
        quotas[i] += 1
    return quotas


def _join_class_values(
    df: DataFrame, lookup_df: DataFrame, stratified: bool
) -> DataFrame:
    """Join a lookup table with at most one row per class. If not stratified, add its values as literals."""
    if stratified:
        return join_null_safe(df, materialize_lookup(lookup_df), ["_class"], "left")
    values_df = lookup_df.drop("_class")
    row = values_df.first() or [None] * len(values_df.columns)
    return df.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(values_df.schema, row)
        }
    )


def _find_cutoff_buckets(
    bucket_counts: DataFrame, sample_size_fn: Callable[[int], int]
) -> DataFrame:
    """Return each class's ``class_quota``, cutoff bucket (``_last_lot``) and row count needed from it (``_open``)."""
    class_counts = collect_bounded(
        bucket_counts.groupBy("_class").agg(F.sum("count")),
        MAX_BROADCAST_ROWS,
        "classes",
    )
    class_counts.sort(key=lambda row: (row[0] is None, row[0]))
    sizes = [size for _, size in class_counts]
    quota_rows = zip(
        (label for label, _ in class_counts),
        apportion(sizes, sample_size_fn(sum(sizes))),
    )
    schema = (
        StructType()
        .add("_class", bucket_counts.schema["_class"].dataType)
        .add("class_quota", "long")
    )
    quotas_df = broadcast(
        create_local_df(bucket_counts.sparkSession, quota_rows, schema)
    )

    n_preceding = F.sum("count").over(
        Window.partitionBy("_class").orderBy("_lot")
    ) - col("count")
    return (
        join_null_safe(bucket_counts, quotas_df, ["_class"])
        .withColumn("_open", col("class_quota") - n_preceding)
        .where(col("_open").between(1, col("count")))
        .select("_class", "class_quota", col("_lot").alias("_last_lot"), "_open")
    )


def _sample_exact_per_class(
    df: DataFrame,
    label: str | None,
    id_col: str,
    sample_size_fn: Callable[[int], int],
    seed: str,
) -> DataFrame:
    """Add a ``drawn`` flag that is true for exactly ``class_quota`` random rows per class.

    The rows with the lowest hashes in each class are selected. Hashes are bucketed by their leading
    bits and counted, and only the bucket where the quota is reached is ranked. This yields a
    cutoff hash for each class without shuffling the full table.
    """
    stratified = label is not None
    hashed_df = df.withColumns(
        {
            "_class": col(label) if label else lit(0),
            "_ticket": xxhash64(lit(seed), id_col),
        }
    )
    # The bucket count scales with table size. It affects performance but not which rows are selected.
    bucket_bits = min(MAX_BUCKET_BITS, estimate_size_bytes(df).bit_length() // 3 + 2)
    bucketed_df = hashed_df.select(
        "_class",
        "_ticket",
        id_col,
        shiftright("_ticket", 64 - bucket_bits).alias("_lot"),
    )

    with cached(bucketed_df.groupBy("_class", "_lot").count()) as bucket_counts:
        cutoffs_df = (
            _join_class_values(
                bucketed_df,
                _find_cutoff_buckets(bucket_counts, sample_size_fn),
                stratified,
            )
            .where(col("_lot") == col("_last_lot"))
            .withColumn(
                "_rank",
                row_number().over(
                    Window.partitionBy("_class", "_lot").orderBy("_ticket", id_col)
                ),
            )
            .where(col("_rank") == col("_open"))
            .select(
                "_class",
                "class_quota",
                col("_ticket").alias("_last_ticket"),
                col(id_col).alias("_last_id"),
            )
        )
        hashed_df = _join_class_values(hashed_df, cutoffs_df, stratified)

    row_hash = col("_ticket")
    cutoff = col("_last_ticket")
    is_sampled = coalesce(
        (row_hash < cutoff) | ((row_hash == cutoff) & (col(id_col) <= col("_last_id"))),
        lit(False),
    )
    return hashed_df.select(
        *df.columns,
        is_sampled.alias("drawn"),
        coalesce("class_quota", lit(0)).alias("class_quota"),
    )


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"{fraction} is not a share between 0 and 1")
    return Fraction(str(fraction))


def stratified_split(
    df: DataFrame, label: str | None, id_col: str, test_size: float, seed: int = 0
) -> DataFrame:
    """Add ``side`` ("train" or "test") and ``class_test_rows``, the test row count for the row's class.

    The test set contains a ``test_size`` fraction of all rows, rounded up, and preserves class proportions.
    """
    test_fraction = _to_fraction(test_size)
    flagged_df = _sample_exact_per_class(
        df,
        label,
        id_col,
        lambda total: math.ceil(total * test_fraction),
        f"split {seed}",
    )
    split = when(col("drawn"), "test").otherwise("train")
    return flagged_df.select(
        *df.columns, split.alias("side"), col("class_quota").alias("class_test_rows")
    )


def random_split(
    df: DataFrame, id_col: str, test_size: float, seed: int = 0
) -> DataFrame:
    """Add ``side`` without stratification. The test set contains a ``test_size`` fraction of rows, rounded up."""
    return stratified_split(df, None, id_col, test_size, seed).drop("class_test_rows")


def stratified_sample(
    df: DataFrame, label: str, id_col: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Add a ``sampled`` flag and ``class_sample_rows``, the sample size for the row's class.

    The sample contains ``fraction`` of all rows, rounded down, and preserves class proportions.
    """
    sample_fraction = _to_fraction(fraction)
    flagged_df = _sample_exact_per_class(
        df,
        label,
        id_col,
        lambda total: math.floor(total * sample_fraction),
        f"sample {seed}",
    )
    return flagged_df.withColumnsRenamed(
        {"drawn": "sampled", "class_quota": "class_sample_rows"}
    )


def stratified_folds(
    df: DataFrame, label: str, order_col: str, k: int = 3
) -> DataFrame:
    """Add ``fold`` by splitting each class, sorted by ``order_col``, into ``k`` contiguous folds, largest first."""
    position = col("position")
    class_size = col("group_rows")
    base_size = floor_div(class_size, k)
    n_large_folds = class_size % k
    in_large_fold = position < n_large_folds * (base_size + 1)
    fold = when(in_large_fold, floor_div(position, base_size + 1)).otherwise(
        floor_div(position - n_large_folds, base_size)
    )
    return with_position(df, [order_col], [label]).select(
        *df.columns, fold.cast("int").alias("fold")
    )


def time_split(
    df: DataFrame, ts_col: str, last_training_day: date, timezone: str
) -> DataFrame:
    """Add ``side``: "train" for local dates up to and including ``last_training_day``, otherwise "test"."""
    return df.withColumn(
        "side",
        when(local_date(ts_col, timezone) <= last_training_day, "train").otherwise(
            "test"
        ),
    )


def time_series_folds(df: DataFrame, ts_col: str, k: int = 2) -> DataFrame:
    """Return each row once for every ``fold`` it belongs to, with its train/test assignment in ``side``.

    The test sets are the last ``k`` contiguous ranges, each covering ``1 / (k + 1)`` of the distinct
    timestamps. Each fold trains on all earlier rows. Fewer than ``k + 1`` distinct timestamps yield no folds.
    """
    ts_micros = unix_micros(ts_col)
    timestamps_df = with_position(
        df.select(ts_micros.alias("at")).dropna().distinct(), ["at"]
    )
    fold_size = floor_div(col("group_rows"), k + 1)
    offset_from_end = col("group_rows") - col("position")
    boundaries_df = timestamps_df.where(
        offset_from_end.isin(*(fold_size * n for n in range(1, k + 1)))
    )
    test_starts = sorted(row["at"] for row in boundaries_df.collect())

    range_index = sum(
        ((ts_micros >= start).cast("int") for start in test_starts), lit(0)
    )
    folds_df = df.withColumn(
        "fold", explode(lit(list(range(len(test_starts)))).cast("array<int>"))
    )
    split = when(range_index <= col("fold"), "train").otherwise("test")
    return folds_df.where(range_index <= col("fold") + 1).withColumn("side", split)
