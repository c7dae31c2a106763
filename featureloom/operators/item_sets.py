"""Encoding and feature selection for set-valued columns, with no limit on vocabulary size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    log1p,
)

from featureloom.operators.ordering import head, with_position
from featureloom.runtime import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    materialize_lookup,
    create_local_df,
)

# Round scores to this many decimals when ranking, so ties don't depend on floating-point summation order.
SCORE_DECIMALS = 12


def _explode_items(df: DataFrame, items_col: str, *keep_cols: str) -> DataFrame:
    return df.select(*keep_cols, explode(array_distinct(items_col)).alias("item"))


def item_vocabulary(df: DataFrame, items_col: str) -> DataFrame:
    """Return each distinct ``item`` with a zero-based ``item_index`` assigned in code-point order."""
    ranked_df = with_position(_explode_items(df, items_col).distinct(), ["item"])
    return ranked_df.select("item", col("position").alias("item_index"))


def multi_hot(
    df: DataFrame, id_col: str, items_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Return a sparse multi-hot encoding, with one row per input row and vocabulary item it contains."""
    return (
        _explode_items(df, items_col, id_col)
        .join(materialize_lookup(vocabulary), "item")
        .select(id_col, "item", "item_index")
    )


def mutual_information(df: DataFrame, items_col: str, label_col: str) -> DataFrame:
    """For each ``item``, compute the exact ``mutual_info`` between its presence and the label, and its ``n_rows``.

    The score is computed as a difference of entropies. Classes in which an item never occurs contribute zero,
    so only observed item-class pairs need to be counted.
    """
    labelled_df = df.where(col(label_col).isNotNull()).select(
        col(label_col).alias("class"), items_col
    )
    class_counts = labelled_df.groupBy("class").agg(F.count("*").alias("in_class"))
    class_rows = collect_bounded(class_counts, MAX_BROADCAST_ROWS, "classes")
    class_counts = broadcast(
        create_local_df(df.sparkSession, class_rows, class_counts.schema)
    )
    total = lit(sum(n for _, n in class_rows))

    def weighted_entropy(count: Column, group_size: Column) -> Column:
        p = count / group_size
        return -(count * log(p)) - coalesce((group_size - count) * log1p(-p), lit(0.0))

    joint_counts = (
        _explode_items(labelled_df, items_col, "class")
        .groupBy("item", "class")
        .count()
        .join(class_counts, "class")
    )
    item_stats = joint_counts.groupBy("item").agg(
        F.sum("count").alias("n_rows"),
        F.sum(weighted_entropy(col("count"), col("in_class"))).alias("left"),
    )
    mutual_info = greatest(
        (weighted_entropy(col("n_rows"), total) - col("left")) / total, lit(0.0)
    )
    return item_stats.select("item", mutual_info.alias("mutual_info"), "n_rows")


def select_mutual_info(
    df: DataFrame, items_col: str, label_col: str, k: int
) -> DataFrame:
    """Select the top ``k`` items by mutual information, ranked in ``place``. Ties are broken by code-point order."""
    order_by = [F.round("mutual_info", SCORE_DECIMALS).desc(), "item"]
    return head(
        mutual_information(df, items_col, label_col), k, order_by, number="place"
    )
