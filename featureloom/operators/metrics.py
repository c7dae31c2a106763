"""Evaluation metrics as DataFrames, computed overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from featureloom.functions.arrays import arg_max, log_sum_exp
from featureloom.functions.values import ColumnOrName, as_column, ratio_or_zero
from featureloom.operators.ordering import with_preceding_weight

METRIC_NAMES = ("precision", "recall", "f1")


def _metric_columns(
    n_correct: Column, n_predicted: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, support),
        "f1": ratio_or_zero(2 * n_correct, n_predicted + support),
    }


def per_class_metrics(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class in the labels or predictions.

    ``entry`` holds the class as a string. Rows with a missing label or prediction are ignored.
    """
    confusion_counts = (
        df.dropna(subset=[label, prediction])
        .groupBy(*group_cols, label, prediction)
        .count()
    )
    exploded_df = confusion_counts.select(
        *group_cols,
        "count",
        (col(label) == col(prediction)).alias("hit"),
        posexplode(
            array(col(label).cast("string"), col(prediction).cast("string"))
        ).alias("role", "entry"),
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_label = col("role") == 0
    class_counts = exploded_df.groupBy(*group_cols, "entry").agg(
        count_where(is_label).alias("support"),
        count_where(~is_label).alias("n_predicted"),
        count_where(is_label & col("hit")).alias("n_correct"),
    )
    return class_counts.withColumns(
        _metric_columns(col("n_correct"), col("n_predicted"), col("support"))
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return per-class rows plus "accuracy", "macro avg" and "weighted avg". Division by zero yields 0."""
    class_metrics = per_class_metrics(df, label, prediction, group_cols)
    support = coalesce(F.sum("support"), lit(0))
    avg_fns = {
        "accuracy": lambda name: ratio_or_zero(F.sum("n_correct"), support),
        "macro avg": lambda name: ratio_or_zero(F.sum(name), count("*")),
        "weighted avg": lambda name: ratio_or_zero(
            F.sum(col(name) * col("support")), support
        ),
    }
    structs = (
        struct(
            lit(entry).alias("entry"),
            *(avg_fn(name).alias(name) for name in METRIC_NAMES),
            support.alias("support"),
        )
        for entry, avg_fn in avg_fns.items()
    )
    summary = (
        class_metrics.groupBy(*group_cols)
        .agg(array(*structs).alias("rows"))
        .select(*group_cols, inline("rows"))
    )
    return class_metrics.select(*summary.columns).unionByName(summary)


def accuracy(label: str, prediction: str) -> Column:
    """Return an aggregate expression for accuracy. A missing prediction counts as incorrect."""
    return avg(col(prediction).eqNullSafe(col(label)).cast("double"))


def binary_classification_metrics(
    df: DataFrame,
    label: str,
    score: str,
    threshold: float = 0.5,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute recall, precision, F1 and accuracy at ``threshold``, plus the exact ROC AUC.

    Only rows with a score and a label of 0 or 1 are used. AUC counts positive-negative pairs using
    cumulative sums over the distinct scores, without materializing the pairs. Ties count as half.
    """
    y_true = col(label).cast("double")
    valid_df = df.dropna(subset=[score]).where(y_true.isin(0.0, 1.0))
    score_counts = valid_df.groupBy(*group_cols, score).agg(
        count_if(y_true == 1).alias("positives"),
        count_if(y_true == 0).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    predicted_positive = col(score) >= threshold
    n_rows = coalesce(F.sum(positives + negatives), lit(0))
    n_true_positives = F.sum(when(predicted_positive, positives))
    n_predicted_positives = F.sum(when(predicted_positive, positives + negatives))
    metrics = _metric_columns(n_true_positives, n_predicted_positives, F.sum(positives))
    concordant_pairs = F.sum(positives * (col("weight_before") + negatives / 2))
    return (
        with_preceding_weight(score_counts, "negatives", [score], group_cols)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            *(metrics[name].alias(name) for name in ("recall", "precision", "f1")),
            ratio_or_zero(
                F.sum(when(predicted_positive, positives).otherwise(negatives)), n_rows
            ).alias("accuracy"),
            try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = as_column(label).cast("double") - as_column(prediction)
    return sqrt(avg(error * error))


def r_squared(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for R-squared, which is null if the label has zero variance."""
    return 1 - try_divide(rmse(label, prediction) ** 2, var_pop(label))


def rmse_of_constant(label: ColumnOrName, forecast: Column) -> Column:
    """Compute ``rmse`` for a ``forecast`` that is a group aggregate, without joining it back to the rows."""
    return sqrt(var_pop(label) + (avg(label) - forecast) ** 2)


def log_loss_accuracy(
    df: DataFrame, label: str, logits: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mean cross-entropy loss and accuracy, where ``label`` is an index into ``logits``."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        avg(log_sum_exp(logits) - col(logits)[col(label)]).alias("mean_loss"),
        avg((arg_max(logits) == col(label)).cast("double")).alias("accuracy"),
    )
