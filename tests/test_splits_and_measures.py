"""Test splits, folds, distributed ranking, profiling and evaluation metrics."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, timestamp_seconds, when

from featureloom.operators.metrics import (
    binary_classification_metrics,
    classification_report,
    log_loss_accuracy,
    rmse,
    rmse_of_constant,
)
from featureloom.operators.ordering import (
    exact_quantiles,
    sort_rows,
    top_k_per_group,
    with_position,
)
from featureloom.operators.splits import (
    apportion,
    random_split,
    stratified_folds,
    stratified_split,
    time_series_folds,
)
from featureloom.plans.posts.corpus import posts_stratified_split, posts_tuning_sample
from featureloom.plans.posts.sql import NGRAM_VOCABULARY
from featureloom.plans.posts.vectors import post_vocabulary_size_approx
from featureloom.plans.prices.bars import price_profile_approx, price_sorted_export
from tests.support import get_physical_plan, collect_sorted_rows, stored


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small tables keep multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark, n_rows=20_000):
    label = when(col("id") % 100 < 90, "hot").when(col("id") % 100 < 99, "rare")
    return spark.range(n_rows).withColumn(
        "label", when(col("id") == 5, "alone").otherwise(label)
    )


def assert_approx_quantile(
    values: np.ndarray, estimate: float, probability: float
) -> None:
    min_rank = (values < estimate).sum()
    max_rank = (values <= estimate).sum() - 1
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    )


def test_apportion_uses_largest_remainder_method():
    assert apportion([5, 3, 2], 3) == [1, 1, 1]
    assert apportion([1, 1, 1], 2) == [1, 1, 0]
    assert apportion([2**60 + 1, 2**60], 1) == [1, 0]


def test_stratified_split_is_exact_uniform_and_independent_of_partitioning(spark):
    def collect_test_rows(df, seed=0):
        return collect_sorted_rows(
            stratified_split(df, "label", "id", 0.3, seed).where("side = 'test'"),
            "id",
            "label",
        )

    test_rows = collect_test_rows(make_skewed_df(spark))
    assert Counter(label for _, label in test_rows) == {
        "hot": 5400,
        "rare": 540,
        None: 60,
    }
    assert np.ptp(np.bincount([row_id // 5000 for row_id, _ in test_rows])) < 150
    assert (
        collect_test_rows(
            make_skewed_df(spark).repartition(7).sortWithinPartitions(desc("id"))
        )
        == test_rows
    )
    assert collect_test_rows(make_skewed_df(spark), seed=1) != test_rows


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [(1001, 0.3, 301), (10, 0.0, 0), (10, 1.0, 10), (0, 0.5, 0)],
)
def test_random_split_is_exact_and_avoids_join(spark, n_rows, share, n_test):
    split_df = random_split(spark.range(n_rows), "id", share)
    assert split_df.where(
        "side = 'test'"
    ).count() == n_test and "Join" not in get_physical_plan(split_df)


def test_post_split_and_sample_preserve_class_proportions(spark, tiny_data, tmp_path):
    class_counts = (
        stored(tiny_data, "airline_posts.parquet")["sentiment"]
        .value_counts()
        .sort_index()
    )
    split = posts_stratified_split(spark, tiny_data, tmp_path).toPandas()
    quotas = apportion(list(class_counts), math.ceil(class_counts.sum() / 5))
    assert (
        list(stored(tmp_path, "posts/side=test").groupby("sentiment").size()) == quotas
    )
    assert (
        list(split.groupby("sentiment")["class_test_rows"].mean()) == quotas
        and len(split) == class_counts.sum()
    )

    sample = posts_tuning_sample(spark, tiny_data).toPandas()
    n_sampled = class_counts.sum() // 10
    assert list(sample.query("side != 'unused'").groupby("label").size()) == apportion(
        list(class_counts), n_sampled
    )
    assert (sample["side"] == "eval").sum() == math.ceil(3 * n_sampled / 10) and len(
        sample
    ) == class_counts.sum()


def test_positions_and_folds_are_correct_across_range_partitions(spark, many_ranges):
    actual = (
        with_position(make_skewed_df(spark), ["id"], ["label"]).orderBy("id").toPandas()
    )
    assert actual["position"].equals(actual.groupby("label", dropna=False).cumcount())
    folds = stratified_folds(make_skewed_df(spark), "label", "id", 7)
    expected = make_skewed_df(spark).selectExpr(
        "*", "ntile(7) OVER (PARTITION BY label ORDER BY id) - 1"
    )
    assert collect_sorted_rows(folds) == collect_sorted_rows(expected)


def test_quantiles_and_auc_are_correct_across_range_partitions(spark, many_ranges):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 300, 1500) / 300
    labels = (rng.random(1500) < scores).astype(int)
    df = spark.createDataFrame(
        list(zip(scores.tolist(), labels.tolist())), "value double, label int"
    )
    counts = df.groupBy("value").agg(count("*").alias("n"))
    levels = {"a": 0.0, "b": 0.3337, "c": 1.0}
    assert exact_quantiles(counts, [], levels).first() == pytest.approx(
        np.quantile(scores, list(levels.values()))
    )
    pairwise_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    assert binary_classification_metrics(
        df, "label", "value"
    ).first().auc == pytest.approx((pairwise_signs.mean() + 1) / 2)


def test_salted_top_k_is_correct_and_nulls_sort_last(spark):
    top_df = top_k_per_group(
        make_skewed_df(spark, 300), ["label"], [desc("id")], 2, salt=col("id") % 5
    )
    assert collect_sorted_rows(top_df.where("label = 'hot'"), "place", "id") == [
        (1, 289),
        (2, 288),
    ]
    labels = sort_rows(
        make_skewed_df(spark, 100).select("label").distinct(),
        ["label"],
        ascending=False,
    )
    assert [row.label for row in labels.collect()] == ["rare", "hot", "alone", None]


def test_time_series_folds_do_not_leak_future_data(spark):
    def make_folds(n_timestamps):
        return time_series_folds(
            spark.range(n_timestamps).withColumn("ts", timestamp_seconds("id")), "ts", 2
        )

    bounds = make_folds(10).groupBy("fold", "side").agg(F.min("id"), F.max("id"))
    assert sorted(bounds.collect()) == [
        (0, "test", 4, 6),
        (0, "train", 0, 3),
        (1, "test", 7, 9),
        (1, "train", 0, 6),
    ]
    assert make_folds(2).count() == 0


def test_export_is_sorted_by_timestamp_across_part_files(
    spark, data, tmp_path, many_ranges
):
    price_sorted_export(spark, data, tmp_path)
    parts = [stored(tmp_path, path) for path in sorted(tmp_path.glob("bars/part-*"))]
    keys = [key for part in parts for key in zip(part["bar_ts"], part["symbol"])]
    assert len(parts) > 1 and keys == sorted(set(keys))
    assert len(keys) == len(
        stored(data, "price_bars.parquet").drop_duplicates(["symbol", "bar_ts"])
    )


def test_predicted_class_absent_from_labels_scores_zero(spark):
    df = spark.createDataFrame(
        [("a", "a"), ("a", "b"), ("a", None)], "label string, guess string"
    )
    report = {
        row[0]: row[1:] for row in classification_report(df, "label", "guess").collect()
    }
    assert report["b"] == (0, 0, 0, 0) and report["macro avg"] == pytest.approx(
        (0.5, 0.25, 1 / 3, 2)
    )


def test_rmse_of_constant_matches_rmse(spark):
    df = spark.createDataFrame(
        [(1, 2.0), (9, 2.0), (None, 2.0)], "label int, guess double"
    )
    assert df.agg(
        rmse("label", "guess"), rmse_of_constant("label", avg("guess"))
    ).first() == (5, 5)


def test_cross_entropy_stays_finite_and_ties_resolve_to_first_class(spark):
    df = spark.createDataFrame(
        [(0, [2000.0, 2000.0]), (0, [-900.0, 900.0])], "label int, logits array<double>"
    )
    assert log_loss_accuracy(df, "label", "logits").first() == pytest.approx(
        (2, (math.log(2) + 1800) / 2, 0.5)
    )
