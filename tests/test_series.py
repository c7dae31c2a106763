"""Test window, daily and event operators against pandas, on skewed data where one series holds most rows."""

from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featureloom.functions.clock import MINUTE
from featureloom.operators.grouped import grouped_apply
from featureloom.operators.timeline import Timeline
from featureloom.operators.windows import ewma, expanding_mean, time_lag
from featureloom.plans.prices.indicators import price_daily_features
from tests.support import get_physical_plan, collect_sorted_rows

TIMELINE = Timeline(("series",), "ts")
START = datetime(1969, 12, 31, 22, tzinfo=UTC)


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng, parts = np.random.default_rng(1), []
    for name, n_rows in {"hot": 7000, "one": 1, "thin": 40}.items():
        seconds = np.sort(rng.choice(5 * 3600, n_rows, replace=False))
        values = np.where(
            rng.random(n_rows) < 0.1, np.nan, 1000 + rng.normal(size=n_rows).cumsum()
        )
        parts.append(
            pd.DataFrame(
                {
                    "series": name,
                    "ts": START + pd.to_timedelta(seconds, "s"),
                    "x": values,
                }
            )
        )
    return pd.concat(parts, ignore_index=True)


def in_order(df) -> pd.DataFrame:
    return df.orderBy("series", "ts").toPandas()


def make_minute_series(spark, points):
    rows = [("a", START + minutes * MINUTE, value) for minutes, value in points]
    return spark.createDataFrame(rows, "series string, ts timestamp, x double")


def test_time_lag_matches_exact_time_offset(spark):
    lagged_df = time_lag(
        make_minute_series(spark, [(0, 1.0), (29, 2.0), (30, 3.0)]),
        TIMELINE,
        "x",
        {"lag": 30 * MINUTE},
    )
    assert [row[-1] for row in collect_sorted_rows(lagged_df)] == [None, None, 1.0]


def test_expanding_mean_matches_pandas_across_blocks(spark, frame):
    actual = expanding_mean(
        spark.createDataFrame(frame),
        replace(TIMELINE, slices=60),
        {"mean": "x"},
        min_values=5,
    )
    np.testing.assert_allclose(
        in_order(actual)["mean"],
        frame.groupby("series")["x"].expanding(5).mean(),
        rtol=1e-12,
    )


def test_ewma_matches_pandas_across_chunks_for_short_and_long_spans(spark, frame):
    non_null_pdf = frame.dropna()
    spans = {"quick": 1.5, "usual": 26, "slow": 2000}
    actual = in_order(ewma(spark.createDataFrame(non_null_pdf), TIMELINE, "x", spans))
    for name, span in spans.items():
        expected = (
            non_null_pdf.groupby("series")["x"].ewm(span=span, adjust=False).mean()
        )
        np.testing.assert_allclose(actual[name], expected, rtol=1e-12)


def test_ewma_rejects_nulls(spark):
    with pytest.raises(PySparkException, match="x is null"):
        ewma(
            make_minute_series(spark, [(0, 1.0), (1, None)]), TIMELINE, "x", {"mean": 3}
        ).collect()


def test_grouped_apply_sorts_groups_and_enforces_max_rows(spark, frame):
    df = spark.createDataFrame(frame.dropna()[::-1])
    schema = "series string, x double"

    def get_last_row(group: pd.DataFrame) -> pd.DataFrame:
        return group[["series", "x"]][-1:]

    assert dict(
        grouped_apply(df, ["series"], ["ts"], get_last_row, schema).collect()
    ) == dict(frame.dropna().groupby("series")["x"].last())
    with pytest.raises(PySparkException, match="more than 100 rows"):
        grouped_apply(
            df, ["series"], ["ts"], get_last_row, schema, max_rows=100
        ).collect()


def test_daily_features_apply_window_group_limit_before_shuffle(spark, tiny_data):
    assert "row_number(), 5, Partial" in get_physical_plan(
        price_daily_features(spark, tiny_data)
    )
