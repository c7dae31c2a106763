"""Tests that large upserts shuffle once and reads shuffle only the revised series and days."""

from pyspark.sql.functions import col

from featureloom.plans.prices.deliveries import trading_table
from featureloom.sources import revisions
from featureloom.sources.outputs import Outputs


def test_read_deduplicates_only_revised_series(
    spark, tmp_path, as_if_large, monkeypatch
):
    def make_df(start, stop, value):
        day_expr = "date_add(DATE '2021-03-01', int(id % 2)) AS trade_day"
        return spark.range(start, stop).selectExpr(
            "string(id) AS symbol", day_expr, f"{value}L AS value"
        )

    table = trading_table(
        Outputs.of(spark, tmp_path),
        "levels",
        "symbol string, trade_day date, value bigint",
    )
    for updates_df in (
        make_df(0, 1000, 2).union(make_df(0, 500, 1)),
        make_df(990, 2000, 3),
    ):
        table.sized_for(updates_df).upsert(updates_df, "value")
    table.append(
        make_df(0, 5, 4).union(make_df(2000, 2001, 1)).union(make_df(2000, 2001, 3)),
        col("value"),
    )

    input_counts = []
    deduplicate = revisions.latest_versions
    monkeypatch.setattr(
        revisions,
        "latest_versions",
        lambda df, *args: input_counts.append(df.count()) or deduplicate(df, *args),
    )
    actual = sorted((int(row.symbol), row.value) for row in table.read().collect())
    assert actual == [(n, 4 if n < 5 else 2 if n < 990 else 3) for n in range(2001)]
    assert input_counts == [2 * (5 + 10 + 1)]
