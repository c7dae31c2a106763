"""Test that large bar tables are read into size-bounded partitions, colocated by symbol and day."""

from pyspark.sql.functions import lit, spark_partition_id

from featureloom import runtime
from featureloom.plans.prices.deliveries import BAR_COLUMNS, merge_bars, trading_table
from featureloom.sources.outputs import Outputs
from tests.support import collect_sorted_rows


def test_read_by_day_splits_only_oversized_days_across_partitions(
    spark, tmp_path, as_if_large
):
    def make_bars(start, stop, revision):
        return spark.range(start, stop).selectExpr(
            "IF(id < 900, 'busy', string(id % 40)) AS symbol",
            "timestamp_seconds(1614614400 + id) AS bar_ts",
            f"{revision}L AS bar_id",
            f"double(id + {revision}) AS close_price",
            "1D AS volume",
        )

    table = trading_table(Outputs.of(spark, tmp_path), "bars", BAR_COLUMNS)
    affected_partitions = merge_bars(table, make_bars(0, 1800, 1))
    merge_bars(table, make_bars(890, 910, 2))
    table.append(table.read().where("close_price < 4"), lit(3), deleted=True)

    bars = table.read_by_day(affected_partitions)
    assert collect_sorted_rows(bars) == collect_sorted_rows(
        table.read(affected_partitions)
    )
    assignments = bars.select("symbol", spark_partition_id().alias("task")).toPandas()
    partitions_per_symbol = assignments.groupby("symbol")["task"].nunique()
    assert (
        len(assignments) == 1797
        and assignments["task"].value_counts().max() <= 4 * runtime.TASK_ROWS
    )
    assert partitions_per_symbol.pop("busy") > 1 and (partitions_per_symbol == 1).all()
