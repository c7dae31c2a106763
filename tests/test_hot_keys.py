"""Tests that a skewed join key holding a third of the rows is split across tasks."""

from datetime import UTC, datetime, timedelta

import pytest

from featureloom.plans.prices.indicators import (
    price_day_end_labels,
    price_forecast_rmse,
)
from featureloom.sources.tables import PRICE_BARS
from tests.support import configured, get_physical_plan, write_table

# Simulate large tables: disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("job", [price_day_end_labels, price_forecast_rmse])
def test_closing_price_join_splits_skewed_partition(spark, tmp_path, job):
    start_ts = datetime(2021, 6, 1, 14, tzinfo=UTC)
    bars = [
        (
            n,
            "BUSY" if n % 3 == 0 else f"S{n % 200}",
            start_ts + timedelta(seconds=n),
            1.0 + n,
            1.0,
        )
        for n in range(9000)
    ]
    bars.append((9000, "BUSY", start_ts - timedelta(days=7), 1.0, 1.0))
    with configured(spark, LARGE_TABLE_CONF):
        result = job(spark, write_table(tmp_path, PRICE_BARS, bars))
        assert result.collect() and "skew=true" in get_physical_plan(result)
