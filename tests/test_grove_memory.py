"""Tests for per-task memory usage when collecting training rows, using random synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from featureloom.learning.blocks import packed


def test_rows_are_sorted_before_packing_to_avoid_a_copy(spark):
    def add_arrival_order(partitioned_df):
        return partitioned_df.withColumn("arrival", monotonically_increasing_id())

    def count_out_of_order(partition):
        for block in partition:
            out_of_order_counts = [
                (np.diff(block.rows[name].to_numpy()) < 0).sum()
                for name in ("ticket", "arrival")
            ]
            yield 0, np.array([len(block.rows), *out_of_order_counts])

    df = spark.range(3000).withColumn("ticket", F.hash("id").cast("long"))
    with packed(df, 3, widen=add_arrival_order) as blocks:
        assert blocks.total(count_out_of_order)[0].tolist() == [3000, 0, 0]
