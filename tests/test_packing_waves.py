"""Test that widened rows are packed into blocks using several small shuffles."""

import numpy as np
from pyspark.sql.functions import col

from featureloom.learning import blocks
from featureloom.learning.blocks import PACKING_WAVES, packed


def test_packing_limits_shuffle_size_and_preserves_block_contents(spark, monkeypatch):
    def widen(shuffled_df):
        shuffle_sizes.append(shuffled_df.count())
        return shuffled_df.withColumn("twice", 2 * col("ticket"))

    shuffle_sizes = []
    n_blocks = 2 * PACKING_WAVES - 1
    monkeypatch.setattr(blocks, "cores", lambda _: 2)
    with packed(
        spark.range(10 * n_blocks).toDF("ticket"), n_blocks, widen=widen
    ) as block_store:
        actual = block_store.total(
            lambda partition: (
                (block.shard, np.array(block.rows["twice"])) for block in partition
            )
        )
    assert shuffle_sizes == [20] * (PACKING_WAVES - 1) + [10]
    expected = {
        shard: list(range(2 * shard, 20 * n_blocks, 2 * n_blocks))
        for shard in range(n_blocks)
    }
    assert {shard: values.tolist() for shard, values in actual.items()} == expected
