"""Tests that workers read blocks from memory-mapped files when possible and fall back to the cache otherwise."""

from pathlib import Path

import numpy as np
import pytest

from featureloom.learning.blocks import packed
from featureloom.sources.scratch import ScratchSpace


@pytest.mark.parametrize("is_mounted", [True, False])
def test_mapped_and_cached_blocks_give_same_sums_and_clean_up_files(
    spark, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(ScratchSpace, "mounted_folder", lambda _: None)
    with packed(spark.range(1_000).toDF("ticket"), 20) as blocks:
        block_records = blocks.frame.collect()
        assert [(bool(row.file), bool(row.payload)) for row in block_records] == [
            (is_mounted, not is_mounted)
        ] * 20
        sums = blocks.total(
            lambda partition: (
                (block.shard, np.sum(block.rows["ticket"].to_numpy()))
                for block in partition
            )
        )
    assert sums == {shard: sum(range(shard, 1_000, 20)) for shard in range(20)}
    assert not any(Path(row.file).exists() for row in block_records if row.file)
