"""Tests for executor memory usage in the corpus stages. All sets and texts are synthetic."""

import re
import subprocess
import sys
import tracemalloc
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa

import corpus_pipeline
from featureloom.llm.batches import pack_rows
from featureloom.llm.jaccard_join import OrderedSets

TRIM_MEMORY_SCRIPT = """
from featureloom.runtime import trim_memory
held = [bytearray(1 << 15) for _ in range(4096)][::64]
print(open("/proc/self/status").read())
trim_memory()
print(open("/proc/self/status").read())
"""


def test_near_duplicate_tile_uses_bounded_memory_per_pair():
    n_sets = 1500
    size = 100
    threshold = Fraction(4, 5)
    tokens = np.tile(np.arange(size, dtype=np.uint64), n_sets)
    sizes = np.full(n_sets, size)
    sets = OrderedSets.of(
        pa.record_batch({"n_shingles": sizes + 1, "tokens": pack_rows(tokens, sizes)}),
        threshold,
    )
    tracemalloc.start()
    x, y = sets.links(*sets.candidates(np.arange(n_sets) < 500, False), threshold)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(x * 500 + y, np.arange(500 * 500, n_sets * 500))
    assert peak < 50 * len(x)


def test_trim_memory_releases_free_memory_from_fragmented_heap():
    command = [sys.executable, "-c", TRIM_MEMORY_SCRIPT]
    output = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    rss_before, rss_after = map(int, re.findall(r"RssAnon:\s+(\d+) kB", output))
    assert rss_before - rss_after > 100_000


def test_stage_releases_memory_before_materializing_output(spark, monkeypatch):
    events = []
    monkeypatch.setattr(
        corpus_pipeline, "trim_workers", lambda _: events.append("released")
    )
    stage = corpus_pipeline.stage(
        lambda spark, docs, data: events.append("prepared") or docs
    )
    assert stage(spark, spark.range(3), None).count() == 3
    assert events == ["released", "prepared", "released"]
