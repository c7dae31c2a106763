"""Tests for suffix arrays and substring deduplication against naive implementations. All texts are synthetic."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.llm import suffix_dedup
from featureloom.llm.external_memory import RadixQueue, SpillWorkspace
from featureloom.llm.induced_sorting import sorted_suffixes
from featureloom.llm.queries import repeated_passages
from featureloom.llm.sql import REPEATED_PASSAGES
from featureloom.llm.suffix_dedup import deduplicate_substrings
from tests.llm.support import documents
from tests.support import assert_matches_sql


def reference_dedup(rows, length):
    """Compute each row's id, byte count, removed spans and kept bytes by tracking every window's first occurrence."""
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        content = (text or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if first_seen.setdefault(
                content[start : start + length], (doc_id, start)
            ) != (doc_id, start):
                mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        results.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(byte for byte, removed in zip(content, mask) if not removed),
            )
        )
    return Counter(results)


def run_suffix_dedup(spark, rows, length, **settings):
    deduped = deduplicate_substrings(
        documents(spark, rows), min_length=length, **settings
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped
    )


def test_radix_queue_preserves_order_across_spills_and_splits_and_cleans_up_files(
    tmp_path,
):
    rows = np.column_stack(
        [np.random.default_rng(0).integers(0, 100, 5000) ** 2 // 100, np.arange(5000)]
    )
    with SpillWorkspace(tmp_path.as_uri(), 4096) as workspace:
        queue = RadixQueue(np.array([*range(10), *range(10, 101, 3)]), workspace)
        for block in np.split(rows, 50):
            queue.push(block)
        queue.push(np.array([[0, -1]]), ahead=True)
        assert np.concatenate(list(queue.drain())).tolist() == sorted(
            [[0, -1], *rows.tolist()]
        )
        assert workspace.files_written > 15 and not list(tmp_path.glob("*/*"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("memory_bytes", [1000, 4000, 1 << 20])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory_bytes):
    rng = random.Random(memory_bytes)
    fibonacci = [b"b", b"a"]
    while len(fibonacci) < 14:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    units = [
        bytes(rng.choices(b"\0ab\xff"[: rng.randint(1, 4)], k=rng.randint(1, 50)))
        for _ in range(25)
    ]
    repetitive = [
        b"".join(unit[rng.choice([0, 0, 1, 5]) :] for _ in range(4)) for unit in units
    ]
    for text in (
        b"",
        b"a",
        b"a" * 70,
        bytes(range(256)),
        bytes(range(256))[::-1],
        fibonacci[-1],
        *repetitive,
    ):
        max_lcp = rng.choice([1, 3, 20, 300])
        with SpillWorkspace(tmp_path.as_uri(), memory_bytes) as workspace:
            blocks = sorted_suffixes(
                np.frombuffer(text + bytes(max_lcp - 1), np.uint8),
                256,
                max_lcp,
                workspace,
            )
            actual = [pair for block in blocks for pair in zip(*block)]
        order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
        lcps = [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in zip([len(text), *order], order)
        ]
        assert actual == [(pos, min(lcp, max_lcp)) for pos, lcp in zip(order, lcps)]


def test_sort_peak_memory_stays_bounded_when_shard_far_exceeds_budget(tmp_path):
    def measure_peak_memory(size):
        text = np.tile(np.random.default_rng(0).integers(0, 6, size // 2, np.uint8), 2)
        tracemalloc.start()
        with SpillWorkspace(tmp_path.as_uri(), 1 << 19) as workspace:
            blocks = sorted_suffixes(
                workspace.array([text, np.zeros(29)], np.uint8), 6, 30, workspace
            )
            assert sum(int((lcps == 30).sum()) for _, lcps in blocks) == size // 2 - 29
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    # Without spilling, the tuples for the larger text would take 13 MB.
    assert measure_peak_memory(400_000) < min(2 * measure_peak_memory(100_000), 5 << 20)


@pytest.mark.parametrize(
    ("length", "settings"),
    [(1, {"crowd": 64}), (12, {"crowd": 8, "memory_bytes": 1 << 16})],
)
def test_dedup_matches_reference(spark, length, settings):
    rng = random.Random(length)
    parts = [
        "".join(rng.choices("abé🙂 ", k=rng.randint(1, 30))) for _ in range(25)
    ] + ["a" * 13, "ab" * 40]
    rows = [
        (n * 7 % 150, "".join(rng.choices(parts, k=rng.randint(0, 6))))
        for n in range(150)
    ]
    assert run_suffix_dedup(spark, rows, length, **settings) == reference_dedup(
        rows, length
    )


def test_dedup_handles_edge_case_rows_boundaries_and_multi_chunk_texts(spark):
    rng = random.Random(0)
    first, second, long = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (100, 120, 30_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (None, first),
        (3, first),
        (4, first[:99]),
        (5, second[:60]),
        (6, second[60:]),
        (7, second),
    ]
    rows += [
        (7, second),
        (8, "z" * 100),
        (9, "y" * 101),
        (10, long + long[4000:9000]),
        (11, long[100:] + first + second),
    ]
    rows += [(12, "very long text " * 20_000), (-1, long[8150:8250])]
    assert run_suffix_dedup(spark, rows, 100) == reference_dedup(rows, 100)
    assert not run_suffix_dedup(spark, [], 100)


def test_texts_with_same_id_keep_exactly_one_copy_of_shared_substring(spark):
    actual = run_suffix_dedup(
        spark, [(1, "shared text, one"), (1, "shared text; two")], 11
    )
    assert sorted(spans for _, _, spans, _ in actual) == [(), ((0, 11),)]


def test_frequent_passage_does_not_skew_shards(spark, monkeypatch):
    rng = random.Random(0)
    shard_sizes = []
    original_judged = suffix_dedup._judged

    def record_shard_sizes(passages, *args):
        shard_sizes.append(
            [
                size
                for _, size in passages.groupBy("shard")
                .agg(F.sum(F.length("content")))
                .collect()
            ]
        )
        return original_judged(passages, *args)

    monkeypatch.setattr(suffix_dedup, "_judged", record_shard_sizes)
    passage, *texts = ("".join(rng.choices("abcdefgh ", k=150)) for _ in range(3001))
    rows = [
        (n, text[:70] + passage + text[70:] if n % 3 == 0 else text)
        for n, text in enumerate(texts)
    ]
    assert run_suffix_dedup(spark, rows, 100, crowd=32) == reference_dedup(rows, 100)
    assert max(shard_sizes[0]) < 0.35 * sum(shard_sizes[0])


def test_repeated_passages_matches_sql(spark, tiny_data):
    assert (
        assert_matches_sql(
            repeated_passages(spark, tiny_data), REPEATED_PASSAGES, tiny_data
        )
        > 0
    )
