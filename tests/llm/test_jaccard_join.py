"""Test the Jaccard join and its connected components against brute force, using synthetic texts with random edits."""

import random
import re
import string
from collections import Counter
from fractions import Fraction

import pytest

from featureloom.llm import jaccard_join
from featureloom.llm.components import connected_components
from featureloom.llm.jaccard_join import jaccard_classes, deduplicate_by_component
from featureloom.llm.queries import similar_documents
from featureloom.llm.sql import SIMILAR_DOCUMENTS
from featureloom.runtime import create_local_df
from tests.llm.support import documents, reference_connected_components
from tests.support import assert_matches_sql, collect_sorted_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def assert_matches_brute_force(spark, rows, n, threshold, **options):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, n) for _, text in rows]
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_linked(a, b):
        return shingle_sets[a] and denominator * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= numerator * len(shingle_sets[a] | shingle_sets[b])

    expected = [
        (doc_id, len(shingle_set), *component_info[::-1])
        for doc_id, shingle_set, component_info in zip(
            ids, shingle_sets, reference_connected_components(ids, is_linked)
        )
    ]
    components_df = jaccard_classes(
        documents(spark, rows), n=n, threshold=float(threshold), **options
    )
    n_columns = 4 if options.get("count_links", True) else 3
    assert Counter(collect_sorted_rows(components_df.drop("node"))) == Counter(
        row[:n_columns] for row in expected
    )
    return components_df


def make_near_duplicate_texts():
    """Generate text clusters by small edits. A third of the texts are in one cluster, and many share a passage."""
    rng = random.Random(0)
    words = [f"w{index}" for index in range(150)]
    passage, texts = rng.choices(words, k=25), []
    for size in [200, 40, 20, *[4] * 85]:
        cluster = [
            rng.choices(words, k=rng.randrange(1, 90)) + passage * (rng.random() < 0.4)
        ]
        while len(cluster) < size:
            text = list(rng.choice(cluster[:6]))
            start = rng.randrange(len(text) + 1)
            text[start : start + rng.randrange(3)] = rng.choices(
                words, k=rng.randrange(3)
            )
            cluster.append(text)
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("n", "threshold", "limits"),
    [
        (5, "0.8", {"block_load": 9000, "count_links": False}),
        (3, "0.9", {"block_load": 9000, "chunk_bytes": 10_000}),
        (1, "0.45", {"block_load": 30_000}),
    ],
)
def test_links_and_components_match_brute_force(spark, n, threshold, limits):
    assert_matches_brute_force(
        spark, make_near_duplicate_texts(), n, threshold, **limits
    )


def test_tile_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    def tiles_spy(visits, block_load):
        visit_counts.append(visits.count())
        return original_tiles(visits, block_load)

    original_tiles = jaccard_join._tiles
    visit_counts = []
    common_prefix = " ".join(map(str, range(100)))
    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    cluster_df = documents(
        spark, [(n, f"{common_prefix} copy{n}") for n in range(2000)]
    )
    assert set(
        collect_sorted_rows(
            jaccard_classes(cluster_df, count_links=False, block_load=22_500),
            "component_id",
        )
    ) == {(0,)}
    assert visit_counts == [100, 0]


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    def make_number_text(length, start=0):
        return " ".join(map(str, range(start, start + length)))

    texts = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "one ",
        "one two",
        "É",
        "é",
        "a\xa0b c",
        "a b c",
        "A\vb\fC",
    ]
    texts += [
        make_number_text(12),
        make_number_text(11),
        make_number_text(11, 100),
        make_number_text(10, 100),
        make_number_text(200_000, 1000),
        make_number_text(199_000, 1500),
    ]
    rows = [
        *enumerate(texts),
        (4, "One"),
        (6, "same id, other text"),
        (None, "one two"),
        (None, "no id"),
    ]
    components_df = assert_matches_brute_force(spark, rows, 3, "0.9")

    deduplicated_df = deduplicate_by_component(documents(spark, rows), components_df)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        1,
        2,
        3,
        4,
        6,
        6,
        7,
        8,
        9,
        10,
        12,
        14,
        15,
        16,
    ]
    assert deduplicated_df.columns == documents(spark, rows).columns
    assert jaccard_classes(documents(spark, [])).count() == 0


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = [
        *((n, n + 1) for n in range(299)),
        *((1000, n) for n in range(1001, 1200)),
        (5000, 5000),
    ]
    labels = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert (
        sorted(Counter(labels.values()).values()) == [200, 300]
        and len({labels[n] for n in range(300)}) == 1
    )


def test_similar_documents_matches_sql(spark, data):
    assert (
        assert_matches_sql(similar_documents(spark, data), SIMILAR_DOCUMENTS, data) > 0
    )


def test_visit_count_is_bounded_for_small_components_sharing_boilerplate(
    spark, monkeypatch
):
    boilerplate = " ".join(f"b{n}" for n in range(100))
    visit_counts = []
    original_tiles = jaccard_join._tiles
    rows = [
        (n, f"{boilerplate} {' '.join(f'p{n // 2}w{i}' for i in range(9))} end{n}")
        for n in range(160)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda visits, block_load: visit_counts.append(visits.count())
        or original_tiles(visits, block_load),
    )
    for count_links in (True, False):
        assert_matches_brute_force(
            spark, rows, 3, "0.9", block_load=40_000, count_links=count_links
        )
    assert sum(visit_counts[1:]) <= 2 * visit_counts[0] and len(visit_counts) == 3
