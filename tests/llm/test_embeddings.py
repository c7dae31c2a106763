"""Test embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm.batches import iter_key_groups, rebatch_by_key
from featureloom.llm.embedding_dedup import (
    CrossPolytopeHash,
    embedding_classes,
    hadamard_transform,
)
from featureloom.llm.neighbours import (
    QuantizedVectors,
    find_top_k_matches,
    nearest_neighbours,
)
from featureloom.llm.queries import embedding_duplicates, nearest_embeddings
from featureloom.llm.sql import NEAREST_EMBEDDINGS
from featureloom.llm.tables import EMBEDDINGS
from tests.llm.support import reference_connected_components, table
from tests.support import assert_matches_sql, collect_sorted_rows, write_table

DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [-float("inf"), 1.0],
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(vectors, cosines, rng):
    """Sample a random unit vector with the given cosine similarity to each input vector."""
    vectors, orthogonal = l2_normalize(vectors), rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize("doublings", [1, 3, 4, 6, 8])
def test_fast_transform_matches_hadamard_matrix(doublings):
    base_matrix = np.array([[1, 1], [1, -1]]) / 2**0.5
    np.testing.assert_allclose(
        hadamard_transform(np.eye(2**doublings)),
        reduce(np.kron, [base_matrix] * doublings),
    )


@pytest.mark.parametrize(("rows", "length"), [(100, 3), (10**6, 64), (10**10, 100)])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    rows, length
):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeHash.tuned(rows, length, 0.95, 0.999, 4, 0)
    vectors = rng.normal(size=(500, length))

    def collision_rate(cosine):
        left = lsh.buckets(vectors)
        right = lsh.buckets(sample_vectors_at_cosine(vectors, cosine, rng))
        return (
            ((left == right[:, :, :1]) | (right == left[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.95) > 0.99 and collision_rate(0.0) < 0.01


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 5, 100])
def test_key_groups_are_preserved_across_batch_boundaries(batch_rows):
    tiles = [[0], [1] * 7, [2, 2], [3], [4], [5] * 3]
    batches = pa.table({"tile": sum(tiles, [])}).to_batches(batch_rows)
    assert [
        group["tile"].to_pylist() for group in iter_key_groups(batches, ["tile"])
    ] == tiles
    assert max(map(len, rebatch_by_key(batches, ["tile"]))) < batch_rows + 7
    assert not list(rebatch_by_key([], ["tile"]))


def test_components_match_brute_force_with_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(200, 48))
    cluster = sample_vectors_at_cosine(
        np.tile(originals[0], (200, 1)), rng.uniform(0.96, 1, (200, 1)), rng
    )
    vectors = np.vstack(
        [
            originals,
            3
            * sample_vectors_at_cosine(
                originals, rng.uniform(0.93, 0.97, (200, 1)), rng
            ),
            cluster,
            cluster[:9],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id) in zip(
            ids, reference_connected_components(ids, adjacency.item)
        )
    ]
    components_df = embedding_classes(
        table(spark, zip(ids, vectors.tolist()), EMBEDDINGS.columns),
        recall=1 - 1e-9,
        block_rows=64,
    )
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(100, 64))
    vectors = (
        np.vstack([originals, sample_vectors_at_cosine(originals, 0.95, rng)])
        .astype(np.float32)
        .astype(np.float64)
    )
    is_linked = (l2_normalize(vectors[:100]) * l2_normalize(vectors[100:])).sum(
        axis=1
    ) >= 0.95
    embeddings_df = table(
        spark,
        enumerate([*vectors.tolist(), *DEGENERATE_VECTORS]),
        "vec_id long, embedding array<float>",
    )
    link_counts = [
        row[1]
        for row in collect_sorted_rows(
            embedding_classes(embeddings_df, recall=1 - 1e-9)
        )
    ]
    assert 0 < is_linked.sum() < 100 and link_counts == [
        *is_linked,
        *is_linked,
        *[0] * len(DEGENERATE_VECTORS),
    ]


def test_degenerate_vectors_form_singleton_components(spark, tmp_path):
    rows = [
        *enumerate(DEGENERATE_VECTORS),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e-300]),
        (None, [2.0, 0.0]),
    ]
    result_df = embedding_duplicates(
        spark, write_table(tmp_path, EMBEDDINGS, [*rows, (12, [1.0, 0.0, 0.0])])
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(DEGENERATE_VECTORS)), 12]
    ]
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        [*singletons, *((vec_id, 3, 10, vec_id == 10) for vec_id in (10, 10, 11, None))]
    )
    assert embedding_classes(table(spark, [], EMBEDDINGS.columns)).count() == 0


@pytest.mark.parametrize("length", [1, 64, 3000])
def test_quantized_dot_products_give_tight_cosine_bounds(length):
    left, right = np.random.default_rng(0).standard_t(5, size=(2, 200, length))
    (lower, upper), exact = (
        QuantizedVectors.of(left).bounds(QuantizedVectors.of(right)),
        l2_normalize(left) @ l2_normalize(right).T,
    )
    assert (
        (lower <= exact).all()
        and (exact <= upper).all()
        and np.median(upper - lower) < 0.1
    )


def test_top_k_is_exact_across_tiles_and_breaks_ties_by_lowest_index():
    candidates = np.random.default_rng(0).normal(size=(9000, 8))
    candidates[::3] = candidates[0]
    scores = np.round(l2_normalize(candidates[:600]) @ l2_normalize(candidates).T, 12)
    np.fill_diagonal(scores, -np.inf)
    matches = sorted(
        find_top_k_matches(candidates[:600], candidates, np.arange(600), 4),
        key=lambda m: (m[0], -m[2], m[1]),
    )
    assert [match[1] for match in matches] == np.argsort(
        -scores, axis=1, kind="stable"
    )[:, :4].ravel().tolist()


def test_nearest_neighbours_are_exact_across_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 16))
    vectors[::3] = vectors[0]
    scores = np.round(l2_normalize(vectors) @ l2_normalize(vectors).T, 12)
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS.columns)
    assert collect_sorted_rows(
        nearest_neighbours(embeddings_df, embeddings_df, 5, block_values=1000)
    ) == [
        (query, rank, neighbour, pytest.approx(scores[query, neighbour], abs=1e-11))
        for query, neighbours in enumerate(top_k.tolist())
        for rank, neighbour in enumerate(neighbours, 1)
    ]


def test_single_precision_queries_do_not_reduce_candidate_precision(spark):
    query = np.array([1.0, 0.5])
    candidates = np.array([[0.1, 0.7], [0.1 + 1e-12, 0.7]])
    input_dfs = (
        table(spark, rows, EMBEDDINGS.columns)
        for rows in ([(9, query.tolist())], enumerate(candidates.tolist()))
    )
    exact = l2_normalize(candidates) @ l2_normalize(query)
    expected = [
        (9, rank, neighbour, pytest.approx(exact[neighbour], abs=1e-15))
        for rank, neighbour in ((1, 1), (2, 0))
    ]
    assert collect_sorted_rows(nearest_neighbours(*input_dfs)) == expected


def test_nearest_neighbours_excludes_invalid_rows(spark):
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [-2.0, 0.0]),
        (11, [5.0, 5.0]),
        (12, [1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = table(
        spark, [*enumerate(DEGENERATE_VECTORS), *valid_vector_rows], EMBEDDINGS.columns
    )
    assert collect_sorted_rows(nearest_neighbours(embeddings_df, embeddings_df, 5)) == [
        (10, 1, 11, -1.0),
        (11, 1, 10, -1.0),
    ]
    empty_df = table(spark, [], EMBEDDINGS.columns)
    assert (
        nearest_neighbours(embeddings_df, empty_df).count()
        == nearest_neighbours(empty_df, embeddings_df).count()
        == 0
    )


def test_nearest_embeddings_matches_sql(spark, data):
    assert (
        assert_matches_sql(
            nearest_embeddings(spark, data), NEAREST_EMBEDDINGS, data, tolerance=1e-14
        )
        > 0
    )
