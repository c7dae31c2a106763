"""Exact nearest neighbour search by cosine similarity, using a block matrix join on int8-quantized vectors.

Each task compares a block of queries with a block of candidates. Dot products of their int8 codes estimate
every similarity within a guaranteed error bound. Only candidates whose upper bound reaches a query's k-th best
lower bound are rescored in double precision, and a heap per query tracks the top k across tiles.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, floor, lit, sequence

from featureloom.functions.values import named
from featureloom.llm.shards import group_by_shard, hash_to_shard, compute_num_shards
from featureloom.llm.vectors import (
    split_by_dimension,
    is_finite_nonzero,
    downcast_vectors,
    row_norms,
    vector_matrix,
)
from featureloom.operators.ordering import top_k_per_group
from featureloom.runtime import cores, materialize

TILE_QUERIES, TILE_CANDIDATES = 512, 4096
# Number of int8 products that float32 can sum without rounding error.
MAX_EXACT_TERMS = 1024
# Margin added to every error bound to cover floating-point rounding.
ROUNDING_TOLERANCE = 1e-5
# Maximum number of vector elements gathered per rescoring batch.
RESCORE_BATCH_VALUES = 2 << 20
# Maximum number of candidate blocks whose top-k results are merged in one task before the final merge.
MAX_BLOCKS_PER_MERGE = 1024


@dataclass(frozen=True)
class QuantizedVectors:
    """Vectors with int8 codes, where ``codes * scales`` approximates the unit vectors with L2 error ``errors``."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize vectors to int8 with a per-row scale."""
        norms = row_norms(vectors)
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            vectors,
            norms,
            codes,
            scales,
            row_norms(unit_vectors - codes * scales[:, None]).astype(np.float32),
        )

    def bounds(self, other: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's cosine similarity, using the Cauchy-Schwarz inequality."""
        dot_products = sum(
            self.codes[:, dims].astype(np.float32)
            @ other.codes[:, dims].astype(np.float32).T
            for dims in _steps(self.codes.shape[1], MAX_EXACT_TERMS)
        )
        estimate = dot_products * np.outer(self.scales, other.scales)
        error = np.outer(1 + self.errors, 1 + other.errors) - np.float32(
            1 - ROUNDING_TOLERANCE
        )
        return estimate - error, estimate + error

    def cosines(
        self, other: QuantizedVectors, indices: np.ndarray, other_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact cosine similarities for the given index pairs. Equal vectors score the same at any position."""
        dot_products = np.empty(len(indices))
        for batch in _steps(
            len(indices), max(1, RESCORE_BATCH_VALUES // self.vectors.shape[1])
        ):
            dot_products[batch] = (
                self.vectors[indices[batch]] * other.vectors[other_indices[batch]]
            ).sum(axis=1)
        return dot_products / (self.norms[indices] * other.norms[other_indices])


def _steps(size: int, step: int) -> list[slice]:
    return [slice(start, min(start + step, size)) for start in range(0, size, step)]


def _prune_candidate_pairs(
    queries: QuantizedVectors,
    candidates: QuantizedVectors,
    self_indices: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple:
    """Return the pairs in a tile that could be in a query's top k, excluding the self-match columns in ``self_indices``."""
    lower, upper = queries.bounds(candidates)
    self_match_rows = np.flatnonzero(
        (self_indices >= 0) & (self_indices < lower.shape[1])
    )
    lower[self_match_rows, self_indices[self_match_rows]] = -np.inf
    # Once every heap is full, its minimum prunes about as well as the tile's k-th lower bound, at no extra cost.
    if lower.shape[1] >= k and np.isinf(thresholds).any():
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    keep_mask = upper >= thresholds[:, None]
    keep_mask[self_match_rows, self_indices[self_match_rows]] = False
    return np.nonzero(keep_mask)


def find_top_k_matches(
    queries: np.ndarray, candidates: np.ndarray, self_indices: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """Return ``(query index, candidate index, cosine similarity)`` for each query's top ``k`` candidates.

    Each query's self-match in ``self_indices`` is excluded. Ties go to the lower candidate index.
    """
    candidate_tiles = [
        (chunk.start, QuantizedVectors.of(candidates[chunk]))
        for chunk in _steps(len(candidates), TILE_CANDIDATES)
    ]
    matches = []
    for chunk in _steps(len(queries), TILE_QUERIES):
        query_tile, heaps = QuantizedVectors.of(queries[chunk]), [
            [] for _ in range(chunk.start, chunk.stop)
        ]
        for offset, candidate_tile in candidate_tiles:
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
            )
            rows, columns = _prune_candidate_pairs(
                query_tile, candidate_tile, self_indices[chunk] - offset, thresholds, k
            )
            scores = query_tile.cosines(candidate_tile, rows, columns)
            top_k_indices = np.lexsort((columns, -scores, rows))[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            ]
            for row, column, score in zip(
                *(values[top_k_indices].tolist() for values in (rows, columns, scores))
            ):
                push = heapq.heappushpop if len(heaps[row]) == k else heapq.heappush
                push(heaps[row], (score, -(offset + column)))
        matches += [
            (query_idx, -neg_idx, score)
            for query_idx, heap in enumerate(heaps, chunk.start)
            for score, neg_idx in heap
        ]
    return matches


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        named(id_col).cast("long").alias("id"),
        named(vector_col).cast("array<double>").alias("vector"),
    )
    valid_df = df.where(col("id").isNotNull() & is_finite_nonzero(col("vector")))
    return downcast_vectors(
        materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))
    )


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    *,
    block_values: int = 1 << 22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find up to ``k`` nearest candidates per query by cosine similarity, excluding any with the query's own ID.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity in double precision.
    Pruning never drops a true neighbour, so recall is 1. Ties go to the smaller ID. Both inputs are partitioned
    into blocks of up to about ``block_values`` vector elements, and neither is broadcast. Each row is shuffled
    once per block of the other input, so larger blocks use more memory but shuffle less data.

    Rows are dropped if the ID is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite value. Rows are deduplicated by ID, keeping the lexicographically smallest vector. Vectors of
    different dimensions never match. Other columns are ignored, and the result is empty if either input is.
    """
    queries_df, candidates_df = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries_df, candidates_df)
    )
    n_query_blocks, n_candidate_blocks = (
        compute_num_shards(df.agg(F.sum(F.size("vector"))).first()[0], block_values)
        for df in (queries_df, candidates_df)
    )
    n_candidate_blocks = max(
        n_candidate_blocks,
        compute_num_shards(cores(candidates_df.sparkSession), n_query_blocks),
    )

    def replicate_to_cells(df: DataFrame, cells: Column) -> DataFrame:
        return df.withColumns(
            {"is_query": lit(df is queries_df), "cell": explode(cells)}
        )

    query_block = hash_to_shard(n_query_blocks, "id")
    candidate_block = hash_to_shard(n_candidate_blocks, "id")
    replicated_df = replicate_to_cells(
        queries_df,
        sequence(
            query_block * n_candidate_blocks, (query_block + 1) * n_candidate_blocks - 1
        ),
    )
    replicated_df = replicated_df.union(
        replicate_to_cells(
            candidates_df,
            sequence(
                candidate_block,
                lit(n_query_blocks * n_candidate_blocks - 1),
                lit(n_candidate_blocks),
            ),
        )
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        results = []
        for rows in split_by_dimension(cell.sort_by("id")):
            queries = rows.filter(rows["is_query"])
            candidates = rows.filter(pc.invert(rows["is_query"]))
            if len(queries) and len(candidates):
                self_indices = (
                    pc.index_in(queries["id"], candidates["id"])
                    .fill_null(-1)
                    .to_numpy()
                )
                matches = find_top_k_matches(
                    vector_matrix(queries["vector"]),
                    vector_matrix(candidates["vector"]),
                    self_indices,
                    k,
                )
                query_ids, candidate_ids = (
                    queries["id"].to_pylist(),
                    candidates["id"].to_pylist(),
                )
                results += [
                    {
                        "query_id": query_ids[q],
                        "vec_id": candidate_ids[c],
                        "score": score,
                    }
                    for q, c, score in matches
                ]
        return pa.Table.from_pylist(
            results,
            pa.schema({"query_id": "int64", "vec_id": "int64", "score": "float64"}),
        )

    matches_df = group_by_shard(
        replicated_df, "cell", n_query_blocks * n_candidate_blocks
    ).applyInArrow(search_cell, "query_id long, vec_id long, score double")
    merge_group = floor(
        hash_to_shard(n_candidate_blocks, "vec_id") / MAX_BLOCKS_PER_MERGE
    )
    top_k_df = top_k_per_group(
        matches_df, ["query_id"], [desc("score"), asc("vec_id")], k, merge_group
    )
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")
