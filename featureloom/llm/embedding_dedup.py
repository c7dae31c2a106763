"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash rotates a vector with three rounds of random sign flips and fast Hadamard transforms, then returns
the nearest signed axis. A table's bucket key combines several such axes. A vector is assigned to its nearest
(primary) bucket and also probes the next nearest. Two vectors are candidates if one probes or shares the
other's primary bucket. Cosine similarity is verified only in the first table where they collide, so each link
counts once. Candidate generation uses only bucket keys; a vector is shuffled only to tiles where it has a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from featureloom.functions.arrays import flatten_list_column, matrix_to_list_column
from featureloom.functions.draws import splitmix64
from featureloom.functions.values import named
from featureloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_row_indices,
    find_group_boundaries,
    rebatch_by_key,
)
from featureloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    node_aggregates,
    hash_to_node_id,
    summarize_links,
)
from featureloom.llm.shards import hash_to_shard
from featureloom.llm.vectors import (
    split_by_dimension,
    is_finite_nonzero,
    downcast_vectors,
    row_norms,
    vector_matrix,
)
from featureloom.runtime import materialize

ROTATION_ROUNDS = 3
# Short vectors are zero-padded to this length because rotations in fewer dimensions aren't random enough.
MIN_WIDTH = 64
# Buckets per vector in each table, chosen so that unrelated vectors rarely collide.
BUCKETS_PER_VECTOR = 32
# Number of random pairs at the threshold used to estimate a single table's collision probability.
SIMULATION_PAIRS = 2000
# Approximate shuffle bytes per bucket probe and per vector element.
PROBE_BYTES, VALUE_BYTES = 32, 8

TILE = ("bucket", "tile")
ROLES = ("is_guest", "is_host")

# Each step of the fast transform uses this matrix to combine up to eight coordinates.
_BUTTERFLY = reduce(np.kron, [np.int8([[1, 1], [1, -1]])] * 3)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, n_blocks = len(columns), 1
    while n_blocks < width:
        radix = min(len(_BUTTERFLY), width // n_blocks)
        butterfly = (_BUTTERFLY[:radix, :radix] * radix**-0.5).astype(columns.dtype)
        columns = (butterfly @ columns.reshape(n_blocks, radix, -1)).reshape(width, -1)
        n_blocks *= radix
    return columns


def _closest_axes(rows: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` values by magnitude, largest first."""
    magnitudes = np.abs(rows, order="C")
    closest = np.empty((len(rows), k), np.intp)
    for rank in range(k):
        closest[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[np.arange(len(rows)), closest[:, rank]] = -1
    return closest


def _padded_width(dim: int) -> int:
    return max(MIN_WIDTH, 1 << (dim - 1).bit_length())


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` hash tables, ``axes`` signed axes per bucket key, and ``probes`` probes per table."""

    axes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        n_rows: int,
        dim: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeHash:
        """Enough buckets for ``rows`` vectors, and enough tables to find a pair at the threshold with ``recall``.

        One more axis needs more tables, but lets fewer unrelated vectors meet. It is taken if that shuffles less.
        """
        min_axes = math.ceil(
            math.log(BUCKETS_PER_VECTOR * n_rows, 2 * _padded_width(dim))
        )
        options = (
            cls(axes, 1, probes, seed)._repeated(dim, threshold, recall)
            for axes in (min_axes, min_axes + 1)
        )
        return min(options, key=lambda option: option._bytes_per_vector(n_rows, dim))

    def _bytes_per_vector(self, n_rows: int, dim: int) -> float:
        """Estimate shuffle bytes per vector. Each false collision sends two vectors to a tile."""
        false_collisions = n_rows / (2 * _padded_width(dim)) ** self.axes
        return (
            self.tables
            * self.probes
            * (PROBE_BYTES + 2 * false_collisions * dim * VALUE_BYTES)
        )

    def _repeated(self, dim: int, threshold: float, recall: float) -> CrossPolytopeHash:
        left, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, SIMULATION_PAIRS, max(dim, 2))
        )
        left /= row_norms(left)[:, None]
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        right = (
            threshold * left
            + math.sqrt(1 - threshold**2) * orthogonal / row_norms(orthogonal)[:, None]
        )
        left_keys = self.buckets(left)[:, 0].T
        right_keys = self.buckets(right)[:, 0].T
        n_missed = np.count_nonzero(
            ~(
                _probes_hit_bucket(left_keys, right_keys)
                | _probes_hit_bucket(right_keys, left_keys)
            )
        )
        return replace(
            self,
            tables=math.ceil(
                math.log(1 - recall, (n_missed + 1) / (SIMULATION_PAIRS + 2))
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). The first probe is the primary bucket."""
        dim = vectors.shape[1]
        columns = np.zeros((_padded_width(dim), len(vectors)), np.float32)
        columns[:dim] = vectors.T
        return np.stack(
            [self._probe(columns, table, dim) for table in range(self.tables)], axis=1
        ).view(np.int64)

    def _probe(self, columns: np.ndarray, table: int, dim: int) -> np.ndarray:
        """Return one table's buckets with the smallest sum of squared gaps between their axes and the nearest axes."""
        width, n = columns.shape
        rng = np.random.default_rng([self.seed, table])
        keys = np.full((n, 1), (dim << 32) + table, np.uint64)
        gaps = np.zeros((n, 1), np.float32)
        for _ in range(self.axes):
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (ROTATION_ROUNDS, width, 1)):
                rotated = hadamard_transform(rotated * signs)
            closest = _closest_axes(rotated.T, self.probes)
            values = np.take_along_axis(rotated.T, closest, axis=1)
            vertices = (2 * closest + (values < 0)).astype(np.uint64)
            keys = (splitmix64(keys)[:, :, None] ^ vertices[:, None, :]).reshape(n, -1)
            gaps = (
                gaps[:, :, None]
                + np.square(np.abs(values[:, :1]) - np.abs(values))[:, None, :]
            ).reshape(n, -1)
            best = np.argsort(gaps, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, axis=1)
            gaps = np.take_along_axis(gaps, best, axis=1)
        return keys


def _probes_hit_bucket(query_keys: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
    """Check whether each query probes its target's primary bucket. The first axis holds one table's probes."""
    return (query_keys == target_keys[0]).any(axis=0)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, probes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find pairs colliding for the first time in a batch of complete tiles, processing same-shape tiles together.

    Yields query row indices per tile, target row indices per tile, and a mask indexed by (tile, query, target).
    """
    boundaries, (keys, lengths), vector_ids = (
        find_group_boundaries(batch, TILE),
        flatten_list_column(batch["keys"]),
        batch["number"].to_numpy(),
    )
    row_to_tile = lengths_to_row_indices(np.diff(boundaries))
    key_offsets = lengths_to_offsets(lengths)
    sides = [
        np.flatnonzero(batch[role].to_numpy(zero_copy_only=False)) for role in ROLES
    ]
    starts = [
        np.searchsorted(row_to_tile[side], np.arange(len(boundaries))) for side in sides
    ]
    sizes = np.column_stack([lengths[boundaries[:-1]], *map(np.diff, starts)])
    shapes, tile_to_shape = np.unique(sizes, axis=0, return_inverse=True)

    for shape_idx in np.flatnonzero(shapes.all(axis=1)):
        (n_keys, *shape), tiles = shapes[shape_idx], np.flatnonzero(
            tile_to_shape == shape_idx
        )
        queries, targets = (
            side[start[tiles, None] + np.arange(n)]
            for side, start, n in zip(sides, starts, shape)
        )
        query = queries[:, :, None]
        target = targets[:, None, :]
        slots = np.arange(n_keys).reshape(-1, probes, 1, 1, 1)
        *earlier_tables, (query_keys, target_keys) = zip(
            keys[key_offsets[query] + slots], keys[key_offsets[target] + slots]
        )
        is_new = (vector_ids[query] < vector_ids[target]) | ~_probes_hit_bucket(
            target_keys, query_keys
        )
        for query_keys, target_keys in earlier_tables:
            is_new &= ~(
                _probes_hit_bucket(query_keys, target_keys)
                | _probes_hit_bucket(target_keys, query_keys)
            )
            if not is_new.any():
                break
        else:
            yield queries, targets, is_new


def _filter_probes_with_candidates(
    batches: Iterator[pa.RecordBatch], probes: int
) -> Iterator[pa.RecordBatch]:
    """Keep only tile assignments where the vector collides with another vector for the first time."""
    for batch in rebatch_by_key(batches, TILE):
        has_candidate = np.zeros(len(batch), bool)
        for queries, targets, is_new in _iter_candidate_pairs(batch, probes):
            has_candidate[queries[is_new.any(axis=2)]] = has_candidate[
                targets[is_new.any(axis=1)]
            ] = True
        yield batch.drop_columns("keys").filter(has_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], probes: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Summaries of the candidates whose cosine reaches the threshold."""
    for rows in (
        rows
        for batch in rebatch_by_key(batches, TILE)
        for rows in split_by_dimension(batch)
    ):
        vectors, edges = vector_matrix(rows["vector"]), []
        norms = row_norms(vectors)
        for queries, targets, is_new in _iter_candidate_pairs(rows, probes):
            cosines = (
                vectors[queries]
                @ vectors[targets].mT
                / (norms[queries][:, :, None] * norms[targets][:, None, :])
            )
            tile, query, target = np.nonzero(is_new & (cosines >= threshold))
            edges.append((queries[tile, query], targets[tile, target]))
        if edges:
            yield summarize_links(rows, *map(np.concatenate, zip(*edges)))


def _join_and_sort_by_tile(
    assignments: DataFrame, hashed: DataFrame, probes: int
) -> DataFrame:
    """Join tile assignments to their vectors' columns, then repartition and sort by tile.

    Detecting earlier collisions needs only 32-bit hashes of the bucket keys, and no keys from later tables.
    """
    bucket_prefix = F.slice("buckets", 1, ((col("table") + 1) * probes).cast("int"))
    joined = assignments.join(hashed, "number").withColumn(
        "keys", transform(bucket_prefix, lambda key: F.hash(key))
    )
    return joined.drop("buckets").repartition(*TILE).sortWithinPartitions(*TILE)


def _tiles(hashed: DataFrame, lsh: CrossPolytopeHash, block_rows: int) -> DataFrame:
    """Assign vectors to tiles using only their bucket keys, skipping buckets with no candidate pairs.

    Vectors that probe a bucket are its queries (``is_guest``), and those for which it is primary are also its
    targets (``is_host``). Both sides are split into blocks of about ``block_rows``; a tile pairs one block of each.
    """
    probe_rows = hashed.select("number", posexplode("buckets").alias("slot", "bucket"))
    probe_rows = probe_rows.withColumn("at_home", col("slot") % lsh.probes == 0)
    bucket_sizes = probe_rows.groupBy("bucket").agg(
        count("*").alias("guests"), count_if("at_home").alias("hosts")
    )
    probe_rows = probe_rows.join(
        materialize(bucket_sizes.where("guests > 1 AND hosts > 0")), "bucket"
    )

    height, width = (
        ceil(col(count_col) / block_rows) for count_col in ("guests", "hosts")
    )
    row = hash_to_shard(height, "number")
    column = hash_to_shard(width, "number")
    query_tiles = sequence(row * width, (row + 1) * width - 1)
    target_tiles = when(
        col("at_home"), sequence(column, height * width - 1, width)
    ).otherwise(query_tiles)
    return probe_rows.withColumn(
        "tile", explode(array_union(query_tiles, target_tiles))
    ).select(
        "number",
        "bucket",
        "tile",
        floor(col("slot") / lsh.probes).alias("table"),
        (floor(col("tile") / width) == row).alias("is_guest"),
        (col("at_home") & (col("tile") % width == column)).alias("is_host"),
    )


def _hash_nodes(nodes: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    def with_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_by_dimension(batch):
                buckets = lsh.buckets(vector_matrix(rows["vector"]))
                yield rows.append_column(
                    "buckets", matrix_to_list_column(buckets.reshape(len(rows), -1))
                )

    nodes = nodes.select("node", "copies", "vector")
    hashed = nodes.mapInArrow(
        with_buckets, nodes.withColumn("buckets", lit(None).cast("array<long>")).schema
    )
    return materialize(hashed.withColumn("number", monotonically_increasing_id()))


def embedding_classes(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 4,
    block_rows: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``threshold`` and keep one per component.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.
    Pairs below the threshold are never linked. Pairs exactly at it are found with probability about ``recall``
    at any input size, and more similar pairs with higher probability; identical vectors always link. Large
    buckets are split into tiles of ``block_rows`` by ``block_rows``, and every tile is verified.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Rows with null or duplicate ids still count, so duplicate rows
    link to each other. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < probes <= MIN_WIDTH):
        raise ValueError(
            f"threshold and recall must lie between 0 and 1, and probes from 1 to {MIN_WIDTH}"
        )
    vector = named(vector_col).cast("array<double>")
    node = hash_to_node_id(coalesce(vector.cast("string"), lit("")))
    rows = materialize(
        embeddings.select(
            named(id_col).alias("id"), node.alias("node"), vector.alias("vector")
        )
    )
    aggregates = *node_aggregates(), first("vector").alias("vector")
    nodes = materialize(
        downcast_vectors(rows)
        .where(is_finite_nonzero(col("vector")))
        .groupBy("node")
        .agg(*aggregates)
    )

    dim_counts = nodes.groupBy(size("vector").alias("length")).count()
    n_rows, dim = dim_counts.agg(F.max(struct("count", "length"))).first()[0] or (1, 1)
    lsh = CrossPolytopeHash.tuned(n_rows, dim, threshold, recall, probes, seed)
    hashed = _hash_nodes(nodes, lsh)

    assignments = _tiles(hashed, lsh, block_rows)
    keyed = _join_and_sort_by_tile(
        assignments, hashed.select("number", "buckets"), probes
    )
    candidates = keyed.mapInArrow(
        partial(_filter_probes_with_candidates, probes=probes), assignments.schema
    )
    verify = partial(_verify_candidates, probes=probes, threshold=threshold)
    summaries = _join_and_sort_by_tile(candidates, hashed, probes).mapInArrow(
        verify, LINK_SUMMARY_SCHEMA
    )
    components = assign_components(rows.drop("vector"), nodes.drop("vector"), summaries)
    is_representative = col("id").eqNullSafe(col("component_id"))
    return components.select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )
