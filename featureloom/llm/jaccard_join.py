"""Exact Jaccard similarity self-join on word n-grams, using rarest-first prefix filtering (Xiao et al., 2008).

1. Identical texts are deduplicated into one node. Each shingle's document frequency is counted over all
   nodes, and each node's shingles are sorted in one global order, rarest first.
2. Two sets can only reach the threshold if their *prefixes*, the first few shingles, overlap. A node
   whose prefix holds only shingles unique to it is pruned. The rest are partitioned into bounded-size
   blocks keyed by a prefix shingle, and the blocks are joined on their prefix shingles.
3. Each task takes one *host* block and the *probe* blocks paired with it. It applies the prefix, length,
   positional and suffix filters to their nodes and verifies the remaining candidates. Each node pair belongs
   to one block pair, so it is verified at most once, and node pairs are never materialized as rows.

Counting all links in a cluster of near-duplicates is quadratic in its size. If only the connected components
are needed, every block of a large cluster is first compared with the cluster's heaviest block. Nodes connected
in this pass are never compared with each other again, so the cost is roughly linear in the cluster size.

Shingles are compared by 59-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from featureloom.functions.draws import splitmix64
from featureloom.functions.values import named
from featureloom.llm.batches import (
    WordBatch,
    iter_key_groups,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_rows,
    concat_ranges,
    unpack_rows,
)
from featureloom.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    assign_components,
    node_aggregates,
    hash_to_node_id,
    summarize_links,
)
from featureloom.llm.shards import (
    group_by_shard,
    scratch_tables,
    hash_to_shard,
    compute_num_shards,
)
from featureloom.operators.ordering import union_batches
from featureloom.runtime import cores, materialize_lookup, materialize, trim_workers

# A token is a shingle's global sort key: its frequency class in the high bits, followed by its hash.
CLASS_BITS = 5
HASH_MASK = np.uint64((1 << (64 - CLASS_BITS)) - 1)

# A node's load is its shingle count plus this overhead, which also bounds the number of nodes per block.
NODE_BASE_LOAD = 1024
# Number of hash buckets in which the suffix filter compares the token counts of two sets.
SUFFIX_PARTS = 16
# Maximum number of incidence matrix cells that a task holds in memory at once.
MATRIX_CELLS = 4 << 20
# Number of candidate pairs filtered per batch.
PAIR_BATCH_SIZE = 1 << 15
# Size limit of the per-task cache used to drop duplicate texts.
MAX_SEEN_TEXTS = 500_000


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct ``n``-word shingles, and the count per text."""
    words = WordBatch.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``n`` words still produces a shingle.
    starts = lengths_to_offsets(words.per_text + n - 1)
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_hashes[concat_ranges(starts[:-1], words.per_text)] = words.distinct_hashes()[
        words.codes
    ]
    hashes = np.zeros(len(word_hashes) - n + 1, np.uint64)
    for shift in range(n):
        hashes = splitmix64(hashes ^ word_hashes[shift:][: len(hashes)])

    counts = np.maximum(words.per_text - n + 1, words.per_text > 0)
    for start, count in zip(starts.tolist(), counts.tolist()):
        hashes[start : start + count].sort()
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    doc_indices = lengths_to_row_indices(counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return hashes[is_first], np.bincount(doc_indices[is_first], minlength=len(counts))


def _shared_prefix_lengths(
    sizes: np.ndarray, shared_counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Count the shared shingles in each set's prefix. Shingles unique to the set sort before them."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(shared_counts - min_overlap + 1, 0, shared_counts)


def _drop_seen_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        if len(seen) > MAX_SEEN_TEXTS:
            seen.clear()
        unseen = {
            node: row
            for row, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(unseen)
        yield batch.take(np.fromiter(unseen.values(), np.int64))


def _deduplicate_nodes(rows: pa.Table) -> pa.Table:
    return rows.take(pc.index_in(rows["node"].unique().sort(), rows["node"]))


def _build_ordered_sets(
    texts: DataFrame, n: int, threshold: Fraction, n_chunks: int
) -> DataFrame:
    """Compute each node's ``n_shingles`` and, if it may have a match, its shared ``tokens``, ``prefix`` and ``anchor``.

    Each chunk of texts sends its distinct shingles to the shards that own their hash ranges and receives a
    one-byte frequency class for each. Requests and responses are shuffled as packed arrays, without document
    ids. Requests use 32 bits of each hash; a collision can only overestimate a frequency, so no link is lost.
    """
    n_shards = compute_num_shards(n_chunks, 2)

    def build_frequency_requests(rows: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            shingle_hashes(_deduplicate_nodes(rows)["text"], n)[0], return_counts=True
        )
        shard_ids, lengths = np.unique(
            ((hashes >> 32) * n_shards >> 32).astype(np.int32), return_counts=True
        )
        return pa.table(
            {
                "owner": shard_ids,
                "asker": pa.repeat(rows["chunk"][0], len(shard_ids)),
                "hashes": pack_rows(hashes.astype(np.uint32), lengths),
                "counts": pack_rows(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), lengths
                ),
            }
        )

    def compute_frequency_classes(requests: pa.Table) -> pa.Table:
        hashes, lengths = unpack_rows(requests["hashes"], np.uint32)
        shingle_ids = np.unique(hashes, return_inverse=True)[1]
        frequencies = np.bincount(
            shingle_ids, unpack_rows(requests["counts"], np.uint16)[0]
        )
        classes = np.minimum(np.log2(frequencies), (1 << CLASS_BITS) - 1).astype(
            np.uint8
        )
        return requests.select(["asker", "owner"]).append_column(
            "classes", pack_rows(classes[shingle_ids], lengths)
        )

    def sort_shingles(rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows = _deduplicate_nodes(rows)
        hashes, sizes = shingle_hashes(rows["text"], n)
        classes = unpack_rows(responses.sort_by("owner")["classes"], np.uint8)[0]
        classes = classes[np.unique(hashes, return_inverse=True)[1]]
        doc_indices = lengths_to_row_indices(sizes)
        shared_counts = np.bincount(doc_indices[classes > 0], minlength=len(sizes))
        prefix_lengths = _shared_prefix_lengths(sizes, shared_counts, threshold)
        shared_counts = shared_counts * (prefix_lengths > 0)
        keep_mask = (classes > 0) & (prefix_lengths > 0)[doc_indices]

        tokens = (classes[keep_mask].astype(np.uint64) << (64 - CLASS_BITS)) | (
            hashes[keep_mask] >> CLASS_BITS
        )
        tokens = tokens[np.lexsort((tokens, doc_indices[keep_mask]))]
        prefix = (
            tokens[
                concat_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
            ]
            & HASH_MASK
        ).astype(np.int64)
        prefix = pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths).astype(np.int32), prefix
        )
        return pa.table(
            {
                "node": rows["node"],
                "n_shingles": sizes,
                "tokens": pack_rows(tokens, shared_counts),
                "prefix": prefix,
            }
        )

    with_chunk_id = texts.withColumn("chunk", hash_to_shard(n_chunks, "node"))
    chunked = group_by_shard(
        with_chunk_id.mapInArrow(_drop_seen_nodes, with_chunk_id.schema),
        "chunk",
        n_chunks,
    )
    requests = chunked.applyInArrow(
        build_frequency_requests, "owner int, asker int, hashes binary, counts binary"
    )
    responses = group_by_shard(requests, "owner", n_shards).applyInArrow(
        compute_frequency_classes, "asker int, owner int, classes binary"
    )
    sets = chunked.cogroup(group_by_shard(responses, "asker", n_chunks)).applyInArrow(
        sort_shingles, "node binary, n_shingles long, tokens binary, prefix array<long>"
    )
    return sets.withColumn("anchor", array_min("prefix"))


def _assign_blocks(nodes: DataFrame, block_load: int) -> DataFrame:
    """Add each node's ``block``, a hash partition of its anchor's ``group``. Near-duplicates tend to share an anchor."""
    load = F.sum(col("n_shingles") + NODE_BASE_LOAD)
    groups = materialize(
        nodes.groupBy("anchor").agg(struct(load.alias("load"), "anchor").alias("group"))
    )
    part = hash_to_shard(ceil(col("group.load") / block_load), "node").alias("part")
    return materialize(
        nodes.join(groups, "anchor")
        .withColumn("block", struct("group", part))
        .drop("group")
    )


def _build_postings(sets: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Build an inverted index from each prefix ``token`` and ``group`` to the ``parts`` in which it occurs."""
    block_tokens = (
        sets.select("node", "prefix")
        .join(node_blocks, "node")
        .select(explode("prefix").alias("token"), "block.*")
    )
    return materialize(
        block_tokens.groupBy("token", "group").agg(collect_set("part").alias("parts"))
    )


def _all_block_pairs(postings: DataFrame) -> DataFrame:
    """Pair each ``block`` with itself and every heavier ``host`` that shares a prefix token and isn't connected yet."""
    pairs = postings.join(
        postings.withColumnsRenamed({"group": "host_group", "parts": "host_parts"}),
        "token",
    )
    pairs = pairs.where(
        "`group` < host_group OR `group` = host_group AND `group`.anchor >= 0"
    )
    pairs = pairs.withColumn("part", explode("parts")).withColumn(
        "host_part", explode("host_parts")
    )
    host = struct(col("host_group").alias("group"), col("host_part").alias("part"))
    return (
        pairs.select(struct("group", "part").alias("block"), host.alias("host"))
        .where("block <= host")
        .distinct()
    )


def _skewed_block_pairs(postings: DataFrame, block_load: int) -> DataFrame:
    """Pair each ``block`` with the heaviest ``host`` sharing a prefix token, if the host's group exceeds ``block_load``."""
    last_block = struct("group", array_max("parts").alias("part"))
    skewed_hosts = (
        postings.where(col("group.load") > block_load)
        .groupBy("token")
        .agg(F.max(last_block).alias("host"))
    )
    pairs = postings.join(materialize(skewed_hosts), "token").withColumn(
        "part", explode("parts")
    )
    return materialize(
        pairs.groupBy(struct("group", "part").alias("block")).agg(
            F.max("host").alias("host")
        )
    )


def _tiles(visits: DataFrame, block_load: int) -> DataFrame:
    """Assign blocks to tiles. Each ``host``'s probe blocks are split by load into lanes, with the host replicated to each."""
    load = when(
        col("block") != col("host"), least("block.group.load", lit(block_load))
    ).otherwise(0)
    preceding_load = (
        F.sum(load).over(Window.partitionBy("host").orderBy("block")) - load
    )
    lane = when(
        col("block") != col("host"), floor(preceding_load / (2 * block_load))
    ).otherwise(0)
    return materialize(
        visits.withColumn("lane", lane)
        .withColumn("block", explode(array("block", "host")))
        .distinct()
    )


@dataclass(frozen=True)
class OrderedSets:
    """The shingle sets of one task: their sizes and concatenated shared tokens, with each set's prefix first."""

    sizes: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    shared: np.ndarray
    in_prefix: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, threshold: Fraction) -> OrderedSets:
        """Build the sets from a batch with ``n_shingles`` and ``tokens`` columns."""
        sizes, (tokens, shared_counts) = rows["n_shingles"].to_numpy(), unpack_rows(
            rows["tokens"], np.uint64
        )
        return cls(
            sizes,
            tokens,
            lengths_to_offsets(shared_counts)[:-1],
            shared_counts,
            _shared_prefix_lengths(sizes, shared_counts, threshold),
        )

    def overlaps(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size of each ``left`` set with each ``right`` set over their first ``lengths`` tokens."""

        def gather_tokens(side: np.ndarray) -> np.ndarray:
            return self.tokens[concat_ranges(self.starts[side], lengths[side])]

        vocabulary = pc.unique(gather_tokens(right))
        codes = [
            pc.index_in(gather_tokens(side), vocabulary).fill_null(-1).to_numpy()
            for side in (left, right)
        ]
        is_common = np.bincount(codes[0] + 1, minlength=len(vocabulary) + 1)[1:] > 0
        code_to_column = np.append(
            np.where(is_common, np.cumsum(is_common) - 1, -1), -1
        ).astype(np.int32)
        sides = [
            (
                len(side),
                np.arange(len(side), dtype=np.int32).repeat(lengths[side]),
                code_to_column[side_codes],
            )
            for side, side_codes in zip((left, right), codes)
        ]

        def build_incidence_matrix(
            height: int, rows: np.ndarray, columns: np.ndarray, start: int, stop: int
        ) -> np.ndarray:
            matrix = np.zeros((height, stop - start), np.float32)
            in_range = (columns >= start) & (columns < stop)
            matrix[rows[in_range], columns[in_range] - start] = 1
            return matrix

        overlap_counts = np.zeros((len(left), len(right)), np.int32)
        width = int(is_common.sum())
        step = max(1, MATRIX_CELLS // max(len(left), len(right), 1))
        for start in range(0, width, step):
            left_matrix, right_matrix = (
                build_incidence_matrix(*side, start, min(start + step, width))
                for side in sides
            )
            overlap_counts += (left_matrix @ right_matrix.T).astype(np.int32)
        return overlap_counts

    def part_counts(self, n_skipped: np.ndarray | int) -> np.ndarray:
        """Count tokens per hash bucket and set, excluding the first ``n_skipped`` tokens of each set."""
        lengths = self.shared - n_skipped
        buckets = (
            self.tokens[concat_ranges(self.starts + n_skipped, lengths)] % SUFFIX_PARTS
        ).astype(np.int64)
        counts = np.bincount(
            buckets * len(lengths) + lengths_to_row_indices(lengths),
            minlength=SUFFIX_PARTS * len(lengths),
        )
        return counts.reshape(SUFFIX_PARTS, -1).astype(np.int32)

    def candidates(
        self, is_host: np.ndarray, include_host_pairs: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe-host (and optionally host-host) pairs whose prefixes overlap, with their overlap counts."""
        hosts, probes = (
            np.flatnonzero(mask).astype(np.int32)
            for mask in (is_host, ~is_host | include_host_pairs)
        )
        prefix_overlap = self.overlaps(probes, hosts, self.in_prefix)
        is_candidate = (prefix_overlap > 0) & (
            ~is_host[probes, None] | (probes[:, None] < hosts)
        )
        return (
            probes.repeat(is_candidate.sum(axis=1)),
            np.broadcast_to(hosts, is_candidate.shape)[is_candidate],
            prefix_overlap[is_candidate],
        )

    def links(
        self,
        x: np.ndarray,
        y: np.ndarray,
        prefix_overlap: np.ndarray,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that pass the length, positional and suffix filters and then prove to reach the threshold."""
        sizes, (numerator, denominator) = self.sizes, threshold.as_integer_ratio()
        prefix_end = self.tokens[self.starts + self.in_prefix - 1]
        suffix_lengths = self.shared - self.in_prefix
        bucket_counts = list(zip(self.part_counts(self.in_prefix), self.part_counts(0)))

        def compute_min_overlap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return -(-(sizes[x] + sizes[y]) * numerator // (numerator + denominator))

        def apply_filters(
            x: np.ndarray, y: np.ndarray, prefix_overlap: np.ndarray
        ) -> np.ndarray:
            # Common tokens up to the end of the earlier-ending prefix are already counted; the rest are in that set's suffix.
            earlier, missing_overlap = (
                np.where(prefix_end[x] <= prefix_end[y], x, y),
                compute_min_overlap(x, y) - prefix_overlap,
            )
            passes_length = (
                np.minimum(sizes[x], sizes[y]) * denominator
                >= np.maximum(sizes[x], sizes[y]) * numerator
            )
            keep_mask = passes_length & (suffix_lengths[earlier] >= missing_overlap)
            earlier, later, missing_overlap = (
                earlier[keep_mask],
                (x + y - earlier)[keep_mask],
                missing_overlap[keep_mask],
            )
            passes_suffix = (
                sum(
                    np.minimum(suffix[earlier], total[later])
                    for suffix, total in bucket_counts
                )
                >= missing_overlap
            )
            return np.flatnonzero(keep_mask)[passes_suffix]

        x, y = _filter_pairs(apply_filters, x, y, prefix_overlap)
        in_left, in_right = (
            np.bincount(side, minlength=len(sizes)) > 0 for side in (x, y)
        )
        exact_overlap = self.overlaps(
            np.flatnonzero(in_left), np.flatnonzero(in_right), self.shared
        )
        row = np.cumsum(in_left) - 1
        column = np.cumsum(in_right) - 1
        return _filter_pairs(
            lambda x, y: exact_overlap[row[x], column[y]] >= compute_min_overlap(x, y),
            x,
            y,
        )


def _filter_pairs(
    selector: Callable, x: np.ndarray, y: np.ndarray, *extra_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs indexed by ``selector``, calling it in batches to bound memory use on large clusters."""
    keep_mask = np.zeros(len(x), bool)
    for batch in (
        slice(start, start + PAIR_BATCH_SIZE)
        for start in range(0, len(x), PAIR_BATCH_SIZE)
    ):
        keep_mask[batch][
            selector(
                *(column[batch].astype(np.intp) for column in (x, y, *extra_columns))
            )
        ] = True
    return x[keep_mask], y[keep_mask]


def _verify_candidates(
    sets: DataFrame, node_blocks: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return link summaries for all tiles, skipping pairs already compared (one's ``visited`` is the other's ``former``)."""
    tile_keys = ["anchor", "part", "lane"]
    is_host = (col("block") == col("host")).alias("resident")
    node_tiles = node_blocks.join(tiles, "block").select(
        "node",
        "copies",
        "former",
        "visited",
        "host.group.anchor",
        "host.part",
        "lane",
        is_host,
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows for rows in iter_key_groups(batches, tile_keys) if len(rows) > 1
        ):
            tile_sets = OrderedSets.of(rows, threshold)
            prev_block = rows["former"].to_numpy()
            prev_host = rows["visited"].to_numpy()
            include_host_pairs = (
                rows["lane"][0].as_py() == 0 and rows["anchor"][0].as_py() >= 0
            )
            x, y, prefix_overlap = tile_sets.candidates(
                rows["resident"].to_numpy(zero_copy_only=False), include_host_pairs
            )
            is_new = (prev_host[x] != prev_block[y]) & (prev_host[y] != prev_block[x])
            x = x[is_new]
            y = y[is_new]
            prefix_overlap = prefix_overlap[is_new]
            x, y = tile_sets.links(x, y, prefix_overlap, threshold)
            yield summarize_links(rows, x, y)

    replicated_sets = sets.select("node", "n_shingles", "tokens").join(
        node_tiles, "node"
    )
    return (
        replicated_sets.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(verify_partition, LINK_SUMMARY_SCHEMA)
    )


def _reassign_blocks(
    node_blocks: DataFrame, visits: DataFrame, summaries: DataFrame, block_load: int
) -> DataFrame:
    """Update the nodes after the first pass. Each component that fills a block gets one anchor, negative as a marker.

    Smaller components stay in their blocks. As separate groups, each would be paired with all the others.
    """
    labels = materialize(connected_components(summaries.select("node", "root")))
    loads = (
        labels.join(node_blocks, "node")
        .groupBy("label")
        .agg(F.sum(col("n_shingles") + NODE_BASE_LOAD).alias("load"))
    )
    labels = labels.join(materialize(loads.where(col("load") >= block_load)), "label")
    anchors = labels.select(
        "node", (-1 - shiftrightunsigned(xxhash64("label"), 1)).alias("common")
    )
    joined = node_blocks.join(visits, "block", "left").join(anchors, "node", "left")
    updates = {
        "anchor": coalesce("common", "anchor"),
        "former": xxhash64("block"),
        "visited": xxhash64("host"),
    }
    return joined.withColumns(updates).drop("block", "host", "common")


def _find_links(
    sets: DataFrame,
    nodes: DataFrame,
    threshold: Fraction,
    block_load: int,
    count_links: bool,
) -> DataFrame:
    """Return summaries of all links if ``count_links``, otherwise of enough links to connect every component."""
    sets = sets.where(col("anchor").isNotNull())
    initial_nodes = sets.select(
        "node", "n_shingles", "anchor", lit(0).alias("former"), lit(1).alias("visited")
    )
    node_blocks = _assign_blocks(
        initial_nodes.join(nodes.select("node", "copies"), "node"), block_load
    )
    postings = _build_postings(sets, node_blocks)
    summaries = []
    if (
        not count_links
        and not (skewed_pairs := _skewed_block_pairs(postings, block_load)).isEmpty()
    ):
        summaries.append(
            materialize(
                _verify_candidates(
                    sets, node_blocks, _tiles(skewed_pairs, block_load), threshold
                )
            )
        )
        prev_blocks = node_blocks
        node_blocks = _assign_blocks(
            _reassign_blocks(node_blocks, skewed_pairs, summaries[0], block_load),
            block_load,
        )
        unchanged_groups = materialize(
            prev_blocks.select("block.group")
            .distinct()
            .intersect(node_blocks.select("block.group").distinct())
        )
        changed_nodes = node_blocks.withColumn("group", col("block.group")).join(
            unchanged_groups, "group", "left_anti"
        )
        postings = postings.join(unchanged_groups, "group", "left_semi").unionByName(
            _build_postings(sets, changed_nodes)
        )
    tiles = _tiles(_all_block_pairs(postings), block_load)
    return union_batches(
        [*summaries, _verify_candidates(sets, node_blocks, tiles, threshold)]
    )


def _has_words(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def jaccard_classes(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 8 << 20,
    block_load: int = 1 << 20,
) -> DataFrame:
    """Link all documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component), ``node`` (the digest of its text) and, if ``count_links``, ``n_links``. Text is split on ASCII
    whitespace, with A to Z lowercased. There are no false negatives, and the threshold is inclusive.
    ``chunk_bytes`` and ``block_load`` bound per-task memory and do not affect the result.

    A text with fewer than ``n`` words is a single shingle. Null or blank texts match nothing. Every row is
    treated as a document, even with a null or duplicate id, so duplicate rows link to each other.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or n < 1:
        raise ValueError("threshold must lie in (0, 1] and n must be positive")
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    text = coalesce(named(text_col), lit(""))
    rows = docs.select(
        named(id_col).alias("id"),
        hash_to_node_id(text).alias("node"),
        text.alias("text"),
    )

    text_bytes = when(_has_words(col("text")), octet_length("text")).alias("bytes")
    members = materialize(rows.select("id", "node", text_bytes))
    nodes = members.where("bytes > 0").groupBy("node", "bytes")
    nodes = materialize(nodes.agg(*node_aggregates()))
    n_chunks = max(
        compute_num_shards(nodes.agg(F.sum("bytes")).first()[0], chunk_bytes),
        cores(spark),
    )

    with scratch_tables(spark, "jaccard") as scratch:
        sets = scratch.write(
            "sets",
            _build_ordered_sets(
                rows.where(_has_words(col("text"))).drop("id"), n, ratio, n_chunks
            ),
        )
        trim_workers(spark)
        node_stats = nodes.drop("bytes").join(sets.select("node", "n_shingles"), "node")
        components = assign_components(
            members,
            node_stats,
            _find_links(sets, nodes, ratio, block_load, count_links),
        )
    n_shingles = coalesce("n_shingles", lit(0)).alias("n_shingles")
    link_cols = ["n_links"] if count_links else []
    return components.select(
        col("id").alias("doc_id"), n_shingles, "component_id", "node", *link_cols
    )


def deduplicate_by_component(
    docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the rows of ``docs`` whose id is their ``component_id`` in ``classes``.

    Among rows with the same id and text, the minimum row is kept.
    Texts are only shuffled if the list of rows to drop is too large to broadcast.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    key_counts = classes.groupBy(
        struct("doc_id", "node").alias("key"), is_representative.alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.where("NOT stays OR count > 1"))
    join_key = struct(
        named(id_col).alias("doc_id"),
        hash_to_node_id(coalesce(named(text_col), lit(""))).alias("node"),
    )
    keyed_docs = docs.select(
        join_key.alias("key"), struct(*map(named, docs.columns)).alias("row")
    )
    deduplicated = (
        keyed_docs.join(
            materialize_lookup(duplicate_keys.where("stays")), "key", "left_semi"
        )
        .groupBy("key")
        .agg(F.min("row"))
    )
    return (
        keyed_docs.join(materialize_lookup(duplicate_keys), "key", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )
