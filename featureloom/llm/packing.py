"""Pack related documents into training windows using retrieval from a sharded BM25 index.

1. Query the corpus index, which is sharded by phrase, for each document's nearest neighbour in the whole corpus.
2. Move each connected component of the neighbour graph to one shard, splitting components that are too large.
3. Pack all shards in parallel. Each seed document is followed by the unused documents in its shard with the
   highest BM25 scores, using all of the seed's terms as the query and corpus-wide statistics.

This co-locates documents that share a passage regardless of input partitioning, scales linearly with the corpus,
and limits each task to one shard. A document with no shared phrases is packed with neighbours from a random shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from featureloom.functions.values import named
from featureloom.llm.batches import pack_rows, slices
from featureloom.llm.bm25 import CorpusIndex, ShardIndex, extract_terms
from featureloom.llm.components import connected_components
from featureloom.llm.shards import group_by_shard, hash_to_shard, compute_num_shards
from featureloom.llm.tokenizing import TextEncoder
from featureloom.runtime import materialize, share

# Connected components are split into parts no larger than roughly this fraction of a shard.
MAX_GROUP_FRACTION = 0.5
# Added to each document's text size when sizing shards, so that a shard of empty texts is also bounded.
DOCUMENT_OVERHEAD_BYTES = 32
ENCODING_BATCH_BYTES = 1 << 20


def fill_windows(
    lengths: np.ndarray, window: int, score_fn: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack documents into windows, yielding ``(document, start, length, window index, offset)`` chunks.

    Each window starts with a seed document, followed by its highest-scoring unused neighbours. A document that
    overflows is split and its remainder seeds the next window, so only the last window can be partially filled.
    """
    used_mask = np.zeros(len(lengths))
    doc = seed_doc = position = 0
    scores = None
    for step in range(len(lengths)):
        if step:
            scores = score_fn(seed_doc) + used_mask if scores is None else scores
            doc = int(scores.argmax())
            scores[doc] = -np.inf
        used_mask[doc] = -np.inf
        start, doc_length = 0, int(lengths[doc])
        while start < doc_length:
            window_idx, offset = divmod(position, window)
            if not offset:
                seed_doc, scores = doc, None
            length = min(doc_length - start, window - offset)
            yield doc, start, length, window_idx, offset
            start = start + length
            position = position + length


def _with_doc_key(df: DataFrame) -> DataFrame:
    """Add a hash key ``doc`` that is stable across reads. With duplicate ids, this requires materializing the rows."""
    if df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return df.withColumn("doc", xxhash64("doc_id"))
    return materialize(df.withColumn("doc", xxhash64(monotonically_increasing_id())))


def _plan_shard_reassignments(
    index: CorpusIndex, probes: int | None, n_shards: int, shard_bytes: int
) -> DataFrame:
    """Return each ``doc`` that must move from its hash-assigned ``shard`` to its component's ``target`` shard."""
    components = connected_components(index.best_neighbours(probes)).toDF(
        "doc", "label"
    )
    members = materialize(
        components.join(index.documents.select("doc", "n_bytes"), "doc")
    )
    n_parts = ceil(
        F.sum(col("n_bytes") + DOCUMENT_OVERHEAD_BYTES)
        / (MAX_GROUP_FRACTION * shard_bytes)
    ).alias("parts")
    assignments = members.join(
        materialize(members.groupBy("label").agg(n_parts)), "label"
    ).select(
        "doc",
        hash_to_shard(n_shards, "doc").alias("shard"),
        (
            (
                hash_to_shard(n_shards, "label")
                + hash_to_shard(col("parts"), "label", "doc")
            )
            % n_shards
        ).alias("target"),
    )
    return materialize(assignments.where("shard != target"))


def pack_by_retrieval(
    docs: DataFrame,
    encoder: TextEncoder,
    *,
    window: int = 2048,
    shard_bytes: int = 4 << 20,
    stride: int = 24,
    probes: int | None = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split documents into chunks and pack lexically similar ones into sequences of ``window`` tokens.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and token ``ids`` as little-endian unsigned 32-bit integers. Every token belongs to exactly one chunk. Each
    shard holds about ``shard_bytes`` of text, and only its last sequence can be short. The upper 32 bits of
    ``sequence_id`` are the shard number.

    The corpus index keeps at least one of every ``stride`` consecutive phrases; 1 keeps them all. Search is exact:
    it reads the top ``probes`` postings of each phrase first, and the rest only if they could change the result.

    Every row is treated as a document, even with a null or duplicate id. Null text is treated as empty and yields
    only the end token; long text spans as many sequences as needed. Ties within a shard are broken by the smaller
    id. Other columns are ignored, and empty input produces empty output.
    """
    keyed_docs = _with_doc_key(
        docs.select(
            named(id_col).alias("doc_id"),
            coalesce(named(text_col), lit("")).alias("text"),
        )
    )
    index = CorpusIndex.build(keyed_docs, stride)
    n_shards = compute_num_shards(
        index.n_bytes + DOCUMENT_OVERHEAD_BYTES * index.n_documents, shard_bytes
    )
    bm25 = share(docs.sparkSession, index.bm25)
    reassignments = _plan_shard_reassignments(index, probes, n_shards, shard_bytes)
    doc_cols = ["doc_id", "text", "doc"]

    def route_reassigned_docs(shard_docs: pa.Table, outgoing: pa.Table) -> pa.Table:
        targets = outgoing["target"].take(
            pc.index_in(shard_docs["doc"], outgoing["doc"])
        )
        return (
            shard_docs.select(doc_cols)
            .append_column("shard", targets)
            .filter(targets.is_valid())
        )

    def pack_shard(
        key: tuple[pa.Scalar], shard_docs: pa.Table, changes: pa.Table
    ) -> pa.Table:
        tables = (
            shard_docs.filter(pc.invert(pc.is_in(shard_docs["doc"], changes["doc"]))),
            changes,
        )
        members = pa.concat_tables(
            [table.select(doc_cols) for table in tables], promote_options="default"
        )
        members = members.filter(members["text"].is_valid()).sort_by(
            [("doc_id", "ascending"), ("doc", "ascending")]
        )
        ids = np.empty(0)
        lengths = np.empty(0, np.int64)
        chunks = []
        if len(members):
            ids, lengths = map(
                np.concatenate,
                zip(
                    *map(encoder.encode, slices(members["text"], ENCODING_BATCH_BYTES))
                ),
            )
            chunks = sorted(
                fill_windows(
                    lengths,
                    window,
                    ShardIndex(bm25.value, *extract_terms(members["text"])).scores,
                )
            )
        doc, start, length, window_idx, offset = (
            np.array(chunks, np.int64).reshape(-1, 5).T
        )
        return pa.table(
            {
                "doc_id": members["doc_id"].take(doc),
                "start": start,
                "length": length,
                "doc_tokens": lengths[doc],
                "sequence_id": (key[0].as_py() << 32) + window_idx,
                "offset": offset,
                "ids": pack_rows(ids.astype("<u4"), length),
            }
        )

    # Shuffle all text once by key; Spark reads that shuffle twice. Only reassigned documents are shuffled again.
    doc_id_ddl = f"doc_id {keyed_docs.schema['doc_id'].dataType.simpleString()}"
    sharded_docs = group_by_shard(
        keyed_docs.withColumn("shard", hash_to_shard(n_shards, "doc")),
        "shard",
        n_shards,
    )
    incoming_docs = sharded_docs.cogroup(
        group_by_shard(reassignments, "shard", n_shards)
    ).applyInArrow(
        route_reassigned_docs, f"{doc_id_ddl}, text string, doc long, shard int"
    )
    changes = incoming_docs.unionByName(
        reassignments.drop("target"), allowMissingColumns=True
    )
    return sharded_docs.cogroup(
        group_by_shard(changes, "shard", n_shards)
    ).applyInArrow(
        pack_shard,
        f"{doc_id_ddl}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def padded_sequences(
    chunks: DataFrame, window: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with chunk ``offsets``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two, which already batches efficiently.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padded = call_function(
        "rpad", ids, 4 * length, lit(padding_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        padded.alias("ids"),
    )
