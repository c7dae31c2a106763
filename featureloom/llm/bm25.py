"""Two-level BM25 retrieval: a word index per shard, and a phrase index over the whole corpus.

Within a shard, a query is scored exactly against every document. Across shards that would be quadratic in corpus
size, since no word stays rare as a corpus grows. Phrases do stay rare, so the corpus index uses phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom.functions.arrays import flatten_list_column
from featureloom.functions.draws import splitmix64
from featureloom.llm.batches import (
    count_per_row,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_rows,
    concat_ranges,
    slices,
    sliding_minima,
    stable_argsort,
    unpack_rows,
)
from featureloom.llm.shards import group_by_shard, hash_to_shard, compute_num_shards
from featureloom.runtime import materialize, trim_workers

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Words are hashed into this many buckets, which bounds the size of the corpus statistics.
TERM_BUCKETS = 1 << 20
PHRASE_WORDS = 4
# Terms that occur in at least this fraction of a shard's documents have their weights stored in a dense row.
DENSITY_THRESHOLD = 1 / 16
POSTINGS_PER_SHARD = 1 << 19
# Number of partitions used to aggregate document frequencies.
COUNT_PARTITIONS = 16
HASH_BATCH_BYTES = 1 << 19
# Weights are shuffled as float32, so a score only counts as higher if it exceeds another times this factor.
ROUNDING_SAFETY_FACTOR = 1 + 5e-7
# Documents that share a common phrase are compared in tiles of about this many documents and phrases per side.
TILE_DOCUMENTS = 4096
TILE_PHRASES = 1 << 18
QUERY_BATCH_SIZE = 64

CANDIDATE_SCHEMA = """doc long, neighbour long, score double, is_open boolean, weight double,
    common array<long>, idfs array<double>, rivals array<struct<neighbour: long, score: double>>"""

# Byte translation table that lowercases A to Z and maps non-alphanumeric ASCII to 0.
CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Characters with this UTF-8 lead byte or higher, such as Han and Kana, are written without spaces. Each starts a word.
FIRST_CJK_LEAD_BYTE = 0xE3


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word by its length and its first and last eight bytes. Return the hashes and word count per text."""
    data, lengths = unpack_rows(texts, np.uint8)
    padded = data.tobytes().translate(CASE_FOLD_TABLE) + bytes(8)
    offsets = lengths_to_offsets(lengths)
    in_word = np.frombuffer(padded, np.uint8, len(data)) > 0
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1] & (data[1:] < FIRST_CJK_LEAD_BYTE)
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = (ends - starts).view(np.uint64)
    heads = windows[starts] << 8 * (8 - np.minimum(sizes, 8))
    tails = windows[np.maximum(ends - 8, 0)] * (sizes > 8)
    return splitmix64(splitmix64(heads) + sizes ^ tails), np.diff(
        np.searchsorted(starts, offsets)
    )


def extract_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term ids of ``texts`` and the term count per text."""
    hashes, lengths = map(
        np.concatenate, zip(*map(word_hashes, slices(texts, HASH_BATCH_BYTES)))
    )
    return hashes % TERM_BUCKETS, lengths


def winnow_phrases(hashes: np.ndarray, lengths: np.ndarray, stride: int) -> pa.Array:
    """Fingerprint each text by the minimum hash in every window of ``stride`` phrases (Schleimer et al., 2003)."""
    counts = np.maximum(lengths - PHRASE_WORDS + 1, 0)
    padded_hashes = np.append(hashes, np.zeros(PHRASE_WORDS, np.uint64))
    phrases = np.zeros_like(hashes)
    for shift in range(PHRASE_WORDS):
        phrases = (
            phrases * np.uint64(0x9E3779B97F4A7C15)
            + padded_hashes[shift:][: len(hashes)]
        )
    # Pad after each text's phrases so that a text shorter than the window still gets its own minimum.
    starts = lengths_to_offsets(counts + stride)
    padded = np.full(starts[-1], np.iinfo(np.int64).max)
    padded[concat_ranges(starts[:-1], counts)] = phrases[
        concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    ].view(np.int64)
    n_windows = np.maximum(counts - stride + 1, counts > 0)
    minima = sliding_minima(padded, stride)[concat_ranges(starts[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)
    is_new = np.ones(len(minima) + 1, bool)
    is_new[1:-1] = minima[1:] != minima[:-1]
    is_new[offsets] = True
    changes = np.flatnonzero(is_new[:-1])
    return pack_rows(
        splitmix64(minima[changes].view(np.uint64)),
        np.diff(np.searchsorted(changes, offsets)),
    )


def _idf(n_documents: int, having: np.ndarray) -> np.ndarray:
    return np.log1p((n_documents - having + 0.5) / (having + 0.5))


def _length_norm(lengths: np.ndarray, mean_length: float) -> np.ndarray:
    return K1 * (1 - B + B * lengths / mean_length)


@dataclass(frozen=True)
class Bm25Stats:
    """Corpus-wide BM25 statistics shared by all shards."""

    idf: np.ndarray
    mean_length: float

    def weigh(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(document, term, weight)`` for each document's distinct terms, sorted by document and term."""
        docs, terms, term_freqs = count_per_row(terms, lengths, len(self.idf))
        length_norms = _length_norm(lengths, self.mean_length).astype(np.float32)
        term_freqs = term_freqs.astype(np.float32)
        return (
            docs,
            terms,
            self.idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norms[docs]),
        )


class ShardIndex:
    """An inverted index over the documents in one shard."""

    def __init__(self, bm25: Bm25Stats, terms: np.ndarray, lengths: np.ndarray):
        docs, terms, weights = bm25.weigh(terms, lengths)
        self._size = len(lengths)
        by_term = stable_argsort(terms)
        self._doc_starts = np.searchsorted(docs, np.arange(self._size + 1))
        self._docs = docs[by_term].astype(np.min_scalar_type(self._size))
        self._weights = weights[by_term]
        self._starts = np.flatnonzero(np.diff(terms[by_term], prepend=-1))
        self._counts = np.diff(self._starts, append=len(terms))
        self._terms = np.empty_like(terms)
        self._terms[by_term] = np.repeat(np.arange(len(self._counts)), self._counts)

        is_dense = self._counts >= max(2, DENSITY_THRESHOLD * self._size)
        self._dense_rows, dense_mask = (
            np.where(is_dense, np.cumsum(is_dense) - 1, -1),
            is_dense[self._terms],
        )
        self._dense = np.zeros((is_dense.sum(), self._size), np.float32)
        self._dense[self._dense_rows[self._terms[dense_mask]], docs[dense_mask]] = (
            weights[dense_mask]
        )

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of document ``seed`` as the query."""
        terms = self._terms[self._doc_starts[seed] : self._doc_starts[seed + 1]]
        rows = self._dense_rows[terms]
        sparse_terms = terms[rows < 0]
        postings = concat_ranges(self._starts[sparse_terms], self._counts[sparse_terms])
        sparse_scores = np.bincount(
            self._docs.take(postings), self._weights.take(postings), self._size
        )
        return sparse_scores + self._dense.take(rows[rows >= 0], axis=0).sum(
            axis=0
        ).astype(np.float64)


@dataclass(frozen=True)
class CorpusIndex:
    """Corpus statistics and one materialized row per document: ``doc``, ``n_bytes``, ``n_words`` and ``phrases``."""

    bm25: Bm25Stats
    n_documents: int
    n_bytes: int
    n_postings: int
    documents: DataFrame

    @classmethod
    def build(cls, rows: DataFrame, stride: int) -> CorpusIndex:
        """Index rows with a ``doc`` key and a ``text`` column, computing document frequencies in the same pass.

        Two texts that share a passage of ``stride + PHRASE_WORDS - 1`` words always share an indexed phrase.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(TERM_BUCKETS, np.int64)
            for batch in batches:
                keys = batch["doc"]
                for texts in slices(batch["text"], HASH_BATCH_BYTES):
                    hashes, lengths = word_hashes(texts)
                    np.add.at(
                        doc_freqs,
                        count_per_row(hashes % TERM_BUCKETS, lengths, TERM_BUCKETS)[1],
                        1,
                    )
                    phrases = winnow_phrases(hashes, lengths, stride)
                    columns = (
                        keys[: len(texts)],
                        pc.binary_length(texts),
                        lengths,
                        phrases,
                    )
                    null_columns = pa.nulls(len(texts), pa.int32()), pa.nulls(
                        len(texts), pa.binary()
                    )
                    yield pa.record_batch(
                        [*columns, *null_columns], schema=arrow_schema
                    )
                    keys = keys[len(texts) :]
            parts = enumerate(np.split(doc_freqs.astype(np.uint32), COUNT_PARTITIONS))
            freq_rows = [
                {"part": part, "having": zlib.compress(counts, 1)}
                for part, counts in parts
            ]
            yield pa.RecordBatch.from_pylist(freq_rows, arrow_schema)

        def compute_idf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(TERM_BUCKETS // COUNT_PARTITIONS)
            for row in (row for batch in batches for row in batch.to_pylist()):
                doc_freqs += np.frombuffer(zlib.decompress(row["having"]), np.uint32)
            yield pa.record_batch(
                {
                    "part": [row["part"]],
                    "idf": [_idf(n, doc_freqs).astype(np.float32).tobytes()],
                }
            )

        schema = StructType.fromDDL(
            "doc long, n_bytes int, n_words long, phrases binary, part int, having binary"
        )
        arrow_schema = to_arrow_schema(schema)
        indexed = materialize(
            rows.select("doc", "text").mapInArrow(index_partition, schema)
        )
        documents = indexed.dropna(subset="doc").drop("part", "having")
        totals = documents.agg(
            count("*"), *map(F.sum, ("n_bytes", "n_words", length("phrases")))
        ).first()
        n, n_bytes, n_words, phrase_bytes = (total or 0 for total in totals)
        freqs = group_by_shard(
            indexed.select("part", "having").dropna(), "part", COUNT_PARTITIONS
        )
        idf = b"".join(
            row.idf
            for row in sorted(
                freqs.applyInArrow(compute_idf, "part long, idf binary").collect()
            )
        )
        bm25 = Bm25Stats(np.frombuffer(idf, np.float32), max(n_words, 1) / max(n, 1))
        return cls(bm25, n, n_bytes, phrase_bytes // 8, documents)

    def best_neighbours(self, probes: int | None) -> DataFrame:
        """For each ``doc`` that shares an indexed phrase, return the ``neighbour`` with the highest phrase BM25 score.

        A query first reads the top ``probes`` postings of each phrase by weight, or all of them if None. If unread
        postings could change the result, ``_resolve_neighbours`` searches them, so ``probes`` affects the cost but
        never the best score.

        Postings are sharded by phrase. Each chunk of documents sends a shard only its counts and local top postings,
        so common phrases do not become hot keys. The chunk receives the global top postings and scores its documents.
        """
        n_documents = self.n_documents
        mean_length = self.bm25.mean_length
        n_shards = compute_num_shards(self.n_postings, POSTINGS_PER_SHARD)

        def cap_counts(counts: np.ndarray) -> np.ndarray:
            # Allow at least two postings per phrase, since one may be the query document itself.
            return np.minimum(counts, max(probes, 2) if probes else counts)

        def select_top_postings(rows: pa.Table) -> pa.Table:
            rows, row, phrases, counts = _build_postings(rows)
            top_counts = cap_counts(counts)
            row = row[concat_ranges(lengths_to_offsets(counts)[:-1], top_counts)]
            phrases = np.repeat(phrases, top_counts)
            local_freqs = np.zeros(len(row), np.uint32)
            local_freqs[lengths_to_offsets(top_counts)[:-1]] = counts
            shard, lengths = np.unique(
                ((phrases >> 32) * n_shards >> 32).astype(np.int32), return_counts=True
            )
            arrays = (
                phrases,
                local_freqs,
                rows["n_words"].to_numpy().astype(np.uint32)[row],
                rows["doc"].to_numpy()[row],
            )
            columns = (
                shard,
                pa.repeat(rows["chunk"][0], len(shard)),
                *(pack_rows(array, lengths) for array in arrays),
            )
            return pa.table(
                list(columns), ["shard", "asker", "phrases", "tallies", "sizes", "docs"]
            )

        def merge_top_postings(local_top: pa.Table) -> pa.Table:
            (phrases, lengths), docs = (
                unpack_rows(local_top["phrases"], np.uint64),
                unpack_rows(local_top["docs"], "i8")[0],
            )
            local_freqs, doc_lengths = (
                unpack_rows(local_top[name], np.uint32)[0]
                for name in ("tallies", "sizes")
            )
            phrase = np.unique(phrases, return_inverse=True)[1]
            doc_freqs = np.bincount(phrase, local_freqs)
            ranked = np.flatnonzero(doc_freqs[phrase] > 1)
            ranked = ranked[
                np.lexsort((docs[ranked], doc_lengths[ranked], phrase[ranked]))
            ]
            weights = (
                _idf(n_documents, doc_freqs[phrase[ranked]])
                * (K1 + 1)
                / (1 + _length_norm(doc_lengths[ranked], mean_length))
            )
            counts = np.bincount(phrase[ranked], minlength=len(doc_freqs))
            queried = np.flatnonzero(local_freqs)
            n_hits = cap_counts(counts)[phrase[queried]]
            offsets = np.searchsorted(queried, lengths_to_offsets(lengths))
            hits = concat_ranges(lengths_to_offsets(counts)[phrase[queried]], n_hits)
            hits_per_chunk = np.diff(lengths_to_offsets(n_hits)[offsets])
            return pa.table(
                {
                    "asker": local_top["asker"],
                    "shard": local_top["shard"],
                    "having": pack_rows(
                        doc_freqs[phrase[queried]].astype(np.uint32), np.diff(offsets)
                    ),
                    "docs": pack_rows(docs[ranked[hits]], hits_per_chunk),
                    "weights": pack_rows(
                        weights[hits].astype(np.float32), hits_per_chunk
                    ),
                }
            )

        def score_candidates(rows: pa.Table, global_top: pa.Table) -> pa.Table:
            (rows, row, phrases, counts), global_top = _build_postings(
                rows
            ), global_top.sort_by("shard")
            doc_freqs = unpack_rows(global_top["having"], np.uint32)[0].astype(np.int64)
            n_hits = cap_counts(doc_freqs) * (doc_freqs > 1)
            weights = unpack_rows(global_top["weights"], np.float32)[0]
            posting_docs = pa.array(unpack_rows(global_top["docs"], np.int64)[0])
            docs = posting_docs.unique().sort()
            docs, hit_docs = docs.to_numpy(), pc.index_in(posting_docs, docs).to_numpy()
            phrase = lengths_to_row_indices(counts)
            n_rows = len(rows)
            row = row[n_hits[phrase] > 0]
            phrase = phrase[n_hits[phrase] > 0]
            starts = lengths_to_offsets(n_hits)[phrase]
            n_hits = n_hits[phrase]
            doc_freqs = doc_freqs[phrase]
            hits = concat_ranges(starts, n_hits)
            idfs = _idf(n_documents, doc_freqs)
            is_common = doc_freqs > n_hits
            pairs, pair_idx = np.unique(
                np.repeat(row, n_hits) * len(docs) + hit_docs[hits], return_inverse=True
            )
            query, neighbour = np.divmod(pairs, max(len(docs), 1))
            doc = rows["doc"].to_numpy()[query]
            neighbour = docs[neighbour]
            scores = np.bincount(pair_idx, weights[hits])
            order = np.flatnonzero(doc != neighbour)
            order = order[np.lexsort((-scores[order], query[order]))]
            best = order[np.diff(query[order], prepend=-1) > 0]

            # Rare phrases are scored exactly. Common ones have truncated posting lists, so a pair may share any.
            common = np.flatnonzero(is_common)
            common = common[np.lexsort((doc_freqs[common], row[common]))]
            rare_scores = np.bincount(
                pair_idx, weights[hits] * np.repeat(~is_common, n_hits)
            ).astype(np.float64)
            neighbour_weights = np.zeros(len(pairs))
            thresholds = np.zeros(n_rows)
            neighbour_weights[pair_idx] = weights[hits] / np.repeat(idfs, n_hits)
            thresholds[query[best]] = scores[best] * ROUNDING_SAFETY_FACTOR
            upper_bounds = (
                rare_scores
                + neighbour_weights
                * np.bincount(row[common], idfs[common], n_rows)[query]
            )
            can_improve = (upper_bounds > thresholds[query]) & (doc != neighbour)
            can_improve[best] = False
            unread_bounds = np.bincount(
                row[common], weights[(starts + n_hits - 1)[common]], n_rows
            )
            to_rescore = np.union1d(
                np.flatnonzero(can_improve & (rare_scores > 0)), best
            )
            scored = pa.StructArray.from_arrays(
                [neighbour[to_rescore], rare_scores[to_rescore]], ["neighbour", "score"]
            )
            columns = {
                "is_open": (unread_bounds > thresholds)
                | (np.bincount(query[can_improve], minlength=n_rows) > 0),
                "weight": (K1 + 1)
                / (1 + _length_norm(rows["n_words"].to_numpy(), mean_length)),
                "common": _to_list_array(
                    phrases[phrase[common]].view(np.int64), row[common], n_rows
                ),
                "idfs": _to_list_array(idfs[common], row[common], n_rows),
                "rivals": _to_list_array(scored, query[to_rescore], n_rows),
            }
            matches = {
                "doc": doc[best],
                "neighbour": neighbour[best],
                "score": scores[best].astype(np.float64),
            }
            return pa.table(
                matches
                | {name: column.take(query[best]) for name, column in columns.items()}
            )

        indexed = self.documents.where(length("phrases") > 0).withColumn(
            "chunk", hash_to_shard(n_shards, "doc")
        )
        chunks = group_by_shard(indexed, "chunk", n_shards)
        local_top = chunks.applyInArrow(
            select_top_postings,
            "shard int, asker int, phrases binary, tallies binary, sizes binary, docs binary",
        )
        global_top = group_by_shard(local_top, "shard", n_shards).applyInArrow(
            merge_top_postings,
            "asker int, shard int, having binary, docs binary, weights binary",
        )
        candidates = materialize(
            chunks.cogroup(group_by_shard(global_top, "asker", n_shards)).applyInArrow(
                score_candidates, CANDIDATE_SCHEMA
            )
        )
        trim_workers(candidates.sparkSession)
        resolved = candidates.where("NOT is_open").select("doc", "neighbour")
        return (
            resolved
            if candidates.where("is_open").isEmpty()
            else resolved.union(_resolve_neighbours(candidates))
        )


def _to_list_array(
    values: np.ndarray | pa.Array, row: np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. The values must already be sorted by ``row``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row, minlength=n_rows)).astype(np.int32), values
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _common_phrase_score() -> Column:
    """Score a candidate, given by ``their_common`` and ``their_weight``, against a query's ``common`` phrases."""
    idfs = zip_with(
        "common",
        "idfs",
        lambda phrase, idf: array_contains("their_common", phrase).cast("int") * idf,
    )
    return col("their_weight") * _total(idfs)


def _best_neighbour(score: Column) -> Column:
    return F.min(struct(-score, "neighbour"))["neighbour"].alias("neighbour")


def _explode_common_phrases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and common ``phrase``, with the suffix length ``left`` and the threshold ``needed``.

    A candidate whose first shared phrase is this one needs a weight above the threshold to beat the ``known`` score.
    The threshold is infinite at the last phrase, since the top postings of every phrase have already been read.
    """
    for batch in batches:
        (phrases, lengths), idfs = (
            flatten_list_column(batch["common"]),
            flatten_list_column(batch["idfs"])[0],
        )
        row, ends = lengths_to_row_indices(lengths), lengths_to_offsets(lengths)[1:]
        suffix_sums = np.concatenate(
            [doc_idfs[::-1].cumsum()[::-1] for doc_idfs in np.split(idfs, ends)]
        )
        remaining = ends[row] - np.arange(len(row))
        known_scores = batch["known"].fill_null(np.inf).to_numpy()
        min_weights = np.where(
            remaining > 1,
            known_scores[row] * ROUNDING_SAFETY_FACTOR / suffix_sums,
            np.inf,
        )
        columns = {name: batch[name].take(row) for name in ("doc", "weight")}
        yield pa.record_batch(
            columns
            | {
                "phrase": phrases,
                "left": remaining.astype(np.int32),
                "needed": min_weights,
            }
        )


def _score_tile(queries: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
    """Yield the scores of all candidates for each batch of queries, using an inverted index of candidate phrases."""
    phrases, lengths = flatten_list_column(candidates["common"])
    order = np.argsort(phrases)
    n_docs = len(candidates)
    phrases, docs = phrases[order], lengths_to_row_indices(lengths)[order]
    starts = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
    phrases, counts = phrases[starts], np.append(starts[1:], len(docs)) - starts
    is_dense = counts >= DENSITY_THRESHOLD * n_docs
    dense = np.zeros((is_dense.sum(), n_docs))
    dense_row = np.cumsum(is_dense) - 1
    dense[
        lengths_to_row_indices(counts[is_dense]), docs[np.repeat(is_dense, counts)]
    ] = 1

    for batch in (
        queries.slice(start, QUERY_BATCH_SIZE)
        for start in range(0, len(queries), QUERY_BATCH_SIZE)
    ):
        (query_phrases, lengths), idfs = (
            flatten_list_column(batch["common"]),
            flatten_list_column(batch["idfs"])[0],
        )
        query, term = lengths_to_row_indices(lengths), np.minimum(
            np.searchsorted(phrases, query_phrases), len(phrases) - 1
        )
        dense_mask, sparse_mask = (
            (phrases[term] == query_phrases) & (is_dense[term] == flag)
            for flag in (True, False)
        )
        query_weights = np.zeros((len(batch), len(dense)))
        n_hits = counts[term[sparse_mask]]
        query_weights[query[dense_mask], dense_row[term[dense_mask]]] = idfs[dense_mask]
        flat_idx = (
            np.repeat(query[sparse_mask] * n_docs, n_hits)
            + docs[concat_ranges(starts[term[sparse_mask]], n_hits)]
        )
        sparse_scores = np.bincount(
            flat_idx, np.repeat(idfs[sparse_mask], n_hits), len(batch) * n_docs
        ).reshape(-1, n_docs)
        yield (query_weights @ dense + sparse_scores) * candidates["weight"].to_numpy()


def _find_best_in_tiles(rows: pa.Table) -> pa.Table:
    """For each query (``asks``), return the best candidate (``answers``) in its tile if it beats the known score."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("phrase", "tile", "doc")]
    ).combine_chunks()
    phrase, tile, is_query, is_candidate = (
        rows[name].to_numpy() for name in ("phrase", "tile", "asks", "answers")
    )
    offsets = np.flatnonzero(
        np.concatenate(
            [[True], (phrase[1:] != phrase[:-1]) | (tile[1:] != tile[:-1]), [True]]
        )
    )
    queries = rows.select(["doc", "common", "idfs", "known"]).filter(is_query)
    candidates = rows.select(["doc", "common", "weight"]).filter(is_candidate)
    query_ids = queries["doc"].to_numpy()
    candidate_ids = candidates["doc"].to_numpy()
    neighbours = np.zeros_like(query_ids)
    best_scores = np.zeros(len(query_ids))
    for (q_start, c_start), (q_end, c_end) in pairwise(
        zip(
            lengths_to_offsets(is_query)[offsets],
            lengths_to_offsets(is_candidate)[offsets],
        )
    ):
        for scores in (
            _score_tile(queries[q_start:q_end], candidates[c_start:c_end])
            if q_start < q_end and c_start < c_end
            else ()
        ):
            q_slice = slice(q_start, q_start := q_start + len(scores))
            scores[query_ids[q_slice, None] == candidate_ids[c_start:c_end]] = 0
            best_scores[q_slice] = scores.max(axis=1)
            neighbours[q_slice] = candidate_ids[
                c_start + scores.astype(np.float32).argmax(axis=1)
            ]
    matches = pa.table(
        {
            "doc": query_ids,
            "neighbour": neighbours,
            "score": best_scores.astype(np.float32),
        }
    )
    return matches.filter(
        best_scores > queries["known"].to_numpy() * ROUNDING_SAFETY_FACTOR
    )


def _find_better_neighbours(top_docs: DataFrame) -> DataFrame:
    """For each ``doc``, return its best ``neighbour`` in the materialized ``top_docs`` if it beats the ``known`` score.

    A pair is scored at its rarest shared phrase, so only the phrases from that one onward are shuffled. Phrases that
    occur in the same set of documents are deduplicated. Pairs are generated only inside a task, one tile at a time.
    """
    postings = top_docs.select("doc", "weight", "common", "idfs", "known").mapInArrow(
        _explode_common_phrases,
        "doc long, weight double, phrase long, left int, needed double",
    )
    phrase_stats = postings.groupBy("phrase").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("doc")).alias("crowd"),
        F.sum("left").alias("load"),
        F.max("weight").alias("top"),
        F.min("needed").alias("least"),
    )
    first_phrase = F.max(struct("load", "phrase", "top")).alias("first")
    search_phrases = (
        phrase_stats.where("size > 1 AND top > least")
        .groupBy("crowd", "size")
        .agg(first_phrase)
    )
    n_parts = ceil(
        greatest(col("size") / TILE_DOCUMENTS, col("first.load") / TILE_PHRASES)
    )
    search_phrases = materialize(
        search_phrases.select("first.*", least(n_parts, "size").alias("parts"))
    )
    parts, remaining = col("parts"), col("left")
    n_shards = compute_num_shards(
        search_phrases.agg(F.sum(col("load") * parts)).first()[0], POSTINGS_PER_SHARD
    )

    # Tile ``i * parts + j`` holds the queries of part ``i`` and the candidates of part ``j``.
    part = hash_to_shard(parts, "doc")
    can_improve = col("top") > col("needed")
    candidate_tiles = sequence(part, parts * parts - 1, parts)
    query_tiles = sequence(part * parts, part * parts + parts - 1)
    tile = explode(
        when(can_improve, array_union(candidate_tiles, query_tiles)).otherwise(
            candidate_tiles
        )
    )
    is_query = can_improve & col("tile").between(part * parts, part * parts + parts - 1)
    joined = (
        postings.drop("weight")
        .join(search_phrases.hint("merge"), "phrase")
        .join(top_docs.hint("merge"), "doc")
    )
    tiles = joined.withColumn("tile", tile).select(
        *("phrase", "tile", "doc", "weight", "known"),
        is_query.alias("asks"),
        (col("tile") % parts == part).alias("answers"),
        F.slice("common", -remaining, remaining).alias("common"),
        when(is_query, F.slice("idfs", -remaining, remaining)).alias("idfs"),
        hash_to_shard(n_shards, "phrase", "tile").alias("shard"),
    )
    matches = group_by_shard(tiles, "shard", n_shards).applyInArrow(
        _find_best_in_tiles, "doc long, neighbour long, score float"
    )
    return matches.groupBy("doc").agg(_best_neighbour(col("score")))


def _resolve_neighbours(candidates: DataFrame) -> DataFrame:
    """Return the exact ``neighbour`` of each ``is_open`` row: one of its ``rivals``, or its best common-phrase match.

    Documents with identical common phrases share the grouping key ``kind``. Each group issues one query, and only its
    top two documents by weight can be a match, so duplicates add no search cost.
    """
    docs = candidates.where(size("common") > 0).withColumn("kind", xxhash64("common"))
    unresolved = docs.where("is_open")
    neighbour_cols = [
        col("doc").alias("neighbour"),
        *(col(name).alias(f"their_{name}") for name in ("weight", "common")),
    ]
    rank = row_number().over(Window.partitionBy("kind").orderBy(desc("weight"), "doc"))
    top_docs = docs.select(
        "kind", "doc", "weight", "common", "idfs", rank.alias("place")
    ).where("place <= 2")
    top_docs = top_docs.join(
        unresolved.groupBy("kind").agg(F.min("score").alias("known")), "kind", "left"
    )
    top_docs = materialize(
        top_docs.withColumn("known", when(col("place") == 1, col("known")))
    )

    matches = (
        top_docs.dropna(subset="known")
        .select("kind", "doc")
        .join(_find_better_neighbours(top_docs), "doc", "left")
    )
    structs = (
        struct(col(name).alias("neighbour"), lit(0.0).alias("score"))
        for name in ("doc", "neighbour")
    )
    matches = materialize(matches.select("kind", F.array(*structs).alias("found")))

    pairs = unresolved.join(matches, "kind").select(
        "doc", "common", "idfs", inline(concat("rivals", "found"))
    )
    pairs = pairs.where("doc != neighbour").join(
        docs.select(*neighbour_cols).hint("merge"), "neighbour", "left"
    )
    return pairs.groupBy("doc").agg(
        _best_neighbour(col("score") + coalesce(_common_phrase_score(), lit(0.0)))
    )


def _build_postings(
    rows: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's rows sorted shortest first, their postings by phrase, and the distinct phrases with counts.

    A phrase is counted once per document, so its highest-weight postings belong to the shortest documents.
    """
    rows = rows.sort_by([("n_words", "ascending"), ("doc", "ascending")])
    phrases, lengths = unpack_rows(rows["phrases"], np.uint64)
    distinct, codes = np.unique(phrases, return_inverse=True)
    codes, row = np.divmod(
        np.unique(
            codes * len(rows) + lengths_to_row_indices(lengths), return_counts=True
        )[0],
        len(rows),
    )
    return rows, row, distinct, np.bincount(codes)
