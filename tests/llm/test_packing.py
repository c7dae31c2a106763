"""Tests for retrieval-based sequence packing. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm.bm25 import (
    Bm25Stats,
    CorpusIndex,
    ShardIndex,
    winnow_phrases,
    word_hashes,
)
from featureloom.llm.packing import fill_windows, pack_by_retrieval, padded_sequences
from featureloom.llm.queries import PACKING_TOKENIZER, pack_documents, packed_pieces
from tests.llm.support import documents, table, encode_unchunked
from tests.support import collect_sorted_rows, stored


def assert_gapless(pieces, window):
    """Assert that sequences have no gaps and that each shard has at most one partially filled sequence."""
    lengths = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")[
        "length"
    ]
    assert (lengths.cumsum() - pieces["length"]).sort_index().equals(pieces["offset"])
    sizes = lengths.sum()
    assert (
        sizes.max() <= window
        and (sizes < window).groupby(sizes.index // 2**32).sum().max() <= 1
    )


def test_shard_index_scores_match_bm25_formula():
    docs = [[0, 1, 1, 2], [1, 3], [2, 2, 2, 3, 4, 4]]
    idf = [math.log(1 + (3 - n + 0.5) / (n + 0.5)) for n in (1, 2, 2, 2, 1)]

    def score(doc, terms):
        return sum(
            idf[t]
            * doc.count(t)
            * 2.2
            / (doc.count(t) + 1.2 * (0.25 + 0.75 * len(doc) / 4))
            for t in terms
        )

    index = ShardIndex(
        Bm25Stats(np.float32(idf), 4.0),
        np.concatenate(docs).astype(np.uint16),
        np.array([4, 2, 6]),
    )
    for seed, terms in enumerate(docs):
        assert index.scores(seed) == pytest.approx(
            [score(doc, set(terms)) for doc in docs]
        )


def test_word_hashes_ignore_case_and_punctuation_and_overlapping_texts_share_a_phrase():
    hashes, lengths = word_hashes(
        pa.array(["The extraordinary, the", "extraordinarily", "", "中文 é"])
    )
    assert (
        lengths.tolist() == [3, 1, 0, 3]
        and len(set(hashes)) == 6
        and hashes[0] == hashes[2]
    )
    rng = random.Random(0)
    for _ in range(50):
        passage, *fillers = (
            " ".join(f"w{rng.random()}" for _ in range(n)) for n in (13, 40, 7, 19)
        )
        texts = pa.array(
            [
                f"{fillers[0]} {passage}",
                f"{fillers[1]} {passage} {fillers[2]}",
                "too short",
            ]
        )
        first, second, short = winnow_phrases(
            *word_hashes(texts), stride=23
        ).to_pylist()
        assert set(first) & set(second) and not short


def test_fill_windows_picks_best_unused_neighbours_and_seeds_next_window_with_overflow():
    scores = {0: [9, 1, 2, 5, 2], 2: [9, 1, 9, 9, 3]}
    pieces = fill_windows(
        np.array([4, 7, 15, 3, 2]), 10, lambda seed: np.array(scores[seed], float)
    )
    assert list(pieces) == [
        (0, 0, 4, 0, 0),
        (3, 0, 3, 0, 4),
        (2, 0, 3, 0, 7),
        (2, 3, 10, 1, 0),
        (2, 13, 2, 2, 0),
        (4, 0, 2, 2, 2),
        (1, 0, 6, 2, 4),
        (1, 6, 1, 3, 0),
    ]


def test_packs_same_topic_documents_together_with_multiple_shards(spark, word_encoder):
    topics = [
        "river boat fish water",
        "bread oven flour cake",
        "piano song drum choir",
        "planet star orbit moon",
    ]
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices(f"{topics[n % 4]} the and of".split(), k=30)))
        for n in range(600)
    ]
    pieces = pack_by_retrieval(
        documents(spark, rows), word_encoder, window=128, shard_bytes=27_000
    ).toPandas()
    assert_gapless(pieces, 128)
    assert (pieces["sequence_id"] // 2**32).nunique() == 4
    assert (
        (pieces["doc_id"] % 4).groupby(pieces["sequence_id"]).nunique() == 1
    ).mean() > 0.85


def reference_bm25(term_lists):
    """Return a function that computes a document's BM25 score, using a seed's distinct terms as the query."""
    counts = list(map(Counter, term_lists))
    avg_len = sum(map(len, term_lists)) / len(term_lists)
    doc_freq = Counter(term for doc_counts in counts for term in doc_counts)

    def score(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(term_lists[doc]) / avg_len)
        shared = [
            (doc_freq[term], counts[doc][term])
            for term in counts[seed].keys() & counts[doc].keys()
        ]
        return sum(
            math.log1p((len(counts) - df + 0.5) / (df + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for df, tf in shared
        )

    return score


def make_overlapping_text_pairs(n_pairs, own_words, shared_words):
    """Generate pairs of texts that share one passage, drawing words from a Zipf distribution."""
    rng = random.Random(n_pairs)
    words = [f"w{rank}" for rank in range(5000)]
    weights = np.cumsum(1 / np.arange(1, 5001)).tolist()
    passages = [
        rng.choices(words, cum_weights=weights, k=shared_words) for _ in range(n_pairs)
    ]
    return [
        rng.choices(words, cum_weights=weights, k=own_words) + passage
        for passage in passages * 2
    ]


def test_picks_best_unused_documents_in_shard_using_global_statistics(
    spark, word_encoder
):
    words = "river boat fish water bread oven flour cake piano song drum choir planet star orbit moon".split()
    rng = random.Random(0)
    texts = [
        rng.choices(words, k=rng.choice([3, 8, 20, 90])) + [f"rare{n // 3}"]
        for n in range(200)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    pieces = pack_by_retrieval(
        documents(spark, rows), word_encoder, window=64, shard_bytes=12_000
    ).toPandas()
    score = reference_bm25(texts)
    shards = pieces.groupby(pieces["sequence_id"] // 2**32)
    assert len(shards) > 2 and set(pieces["doc_id"]) == set(range(200))
    for _, shard_pieces in shards:
        unused = set(shard_pieces["doc_id"])
        for piece in shard_pieces.sort_values(["sequence_id", "offset"]).itertuples():
            if not piece.offset:
                seed = piece.doc_id
            elif not piece.start:
                assert score(seed, piece.doc_id) == pytest.approx(
                    max(score(seed, doc) for doc in unused)
                )
            unused.discard(piece.doc_id)


@pytest.mark.parametrize("n_pairs", [150, 1500])
def test_global_best_neighbour_is_colocated_regardless_of_shard_count(
    spark, word_encoder, n_pairs
):
    texts = make_overlapping_text_pairs(n_pairs, own_words=60, shared_words=30)
    rows = list(enumerate(map(" ".join, texts)))
    pieces = (
        pack_by_retrieval(documents(spark, rows), word_encoder, shard_bytes=20_000)
        .drop("ids")
        .toPandas()
    )
    shard_by_doc = dict(zip(pieces["doc_id"], pieces["sequence_id"] // 2**32))
    score = reference_bm25(texts)
    seeds = range(0, len(rows), len(rows) // 50)
    best = {
        seed: max(set(shard_by_doc) - {seed}, key=lambda doc: score(seed, doc))
        for seed in seeds
    }
    assert len(set(shard_by_doc.values())) > n_pairs / 30
    assert (
        np.mean([shard_by_doc[seed] == shard_by_doc[doc] for seed, doc in best.items()])
        >= 0.9
    )


def test_corpus_index_matches_brute_force_with_all_phrases_and_unlimited_probes(spark):
    rng = random.Random(0)
    texts = [rng.choices("abcd", k=rng.randint(4, 40)) for _ in range(80)]
    phrases = [{tuple(text[i : i + 4]) for i in range(len(text) - 3)} for text in texts]
    doc_freq = Counter(phrase for doc_phrases in phrases for phrase in doc_phrases)
    avg_len = sum(map(len, texts)) / 80

    def score(seed, doc):
        idf = sum(
            math.log1p((80.5 - n) / (n + 0.5))
            for n in map(doc_freq.get, phrases[seed] & phrases[doc])
        )
        return (
            (seed != doc) * idf / (1 + 1.2 * (0.25 + 0.75 * len(texts[doc]) / avg_len))
        )

    index = CorpusIndex.build(
        table(spark, list(enumerate(map(" ".join, texts))), "doc long, text string"),
        stride=1,
    )
    neighbours = dict(index.best_neighbours(probes=None).collect())
    for seed in range(80):
        assert score(seed, neighbours.get(seed, seed)) == pytest.approx(
            max(score(seed, doc) for doc in range(80))
        )


@pytest.mark.parametrize(("letters", "probes"), [("abc", 1), ("abcde", 4)])
def test_finds_best_neighbour_beyond_first_postings_of_common_phrases(
    spark, letters, probes
):
    rng = random.Random(0)
    texts = [rng.choices(letters, k=rng.randint(4, 40)) for _ in range(150)]
    texts += texts[:5] * 6 + [
        [*text, "own", f"end{n}"] for n, text in enumerate(texts[3:20] * 2)
    ]
    phrases = [{tuple(text[i : i + 4]) for i in range(len(text) - 3)} for text in texts]
    doc_freq = Counter(phrase for doc_phrases in phrases for phrase in doc_phrases)
    n_docs = len(texts)
    avg_len = sum(map(len, texts)) / n_docs

    def score(seed, doc):
        idf = sum(
            math.log1p((n_docs - n + 0.5) / (n + 0.5))
            for n in map(doc_freq.get, phrases[seed] & phrases[doc])
        )
        return (
            (seed != doc) * idf / (1 + 1.2 * (0.25 + 0.75 * len(texts[doc]) / avg_len))
        )

    index = CorpusIndex.build(
        table(spark, list(enumerate(map(" ".join, texts))), "doc long, text string"),
        stride=1,
    )
    neighbours = dict(index.best_neighbours(probes).collect())
    for seed in range(n_docs):
        assert score(seed, neighbours.get(seed, seed)) == pytest.approx(
            max(score(seed, doc) for doc in range(n_docs))
        )


def test_packs_each_token_of_edge_case_rows_once_and_spreads_duplicates_across_shards(
    spark, word_encoder
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "very long text " * 10_000),
        *[(4, "the same row again " * 10)] * 1000,
    ]
    packed = pack_by_retrieval(
        documents(spark, rows), word_encoder, window=64, shard_bytes=38_000
    )
    pieces = packed.na.fill(0).toPandas()
    assert_gapless(pieces, 64)
    actual = Counter(
        (piece.doc_id, piece.start + i, token, piece.doc_tokens)
        for piece in pieces.itertuples()
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [
        (doc_id or 0, encode_unchunked(PACKING_TOKENIZER, text, 1))
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, i, token, len(ids))
        for doc_id, ids in encoded
        for i, token in enumerate(ids)
    )
    duplicates = pieces[pieces["doc_id"] == 4]
    assert (
        duplicates.groupby(duplicates["sequence_id"] // 2**32)["length"].sum().max()
        < 10_000
    )
    assert pack_by_retrieval(documents(spark, []), word_encoder).count() == 0


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    padded = padded_sequences(
        table(spark, rows, "sequence_id long, offset long, length long, ids binary"),
        6,
        300,
    )
    assert [
        (*row[:3], np.frombuffer(row[3], "<u4").tolist())
        for row in collect_sorted_rows(padded)
    ] == [
        (0, [0, 2], 3, [5, 6, 7, 300, 300, 300]),
        (1, [0], 4, [1, 2, 3, 4]),
    ]


def test_pack_documents_queries_with_all_seed_terms(spark):
    repeated = """river boat fish water bread oven flour cake piano song drum planet star orbit moon house door wall
        roof floor table chair glass paper stone wood iron gold silver cloud rain snow wind fire""".split()
    single = """red blue green black white brown small large long short high low old young cold warm fast slow dark
        light hard soft rich poor early late open close north south east west left right""".split()
    texts = [repeated * 3 + single, repeated[:20], repeated[20:] + single]
    pieces = pack_documents(
        documents(
            spark, [(n, " ".join(["a", *words])) for n, words in enumerate(texts)]
        )
    )
    assert [
        doc_id for _, doc_id in sorted(pieces.select("offset", "doc_id").collect())
    ] == [0, 2, 1]


def test_packed_pieces_covers_every_document(spark, tiny_data):
    pieces = packed_pieces(spark, tiny_data).toPandas()
    assert_gapless(pieces, 2048)
    for row in stored(tiny_data, "documents.parquet").itertuples():
        ids, doc_pieces = (
            np.array(encode_unchunked(PACKING_TOKENIZER, row.text, 1), "<u4"),
            pieces[pieces["doc_id"] == row.doc_id],
        )
        doc_pieces = doc_pieces.sort_values("start")
        assert [
            zlib.crc32(part) for part in np.split(ids, doc_pieces["start"][1:])
        ] == list(doc_pieces["ids_crc32"])
