"""Test BM25 neighbour search with a bounded tile size on synthetic documents that share common phrases."""

import math
import random
from collections import Counter

import pytest

from featureloom.llm import bm25
from tests.llm.support import table


def test_small_tiles_preserve_best_neighbours_in_near_duplicate_cluster(
    spark, monkeypatch
):
    rng, n_docs = random.Random(0), 300
    texts = [
        [f"w{n}" if rng.random() < 0.85 else rng.choice("xy") for n in range(40)]
        for _ in range(n_docs)
    ]
    texts = [text[: rng.randint(20, 40)] for text in texts]
    phrases = [
        {tuple(text[start : start + 4]) for start in range(len(text) - 3)}
        for text in texts
    ]
    doc_freqs = Counter(phrase for doc_phrases in phrases for phrase in doc_phrases)
    avg_doc_length = sum(map(len, texts)) / n_docs

    def score(query, doc):
        idf = sum(
            math.log1p((n_docs - n + 0.5) / (n + 0.5))
            for n in map(doc_freqs.get, phrases[query] & phrases[doc])
        )
        return (
            (query != doc)
            * idf
            / (1 + 1.2 * (0.25 + 0.75 * len(texts[doc]) / avg_doc_length))
        )

    monkeypatch.setattr(bm25, "TILE_DOCUMENTS", 70)
    docs_df = table(
        spark, list(enumerate(map(" ".join, texts))), "doc long, text string"
    )
    neighbours = dict(
        bm25.CorpusIndex.build(docs_df, stride=1).best_neighbours(probes=2).collect()
    )
    for query in range(n_docs):
        assert score(query, neighbours.get(query, query)) == pytest.approx(
            max(score(query, doc) for doc in range(n_docs))
        )
