"""Test tokenizer alignment against a byte-by-byte reference implementation. The edge-case texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from featureloom.llm.alignment import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    TokenAligner,
)
from featureloom.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, token_alignments
from featureloom.llm.tables import DOCUMENTS
from featureloom.llm.tokenizing import get_tokenizer_path
from tests.llm.support import documents
from tests.support import read_records, collect_sorted_rows, write_table

TEXT_FRAGMENTS = [
    *"  \n\t\r\0.,'é😀中 ",
    "é",
    "the",
    "'s",
    "123",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "unbelievable",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "a▁b",
    *("".join(random.Random(n).choices(TEXT_FRAGMENTS, k=12)) for n in range(300)),
]


@cache
def plain_tokenizers():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    code_points = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    byte_decoder = dict(
        zip(code_points, sorted(range(256), key=lambda byte: byte not in code_points))
    )
    return (
        tokenizer_a,
        byte_decoder,
        SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_TOKENIZER)),
    )


def reference_alignment(text):
    """Return both tokenizers' IDs and the overlaps, links and groups derived from the tokens covering each byte."""
    tokenizer_a, byte_decoder, tokenizer_b = plain_tokenizers()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    bytes_a = [
        bytes(byte_decoder[ord(char)] for char in token) for token in encoded.tokens
    ]
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(tokenizer_b.id_to_piece, ids_b)
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], [], [], [], ""
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (bytes_a, bytes_b)
    )
    overlaps = list(dict.fromkeys(zip(*byte_to_token)))
    ids_a = encoded.ids
    links = [
        (i, j)
        for (i, j), (k, m) in zip(overlaps, [*overlaps[1:], (-1, -1)])
        if i != k and j != m
    ]
    groups = (
        "|".join(
            ",".join(map(str, ids))
            for ids in (ids_a[i + 1 : k + 1], ids_b[j + 1 : m + 1])
        )
        for (i, j), (k, m) in zip([(-1, -1), *links], links)
    )
    return ids_a, ids_b, overlaps, links, ";".join(groups)


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(
        ByteLevelTokenizer.load(spark, get_tokenizer_path(BYTE_TOKENIZER)),
        SentencePieceTokenizer.load(spark, get_tokenizer_path(PIECE_TOKENIZER)),
    )


def test_alignment_matches_reference_on_edge_cases(spark, aligner):
    actual = aligner.align(documents(spark, list(enumerate(EDGE_CASE_TEXTS)))).collect()
    for row in actual:
        pairs = (list(map(tuple, structs)) for structs in (row.overlaps, row.links))
        assert (row.ids_a, row.ids_b, *pairs, row.groups) == reference_alignment(
            EDGE_CASE_TEXTS[row.doc_id]
        )
        assert (row.n_a, row.n_b, row.n_groups) == (
            len(row.ids_a),
            len(row.ids_b),
            len(row.links),
        )
    assert len(actual) == len(EDGE_CASE_TEXTS) and sorted(
        row.doc_id for row in actual if not row.n_a
    ) == [0, 1, 4]


def test_score_links_handles_unseen_pairs_and_empty_input(spark, aligner):
    known_df, new_df, empty_df = (
        aligner.align(documents(spark, rows))
        for rows in ([(1, "the the")], [(2, "the cat")], [])
    )
    counts = aligner.count_links(known_df)
    assert collect_sorted_rows(
        aligner.score_links(new_df, counts), "n_links", "n_best", "count_sum"
    ) == [(2, 1, 2)]
    assert aligner.score_links(empty_df, aligner.count_links(empty_df)).collect() == []


def test_token_alignments_counts_links_across_corpus(spark, tiny_data, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a very long text " * 35_000,
        *(row["text"] for row in read_records(tiny_data, DOCUMENTS)),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    alignments = [reference_alignment(text) for _, text in rows]
    pairs_per_doc = [
        [(ids_a[i], ids_b[j]) for i, j in links]
        for ids_a, ids_b, _, links, _ in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in pairs)
    max_counts = {id_b: count for (_, id_b), count in reversed(counts.most_common())}
    expected = Counter(
        (
            *(doc_id, len(ids_a), len(ids_b), len(pairs), len(pairs)),
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for (doc_id, _), (ids_a, ids_b, _, _, groups), pairs in zip(
            rows, alignments, pairs_per_doc
        )
    )
    data = write_table(
        tmp_path, DOCUMENTS, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert Counter(map(tuple, token_alignments(spark, data).collect())) == expected
