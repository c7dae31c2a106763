"""Tests for word-by-word encoding, perfect hashing and the token store. All texts are synthetic."""

import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from featureloom.llm import tokenizing
from featureloom.llm.perfect_hash import find_pilots, hash_to_buckets, hash_to_slots
from featureloom.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER, stored_token_ids
from featureloom.llm.token_store import TokenStore, write_token_store
from featureloom.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.support import documents, table, encode_unchunked
from tests.support import collect_sorted_rows, stored

WHITE_SPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
TEXT_FRAGMENTS = [
    *WHITE_SPACE,
    *"      \n\n..,,'!-%7aaAséÉß×÷ΣİĀ中🙂\0\u0301\u180e",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
]


def make_edge_case_texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(4000)
    ]


def encode_to_lists(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_word_by_word_encoding_matches_whole_text_encoding(spark, name):
    encoder = TextEncoder.load(spark, get_tokenizer_path(name), 2)
    texts = make_edge_case_texts()
    assert encoder.word_by_word and encode_to_lists(encoder, texts) == [
        encode_unchunked(name, text, 2) for text in texts
    ]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_word_cache_returns_same_ids_after_slot_collisions_and_eviction(
    spark, name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 6)
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    encoder = TextEncoder.load(spark, get_tokenizer_path(name), 2)
    rng = random.Random(0)
    words = [
        stem + end
        for stem in ("", "a" * 13, "a" * 14, "A" * 15)
        for end in ("b", "c", "\0", "\0\0", "J\u030c")
    ]
    words += ["".join(rng.choices(tokenizing.PLAIN_LETTERS, k=3)) for _ in range(80)]
    for _ in range(20):
        texts = [rng.choice(" \n").join(rng.choices(words, k=10)) for _ in range(20)]
        assert encode_to_lists(encoder, texts) == [
            encode_unchunked(name, text, 2) for text in texts
        ]
    all_letters = " " + " ".join(
        f"{letter}a{letter}" for letter in tokenizing.PLAIN_LETTERS
    )
    assert encode_to_lists(encoder, [all_letters]) == [
        encode_unchunked(name, all_letters, 2)
    ]


def test_other_tokenizers_fall_back_to_whole_text_encoding_and_widen_dtype_if_needed(
    spark, tmp_path
):
    config = json.loads(Path(get_tokenizer_path(STORE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    encoder = TextEncoder.load(spark, str(path), 70_000)
    tokenizer = Tokenizer.from_file(str(path))
    texts = make_edge_case_texts()
    assert not encoder.word_by_word and encoder.dtype == "<u4"
    assert encode_to_lists(encoder, texts) == [
        [*tokenizer.encode(text).ids, 70_000] for text in texts
    ]


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(n):
    for keys in (
        np.arange(n, dtype=np.uint64),
        np.random.default_rng(n).integers(0, 1 << 63, n, np.uint64),
    ):
        assert np.array_equal(
            np.sort(
                hash_to_slots(keys, find_pilots(keys)[hash_to_buckets(keys, n)], n)
            ),
            np.arange(n),
        )


def test_edge_case_rows_round_trip_by_key_and_are_stored_in_key_order(
    spark, byte_encoder, tmp_path
):
    texts = {None: "no key", -5: None, 0: "", 1: "twice", 2: "long " * 300_000} | {
        n: f"text {n}" for n in range(3, 300)
    }
    rows = [*texts.items(), (1, "twice"), (1, "other")]
    store_dir = f"{tmp_path}/a store"
    write_token_store(
        documents(spark, rows),
        store_dir,
        byte_encoder,
        shard_bytes=100_000,
        part_keys=40,
    )
    store = TokenStore.open(spark, store_dir)
    raw_ids = np.concatenate(
        [
            np.fromfile(f"{store_dir}/{name}.bin", "<u2")
            for name, *_ in store.shards
            if name
        ]
    )

    keys_df = documents(spark, [(key, None) for key in [*texts, 1, *range(1000, 1500)]])
    actual = store.read(keys_df, "doc_id").orderBy("start").collect()
    assert [row.key for row in actual] == [None, -5, 0, 1, 1, *range(1, 300)]
    assert np.array_equal(
        np.frombuffer(b"".join(row.ids for row in actual), "<u4"), raw_ids
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()
    for key in [*texts, 300, "text"]:
        expected = sorted(
            encode_unchunked(STORE_TOKENIZER, text, 2)
            for row_key, text in rows
            if row_key == key
        )
        assert sorted(ids.tolist() for ids in store.get(key)) == expected


def test_hot_key_spreads_across_shards_and_uses_one_slot(spark, byte_encoder, tmp_path):
    docs = documents(
        spark, [(n, f"text {n}") if n % 3 else (300, "again") for n in range(900)]
    )
    store = write_token_store(docs, str(tmp_path), byte_encoder, shard_bytes=700)
    assert (
        max(n for _, n, _ in store.shards) < 150
        and sum(n for _, n in store.parts) == 601
    )
    assert [ids.tolist() for ids in store.get(300)] == [
        encode_unchunked(STORE_TOKENIZER, "again", 2)
    ] * 300
    assert len(set(collect_sorted_rows(store.read(docs, "doc_id"), "start"))) == 900


def test_store_supports_string_keys_and_ignores_files_from_failed_attempts(
    spark, byte_encoder, tmp_path
):
    docs = table(spark, [("é/1", "one"), ("", "two")], "url string, text string")
    write_token_store(docs, str(tmp_path), byte_encoder, key_col="url")
    (tmp_path / "ids" / "0000000-unfinished.bin").write_bytes(b"\xff" * 7)
    store = TokenStore.open(spark, str(tmp_path))
    assert store.get("é/1")[0].tolist() == encode_unchunked(STORE_TOKENIZER, "one", 2)
    assert collect_sorted_rows(store.read(docs, "url"), "key", "start") == [
        ("", 0),
        ("é/1", 2),
    ]


def test_empty_store_returns_no_results(spark, byte_encoder, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), byte_encoder)
    assert (
        store.get(1) == []
        and store.read(documents(spark, [(1, "")]), "doc_id").count() == 0
    )


def test_stored_token_ids_covers_every_document(spark, tiny_data):
    expected, start = [], 0
    for row in (
        stored(tiny_data, "documents.parquet").sort_values("doc_id").itertuples()
    ):
        ids = np.array(encode_unchunked(STORE_TOKENIZER, row.text, 2), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(stored_token_ids(spark, tiny_data)) == expected
