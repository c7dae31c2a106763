"""Tokenization with a ``tokenizers`` file, using a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from featureloom.llm.batches import lengths_to_offsets, pack_rows, unpack_rows

# Each worker caches text pieces shorter than KEY_BYTES in 2**SLOT_BITS slots, and resets once ids exceed MEMO_BYTES.
KEY_BYTES = 16
SLOT_BITS = 20
MEMO_BYTES = 24 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bit masks, indexed by piece length, that select the piece's bytes from the two 64-bit halves of a cache key.
KEY_MASKS = (0xFF * np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)).view("<u8")
# Number of uncached pieces per tokenizer call.
PIECE_BATCH_SIZE = 256
# Letters in the Latin, Greek and Cyrillic blocks. No pair of them composes under Unicode normalization.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# Tokenizer steps whose output is unchanged if the text is first split at word boundaries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Punctuation that ends the preceding word.
WORD_TERMINATORS = '!"#$%&()*+,-./:;=?'


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


IS_TERMINATOR = _byte_lookup_table(WORD_TERMINATORS.encode())
IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
# After 0xC3, every continuation byte completes a Latin-1 letter, except for the multiplication and division signs.
ENDS_LATIN_LETTER = ~_byte_lookup_table(b"\x97\xb7")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
MAY_BE_MULTIBYTE_SPACE = _byte_lookup_table(b"\x80\x81\x9a\xa0\xc2")


def get_tokenizer_path(name: str) -> str:
    """Resolve ``name`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encodes_word_by_word(definition: dict) -> bool:
    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_split_safe(token: dict) -> bool:
        is_literal = not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return is_literal and not set(token["content"]) & set(WORD_TERMINATORS + " \n")

    pre_tokenizer_steps = get_steps(definition["pre_tokenizer"], "pretokenizers")
    other_steps = (
        get_steps(definition["normalizer"], "normalizers") + pre_tokenizer_steps[1:]
    )
    return (
        bool(pre_tokenizer_steps)
        and matches_any(pre_tokenizer_steps[0], WORD_PRE_TOKENIZERS)
        and all(matches_any(step, WORD_SAFE_STEPS) for step in other_steps)
        and all(map(is_split_safe, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 bytes: the start of whitespace, or punctuation after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[2:] < 0x40)
    prev2 = data[candidates]
    prev = data[1:][candidates]
    curr = data[2:][candidates]
    after_non_space = (prev > 0x20) & ~((prev >= 0x80) & MAY_BE_MULTIBYTE_SPACE[prev2])
    after_letter = IS_LETTER[prev] | ((prev2 == 0xC3) & ENDS_LATIN_LETTER[prev])
    is_boundary[2:][candidates] = (
        ((curr == 0x20) | (curr == 0x0A)) & after_non_space
    ) | (IS_TERMINATOR[curr] & after_letter)
    return is_boundary


def _encode_individually(
    tokenizer: Tokenizer, pieces: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    texts = [piece.decode(errors="replace") for piece in pieces]
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(id_lists), np.int64), np.fromiter(
        map(len, id_lists), np.int64
    )


class _PlainWordEncoder:
    """Fast path that encodes space-prefixed words of plain letters as one string, three times as fast as one by one.

    Normalization and pre-tokenization map these letters independently, so a translation table replaces both.
    The vocabulary marks either the last or the first token of a word, which is used to split the ids by word.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return " ".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        letters = [
            letter for letter in PLAIN_LETTERS if " " not in preprocess(f"a{letter}a")
        ]
        self.pattern = f"^ [{''.join(letters)}]+$"
        self._table = str.maketrans(
            {" ": " " + preprocess(" a")[:-1]}
            | {letter: preprocess(letter) for letter in letters}
        )
        self._folded = np.arange(256, dtype=np.uint8)
        for char, replacement in zip(
            "\n" + string.ascii_uppercase, " " + string.ascii_lowercase
        ):
            if preprocess(f"{char}a") == preprocess(f"{replacement}a"):
                self._folded[ord(char)] = ord(replacement)
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._suffix = tokenizer.model.end_of_word_suffix
        vocab = tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocab.values()) + 1, bool)
        prefix = preprocess(" a")[:-1]
        for token, token_id in vocab.items():
            self._is_marked[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(prefix)
            )

    def fold(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Normalize each piece's leading newline and capital where the ids are unaffected, to improve cache hits.

        An uppercase letter is preserved before a character outside Latin-1, which may be a combining mark.
        """
        data, starts = data.copy(), starts[: np.searchsorted(starts, len(data) - 2)]
        candidates = starts[
            (data[starts] == 0x0A) | (data[starts + 1] - np.uint8(0x41) < 26)
        ]
        space_positions = candidates[
            (data[candidates] <= 0x20) & (data[candidates + 2] < 0xC4)
        ]
        for positions in (space_positions, space_positions + 1):
            data[positions] = self._folded[data[positions]]
        return data

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b"".join(words).decode().translate(self._table).encode()
        ids, _ = _encode_individually(self._model, [text])
        if len(boundaries := np.flatnonzero(self._is_marked[ids])) != len(words):
            return _encode_individually(self._model, text.split(b" ")[1:])
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self._suffix
            else np.diff(boundaries, append=len(ids))
        )


class _WorkerEncoder:
    """A worker-local tokenizer with a cache of token ids for previously seen text pieces."""

    def __init__(self, definition: str, dtype: str, word_by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = dtype
        self.ids = pa.array([], pa.binary())
        self.slots = np.zeros((1 << SLOT_BITS, 3), np.uint64)
        added_initials = (
            token.content[0]
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        use_fast_path = (
            word_by_word
            and isinstance(self.tokenizer.model, models.BPE)
            and not any(map(str.isalpha, added_initials))
        )
        self.plain_words = _PlainWordEncoder(self.tokenizer) if use_fast_path else None

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode the pieces delimited by ``offsets``, using a direct-mapped cache keyed by their bytes and length."""
        if self.ids.nbytes > MEMO_BYTES:
            self.ids, self.slots = pa.array([], pa.binary()), np.zeros_like(self.slots)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), KEY_BYTES)
        windows = np.ndarray(
            len(data) + 9,
            "<u8",
            np.append(data, np.zeros(KEY_BYTES, np.uint8)),
            strides=1,
        )
        head = windows[starts] & KEY_MASKS[:, 0].take(sizes)
        tail = windows[8:][starts] & KEY_MASKS[:, 1].take(sizes)
        tail |= sizes.view(np.uint64) << 56
        slot_indices = (
            (head ^ head >> 29) + tail * HASH_MULTIPLIER
        ) * HASH_MULTIPLIER >> (64 - SLOT_BITS)
        cached_head, cached_tail, rows = self.slots.take(
            slot_indices.view(np.int64), axis=0
        ).T

        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))
        uncached = pc.dictionary_encode(pack_rows(data, np.diff(offsets)).take(misses))
        rows[misses] = len(self.ids) + uncached.indices.to_numpy()
        self.ids = pa.concat_arrays([self.ids, self._encode_new(uncached.dictionary)])
        cacheable = misses[sizes[misses] < KEY_BYTES]
        self.slots[slot_indices[cacheable]] = np.column_stack(
            [head[cacheable], tail[cacheable], rows[cacheable]]
        )
        return self.ids.take(rows)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        is_plain = pa.repeat(False, len(pieces))
        encoded = pa.nulls(len(pieces), pa.binary())
        if self.plain_words:
            is_plain = pc.match_substring_regex(
                pieces.view(pa.string()), self.plain_words.pattern
            )
        encoders = (is_plain, self.plain_words), (
            pc.invert(is_plain),
            partial(_encode_individually, self.tokenizer),
        )
        for mask, encoder in encoders:
            subset = pieces.filter(mask).to_numpy(zero_copy_only=False).tolist()
            if batches := [
                encoder(subset[i : i + PIECE_BATCH_SIZE])
                for i in range(0, len(subset), PIECE_BATCH_SIZE)
            ]:
                ids, lengths = map(np.concatenate, zip(*batches))
                encoded = pc.replace_with_mask(
                    encoded, mask, pack_rows(ids.astype(self.dtype), lengths)
                )
        return encoded


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer for Spark tasks. Output matches encoding each full text, followed by ``end_id`` if set."""

    shared: Broadcast
    vocabulary_size: int
    end_id: int | None
    word_by_word: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        end_id: int | None,
        added_tokens: bool = True,
    ) -> TextEncoder:
        """Load and broadcast the tokenizer file at ``path``, which only needs to exist on the driver.

        If ``added_tokens`` is false, added tokens such as special tokens are encoded as ordinary text.
        """
        definition = json.loads(Path(path).read_bytes()) | (
            {} if added_tokens else {"added_tokens": []}
        )
        vocab = definition["model"]["vocab"]
        ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        vocab_size = (
            max(
                end_id or 0,
                *ids,
                *(token["id"] for token in definition["added_tokens"]),
            )
            + 1
        )
        broadcast_state = spark.sparkContext.broadcast(
            {"definition": json.dumps(definition)}
        )
        return cls(
            broadcast_state, vocab_size, end_id, _encodes_word_by_word(definition)
        )

    @property
    def dtype(self) -> str:
        """The narrowest little-endian unsigned dtype that fits every token id."""
        return "<u2" if self.vocabulary_size <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        # Workers reuse broadcast values across tasks, so cache the encoder there.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = _WorkerEncoder(
                state["definition"], self.dtype, self.word_by_word
            )

        data, lengths = unpack_rows(texts, np.uint8)
        text_offsets = lengths_to_offsets(lengths)
        is_boundary = (
            _find_word_boundaries(data)
            if self.word_by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        if word_encoder := state["encoder"].plain_words:
            data = word_encoder.fold(data, piece_offsets)
        ids, tokens_per_piece = unpack_rows(
            state["encoder"].encode(data, piece_offsets), self.dtype
        )
        token_offsets = lengths_to_offsets(tokens_per_piece)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        if self.end_id is None:
            return ids, np.diff(token_offsets)
        return (
            np.insert(ids, token_offsets[1:], self.end_id),
            np.diff(token_offsets) + 1,
        )
