"""Align two tokenizations of the same text, for distilling a model into one with a different vocabulary.

Both token sequences decode to the same bytes. An as-of join matches each token's start offset to the token of the
other sequence that covers it, and joining in both directions gives every pair of tokens that *overlap*. Overlapping
tokens with the same end offset form a *link*. Links split both sequences into *groups* that decode to equal bytes.

Texts are aligned within their partitions, one batch at a time. Only the counts of linked id pairs are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from featureloom.functions.arrays import flatten_list_column
from featureloom.functions.values import named
from featureloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_rows,
    slices,
    unpack_rows,
)
from featureloom.llm.tokenizing import TextEncoder

# Bytes of text aligned per batch, and the number of pair counts a task buffers before merging them.
BATCH_BYTES = 1 << 19
MAX_PENDING_PAIRS = 1 << 20

# Optional output columns of ``TokenAligner.align``, in addition to the counts.
OUTPUT_TYPES = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "overlaps": "array<struct<a: int, b: int>>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "linked_ids": "binary",
}

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from 256 upward, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SENTENCEPIECE_SPACE = "▁"


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level ``tokenizers`` model and the decoded bytes of each id. Special tokens are treated as plain text."""

    encoder: TextEncoder
    spellings: pa.Array

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteLevelTokenizer:
        """Load the tokenizer from ``path``, which only needs to exist on the driver."""
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        to_latin1 = dict(enumerate(non_printable, 256))
        vocab = {
            token_id: token
            for token, token_id in json.loads(Path(path).read_bytes())["model"][
                "vocab"
            ].items()
        }
        token_bytes = [
            vocab.get(i, "").translate(to_latin1).encode("latin-1")
            for i in range(max(vocab) + 1)
        ]
        return cls(
            TextEncoder.load(spark, path, end_id=None, added_tokens=False),
            pa.array(token_bytes, pa.binary()),
        )

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed texts, returning the flattened token ids and the token count per text."""
        return self.encoder.encode(prefixed_texts)


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A SentencePiece model that adds its own prefix space, and the decoded bytes of each id."""

    shared: Broadcast
    spellings: pa.Array

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentencePieceTokenizer:
        """Load the model from ``path``, which only needs to exist on the driver."""
        model = SentencePieceProcessor(model_file=path)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
        ]
        return cls(
            spark.sparkContext.broadcast(model), pa.array(token_bytes, pa.binary())
        )

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed texts, returning the flattened token ids and the token count per text."""
        id_lists = self.shared.value.encode(
            [text[1:] for text in prefixed_texts.to_pylist()], num_threads=1
        )
        return flatten_list_column(pa.array(id_lists, pa.list_(pa.int32())))


Tokenizer = ByteLevelTokenizer | SentencePieceTokenizer


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, token sizes in bytes, and the token count per text."""

    ids: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> _TokenBatch:
        token_mask = (
            slice(None) if text_mask.all() else np.repeat(text_mask, self.per_text)
        )
        return _TokenBatch(
            self.ids[token_mask], self.sizes[token_mask], self.per_text * text_mask
        )

    def frame(self) -> pd.DataFrame:
        """Return one row per ``token``, with its ``document`` and its starting byte offset in the batch."""
        columns = (
            lengths_to_row_indices(self.per_text),
            lengths_to_offsets(self.sizes)[:-1],
            np.arange(len(self.ids)),
        )
        return pd.DataFrame(
            dict(zip(("document", "start", "token"), columns)), copy=False
        )


def _find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """For each token in ``left``, return the token in ``right`` that contains its first byte."""
    return pd.merge_asof(left[["document", "start"]], right, on="start", by="document")[
        "token"
    ].to_numpy()


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class _Alignment:
    """Token alignment for one batch. Pairs hold token indices within the batch, ordered by byte offset."""

    def __init__(self, a: _TokenBatch, b: _TokenBatch):
        self.a, self.b = a, b
        frame_a, frame_b = a.frame(), b.frame()
        a_to_b = _find_covering_tokens(frame_a, frame_b)
        b_to_a = _find_covering_tokens(frame_b, frame_a)
        # Deduplicate pairs with the same start offset, which both joins return.
        b_only = np.flatnonzero(a_to_b[b_to_a] != frame_b["token"].to_numpy())
        self.overlaps = tuple(
            np.insert(from_a, b_to_a[b_only] + 1, from_b)
            for from_a, from_b in (
                (frame_a["token"].to_numpy(), b_to_a[b_only]),
                (a_to_b, b_only),
            )
        )
        ends_a, ends_b = (
            np.cumsum(side.sizes)[indices]
            for side, indices in zip((a, b), self.overlaps)
        )
        link_idx = np.flatnonzero(ends_a == ends_b)
        self.links = tuple(indices[link_idx] for indices in self.overlaps)

    def per_text(self, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.diff(np.searchsorted(pairs[0], lengths_to_offsets(self.a.per_text)))

    def listed(self, pairs: tuple[np.ndarray, np.ndarray]) -> pa.Array:
        """Return one list of pairs per text, with token positions relative to the start of that text."""
        lengths = self.per_text(pairs)
        text_starts = (
            np.repeat(lengths_to_offsets(side.per_text)[:-1], lengths)
            for side in (self.a, self.b)
        )
        positions = [
            (indices - starts).astype(np.int32)
            for indices, starts in zip(pairs, text_starts)
        ]
        return _to_list_array(
            pa.StructArray.from_arrays(positions, ["a", "b"]), lengths
        )

    def groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialize the groups as text. ``id_strings`` has each id with four suffixes: comma, pipe, semicolon, none."""
        (last_a, last_b), a, b = (
            self.links,
            4 * self.a.ids.astype(np.int32),
            4 * self.b.ids.astype(np.int32),
        )
        a[last_a] += 1
        b[last_b] += 2
        b[np.cumsum(self.b.per_text)[self.b.per_text > 0] - 1] += 1
        merged = np.empty(len(a) + len(b), np.int32)
        merged[
            np.arange(len(a))
            + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))
        ] = a
        merged[
            np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        ] = b
        data, sizes = unpack_rows(id_strings.take(merged), np.uint8)
        offsets = lengths_to_offsets(sizes)[
            lengths_to_offsets(self.a.per_text + self.b.per_text)
        ]
        return pack_rows(data, np.diff(offsets)).view(pa.string())


@dataclass(frozen=True)
class TokenAligner:
    """Aligns the output of tokenizers ``a`` and ``b``. Each text is prefixed with a space before it is tokenized."""

    a: Tokenizer
    b: Tokenizer

    def align(
        self,
        docs: DataFrame,
        outputs: Sequence[str] = tuple(OUTPUT_TYPES),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, and the requested ``outputs``:

        - ``ids_a`` and ``ids_b``: the token ids.
        - ``overlaps`` and ``links``: pairs of indices into those arrays. Each group ends in one link.
        - ``groups``: the ids of each group serialized as text, e.g. ``a1,a2|b1;a3|b2,b3``.
        - ``linked_ids``: the id pair of each link, packed for :meth:`count_links` and :meth:`score_links`.

        A text has no tokens if it is null, empty, or fails to round-trip through either tokenizer. Texts are never
        split or truncated. Every row is treated as a document, even if its id is null or duplicated. Other columns
        are ignored, and empty input produces empty output.
        """
        input_df = docs.select(
            named(id_col).alias("doc_id"), named(text_col).cast("binary").alias("text")
        )
        columns = {"n_a": "long", "n_b": "long", "n_groups": "long"} | {
            name: OUTPUT_TYPES[name] for name in outputs
        }

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"]
                for texts in slices(batch["text"], BATCH_BYTES):
                    alignment = self._align(texts)
                    values = (self._column(alignment, name) for name in columns)
                    yield pa.record_batch(
                        [ids[: len(texts)], *values], ["doc_id", *columns]
                    )
                    ids = ids[len(texts) :]

        schema = ", ".join(
            [input_df.select("doc_id").schema.toDDL(), *map(" ".join, columns.items())]
        )
        return input_df.mapInArrow(align_batches, schema)

    def count_links(self, aligned: DataFrame) -> DataFrame:
        """Return the total ``count`` of each linked ``(id_a, id_b)``. ``is_best`` marks the top count per ``id_b``.

        One token of a link is always a suffix of the other, so the result size is bounded by the vocabularies alone.
        """

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = []
            for chunk in (
                chunk for batch in batches for chunk in slices(batch["linked_ids"])
            ):
                pending.append(
                    np.unique(
                        unpack_rows(chunk, self._pair_type)[0], return_counts=True
                    )
                )
                if sum(len(pairs) for pairs, _ in pending[1:]) > MAX_PENDING_PAIRS:
                    pending = [_merge_counts(pending)]
            if pending:
                pairs, counts = _merge_counts(pending)
                yield pa.record_batch(
                    [*np.divmod(pairs.astype(np.int64), len(self.b.spellings)), counts],
                    names,
                )

        names = ["id_a", "id_b", "count"]
        partial_counts = aligned.select("linked_ids").mapInArrow(
            count_partition, "id_a long, id_b long, count long"
        )
        counts = partial_counts.groupBy("id_a", "id_b").agg(
            F.sum("count").alias("count")
        )
        return counts.withColumn(
            "is_best", col("count") == F.max("count").over(Window.partitionBy("id_b"))
        )

    def score_links(self, aligned: DataFrame, counts: DataFrame) -> DataFrame:
        """Add ``n_links``, ``n_best`` (links marked best in ``counts``) and ``count_sum`` (over all links) to each row.

        ``counts`` may come from another corpus; pairs missing from it count as 0.
        """
        table = counts.toArrow().sort_by([("id_a", "ascending"), ("id_b", "ascending")])
        id_a, id_b, *metrics = (
            table[name].to_numpy() for name in ("id_a", "id_b", "is_best", "count")
        )
        pair_keys = (id_a * len(self.b.spellings) + id_b).astype(self._pair_type)
        lookup = aligned.sparkSession.sparkContext.broadcast(
            (pair_keys, *(np.append(metric, 0) for metric in metrics))
        )

        def score_chunk(chunk: pa.Array) -> pa.Array:
            pair_keys, *metrics = lookup.value
            pairs, lengths = unpack_rows(chunk, pair_keys.dtype)
            indices = (
                pc.index_in(pairs, value_set=pa.array(pair_keys))
                .fill_null(len(pair_keys))
                .to_numpy()
            )
            sums = (
                np.diff(
                    lengths_to_offsets(metric[indices])[lengths_to_offsets(lengths)]
                )
                for metric in metrics
            )
            return pa.StructArray.from_arrays(
                [lengths, *sums], ["n_links", "n_best", "count_sum"]
            )

        @arrow_udf("n_links long, n_best long, count_sum long")
        def score_udf(linked_ids: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_chunk(chunk) for chunk in slices(linked_ids)]
            )

        return aligned.withColumn("_scores", score_udf("linked_ids")).select(
            *map(named, aligned.columns), "_scores.*"
        )

    @property
    def _pair_type(self) -> str:
        return (
            "<u4" if len(self.a.spellings) * len(self.b.spellings) <= 1 << 32 else "<u8"
        )

    @cached_property
    def _numerals(self) -> pa.Array:
        ids = range(max(len(self.a.spellings), len(self.b.spellings)))
        return pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in (",", "|", ";", "")],
            pa.large_binary(),
        )

    def _align(self, texts: pa.Array) -> _Alignment:
        prefixed_texts = pc.binary_join_element_wise(b"", texts, b" ")
        sides = []
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for tokenizer in (self.a, self.b):
            ids, token_counts = tokenizer.encode(prefixed_texts)
            data, sizes = unpack_rows(tokenizer.spellings.take(ids), np.uint8)
            decoded = pack_rows(
                data,
                np.diff(lengths_to_offsets(sizes)[lengths_to_offsets(token_counts)]),
            )
            is_valid &= pc.equal(decoded, prefixed_texts).to_numpy(zero_copy_only=False)
            sides.append(_TokenBatch(ids, sizes, token_counts.astype(np.int64)))
        return _Alignment(*(side.of_texts(is_valid) for side in sides))

    def _column(self, alignment: _Alignment, name: str) -> np.ndarray | pa.Array:
        side = alignment.a if name.endswith("_a") else alignment.b
        match name:
            case "n_a" | "n_b":
                return side.per_text
            case "ids_a" | "ids_b":
                return _to_list_array(side.ids.astype(np.int32), side.per_text)
            case "n_groups":
                return alignment.per_text(alignment.links)
            case "overlaps" | "links":
                return alignment.listed(getattr(alignment, name))
            case "groups":
                return alignment.groups(self._numerals)
        id_a, id_b = (
            tokens.ids[idx].astype(self._pair_type)
            for tokens, idx in zip((alignment.a, alignment.b), alignment.links)
        )
        return pack_rows(
            id_a * len(self.b.spellings) + id_b, alignment.per_text(alignment.links)
        )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    values, counts = map(np.concatenate, zip(*partial_counts))
    distinct, group_idx = np.unique(values, return_inverse=True)
    return distinct, np.bincount(group_idx, counts).astype(np.int64)
