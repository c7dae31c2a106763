"""Language identification for mixed-language text, using script filtering and Viterbi decoding over words.

Each word is scored by its character n-grams under every language whose training text uses its script.
Decoding applies a penalty to each language switch, so an isolated foreign word takes the language of
its sentence, while a longer foreign passage becomes a separate span.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from featureloom.functions.values import ColumnOrName, as_column, named
from featureloom.llm.batches import (
    SLICE_BYTES,
    WordBatch,
    lengths_to_offsets,
    lengths_to_row_indices,
    slices,
    unpack_rows,
)
from featureloom.runtime import collect_bounded

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"

# The model stores two tables of NGRAM_BUCKETS hashed n-grams per language, 1 MB each.
NGRAM_BITS = 18
NGRAM_BUCKETS = 1 << NGRAM_BITS
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256

# Interpolation weight of the pooled distribution in each language's n-gram probabilities.
SMOOTHING = 0.02
# A language is a candidate for a script if at least this fraction of its training letters use that script.
MIN_SCRIPT_RATIO = 0.02

# Unicode blocks for each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Character class IDs. The scripts in SCRIPT_RANGES are numbered from OTHER_SCRIPT + 1.
BOUNDARY, MARK, OTHER_SCRIPT = 0, 1, 2
N_CHAR_CLASSES = OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)
# Scripts in which one character carries as much information as several alphabetic letters.
SYLLABIC_CLASSES = [
    OTHER_SCRIPT + 1 + list(SCRIPT_RANGES).index(name)
    for name in ("Hangul", "Ethiopic", "Kana", "Han")
]


def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category != "L":
        return MARK if category == "M" else BOUNDARY
    scripts = enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1)
    return next(
        (
            class_id
            for class_id, ranges in scripts
            if any(lo <= code_point <= hi for lo, hi in ranges)
        ),
        OTHER_SCRIPT,
    )


class WordCharacters:
    """Character arrays for distinct words, lowercased and concatenated with a space before each word."""

    def __init__(self, words: np.ndarray):
        text = b" ".join([b"", *words, b""]).decode(errors="replace").lower()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
        class_lookup[unique_code_points] = [
            _classify_code_point(code_point) for code_point in unique_code_points
        ]
        self.classes = class_lookup[code_points]
        self.symbols = np.where(self.classes == BOUNDARY, np.uint32(0x20), code_points)
        self.borders = np.flatnonzero(code_points == 0x20)

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket of the n-gram starting at each character (0 if none).

        An n-gram may start or end with a boundary, but must have no interior boundary and at least one letter.
        """
        size = len(self.symbols) - 1
        symbols = np.pad(self.symbols, (0, MAX_NGRAM_LENGTH))
        is_word_char = np.pad(self.classes != BOUNDARY, (0, MAX_NGRAM_LENGTH))
        hashes = np.zeros(size, np.uint32)
        within_word = np.ones(size, bool)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (
                (hashes ^ (hashes >> 15)) + symbols[length - 1 :][:size]
            ) * np.uint32(0x9E3779B1)
            if length > 2:
                within_word &= is_word_char[length - 2 :][:size]
            is_valid = (
                within_word
                if length > 2
                else is_word_char[:size] | is_word_char[length - 1 :][:size]
            )
            yield np.maximum(hashes >> (32 - NGRAM_BITS), 1) * is_valid

    def per_word(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-character values by word."""
        return reducer.reduceat(values, self.borders[:-1])


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the n-gram bucket counts for ``texts``, followed by the character class counts."""
    words = WordBatch.of(texts)
    chars = WordCharacters(words.distinct)
    weights = np.repeat(np.bincount(words.codes), np.diff(chars.borders)).astype(
        np.float64
    )
    ngram_counts = sum(
        np.bincount(buckets, weights, NGRAM_BUCKETS) for buckets in chars.grams()
    )
    ngram_counts[0] = 0
    return np.concatenate(
        [ngram_counts, np.bincount(chars.classes[:-1], weights, N_CHAR_CLASSES)]
    ).astype(np.int64)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state for each row of ``scores``, which holds concatenated sequences of the given lengths.

    Each state change costs ``penalty``. Decoding is vectorised across sequences, one position per step.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(active_counts)
    positions = lengths_to_row_indices(active_counts)
    row_indices = (
        lengths_to_offsets(lengths)[longest_first][
            np.arange(len(scores)) - step_offsets[positions]
        ]
        + positions
    )
    transitions = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            active_counts[1:].tolist(),
        )
    )

    # Score of the best path ending in each state, relative to the best path at that position.
    path_scores = np.ascontiguousarray(scores[row_indices].T)
    path_scores -= path_scores.max(axis=0)
    for prev_offset, offset, n_active in transitions:
        step_scores = path_scores[:, offset : offset + n_active]
        step_scores += np.maximum(
            path_scores[:, prev_offset : prev_offset + n_active], -penalty
        )
        step_scores -= step_scores.max(axis=0)

    states = path_scores.argmax(axis=0)
    columns = np.arange(len(scores))
    for prev_offset, offset, n_active in reversed(transitions):
        next_states = states[offset : offset + n_active]
        keep_state = (
            path_scores[next_states, columns[prev_offset : prev_offset + n_active]]
            >= -penalty
        )
        np.copyto(
            states[prev_offset : prev_offset + n_active], next_states, where=keep_state
        )
    path = np.empty_like(states)
    path[row_indices] = states
    return path


def _score_words(
    words: WordBatch, log_probs: np.ndarray, script_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct word's language scores, its letter count, and whether any language uses its script."""
    chars = WordCharacters(words.distinct)
    scores = (
        chars.per_word(
            sum(log_probs.take(buckets, axis=0) for buckets in chars.grams())
        )
        / MAX_NGRAM_LENGTH
    )
    letter_counts = chars.per_word((chars.classes >= OTHER_SCRIPT).astype(np.int32))
    is_candidate = script_mask[chars.per_word(chars.classes, np.maximum)]
    has_known_script = is_candidate.any(axis=1)
    scores[~is_candidate] = -np.inf
    scores[~has_known_script] = 0
    return scores, letter_counts, has_known_script


def _word_gains(
    words: WordBatch, lang_ids: np.ndarray, gains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total gain and count of each word's syllable-sized n-grams, under its assigned language."""
    chars = WordCharacters(words.distinct)
    is_syllabic = np.isin(chars.classes[:-1], SYLLABIC_CLASSES)
    near_syllabic = is_syllabic | np.append(is_syllabic[1:], False)
    unigrams, _, *longer_ngrams = chars.grams()
    syllable_ngrams = [
        unigrams * is_syllabic,
        *(buckets * ~near_syllabic for buckets in longer_ngrams),
    ]
    gain_sums = chars.per_word(
        sum(gains.take(buckets, axis=0) for buckets in syllable_ngrams)
    )
    return (
        gain_sums[words.codes, lang_ids],
        chars.per_word(sum(buckets > 0 for buckets in syllable_ngrams))[words.codes],
    )


def _byte_to_char_offsets(
    texts: pa.Array, text_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets in the concatenated ``texts`` to code point offsets within each text."""
    data, lengths = unpack_rows(texts, np.uint8)
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    text_starts, *char_offsets = (
        pos - np.searchsorted(continuations, pos)
        for pos in (lengths_to_offsets(lengths)[text_indices], *byte_offsets)
    )
    return [pos - text_starts for pos in char_offsets]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier with broadcast lookup tables. Languages are sorted by descending training size."""

    languages: list[str]
    tables: Broadcast
    gains: Broadcast

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageIdentifier:
        """Fit the model by counting n-grams and scripts over the full texts, in one pass without shuffling text.

        Rows with no label or no letters are ignored, and duplicate rows are counted each time. To bound
        the model size, input with more than ``max_languages`` distinct labels is rejected.
        """
        train_df = labelled_df.select(
            named(text_col).alias("text"), named(lang_col).alias("lang")
        )
        train_df = train_df.where(col("lang") != UNDETERMINED)
        labels = sorted(
            row.lang
            for row in collect_bounded(
                train_df.select("lang").distinct(), max_languages, "languages"
            )
        )

        def count_partition_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts_by_lang = defaultdict(int)
            for batch in batches:
                for label in batch["lang"].unique():
                    for texts in slices(
                        batch["text"].filter(pc.equal(batch["lang"], label))
                    ):
                        counts_by_lang[labels.index(label.as_py())] += _count_features(
                            texts
                        )
            for lang_id, lang_counts in counts_by_lang.items():
                feature_ids = np.flatnonzero(lang_counts)
                yield pa.record_batch(
                    {
                        "cell": feature_ids * len(labels) + lang_id,
                        "n": lang_counts[feature_ids],
                    }
                )

        sparse_counts = (
            train_df.mapInArrow(count_partition_features, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros((NGRAM_BUCKETS + N_CHAR_CLASSES, len(labels)))
        counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
        ngram_counts = counts[:NGRAM_BUCKETS]
        script_counts = counts[NGRAM_BUCKETS:]
        script_counts[:OTHER_SCRIPT] = 0
        letter_counts = script_counts.sum(axis=0)
        lang_ids = np.argsort(-letter_counts, kind="stable")[
            : np.count_nonzero(letter_counts)
        ]

        probs = ngram_counts[:, lang_ids] / ngram_counts[:, lang_ids].sum(axis=0)
        pooled_probs = probs.sum(axis=1, keepdims=True) / max(len(lang_ids), 1)
        log_probs = np.log(
            np.where(
                pooled_probs > 0, (1 - SMOOTHING) * probs + SMOOTHING * pooled_probs, 1
            )
        )
        script_mask = (
            script_counts[:, lang_ids] >= MIN_SCRIPT_RATIO * letter_counts[lang_ids]
        )
        sc = labelled_df.sparkSession.sparkContext
        tables = sc.broadcast(
            (np.ascontiguousarray(log_probs, np.float32), script_mask)
        )
        # Gain is the log-likelihood ratio against chance, normalised by its mean over the language's training text.
        gains = np.log((1 - SMOOTHING) * probs * NGRAM_BUCKETS + SMOOTHING)
        gains = np.ascontiguousarray(gains / (probs * gains).sum(axis=0), np.float32)
        gains[0] = 0
        return cls(
            [labels[lang_id] for lang_id in lang_ids], tables, sc.broadcast(gains)
        )

    def predict(
        self,
        text: ColumnOrName,
        switch_penalty: float = 10.0,
        least_fit: float | None = None,
    ) -> Column:
        """Return a struct column with ``lang``, a ``score`` from 0 to 1, and ``spans`` as code point offsets.

        ``lang`` is the language whose spans cover the most letters; ties go to the one with more training text.
        ``score`` is the fraction of letters in those spans, with each span weighted by the probability of its
        language. Letters in an unknown script count towards no language, so a text containing only those
        scores 0. Null texts and texts with no letters return ``und`` with score 0 and no spans, as do all
        texts if the model has no languages. Texts are never truncated.

        Probabilities are relative to the trained languages only. If ``least_fit`` is set, spans with a lower
        mean n-gram gain add nothing to the score. A gain of 0 is chance, and 1 matches the language's training text.
        """
        slice_bytes = SLICE_BYTES * 4 // max(4, len(self.languages))

        @arrow_udf(PREDICTION_SCHEMA)
        def identify(texts: pa.Array) -> pa.Array:
            chunks = slices(texts, slice_bytes)
            return pa.concat_arrays(
                [self._identify(chunk, switch_penalty, least_fit) for chunk in chunks]
            )

        return identify(as_column(text))

    def _identify(
        self, texts: pa.Array, penalty: float, least_fit: float | None
    ) -> pa.StructArray:
        words = WordBatch.of(texts)
        n_texts = len(texts)
        n_languages = len(self.languages)
        text_indices = lang_ids = starts = ends = np.empty(0, np.int64)
        letter_counts = known_letter_counts = confidence = np.empty(0)
        if n_languages and len(words.codes):
            columns = self._spans(texts, words, penalty, least_fit)
            (
                text_indices,
                lang_ids,
                starts,
                ends,
                letter_counts,
                known_letter_counts,
                confidence,
            ) = columns

        def sum_by_language(values: np.ndarray) -> np.ndarray:
            sums = np.bincount(
                text_indices * (n_languages + 1) + lang_ids,
                values,
                n_texts * (n_languages + 1),
            )
            return sums.reshape(n_texts, -1)

        total_letters = np.bincount(text_indices, letter_counts, n_texts)
        best_lang_ids = np.where(
            total_letters > 0,
            sum_by_language(known_letter_counts).argmax(axis=1),
            n_languages,
        )
        scores = sum_by_language(known_letter_counts * confidence)[
            np.arange(n_texts), best_lang_ids
        ] / np.maximum(total_letters, 1)
        labels = pa.array([*self.languages, UNDETERMINED])
        spans = pa.StructArray.from_arrays(
            [starts, ends, labels.take(lang_ids)], ["start", "end", "lang"]
        )
        spans = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)).astype(
                np.int32
            ),
            spans,
        )
        return pa.StructArray.from_arrays(
            [labels.take(best_lang_ids), scores.clip(0, 1), spans],
            ["lang", "score", "spans"],
        )

    def _spans(
        self, texts: pa.Array, words: WordBatch, penalty: float, least_fit: float | None
    ) -> list[np.ndarray]:
        """Split texts into language spans, dropping spans with no letters.

        Returns arrays of text index, language ID, start, end, letter count, known-script letter count and confidence.
        """
        scores, letter_counts, has_known_script = (
            values.take(words.codes, axis=0)
            for values in _score_words(words, *self.tables.value)
        )
        path = viterbi(scores, words.per_text, penalty)
        text_indices = lengths_to_row_indices(words.per_text)
        first_word = np.flatnonzero(
            np.append(
                True, (path[1:] != path[:-1]) | (text_indices[1:] != text_indices[:-1])
            )
        )
        last_word = np.append(first_word[1:], len(path)) - 1

        span_scores = np.add.reduceat(scores, first_word, dtype=np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[
            np.arange(len(first_word)), path[first_word]
        ] / likelihoods.sum(axis=1)
        if least_fit is not None:
            word_stats = _word_gains(words, path, self.gains.value)
            span_gains, ngram_counts = (
                np.add.reduceat(values, first_word, dtype=np.float64)
                for values in word_stats
            )
            confidence *= span_gains >= least_fit * ngram_counts
        starts, ends = _byte_to_char_offsets(
            texts,
            text_indices[first_word],
            words.starts[first_word],
            words.ends[last_word],
        )
        span_letter_counts = np.add.reduceat(letter_counts, first_word)
        known_letter_counts = np.add.reduceat(
            letter_counts * has_known_script, first_word
        )
        columns = (
            text_indices[first_word],
            path[first_word],
            starts,
            ends,
            span_letter_counts,
            known_letter_counts,
            confidence,
        )
        return [column[span_letter_counts > 0] for column in columns]
