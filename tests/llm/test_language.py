"""Test language identification. The sample sentences are synthetic."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from featureloom.llm.language import LanguageIdentifier, viterbi
from featureloom.llm.queries import document_languages
from featureloom.llm.tables import DOCUMENTS
from tests.llm.support import documents, table
from tests.support import read_records, collect_sorted_rows, stored, write_table

SENTENCES = {
    "en": "the weather is nice and we are walking through the old town with our friends this evening",
    "de": "über die Brücke gehen wir nicht zurück weil es schon dunkel geworden ist",
    "ru": "сегодня хорошая погода и мы гуляем по старому городу",
    "ja": "今日は天気がいいので 町を歩きます",
}


def fit(spark, rows):
    return LanguageIdentifier.fit(table(spark, rows, "lang string, text string"))


def predictions(spark, identifier, texts):
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", identifier.predict("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit(
        spark,
        [
            *SENTENCES.items(),
            *SENTENCES.items(),
            (None, "unlabelled"),
            ("xx", None),
            ("yy", "123"),
        ],
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 5, 1, 7, 0, 7, 2, 6])
    scores = rng.normal(size=(lengths.sum(), 3))
    scores[::4, 1] = -np.inf
    decoded = viterbi(scores, lengths, 0.7)
    for emissions, path in zip(
        *(np.split(values, np.cumsum(lengths)[:-1]) for values in (scores, decoded))
    ):
        paths = np.array(list(itertools.product(range(3), repeat=len(emissions))), int)
        path_scores = emissions[np.arange(len(emissions)), paths].sum(axis=1) - 0.7 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert list(path) == list(paths[path_scores.argmax()])


def extract_char_ngrams(word):
    padded = f" {word.lower()} "
    ngrams = (
        padded[start : start + length]
        for length in range(1, 5)
        for start in range(len(padded) - length + 1)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_predictions_match_brute_force_ngram_reference(spark):
    languages = ["en", "de"]
    ngram_counts = [
        Counter(
            ngram
            for word in SENTENCES[lang].split()
            for ngram in extract_char_ngrams(word)
        )
        for lang in languages
    ]

    def score_word(word):
        frequencies = np.array(
            [
                [counts[ngram] / counts.total() for counts in ngram_counts]
                for ngram in extract_char_ngrams(word)
            ]
        )
        frequencies = frequencies[frequencies.any(axis=1)]
        return (
            np.log(
                0.98 * frequencies + 0.02 * frequencies.mean(axis=1, keepdims=True)
            ).sum(axis=0)
            / 4
        )

    rng = np.random.default_rng(0)
    vocabulary = f"{SENTENCES['en']} {SENTENCES['de']} in Winter e".split()
    texts = [
        list(map(str, rng.choice(vocabulary, rng.integers(1, 9)))) for _ in range(60)
    ]
    identifier = fit(spark, [(lang, SENTENCES[lang]) for lang in languages])
    for words, prediction in zip(
        texts, predictions(spark, identifier, map(" ".join, texts)), strict=True
    ):
        scores, word_lengths = np.array(list(map(score_word, words))), np.array(
            list(map(len, words))
        )
        paths = np.array(list(itertools.product(range(2), repeat=len(words))))
        path = paths[
            (
                scores[np.arange(len(words)), paths].sum(axis=1)
                - 10 * abs(np.diff(paths)).sum(axis=1)
            ).argmax()
        ]
        spans = np.split(np.arange(len(words)), np.flatnonzero(np.diff(path)) + 1)
        dominant_lang = np.bincount(path, word_lengths).argmax()
        span_likelihoods = [
            (span, np.exp(scores[span].sum(axis=0)))
            for span in spans
            if path[span[0]] == dominant_lang
        ]
        score = (
            sum(
                word_lengths[span].sum()
                * likelihoods[dominant_lang]
                / likelihoods.sum()
                for span, likelihoods in span_likelihoods
            )
            / word_lengths.sum()
        )
        assert [span.lang for span in prediction.spans] == [
            languages[path[span[0]]] for span in spans
        ]
        assert prediction.lang == languages[
            dominant_lang
        ] and prediction.score == pytest.approx(score, abs=1e-3)


def test_segments_mixed_language_text_but_ignores_isolated_foreign_word(
    spark, identifier
):
    parts = [
        ("de", SENTENCES["de"]),
        ("ru", "погода"),
        ("en", SENTENCES["en"]),
        ("ja", "天気"),
    ]
    text = "\n ".join(part for _, part in parts)
    mixed, mostly_english = predictions(
        spark, identifier, [text, SENTENCES["en"].replace("old", "die")]
    )
    assert [(span.lang, text[span.start : span.end]) for span in mixed.spans] == parts
    assert mixed.lang == "en" and mixed.score == pytest.approx(
        73 / sum(map(str.isalpha, text))
    )
    assert (
        mostly_english.lang == "en"
        and len(mostly_english.spans) == 1
        and mostly_english.score == pytest.approx(1)
    )


def test_falls_back_to_script_for_unseen_letters(spark, identifier):
    unseen_letters, unseen_script = predictions(spark, identifier, ["щэф", "καλημέρα"])
    assert unseen_letters[:2] == ("ru", 1.0) and unseen_script[:2] == ("en", 0.0)


def test_handles_edge_case_texts(spark, identifier):
    assert identifier.languages == ["en", "de", "ru", "ja"]
    *non_alphabetic_predictions, long_prediction = predictions(
        spark,
        identifier,
        [None, "", " \n", "12 🙂 \u0301!", "the town " * 9000 + "погода " * 20_000],
    )
    assert non_alphabetic_predictions == [("und", 0.0, [])] * 4
    assert (
        long_prediction.lang == "ru"
        and long_prediction.spans[-1].end == 9 * 9000 + 7 * 20_000 - 1
    )
    assert predictions(spark, identifier, []) == [] and predictions(
        spark, fit(spark, []), ["text"]
    ) == [("und", 0.0, [])]


def test_ties_resolve_to_first_language(spark):
    (prediction,) = predictions(
        spark, fit(spark, [("b", "same"), ("a", "same")]), ["same"]
    )
    assert prediction[:2] == ("a", 0.5)


def test_document_languages_is_accurate_on_holdout_without_label_leakage(
    spark, data, tmp_path
):
    result_df = document_languages(spark, data)
    actual = result_df.toPandas().merge(stored(data, "documents.parquet"))
    assert list(actual["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in actual["doc_id"]
    ]
    assert (
        actual.query("held_out").eval("lang == lang_pred").mean() > 0.97
        and actual["score"].between(0, 1).all()
    )

    held_out_ids = set(actual.query("held_out")["doc_id"])
    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_ids else row
        for row in read_records(data, DOCUMENTS)
    ]
    assert collect_sorted_rows(
        document_languages(spark, write_table(tmp_path, DOCUMENTS, relabelled))
    ) == collect_sorted_rows(result_df)
