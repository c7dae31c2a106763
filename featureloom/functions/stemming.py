"""Porter2 English stemmer (Porter, 2001), matching Snowball before version 3."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from featureloom.functions.values import ColumnOrName, as_column

# Exception lists and suffix tables from the published algorithm.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
INVARIANT_SINGULARS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# A y that acts as a consonant is marked as Y during stemming.
CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
VOWEL = re.compile(r"[aeiouy]")
FIRST_REGION = re.compile(r"^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|$")
SECOND_REGION = re.compile(r"[aeiouy][^aeiouy]|$")
SHORT_SYLLABLE = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")
POSSESSIVE = re.compile(r"'(?:s'?)?$")
VERB_ENDING = re.compile(r"(eed|ed|ing)(?:ly)?$")
DOUBLE_CONSONANT = re.compile(r"([bdfgmnprt])\1$")


def _strip_plural_suffix(word: str) -> str:
    word = POSSESSIVE.sub("", word)
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    is_plural = (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and VOWEL.search(word[:-2])
    )
    return word[:-1] if is_plural else word


def _strip_verb_suffix(word: str, r1_start: int) -> str:
    if not (suffix_match := VERB_ENDING.search(word)):
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1_start else word
    if not VOWEL.search(base):
        return word
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1_start and SHORT_SYLLABLE.search(base)
    ):
        return base + "e"
    return DOUBLE_CONSONANT.sub(r"\1", base)


def stem(word: str) -> str:
    """Return the Porter2 stem of a lowercase word."""
    if len(word) < 3 or word in INVARIANT_WORDS or word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS.get(word, word)
    word = CONSONANT_Y.sub(r"\1Y", word.removeprefix("'"))
    r1_start = FIRST_REGION.search(word).end()
    r2_start = SECOND_REGION.search(word, r1_start).end()
    if (word := _strip_plural_suffix(word)) in INVARIANT_SINGULARS:
        return word
    word = _strip_verb_suffix(word, r1_start)
    if len(word) > 2 and word[-1] in "yY" and not VOWEL.match(word[-2]):
        word = word[:-1] + "i"

    for suffixes, region_start in (
        (STEP_2_SUFFIXES, r1_start),
        (STEP_3_SUFFIXES, r1_start),
        (STEP_4_SUFFIXES, r2_start),
    ):
        if suffix := max(filter(word.endswith, suffixes), key=len, default=""):
            base = word[: -len(suffix)]
            if len(base) >= (r2_start if suffix == "ative" else region_start) and base[
                -1
            ] in REQUIRED_PRECEDING_LETTERS.get(suffix, base[-1]):
                word = base + suffixes[suffix]

    base = word[:-1]
    has_silent_e = (
        word.endswith("e") and len(base) >= r1_start and not SHORT_SYLLABLE.search(base)
    )
    if has_silent_e or (word.endswith(("e", "ll")) and len(base) >= r2_start):
        word = base
    return word.replace("Y", "y")


def stem_words(words: ColumnOrName) -> Column:
    """Stem an array of lowercase words. Each distinct word is stemmed once per batch."""

    @arrow_udf("array<string>")
    def stems(word_lists: pa.Array) -> pa.Array:
        encoded = word_lists.flatten().dictionary_encode()
        stemmed = pa.array(map(stem, encoded.dictionary.to_pylist()), pa.string())
        end_offsets = np.cumsum(word_lists.value_lengths().fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), stemmed.take(encoded.indices)
        )

    return stems(as_column(words))
