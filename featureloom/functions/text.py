"""Cleaning and tokenising text with built-in expressions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    trim,
    zip_with,
)

from featureloom.functions.values import ColumnOrName, as_column, evaluate_once

# Java's \s and \w cover ASCII only, so the Unicode classes are spelled out.
SPACE = r"\p{IsWhite_Space}"
TOKEN = r"[\p{L}\p{N}_]{2,}"

# What clean_text can remove.
REMOVAL_PATTERNS = {
    "url": rf"(?<![A-Za-z0-9])(?i:https?://|www\.)[^{SPACE}]*",
    "number": rf"(?<![^{SPACE}])-?[0-9]++(?:[.,][0-9]++)*+",
}


def _null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text), lit(""))


def clean_text(text: ColumnOrName, remove: Sequence[str] = ("url", "number")) -> Column:
    """Delete URLs and free-standing numbers, then collapse white space.

    Mentions, hashtags, emoji and letter case stay as they are.
    """
    cleaned = as_column(text)
    for kind in remove:
        cleaned = regexp_replace(cleaned, REMOVAL_PATTERNS[kind], "")
    return trim(regexp_replace(cleaned, f"{SPACE}+", " "))


def tokenize(text: ColumnOrName, lowercase: bool = True) -> Column:
    """Runs of two or more letters, numbers or underscores, in order; none for null text."""
    source = _null_to_empty(text)
    return regexp_extract_all(lower(source) if lowercase else source, lit(TOKEN), 0)


def ascii_words(text: ColumnOrName) -> Column:
    """Lower-cased runs of ASCII letters, digits and hyphens: the words that get stemmed."""
    return regexp_extract_all(lower(_null_to_empty(text)), lit("[a-z0-9-]+"), 0)


def remove_stop_words(tokens: ColumnOrName, words: Collection[str]) -> Column:
    """The tokens that equal none of ``words``, keeping their order and repeats."""
    if not words:
        return as_column(tokens)
    return F.filter(as_column(tokens), lambda token: ~token.isin(sorted(words)))


def ngrams(tokens: ColumnOrName, shortest: int = 1, longest: int = 3) -> Column:
    """All runs of ``shortest`` to ``longest`` consecutive tokens, joined by spaces."""

    def join_pairwise(earlier: Column, later: Column) -> Column:
        return zip_with(earlier, later, lambda start, word: concat_ws(" ", start, word))

    def runs(words: Column, length: int) -> Column:
        n_runs = greatest(size(words) - (length - 1), lit(0))
        return reduce(
            join_pairwise,
            (F.slice(words, first, n_runs) for first in range(1, length + 1)),
        )

    if longest == 1:
        return as_column(tokens)
    return evaluate_once(
        tokens,
        lambda words: concat(*(runs(words, n) for n in range(shortest, longest + 1))),
    )


def word_count(term: ColumnOrName) -> Column:
    """How many tokens a term of ``ngrams`` has."""
    text = as_column(term)
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def split_labels(
    text: ColumnOrName, separator: str = ",", keep_empty: bool = True
) -> Column:
    """The entries of a typed list, stripped and lower-cased; none for null text."""
    stripped = regexp_replace(lower(as_column(text)), rf"\A{SPACE}+|{SPACE}+\z", "")
    entries = split(stripped, rf"{SPACE}*\Q{separator}\E{SPACE}*")
    return coalesce(
        entries if keep_empty else array_remove(entries, ""),
        array().cast("array<string>"),
    )
