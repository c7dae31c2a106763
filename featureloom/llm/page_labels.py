"""Label unrated web pages with a decision list trained on rated texts.

A text's features (*traits*) are its words, its symbol sequences, and its ratios of letters, uppercase letters and
distinct tokens, bucketed into tenths. A feature is a *marker* if nearly all rated texts containing it are bad, and
a single marker labels a page as bad (Yarowsky, 1994). Unlike a score summed over all words, this rule is not
diluted by boilerplate such as navigation menus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    avg,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from featureloom.runtime import materialize, repartition_if_small

MARKUP_PATTERN = r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<[^<>]*+>|&#?[a-z0-9]{1,8};"
TOKEN_PATTERN = r"\p{L}{1,32}+|[^\p{L}\p{N}\s]{1,32}+"
MIN_VISIBLE_CHARS = 40

# Smooth each feature with this many pseudo-observations at the base rate, so a few bad texts can't make it a marker.
PRIOR_PSEUDOCOUNT = 2.0


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), body)[0]


def extract_visible_text(html: Column) -> Column:
    """Strip markup, scripts and styles from a page and collapse repeated whitespace."""
    return trim(
        regexp_replace(regexp_replace(html, MARKUP_PATTERN, " "), r"\s{2,}+", " ")
    )


def traits(text: Column) -> Column:
    """Extract the distinct features of a text. Ratio features contain a space, which distinguishes them from tokens."""

    def build_ratio_feature(name: str, exclude_pattern: str) -> Column:
        ratio_bucket = floor(
            10
            * try_divide(
                length(regexp_replace(text, exclude_pattern, "")), length(text)
            )
        )
        return concat_ws(" ", lit(f"{name} share"), ratio_bucket)

    def build_features(tokens: Column, distinct: Column) -> Column:
        ratio_bucket = floor(10 * try_divide(size(distinct), size(tokens)))
        size_bucket = floor(log2(size(tokens)))
        diversity = concat_ws(" ", lit("distinct share"), ratio_bucket, size_bucket)
        return concat(
            distinct,
            array(
                diversity,
                build_ratio_feature("letter", r"\P{L}++"),
                build_ratio_feature("capital", r"\P{Lu}++"),
            ),
        )

    tokens = regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)
    return _once(
        tokens,
        lambda all_tokens: _once(
            array_distinct(all_tokens),
            lambda distinct: build_features(all_tokens, distinct),
        ),
    )


@dataclass(frozen=True)
class PageQualityClassifier:
    """Decision list that labels a text as bad if it contains any marker feature."""

    markers: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        *,
        min_precision: float = 0.85,
        max_examples: int = 5_000,
        max_markers: int = 256,
        seed: int = 0,
    ) -> PageQualityClassifier:
        """Fit on the document ``text`` for up to ``max_examples`` rows of ``ratings`` (``doc_id``, ``is_bad``).

        Among features with a smoothed precision of at least ``min_precision``, keep the ``max_markers`` that occur
        in the most bad texts, breaking ties alphabetically. Ratings are deduplicated, and those with nulls or no
        matching document are dropped. Null text has no features. Empty ratings produce no markers.
        """
        valid_ratings = (
            ratings.select("doc_id", "is_bad")
            .dropna()
            .distinct()
            .join(docs, "doc_id", "left_semi")
        )
        sampled_ratings = materialize(
            valid_ratings.orderBy(
                xxhash64(lit(seed), "doc_id"), "doc_id", "is_bad"
            ).limit(max_examples)
        )
        prior = min(
            sampled_ratings.agg(avg(col("is_bad").cast("int"))).first()[0] or 0.0, 0.5
        )
        sample = repartition_if_small(
            docs.select("doc_id", "text").join(broadcast(sampled_ratings), "doc_id"),
            "doc_id",
        )
        counts = sample.select(
            "is_bad", explode(traits(col("text"))).alias("trait")
        ).groupBy("trait")
        counts = counts.agg(count("*").alias("texts"), count_if("is_bad").alias("bad"))
        candidates = counts.where(
            col("bad") + PRIOR_PSEUDOCOUNT * prior
            >= min_precision * (col("texts") + PRIOR_PSEUDOCOUNT)
        )
        return cls(
            tuple(
                row.trait
                for row in candidates.orderBy(desc("bad"), "trait")
                .limit(max_markers)
                .collect()
            )
        )

    def looks_bad(self, html: Column) -> Column:
        """Check a page's full visible text for a marker. Return null if it is too short or no markers were learned."""
        if not self.markers:
            return lit(None).cast("boolean")

        def classify(text: Column) -> Column:
            has_marker = arrays_overlap(traits(text), lit(list(self.markers)))
            return when(length(text) >= MIN_VISIBLE_CHARS, has_marker)

        return _once(extract_visible_text(html), classify)
