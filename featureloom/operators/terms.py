"""Corpus statistics and vocabularies as DataFrames that scale to any number of distinct terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from featureloom.functions.text import ngrams, word_count
from featureloom.functions.values import ColumnOrName, as_column
from featureloom.operators.ordering import head, with_position
from featureloom.operators.profiling import estimate_distinct_count


def term_frequency_order() -> list[Column]:
    """Return the sort order used to select terms for a size-limited vocabulary."""
    return [desc("term_count"), asc("term")]


def idf(n_documents: Column | int, doc_count: ColumnOrName) -> Column:
    """Compute the smoothed inverse document frequency. Unlike MLlib's IDF, it is never below 1."""
    return log((1 + lit(n_documents)) / (1 + as_column(doc_count))) + 1


def occurrences(
    documents: DataFrame, terms_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per ``term`` occurrence, with ``is_first`` true once per document and term.

    Duplicates are detected by sorting each row's array, so counting documents needs no extra shuffle.
    """
    sorted_df = documents.select(*keep_cols, sort_array(terms_col).alias("term"))
    previous = F.slice(
        array_prepend("term", lit(None).cast("string")), 1, size("term")
    ).alias("previous")
    pairs_df = sorted_df.select(*keep_cols, inline(arrays_zip("term", previous)))
    return pairs_df.select(
        *keep_cols, "term", (~col("term").eqNullSafe(col("previous"))).alias("is_first")
    )


def term_statistics(documents: DataFrame, terms_col: str) -> DataFrame:
    """Compute total occurrences (``term_count``) and document frequency (``doc_count``) for each ``term``."""
    aggs = (count("*").alias("term_count"), count_if("is_first").alias("doc_count"))
    return occurrences(documents, terms_col).groupBy("term").agg(*aggs)


def top_terms(term_stats: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent terms in ``term_statistics``, ranked in ``place``. Ties use code-point order."""
    return head(term_stats, k, term_frequency_order(), number="place")


def vocabulary(term_stats: DataFrame, max_terms: int | None = None) -> DataFrame:
    """Assign a ``term_index`` in code-point order to all terms in ``term_statistics``, or the top ``max_terms``."""
    vocab_df = (
        term_stats
        if max_terms is None
        else top_terms(term_stats, max_terms).drop("place")
    )
    return (
        with_position(vocab_df, ["term"])
        .withColumnRenamed("position", "term_index")
        .drop("group_rows")
    )


def idf_table(documents: DataFrame, terms_col: str) -> DataFrame:
    """Compute ``doc_count`` and ``idf`` for each term. Empty documents count toward the corpus size."""
    weights = idf(documents.agg(count("*")).scalar(), "doc_count")
    return term_statistics(documents, terms_col).select(
        "term", "doc_count", weights.alias("idf")
    )


def count_terms(
    documents: DataFrame, id_col: str, terms_col: str, vocab_df: DataFrame
) -> DataFrame:
    """Build a long-format document-term matrix for a ``vocabulary`` too large for ``TermVectorizer``."""
    counts = (
        documents.select(id_col, explode_outer(terms_col).alias("term"))
        .groupBy(id_col, "term")
        .count()
    )
    return counts.join(vocab_df.select("term", "term_index"), "term").select(
        id_col, "term", "term_index", "count"
    )


def vocabulary_sizes(documents: DataFrame, tokens_col: str, max_n: int) -> DataFrame:
    """Compute exact ``n_occurrences`` and approximate ``n_terms`` for each maximum n-gram length up to ``max_n``."""
    terms_df = documents.select(explode(ngrams(tokens_col, 1, max_n)).alias("term"))
    structs = []
    n_occurrences = lit(0)
    n_terms = lit(0)
    for length in range(1, max_n + 1):
        ngram = when(col("n_words") == length, col("term"))
        n_occurrences = n_occurrences + count(ngram)
        n_terms = n_terms + estimate_distinct_count(ngram)
        count_cols = (n_occurrences.alias("n_occurrences"), n_terms.alias("n_terms"))
        structs.append(struct(lit(length).alias("max_words"), *count_cols))
    return (
        terms_df.withColumn("n_words", word_count("term"))
        .agg(array(*structs).alias("rows"))
        .select(inline("rows"))
    )
