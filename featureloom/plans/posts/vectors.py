"""Tokens, vocabularies and feature vectors for posts, fitted on labelled posts and applied to all posts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, size

from featureloom.catalog import job
from featureloom.functions.inference import OnnxModel, embed_text
from featureloom.functions.subwords import PADDING, padded, subword_encode
from featureloom.functions.text import (
    clean_text,
    remove_stop_words,
    tokenize,
    word_count,
)
from featureloom.functions.values import literal_array
from featureloom.networks.text_encoder import TextEncoder
from featureloom.operators.ordering import union_batches
from featureloom.operators.terms import (
    count_terms,
    idf_table,
    term_statistics,
    top_terms,
    vocabulary,
    vocabulary_sizes,
)
from featureloom.plans.posts.corpus import filter_labelled, read_texts
from featureloom.runtime import create_local_df, materialize
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import STOP_WORDS, DataLocation
from featureloom.sources.tensors import read_piece_ids, read_stop_words
from featureloom.stages.text import TermExtractor
from featureloom.tuning.terms import TextPipelineConfig

MAX_NGRAM_SIZE = 3
PROJECTION_DIMENSIONS = 10

# TF-IDF over the most frequent 1- to 3-grams, and over the most frequent unigrams.
NGRAM_CONFIG = TextPipelineConfig(
    "sentiment", "post_id", max_words=MAX_NGRAM_SIZE, max_terms=5_000
)
UNIGRAM_CONFIG = TextPipelineConfig(
    "sentiment", "post_id", max_words=1, max_terms=1_000
)


def _extract_labelled_terms(
    spark: SparkSession, data: DataLocation, max_ngram_size: int = 1
) -> DataFrame:
    return TermExtractor(maxWords=max_ngram_size).transform(
        filter_labelled(read_texts(spark, data))
    )


def _subword_ids(
    posts: DataFrame, piece_ids: dict[str, int]
) -> tuple[DataFrame, Column]:
    """Return the posts encoded as ``piece_ids``, and a scalar subquery for the maximum sequence length."""
    encoded_df = materialize(
        posts.select("post_id", subword_encode("text", piece_ids).alias("piece_ids"))
    )
    return encoded_df, encoded_df.agg(F.max(size("piece_ids"))).scalar()


def text_embedding(
    spark: SparkSession, data: DataLocation, onnx: str | None = None
) -> Column:
    """Embed ``text`` using the encoder in the input tables, or the last output of the ``onnx`` model if given."""
    if onnx is None:
        return TextEncoder.read(spark, data).embedding("text")
    piece_ids = read_piece_ids(spark, data)
    return embed_text(
        subword_encode("text", piece_ids),
        OnnxModel(spark, onnx, output=-1),
        piece_ids[PADDING],
    )


@job
def post_tokens(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Tokenise every post three ways: lowercased, case-preserved, and with stop words removed."""
    tokens = read_texts(spark, data).select(
        "post_id",
        tokenize("text").alias("tokens"),
        tokenize("text", lowercase=False).alias("cased_tokens"),
    )
    return tokens.withColumn(
        "content_tokens", remove_stop_words("tokens", read_stop_words(spark, data))
    )


@job
def post_clean_text(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove URLs and numbers from every post, keeping mentions, hashtags and emoji."""
    return read_texts(spark, data).select(
        "post_id", clean_text("text").alias("clean_text")
    )


@job
def post_stems(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove stop words from every post and stem the remaining tokens."""
    stemmer = TermExtractor(
        stem=True, stopWords=read_stop_words(spark, data), outputCol="stems"
    )
    return stemmer.transform(read_texts(spark, data)).select("post_id", "stems")


@job
def post_top_terms(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the ten most frequent words in the labelled posts, with and without stop words."""
    counts = materialize(
        term_statistics(_extract_labelled_terms(spark, data), "terms").select(
            "term", "term_count"
        )
    )
    stop_words = STOP_WORDS.read(spark, data).withColumnRenamed("word", "term")
    variants = {"all": counts, "content": counts.join(stop_words, "term", "left_anti")}
    top_term_dfs = [
        top_terms(df, 10).select(lit(name).alias("variant"), "*")
        for name, df in variants.items()
    ]
    return union_batches(top_term_dfs)


@job
def post_ngram_vocabulary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the full vocabulary of 1- to 3-grams, indexed in code-point order."""
    terms = vocabulary(
        term_statistics(_extract_labelled_terms(spark, data, MAX_NGRAM_SIZE), "terms")
    )
    return terms.select(
        "term",
        "term_index",
        word_count("term").alias("n_words"),
        "term_count",
        col("doc_count").alias("post_count"),
    )


@job
def post_vocabulary_size_approx(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate the feature count for each maximum n-gram size, without building a vocabulary."""
    return vocabulary_sizes(
        _extract_labelled_terms(spark, data), "terms", MAX_NGRAM_SIZE
    )


@job
def post_idf_table(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the inverse document frequency of each word in the labelled posts."""
    return idf_table(_extract_labelled_terms(spark, data), "terms").withColumnRenamed(
        "doc_count", "post_count"
    )


@job
def post_term_matrix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the long-format document-term matrix for all posts, using the full vocabulary of the labelled posts."""
    posts = TermExtractor().transform(read_texts(spark, data))
    counts = count_terms(
        posts,
        "post_id",
        "terms",
        vocabulary(term_statistics(filter_labelled(posts), "terms")),
    )
    return counts.withColumnRenamed("count", "term_count")


@job
def post_count_vectors(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write a 5,000-term vocabulary, and return each post's sparse count vector with the corresponding terms."""
    posts = read_texts(spark, data)
    model = replace(NGRAM_CONFIG, tfidf=False).features().fit(filter_labelled(posts))
    vectorizer = model.stages[-1]
    vocabulary_df = create_local_df(
        spark, enumerate(vectorizer.settings.vocabulary), "term_index int, term string"
    )
    Outputs.of(spark, output).write("vocabulary", vocabulary_df.coalesce(1))
    entries = model.transform(posts).select(
        "post_id", vectorizer.entries().alias("entry")
    )
    return entries.select(
        "post_id",
        col("entry.term_index").alias("term_indexes"),
        col("entry.value").cast("array<int>").alias("term_counts"),
        col("entry.term").alias("terms"),
    )


@job
def post_tfidf_vectors(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute L2-normalised TF-IDF weights over 5,000 terms, with one row for each term present in a post."""
    posts = read_texts(spark, data)
    model = NGRAM_CONFIG.features().fit(filter_labelled(posts))
    entries = model.transform(posts).select(
        "post_id", inline(model.stages[-1].entries())
    )
    return entries.select("post_id", "term", "term_index", col("value").alias("weight"))


@job
def post_svd_projection(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Project every post's TF-IDF vector onto ten SVD components, and write their loadings by term."""
    posts = read_texts(spark, data)
    model = (
        replace(UNIGRAM_CONFIG, directions=PROJECTION_DIMENSIONS)
        .features()
        .fit(filter_labelled(posts))
    )
    _, vectorizer, projection = model.stages
    terms = literal_array(vectorizer.settings.vocabulary, "string").alias("term")
    term_loadings = inline(arrays_zip(terms, col("loadings").alias("loading")))
    components = projection.direction_table(spark).select("direction", term_loadings)
    Outputs.of(spark, output).write("directions", components.coalesce(1))
    return model.transform(posts).select(
        "post_id", col("features").alias("coordinates")
    )


@job
def post_subword_ids(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Encode every post as subword ids, and count the padding tokens needed to match the longest post."""
    encoded_df, max_length = _subword_ids(
        read_texts(spark, data), read_piece_ids(spark, data)
    )
    return encoded_df.withColumn("pad_count", max_length - size("piece_ids"))


@job
def post_encoder_inputs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build equal-length padded ids and attention masks for all posts, for an externally served encoder."""
    piece_ids = read_piece_ids(spark, data)
    encoded_df, max_length = _subword_ids(read_texts(spark, data), piece_ids)
    inputs = padded("piece_ids", col("longest"), piece_ids[PADDING])
    return (
        encoded_df.withColumn("longest", max_length)
        .withColumn("inputs", inputs)
        .select("post_id", "inputs.*")
    )


@job
def post_embeddings(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    onnx: str | None = None,
) -> DataFrame:
    """Write every post's embedding, using the encoder in ``word_pieces`` and ``net_weights`` or an ONNX model."""
    embeddings = read_texts(spark, data).select(
        "post_id", text_embedding(spark, data, onnx).alias("embedding")
    )
    return Outputs.of(spark, output).write("embeddings", embeddings)
