"""Stages that convert raw text to sparse count or TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, unwrap_udt, zip_with

from featureloom.functions.stemming import stem, stem_words
from featureloom.functions.text import (
    ascii_words,
    clean_text,
    ngrams,
    remove_stop_words,
    tokenize,
)
from featureloom.functions.values import evaluate_once, literal_array
from featureloom.operators.terms import term_frequency_order, idf, term_statistics
from featureloom.runtime import collect_bounded
from featureloom.stages.base import Setting, Stage

MAX_VECTOR_TERMS = 1 << 20


def _build_count_vectorizer(
    spark: SparkSession, vocabulary: list[str]
) -> CountVectorizerModel:
    """Build the MLlib model, sending the vocabulary to the JVM in one call; ``from_vocabulary`` makes one per term."""
    terms = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(vocabulary), -1
    )
    if len(terms) != max(len(vocabulary), 1):
        raise ValueError("terms cannot hold NUL characters")
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
    )


class TermExtractor(Stage, Transformer):
    """Tokenizes text into an array of n-gram terms. Null text yields no terms."""

    inputCol = Setting("the column of texts", "text")
    outputCol = Setting("the column of term arrays", "terms")
    clean = Setting("whether to delete URLs and numbers first", False)
    lowercase = Setting("whether to fold case; stems always are", True)
    stem = Setting(
        "whether tokens are the stems of ASCII words, compared with stemmed stop words",
        False,
    )
    stopWords = Setting("tokens to drop before terms are formed", ())
    maxWords = Setting("the most consecutive tokens in a term", 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        text = clean_text(params.inputCol) if params.clean else params.inputCol
        if params.stem:
            tokens = remove_stop_words(
                stem_words(ascii_words(text)), set(map(stem, params.stopWords))
            )
        else:
            tokens = remove_stop_words(
                tokenize(text, params.lowercase), params.stopWords
            )
        return df.withColumn(params.outputCol, ngrams(tokens, 1, params.maxWords))


class _TermsStage(Stage):
    inputCol = Setting("the column of term arrays", "terms")
    outputCol = Setting("the column of sparse vectors", "features")


class TermVectorizerModel(_TermsStage, Model):
    """Vectorizes each row's terms without a shuffle. Rows with no in-vocabulary terms get a zero vector."""

    vocabulary = Setting("the known terms, in code-point order")
    idf = Setting(
        "their weights, after which rows are scaled to length 1; None for plain counts"
    )

    def entries(self) -> Column:
        """Decode the output vector into an array of ``term_index, term, value`` structs."""
        params = self.settings
        vocabulary = literal_array(params.vocabulary, "string")

        def to_entry(index: Column, value: Column) -> Column:
            return struct(
                index.alias("term_index"),
                vocabulary[index].alias("term"),
                value.alias("value"),
            )

        return evaluate_once(
            unwrap_udt(params.outputCol),
            lambda v: zip_with(v["indices"], v["values"], to_entry),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        vectorizer = (
            _build_count_vectorizer(df.sparkSession, params.vocabulary)
            .setInputCol(params.inputCol)
            .setOutputCol("_vector")
        )
        vectors_df = vectorizer.transform(df)
        vector_col = "_vector"
        if params.idf:
            scaler = ElementwiseProduct(
                scalingVec=Vectors.dense(params.idf),
                inputCol="_vector",
                outputCol="_weighted",
            )
            normalizer = Normalizer(inputCol="_weighted", outputCol="_unit")
            vectors_df = normalizer.transform(scaler.transform(vectors_df))
            vector_col = "_unit"
        other_cols = (name for name in df.columns if name != params.outputCol)
        return vectors_df.select(
            *other_cols,
            col(vector_col).alias(
                params.outputCol, metadata={"terms": len(params.vocabulary)}
            ),
        )


class TermVectorizer(_TermsStage, Estimator):
    """Selects the most frequent terms and computes their IDF in one shuffle. Ties break by code-point order."""

    maxTerms = Setting("how many terms to keep; None for all", 5_000)
    tfidf = Setting(
        "whether vectors hold unit-length TF-IDF weights rather than counts", True
    )

    def _fit(self, df: DataFrame) -> TermVectorizerModel:
        params = self.settings
        terms_df = term_statistics(df, params.inputCol)
        if params.maxTerms is not None:
            terms_df = terms_df.orderBy(*term_frequency_order()).limit(params.maxTerms)
        weight = idf(df.count(), "doc_count") if params.tfidf else lit(None)
        idf_by_term = dict(
            sorted(
                collect_bounded(
                    terms_df.select("term", weight), MAX_VECTOR_TERMS, "terms"
                )
            )
        )
        return self.fitted(
            TermVectorizerModel,
            vocabulary=list(idf_by_term),
            idf=list(idf_by_term.values()) if params.tfidf else None,
        )
