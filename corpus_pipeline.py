"""Five-stage pipeline from raw documents to packed training sequences. Each stage is persisted as Parquet.

Every stage processes texts of any length without truncation, drops columns outside the ``documents`` schema, and
returns no rows for empty input.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, length, lit, reflect

from featureloom.llm.jaccard_join import jaccard_classes, deduplicate_by_component
from featureloom.llm.language import LanguageIdentifier
from featureloom.llm.mixing import sample_mix, plan_mix
from featureloom.llm.pii import PiiDetector
from featureloom.llm.pii_examples import generate_training_examples
from featureloom.llm.queries import (
    DOMAIN_TARGETS,
    pack_documents,
    train_quality_classifier,
)
from featureloom.llm.tables import DOCUMENTS
from featureloom.runtime import cores, trim_workers
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import DataLocation

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Below this score, no known language covers enough of the text. An even mix of three languages still passes.
MIN_LANGUAGE_SCORE = 0.3
# Below this fit, even the best-matching language for a span is barely better than chance.
MIN_LANGUAGE_FIT = 0.15

Stage = Callable[[SparkSession, DataFrame, DataLocation], DataFrame]


def release(spark: SparkSession) -> None:
    """Release driver and executor resources held by completed jobs.

    Spark only cleans up shuffle files, broadcasts and plans on garbage collection, which may be 30 minutes away.
    An executor's heap and its Python workers share one memory limit, and each would otherwise stay at its peak usage.
    """
    gc.collect()
    spark._jvm.System.gc()
    gc_expr = reflect(lit("java.lang.System"), lit("gc"))
    spark.range(cores(spark), numPartitions=cores(spark)).select(gc_expr).collect()
    trim_workers(spark)


def stage(function: Stage) -> Stage:
    """Wrap a stage to call ``release`` before it starts, and again between its preparatory joins and output pass."""

    @wraps(function)
    def wrapper(
        spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
    ) -> DataFrame:
        release(spark)
        result_df = function(spark, docs, sf_dir)
        release(spark)
        return result_df

    return wrapper


@stage
def identify_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Drop documents that match no known language, and set ``lang`` to the predicted language for the rest.

    Null texts and texts without letters are dropped. If there are no language labels to train on,
    all documents pass through unchanged.
    """
    docs = docs.select(COLUMNS)
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs
    # The explode blocks filter pushdown, which would make Spark evaluate the prediction twice.
    scored_df = docs.withColumn(
        "found", explode(array(identifier.predict("text", least_fit=MIN_LANGUAGE_FIT)))
    )
    return (
        scored_df.where(scored_df.found.score >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", scored_df.found.lang)
        .drop("found")
    )


@stage
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the lowest id per connected component.

    Duplicate rows are kept once. Documents without words never match another document and are all kept.
    """
    return deduplicate_by_component(
        docs.select(COLUMNS),
        jaccard_classes(docs, n=5, threshold=0.8, count_links=False),
    )


@stage
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]`` and recompute ``n_chars``. All rows and nulls are preserved."""
    redacted_df = docs.select(COLUMNS).withColumn(
        "text", PiiDetector.fit(generate_training_examples(docs)).redact()
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


@stage
def mix_domains(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Downsample the corpus without replacement so that each predicted domain has its target share of tokens.

    Null texts are treated as empty. Without labels there are no domains, so all rows are kept.
    """
    classifier = train_quality_classifier(docs, sf_dir)
    _, mixture = plan_mix(docs, classifier, DOMAIN_TARGETS, max_rate=1.0)
    return sample_mix(docs.select(COLUMNS), classifier, mixture)


@stage
def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: DataLocation
) -> DataFrame:
    """Pack all rows into sequences and return the segments with their ids. Null texts are treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: DataLocation, output: str | None = None
) -> DataFrame:
    """Run the pipeline on the ``documents`` table. A rerun with the same ``output`` skips completed stages.

    Columns outside the ``documents`` schema are dropped, and an empty table produces no segments.
    """
    store, docs = Outputs.of(spark, output), DOCUMENTS.read(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = store.step(
            name, lambda attempt: attempt.write("rows", stage_fn(spark, docs, sf_dir))
        ).read("rows")
    return docs
