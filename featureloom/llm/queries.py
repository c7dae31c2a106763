"""Corpus jobs. Each applies one operator to a full input table and returns row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from featureloom.llm.alignment import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    TokenAligner,
)
from featureloom.llm.chat import expand_replies
from featureloom.llm.domains import DomainClassifier
from featureloom.llm.embedding_dedup import embedding_classes
from featureloom.llm.jaccard_join import jaccard_classes
from featureloom.llm.language import LanguageIdentifier
from featureloom.llm.manifest import (
    compute_root_from_proof,
    leaf_digest,
    write_manifest,
)
from featureloom.llm.mixing import plan_mix
from featureloom.llm.neighbours import nearest_neighbours
from featureloom.llm.packing import pack_by_retrieval
from featureloom.llm.page_labels import PageQualityClassifier
from featureloom.llm.pii import PiiDetector
from featureloom.llm.pii_candidates import GENERATORS, PII_TYPES
from featureloom.llm.pii_examples import generate_training_examples
from featureloom.llm.suffix_dedup import deduplicate_substrings
from featureloom.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from featureloom.llm.token_store import TokenStore, write_token_store
from featureloom.llm.tokenizing import TextEncoder, get_tokenizer_path
from featureloom.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import DataLocation

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Columns included in each document's digest, in hashing order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Target fraction of tokens for each domain in the data mix.
DOMAIN_TARGETS = {"high_quality": 0.90, "low_quality": 0.07, "toxic": 0.03}


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split for language identification."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_quality_classifier(docs: DataFrame, data: DataLocation) -> DomainClassifier:
    """Train a classifier on the ``labels`` table that assigns ``docs`` to the domains in ``DOMAIN_TARGETS``."""
    domain = when(col("toxic") == 1, "toxic").when(col("quality") == 1, "high_quality")
    domain = domain.when(col("quality") == 0, "low_quality")
    return DomainClassifier.fit(
        docs, LABELS.read(docs.sparkSession, data).withColumn("domain", domain)
    )


def chat_examples(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Turn every assistant reply into a training example, with all earlier turns as its context."""
    return expand_replies(CONVERSATIONS.read(spark, data))


def stored_token_ids(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write each document's token ids to a key-value store and read them back via its perfect hash index."""
    store_path = Outputs.of(spark, output).path("tokens")
    encoder = TextEncoder.load(
        spark, tokenizer or get_tokenizer_path(STORE_TOKENIZER), STORE_END_ID
    )
    docs = DOCUMENTS.read(spark, data, ["doc_id", "text"])
    write_token_store(docs, store_path, encoder)
    fetched = TokenStore.open(spark, store_path).read(docs, "doc_id")
    return fetched.select(
        col("key").alias("doc_id"), "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Allow or block each page URL using rules and path templates learned from low-quality or toxic pages."""
    labels = LABELS.read(spark, data).withColumn(
        "is_bad", (col("quality") == 0) | (col("toxic") == 1)
    )
    classifier = PageQualityClassifier.fit(
        DOCUMENTS.read(spark, data, ["doc_id", "text"]), labels
    )
    return classify_urls(
        PAGES.read(spark, data), classifier.looks_bad(col("html")), URL_RULES
    )


def mixing_rates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each document's sampling rate and copy count so predicted domains reach their target token shares."""
    docs = DOCUMENTS.read(spark, data, ["doc_id", "text"])
    return plan_mix(docs, train_quality_classifier(docs, data), DOMAIN_TARGETS)[0]


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece with its token ids and their checksum."""
    encoder = TextEncoder.load(
        docs.sparkSession,
        tokenizer or get_tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
    )
    return pack_by_retrieval(docs, encoder, window=2048).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data: DataLocation, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents with their lexical neighbours into sequences of 2,048 tokens, and list the pieces."""
    return pack_documents(
        DOCUMENTS.read(spark, data, ["doc_id", "text"]), tokenizer
    ).drop("ids")


def document_languages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Train a language identifier on 80% of the documents, then label every document and its spans."""
    docs = DOCUMENTS.read(spark, data, ["doc_id", "text", "lang"]).withColumn(
        "held_out", is_held_out()
    )
    predictions = docs.withColumn(
        "found", LanguageIdentifier.fit(docs.where("NOT held_out")).predict("text")
    )
    spans = transform(
        "found.spans",
        lambda span: concat_ws(":", span["lang"], span["start"], span["end"]),
    )
    spans_str = array_join(spans, ",").alias("spans")
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        spans_str,
    )


def embedding_duplicates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95 and mark one per cluster to keep."""
    return embedding_classes(EMBEDDINGS.read(spark, data), threshold=0.95)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by ``PII_TYPES`` order, then start."""
    kinds = lit(list(PII_TYPES))
    keyed = transform(
        spans,
        lambda span: struct(array_position(kinds, span["kind"]), span.alias("span")),
    )
    entries = transform(
        sort_array(keyed)["span"],
        lambda span: concat_ws(":", span.kind, span.start, span.end),
    )
    return array_join(entries, ",")


def personal_data_spans(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of the pattern-validated spans."""
    docs = DOCUMENTS.read(spark, data, ["doc_id", "text"])
    detections = docs.select(
        "doc_id",
        PiiDetector.fit(generate_training_examples(docs)).spans().alias("spans"),
    )
    validated_spans = F.filter("spans", lambda span: span["proven"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    counts = [
        count_spans(generator.kind) for generator in GENERATORS if generator.proof
    ]
    digest = sha2(_format_spans(validated_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def similar_documents(
    spark: SparkSession, data: DataLocation, count_links: bool = False
) -> DataFrame:
    """Cluster documents connected by Jaccard similarity >= 0.9 over three-word shingles."""
    docs = DOCUMENTS.read(spark, data, ["doc_id", "text"])
    return jaccard_classes(docs, n=3, threshold=0.9, count_links=count_links).drop(
        "node"
    )


def nearest_embeddings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    embeddings = EMBEDDINGS.read(spark, data)
    return nearest_neighbours(
        embeddings.where(col("vec_id") % 50 == 0), embeddings, k=5
    )


def token_alignments(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    tokenizer: str | None = None,
    piece_tokenizer: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document, write counts of linked id pairs, and use them to score documents."""
    outputs = Outputs.of(spark, output)
    aligner = TokenAligner(
        ByteLevelTokenizer.load(spark, tokenizer or get_tokenizer_path(BYTE_TOKENIZER)),
        SentencePieceTokenizer.load(
            spark, piece_tokenizer or get_tokenizer_path(PIECE_TOKENIZER)
        ),
    )
    aligned = aligner.align(
        DOCUMENTS.read(spark, data, ["doc_id", "text"]), ["groups", "linked_ids"]
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    stored = outputs.write(
        "alignments", aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    scored = aligner.score_links(
        stored, outputs.write("link_counts", aligner.count_links(stored))
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def repeated_passages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return deduplicate_substrings(
        DOCUMENTS.read(spark, data, ["doc_id", "text"]), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def audit_documents(
    docs: DataFrame, observed_docs: DataFrame, manifest_path: str
) -> DataFrame:
    """Write the manifest for ``docs`` and verify ``observed_docs`` by recomputing the Merkle root from each proof.

    ``observed_docs`` has the document columns plus ``leaf``, the expected leaf digest for each row.
    """
    manifest = write_manifest(docs, manifest_path, MANIFEST_FIELDS)
    observed_digests = observed_docs.select(
        "leaf", leaf_digest(manifest.fields).alias("seen")
    ).distinct()
    siblings = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    audited = manifest.with_proofs(
        manifest.entries().join(observed_digests, "leaf")
    ).select(
        col("key").alias("doc_id"),
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof("seen", "proof").alias("folded_root"),
    )
    return audited.withColumn("verified", col("folded_root") == col("root"))


def document_manifest(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of all documents and verify each document's proof against the root."""
    docs = DOCUMENTS.read(spark, data)
    observed_docs = docs.withColumn("leaf", leaf_digest(MANIFEST_FIELDS))
    return audit_documents(
        docs, observed_docs, Outputs.of(spark, output).path("manifest")
    )


JOBS = (
    chat_examples,
    document_languages,
    document_manifest,
    embedding_duplicates,
    mixing_rates,
    nearest_embeddings,
    packed_pieces,
    personal_data_spans,
    repeated_passages,
    similar_documents,
    stored_token_ids,
    token_alignments,
    url_verdicts,
)
