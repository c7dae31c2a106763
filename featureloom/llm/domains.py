"""A text classifier that predicts a probability for each domain, trained on a labelled table.

Each text is represented by binary features: word presence, word shape frequency, length and lexical
diversity. A logistic regression is fitted on the features with the highest mutual information with the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from featureloom.functions.arrays import (
    flatten_list_column,
    matrix_to_list_column,
    build_sparse_vectors,
)
from featureloom.functions.values import ColumnOrName, as_column, named
from featureloom.llm.batches import (
    WordBatch,
    count_per_row,
    lengths_to_offsets,
    lengths_to_row_indices,
    slices,
    unpack_rows,
)
from featureloom.operators.item_sets import select_mutual_info
from featureloom.runtime import materialize
from featureloom.stages.classifiers import LogisticClassifier

# A word's shape combines whether it is capitalized with its last byte, treating letters of the same case as equal.
N_SHAPES = 2 * 256
BYTE_SHAPE = np.arange(256)
BYTE_SHAPE[ord("a") : ord("z") + 1] = BYTE_SHAPE[0x80:] = ord("a")
BYTE_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
# A shape emits one feature for each threshold that its share of the text's words reaches.
SHAPE_RATIO_THRESHOLDS = np.array([0.02, 0.1, 0.3])

# Feature id layout: hashed words, shapes, bit length of the word count, then distinct-word ratio in tenths.
WORD_BUCKETS = 1 << 20
LENGTH_FEATURE_OFFSET = WORD_BUCKETS + N_SHAPES * len(SHAPE_RATIO_THRESHOLDS)
DIVERSITY_FEATURE_OFFSET = LENGTH_FEATURE_OFFSET + 32
N_FEATURES = DIVERSITY_FEATURE_OFFSET + 11


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and feature ids, plus the word count of each text."""
    words = WordBatch.of(texts)
    data = unpack_rows(texts, np.uint8)[0]
    all_rows = np.arange(len(texts))
    buckets = (words.distinct_hashes() % WORD_BUCKETS).astype(np.int32)[words.codes]
    word_rows, buckets, _ = count_per_row(buckets, words.per_text, WORD_BUCKETS)

    shapes = (
        256 * (BYTE_SHAPE[data[words.starts]] == ord("A"))
        + BYTE_SHAPE[data[words.ends - 1]]
    )
    shape_rows, shapes, counts = count_per_row(shapes, words.per_text, N_SHAPES)
    shape_idx, threshold_idx = np.nonzero(
        (counts / words.per_text[shape_rows])[:, None] >= SHAPE_RATIO_THRESHOLDS
    )

    length = LENGTH_FEATURE_OFFSET + np.frexp(words.per_text)[1]
    diversity = DIVERSITY_FEATURE_OFFSET + 10 * np.bincount(
        word_rows, minlength=len(texts)
    ) // np.maximum(words.per_text, 1)
    features = np.concatenate(
        [
            buckets,
            WORD_BUCKETS + N_SHAPES * threshold_idx + shapes[shape_idx],
            length,
            diversity,
        ]
    )
    return (
        np.concatenate([word_rows, shape_rows[shape_idx], all_rows, all_rows]),
        features,
        words.per_text,
    )


def _filter_features(
    selected: np.ndarray, rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter (row, feature) pairs to the sorted ``selected`` ids and map each feature to its index in that array."""
    is_selected = np.isin(features, selected)
    return rows[is_selected], np.searchsorted(selected, features[is_selected])


def _extract_labelled_features(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to ``max_examples`` labels by hash; return each document's ``domain`` and sorted feature ids."""

    def build_feature_lists(texts: pa.Array) -> pa.Array:
        rows, features = np.divmod(
            np.sort(
                np.ravel_multi_index(
                    extract_features(texts)[:2], (len(texts), N_FEATURES)
                )
            ),
            N_FEATURES,
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)).astype(np.int32),
            features.astype(np.int32),
        )

    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([build_feature_lists(chunk) for chunk in slices(texts)])

    valid_labels = (
        labels.select("doc_id", "domain")
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id", "domain").limit(
            max_examples
        )
    )
    sampled_docs = docs.join(broadcast(sampled_labels), "doc_id")
    return materialize(
        sampled_docs.select("doc_id", "domain", featurize("text").alias("traits"))
    )


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: sorted domains, selected feature ids (``traits``), and per-domain weights, intercept last."""

    domains: list[str]
    traits: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        max_features: int = 1024,
        c: float = 1.0,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DomainClassifier:
        """Train on a sample of up to ``max_examples`` rows from ``labels``, a table of ``doc_id`` and ``domain``.

        Labels with a null value or no matching document are ignored, and the rest are deduplicated.
        If none remain, the model has no domains.
        """
        docs = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
        examples = _extract_labelled_features(docs, labels, max_examples, seed)
        top_features = select_mutual_info(
            examples, "traits", "domain", max_features
        ).collect()
        selected = np.array(sorted(row["item"] for row in top_features), np.int64)
        if not top_features:
            return cls([], selected, np.empty((0, 1)))

        @arrow_udf(VectorUDT())
        def encode_multi_hot(feature_lists: pa.Array) -> pa.Array:
            features, lengths = flatten_list_column(feature_lists)
            rows, columns = _filter_features(
                selected, lengths_to_row_indices(lengths), features
            )
            return build_sparse_vectors(
                np.bincount(rows, minlength=len(feature_lists)),
                columns,
                np.ones(len(rows)),
                len(selected),
            )

        estimator = LogisticClassifier(
            labelCol="domain", idCols=["doc_id"], c=c, tol=1e-3
        )
        model = estimator.fit(
            examples.withColumn("features", encode_multi_hot("traits"))
        ).settings
        return cls(model.classes, selected, model.weights)

    def membership(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's word count (``n_tokens``) and domain probabilities (``posterior``)."""

        def classify(texts: pa.Array) -> pa.Array:
            *feature_coords, n_words = extract_features(texts)
            rows, columns = _filter_features(self.traits, *feature_coords)
            logits = np.zeros((len(texts), len(self.domains)))
            for domain_idx, weights in enumerate(self.weights):
                logits[:, domain_idx] = weights[-1] + np.bincount(
                    rows, weights[columns], len(texts)
                )
            exp_logits = np.exp(
                logits - logits.max(axis=1, keepdims=True, initial=-np.inf)
            )
            posterior = matrix_to_list_column(
                exp_logits / exp_logits.sum(axis=1, keepdims=True)
            )
            return pa.StructArray.from_arrays(
                [n_words, posterior], ["n_tokens", "posterior"]
            )

        @arrow_udf("n_tokens long, posterior array<double>")
        def predict_domains(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([classify(chunk) for chunk in slices(texts)])

        return predict_domains(as_column(text))
