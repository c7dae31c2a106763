"""Detect and redact PII by generating candidate spans and classifying them with gradient-boosted trees.

The trees are trained with MLlib and compiled to a single SQL expression. Candidate generation, scoring
and redaction therefore run as a projection, with no Python on the executors and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from featureloom.functions.values import named
from featureloom.llm.pii_candidates import (
    CONTEXT_WORDS,
    FEATURES,
    PII_TYPES,
    STATIC_CUE_FEATURES,
    bind,
    candidates,
    features,
    prefix_scan_sql,
)
from featureloom.llm.shards import compute_num_shards
from featureloom.runtime import materialize

# One in this many labelled texts is held out to calibrate the thresholds.
CALIBRATION_SHARE = 3
# Candidates with identical features are aggregated into one weighted pattern. Boosting makes many short passes over these.
PATTERNS_PER_TASK = 50_000
# A context word becomes a cue when the smoothed fraction of its occurrences with one label reaches this value.
CUE_PURITY = 0.97

TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
TREE_LEAF_PATTERN = re.compile(r"Predict: (\S+)")


def _tree_sql(lines: Iterator[str], weight: float) -> str:
    """Compile the subtree at the next line of MLlib's debug string to a SQL expression over the array ``x``."""
    line = next(lines)
    if leaf := TREE_LEAF_PATTERN.search(line):
        return f"{weight * float(leaf[1])!r}D"
    feature, threshold = TREE_SPLIT_PATTERN.search(line).groups()
    left = _tree_sql(lines, weight)
    _ = next(lines)
    right = _tree_sql(lines, weight)
    return f"if(x[{feature}] <= {threshold}D, {left}, {right})"


def probability_sql(model: GBTClassificationModel) -> str:
    """Compile the model's positive-class probability to a SQL expression over the feature array ``x``."""
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    trees = ", ".join(map(_tree_sql, tree_dumps, model.treeWeights))
    return f"1 / (1 + exp(-2 * aggregate(array({trees}), 0D, (margin, vote) -> margin + vote)))"


def calibrate_threshold(
    score_counts: Iterable[tuple[float, int, int]], miss_cost: float
) -> float:
    """Return the minimum-cost threshold for ``(score, positives, negatives)`` counts, where a false positive costs 1.

    Ties are broken by distance to the optimal threshold for perfectly calibrated probabilities.
    """
    score_counts, bayes_threshold = sorted(score_counts), 1 / (1 + miss_cost)
    scores = [0.0, *(score for score, _, _ in score_counts), 1.0]
    costs = accumulate(
        (miss_cost * positives - negatives for _, positives, negatives in score_counts),
        initial=0,
    )
    thresholds = [
        bayes_threshold if low < bayes_threshold <= high else (low + high) / 2
        for low, high in zip(scores, scores[1:])
    ]
    return min(
        zip(costs, thresholds),
        key=lambda option: (option[0], abs(option[1] - bayes_threshold)),
    )[1]


def _label_candidates(labelled: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Return features ``x`` and context ``words`` for each unvalidated candidate, labelled by annotation overlap."""
    reserved = (
        col("reserved").try_cast("boolean")
        if "reserved" in labelled.columns
        else lit(False)
    )
    split_cols = coalesce(reserved, lit(False)).alias("reserved"), xxhash64(
        lit(seed), "text"
    ).alias("draw")
    texts = labelled.select("text", "spans", *split_cols).dropna(subset="text")
    candidate_spans = (
        texts.orderBy("draw", "text")
        .limit(max_examples)
        .selectExpr("*", f"explode({candidates()}) AS span")
    )
    intersection = "least(span.end, marked.end) - greatest(span.start, marked.start)"
    union = "greatest(span.end, marked.end) - least(span.start, marked.start)"
    return candidate_spans.where("NOT span.proven").selectExpr(
        "span.kind",
        f"{features()} AS x",
        f"{CONTEXT_WORDS} AS words",
        f"int(coalesce(exists(spans, marked -> {intersection} >= 0.7 * ({union})), false)) AS label",
        f"reserved OR pmod(draw, {CALIBRATION_SHARE}) = 0 AS held_out",
    )


def _learn_cues(examples: DataFrame, max_cues: int) -> str:
    """Learn cues from the hashed context ``words`` and return SQL for two indicator features: non-PII and PII.

    Only examples without a static cue are used, so the trees still rely on static cue words unseen in training.
    """
    without_static_cues = examples.where(
        " AND ".join(
            f"x[{list(FEATURES).index(name)}] = 0" for name in STATIC_CUE_FEATURES
        )
    )
    counts = without_static_cues.select(
        explode("words").alias("word"), "label"
    ).groupBy("word")
    counts = counts.agg(
        count("*").alias("uses"),
        ((F.sum("label") + 1) / (count("*") + 2)).alias("share"),
    )
    predictive_words = counts.where(greatest("share", 1 - col("share")) >= CUE_PURITY)
    cues = predictive_words.orderBy(desc("uses"), "word").limit(max_cues).collect()
    hashes_by_label = (
        ", ".join(str(cue.word) for cue in cues if round(cue.share) == label)
        for label in (0, 1)
    )
    indicators = ", ".join(
        f"int(arrays_overlap(words, cast(array({hashes}) AS array<int>)))"
        for hashes in hashes_by_label
    )
    return f"array({indicators})"


def _with_running_max_end(spans: str, body: str) -> str:
    """Bind ``ordered`` (spans by start, longest and validated first) and ``reach`` (running max end) in ``body``."""
    keyed = f"transform({spans}, span -> struct(span.start, -span.end, NOT span.proven, -span.score, span))"
    return bind(
        "ordered",
        f"sort_array({keyed}).span",
        bind("reach", prefix_scan_sql("ordered.end", "greatest({}, {})"), body),
    )


PREVIOUS_MAX_END = "coalesce(get(reach, i - 1), 0)"


def _redaction_sql(spans: str) -> str:
    """Build SQL replacing each group of overlapping spans in ``text`` with its first span's type, e.g. ``[EMAIL]``."""

    def substring_sql(start: str, stop: str) -> str:
        # A fixed-width encoding allows constant-time slicing. The decoder strips the byte order mark.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))), 'UTF-32')"

    masked = f"concat({substring_sql(PREVIOUS_MAX_END, 'span.start')}, '[', upper(span.kind), ']')"
    segments = f"transform(ordered, (span, i) -> if(span.start >= {PREVIOUS_MAX_END}, {masked}, ''))"
    joined = f"concat(array_join({segments}, ''), {substring_sql('array_max(reach)', 'length(text)')})"
    redacted = bind(
        "wide",
        "encode(make_valid_utf8(text), 'UTF-32')",
        _with_running_max_end("chosen", joined),
    )
    return bind("chosen", spans, f"if(size(chosen) > 0, {redacted}, text)")


@dataclass(frozen=True)
class PiiDetector:
    """PII detector holding boosted trees and learned cues as SQL expressions, with a score threshold per PII type."""

    probability: str
    thresholds: dict[str, float]
    cues: str = "array(0, 0)"

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        max_examples: int = 20_000,
        max_cues: int = 512,
        n_trees: int = 16,
        max_depth: int = 5,
        miss_cost: float = 2.0,
        seed: int = 0,
    ) -> PiiDetector:
        """Fit on up to ``max_examples`` rows of ``text`` and ``spans``, an array of ``start`` and ``end`` structs.

        A third of the rows, plus any where the optional ``reserved`` column is true, are held out to calibrate the
        per-type thresholds. ``miss_cost`` is the cost of a false negative relative to a false positive. Up to
        ``max_cues`` context words are learned in addition to the static cues. If there are no training candidates,
        the detector finds only validated spans.
        """
        examples = materialize(_label_candidates(labelled, max_examples, seed))
        cues = _learn_cues(examples.where("NOT held_out"), max_cues)
        examples = examples.withColumn("x", concat("x", expr(cues)))
        training = materialize(
            examples.where("NOT held_out").groupBy("x", "label").count()
        )
        if not (n_patterns := training.count()):
            return cls("0D", dict.fromkeys(PII_TYPES, 1.0))
        training = training.coalesce(
            compute_num_shards(n_patterns, PATTERNS_PER_TASK)
        ).sortWithinPartitions("x", "label")
        estimator = GBTClassifier(
            weightCol="count",
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            maxBins=64,
            seed=seed,
        )
        probability = probability_sql(
            estimator.fit(
                materialize(training.withColumn("features", array_to_vector("x")))
            )
        )

        scored = examples.where("held_out").groupBy(
            "kind", expr(probability).alias("score")
        )
        score_counts = scored.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).collect()
        by_kind = {
            kind: [row[1:] for row in score_counts if row.kind == kind]
            for kind in PII_TYPES
        }
        return cls(
            probability,
            {
                kind: calibrate_threshold(counts, miss_cost)
                for kind, counts in by_kind.items()
            },
            cues,
        )

    def spans(self, text_col: str = "text") -> Column:
        """Return an array of PII spans (``kind``, ``start``, ``end``, ``proven``, ``score``), sorted by start.

        Offsets are zero-based code points with an exclusive end. Validated (``proven``) spans are always included,
        with score 1. A span accepted by the model is included unless another contains it; for identical ranges,
        the highest score is kept. Spans from different generators may overlap. Null or empty text has no spans,
        long text is scanned in full, and the result does not depend on any other column or row.
        """
        return self._over_text(text_col, self._spans_sql())

    def redact(self, text_col: str = "text") -> Column:
        """Replace the detected :meth:`spans` with their PII types, e.g. ``[EMAIL]``. Nulls are preserved."""
        return when(
            named(text_col).isNotNull(),
            self._over_text(text_col, _redaction_sql(self._spans_sql())),
        )

    @staticmethod
    def _over_text(text_col: str, body: str) -> Column:
        return expr(
            bind("text", f"coalesce(`{text_col.replace('`', '``')}`, '')", body)
        )

    def _spans_sql(self) -> str:
        feature_array = (
            f"concat({features()}, {bind('words', CONTEXT_WORDS, self.cues)})"
        )
        score = f"if(span.proven, 1D, {bind('x', feature_array, self.probability)})"
        fields = f"span.kind, span.start, span.end, span.proven, {score} AS score"
        scored = f"transform({candidates()}, span -> struct({fields}))"
        thresholds = ", ".join(
            f"'{kind}', {threshold!r}D" for kind, threshold in self.thresholds.items()
        )
        accepted = f"filter({scored}, span -> span.proven OR span.score >= map({thresholds})[span.kind])"
        return _with_running_max_end(
            accepted,
            f"filter(ordered, (span, i) -> span.proven OR span.end > {PREVIOUS_MAX_END})",
        )
