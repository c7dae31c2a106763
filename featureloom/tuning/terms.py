"""Jointly tune a text classifier's feature extraction and logistic regression.

A grid of hundreds of fits needs only a few passes over the data. The corpus is tokenised once per
tokeniser config, one shuffle counts the terms for every fold and vocabulary size, and all the
regressions then share their passes over one cached table of term counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    xxhash64,
)

from featureloom.functions.text import word_count
from featureloom.learning.logistic import (
    StoppingCriteria,
    RegressionSpec,
    MultiRegressionTrainer,
)
from featureloom.learning.side_by_side import TermWeighting
from featureloom.learning.spectral import (
    Directions,
    direction_table,
    measure_directions,
)
from featureloom.learning.training_set import (
    BLOCK_ROWS,
    TrainingSet,
    FoldView,
    training_set,
)
from featureloom.operators.ordering import top_k_per_group, union_batches
from featureloom.operators.terms import term_frequency_order, idf, occurrences
from featureloom.runtime import materialized, run_concurrently, get_task_count
from featureloom.sources.scratch import ScratchSpace
from featureloom.stages.classifiers import (
    REGRESSION_TOLERANCE,
    CONVERGENCE_WINDOW,
    LogisticClassifier,
    LogisticModel,
)
from featureloom.stages.reduction import TruncatedSVD
from featureloom.stages.text import TermExtractor, TermVectorizer, TermVectorizerModel
from featureloom.tuning.score_book import Score, ScoreBook, Trial, describe
from featureloom.tuning.search import (
    Candidate,
    Scores,
    SearchResult,
    load_search_result,
    score_with_failure_isolation,
)

MAX_TERM_SLICES = 2_048
# Maximum number of SVD loadings held in memory at once. Remaining views are processed in later batches.
MAX_IN_MEMORY_LOADINGS = 60_000_000
# Up to this many dense feature values, each fit passes its own copy to MLlib. Larger inputs use packed rows.
MAX_COPIED_VALUES = 1 << 23
REFIT_TOLERANCE = REGRESSION_TOLERANCE / CONVERGENCE_WINDOW


@dataclass(frozen=True)
class TextPipelineConfig:
    """Configuration of a pipeline that classifies the ``text`` column. Each candidate overrides some fields."""

    label: str
    row_id: str
    stop_words: tuple[str, ...] = ()
    clean: bool = False
    lowercase: bool = True
    stem: bool = False
    drop_stop_words: bool = False
    max_words: int = 1
    max_terms: int = 5_000
    tfidf: bool = True
    directions: int | None = None
    c: float = 1.0

    def extractor(self) -> TermExtractor:
        """Build the term extraction stage."""
        stop_words = self.stop_words if self.drop_stop_words else ()
        return TermExtractor(
            clean=self.clean,
            lowercase=self.lowercase,
            stem=self.stem,
            stopWords=stop_words,
            maxWords=self.max_words,
        )

    def features(self) -> Pipeline:
        """Build the pipeline that produces the ``features`` column."""
        stages = [
            self.extractor(),
            TermVectorizer(maxTerms=self.max_terms, tfidf=self.tfidf),
        ]
        if self.directions:
            stages.append(
                TruncatedSVD(
                    k=self.directions, idCols=[self.row_id], outputCol="features"
                )
            )
        return Pipeline(stages=stages)

    def regression(self, tolerance: float = REGRESSION_TOLERANCE) -> LogisticClassifier:
        """Build the logistic regression stage that predicts from ``features``."""
        return LogisticClassifier(
            labelCol=self.label, idCols=[self.row_id], c=self.c, tol=tolerance
        )

    def classifier(self, tolerance: float = REGRESSION_TOLERANCE) -> Pipeline:
        """Build the full pipeline: the feature stages followed by the regression."""
        return Pipeline(
            stages=[*self.features().getStages(), self.regression(tolerance)]
        )

    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit the ``classifier`` pipeline. As in a search, large inputs stay sparse instead of being projected."""
        if (
            not self.directions
            or train_df.count() * self.directions <= MAX_COPIED_VALUES
        ):
            extractor, *downstream_stages = self.classifier().getStages()
            # Materialise the terms: every downstream stage rescans the input, and extraction is the costliest step.
            with materialized(
                extractor.transform(train_df).select(self.row_id, self.label, "terms")
            ) as terms_df:
                return PipelineModel(
                    [
                        extractor,
                        *Pipeline(stages=downstream_stages).fit(terms_df).stages,
                    ]
                )
        *vectorizer_stages, svd_model = self.features().fit(train_df).stages
        sparse_df = PipelineModel(vectorizer_stages).transform(train_df)
        with training_set(sparse_df, "features", [self.row_id], self.label) as rows:
            directions = measure_directions(rows, svd_model.settings.directions)
            weights = refit_weights(rows, self.c, directions=directions)
        weights = np.column_stack(
            [weights[:, :-1] @ directions.vectors.T, weights[:, -1]]
        )
        label_type = train_df.schema[self.label].dataType.simpleString()
        logistic_model = LogisticModel(
            classes=rows.classes, labelType=label_type, weights=weights
        )
        return PipelineModel([*vectorizer_stages, svd_model, logistic_model])


class _VocabularyKey(NamedTuple):
    """Identifies a vocabulary by tokeniser config, held-out fold and maximum n-gram length."""

    source: int
    fold: int
    max_words: int


def _compute_fold_term_stats(
    documents_df: DataFrame, fold_sizes: Sequence[int]
) -> DataFrame:
    """Compute ``term_count`` and ``idf`` per ``source``, ``term`` and held-out ``fold`` in a single shuffle."""
    folds = list(range(len(fold_sizes)))
    train_filters = [col("fold") != fold for fold in folds]
    counts_df = (
        occurrences(documents_df, "terms", ["source", "fold"])
        .groupBy("source", "term")
        .agg(
            array(*(count_if(is_train) for is_train in train_filters)).alias(
                "term_count"
            ),
            array(
                *(count_if(is_train & col("is_first")) for is_train in train_filters)
            ).alias("doc_count"),
        )
        .withColumns(
            {
                "fold": lit(folds),
                "n_documents": lit([sum(fold_sizes) - n for n in fold_sizes]),
            }
        )
    )
    return (
        counts_df.select(
            "source",
            "term",
            inline(arrays_zip("fold", "term_count", "doc_count", "n_documents")),
        )
        .where(col("term_count") > 0)
        .select(
            "source",
            "fold",
            "term",
            "term_count",
            idf(col("n_documents"), "doc_count").alias("idf"),
        )
    )


def _get_top_terms(
    stats_df: DataFrame, word_limits: Sequence[int], k: int
) -> dict[_VocabularyKey, list[tuple]]:
    """Return each vocabulary's top ``k`` terms as (term, IDF) pairs, most frequent first."""
    eligible_df = stats_df.withColumn("max_words", explode(lit(list(word_limits))))
    eligible_df = eligible_df.where(word_count("term") <= col("max_words"))
    salt = pmod(
        xxhash64("term"), lit(get_task_count(stats_df.sparkSession, MAX_TERM_SLICES))
    )
    top_terms_df = top_k_per_group(
        eligible_df, _VocabularyKey._fields, term_frequency_order(), k, salt
    )
    table = (
        top_terms_df.select("place", "term", "idf", *_VocabularyKey._fields)
        .toArrow()
        .sort_by("place")
    )

    vocabularies = defaultdict(list)
    for _, term, weight, *key in zip(*(column.to_pylist() for column in table.columns)):
        vocabularies[_VocabularyKey(*key)].append((term, weight))
    return vocabularies


class _SharedTermCounts:
    """A shared table of term counts from which the features for every config and fold can be derived."""

    def __init__(
        self,
        train_df: DataFrame,
        configs: Sequence[TextPipelineConfig],
        k: int,
        exit_stack: ExitStack,
    ):
        self._word_limits = sorted({config.max_words for config in configs})
        self._sources = list(dict.fromkeys(map(self._tokenising, configs)))
        columns = (configs[0].row_id, configs[0].label, "fold", "terms")
        corpora = [
            source.extractor()
            .transform(train_df)
            .select(*columns, lit(source_id).alias("source"))
            for source_id, source in enumerate(self._sources)
        ]
        self._corpora = run_concurrently(
            train_df.sparkSession, exit_stack.enter_context, map(materialized, corpora)
        )
        fold_sizes = dict(train_df.groupBy("fold").count().collect())
        stats_df = _compute_fold_term_stats(
            union_batches(self._corpora), [fold_sizes.get(n, 0) for n in range(k)]
        )
        max_terms = max(config.max_terms for config in configs)
        self._vocabularies = _get_top_terms(stats_df, self._word_limits, max_terms)

        self._column_of: list[dict[str, int]] = [{} for _ in self._sources]
        for key, terms in sorted(self._vocabularies.items()):
            term_to_index = self._column_of[key.source]
            for term, _ in terms:
                term_to_index.setdefault(term, len(term_to_index))
        self._view_numbers: dict[tuple, int] = {}
        self.views: list[FoldView] = []

    def table(self) -> DataFrame:
        """Return the training rows once per tokeniser config, with their term counts as ``features``."""
        vectorizers = (
            TermVectorizerModel(vocabulary=list(term_to_index))
            for term_to_index in self._column_of
        )
        return union_batches(
            [
                vectorizer.transform(corpus)
                for vectorizer, corpus in zip(vectorizers, self._corpora)
            ]
        )

    def regression(self, config: TextPipelineConfig, fold: int) -> RegressionSpec:
        """Build the spec for ``config`` with ``fold`` held out. Configs with the same features share a view."""
        key = _VocabularyKey(
            self._sources.index(self._tokenising(config)), fold, config.max_words
        )
        view_index = self._view_numbers.setdefault(
            (key, config.max_terms, config.tfidf), len(self.views)
        )
        if view_index == len(self.views):
            terms = self._vocabularies[key][: config.max_terms]
            columns = np.array(
                [self._column_of[key.source][term] for term, _ in terms], np.int32
            )
            weights = (
                np.array([weight for _, weight in terms]) if config.tfidf else None
            )
            self.views.append(
                FoldView(key.source, fold, TermWeighting(columns, weights))
            )
        return RegressionSpec(view_index, config.c, config.directions)

    def _tokenising(self, config: TextPipelineConfig) -> TextPipelineConfig:
        """Normalise the non-tokeniser fields, so configs that can share a tokenised corpus compare equal."""
        return replace(
            config,
            max_words=self._word_limits[-1],
            max_terms=0,
            tfidf=False,
            directions=None,
            c=0,
        )


def regression_scores(
    rows: TrainingSet,
    views: Sequence[FoldView],
    fits: Mapping[int, RegressionSpec],
    directions: Mapping[int, Directions] | None = None,
    effort: StoppingCriteria = StoppingCriteria(),
) -> Iterator[Scores]:
    """Fit the regressions together and yield batches of validation scores, keyed by fit id, as they complete."""

    def score_batch(batch: dict[int, RegressionSpec]) -> Iterator[Scores]:
        fit_ids = list(batch)
        trainer = MultiRegressionTrainer(
            rows, views, list(batch.values()), directions or {}
        )
        for fitted in trainer.fit(effort):
            accuracies = trainer.held_out_accuracies(fitted)
            yield {
                fit_ids[index]: Score(accuracy, fitted[index].seconds)
                for index, accuracy in accuracies.items()
            }

    return score_with_failure_isolation(score_batch, fits)


def refit_weights(
    rows: TrainingSet,
    c: float,
    max_passes: int = StoppingCriteria.max_passes,
    directions: Directions | None = None,
) -> np.ndarray:
    """Fit one regression on all packed rows. Weights are per input feature, even if projected onto ``directions``."""
    trainer = MultiRegressionTrainer(
        rows,
        [FoldView()],
        [RegressionSpec(0, c)],
        {0: directions} if directions else {},
    )
    for fitted in trainer.fit(StoppingCriteria(max_passes, REFIT_TOLERANCE)):
        return fitted[0].weights
    raise ValueError("the regression needs a positive c and finite features")


def _score_projected_views(
    rows: TrainingSet, views: Sequence[FoldView], fits: Mapping[int, RegressionSpec]
) -> Iterator[Scores]:
    """Run ``regression_scores`` on each view's SVD components, written to scratch space and loaded in batches."""
    k = max(fit.leading for fit in fits.values())
    max_features = max(len(view.derive.columns) for view in views)
    batch_size = max(
        1, MAX_IN_MEMORY_LOADINGS // max(min(k, max_features) * max_features, 1)
    )
    with ScratchSpace(rows.blocks.frame.sparkSession, "directions") as scratch:
        table = scratch.write(
            direction_table(rows, views, k, centred=False, dtype="<f4"), "none"
        )
        for start in range(0, len(views), batch_size):
            batch = {
                view: Directions.of_view(table, view)
                for view in range(len(views))[start : start + batch_size]
            }
            yield from regression_scores(
                rows,
                views,
                {n: fit for n, fit in fits.items() if fit.view in batch},
                batch,
            )


def search_text_pipelines(
    train_df: DataFrame,
    base: TextPipelineConfig,
    candidates: Sequence[Candidate],
    k: int,
    block_rows: int = BLOCK_ROWS,
    book: ScoreBook | None = None,
) -> SearchResult:
    """Cross-validate candidates using the ``fold`` column. Vocabulary, IDF and SVD components are fitted per fold."""
    book, configs = book or ScoreBook(), {
        describe(params): replace(base, **params) for params in candidates
    }
    ranks = [config.directions for config in configs.values()]
    if any(ranks) and not all(ranks):
        raise ValueError("either all candidates are projected on directions, or none")

    if pending := [
        trial
        for key in configs
        for fold in range(k)
        if (trial := Trial(key, fold)) not in book.scores
    ]:
        with ExitStack() as corpus_stack:
            counts = _SharedTermCounts(
                train_df, [configs[key] for key, _ in pending], k, corpus_stack
            )
            fits = {
                fit_id: counts.regression(configs[key], fold)
                for fit_id, (key, fold) in enumerate(pending)
            }
            with training_set(
                counts.table(),
                "features",
                [base.row_id],
                base.label,
                counts.views,
                block_rows,
            ) as rows:
                corpus_stack.close()
                for scores in (
                    _score_projected_views if any(ranks) else regression_scores
                )(rows, counts.views, fits):
                    book.record(
                        {pending[fit_id]: score for fit_id, score in scores.items()}
                    )
    return load_search_result(book, candidates, k)
