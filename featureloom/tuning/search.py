"""Choosing among candidate settings by their mean accuracy on validation folds.

Every search takes a ``ScoreBook``. It fits only what the book lacks and stores scores as they finish. A fit that
its data or settings rule out scores -1. Any other error, such as a lost executor or a full disk, ends the search.
"""

from __future__ import annotations

import itertools
import logging
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from featureloom.operators.metrics import accuracy
from featureloom.runtime import run_concurrently
from featureloom.sources.outputs import Outputs
from featureloom.tuning.failures import is_data_error
from featureloom.tuning.score_book import (
    FAILED_SCORE,
    Score,
    ScoreBook,
    Trial,
    describe,
    digest,
)

log = logging.getLogger(__name__)

Candidate = dict[str, Any]
Scores = dict[int, Score]
Result = TypeVar("Result")


class Fold(NamedTuple):
    """The rows to learn from and the rows to measure on."""

    train: DataFrame
    validation: DataFrame


def build_param_grid(**options: Sequence) -> list[Candidate]:
    """Every combination of the options; the last one varies fastest."""
    return [
        dict(zip(options, values)) for values in itertools.product(*options.values())
    ]


def build_k_folds(df: DataFrame, k: int) -> list[Fold]:
    """Folds that each hold out one value of the column ``fold``."""
    return [
        Fold(df.where(col("fold") != fold), df.where(col("fold") == fold))
        for fold in range(k)
    ]


def build_predefined_folds(df: DataFrame, k: int) -> list[Fold]:
    """Folds whose rows are listed with their ``fold`` and ``side``, as forward folds are."""
    members = (df.where(col("fold") == fold) for fold in range(k))
    return [
        Fold(rows.where("side = 'train'"), rows.where("side = 'test'"))
        for rows in members
    ]


@dataclass(frozen=True)
class SearchResult:
    """The candidates, and for each of them one score per fold by the named ``measure``. A failed fit scores -1.

    If the search is ``strict``, one failed fit fails its candidate. Otherwise the other folds still count.
    """

    candidates: Sequence[Candidate]
    scores: Sequence[Sequence[Score]]
    measure: str = "accuracy"
    strict: bool = False

    @property
    def means(self) -> list[float]:
        """Each candidate's mean accuracy, or -1 if it failed."""
        return [
            fmean(own.accuracy for own in folds) if self._is_sound(folds) else -1.0
            for folds in self.scores
        ]

    @property
    def best(self) -> Candidate:
        """The candidate with the highest mean; the first on ties. One that failed can't win."""
        fitted = [
            number for number, folds in enumerate(self.scores) if self._is_sound(folds)
        ]
        if not fitted:
            raise ValueError("every candidate failed")
        return self.candidates[max(fitted, key=self.means.__getitem__)]

    def candidate_scores(self, spark: SparkSession) -> DataFrame:
        """One row per candidate: its settings, its mean, such as ``mean_accuracy``, and ``is_best``."""
        best = self.best
        scored = zip(self.candidates, self.means)
        return _table(
            spark,
            [
                {**own, f"mean_{self.measure}": mean, "is_best": own is best}
                for own, mean in scored
            ],
        )

    def write(self, outputs: Outputs) -> None:
        """Write ``fold_scores``, ``candidate_scores`` and ``best_parameters``."""
        folds = [
            {
                **settings,
                "fold": fold,
                self.measure: score.accuracy,
                "seconds": score.seconds,
            }
            for settings, scores in zip(self.candidates, self.scores)
            for fold, score in enumerate(scores)
        ]
        summary = self.candidate_scores(outputs.spark)
        outputs.write_all(
            fold_scores=_table(outputs.spark, folds),
            candidate_scores=summary,
            best_parameters=summary.where("is_best").drop("is_best"),
        )

    def _is_sound(self, folds: Sequence[Score]) -> bool:
        return (all if self.strict else any)(score != FAILED_SCORE for score in folds)


def _table(spark: SparkSession, records: list[dict]) -> DataFrame:
    table = pa.Table.from_pylist(records)
    typed = [
        field.with_type(pa.string()) if pa.types.is_null(field.type) else field
        for field in table.schema
    ]
    return spark.createDataFrame(table.cast(pa.schema(typed))).coalesce(1)


class _FittedStepCache:
    """The steps fitted on one table so far. Pipelines that begin with the same stage objects share their fits."""

    def __init__(self, train: DataFrame):
        self._train = train
        self._fits = {}
        self._lock = threading.Lock()

    def model(self, estimator: Estimator) -> PipelineModel:
        *shared, last = (
            estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
        )
        fitted = []
        for depth in range(1, len(shared) + 1):
            fitted = self._once(tuple(shared[:depth]), [*fitted, shared[depth - 1]])
        return Pipeline(stages=[*fitted, last]).fit(self._train)

    def _once(self, key: tuple, stages: list) -> list[Transformer]:
        with self._lock:
            is_first = key not in self._fits
            fit = self._fits.setdefault(key, Future())
        if is_first:
            try:
                fit.set_result(Pipeline(stages=stages).fit(self._train).stages)
            except Exception as error:
                fit.set_exception(error)
        return fit.result()


def run_or_skip_on_data_error(
    work: Callable[[], Result], what: object
) -> Result | None:
    """The result of ``work``, or None if the data or the settings make it fail."""
    try:
        return work()
    except Exception as error:
        if not is_data_error(error):
            raise
        log.warning("%s failed: %.300s", what, error)
        return None


def grid_search(
    build: Callable[..., Estimator],
    candidates: Sequence[Candidate],
    folds: Sequence[Fold],
    label: str,
    prediction: str = "predicted",
    threads: int = 9,
    measure: Callable[[str, str], Column] = accuracy,
    book: ScoreBook | None = None,
    strict: bool = False,
) -> SearchResult:
    """Score any estimator or pipeline that ``build`` makes from a candidate's settings.

    Unlike MLlib's ``CrossValidator``, this takes forward-only folds, survives fits that fail, and resumes.
    Leading stages that are the same objects in several pipelines are fitted once per fold. A stored score
    counts only for a pipeline of the same stages and settings, and for the same ``measure``.
    """
    book, steps = book or ScoreBook(), [_FittedStepCache(fold.train) for fold in folds]
    estimators = [
        run_or_skip_on_data_error(partial(build, **own), own) for own in candidates
    ]
    chains = (
        digest([estimator, label, prediction, measure]) for estimator in estimators
    )
    names = [describe(own | {"chain": chain}) for own, chain in zip(candidates, chains)]

    def measured(estimator: Estimator, fold: int) -> float | None:
        return (
            steps[fold]
            .model(estimator)
            .transform(folds[fold].validation)
            .agg(measure(label, prediction))
            .first()[0]
        )

    def score(trial: Trial) -> None:
        estimator = estimators[names.index(trial.candidate)]
        started = time.perf_counter()
        value = estimator and run_or_skip_on_data_error(
            partial(measured, estimator, trial.fold), trial
        )
        book.record(
            {
                trial: (
                    FAILED_SCORE
                    if value is None
                    else Score(float(value), time.perf_counter() - started)
                )
            }
        )

    trials = [[Trial(name, fold) for fold in range(len(folds))] for name in names]
    waiting = [
        trial
        for trial in dict.fromkeys(itertools.chain(*trials))
        if trial not in book.scores
    ]
    run_concurrently(folds[0].train.sparkSession, score, waiting, threads)
    return SearchResult(
        candidates,
        [[book.scores[trial] for trial in own] for own in trials],
        measure.__name__,
        strict,
    )


def score_with_failure_isolation(
    score_together: Callable[[dict], Iterable[Scores]], fits: Mapping[int, Any]
) -> Iterator[Scores]:
    """Scores for all numbered ``fits``, which share their passes. One that gets no score has failed.

    On an error of the data, the unfinished fits are halved until those that cause it stand alone.
    """
    waiting = dict(fits)
    try:
        for scores in score_together(dict(fits)) if fits else ():
            waiting = {
                number: fit for number, fit in waiting.items() if number not in scores
            }
            yield scores
    except Exception as error:
        if not is_data_error(error):
            raise
        if len(waiting) > 1:
            listed = list(waiting.items())
            for half in (listed[: len(listed) // 2], listed[len(listed) // 2 :]):
                yield from score_with_failure_isolation(score_together, dict(half))
            return
        log.warning("%s failed: %.300s", waiting, error)
    yield dict.fromkeys(waiting, FAILED_SCORE)


def load_search_result(
    book: ScoreBook, candidates: Sequence[Candidate], n_folds: int
) -> SearchResult:
    """The result of a search all of whose scores are in the book."""
    scores = [
        [book.scores[Trial(describe(own), fold)] for fold in range(n_folds)]
        for own in candidates
    ]
    return SearchResult(candidates, scores)


def search_by_fold(
    candidates: Sequence[Candidate],
    folds: Sequence[Fold],
    score_fold: Callable[[int, Sequence[Candidate]], Iterable[Scores]],
    book: ScoreBook | None = None,
) -> SearchResult:
    """Score the folds side by side. ``score_fold`` gets a fold's number and its open candidates.

    It yields their scores by position, in groups as they finish. A fold that nothing can be learned from fails
    all candidates, and the other folds decide.
    """
    book = book or ScoreBook()

    def score(fold: int) -> None:
        waiting = [
            own for own in candidates if Trial(describe(own), fold) not in book.scores
        ]
        trials = [Trial(describe(own), fold) for own in waiting]

        def store_all() -> None:
            for scores in score_fold(fold, waiting) if waiting else ():
                book.record({trials[position]: own for position, own in scores.items()})

        run_or_skip_on_data_error(store_all, f"fold {fold}")
        book.record(
            {trial: FAILED_SCORE for trial in trials if trial not in book.scores}
        )

    run_concurrently(folds[0].train.sparkSession, score, range(len(folds)))
    return load_search_result(book, candidates, len(folds))
