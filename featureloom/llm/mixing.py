"""Resample a corpus to target domain weights when domain membership is probabilistic.

Each document gets a sampling rate: its expected number of copies in the mix. A domain's expected token count
is the sum of rate * tokens * posterior. Rates are bounded between 0 and a maximum, and fitted to minimise the
squared error against the targets using accelerated projected gradient descent (Beck and Teboulle, 2009).

A document's gradient is the dot product of its posterior and one corpus-wide vector. The sequence of those
vectors therefore determines every rate, and each step is one aggregation that replays it. Rates are not
stored between steps, so no state is lost if an executor fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    struct,
)

from featureloom.functions.arrays import flatten_list_column, matrix_to_list_column
from featureloom.functions.values import named
from featureloom.llm.domains import DomainClassifier
from featureloom.llm.shards import compute_num_shards, uniform
from featureloom.runtime import materialize

# Regularisation added to the domain overlap matrix before inversion, as a fraction of its trace.
RIDGE = 1e-6
# Each step is cheap per document, so use large partitions to amortise task overhead.
DOCUMENTS_PER_TASK = 100_000
# Minimum fraction by which an unreachable token budget is reduced. The fraction doubles on each retry.
MIN_BOUND_IMPROVEMENT = 0.0025


def _posterior_matrix(column: pa.Array) -> np.ndarray:
    values, lengths = flatten_list_column(column)
    return values.reshape(len(column), lengths.max(initial=0))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as a uniform initial rate plus gradient steps, with per-domain token counts."""

    domains: list[str]
    wanted: np.ndarray
    expected: np.ndarray
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute sampling rates from document posteriors by replaying the gradient steps."""
        rates = lookahead = np.full(len(posteriors), self.first_rate)
        for i, step in enumerate(self.steps):
            new_rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
            rates, lookahead = new_rates, new_rates + i / (i + 3) * (new_rates - rates)
        return rates

    def rate(self, membership: Column) -> Column:
        """Return a sampling rate column, given the struct column from a classifier's ``membership``."""

        @arrow_udf("double")
        def compute_rates(memberships: pa.Array) -> pa.Array:
            return pa.array(
                self.rates(_posterior_matrix(memberships.field("posterior")))
            )

        return compute_rates(membership)


def _total(
    memberships_df: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``batch_fn(tokens, posteriors)``, a vector of length ``size``, over all batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            batch_fn(
                batch["n_tokens"].to_numpy(), _posterior_matrix(batch["posterior"])
            )
            for batch in batches
        )
        yield pa.record_batch(
            {"sums": matrix_to_list_column(sum(batch_sums, np.zeros(size))[None])}
        )

    partial_sums_df = memberships_df.select("n_tokens", "posterior").mapInArrow(
        sum_partition, "sums array<double>"
    )
    totals = partial_sums_df.agg(
        array(*(F.sum(col("sums")[i]) for i in range(size)))
    ).first()[0]
    return np.array([value or 0.0 for value in totals])


def _descend(
    memberships_df: DataFrame,
    mixture: Mixture,
    preconditioner: np.ndarray,
    abs_tolerance: float,
    max_steps: int,
) -> Mixture:
    """Run gradient descent for up to ``max_steps``, stopping once residuals are within ``abs_tolerance`` or plateau."""
    max_change = np.inf
    while len(mixture.steps) < max_steps and max_change > abs_tolerance / 100:
        residuals = mixture.expected - mixture.wanted
        if np.abs(residuals).max() <= abs_tolerance:
            break
        updated = replace(mixture, steps=(*mixture.steps, preconditioner @ residuals))
        expected = _total(
            memberships_df,
            lambda tokens, p, updated=updated: (updated.rates(p) * tokens) @ p,
            len(residuals),
        )
        mixture, max_change = (
            replace(updated, expected=expected),
            np.abs(expected - mixture.expected).max(),
        )
    return mixture


def _total_tokens_upper_bound(
    memberships_df: DataFrame,
    dual_weights: np.ndarray,
    proportions: np.ndarray,
    max_rate: float,
) -> float:
    """Return an upper bound on the total tokens of any mix with the given domain ``proportions``.

    For any per-domain ``dual_weights``, the weighted token count is maximised by sampling exactly the
    documents with positive weight, at ``max_rate``.
    """
    if dual_weights @ proportions <= 0:
        return np.inf
    (weighted_tokens,) = _total(
        memberships_df, lambda tokens, p: tokens @ np.maximum(p @ dual_weights, 0), 1
    )
    return max_rate * weighted_tokens / (dual_weights @ proportions)


def fit_mixture(
    memberships_df: DataFrame,
    domains: list[str],
    targets: Mapping[str, float],
    *,
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates to the ``targets`` proportions, from a materialized table of ``n_tokens`` and ``posterior``.

    ``total_tokens`` is the token budget. It defaults to the corpus size, capped by what the scarcest domain
    can supply at ``max_rate``. The default is reduced only if the targets are unreachable at that budget but
    reachable at a smaller one. Domains missing from ``targets`` get a target of 0, and targets for unknown
    domains are ignored. If the remaining targets sum to 0 or the corpus has no tokens, all rates are 1.

    Residuals are preconditioned by the inverse of the domain overlap matrix, so the step size is 1 at any
    scale. Descent stops when every residual is within ``tolerance`` times the budget, when residuals plateau
    because the targets are infeasible, or after ``max_steps``. ``expected`` holds the token counts achieved.
    """
    if max_rate <= 0 or any(weight < 0 for weight in targets.values()):
        raise ValueError("max_rate must be positive and no target may be negative")
    n_domains = len(domains)
    overlap = _total(
        memberships_df,
        lambda tokens, p: ((p.T * tokens) @ p).ravel(),
        n_domains * n_domains,
    ).reshape(n_domains, n_domains)
    available = overlap.sum(axis=1)
    proportions = np.array([targets.get(domain, 0.0) for domain in domains])
    if not (proportions.sum() and available.sum()):
        return Mixture(domains, available, available, 1.0, max_rate)

    proportions = proportions / proportions.sum()
    preconditioner = np.linalg.inv(
        overlap + RIDGE * overlap.trace() * np.eye(n_domains)
    )

    def fit_to_budget(budget: float) -> Mixture:
        initial_rate = min(budget / available.sum(), max_rate)
        initial_mixture = Mixture(
            domains,
            budget * proportions,
            initial_rate * available,
            initial_rate,
            max_rate,
        )
        return _descend(
            memberships_df,
            initial_mixture,
            preconditioner,
            tolerance * budget,
            max_steps,
        )

    if total_tokens is not None:
        return fit_to_budget(total_tokens)
    budget = min(
        available.sum(),
        max_rate * (available[proportions > 0] / proportions[proportions > 0]).min(),
    )
    mixture = full_budget_mixture = fit_to_budget(budget)
    reduction = MIN_BOUND_IMPROVEMENT
    while (
        np.abs(shortfall := mixture.wanted - mixture.expected).max()
        > tolerance * budget
    ):
        budget = min(
            budget,
            _total_tokens_upper_bound(
                memberships_df, preconditioner @ shortfall, proportions, max_rate
            ),
        ) * (1 - reduction)
        if budget <= tolerance * full_budget_mixture.wanted.sum():
            return full_budget_mixture
        mixture = fit_to_budget(budget)
        reduction = 2 * reduction
    return mixture


def _copies(rate: Column, doc_id: Column, seed: int) -> Column:
    return floor(rate + uniform(lit(seed), doc_id)).cast("int")


def plan_mix(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: Column | None = None,
    **fit_kwargs: float,
) -> tuple[DataFrame, Mixture]:
    """Classify all documents and fit their sampling rates, passing ``fit_kwargs`` to :func:`fit_mixture`.

    Returns a DataFrame and the fitted mixture. Each row has ``doc_id``, ``n_tokens``, ``posterior`` (a map keyed
    by domain), ``rate`` and ``copies``, the rate stochastically rounded using a hash of the ID. No text is shuffled.
    Token counts are word counts unless ``tokens`` supplies them, e.g. from a tokenizer; null or negative counts become 0.

    Null text is treated as empty: it gets a rate but has no tokens. Texts are never truncated. Rows are not
    deduplicated, equal posteriors get equal rates, and rows with the same ID and text get the same copy count.
    Other columns are ignored, and empty input produces an empty DataFrame.
    """
    token_count = lit(None) if tokens is None else greatest(tokens.cast("long"), lit(0))
    membership = classifier.membership(named(text_col)).alias("found")
    classified_df = docs_df.select(
        named(id_col).alias("doc_id"), token_count.alias("counted"), membership
    )
    n_tokens = coalesce("counted", "found.n_tokens").alias("n_tokens")
    memberships_df = materialize(
        classified_df.select("doc_id", n_tokens, "found.posterior")
    )
    coalesced_df = memberships_df.coalesce(
        compute_num_shards(memberships_df.count(), DOCUMENTS_PER_TASK)
    )
    mixture = fit_mixture(coalesced_df, classifier.domains, targets, **fit_kwargs)
    rates_df = memberships_df.withColumn("rate", mixture.rate(struct("posterior")))
    posterior_map = map_from_arrays(
        lit(classifier.domains).cast("array<string>"), "posterior"
    )
    return (
        rates_df.withColumns(
            {
                "posterior": posterior_map,
                "copies": _copies(col("rate"), col("doc_id"), seed),
            }
        ),
        mixture,
    )


def sample_mix(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each row of ``docs_df`` by the copy count that :func:`plan_mix` assigns it, preserving all columns.

    Texts are reclassified within their partitions, which is cheaper than shuffling them to join with their rates.
    """
    rate = mixture.rate(classifier.membership(named(text_col)))
    repeats = array_repeat(lit(0), _copies(rate, named(id_col), seed))
    return docs_df.select(
        struct(*map(named, docs_df.columns)).alias("row"), explode(repeats)
    ).select("row.*")
