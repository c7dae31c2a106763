"""Test data mixing based on soft domain membership. The texts are synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from featureloom.llm.domains import DomainClassifier
from featureloom.llm.mixing import sample_mix, fit_mixture, plan_mix
from featureloom.llm.queries import DOMAIN_TARGETS, mixing_rates
from featureloom.runtime import create_local_df, materialize
from tests.llm.support import documents, table

DOMAINS = ["code", "law", "news"]
WORDS = [
    "def return import class",
    "court clause party statute",
    "today minister reported city",
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 2000)
    posteriors = rng.dirichlet([0.9, 0.3, 0.1], 2000)
    memberships_df = create_local_df(
        spark,
        zip(tokens.tolist(), posteriors.tolist()),
        "n_tokens long, posterior array<double>",
    )
    return materialize(memberships_df.repartition(2)), tokens, posteriors


def test_bounded_sampling_rates_meet_domain_token_targets(corpus):
    memberships_df, tokens, posteriors = corpus
    mixture = fit_mixture(
        memberships_df,
        DOMAINS,
        {"code": 2, "law": 2, "news": 1, "absent": 7},
        max_rate=3.0,
    )
    rates = mixture.rates(posteriors)
    assert rates.min() == 0 and rates.max() == 3
    np.testing.assert_allclose((rates * tokens) @ posteriors, mixture.expected)
    np.testing.assert_allclose(
        mixture.expected / tokens.sum(), [0.4, 0.4, 0.2], atol=1e-3
    )


def test_infeasible_targets_saturate_rates_and_report_shortfall(corpus):
    memberships_df, tokens, posteriors = corpus
    shares = dict(zip(DOMAINS, tokens @ posteriors))
    mixture = fit_mixture(
        memberships_df, DOMAINS, shares, max_rate=2.0, total_tokens=5 * tokens.sum()
    )
    assert set(mixture.rates(posteriors)) == {
        2.0
    } and mixture.expected == pytest.approx(0.4 * mixture.wanted)


@pytest.mark.parametrize(
    "shares", [(3, 3, 2), (1, 1, 8)], ids=["within reach", "out of reach"]
)
def test_fit_mixture_matches_exhaustive_active_set_search(spark, shares):
    rng = np.random.default_rng(1)
    tokens = rng.integers(50, 500, 7)
    posteriors = rng.dirichlet([0.6, 0.5, 0.4], 7)
    contributions = posteriors.T * tokens
    targets = tokens.sum() * np.array(shares) / sum(shares)
    whitening = np.linalg.inv(np.linalg.cholesky(contributions @ posteriors))
    candidates = []
    for rates in map(
        np.array, itertools.product([0.0, 2.0, np.nan], repeat=len(tokens))
    ):
        is_free = np.isnan(rates)
        residual = targets - contributions @ np.nan_to_num(rates)
        rates[is_free] = np.linalg.lstsq(
            whitening @ contributions[:, is_free], whitening @ residual
        )[0]
        candidates.append(contributions @ rates.clip(0, 2))
    optimum = min(
        candidates,
        key=lambda candidate: np.linalg.norm(whitening @ (candidate - targets)),
    )

    memberships_df = create_local_df(
        spark,
        zip(tokens.tolist(), posteriors.tolist()),
        "n_tokens long, posterior array<double>",
    )
    settings = {"max_rate": 2.0, "total_tokens": tokens.sum()}
    mixture = fit_mixture(
        memberships_df.coalesce(1), DOMAINS, dict(zip(DOMAINS, shares)), **settings
    )
    np.testing.assert_allclose(mixture.expected, optimum, atol=0.003 * tokens.sum())


def test_explicit_token_counts_override_word_counts(spark):
    rows = [(n, WORDS[n % 2], 300 if n % 2 else 100) for n in range(40)]
    docs_df = table(
        spark,
        [*rows, (40, WORDS[0], None), (41, None, -5)],
        "doc_id long, text string, counted int",
    )
    labels_df = table(
        spark, [(n, DOMAINS[n % 2]) for n in range(40)], "doc_id long, domain string"
    )
    classifier = DomainClassifier.fit(docs_df, labels_df)
    targets = {"code": 1, "law": 1}
    plan_rows = sorted(
        plan_mix(docs_df, classifier, targets, tokens=col("counted"))[0].collect()
    )
    assert [row.n_tokens for row in plan_rows] == [100, 300] * 20 + [0, 0]
    assert [row.rate for row in plan_rows[:2]] == pytest.approx([2, 2 / 3], rel=0.01)
    assert plan_mix(documents(spark, []), classifier, targets)[0].count() == 0


def test_corpus_matching_target_shares_is_not_downsampled(corpus):
    memberships_df, tokens, posteriors = corpus
    mixture = fit_mixture(
        memberships_df, DOMAINS, dict(zip(DOMAINS, tokens @ posteriors)), max_rate=1.0
    )
    assert mixture.rates(posteriors) == pytest.approx(1)


@pytest.mark.parametrize("purity", [1.0, 0.8])
def test_mixture_maximizes_tokens_subject_to_target_shares(spark, purity):
    rows = [(300, [purity, 1 - purity]), (100, [1 - purity, purity])]
    memberships_df = create_local_df(
        spark, rows, "n_tokens long, posterior array<double>"
    ).coalesce(1)
    mixture = fit_mixture(
        memberships_df, DOMAINS[:2], {"code": 1, "law": 1}, max_rate=1.0
    )
    assert mixture.expected == pytest.approx([100, 100], rel=0.01)


def test_edge_case_documents_are_classified_from_few_labels_and_sampled_as_planned(
    spark,
):
    rng = random.Random(0)
    domain_ids = [0, 0, 0, 0, 1, 1, 2] * 150
    rows = [
        (n, " ".join(rng.choices(f"{WORDS[domain_id]} the of".split(), k=20)))
        for n, domain_id in enumerate(domain_ids)
    ]
    docs_df = documents(spark, [*rows, rows[6], (-1, None), (-2, ""), (None, "court")])
    labels = [
        *((n, DOMAINS[domain_id]) for n, domain_id in enumerate(domain_ids)),
        (0, "code"),
        (None, "a"),
        (1, None),
        (10**6, "b"),
    ]
    classifier = DomainClassifier.fit(
        docs_df, table(spark, labels, "doc_id long, domain string"), max_examples=100
    )
    plan_df, mixture = plan_mix(docs_df, classifier, dict.fromkeys(DOMAINS, 1.0))

    plan_rows = plan_df.collect()
    assert classifier.domains == DOMAINS and len(plan_rows) == len(rows) + 4
    copies_by_domain = Counter()
    for row in (row for row in plan_rows if row.n_tokens == 20):
        assert (
            row.posterior[DOMAINS[domain_ids[row.doc_id]]] > 0.8
            and abs(row.copies - row.rate) < 1
        )
        copies_by_domain[domain_ids[row.doc_id]] += row.copies
    assert list(copies_by_domain.values()) == pytest.approx([350] * 3, rel=0.1)

    sampled_df = sample_mix(docs_df, classifier, mixture)
    assert sampled_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    long_doc_membership = (
        documents(spark, [(0, "court party the " * 200_000)])
        .select(classifier.membership("text"))
        .first()[0]
    )
    assert (
        long_doc_membership.n_tokens == 600_000
        and np.argmax(long_doc_membership.posterior) == 1
    )


def test_keeps_one_copy_of_each_document_when_labels_are_empty(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    classifier = DomainClassifier.fit(
        docs_df, table(spark, [], "doc_id long, domain string")
    )
    assert [
        row.copies for row in plan_mix(docs_df, classifier, {"code": 1.0})[0].collect()
    ] == [1, 1]
    assert plan_mix(documents(spark, []), classifier, {"code": 1.0})[0].count() == 0


def test_mixing_rates_meet_domain_targets(spark, data):
    plan_rows = mixing_rates(spark, data).collect()
    expected_tokens = {
        domain: sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in plan_rows
        )
        for domain in DOMAIN_TARGETS
    }
    assert {
        domain: tokens / sum(expected_tokens.values())
        for domain, tokens in expected_tokens.items()
    } == pytest.approx(DOMAIN_TARGETS, abs=0.003)
