"""Tests for the URL filter. All URLs and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from featureloom.llm import url_templates
from featureloom.llm.page_labels import PageQualityClassifier
from featureloom.llm.queries import URL_RULES, url_verdicts
from featureloom.llm.tables import DOCUMENTS, LABELS, PAGES
from featureloom.llm.url_templates import classify_urls
from tests.llm.literal_tree import reference_verdicts
from tests.llm.support import documents, uses_only_native_operators, table
from tests.support import collect_sorted_rows, stored

SCHEMA = "page_id long, url string, is_bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a1" * 50_000
    cases = [
        (
            "https://WWW.Example.NET/en/a?q=/x#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, "allow"),
        ("https://example.net:80/x", "example.net:80", "/x", None, "allow"),
        ("https://internet/x", "internet", "/x", None, "allow"),
        (
            "x://a.example.com/de/http://org/fr/",
            "a.example.com",
            "/de/http://org/fr/",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/\n", "org", "/fr/\n", "org/fr/", "allow"),
        (f"http://É.ORG{deep_path}", "É.org", deep_path, None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    numbered = [(None, cases[0]), (0, cases[0]), *enumerate(cases)]
    classified = classify_urls(
        table(spark, [(n, case[0], None) for n, case in numbered], SCHEMA),
        col("is_bad"),
        URL_RULES,
    )
    assert collect_sorted_rows(
        classified, "page_id", "host", "path", "rule", "verdict"
    ) == [(n, *case[1:]) for n, case in numbered]
    assert classify_urls(table(spark, [], SCHEMA), col("is_bad")).count() == 0


def test_tree_generalises_paths_merges_branches_and_blocks_high_purity_templates(spark):
    words = [first + second for first in "klmnop" for second in "qrstu"]
    labelled = [
        (f"a.com/{lang}/tag/{word}", True) for lang in ("en", "fr") for word in words
    ]
    labelled += [
        (f"a.com/{lang}/post/{n}.html", n == 0)
        for lang in ("en", "fr")
        for n in range(40)
    ]
    labelled += [(f"b.com/en/tag/{word}", False) for word in words]
    labelled += [(f"c.org/fr/{n:032x}", True) for n in range(10)] + [
        ("d.com/once", True)
    ]
    expected = {
        "a.com/it/tag/new": ("/*/tag/*", "block"),
        "a.com/en/post/77.html": ("/*/post/{n}.html", "allow"),
        "a.com/en/tag": ("/*/tag", "allow"),
        "b.com/en/tag/new": ("/en/tag/*", "allow"),
        f"c.org/fr/{'ab12' * 8}": ("/fr/{id}", "allow"),
        "d.com/twice": ("/*", "allow"),
    }
    rows = [(None, f"http://{url}", is_bad) for url, is_bad in labelled] + [
        (n, f"http://{url}", None) for n, url in enumerate(expected)
    ]
    classified = classify_urls(table(spark, rows, SCHEMA), col("is_bad"), URL_RULES)
    actual = sorted(classified.where("page_id IS NOT NULL").collect())
    assert [(row.template, row.verdict) for row in actual] == list(expected.values())
    assert (
        actual[0].purity == pytest.approx((60 + 2 * 73 / 181) / 62)
        and actual[4].purity > 0.75
    )


def test_bad_branch_gets_its_own_template_at_any_depth(spark):
    stems = {"a.com": "/a/b/c/d/e", "b.com": "/x" * 500}
    kinds = {"spam": "block", "news": "allow"}
    slugs = [first + second for first in "klmnop" for second in "qrstu"]
    branches = [
        (host, f"{stem}/{kind}", verdict)
        for host, stem in stems.items()
        for kind, verdict in kinds.items()
    ]
    rows = [
        (0, f"http://{host}{path}/{slug}", "spam" in path)
        for host, path, _ in branches
        for slug in slugs
    ]
    classified = classify_urls(table(spark, rows, SCHEMA), col("is_bad"))
    actual = {(row.host, row.template, row.verdict) for row in classified.collect()}
    assert actual == {(host, f"{path}/*", verdict) for host, path, verdict in branches}


def test_path_branching_at_every_level_is_fully_traversed(spark):
    paths = ["/x" * depth for depth in range(1, 17)]
    classified = classify_urls(
        table(spark, [(0, f"http://a.com{path}", None) for path in paths] * 5, SCHEMA),
        col("is_bad"),
    )
    assert {(row.path, row.template) for row in classified.collect()} == set(
        zip(paths, paths)
    )


def test_merges_similar_branches(spark):
    n_bad = {"good": 0, "mixed": 20, "spam": 40}
    rows = [
        (0, f"http://a.com/{kind}{c}/{n}", n < n_bad[kind])
        for kind in n_bad
        for c in "klm"
        for n in range(40)
    ]
    rows += [
        (0, f"http://b.com/{c}/{c}{slug}", c < "k")
        for c in "abcdefghijklmnopqrst"
        for slug in "stuvwxyz"
    ]
    classified = classify_urls(table(spark, rows, SCHEMA), col("is_bad"))
    assert collect_sorted_rows(
        classified.groupBy("host", "template", "verdict").count()
    ) == [
        ("a.com", "/*#1/{n}", "allow", 120),
        ("a.com", "/*#2/{n}", "allow", 120),
        ("a.com", "/*#3/{n}", "block", 120),
        ("b.com", "/*#1/*", "allow", 80),
        ("b.com", "/*#2/*", "block", 80),
    ]


def test_crawler_trap_resolves_in_one_iteration(spark, monkeypatch):
    calls = []
    original_descend = url_templates._descend
    monkeypatch.setattr(
        url_templates,
        "_descend",
        lambda *args: calls.append(1) or original_descend(*args),
    )
    rows = [
        (0, f"http://a.com{'/x' * depth}/y", n == 0)
        for depth in range(500)
        for n in range(5)
    ]
    assert (
        classify_urls(table(spark, rows, SCHEMA), col("is_bad")).count() == len(rows)
        and len(calls) == 1
    )


def test_random_trees_match_reference(spark):
    rng, rows = random.Random(0), []
    for page_id in range(6000):
        host = rng.choice("aab")
        path = rng.choices("klmnopqr", [30, 30, 9, 9, 9, 3, 1, 1], k=rng.randrange(5))
        bad_rate = random.Random(f"{host}{path[:2]}").choice([0, 0, 0.4, 1])
        rows.append(
            (
                page_id,
                f"http://{host}.com/{'/'.join(path)}",
                rng.random() < bad_rate if page_id % 7 else None,
            )
        )
    classified = classify_urls(table(spark, rows, SCHEMA), col("is_bad"))
    expected = reference_verdicts(rows)
    assert collect_sorted_rows(classified, "page_id", "template", "verdict") == expected
    assert any(
        "*#" in template and verdict == "block" for _, template, verdict in expected
    )


def test_classifier_uses_only_visible_text(spark):
    prose = "A plain sentence about the weather in the old town."
    texts = [prose, f"{prose} Pills", prose.replace(" ", "$$$ ")] * 10 + [None, ""]
    ratings = [
        *((n, n % 3 > 0) for n in range(len(texts))),
        (1, True),
        (None, True),
        (0, None),
        (99, True),
    ]
    docs = documents(spark, list(enumerate(texts)))
    ratings = table(spark, ratings, "doc_id long, is_bad boolean")
    pages = [
        (
            f"<script>var pills = '<p>'</script><style>#a{{$$$}}</style><p class='pills'>{prose}</p>",
            False,
        ),
        (f"<p>{prose}</p><footer>Cheap PILLS</footer>", True),
        (f"<p>{prose * 20_000}</p>pills", True),
        (prose.replace(" ", "$$$ "), True),
        ("<" * 100_000 + prose, False),
        ("<p>Too short</p>", None),
        (None, None),
    ]
    classifiers = PageQualityClassifier.fit(docs, ratings), PageQualityClassifier.fit(
        docs, ratings.limit(0)
    )
    labels = (classifier.looks_bad(col("html")) for classifier in classifiers)
    predictions = table(spark, pages, "html string, expected boolean").select(
        "expected", *labels
    )
    assert all(
        expected == label and untrained is None
        for expected, label, untrained in predictions.collect()
    )


def read_ratings(spark, data):
    return LABELS.read(spark, data).selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS is_bad"
    )


def test_classifier_precision_and_accuracy_on_held_out_documents(spark, data):
    docs = DOCUMENTS.read(spark, data)
    ratings = read_ratings(spark, data)
    label = PageQualityClassifier.fit(docs, ratings.where("doc_id % 4 > 0")).looks_bad(
        col("text")
    )
    held_out = (
        docs.join(ratings.where("doc_id % 4 = 0"), "doc_id")
        .select("is_bad", label.alias("label"))
        .dropna()
    )
    is_bad, flagged = np.array(held_out.collect()).T
    assert is_bad[flagged].mean() > 0.9 and (is_bad == flagged).mean() > 0.85


def test_url_verdicts_classifies_every_page_without_python_udfs(spark, data):
    classified = url_verdicts(spark, data)
    assert uses_only_native_operators(classified)
    assert [
        page_id for (page_id,) in collect_sorted_rows(classified, "page_id")
    ] == sorted(stored(data, "pages.parquet")["page_id"])

    classifier = PageQualityClassifier.fit(
        DOCUMENTS.read(spark, data), read_ratings(spark, data)
    )
    pages = (
        PAGES.read(spark, data)
        .select("page_id", "url", classifier.looks_bad(col("html")))
        .collect()
    )
    assert collect_sorted_rows(
        classified, "page_id", "template", "verdict"
    ) == reference_verdicts(pages, URL_RULES)
