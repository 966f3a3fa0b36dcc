"""Tests for the URL filter using synthetic URLs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm.queries import URL_RULES, classify_urls
from rentlake.llm.tables import SCHEMAS
from rentlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    hash_ngrams,
    with_verdicts,
)
from tests.comparing import assert_rows_equal
from tests.llm.making import frame, make_prose

BLOCK_ALL_MODEL = UrlModel(3.0, [0.0])
LABELLED_URL_SCHEMA = "url string, verdict string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/" + "é" * 200_000
    expected = [
        (None, "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        ("example.org/", "", "", None, BLOCK),
        ("http://example.org", "example.org", "", None, BLOCK),
        ("http://ORG/", "org", "/", "org/", ALLOW),
        ("http://xorg/", "xorg", "/", None, BLOCK),
        ("http://a.org:80/", "a.org:80", "/", None, BLOCK),
        (
            "x://É.Example.org/es/A?q=/#f",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        ("://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://myexample.org/en/1", "myexample.org", "/en/1", "org/", ALLOW),
        (
            "http://a.b.example.org/en/19#/es/",
            "a.b.example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://a.com?u=http://b.org/", "a.com", "", None, BLOCK),
        ("a\nb://a.com/fr/\n", "a.com", "/fr/\n", "com/fr/", ALLOW),
        (f"http://a.org{long_path}", "a.org", long_path, "org/", ALLOW),
    ] * 2
    pages_df = frame(
        spark, "url string, host int, verdict int", [row[:1] for row in expected]
    )
    assert_rows_equal(
        with_verdicts(pages_df, BLOCK_ALL_MODEL, URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    pages_df = frame(spark, "url string", [("x://a.b/cd",), ("x://e/",)])
    rules = [
        Rule(BLOCK, "b", "/cd"),
        Rule(ALLOW, "a.b", "/"),
        Rule(ALLOW, "e"),
        Rule(BLOCK, "e"),
    ]
    result_df = with_verdicts(pages_df, UrlModel(0.0, [0.0]), rules)
    assert_rows_equal(
        result_df.select("rule", "verdict"), [("a.b/", ALLOW), ("e", BLOCK)]
    )


def test_fitted_weights_match_newtons_method(spark):
    hosts = [make_prose(n, 1) + str(n) for n in range(40)]
    labels = np.array([n % 3 == 0 for n in range(40)])
    rows = [
        (f"x://{host}", BLOCK if is_blocked else ALLOW, host)
        for host, is_blocked in zip(hosts, labels)
    ]
    labelled_df = frame(spark, f"{LABELLED_URL_SCHEMA}, host string", rows)
    features = np.zeros((40, 17))
    weights = np.zeros(17)
    for row, [bucket_lists] in zip(
        features,
        labelled_df.select(hash_ngrams(F.col("host"), F.lit(""), 16)).collect(),
    ):
        for buckets in filter(None, [*bucket_lists, [16]]):
            row[buckets] += len(buckets) ** -0.5
    for _ in range(20):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (scores * (1 - scores)) @ features / 40 + 0.05 * np.eye(
            17
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) / 40 + 0.05 * weights
        )
    model = fit_url_model(labelled_df, buckets=16, penalty=0.05)
    assert [*model.weights, model.intercept] == pytest.approx(weights, abs=0.02)


def test_classifies_unseen_urls_without_python_udfs_or_joins(spark):
    def make_example(n):
        site, page, verdict = templates[n % len(templates)]
        return f"https://{make_prose(n, 1)}{site}.example/{page}/{n}", verdict

    templates = [
        ("casino", "news", BLOCK),
        ("garden", "download-crack", BLOCK),
        ("garden", "news", ALLOW),
    ]
    training_rows = [
        *map(make_example, range(200)),
        (None, ALLOW),
        ("x://y", None),
        ("x://y", "unsure"),
    ]
    pages_df = frame(
        spark, SCHEMAS["pages"], [(n, make_example(n)[0]) for n in range(200, 300)]
    ).repartition(2)
    result_df = classify_urls(
        pages_df, frame(spark, LABELLED_URL_SCHEMA, training_rows)
    )
    assert_rows_equal(
        result_df.select("page_id", "verdict"),
        [(n, make_example(n)[1]) for n in range(200, 300)],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Join",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_training_set_blocks_only_by_rule_and_empty_input_returns_no_rows(spark):
    pages_df = frame(spark, SCHEMAS["pages"], [(1, "x://a.net/"), (2, "x://a.com/de/")])
    result_df = classify_urls(pages_df, frame(spark, LABELLED_URL_SCHEMA, []))
    assert_rows_equal(
        result_df.select("page_id", "verdict", "block_score"),
        [(1, ALLOW, 0.5), (2, BLOCK, 0.5)],
    )
    assert with_verdicts(pages_df.limit(0), BLOCK_ALL_MODEL).collect() == []
