"""Tests that quality signals match a reference implementation and thresholds respect the false rejection bound."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentlake.llm import queries
from rentlake.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from rentlake.llm.quality_rules import apply_rules, with_signals
from rentlake.llm.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    make_noisy_text,
    make_prose,
    read_column_by_key,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def by_definition(doc_id, text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), sum(
        n - 1 for n in Counter(lines).values()
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def evaluate_quality_rules(spark, rows):
    """Apply the quality rules to (text, language, label) rows and return the results in input order."""
    docs_df = frame(
        spark,
        SCHEMAS["documents"],
        [(n, text, lang) for n, (text, lang, _) in enumerate(rows)],
    )
    labels_df = frame(
        spark, SCHEMAS["labels"], [(n, label) for n, (*_, label) in enumerate(rows)] * 2
    )
    return (
        apply_rules(
            docs_df.withColumns({"kept": F.lit(0), "quality": F.lit(0)}), labels_df
        )
        .orderBy("doc_id")
        .collect()
    )


def test_signals_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \n \nx\nx\r\n#<>|",
        make_prose(1, 100_000),
    ]
    texts += [
        f"a b c d e {make_prose(2, num_filler_words)} a b c d e"
        for num_filler_words in (39, 40)
    ] + [make_prose(3, 9), make_prose(3, 10)]
    actual_df = with_signals(
        make_documents_df(spark, texts).withColumn("n_words", F.lit("replaced"))
    ).select(BASE_COLUMNS)
    assert_rows_equal(
        actual_df, [by_definition(n, text or "") for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize(("trials", "rate"), [(1, 0.5), (40, 0.05), (200, 0.9)])
def test_binomial_cdf_matches_direct_summation(trials, rate):
    for successes in range(trials + 1):
        terms = (
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(successes + 1)
        )
        assert binomial_cdf(successes, trials, rate) == pytest.approx(
            sum(terms), rel=1e-9, abs=0
        )


def test_clopper_pearson_bound_matches_closed_form_for_zero_successes():
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )


def test_each_stratum_uses_only_thresholds_validated_on_its_holdout(spark):
    clean = [
        (make_prose(n, 40), lang, 1) for lang in ("plain", None) for n in range(200)
    ]
    valid_with_symbols = [
        (make_noisy_text(n, 40) if n < 20 else make_prose(n, 40), "code", 1)
        for n in range(200)
    ]
    rare_stratum = [(make_prose(n, 40), "rare", 1) for n in range(10)]
    duplicates = [(make_prose(n % 3, 40), "copied", 1) for n in range(600)]
    noisy = [(make_noisy_text(n, 40), "plain", 0) for n in range(300, 400)]
    unlabelled = [
        (make_noisy_text(999, 40), lang, None)
        for lang in ("plain", None, "code", "rare", "copied", "unseen")
    ]
    rows = evaluate_quality_rules(
        spark,
        [
            *clean,
            *valid_with_symbols,
            *rare_stratum,
            *duplicates,
            *noisy,
            *unlabelled,
            (None, None, 1),
        ],
    )

    assert [row.kept for row in rows if row.stratum != "code"] == [True] * 1010 + [
        False
    ] * 102 + [True] * 3 + [False]
    assert sum(not row.kept for row in rows[400:600]) <= 0.05 * 200
    assert [row.broken_rules for row in rows[-7:-4]] == [["symbols"], ["symbols"], []]
    assert (
        0 < rows[0].false_rejection_bound <= 0.05
        and rows[-2].false_rejection_bound == 0
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    target_stratum = [
        *((make_prose(n, 40), "a", 1) for n in range(100)),
        *((make_noisy_text(n, 40), "a", 0) for n in range(20)),
    ]
    other_strata = [(make_prose(n, 40), f"other {n}", 1) for n in range(100, 160)]
    assert not evaluate_quality_rules(spark, target_stratum)[-1].kept
    assert evaluate_quality_rules(spark, other_strata + target_stratum)[-1].kept


def test_drops_low_quality_sample_documents_with_few_false_rejections(
    spark, sample_dir
):
    rows = queries.quality_rule_verdicts(spark, sample_dir).collect()
    texts = read_column_by_key(sample_dir, "documents", "text")
    labels = read_column_by_key(sample_dir, "labels", "quality")
    assert_rows_equal(
        [row[:7] for row in rows], map(by_definition, texts, texts.values())
    )
    assert not any(row.kept and row.base_failed for row in rows)
    rows_with_thresholds = [
        row for row in rows if row.false_rejection_bound and not row.base_failed
    ]
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows_with_thresholds
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )
