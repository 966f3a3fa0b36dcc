"""Tests for language identification on two synthetic languages and on held-out sample documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from rentlake.llm import queries
from rentlake.llm.language import fit_dictionaries, with_language
from rentlake.llm.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    make_documents_df,
    frame,
    make_prose,
    read_column_by_key,
    write_corpus,
)

TRAINING_ROWS = [
    (n, make_prose(n, 200, lang), lang)
    for n, lang in enumerate(["xb"] * 40 + ["xa"] * 30)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    unusable_rows = [
        (100, None, "silent"),
        (101, "123", "digits"),
        (102, make_prose(1, 50), None),
        (None, None, None),
    ]
    return fit_dictionaries(
        frame(spark, SCHEMAS["documents"], TRAINING_ROWS * 2 + unusable_rows)
    )


def predict_languages(spark, dictionaries, texts, **options):
    docs_df = make_documents_df(spark, texts).withColumn("score", F.lit("replaced"))
    predictions_df = with_language(docs_df, dictionaries, **options)
    return (
        predictions_df.orderBy("doc_id")
        .select("lang_pred", "score", "rejected")
        .collect()
    )


def test_fit_skips_languages_without_letters_and_orders_by_frequency(dictionaries):
    assert list(dictionaries) == ["xb", "xa"]


@pytest.mark.parametrize(
    "keys",
    [[None] * 3000, [7] * 3000, range(1000, 4000)],
    ids=["null", "equal", "different"],
)
def test_large_duplicate_group_does_not_change_dictionaries(spark, dictionaries, keys):
    duplicates = [(key, *TRAINING_ROWS[-1][1:]) for key in keys]
    actual = fit_dictionaries(
        frame(spark, SCHEMAS["documents"], TRAINING_ROWS + duplicates)
    )
    assert list(actual.items()) == list(dictionaries.items())


def test_prediction_uses_full_text_and_is_case_insensitive(spark, dictionaries):
    texts = [
        make_prose(200, 30),
        make_prose(201, 30, "xb").upper(),
        f"{make_prose(202, 3000, 'xb')} {make_prose(203, 100_000)}",
    ] * 2
    predictions = predict_languages(spark, dictionaries, texts)
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("xa", False),
        ("xb", False),
        ("xa", False),
    ] * 2
    assert all(0.1 < row.score < 1 for row in predictions)


def test_accuracy_on_two_word_texts(spark, dictionaries):
    languages = ["xa", "xb"] * 50
    predictions = predict_languages(
        spark,
        dictionaries,
        [make_prose(seed, 2, lang) for seed, lang in enumerate(languages, 300)],
    )
    assert (
        sum(
            row.lang_pred == lang and not row.rejected
            for row, lang in zip(predictions, languages)
        )
        >= 95
    )


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    predictions = predict_languages(spark, dictionaries, [None, "", " 12 ½ 🌿!", "東"])
    assert_rows_equal(predictions, [("und", 0.0, True)] * 3 + [("xb", 0.0, True)])


def test_mixed_language_text_is_rejected_by_min_margin(spark, dictionaries):
    texts = [
        make_prose(204, 2000),
        f"{make_prose(204, 2000)} {make_prose(205, 2000, 'xb')}",
    ]
    assert [
        row.rejected
        for row in predict_languages(spark, dictionaries, texts, min_margin=0.12)
    ] == [False, True]


def test_handles_single_language_and_empty_models(spark, dictionaries):
    predictions = predict_languages(
        spark, {"xa": dictionaries["xa"]}, [make_prose(206, 100), "東京"]
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("xa", False),
        ("xa", True),
    ]
    assert_rows_equal(predict_languages(spark, {}, ["word"]), [("und", 0.0, True)])


def test_fit_enforces_dictionary_size_and_language_limits(spark):
    docs_df = frame(spark, SCHEMAS["documents"], TRAINING_ROWS)
    assert all(
        len(content) <= 500
        for content in fit_dictionaries(
            docs_df, dictionary_bytes=500, examples=4
        ).values()
    )
    with pytest.raises(ValueError, match="more than 1 different"):
        fit_dictionaries(docs_df, max_languages=1)


def test_held_out_language_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "secret" if zlib.crc32(str(n).encode()) % 3 == 1 else lang)
        for n, text, lang in TRAINING_ROWS
    ]
    actual_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    expected = [
        (n, input_lang == "secret", lang)
        for (n, _, lang), (*_, input_lang) in zip(TRAINING_ROWS, rows)
    ]
    assert_rows_equal(actual_df.select("doc_id", "held_out", "lang_pred"), expected)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    ground_truth = read_column_by_key(sample_dir, "documents", "lang")
    assert sum(row.lang_pred == ground_truth[row.doc_id] for row in rows) >= 0.97 * len(
        rows
    )
    assert sum(row.rejected for row in rows) <= 0.03 * len(rows)
