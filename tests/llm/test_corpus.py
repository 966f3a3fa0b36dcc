"""Tests for the corpus jobs (against reference SQL and on empty tables) and for each pipeline stage."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentlake.definitions import load_definition
from rentlake.llm import queries
from rentlake.llm.tables import SCHEMAS, read_table
from rentlake.storage.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.making import make_noisy_text, make_prose, write_corpus


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.archive_round_trip]
)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(load_definition(query.__name__))
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def test_revisit_record_reports_payload_of_referenced_response(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        pages=[(1, "u", "abc"), (2, None, "abc"), (3, "u", None), (4, "u", "")],
    )
    abc_digest = "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    empty_digest = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert_rows_equal(
        queries.archive_round_trip(spark, data_dir),
        [
            (1, 3, abc_digest, "revisit", 2),
            (2, 3, abc_digest, "response", None),
            (3, 0, empty_digest, "revisit", 4),
            (4, 0, empty_digest, "response", None),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_round_trip,
        queries.quality_rule_verdicts,
        queries.document_languages,
        queries.archive_round_trip,
        queries.document_token_counts,
        queries.near_duplicate_embeddings,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    languages = ["xa", "xb"]
    clean = [
        (n, make_prose(n, 60 + 5 * n, languages[n % 2]), languages[n % 2])
        for n in range(60)
    ]
    noisy = [
        (n, make_noisy_text(n, 5 * n - 240, languages[n % 2]), languages[n % 2])
        for n in range(60, 100)
    ]
    no_letters = [(100, None, "xa"), (101, "", None), (102, "12345", "xb")]
    duplicates = [
        (103, clean[0][1], None),
        (104, clean[30][1] + " bako", "xa"),
        clean[2],
    ]
    labels = [(n, int(n < 60)) for n in range(100)]
    data_dir = write_corpus(
        tmp_path, documents=clean + noisy + no_letters + duplicates, labels=labels
    )
    conflicting_columns = {name: F.lit(name) for name in ("score", "kept", "row")}
    docs_df = read_table(spark, data_dir, "documents").withColumns(conflicting_columns)

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        filter_stages,
        [clean + noisy + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df,
            [(*row, None, None, "score", "kept", "row") for row in expected_rows],
        )
    assert_rows_equal(
        pack_stage(spark, docs_df, data_dir).filter("piece = 0").select("doc_id"),
        zip(range(60)),
    )
