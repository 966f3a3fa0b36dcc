"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import hashlib
import struct
from collections import Counter
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlake.llm import queries
from rentlake.llm.encoding import decode, encode, stitch_chunks
from rentlake.llm.token_counts import with_token_counts
from rentlake.llm.vocabulary import (
    SPLIT_PATTERN,
    read_tokenizer,
    make_splitter,
    get_tokenizer_path,
    word_by_word,
)
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    make_prose,
    read_column_by_key,
)

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\xa0\x1c'slrev1!é東🌿", max_size=60)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
TEXTS = [*EDGE_CASE_TEXTS, make_prose(1, 60_000, "xb"), "ab" * 40_000]


@pytest.mark.parametrize(
    "pattern",
    [SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}+"],
    ids=["usual", "never back in step"],
)
@HYPOTHESIS_SETTINGS
@given(
    text=EDGE_CASE_TEXT_STRATEGY | st.text("1a", max_size=60),
    size=st.integers(1, 12),
    overlap=st.integers(0, 14),
)
def test_stitched_chunks_match_full_text_split(pattern, text, size, overlap):
    split = make_splitter(pattern)
    parts = (
        (start, text[start : start + size + overlap])
        for start in range(0, len(text), size)
    )
    chunks = [
        (start, part, list(accumulate(map(len, split(part))))) for start, part in parts
    ]
    assert list(chain.from_iterable(stitch_chunks(chunks, split))) == split(text)


def test_typical_chunk_boundaries_need_no_rescan():
    text, split = make_prose(2, 3000), make_splitter()
    parts = (
        (start, text[start : start + 560]) for start in range(0, len(text) - 60, 500)
    )
    chunks = [
        (start, part, list(accumulate(map(len, split(part))))) for start, part in parts
    ]
    assert list(chain.from_iterable(stitch_chunks(chunks, split=None))) == split(text)


def test_pretoken_spanning_many_chunks_is_not_rescanned_per_chunk():
    text = "a" * 50_000 + " end"
    split = make_splitter()
    scan_lengths = []

    def counting_split(part):
        scan_lengths.append(len(part))
        return split(part)

    parts = ((start, text[start : start + 110]) for start in range(0, len(text), 100))
    chunks = [
        (start, part, list(accumulate(map(len, split(part))))) for start, part in parts
    ]
    assert list(chain.from_iterable(stitch_chunks(chunks, counting_split))) == split(
        text
    )
    assert sum(scan_lengths) <= 3 * len(text)


@HYPOTHESIS_SETTINGS
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_pretokens_do_not_cross_word_boundaries(text):
    split = make_splitter()
    assert list(chain.from_iterable(word_by_word(split)(text))) == split(text)


@pytest.mark.parametrize(
    "chunking",
    [{}, {"chunk_chars": 700, "overlap_chars": 9}],
    ids=["usual", "short overlap"],
)
def test_token_ids_match_reference_and_round_trip(
    spark, ranks, ranks_library, chunking
):
    result_df = decode(
        encode(make_documents_df(spark, TEXTS), ranks, **chunking), ranks
    )
    texts = [text or "" for text in TEXTS]
    assert_rows_equal(
        result_df,
        [
            (n, ranks_library.encode_ordinary(text), text.encode())
            for n, text in enumerate(texts)
        ],
    )


def test_encode_preserves_rows_with_duplicate_keys_null_keys_and_column_collisions(
    spark, ranks, ranks_library
):
    rows = [
        ("a", "one text, twice"),
        ("a", "one text, twice"),
        ("a", "another text"),
        (None, "no key at all"),
    ] * 2
    docs_df = frame(
        spark, "digest string, start string, key int, text int, token_ids int", rows
    )
    result_df = encode(
        docs_df, ranks, key="digest", text="start", chunk_chars=4, overlap_chars=3
    )
    assert result_df.columns == ["digest", "token_ids"]
    assert_rows_equal(
        result_df, [(key, ranks_library.encode_ordinary(text)) for key, text in rows]
    )


def test_duplicate_long_rows_do_not_cause_partition_skew(
    spark, configure, ranks, ranks_library
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 8,
        }
    )
    text = make_prose(3, 30)
    result_df = encode(
        frame(spark, "doc_id int, text string", [(None, text)] * 1000),
        ranks,
        chunk_chars=50,
    )
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row[:2] for row in rows] == [
        (None, ranks_library.encode_ordinary(text))
    ] * 1000
    assert max(Counter(row.task for row in rows).values()) < 400


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(spark, ranks):
    lead_byte_id = ranks.ids[b"\xc3"]
    id_lists = [[lead_byte_id], [], None, [lead_byte_id, None], [-1], [10**6]]
    result_df = decode(
        frame(spark, "token_ids array<int>, decoded int", zip(id_lists)), ranks
    )
    assert_rows_equal(result_df, zip(id_lists, [b"\xc3", b"", None, None, None, None]))


def test_token_counts_match_reference(spark, merges, merges_library):
    docs_df = make_documents_df(spark, TEXTS).withColumn("n_tokens", F.lit("replaced"))
    result_df = with_token_counts(docs_df.union(docs_df), merges).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    texts = [text or "" for text in TEXTS]
    counts = [
        (n, len(text.encode()), len(merges_library.encode(text)))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(result_df, counts * 2)


def test_invalid_utf8_counts_as_replacement_character(spark, merges, merges_library):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert with_token_counts(docs_df, merges).first().n_tokens == len(
        merges_library.encode("a\ufffdb")
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_sample_round_trip_digests_match_reference(spark, sample_dir, ranks_library):
    def make_expected_row(doc_id, text):
        ids = ranks_library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    texts = read_column_by_key(sample_dir, "documents", "text")
    assert_rows_equal(
        queries.token_round_trip(spark, sample_dir),
        [make_expected_row(*row) for row in texts.items()],
    )


def test_sample_token_counts_match_reference(spark, sample_dir, merges_library):
    texts = read_column_by_key(sample_dir, "documents", "text")
    counts = map(len, merges_library.encode_batch(list(texts.values())))
    expected = [
        (key, len(text.encode()), count, count > 1024)
        for (key, text), count in zip(texts.items(), counts)
    ]
    assert_rows_equal(queries.document_token_counts(spark, sample_dir), expected)
