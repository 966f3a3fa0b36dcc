"""Tests for chunking and sequence packing against the reference tokenizer, sum-of-squares rule and lower bound."""

import math
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlake.llm import packing, queries
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    make_prose,
    read_column_by_key,
)


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def split_into_chunks(token_ids, capacity):
    first_length = len(token_ids) % capacity or capacity
    return [
        (0, token_ids[:first_length]),
        *(
            (start, token_ids[start : start + capacity])
            for start in range(first_length, len(token_ids), capacity)
        ),
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    gaps = []
    for length, (assigned_bin, offset) in zip(
        lengths, packing.pack_by_sum_of_squares(lengths, 12)
    ):
        costs = {}
        for bin_index, gap in enumerate(gaps):
            if gap >= length:
                gap_counts = Counter(
                    filter(
                        None, [*gaps[:bin_index], gap - length, *gaps[bin_index + 1 :]]
                    )
                )
                costs[bin_index] = sum(count**2 for count in gap_counts.values()), gap
        if costs:
            assert costs[assigned_bin] == min(costs.values())
        else:
            gaps.append(12)
        assert offset == 12 - gaps[assigned_bin]
        gaps[assigned_bin] -= length


def test_document_tokens_round_trip_through_packed_sequences(
    spark, merges, merges_library
):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, make_prose(1, 20_000)]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"length": F.lit("ignored"), "piece": F.lit("ignored")}
    )
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs_df, merges, end_id=0, capacity=64),
        64,
        pieces_per_task=300,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_sequences(rows, 64) == len(sequences)
    assert all(row.offset in sequences[row.sequence_id].offsets for row in rows)
    assert_rows_equal(
        [
            (*row[:3], sequences[row.sequence_id].token_ids[row.offset :][: row.length])
            for row in rows
        ],
        [
            (doc_id, piece_index, *piece)
            for doc_id, text in enumerate(texts)
            for piece_index, piece in enumerate(
                split_into_chunks([*merges_library.encode(text or "").ids, 0], 64)
            )
        ],
    )


def test_long_whitespace_run_matches_reference_tokenizer(spark, merges, merges_library):
    text = "it's" + " " * 1_100_000 + "over"
    pieces = (
        packing.split_into_pieces(make_documents_df(spark, [text]), merges, end_id=0)
        .toArrow()
        .sort_by("piece")
    )
    assert pieces["token_ids"].combine_chunks().flatten().to_pylist() == [
        *merges_library.encode(text).ids,
        0,
    ]


def test_distributes_duplicates_evenly_and_keeps_unpackable_rows(spark):
    rows = [*[(None, 3)] * 1001, (1, None), (2, 0), (3, 10)]
    packed_df = packing.pack_pieces(
        frame(spark, "row int, length int, offset string", rows), 9, pieces_per_task=300
    )
    assert packed_df.columns == ["row", "length", "sequence_id", "offset"]
    assert_rows_equal(
        packed_df.filter("sequence_id IS NULL"),
        [(*row, None, None) for row in rows[-3:]],
    )
    assigned_rows = packed_df.dropna(subset="sequence_id").collect()
    assert count_sequences(assigned_rows, 9) == 4 * 84
    assert sorted(Counter(row.sequence_id >> 32 for row in assigned_rows).values()) == [
        250,
        250,
        250,
        251,
    ]


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = frame(
        spark, "id int, length int", [(n, n * n % 50 + 1) for n in range(500)]
    )
    assert_rows_equal(
        packing.pack_pieces(pieces_df.repartition(7), 64, 100),
        packing.pack_pieces(pieces_df.coalesce(1), 64, 100),
    )


def test_sequence_count_is_near_lower_bound_on_sample_data(
    spark, sample_dir, merges_library
):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert count_sequences(rows, 2048) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
    assert_rows_equal(
        [row[:5] for row in rows],
        [
            (
                doc_id,
                piece_index,
                start,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
            for doc_id, text in read_column_by_key(
                sample_dir, "documents", "text"
            ).items()
            for piece_index, (start, token_ids) in enumerate(
                split_into_chunks([*merges_library.encode(text).ids, 0], 2048)
            )
        ],
    )
