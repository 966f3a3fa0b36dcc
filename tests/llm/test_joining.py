"""Tests that the Bloom filter join matches a standard Spark join."""

import pytest

from rentlake.llm import joining
from tests.comparing import assert_rows_equal
from tests.llm.making import frame


@pytest.mark.parametrize("words", [1, 1 << 22], ids=["full filter", "roomy filter"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_standard_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(joining, "_WORDS", words)
    large_df = frame(
        spark, "id int, word string", [(n, "a") for n in [*range(200), 3, None]]
    )
    small_df = frame(
        spark,
        "id bigint, bits string",
        [(n, "b") for n in [*range(0, 300, 3), 6, None]],
    )
    assert_rows_equal(
        joining.bloom_filter_join(large_df, small_df, ["id"], how),
        large_df.join(small_df, ["id"], how),
    )
