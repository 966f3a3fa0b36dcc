"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import tiles
from rentlake.llm.minhash import (
    SimilarityConfig,
    find_near_duplicate_groups,
    with_sketches,
    drop_near_duplicates,
)
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    reference_connected_components,
    make_prose,
)


def make_sequential_text(start, num_shingles):
    """Build a text of consecutively numbered words from `start` with exactly `num_shingles` five-word shingles."""
    return " ".join(f"w{n}" for n in range(start, start + num_shingles + 4))


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def brute_force_deduplicate(texts, threshold_percent):
    def extract_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingles = list(map(extract_shingles, texts))
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), component_id, n == component_id)
        for n, component_id in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def test_matches_brute_force_on_threshold_boundaries_chains_and_edge_cases(spark):
    at_threshold = [make_sequential_text(0, 100), make_sequential_text(0, 85)]
    below_threshold = [make_sequential_text(1000, 100), make_sequential_text(1000, 84)]
    transitive_chain = [
        make_sequential_text(2000 + 7 * step, 100) for step in (3, 0, 5, 1, 4, 2)
    ]
    short_texts = ["Two Words", "two\twords\n", "words two", "É x", "é x"]
    long_texts = [
        make_prose(1, 50_000),
        apply_random_edits(make_prose(1, 50_000), 1, 50),
        f"{make_prose(1, 25_000)} {make_prose(2, 25_000)}",
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *transitive_chain,
        *short_texts,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(percent=85)
    ).collect()
    assert_rows_equal(actual, brute_force_deduplicate(texts, 85))
    assert [row.component_id for row in sorted(actual)[:10]] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        4,
        4,
    ]


def test_matches_brute_force_when_groups_exceed_block_size(spark):
    base_text = make_prose(3, 120)
    texts = [
        *(apply_random_edits(base_text, n, 1 + n % 4) for n in range(400)),
        *[base_text] * 200,
        *(make_prose(n, 30) for n in range(10, 60)),
    ]
    actual_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(percent=85), block_rows=16
    )
    assert_rows_equal(actual_df, brute_force_deduplicate(texts, 85))


def test_tiles_have_bounded_size_and_cover_all_unresolved_pairs(spark):
    rows = (
        [(1, n, n >= 30) for n in range(200)]
        + [(2, n, True) for n in range(99)]
        + [(3, n, False) for n in range(4)]
    )
    members_df = frame(spark, "group bigint, node bigint, done boolean", rows)
    by_tile = tiles.assign_tiles(members_df, F.lit(0.1), F.col("done")).groupBy(
        "group", "tile"
    )
    tile_rows = by_tile.agg(F.collect_list("node")).collect()
    covered_pairs = {
        (group, *pair)
        for group, _, nodes in tile_rows
        for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        (a[0], a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and not (a[2] and b[2])
    }
    assert max(len(nodes) for *_, nodes in tile_rows) <= 40 and {
        row.group for row in tile_rows
    } == {1, 3}


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_packed_signatures_estimate_similarity_without_bias(spark, bits):
    config = SimilarityConfig(bits=bits)
    texts = [
        make_sequential_text(1000 * pair + shift, 150)
        for pair in range(100)
        for shift in (0, 50)
    ]
    rows = (
        with_sketches(make_documents_df(spark, texts), config)
        .orderBy("doc_id")
        .collect()
    )
    assert len(rows[0].signature) == 256 * bits // 8
    signatures = np.frombuffer(
        b"".join(row.signature for row in rows), np.uint64
    ).reshape(200, bits, -1)
    assert config.estimate(signatures[::2], signatures[1::2]).mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert config.estimate(signatures[2:], signatures[:-2]).mean() == pytest.approx(
        0, abs=0.02
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (2, "a b", 1),
        (1, "A B", 2),
        (1, "A B", 2),
        (None, "a b", 3),
        (None, "a b", 3),
        (3, None, 4),
        (4, None, 5),
    ]
    docs_df = frame(
        spark, "doc_id bigint, text string, kept int, row int, node int", rows
    )
    actual_df = drop_near_duplicates(docs_df)
    assert actual_df.dtypes == docs_df.dtypes
    assert_rows_equal(actual_df.select("doc_id", "text", "kept"), rows[2:])
