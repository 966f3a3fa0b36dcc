"""Tests comparing distributed operators with brute force, using low limits to split work across many tasks."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rentlake.operators import nearest, ranking
from rentlake.operators.bootstrap import bootstrap_means
from rentlake.operators.clipping import compute_sigma_clipped_stats
from rentlake.operators.components import connected_components
from rentlake.operators.copies import with_copy_counts, deduplicate
from rentlake.operators.nearest import nearest_neighbors
from rentlake.operators.quantiles import compute_medians
from rentlake.operators.spelling import PATTERN_COLUMNS, with_gap_patterns
from tests.comparing import assert_rows_equal


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def scores(spark, chance):
    rows = [
        (n, chance.choice("aaab" + "c" * (n < 3)), chance.randrange(-12, 12) / 4)
        for n in range(300)
    ]
    return spark.createDataFrame(rows, "n int, key string, score double")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_deduplication_compares_all_columns_with_null_safe_equality(spark):
    rows = [
        ("a", None),
        ("a", None),
        (None, "a"),
        ("a", ""),
        (None, None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "`x.y` string, row string")
    assert_rows_equal(deduplicate(df), set(rows))
    assert_rows_equal(
        with_copy_counts(df), [(*row, count) for row, count in Counter(rows).items()]
    )


def test_ranks_match_the_rank_window_function(scores):
    ranked_df = scores.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    )
    score = F.col("score")
    assert_rows_equal(
        ranking.with_rank(scores, ["key"], score).select(ranked_df.columns), ranked_df
    )
    for max_rank, limit in ((1, 30), (3, 4), (15, 22)):
        top_ranked_df = ranked_df.filter(F.col("rank") <= max_rank)
        assert_rows_equal(
            ranking.filter_by_max_rank(scores, ["key"], score, max_rank).select(
                ranked_df.columns
            ),
            top_ranked_df,
        )
        assert_rows_equal(
            ranking.top_n_within_max_rank(
                scores, ["key"], score, ["n"], max_rank, limit
            ),
            top_ranked_df.orderBy(score.desc(), "n").limit(limit),
        )


def test_medians_are_exact(spark, chance):
    rows = [("wide", chance.randrange(-(10**9), 10**9)) for _ in range(400)]
    rows += [("narrow", 10**9 + chance.randrange(50)) for _ in range(401)]
    rows += [
        ("one", 0),
        ("huge", 2**31 - 1),
        ("huge", 2**31 - 2),
        *[("tied", 5)] * 3,
        *[("tied", 9000)] * 3,
    ]
    counts_df = (
        spark.createDataFrame(rows, "key string, value int")
        .groupBy("key", "value")
        .count()
    )
    expected = [
        (key, float(statistics.median(values)))
        for key, values in group_by_key(rows).items()
    ]
    assert sorted(compute_medians(counts_df, ["key"], "value").collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, chance, edges_per_task
):
    chain = chance.sample(range(-300, 0), 300)
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1150)),
        (7000, 7000),
        (1000, 5000),
    ]
    edges += [(chance.randrange(200), chance.randrange(200)) for _ in range(120)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    assert_rows_equal(
        result_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_strings_share_a_gap_pattern_iff_edit_distance_is_one(spark):
    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product("EÉ🌿", repeat=length)
    ]
    patterns_df = with_gap_patterns(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    pattern_groups = (
        patterns_df.groupBy(*PATTERN_COLUMNS)
        .agg(F.collect_set("text").alias("texts"))
        .collect()
    )
    matched_pairs = {
        frozenset(pair)
        for row in pattern_groups
        for pair in itertools.combinations(row.texts, 2)
    }
    assert matched_pairs == {
        frozenset(pair)
        for pair in itertools.combinations(texts, 2)
        if is_one_edit_apart(*pair)
    }


@pytest.mark.parametrize("values_per_task", [1, 20, 10_000])
def test_sigma_clipping_matches_exact_arithmetic(spark, chance, values_per_task):
    def sigma_clip(values):
        current_values = values
        for iterations in itertools.count():
            mean = Fraction(sum(current_values), len(current_values))
            max_squared_deviation = (
                9
                * sum((value - mean) ** 2 for value in current_values)
                / len(current_values)
            )
            inliers = [
                value
                for value in current_values
                if (value - mean) ** 2 <= max_squared_deviation
            ]
            if inliers == current_values:
                return len(values), len(current_values), float(mean), iterations
            current_values = inliers

    groups = {
        "exactly on the limit": [2**31 - 8] * 9 + [2**31 - 1],
        "just beyond it": [100] * 10 + [99],
        "equal": [7] * 5,
        "one after the other": [0] * 30 + [10**power for power in (2, 4, 6, 8)],
        "long tail": [int(chance.lognormvariate(13, 0.7)) for _ in range(150)],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, price int",
    )
    result_df = compute_sigma_clipped_stats(
        df, ["key"], "price", values_per_task=values_per_task
    )
    assert_rows_equal(
        result_df, [(key, *sigma_clip(values)) for key, values in groups.items()]
    )


def test_bootstrap_means_match_the_standard_error_and_are_deterministic(
    spark, chance, configure
):
    values = [chance.randrange(9_000_000) for _ in range(400)]
    rows = [
        *(("many", value) for value in values),
        ("two", 0),
        ("two", 2**31 - 2),
        ("one", 5),
    ]
    counts_df = (
        spark.createDataFrame(rows, "key string, value int")
        .groupBy("key", "value")
        .count()
    )
    means = dict(bootstrap_means(counts_df, ["key"], "value", 2000, seed=3).collect())

    standard_error = statistics.pstdev(values) / math.sqrt(len(values))
    assert statistics.stdev(means["many"]) == pytest.approx(standard_error, rel=0.06)
    assert statistics.mean(means["many"]) == pytest.approx(
        statistics.mean(values), abs=standard_error / 10
    )
    assert set(means["two"]) == {0, 2**30 - 1, 2**31 - 2}
    assert set(means["one"]) == {5}

    configure({"spark.sql.shuffle.partitions": 7})
    assert (
        dict(
            bootstrap_means(
                counts_df.repartition(3), ["key"], "value", 2000, seed=3
            ).collect()
        )
        == means
    )


@pytest.mark.parametrize("points_per_tile", [30, 10_000])
def test_nearest_neighbors_match_brute_force(spark, chance, points_per_tile):
    def make_random_points(kind, count, origin, width, owners):
        def sample_coordinate():
            return float(origin + chance.randrange(width))

        return [
            (
                kind,
                sample_coordinate(),
                sample_coordinate(),
                chance.choice(owners),
                chance.randrange(3),
            )
            for _ in range(count)
        ]

    points = [
        *make_random_points(
            "city", 500, 50_000, 3_000, [1, *range(1, 300, 100), *range(300)]
        ),
        *make_random_points("city", 1_100, 51_000, 1, [0] * 400 + list(range(600))),
        *make_random_points("city", 150, 51_190, 20, range(40)),
        *make_random_points("city", 120, 90_000, 600, [77]),
        *make_random_points("city", 1_200, 150_000, 1, [78]),
        *make_random_points("city", 10, 0, 200_000, range(1000)),
        *make_random_points("sparse", 4, 0, 200_000, range(1000)),
        *make_random_points("one owner", 8, 0, 500, [3]),
        *make_random_points(None, 3, 50_000, 10, range(9)),
        *[("near tie", 10 + step * 1e-5, 0.0, -step, 0) for step in range(9)],
        ("near tie", 0.0, 0.0, 1, 0),
    ]
    expected = []
    for kind, group_points in group_by_key(
        (point[0], point[1:]) for point in points
    ).items():
        xs, ys, owners, values = map(np.array, zip(*group_points))
        for x, y, owner, value in group_points:
            distances_mm = np.floor(np.hypot(xs - x, ys - y) * 1000 + 0.5).astype(int)
            order = np.lexsort((values, owners, distances_mm))
            nearest_indices = order[owners[order] != owner][: 5 if kind else 0]
            neighbors = (
                column[nearest_indices].tolist()
                for column in (distances_mm, owners, values)
            )
            expected.append((kind, x, y, owner, value, *neighbors))

    df = spark.createDataFrame(
        points, "kind string, x double, y double, owner bigint, value int"
    )
    result_df = nearest_neighbors(df, 5, 200_000, points_per_tile)
    assert_rows_equal(
        result_df.select(
            *df.columns, "neighbors.millimetres", "neighbors.owner", "neighbors.value"
        ),
        expected,
    )


def test_dense_cluster_keeps_other_cells_coarse_and_isolated_point_searches_only_nearby_tiles(
    spark, chance, monkeypatch
):
    def spy_visits(pending_df, cells_df, *args):
        visits_df = original_visits(pending_df, cells_df, *args)
        levels.update(
            cells_df.selectExpr("cell_x * pow(2, level) < 64", "level").collect()
        )
        all_tiles.update(cells_df.select("tile").collect())
        visited_tiles.update(visits_df.filter("x = 30000").select("tile").collect())
        return visits_df

    original_visits = nearest._visits
    levels = set()
    all_tiles = set()
    visited_tiles = set()
    monkeypatch.setattr(nearest, "_visits", spy_visits)
    cluster_points = [
        ("a", chance.uniform(0, 250), chance.uniform(0, 250), n, 0) for n in range(150)
    ]
    line_points = [
        ("a", float(x), 0.0, x if abs(x - 30_000) > 2000 else 0, 0)
        for x in range(1000, 200_000, 100)
    ]
    df = spark.createDataFrame(
        cluster_points + line_points,
        "kind string, x double, y double, owner bigint, value int",
    )
    isolated_df = nearest_neighbors(df, 2, 200_000, points_per_tile=10).filter(
        "x = 30000"
    )
    assert isolated_df.select("neighbors.owner").first()[0] == [27_900, 32_100]
    assert levels == {(True, 4), (False, 6)} and len(visited_tiles) < len(all_tiles) / 2


def test_search_expands_only_for_boundary_points_and_candidates_are_pruned_once(
    spark, monkeypatch
):
    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    def spy_visits(pending_df, *args):
        pending_counts.append(pending_df.count())
        return original_visits(pending_df, *args)

    def spy_search_tiles(query_points_df, candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_search_tiles(query_points_df, candidates_df, k)

    original_materialize = nearest.materialize
    original_visits = nearest._visits
    original_search_tiles = nearest._search_tiles
    plans = []
    pending_counts = []
    candidate_counts = []
    for name, spy in {
        "materialize": spy_materialize,
        "_visits": spy_visits,
        "_search_tiles": spy_search_tiles,
    }.items():
        monkeypatch.setattr(nearest, name, spy)
    grid_points = [
        ("a", 32.0 * (n % 64) + 16, 32.0 * (n // 64) + 16, n, 0) for n in range(64 * 64)
    ]
    line_points = [
        ("b", float(x), 0.0, x if abs(x - 3000) > 2000 else 0, 0)
        for x in range(0, 6000, 4)
    ]
    points_df = spark.createDataFrame(
        grid_points + line_points,
        "kind string, x double, y double, owner bigint, value int",
    )
    assert nearest_neighbors(points_df, 2, 10_000, points_per_tile=512).count() == len(
        grid_points
    ) + len(line_points)
    assert sum("row_number()" in plan for plan in plans) == 1
    assert pending_counts[0] < len(line_points) + len(grid_points) / 4
    assert candidate_counts == [len(grid_points) + len(line_points)] * 2 + [
        len(line_points)
    ]


@pytest.mark.parametrize("points_per_tile", [3, 10_000])
def test_nearest_neighbors_handles_duplicates_null_kinds_and_boundary_points(
    spark, points_per_tile
):
    # Cover the edges of the plane and both sides of a cell boundary and a cell block boundary.
    coordinates = [0.0, 255.9, 256.0, 524_287.9, 524_288.0, 600_000.0]
    grid_points = [
        ("a", x, y, n % 17, n % 3)
        for n, (x, y) in enumerate(itertools.product(coordinates, coordinates))
    ]
    points = [
        *grid_points,
        *grid_points[::5],
        *[(None, 0.0, 0.0, 1, 1), (None, 1.0, 0.0, 2, 1), ("", 0.0, 0.0, 1, 1)] * 2,
    ]

    def find_expected_neighbors(kind, x, y, owner, _):
        candidates = [
            other
            for other in points
            if kind is not None and other[0] == kind and other[3] != owner
        ]
        return sorted(
            (round(math.dist((x, y), other[1:3]) * 1000), *other[3:])
            for other in candidates
        )[:2]

    df = spark.createDataFrame(
        points, "kind string, x double, y double, owner bigint, value int"
    )
    result_rows = nearest_neighbors(df, 2, 600_000, points_per_tile).collect()
    assert_rows_equal(
        [
            (*row[:5], [neighbor[:3] for neighbor in row.neighbors])
            for row in result_rows
        ],
        [(*point, find_expected_neighbors(*point)) for point in points],
    )
    assert nearest_neighbors(df.limit(0), 2, 600_000, points_per_tile).isEmpty()
