"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.analytics import queries, rankings, valuation
from rentlake.functions.places import has_valid_coordinates
from rentlake.operators.tasks import ensure_min_parallelism
from rentlake.plans import bronze, gold, inputs
from rentlake.quality import landed
from rentlake.quality.queries import layer_reconciliation
from rentlake.sources.raw import read_raw
from rentlake.storage.scratch import materialize


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def stored_sales(spark, sample_dir):
    return materialize(inputs.clean_sales(spark, sample_dir))


@pytest.fixture(scope="module")
def stored_opportunities(spark, sample_dir):
    return materialize(inputs.opportunities(spark, sample_dir))


@pytest.fixture(scope="module")
def hot_sales(stored_sales, stored_opportunities):
    """Return skewed sales data in which one replicated sale accounts for most rows."""
    hot_key_df = (
        gold.scored_sales(stored_sales.dropna(), stored_opportunities)
        .select(stored_sales.columns)
        .limit(1)
    )
    replicated_df = hot_key_df.withColumn(
        "address", F.explode(F.sequence(F.lit(1), F.lit(30_000)).cast("array<string>"))
    )
    return materialize(stored_sales.unionByName(replicated_df).repartition(8))


def test_filter_runs_before_deduplication_shuffle(spark, sample_dir):
    plan = get_executed_plan(inputs.clean_listings(spark, sample_dir))
    assert plan.count("Exchange ") == 1
    assert plan.index("Exchange ") < plan.index("Filter ")


def test_gold_prunes_unused_silver_columns(stored_sales):
    assert (
        "ReadSchema: struct<borough_name:string,sale_price:int>"
        in get_executed_plan(gold.borough_prices(stored_sales))
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (queries.market_rollup, 2),
        (queries.approx_distinct_properties, 1),
        (queries.peak_and_off_season_months, 3),
        (layer_reconciliation, 3),
    ],
)
def test_each_raw_table_is_scanned_once(spark, sample_dir, query, tables):
    assert get_executed_plan(query(spark, sample_dir)).count("FileScan") == tables


@pytest.mark.parametrize(
    "job", [bronze.listings, bronze.property_sales, landed.inferred_types]
)
def test_landed_file_is_split_into_records_once(spark, sample_dir, job):
    assert (
        get_executed_plan(job(read_raw(spark, sample_dir, "landing_files"))).count(
            "regexp_extract_all(content"
        )
        == 1
    )


def test_coordinate_filter_is_pushed_down_to_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    coordinates_df = materialize(
        inputs.clean_listings(spark, sample_dir).select("latitude", "longitude")
    )
    assert "LessThanOrEqual(latitude,42.0)" in get_executed_plan(
        coordinates_df.filter(has_valid_coordinates())
    )


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert f"RoundRobinPartitioning({parallelism})" in get_executed_plan(
        ensure_min_parallelism(spark.range(0, 99, numPartitions=1))
    )
    assert "Exchange" not in get_executed_plan(
        ensure_min_parallelism(spark.range(0, 99, numPartitions=parallelism))
    )


def test_top_n_limit_is_applied_before_shuffle(stored_sales, stored_opportunities):
    plan = get_executed_plan(gold.top_properties(stored_sales, stored_opportunities))
    assert re.search(
        r"(?s)TakeOrderedAndProject.*Exchange hash.*WindowGroupLimit.*Partial.*BroadcastHashJoin",
        plan,
    )


@pytest.mark.parametrize(
    "job",
    [
        gold.scored_sales,
        rankings.ranked_properties,
        lambda sales_df, _: valuation.estimate_from_comparables(sales_df),
        lambda sales_df, _: valuation.find_price_outliers(sales_df),
    ],
    ids=["scores", "ranks", "comparables", "outliers"],
)
def test_sales_joins_split_skewed_partitions_when_broadcast_is_disabled(
    hot_sales, stored_opportunities, configure, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    plan = get_executed_plan(job(hot_sales, stored_opportunities))
    assert "Broadcast" not in plan
    assert plan.count("SortMergeJoin(skew=true)") == plan.count("SortMergeJoin") > 0


def test_low_volume_market_valuation_uses_one_shuffle(stored_sales):
    assert (
        get_executed_plan(valuation.estimate_from_comparables(stored_sales)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize("neighborhood", ["HARLEM", None])
def test_high_volume_market_valuation_avoids_window_over_sales(
    stored_sales, neighborhood
):
    market = {
        "borough_name": "Manhattan",
        "neighborhood": neighborhood,
        "building_class_category": "07 RENTALS",
    }
    sales_df = materialize(
        stored_sales.withColumns(
            {name: F.lit(value).cast("string") for name, value in market.items()}
        )
    )
    plan = get_executed_plan(
        valuation.estimate_from_comparables(sales_df, sales_per_window=100)
    )
    assert not re.search(r"Window .*sum\(sale_price", plan)
