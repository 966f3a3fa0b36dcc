"""Approximate aggregations using mergeable sketches. Tasks shuffle bounded-size summaries instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.places import PROPERTY_KEY, with_property
from rentlake.operators.levels import aggregate_levels

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# The relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The count error is at most 3.5 * total rows / _MAX_TRACKED_HOSTS.
_MAX_TRACKED_HOSTS = 10_000


def estimate_price_percentiles(
    listings: DataFrame, sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate nightly and sale price percentiles per borough. Each estimate is a value observed in its group."""
    nightly_prices = listings.select(
        F.lit("listings").alias("source"),
        F.col("neighbourhood_group").alias("borough_name"),
        "price",
    )
    percentile_prices = F.percentile_approx(
        "price", [percent / 100 for percent in percentiles], _PERCENTILE_ACCURACY
    )
    price_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "prices")
    return (
        nightly_prices.union(
            sales.select(F.lit("property_sales"), "borough_name", "sale_price")
        )
        .groupBy("source", "borough_name")
        .agg(F.count("*").alias("row_count"), percentile_prices.alias("prices"))
        .select("*", F.explode(price_by_percentile).alias("percentile", "price"))
        .select("source", "borough_name", "percentile", "row_count", "price")
    )


def estimate_distinct_properties(sales: DataFrame) -> DataFrame:
    """Count sales and estimate distinct properties by borough and year, with subtotals and a grand total."""
    sketch = F.hll_sketch_agg(F.concat_ws("|", *PROPERTY_KEY), _DISTINCT_PRECISION)
    borough_year_sketches = (
        with_property(sales)
        .groupBy("borough_name", F.year("sale_date").alias("sale_year"))
        .agg(F.count("*").alias("sales_count"), sketch.alias("sketch"))
    )
    levels = {
        "both": ["borough_name", "sale_year"],
        "borough": ["borough_name"],
        "year": ["sale_year"],
        "all": [],
    }
    aggregates = [
        F.zeroifnull(F.sum("sales_count")).alias("sales_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("property_count"),
    ]
    return aggregate_levels(borough_year_sketches, levels, aggregates).drop("level")


def find_top_hosts(listings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all hosts with at least `min_share` of the listings. Hosts below `0.8 * min_share` are never returned."""
    share_threshold = 0.9 * min_share
    top_k = math.ceil(1 / (0.8 * min_share))
    top_hosts = F.call_function(
        "approx_top_k",
        "host_id",
        F.lit(top_k),
        F.lit(max(_MAX_TRACKED_HOSTS, 40 * top_k)),
    )
    return (
        listings.filter(F.col("host_id").isNotNull())
        .agg(top_hosts.alias("hosts"), F.count("*").alias("total_listings"))
        .select(F.inline("hosts").alias("host_id", "listing_count"), "total_listings")
        .filter(F.col("listing_count") >= share_threshold * F.col("total_listings"))
    )
