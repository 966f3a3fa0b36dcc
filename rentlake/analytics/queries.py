"""Investment queries over a data directory. See `plans.inputs` for the expected layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.analytics import (
    rankings,
    resales,
    robust_yields,
    sketches,
    supply,
    valuation,
    weather,
    yields,
)
from rentlake.plans import gold, inputs
from rentlake.plans.inputs import (
    clean_listings,
    clean_sales,
    clean_weather,
    listings_and_sales,
    materialize_unless_published,
)
from rentlake.storage.scratch import materialize, materialize_all

_SALE_COLUMNS = ["borough_name", "neighborhood", "address", "sale_date", "sale_price"]


def avg_price_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sale price per borough, including unknown borough codes."""
    prices = gold.borough_prices(clean_sales(spark, data_dir))
    return prices.withColumn(
        "avg_property_price", F.col("avg_property_price").cast("double")
    )


def property_types_in_high_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals by building class in high-demand neighbourhoods to recommend property types."""
    sales_by_class = gold.property_stats(
        clean_sales(spark, data_dir), "building_class_category"
    )
    return rankings.rank_property_types_by_demand(
        *materialize_all(inputs.neighborhood_stats(spark, data_dir), sales_by_class)
    )


def peak_and_off_season_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by rental count and flag the bottom three as off-season."""
    listing_stats = inputs.neighborhood_stats(spark, data_dir)
    sales = clean_sales(spark, data_dir)
    return rankings.rank_months_by_demand(
        gold.seasonal_trends(listing_stats, sales, clean_weather(spark, data_dir))
    )


def best_areas_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten areas by rental yield, to guide property purchases."""
    return rankings.get_top_areas_by_yield(inputs.opportunities(spark, data_dir))


def best_areas_by_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten areas by short-term rental occupancy."""
    return rankings.get_top_areas_by_occupancy(inputs.opportunities(spark, data_dir))


def best_areas_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten areas by combined investment score."""
    return rankings.get_top_areas_by_score(inputs.opportunities(spark, data_dir))


def property_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sold property and rank it within its neighbourhood."""
    sales = clean_sales(spark, data_dir).select(*_SALE_COLUMNS)
    listing_stats, sales = materialize_unless_published(
        data_dir, inputs.neighborhood_stats(spark, data_dir), sales
    )
    opportunities = materialize(
        gold.investment_opportunities(listing_stats, gold.property_stats(sales))
    )
    return rankings.ranked_properties(sales, opportunities)


def listing_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three listings per area, ranking same-named areas in different boroughs separately."""
    listings = clean_listings(spark, data_dir).select(
        *gold.TOP_LISTING_SUMMARY_COLUMNS, "availability_365"
    )
    listings, sales_stats = materialize_unless_published(
        data_dir, listings, inputs.property_stats(spark, data_dir)
    )
    opportunities = materialize(
        gold.investment_opportunities(gold.neighborhood_stats(listings), sales_stats)
    )
    return rankings.shortlist_listings(listings, opportunities)


def yield_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each borough's ROI and each area's yield as low, moderate, good or high."""
    return yields.assign_yield_bands(materialize(inputs.area_totals(spark, data_dir)))


def roi_occupancy_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and ROI per borough under different occupancy assumptions."""
    return yields.compute_occupancy_scenarios(*listings_and_sales(spark, data_dir))


def yield_by_room_and_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rental yield by area, room type and building class."""
    return yields.compute_yields_by_room_and_building_type(
        *listings_and_sales(spark, data_dir)
    )


def trailing_area_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's trailing 12-month mean sale price, year-over-year change and yield at current rents."""
    return yields.compute_trailing_yields(
        inputs.neighborhood_stats(spark, data_dir), clean_sales(spark, data_dir)
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listing, sales and yield metrics to area, borough and city level in one table."""
    return yields.roll_up_yields(inputs.area_totals(spark, data_dir))


def median_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's yield from exact median prices, which are robust to outliers."""
    return robust_yields.compute_median_yields(
        _materialize_price_counts(spark, data_dir)
    )


def yield_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each area's yield, so small-sample noise isn't mistaken for high yield."""
    return robust_yields.bootstrap_yields(_materialize_price_counts(spark, data_dir))


def comparable_sales_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sold property's value from the preceding year's sales in the same building class and area."""
    sales = clean_sales(spark, data_dir).select(
        *_SALE_COLUMNS, "building_class_category", "gross_square_feet"
    )
    return valuation.estimate_from_comparables(
        *materialize_unless_published(data_dir, sales)
    )


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned sales whose price per square foot is an outlier for their area."""
    sales = clean_sales(spark, data_dir).select(*_SALE_COLUMNS, "gross_square_feet")
    return valuation.find_price_outliers(*materialize_unless_published(data_dir, sales))


def clipped_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's mean sale price after removing outliers by iterative sigma clipping."""
    return valuation.compute_clipped_mean_prices(clean_sales(spark, data_dir))


def repeat_sale_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return between consecutive sales of the same property."""
    return resales.compute_returns(clean_sales(spark, data_dir))


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarterly price index per borough that controls for the mix of properties sold."""
    return resales.build_price_index(repeat_sale_returns(spark, data_dir))


def index_adjusted_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's yield with historical sales adjusted to current prices by the repeat-sales index."""
    sales = clean_sales(spark, data_dir).select(*_SALE_COLUMNS)
    listing_stats, sales = materialize_unless_published(
        data_dir, inputs.neighborhood_stats(spark, data_dir), sales
    )
    return yields.compute_index_adjusted_yields(
        listing_stats, sales, resales.build_price_index(resales.compute_returns(sales))
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in valid weather data and total the sales they exclude from the seasonal analysis."""
    return weather.find_gaps(
        clean_sales(spark, data_dir), clean_weather(spark, data_dir)
    )


def sales_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sale to the latest valid temperature, keeping sales on days with no weather data."""
    return weather.with_latest_weather(
        clean_sales(spark, data_dir), clean_weather(spark, data_dir)
    )


def sales_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's sales per day and mean sale price across temperature bands."""
    return weather.aggregate_by_temperature_band(
        clean_sales(spark, data_dir), clean_weather(spark, data_dir)
    )


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each area's listings held by its top host and by multi-listing hosts."""
    return supply.host_concentration(clean_listings(spark, data_dir))


def nearest_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with that of its five nearest competitors, ignoring area boundaries."""
    return supply.compute_competitor_prices(clean_listings(spark, data_dir))


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of listings from their coordinates, regardless of neighbourhood names."""
    return supply.find_hotspots(clean_listings(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of nightly and sale prices per borough."""
    return sketches.estimate_price_percentiles(*listings_and_sales(spark, data_dir))


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct properties sold per borough and year, and in total."""
    return sketches.estimate_distinct_properties(clean_sales(spark, data_dir))


def approx_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with at least 0.5% of all listings, with approximate counts."""
    return sketches.find_top_hosts(clean_listings(spark, data_dir))


def _materialize_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(robust_yields.count_prices(*listings_and_sales(spark, data_dir)))
