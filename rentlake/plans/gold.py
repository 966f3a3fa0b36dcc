"""Build the gold investment metrics from the silver tables.

Listings and sales are joined only after at least one side is aggregated to one row per area, so
many-to-many pair counts are computed without materializing the pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions import metrics
from rentlake.functions.calendar import season
from rentlake.functions.metrics import (
    AREA_OCCUPANCY,
    BOROUGH_OCCUPANCY,
    round_for_ranking,
    round_to_cents,
)
from rentlake.functions.places import (
    AREA_KEY,
    LISTING_COLUMN_MAP,
    with_listing_area,
    with_sale_area,
)
from rentlake.operators.ranking import top_n_within_max_rank

TOP_LIST_LENGTH = 10
RANKS_PER_NEIGHBORHOOD = 3

# Display columns for top listings; also used as tie-breakers, in this order.
TOP_LISTING_SUMMARY_COLUMNS = [
    "id",
    "name",
    "neighbourhood",
    "neighbourhood_group",
    "price",
    "room_type",
    "number_of_reviews",
]


def borough_prices(sales: DataFrame) -> DataFrame:
    """Compute the average sale price per borough, as a decimal rounded to cents."""
    return sales.groupBy("borough_name").agg(
        round_to_cents(F.avg("sale_price")).alias("avg_property_price")
    )


def borough_averages(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Join `borough_prices` to each borough's listing count and rounded average nightly price and availability."""
    listing_stats = listings.groupBy(
        F.col("neighbourhood_group").alias("borough_name")
    ).agg(
        F.count("*").alias("listing_count"),
        round_to_cents(F.avg("price")).alias("nightly_price"),
        round_to_cents(F.avg("availability_365")).alias("open_nights"),
    )
    return listing_stats.join(prices, "borough_name")


def revenue_columns(occupancy: Column | float = BOROUGH_OCCUPANCY) -> list[Column]:
    """Return the property price, annual revenue and ROI expressions to select from `borough_averages`."""
    price = F.col("avg_property_price")
    revenue = metrics.annual_revenue(
        F.col("nightly_price"), F.col("open_nights"), occupancy
    )
    metric_columns = {
        "avg_property_price": price,
        "estimated_annual_revenue": revenue,
        "roi": metrics.return_on_investment(revenue, price),
    }
    return [
        column.cast("double").alias(name) for name, column in metric_columns.items()
    ]


def property_revenue(
    listings: DataFrame, sales: DataFrame, occupancy: float = BOROUGH_OCCUPANCY
) -> DataFrame:
    """Compute average price, estimated annual revenue and ROI for boroughs whose names match in both sources."""
    return borough_averages(listings, borough_prices(sales)).select(
        "borough_name", *revenue_columns(occupancy)
    )


def aggregate_listings(listings: DataFrame, *also_by: str) -> DataFrame:
    """Compute listing counts and averages, grouped by `AREA_KEY` and any `also_by` columns."""
    return (
        with_listing_area(listings)
        .groupBy(*AREA_KEY, *also_by)
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("price").alias("avg_rental_price"),
            F.avg("number_of_reviews").alias("avg_reviews"),
            F.avg("availability_365").alias("avg_availability"),
        )
    )


def neighborhood_stats(listings: DataFrame) -> DataFrame:
    """Aggregate listing count, price, reviews and availability per area, using the listing source's column names."""
    return aggregate_listings(listings).withColumnsRenamed(LISTING_COLUMN_MAP)


def property_stats(sales: DataFrame, *also_by: Column | str) -> DataFrame:
    """Compute average sale price and sales count, grouped by `AREA_KEY` and any `also_by` columns."""
    return (
        with_sale_area(sales)
        .groupBy(*AREA_KEY, *also_by)
        .agg(
            F.avg("sale_price").alias("avg_sale_price"),
            F.count("*").alias("sales_count"),
        )
    )


def join_neighborhood_stats(
    df: DataFrame, supply: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
) -> DataFrame:
    """Join `df` to the `neighborhood_stats` in `supply` on `AREA_KEY` and any `also_on` columns."""
    area_stats = supply.withColumnsRenamed(
        {source_name: key_name for key_name, source_name in LISTING_COLUMN_MAP.items()}
    )
    return df.join(area_stats, [*AREA_KEY, *also_on], how)


def high_demand_neighborhoods(
    supply: DataFrame, limit: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the top `neighborhood_stats` rows by listing count, breaking ties by higher average rental price."""
    return supply.orderBy(
        F.desc("listing_count"),
        F.desc("avg_rental_price"),
        *LISTING_COLUMN_MAP.values(),
    ).limit(limit)


def investment_opportunities(
    supply: DataFrame, sold: DataFrame, occupancy: float = AREA_OCCUPANCY
) -> DataFrame:
    """Compute yield, price-to-rent ratio and occupancy for areas in both `neighborhood_stats` and `property_stats`."""
    return join_neighborhood_stats(sold, supply).select(
        *AREA_KEY,
        "avg_sale_price",
        "avg_rental_price",
        metrics.average_yield(occupancy).alias("rental_yield"),
        metrics.price_to_rent_ratio(
            F.col("avg_sale_price"), F.col("avg_rental_price")
        ).alias("price_to_rent_ratio"),
        metrics.occupancy_rate(F.col("avg_availability")).alias("occupancy_rate"),
        "listing_count",
        "sales_count",
    )


def rental_yield(opportunities: DataFrame) -> DataFrame:
    """Select each area's rental yield and the average rental and sale prices it is derived from."""
    area_yields = opportunities.select(
        *AREA_KEY, "avg_rental_price", "avg_sale_price", "rental_yield"
    )
    return area_yields.withColumnsRenamed(LISTING_COLUMN_MAP)


def rentals(supply: DataFrame, sales: DataFrame) -> DataFrame:
    """Count same-area (listing, sale) pairs by area, sale date and building class."""
    return join_neighborhood_stats(
        property_stats(sales, "sale_date", "building_class_category"), supply
    ).select(
        F.col("neighborhood").alias("neighbourhood"),
        "borough_name",
        "sale_date",
        "building_class_category",
        (F.col("listing_count") * F.col("sales_count")).alias("rental_count"),
        "avg_rental_price",
        "avg_sale_price",
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Compute the number of `readings` and the average `mean_temperature` per `date`."""
    return weather.groupBy("date").agg(
        F.count("*").alias("readings"),
        F.avg("mean_temperature").alias("mean_temperature"),
    )


def weather_trends(weather: DataFrame) -> DataFrame:
    """Compute monthly temperature statistics, with each calendar month's average across all years."""
    month_window = Window.partitionBy("month")
    return (
        weather.groupBy(
            F.year("date").alias("year"), F.month("date").alias("month"), "season"
        )
        .agg(
            F.count_distinct("date").alias("day_count"),
            F.avg("mean_temperature").alias("avg_temperature"),
            F.max("maximum_temperature").alias("highest_temperature"),
            F.min("minimum_temperature").alias("lowest_temperature"),
            F.sum("mean_temperature").alias("degrees"),
            F.count("*").alias("readings"),
        )
        .withColumn(
            "usual_temperature",
            F.sum("degrees").over(month_window) / F.sum("readings").over(month_window),
        )
        .drop("degrees", "readings")
    )


def join_daily_weather(
    sales: DataFrame, days: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Inner-join sales to `daily_weather` on sale date, adding the `readings` count and temperature sum (`degrees`)."""
    temperature_sum = (F.col("readings") * F.col("mean_temperature")).alias("degrees")
    weather_stats = days.select(
        F.col("date").alias("sale_date"), *also_on, "readings", temperature_sum
    )
    return with_sale_area(sales).join(weather_stats, ["sale_date", *also_on])


def rental_averages() -> list[Column]:
    """Return weighted aggregate expressions over all (listing, sale, weather reading) combinations.

    Apply them to sales after `join_daily_weather` and `join_neighborhood_stats`.
    """
    listing_count = F.col("listing_count").cast("double")
    total_weight = F.sum(listing_count * F.col("readings"))
    return [
        (
            F.sum(listing_count * F.col("readings") * F.col("avg_rental_price"))
            / total_weight
        ).alias("avg_rental_price"),
        (F.sum(listing_count * F.col("degrees")) / total_weight).alias(
            "avg_temperature"
        ),
        F.sum(F.col("listing_count") * F.col("readings")).alias("rental_count"),
    ]


def seasonal_trends(
    supply: DataFrame, sales: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate rental price, temperature and rental count by season and calendar month across all years."""
    monthly_totals = (
        join_daily_weather(sales, daily_weather(weather))
        .groupBy(*AREA_KEY, F.month("sale_date").alias("month"))
        .agg(F.sum("readings").alias("readings"), F.sum("degrees").alias("degrees"))
    )
    return (
        join_neighborhood_stats(monthly_totals, supply)
        .groupBy(season(F.col("month")).alias("season"), "month")
        .agg(*rental_averages())
    )


def scored_sales(sales: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Join sales to the area metrics in the stored `opportunities` and score each sale."""
    return (
        with_sale_area(sales)
        .join(opportunities, AREA_KEY)
        .withColumns(metrics.property_score_columns())
    )


def score_listings(
    listings: DataFrame,
    opportunities: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join listings to the area metrics in the stored `opportunities` and score each listing."""
    enriched_listings = with_listing_area(listings).join(
        opportunities, [*AREA_KEY, *also_on], how
    )
    return enriched_listings.withColumns(metrics.listing_score_columns())


def top_properties(
    sales: DataFrame, opportunities: DataFrame, by_borough: bool = False
) -> DataFrame:
    """Return the ten highest-scoring sales among those ranked in the top three of their neighbourhood.

    Neighbourhoods with the same name in different boroughs are ranked together unless `by_borough` is set.
    """
    sale_columns = ["address", *AREA_KEY, "sale_price", "building_class_category"]
    tie_breakers = [*AREA_KEY, "address", "sale_price", "building_class_category"]
    top_df = _build_top_list(
        scored_sales(sales, opportunities), "property_score", tie_breakers, by_borough
    )
    return top_df.select(
        *sale_columns,
        "rental_yield",
        "price_to_rent_ratio",
        "occupancy_rate",
        "property_score",
    )


def top_listings(
    listings: DataFrame, opportunities: DataFrame, by_borough: bool = False
) -> DataFrame:
    """Return the top ten listings, ranked as in `top_properties`, with all listing and opportunity columns."""
    tie_breakers = list(
        dict.fromkeys([*TOP_LISTING_SUMMARY_COLUMNS, *listings.columns])
    )
    top_df = _build_top_list(
        score_listings(listings, opportunities),
        "listing_score",
        tie_breakers,
        by_borough,
    )
    return top_df.select(
        *listings.columns,
        *opportunities.columns,
        "price_difference_percentage",
        "listing_score",
        "rank",
    )


def _build_top_list(
    scored_df: DataFrame, score_column: str, tie_breakers: list[str], by_borough: bool
) -> DataFrame:
    keys = AREA_KEY if by_borough else ["neighborhood"]
    return top_n_within_max_rank(
        scored_df,
        keys,
        round_for_ranking(score_column),
        tie_breakers,
        RANKS_PER_NEIGHBORHOOD,
        TOP_LIST_LENGTH,
    )
