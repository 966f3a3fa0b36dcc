"""Investment rankings of areas, properties, listings and months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.metrics import round_for_ranking, investment_score
from rentlake.functions.places import AREA_KEY, with_sale_area
from rentlake.operators.ranking import (
    filter_by_max_rank,
    top_n_with_position,
    with_rank,
)
from rentlake.plans import gold
from rentlake.plans.gold import RANKS_PER_NEIGHBORHOOD, TOP_LIST_LENGTH
from rentlake.storage.scratch import materialize

OFF_SEASON_MONTHS = 3


def get_top_areas_by_yield(
    opportunities: DataFrame, limit: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the areas with the highest rental yield."""
    return top_n_with_position(
        opportunities, [round_for_ranking("rental_yield").desc(), *AREA_KEY], limit
    )


def get_top_areas_by_occupancy(
    opportunities: DataFrame, limit: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the areas with the highest occupancy, breaking ties by descending listing count."""
    return top_n_with_position(
        opportunities,
        [
            round_for_ranking("occupancy_rate").desc(),
            F.desc("listing_count"),
            *AREA_KEY,
        ],
        limit,
    )


def get_top_areas_by_score(
    opportunities: DataFrame, limit: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the areas with the highest `investment_score`."""
    scored = opportunities.withColumn("investment_score", investment_score())
    return top_n_with_position(
        scored, [round_for_ranking("investment_score").desc(), *AREA_KEY], limit
    )


def rank_property_types_by_demand(
    supply: DataFrame, sales_by_class: DataFrame
) -> DataFrame:
    """Count rentals per high-demand neighbourhood and building class, sorted by descending count.

    Same-named neighbourhoods in other boroughs are included in the counts. `supply` is the output of
    `gold.neighborhood_stats`, and `sales_by_class` is `gold.property_stats` grouped by building class.
    """
    high_demand_stats = supply.join(
        gold.high_demand_neighborhoods(supply), "neighbourhood", "left_semi"
    )
    return (
        gold.join_neighborhood_stats(sales_by_class, high_demand_stats)
        .groupBy(
            F.col("neighborhood").alias("neighbourhood"), "building_class_category"
        )
        .agg(F.sum(F.col("listing_count") * F.col("sales_count")).alias("rental_count"))
        .orderBy(F.desc("rental_count"))
    )


def rank_months_by_demand(seasonal_trends: DataFrame) -> DataFrame:
    """Add `demand_position` and an `off_season` flag to the seasonal trends (at most 12 rows)."""
    demand_desc_window = Window.orderBy(F.desc("rental_count"), "season", "month")
    demand_asc_window = Window.orderBy("rental_count", "season", "month")
    return seasonal_trends.withColumns(
        {
            "demand_position": F.row_number().over(demand_desc_window),
            "off_season": F.row_number().over(demand_asc_window) <= OFF_SEASON_MONTHS,
        }
    ).orderBy("demand_position")


def ranked_properties(sales: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Score sales and rank them within each neighbourhood name.

    Scores depend only on area and price, so distinct pairs are scored and ranked, then joined back to the sales.
    """
    join_keys = [*AREA_KEY, "sale_price"]
    metric_columns = ["price_difference_percentage", "property_score", "rank"]
    sales = with_sale_area(sales)
    scored = gold.scored_sales(sales.groupBy(*join_keys).count(), opportunities)
    ranked = with_rank(
        scored,
        ["neighborhood"],
        round_for_ranking("property_score"),
        weight=F.col("count"),
    )
    return sales.join(
        materialize(ranked.select(*join_keys, *metric_columns)), join_keys
    ).select("address", *AREA_KEY, "sale_date", "sale_price", *metric_columns)


def shortlist_listings(
    listings: DataFrame,
    opportunities: DataFrame,
    max_rank: int = RANKS_PER_NEIGHBORHOOD,
) -> DataFrame:
    """Return the listings ranked up to `max_rank` in each area, including ties."""
    top_listings = filter_by_max_rank(
        gold.score_listings(listings, opportunities),
        AREA_KEY,
        round_for_ranking("listing_score"),
        max_rank,
    )
    listing_columns = [
        "neighbourhood_group",
        "id",
        "name",
        "room_type",
        "price",
        "number_of_reviews",
    ]
    return top_listings.select(
        F.col("neighborhood").alias("neighbourhood"),
        *listing_columns,
        "listing_score",
        "rank"
    )
