"""Investment report built from the tables written by a refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.analytics import rankings
from rentlake.functions.metrics import yield_band
from rentlake.plans import gold
from rentlake.plans import tables as t
from rentlake.storage.lakehouse import Lakehouse


def build_investment_report(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return the report sections keyed by title, each sorted with its top-ranked rows first."""
    sales = lake.read(t.SILVER_SALES)
    opportunities = lake.read(t.INVESTMENT_OPPORTUNITIES)
    revenue = lake.read(t.PROPERTY_REVENUE).withColumn(
        "yield_band", yield_band(F.col("roi"))
    )
    sales_by_class = gold.property_stats(sales, "building_class_category")
    listing_columns = [
        *gold.TOP_LISTING_SUMMARY_COLUMNS,
        "rental_yield",
        "occupancy_rate",
        "listing_score",
    ]
    return {
        "Average sale price by borough": gold.borough_prices(sales).orderBy(
            F.desc("avg_property_price")
        ),
        "Revenue and return by borough": revenue.orderBy(F.desc("roi")),
        "Areas in high demand": gold.high_demand_neighborhoods(
            lake.read(t.HIGH_DEMAND_NEIGHBORHOODS)
        ),
        "Building classes in those areas": rankings.rank_property_types_by_demand(
            lake.read(t.NEIGHBORHOOD_STATS), sales_by_class
        ),
        "Peak and off-season months": rankings.rank_months_by_demand(
            lake.read(t.SEASONAL_TRENDS)
        ),
        "Best areas by yield": rankings.get_top_areas_by_yield(opportunities),
        "Best areas by occupancy": rankings.get_top_areas_by_occupancy(opportunities),
        "Best areas overall": rankings.get_top_areas_by_score(opportunities),
        "Best properties": lake.read(t.TOP_PROPERTIES).orderBy(
            F.desc("property_score")
        ),
        "Best listings": lake.read(t.TOP_LISTINGS)
        .select(*listing_columns)
        .orderBy(F.desc("listing_score")),
    }
