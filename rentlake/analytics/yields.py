"""Rental yield breakdowns by band, occupancy scenario, property type, period and geographic level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentlake.functions.calendar import epoch_month
from rentlake.functions.metrics import (
    BOROUGH_OCCUPANCY,
    annual_revenue,
    average_yield,
    rental_yield,
    return_on_investment,
    round_to_cents,
    yield_band,
)
from rentlake.functions.places import AREA_KEY, with_sale_area
from rentlake.operators.levels import aggregate_levels
from rentlake.plans import gold
from rentlake.plans.market import combined_aggregates

OCCUPANCY_PERCENTS = (50, 60, 70, 80, 90)


def assign_yield_bands(area_totals: DataFrame) -> DataFrame:
    """Compute borough ROI and area yield from `market.area_totals` and assign each a yield band."""
    nightly_price, available_nights, property_price = (
        round_to_cents(F.col(name))
        for name in ("avg_rental_price", "avg_availability", "avg_sale_price")
    )
    roi = return_on_investment(
        annual_revenue(nightly_price, available_nights, BOROUGH_OCCUPANCY),
        property_price,
    )
    yield_percent = F.when(F.col("level") == "borough", roi.cast("double")).when(
        F.col("neighborhood").isNotNull(), average_yield()
    )
    return (
        aggregate_levels(
            area_totals,
            {"area": AREA_KEY, "borough": ["borough_name"]},
            combined_aggregates(),
        )
        .select(
            "level",
            "borough_name",
            F.col("neighborhood").alias("neighbourhood"),
            yield_percent.alias("yield_percent"),
        )
        .dropna(subset="yield_percent")
        .withColumn("yield_band", yield_band(F.col("yield_percent")))
    )


def compute_occupancy_scenarios(
    listings: DataFrame,
    sales: DataFrame,
    occupancy_percents: Sequence[int] = OCCUPANCY_PERCENTS,
) -> DataFrame:
    """Compute revenue, ROI and yield band per borough at each assumed occupancy rate."""
    occupancy = F.col("occupancy_percent").cast("decimal(3,0)") / 100
    return (
        gold.borough_averages(listings, gold.borough_prices(sales))
        .withColumn("occupancy_percent", F.explode(F.lit(list(occupancy_percents))))
        .select("borough_name", "occupancy_percent", *gold.revenue_columns(occupancy))
        .withColumn("yield_band", yield_band(F.col("roi")))
    )


def compute_yields_by_room_and_building_type(
    listings: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute rental yield per area for each combination of room type and building class."""
    listing_stats = gold.aggregate_listings(listings, "room_type")
    sales_stats = gold.property_stats(sales, "building_class_category")
    return listing_stats.join(sales_stats, AREA_KEY).select(
        F.col("neighborhood").alias("neighbourhood"),
        "borough_name",
        "room_type",
        "building_class_category",
        "listing_count",
        "sales_count",
        "avg_rental_price",
        "avg_sale_price",
        average_yield().alias("rental_yield"),
    )


def compute_trailing_yields(supply: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute trailing 12-month mean price, year-over-year change and yield at current rents per area and month."""

    def mean_price(window: WindowSpec) -> Column:
        return F.sum("price_total").over(window) / F.sum("sales_count").over(window)

    area_window = Window.partitionBy(*AREA_KEY).orderBy(epoch_month("sale_month"))
    trailing_year = area_window.rangeBetween(-11, 0)
    prior_year = area_window.rangeBetween(-23, -12)
    monthly_sales = (
        with_sale_area(sales.dropna(subset=["neighborhood", "sale_date"]))
        .groupBy(*AREA_KEY, F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sales_count"), F.sum("sale_price").alias("price_total")
        )
        .withColumns(
            {
                "trailing_count": F.sum("sales_count").over(trailing_year),
                "trailing_avg_price": mean_price(trailing_year),
                "yearly_change_percent": (
                    mean_price(trailing_year) / mean_price(prior_year) - 1
                )
                * 100,
            }
        )
        .drop("price_total")
    )
    current_yield = rental_yield(F.col("avg_rental_price"), F.col("trailing_avg_price"))
    return (
        gold.join_neighborhood_stats(monthly_sales, supply, "left")
        .select(*monthly_sales.columns, current_yield.alias("rental_yield"))
        .withColumnRenamed("neighborhood", "neighbourhood")
    )


def compute_index_adjusted_yields(
    supply: DataFrame, sales: DataFrame, price_index: DataFrame
) -> DataFrame:
    """Compute each area's yield with sale prices adjusted to the latest quarter of its borough's price index.

    `price_index` is the output of `resales.build_price_index`. The unadjusted yield compares current rents with
    historical prices, which overstates it for areas with older sales. The areas, `sales_count` and `rental_yield`
    match the gold layer. `adjusted_count` is the number of sales in quarters covered by the index; the adjusted
    price and yield use only those sales and are null if there are none.
    """
    price = F.col("avg_sale_price")
    growth = F.col("growth")
    count = F.col("sales_count")
    adjusted_count = F.sum(F.when(growth.isNotNull(), count))
    latest_index = F.max_by("price_index", "quarter_start").over(
        Window.partitionBy("borough_name")
    )
    growth_factors = price_index.withColumn(
        "growth", latest_index / F.col("price_index")
    )
    adjusted_prices = (
        gold.property_stats(
            sales, F.trunc("sale_date", "quarter").alias("quarter_start")
        )
        .join(growth_factors, ["borough_name", "quarter_start"], "left")
        .groupBy(*AREA_KEY)
        .agg(
            F.sum(count).alias("sales_count"),
            F.zeroifnull(adjusted_count).alias("adjusted_count"),
            (F.sum(price * count) / F.sum(count)).alias("avg_sale_price"),
            (F.sum(price * growth * count) / adjusted_count).alias(
                "adjusted_sale_price"
            ),
        )
    )
    return gold.join_neighborhood_stats(adjusted_prices, supply).select(
        *adjusted_prices.columns,
        average_yield().alias("rental_yield"),
        rental_yield(F.col("avg_rental_price"), F.col("adjusted_sale_price")).alias(
            "adjusted_yield"
        ),
    )


def roll_up_yields(area_totals: DataFrame) -> DataFrame:
    """Roll up `market.area_totals` into counts, mean prices and yield at area, borough and city level."""
    levels = {"area": AREA_KEY, "borough": ["borough_name"], "city": []}
    return aggregate_levels(area_totals, levels, combined_aggregates()).select(
        "level",
        "borough_name",
        F.col("neighborhood").alias("neighbourhood"),
        "listing_count",
        "sales_count",
        "avg_rental_price",
        "avg_sale_price",
        average_yield().alias("rental_yield"),
    )
