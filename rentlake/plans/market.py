"""Additive listing and sales measures (counts and sums) that roll up to any coarser grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.places import AREA_KEY, with_listing_area, with_sale_area


def area_totals(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute counts and sums for each area in either source. A source without the area has count 0 and null sums."""
    area_listings = with_listing_area(listings).select(
        *AREA_KEY, "price", "availability_365"
    )
    area_sales = with_sale_area(sales).select(*AREA_KEY, "sale_price")
    sum_columns = {
        "rent_total": "price",
        "open_night_total": "availability_365",
        "sale_total": "sale_price",
    }
    return (
        area_listings.unionByName(area_sales, allowMissingColumns=True)
        .groupBy(*AREA_KEY)
        .agg(
            F.count("price").alias("listing_count"),
            F.count("sale_price").alias("sales_count"),
            *(
                F.sum(F.col(column).cast("double")).alias(name)
                for name, column in sum_columns.items()
            ),
        )
    )


def combined_aggregates() -> list[Column]:
    """Return expressions that roll up `area_totals` into counts and averages of the underlying listings and sales."""
    listing_count = F.sum("listing_count")
    sales_count = F.sum("sales_count")
    return [
        F.zeroifnull(listing_count).alias("listing_count"),
        F.zeroifnull(sales_count).alias("sales_count"),
        F.try_divide(F.sum("rent_total"), listing_count).alias("avg_rental_price"),
        F.try_divide(F.sum("sale_total"), sales_count).alias("avg_sale_price"),
        F.try_divide(F.sum("open_night_total"), listing_count).alias(
            "avg_availability"
        ),
    ]
