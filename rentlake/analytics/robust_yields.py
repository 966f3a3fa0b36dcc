"""Yield statistics from each area's price distribution: medians and bootstrap confidence intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.arrays import array_percentile, array_stddev
from rentlake.functions.metrics import rental_yield
from rentlake.functions.places import AREA_KEY, with_listing_area, with_sale_area
from rentlake.operators.bootstrap import bootstrap_means
from rentlake.operators.quantiles import compute_medians

_AREA_AND_SOURCE = [*AREA_KEY, "is_listing"]


def count_prices(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Count occurrences of each nightly and sale `price` per area, excluding null neighbourhoods.

    Materialize the result before passing it to the functions below.
    """
    nightly_prices = with_listing_area(listings).select(
        *AREA_KEY, F.lit(True).alias("is_listing"), "price"
    )
    prices = nightly_prices.union(
        with_sale_area(sales).select(*AREA_KEY, F.lit(False), "sale_price")
    )
    return (
        prices.filter(F.col("neighborhood").isNotNull())
        .groupBy(*_AREA_AND_SOURCE, "price")
        .count()
    )


def compute_median_yields(price_counts: DataFrame) -> DataFrame:
    """Compute each area's yield from exact median prices, alongside the mean-based yield."""
    median_rent, median_price = map(F.max, _split_by_source(F.col("median")))
    median_yields = (
        compute_medians(price_counts, _AREA_AND_SOURCE, "price")
        .groupBy(*AREA_KEY)
        .agg(
            median_rent.alias("median_rental_price"),
            median_price.alias("median_sale_price"),
            rental_yield(median_rent, median_price).alias("median_yield"),
        )
    )
    mean_yields = _compute_mean_yields(price_counts).select(
        *AREA_KEY, F.col("rental_yield").alias("mean_yield")
    )
    return median_yields.join(mean_yields, AREA_KEY).withColumnRenamed(
        "neighborhood", "neighbourhood"
    )


def bootstrap_yields(
    price_counts: DataFrame, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute each area's yield with a bootstrap standard error and 90% confidence interval.

    Listings and sales are resampled independently. The standard error and interval are null for areas
    with only one listing or one sale.
    """
    mean_rents, mean_prices = (
        F.first(means, ignorenulls=True) for means in _split_by_source(F.col("means"))
    )
    resampled = (
        bootstrap_means(price_counts, _AREA_AND_SOURCE, "price", num_resamples, seed)
        .groupBy(*AREA_KEY)
        .agg(
            F.sort_array(
                F.zip_with(
                    mean_rents,
                    mean_prices,
                    lambda rent, price: rental_yield(rent, price),
                )
            ).alias("yields")
        )
    )
    yields = F.when(F.least("listing_count", "sales_count") >= 2, F.col("yields"))
    uncertainty_columns = {
        "std_error": array_stddev(yields),
        "yield_low": array_percentile(yields, 0.05),
        "yield_high": array_percentile(yields, 0.95),
    }
    return (
        _compute_mean_yields(price_counts)
        .join(resampled, AREA_KEY, "left")
        .withColumns(uncertainty_columns)
        .drop("yields")
    )


def _split_by_source(value: Column) -> tuple[Column, Column]:
    """Split `value` into (listing, sale) columns, each null on rows from the other source."""
    return F.when(F.col("is_listing"), value), F.when(~F.col("is_listing"), value)


def _compute_mean_yields(price_counts: DataFrame) -> DataFrame:
    listing_count, sales_count = map(F.sum, _split_by_source(F.col("count")))
    total_rent, total_price = map(
        F.sum, _split_by_source(F.col("count") * F.col("price").cast("double"))
    )
    return (
        price_counts.groupBy(*AREA_KEY)
        .agg(
            listing_count.alias("listing_count"),
            sales_count.alias("sales_count"),
            rental_yield(total_rent / listing_count, total_price / sales_count).alias(
                "rental_yield"
            ),
        )
        .filter(F.col("rental_yield").isNotNull())
    )
