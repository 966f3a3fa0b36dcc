"""Shared definitions of the investment metrics.

The score expressions reference columns of the investment opportunities table by name.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365

# Assumed occupancy: a fraction of all nights for area yield, and of available nights for borough revenue.
AREA_OCCUPANCY = 0.7
BOROUGH_OCCUPANCY = 0.8

# Lower bounds of the yield bands, in percent: inclusive for moderate and good, exclusive for high.
MODERATE_YIELD, GOOD_YIELD, HIGH_YIELD = 3, 5, 7

_MONEY_TYPE = "decimal(15,2)"


def round_for_ranking(score: Column | str) -> Column:
    """Round a score before ranking so that floating-point noise does not break ties."""
    return F.round(score, 6)


def round_to_cents(amount: Column) -> Column:
    """Round half up to two places and cast to decimal so that downstream rounding is also exact."""
    return F.round(amount, 2).cast(_MONEY_TYPE)


def annual_revenue(
    nightly_price: Column, available_nights: Column, occupancy: Column | float
) -> Column:
    """Compute a listing's annual revenue at the given occupancy of its available nights, rounded to cents."""
    occupancy_col = (
        occupancy if isinstance(occupancy, Column) else F.lit(Decimal(str(occupancy)))
    )
    return round_to_cents(
        nightly_price * available_nights * occupancy_col.cast("decimal(5,4)")
    )


def return_on_investment(revenue: Column, property_price: Column) -> Column:
    """Compute annual revenue as a percentage of the purchase price, rounded to two decimals."""
    return round_to_cents(F.try_divide(revenue * 100, property_price))


def rental_yield(
    nightly_price: Column, sale_price: Column, occupancy: float = AREA_OCCUPANCY
) -> Column:
    """Compute annual rent at the assumed occupancy as a percentage of the sale price."""
    return (
        F.try_divide(
            nightly_price.cast("double") * DAYS_PER_YEAR * occupancy, sale_price
        )
        * 100
    )


def average_yield(occupancy: float = AREA_OCCUPANCY) -> Column:
    """Compute the rental yield from `avg_rental_price` and `avg_sale_price`."""
    return rental_yield(F.col("avg_rental_price"), F.col("avg_sale_price"), occupancy)


def price_to_rent_ratio(sale_price: Column, nightly_price: Column) -> Column:
    """Divide sale price by 12 nightly rents. Use only to compare areas: the standard ratio uses monthly rent."""
    return F.try_divide(sale_price, nightly_price * 12)


def occupancy_rate(available_nights: Column) -> Column:
    """Compute the percentage of the year for which a listing is unavailable to book."""
    return (DAYS_PER_YEAR - available_nights) / DAYS_PER_YEAR * 100


def percent_above(value: Column, baseline: Column) -> Column:
    """Compute the percentage difference from a baseline, negative for values below it."""
    return F.try_divide(value - baseline, baseline) * 100


def investment_score() -> Column:
    """Score an area, rewarding high yield, a low price-to-rent ratio and high occupancy."""
    affordability = F.try_divide(F.lit(100), F.col("price_to_rent_ratio"))
    return F.col("rental_yield") + affordability + F.col("occupancy_rate") / 2


def property_score_columns() -> dict[str, Column]:
    """Return a sale's percentage deviation from the area mean price, and the area score minus its magnitude."""
    price_diff_pct = percent_above(F.col("sale_price"), F.col("avg_sale_price"))
    return {
        "price_difference_percentage": price_diff_pct,
        "property_score": investment_score() - F.abs(price_diff_pct),
    }


def listing_score_columns() -> dict[str, Column]:
    """Return a listing's percentage deviation from the area mean price, and a score that also rewards reviews."""
    price_diff_pct = percent_above(F.col("price"), F.col("avg_rental_price"))
    base_score = (
        F.col("rental_yield")
        + F.col("occupancy_rate") / 2
        + F.col("number_of_reviews") / 10
    )
    return {
        "price_difference_percentage": price_diff_pct,
        "listing_score": base_score - F.abs(price_diff_pct),
    }


def yield_band(yield_percent: Column) -> Column:
    """Classify a yield as low, moderate, good or high."""
    rounded_yield = round_for_ranking(yield_percent)
    return (
        F.when(rounded_yield < MODERATE_YIELD, "low")
        .when(rounded_yield < GOOD_YIELD, "moderate")
        .when(rounded_yield <= HIGH_YIELD, "good")
        .when(rounded_yield > HIGH_YIELD, "high")
    )
