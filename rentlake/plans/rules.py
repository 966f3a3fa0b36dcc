"""Type conversions and validation rules shared by cleaning, quarantine, reconciliation and streaming."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.conversions import (
    day_of_timestamp,
    leading_date,
    real_number,
    whole_number,
    integer_part,
    is_in_range,
)

Conversions = Mapping[str, Callable[[str], Column]]

# Latest valid construction year. It is a parameter rather than the system date so that reruns are reproducible.
AS_OF_YEAR = 2026
EARLIEST_YEAR_BUILT = 1800

# Prices at or below these thresholds are placeholders or nominal amounts.
NOMINAL_NIGHTLY_PRICE = 20
NOMINAL_SALE_PRICE = 10_000

LISTING_CONVERSIONS: Conversions = {
    "price": whole_number,
    "minimum_nights": whole_number,
    "number_of_reviews": whole_number,
    "reviews_per_month": whole_number,
    "availability_365": whole_number,
    "latitude": real_number,
    "longitude": real_number,
}
SALE_CONVERSIONS: Conversions = {
    "borough": whole_number,
    "land_square_feet": whole_number,
    "gross_square_feet": whole_number,
    "year_built": whole_number,
    "sale_price": whole_number,
    "sale_date": leading_date,
}
WEATHER_CONVERSIONS: Conversions = {
    "location": day_of_timestamp,
    "city1": real_number,
    "city2": real_number,
    "city3": real_number,
}


@dataclass(frozen=True)
class TemperatureLimits:
    """Exclusive bounds for valid daily temperatures in Celsius. The defaults drop days that never exceed freezing."""

    lowest_maximum: float = 0
    highest_maximum: float = 50
    lowest_minimum: float = -20


@dataclass(frozen=True)
class Rules:
    """Cast expressions and validation checks for one raw table, both keyed by raw column name."""

    typed: dict[str, Column]
    checks: dict[str, Column]
    tested_numbers: Sequence[str] = ()

    def typed_if_accepted(self) -> dict[str, Column]:
        """Return `typed` without the redundant regex check on `tested_numbers`. Use only on validated rows."""
        return self.typed | {name: integer_part(name) for name in self.tested_numbers}

    def accepts(self) -> Column:
        """Return a predicate that is true if a row passes every check, and false or null otherwise."""
        return reduce(and_, self.checks.values())

    def rejects(self) -> Column:
        """Return the null-safe negation of `accepts`."""
        return ~self.accepts().eqNullSafe(True)

    def fails(self, column: str) -> Column:
        """Return a predicate for rows that fail the check on `column`. Null and unparseable values fail."""
        return ~self.checks[column].eqNullSafe(True)


def listing_rules() -> Rules:
    """Build listing rules requiring a borough, a non-nominal price, a minimum stay, a review and 31+ available days."""
    casts = _apply_conversions(LISTING_CONVERSIONS)
    range_checks = {
        "price": casts["price"] > NOMINAL_NIGHTLY_PRICE,
        "minimum_nights": casts["minimum_nights"] >= 1,
        "number_of_reviews": casts["number_of_reviews"] > 0,
        "availability_365": is_in_range(casts["availability_365"], 31, 365),
    }
    return Rules(
        casts,
        {"neighbourhood_group": F.isnotnull("neighbourhood_group")} | range_checks,
        list(range_checks),
    )


def sale_rules(as_of_year: int = AS_OF_YEAR) -> Rules:
    """Build sale rules requiring a borough code, a non-nominal price, positive square footage and a valid year built."""
    casts = _apply_conversions(SALE_CONVERSIONS)
    range_checks = {
        "sale_price": casts["sale_price"] > NOMINAL_SALE_PRICE,
        "gross_square_feet": casts["gross_square_feet"] > 0,
        "land_square_feet": casts["land_square_feet"] > 0,
        "year_built": is_in_range(casts["year_built"], EARLIEST_YEAR_BUILT, as_of_year),
    }
    return Rules(
        casts, {"borough": F.isnotnull("borough")} | range_checks, list(range_checks)
    )


def weather_rules(limits: TemperatureLimits = TemperatureLimits()) -> Rules:
    """Build weather rules requiring a valid date, temperatures within `limits` and min <= mean <= max."""
    casts = _apply_conversions(WEATHER_CONVERSIONS)
    date, max_temp, min_temp, mean_temp = casts.values()
    checks = {
        "location": date.isNotNull(),
        "city1": (max_temp > limits.lowest_maximum)
        & (max_temp < limits.highest_maximum),
        "city2": min_temp > limits.lowest_minimum,
        "city3": mean_temp.between(min_temp, max_temp),
    }
    return Rules(casts, checks)


def _apply_conversions(conversions: Conversions) -> dict[str, Column]:
    return {name: convert(name) for name, convert in conversions.items()}
