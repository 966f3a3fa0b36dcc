"""Tests for the column functions with ANSI mode on and off. The malformed inputs are synthetic."""

import statistics
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.functions import arrays, calendar, conversions, metrics, places


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper that asserts a column function maps each key of a dict to its value."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_mapping(column_fn, expected, input_type="string"):
        df = spark.createDataFrame([(key,) for key in expected], f"input {input_type}")
        assert dict(df.select("input", column_fn(F.col("input"))).collect()) == expected

    return assert_mapping


@pytest.fixture
def check_conversion(check):
    """Adapt `check` for conversion functions, which take a column name instead of a Column."""
    return lambda convert, expected: check(lambda _: convert("input"), expected)


def test_integer_parsing_truncates_toward_zero_within_int32_range(check_conversion):
    valid = {
        "12": 12,
        " +012.90\t": 12,
        "-0.9": 0,
        "-3.5": -3,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    long_inputs = {"0" * 60 + "7": 7, "20." + "9" * 60: 20, "9" * 60: None}
    invalid = [
        None,
        "",
        " -  ",
        "$120",
        "1,200",
        "1e3",
        "5.",
        ".5",
        "1.0.0",
        "1 2",
        "NaN",
        "٣",
        "2147483648",
    ]
    check_conversion(
        conversions.whole_number, valid | long_inputs | dict.fromkeys(invalid)
    )


def test_float_parsing_accepts_only_plain_decimals(check_conversion):
    valid = {" 40.5 ": 40.5, "-73": -73.0, "40.81": float(np.float32("40.81"))}
    check_conversion(
        conversions.real_number,
        valid | dict.fromkeys([None, "40,5", "Infinity", "1e1", "5f", "0x10"]),
    )


def test_has_fraction_requires_nonzero_fractional_part(check_conversion):
    check_conversion(
        conversions.has_fraction,
        {"99.9": True, "1.001": True, "99.00": False, "99": False},
    )


def test_sale_date_requires_valid_iso_date_prefix(check_conversion):
    valid = ["2020-02-29", " 2020-02-29 ", "2020-02-29 00:00:00", "2020-02-29Tjunk"]
    invalid = [
        None,
        "",
        "2021-02-29",
        "02/29/2020",
        "2020-2-29",
        "2020",
        "2020-02-290",
        "0000-01-01",
    ]
    check_conversion(
        conversions.leading_date,
        dict.fromkeys(valid, date(2020, 2, 29)) | dict.fromkeys(invalid),
    )


def test_weather_date_requires_exact_timestamp_format(check_conversion):
    invalid = [
        "lat",
        "2022-03-13",
        "2022-03-13 02:30:00",
        "2022-03-13T24:00:00",
        "2022-03-13T02:30:00\n",
    ]
    valid = {"2022-03-13T02:30:00": date(2022, 3, 13)}
    check_conversion(conversions.day_of_timestamp, valid | dict.fromkeys(invalid))


def test_maps_borough_codes_to_names(check):
    names_by_code = {
        1: "Manhattan",
        2: "Bronx",
        3: "Brooklyn",
        4: "Queens",
        5: "Staten Island",
    }
    check(
        places.borough_name,
        names_by_code | dict.fromkeys([0, 9, -1, None], "Unknown"),
        "int",
    )


def test_place_name_trims_spaces_uppercases_and_preserves_accents(check):
    check(
        places.place_name,
        {" élan ": "ÉLAN", "Straße": "STRASSE", "\tx": "\tX", " ": "", None: None},
    )


def test_maps_months_to_seasons(check):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    check(calendar.season, dict(enumerate(seasons, 1)), "int")


def test_yield_band_boundaries(check):
    bands = {
        2.99: "low",
        2.9999999: "moderate",
        4.99: "moderate",
        5.0: "good",
        7.0000001: "good",
        7.01: "high",
    }
    check(metrics.yield_band, bands | {None: None}, "double")


def test_revenue_rounds_exact_half_cent_up(check):
    # In binary floating point 21.15 * 33 * 0.7 falls just short of 488.565.
    def compute_revenue(price):
        return metrics.annual_revenue(
            metrics.round_to_cents(price), metrics.round_to_cents(F.lit(33.0)), 0.7
        )

    check(compute_revenue, {21.15: Decimal("488.57")}, "double")


def test_rental_yield_is_null_for_zero_price(check):
    check(
        lambda price: metrics.rental_yield(F.lit(100), price),
        {0.0: None, 25550.0: 100.0},
        "double",
    )


def test_array_statistics(spark):
    numbers = [1.0, 2.0, 2.0, 7.5, 40.0]
    column = F.lit(numbers)
    result_df = spark.range(1).select(
        arrays.array_mean(column),
        arrays.array_stddev(column),
        arrays.array_percentile(column, 0.95),
    )
    expected = (
        statistics.mean(numbers),
        statistics.stdev(numbers),
        np.percentile(numbers, 95),
    )
    assert tuple(result_df.first()) == pytest.approx(expected)
