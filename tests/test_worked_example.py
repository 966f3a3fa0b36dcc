"""End-to-end tests from raw rows to rankings, using a small synthetic dataset with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rentlake.analytics import rankings
from rentlake.functions.places import AREA_KEY, with_listing_area, with_sale_area
from rentlake.plans import gold, inputs, silver
from rentlake.plans.rules import TemperatureLimits
from rentlake.quality import quarantine
from tests.comparing import assert_rows_equal
from tests.making import listing, make_raw_df, reading, sale

LISTING_FIELDS = [
    "id",
    "neighbourhood_group",
    "neighbourhood",
    "price",
    "number_of_reviews",
    "availability_365",
]
LISTINGS = [
    (1, "Manhattan", "Harlem", "150", "30", "200"),
    (1, "Manhattan", "Harlem", "150", "30", "200"),
    (2, "Manhattan", "Harlem", "100", "10", "100"),
    (3, "Brooklyn", "Bushwick", "80", "5", "365"),
    (4, "Brooklyn", "Bushwick", "20", "5", "365"),
    (5, "Queens", "Astoria", None, "4", "300"),
    (6, "Queens", "Astoria", "90", "0", "300"),
    (7, "Queens", "Astoria", "90", "4", "30"),
    (8, "Queens", "Astoria", "$120", "4", "300"),
    (9, "Queens", "Astoria", "21", "1", "31"),
    (10, None, "Astoria", "90", "4", "300"),
    (11, "Queens", "Astoria", "90", "4", "366"),
    (12, "Queens", "Astoria", "99.9", "2", "50"),
]
SALE_FIELDS = [
    "borough",
    "neighborhood",
    "address",
    "gross_square_feet",
    "year_built",
    "sale_price",
    "sale_date",
]
SALES = [
    ("1", "Harlem", "1 A ST", "2000", "1900", "1000000", "2022-01-11"),
    ("1", "harlem", "2 A ST", "1500", "1950", "2000000", "2022-01-12"),
    ("3", "BUSHWICK", "3 B ST", "900", "1930", "750000", "2022-01-05"),
    ("3", "BUSHWICK", "4 B ST", "900", "1930", " -  ", "2022-01-05"),
    ("4", "ASTORIA", "5 C ST", "600", "1920", "10000", "2022-01-06"),
    ("4", "ASTORIA", "6 C ST", "0", "1920", "400000", "2022-01-06"),
    ("4", "ASTORIA", "7 C ST", "600", "1800", "10001", "2022-01-12"),
    ("9", "NOWHERE", "8 D ST", "600", "1920", "500000", "2022-01-06"),
    (None, "NOBORO", "9 D ST", "600", "1920", "500000", "2022-01-06"),
    ("2", "MELROSE", "1 E ST", "600", "1799", "500000", "2022-01-06"),
    ("2", "MELROSE", "2 E ST", "600", "1920", "2210000000", "2022-01-06"),
    ("2", "MELROSE", "3 E ST", "600", "2999", "500000", "2022-01-06"),
    ("1", "Harlem", "1 A ST", "2000", "1900", "1000000", "2022-01-11"),
]
WEATHER_METADATA_FIELDS = [
    "lat",
    "lon",
    "asl",
    "variable",
    "unit",
    "level",
    "resolution",
    "aggregation",
    "timestamp",
]


@pytest.fixture(scope="module")
def raw_listings(spark):
    rows = [listing(**dict(zip(LISTING_FIELDS, values))) for values in LISTINGS]
    return make_raw_df(spark, "listings", [*rows, listing(id=13, minimum_nights="0")])


@pytest.fixture(scope="module")
def raw_sales(spark):
    rows = [
        sale(row_index=index, **dict(zip(SALE_FIELDS, values)))
        for index, values in enumerate(SALES)
    ]
    return make_raw_df(
        spark, "property_sales", [*rows, sale(address="4 E ST", land_square_feet="0")]
    )


@pytest.fixture(scope="module")
def raw_weather(spark):
    return make_raw_df(
        spark,
        "weather_sheet",
        [
            *(reading(location=label) for label in WEATHER_METADATA_FIELDS),
            *(reading(f"2022-01-0{day}", "5.5", "1.5", "3.5") for day in range(1, 10)),
            reading("2022-01-10", "-1.0", "-5.0", "-3.0"),
            reading("2022-01-11", "6.0", "-2.0", "2.5"),
            reading("2022-01-12", "8.0", "0.0", "4.5"),
        ],
    )


@pytest.fixture(scope="module")
def listings(raw_listings):
    return silver.clean_listings(raw_listings)


@pytest.fixture(scope="module")
def sales(raw_sales):
    return silver.clean_sales(raw_sales)


@pytest.fixture(scope="module")
def opportunities(listings, sales):
    return gold.investment_opportunities(
        gold.neighborhood_stats(listings), gold.property_stats(sales)
    )


def round_columns(*names):
    return [F.round(name, 4) for name in names]


def test_clean_listings(listings):
    assert_rows_equal(
        listings.select("id", "price"), [(1, 150), (2, 100), (3, 80), (9, 21), (12, 99)]
    )
    assert {row.reviews_per_month for row in listings.collect()} == {1}


def test_rejected_listings_report_failed_columns(raw_listings):
    reasons = dict(
        quarantine.rejected_listings(raw_listings)
        .select("id", "failed_columns")
        .collect()
    )
    assert reasons == {
        **dict.fromkeys([4, 5, 8], "price"),
        **dict.fromkeys([7, 11], "availability_365"),
        6: "number_of_reviews",
        10: "neighbourhood_group",
        13: "minimum_nights",
    }


def test_clean_sales_retains_duplicate_submissions(sales, raw_sales):
    assert_rows_equal(
        sales.select("address", "neighborhood", "borough_name"),
        [
            ("1 A ST", "HARLEM", "Manhattan"),
            ("1 A ST", "HARLEM", "Manhattan"),
            ("2 A ST", "HARLEM", "Manhattan"),
            ("3 B ST", "BUSHWICK", "Brooklyn"),
            ("7 C ST", "ASTORIA", "Queens"),
            ("8 D ST", "NOWHERE", "Unknown"),
        ],
    )
    assert sorted(
        row.submissions
        for row in quarantine.deduplicate_resubmitted_sales(raw_sales).collect()
    ) == [1, 1, 1, 1, 2]


def test_clean_sales_respects_as_of_year(raw_sales):
    assert silver.clean_sales(raw_sales, as_of_year=2999).count() == 7
    assert silver.clean_sales(raw_sales, as_of_year=1900).count() == 3


def test_clean_weather_filters_by_value_with_optional_legacy_row_skip(raw_weather):
    assert {row.date.day for row in silver.clean_weather(raw_weather).collect()} == set(
        range(1, 13)
    ) - {10}
    assert (
        silver.clean_weather(raw_weather, TemperatureLimits(lowest_maximum=-20)).count()
        == 12
    )
    assert_rows_equal(
        silver.clean_weather(silver.drop_leading_rows(raw_weather)),
        [
            (date(2022, 1, 11), 6.0, -2.0, 2.5, "Winter"),
            (date(2022, 1, 12), 8.0, 0.0, 4.5, "Winter"),
        ],
    )


def test_clean_weather_validates_temperature_bounds_and_ordering(spark):
    valid_rows = [("49.5", "-19.5", "0"), ("0.5", "0.5", "0.5")]
    out_of_range = [("50", "0", "1"), ("0", "-5", "-1"), ("5", "-20", "0")]
    invalid_rows = [*out_of_range, ("5", "1", "0"), ("5", "1", "6"), ("5", "1", None)]
    raw_df = make_raw_df(
        spark,
        "weather_sheet",
        [reading("2022-01-01", *values) for values in valid_rows + invalid_rows],
    )
    assert_rows_equal(
        silver.clean_weather(raw_df).drop("date", "season"),
        [tuple(map(float, values)) for values in valid_rows],
    )


def test_borough_revenue(listings, sales):
    assert_rows_equal(
        gold.property_revenue(listings, sales),
        [
            ("Brooklyn", 750000.0, 23360.0, 3.11),
            ("Manhattan", 1333333.33, 15000.0, 1.13),
            ("Queens", 10001.0, 1944.0, 19.44),
        ],
    )
    assert {
        row.roi
        for row in gold.property_revenue(listings, sales, occupancy=0.7).collect()
    } == {2.73, 0.98, 17.01}


def test_investment_metrics(opportunities):
    metrics = round_columns(
        "rental_yield", "price_to_rent_ratio", "occupancy_rate", "investment_score"
    )
    assert_rows_equal(
        rankings.get_top_areas_by_score(opportunities).select(
            "position", "neighborhood", *metrics
        ),
        [
            (1, "ASTORIA", 153.2847, 13.8903, 88.9041, 204.936),
            (2, "HARLEM", 2.3953, 888.8889, 58.9041, 31.9599),
            (3, "BUSHWICK", 2.7253, 781.25, 0.0, 2.8533),
        ],
    )


def test_tied_properties_share_a_rank_and_leave_a_gap(sales, opportunities):
    assert_rows_equal(
        rankings.ranked_properties(sales, opportunities).select(
            "address", *round_columns("property_score"), "rank"
        ),
        [
            ("7 C ST", 204.936, 1),
            ("1 A ST", 6.9599, 1),
            ("1 A ST", 6.9599, 1),
            ("3 B ST", 2.8533, 1),
            ("2 A ST", -18.0401, 3),
        ],
    )


def test_top_listings_retains_all_listing_and_opportunity_columns(
    listings, opportunities
):
    top_listings = gold.top_listings(listings, opportunities)
    assert set(top_listings.columns) >= {*listings.columns, *opportunities.columns}
    expected_scores = [
        (12, 132.9367),
        (9, 132.8367),
        (1, 14.8474),
        (2, 12.8474),
        (3, 3.2253),
    ]
    assert (
        top_listings.select("id", *round_columns("listing_score")).collect()
        == expected_scores
    )


def test_same_name_neighborhoods_rank_together_unless_partitioned_by_borough(spark):
    listing_rows = [
        listing(neighbourhood_group="Manhattan"),
        listing(neighbourhood_group="Bronx", price="900"),
    ]
    sale_rows = [
        sale(borough=code, sale_price=str(10**6 + 3**exponent))
        for code in "12"
        for exponent in range(5)
    ]
    sales = silver.clean_sales(make_raw_df(spark, "property_sales", sale_rows))
    neighborhood_stats = gold.neighborhood_stats(
        silver.clean_listings(make_raw_df(spark, "listings", listing_rows))
    )
    opportunities = gold.investment_opportunities(
        neighborhood_stats, gold.property_stats(sales)
    )
    assert [
        row.borough_name for row in gold.top_properties(sales, opportunities).collect()
    ] == ["Bronx"] * 3
    assert gold.top_properties(sales, opportunities, by_borough=True).count() == 6


def test_seasonal_trends_with_and_without_legacy_row_skip(listings, sales, raw_weather):
    neighborhood_stats = gold.neighborhood_stats(listings)
    weather = silver.clean_weather(raw_weather)
    assert_rows_equal(
        gold.seasonal_trends(neighborhood_stats, sales, weather),
        [("Winter", 1, 950 / 9, 3.5, 9)],
    )
    legacy_weather = silver.clean_weather(silver.drop_leading_rows(raw_weather))
    assert_rows_equal(
        gold.seasonal_trends(neighborhood_stats, sales, legacy_weather),
        [("Winter", 1, 108.75, 3.5, 8)],
    )


def test_preaggregated_rentals_match_row_level_join(spark, awkward_dir):
    (listings, sales), weather = inputs.listings_and_sales(
        spark, awkward_dir
    ), inputs.clean_weather(spark, awkward_dir)
    joined_df = with_listing_area(listings).join(with_sale_area(sales), AREA_KEY)
    neighborhood_stats = gold.neighborhood_stats(listings)
    assert_rows_equal(
        gold.rentals(neighborhood_stats, sales),
        joined_df.groupBy(*AREA_KEY, "sale_date", "building_class_category").agg(
            F.count("*"), F.avg("price"), F.avg("sale_price")
        ),
    )
    assert_rows_equal(
        gold.seasonal_trends(neighborhood_stats, sales, weather),
        joined_df.join(weather, F.col("date") == F.col("sale_date"))
        .groupBy("season", F.month("date"))
        .agg(F.avg("price"), F.avg("mean_temperature"), F.count("*")),
    )
