"""Report tests on small synthetic datasets with hand-calculated expected values.

A listing at 100 a night earns 25,550 a year, so its yield against a sale price of 1,000,000 is 2.555%.
"""

from datetime import date, datetime

import pytest

from rentlake.cli import discover_queries
from tests.comparing import assert_rows_equal
from tests.making import (
    NEW_YEAR,
    make_landed_file,
    listing,
    reading,
    sale,
    update,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def january(day):
    return date(2022, 1, day)


def make_sales_on_dates(*days, **overrides):
    return [
        sale(row_index=n, sale_date=day and str(day), **overrides)
        for n, day in enumerate(days)
    ]


def test_property_types_count_joined_pairs_for_top_ten_neighborhoods_matched_by_name(
    run,
):
    high_demand_listings = [
        listing(id=n, neighbourhood=name) for name in "ABCDEFGHIJK" for n in (1, 2)
    ]
    sales = [sale(neighborhood=name) for name in "AJK"] + [
        sale(neighborhood="A", borough="2"),
        sale(neighborhood=None),
    ]
    sales += [
        sale(neighborhood=" a", building_class_category=category)
        for category in (None, "07 RENTALS ")
    ]
    listings = [
        *high_demand_listings,
        listing(neighbourhood="a", neighbourhood_group="Bronx"),
        listing(neighbourhood=None),
    ]
    assert_rows_equal(
        run("property_types_in_high_demand", listings=listings, property_sales=sales),
        [
            ("A", "07 RENTALS", 3),
            ("A", "07 RENTALS ", 2),
            ("A", None, 2),
            ("J", "07 RENTALS", 2),
        ],
    )


def test_tied_months_are_ordered_by_season_name_and_then_month(run):
    days = [date(2022, month, 1) for month in (1, 3, 4, 7, 7, 10)]
    sales = make_sales_on_dates(*days, date(2022, 12, 1), None)
    readings = map(reading, days)
    result_df = run(
        "peak_and_off_season_months",
        listings=[listing()],
        property_sales=sales,
        weather_sheet=readings,
    )
    assert_rows_equal(
        result_df,
        [
            ("Summer", 7, 100.0, 2.5, 2, 1, False),
            ("Autumn", 10, 100.0, 2.5, 1, 2, True),
            ("Spring", 3, 100.0, 2.5, 1, 3, True),
            ("Spring", 4, 100.0, 2.5, 1, 4, True),
            ("Winter", 1, 100.0, 2.5, 1, 5, False),
        ],
    )


def test_occupancy_ties_are_broken_by_listing_count_and_then_name(run):
    listings = [
        listing(neighbourhood=name, availability_365="365") for name in "ABCDEFGHIY"
    ]
    listings += [listing(id=2, neighbourhood="Y", availability_365="365")]
    listings += [
        listing(neighbourhood=name, availability_365="73")
        for name in ("Z", "unsold", None)
    ]
    sales = [sale(neighborhood=name) for name in [*"ABCDEFGHIYZ", None]]
    assert_rows_equal(
        run("best_areas_by_occupancy", listings=listings, property_sales=sales).select(
            "position", "neighborhood", "occupancy_rate", "listing_count"
        ),
        [
            (1, "Z", 80.0, 1),
            (2, "Y", 0.0, 2),
            *((position, name, 0.0, 1) for position, name in enumerate("ABCDEFGH", 3)),
        ],
    )


def test_weather_trends_count_distinct_days_and_aggregate_all_readings(run):
    readings = [
        reading(mean="1"),
        reading(mean="2", high="9"),
        reading("2023-01-05", mean="6", low="-7"),
    ]
    assert_rows_equal(
        run(
            "gold_weather_trends",
            weather_sheet=[*readings, reading("2023-02-05", high="0", mean="0")],
        ),
        [
            (2022, 1, "Winter", 1, 1.5, 9.0, -2.0, 3.0),
            (2023, 1, "Winter", 1, 6.0, 6.0, -7.0, 3.0),
        ],
    )


def test_weather_gaps_are_limited_to_the_sales_date_range(run):
    readings = [
        reading(january(4)),
        reading(january(5), high="-1"),
        reading(january(7)),
        reading(january(20)),
    ]
    assert_rows_equal(
        run(
            "weather_gaps",
            property_sales=make_sales_on_dates(
                january(2), january(2), january(8), None
            ),
            weather_sheet=readings,
        ),
        [
            (january(2), january(3), 2, 2, 2_000_000),
            (january(5), january(6), 2, 0, 0),
            (january(8), january(8), 1, 1, 1_000_000),
        ],
    )


def test_weather_as_of_join_has_unbounded_lookback(run):
    readings = [
        reading(january(5), mean="1"),
        reading(january(5), mean="2"),
        reading("2023-01-06"),
    ]
    sales = make_sales_on_dates(None, january(4), january(5), date(2023, 1, 5))
    assert_rows_equal(
        run(
            "sales_with_latest_weather", property_sales=sales, weather_sheet=readings
        ).drop("borough_name", "address"),
        [
            (1_000_000, None, None, None, None),
            (1_000_000, january(4), None, None, None),
            (1_000_000, january(5), january(5), 1.5, 0),
            (1_000_000, date(2023, 1, 5), january(5), 1.5, 365),
        ],
    )


def test_temperature_bands_round_down_and_count_days_without_sales(run):
    means = [(1, "-0.1"), (2, "4"), (2, "6"), (3, "5.5"), (4, "0")]
    sales = make_sales_on_dates(
        january(1), january(2), january(9), None
    ) + make_sales_on_dates(january(2), january(3), borough="2")
    readings = [reading(january(day), mean=mean) for day, mean in means]
    assert_rows_equal(
        run("sales_by_temperature_band", property_sales=sales, weather_sheet=readings),
        [
            ("Manhattan", -5, 1, 1, 1.0, 1e6),
            ("Manhattan", 5, 2, 1, 0.5, 1e6),
            ("Bronx", 5, 2, 2, 1.0, 1e6),
        ],
    )


def test_host_concentration_deduplicates_listings_and_tracks_hosts_across_areas(run):
    harlem_listings = [
        listing(id=1, host_id=9),
        listing(id=1, host_id=9, price="200"),
        listing(id=2, host_id=5),
    ]
    other_listings = [
        listing(id=3, host_id=5, neighbourhood="Soho"),
        listing(id=4, host_id=None),
    ]
    assert_rows_equal(
        run(
            "host_concentration",
            listings=[
                *harlem_listings,
                *other_listings,
                listing(id=5, host_id=9, neighbourhood=None),
            ],
        ),
        [
            ("HARLEM", "Manhattan", 2, 2, 5, 0.5, 0.5),
            ("SOHO", "Manhattan", 1, 1, 5, 1.0, 1.0),
        ],
    )


def test_hotspots_connect_diagonally_but_not_through_mean_density_cells(run):
    cell_counts = {
        (0, 1): 3,
        (1, 0): 3,
        (2, 0): 2,
        (3, 0): 3,
        (10, 0): 1,
        (20, 0): 1,
        (30, 0): 1,
    }
    listings = [
        listing(
            id=n,
            latitude=f"{41.001 + y / 500:.3f}",
            longitude=f"{-73.999 + x / 500:.3f}",
            price=f"{y + 1}00",
        )
        for (y, x), count in cell_counts.items()
        for n in range(count)
    ]
    assert_rows_equal(
        run(
            "listing_hotspots",
            listings=[*listings, listing(latitude="0.0"), listing(latitude=None)],
        ),
        [(20_500, -36_999, 2, 6, 150.0), (20_503, -37_000, 1, 3, 400.0)],
    )


def test_trailing_yield_window_is_twelve_calendar_months(run):
    prices = {
        "2021-01-31": "100000",
        "2021-12-01": "300000",
        "2022-01-01": "700000",
        None: "900000",
    }
    sales = [sale(sale_date=day, sale_price=price) for day, price in prices.items()]
    sales += [sale(neighborhood="Soho"), sale(neighborhood=None)]
    assert_rows_equal(
        run("trailing_area_yield", listings=[listing()], property_sales=sales).drop(
            "borough_name"
        ),
        [
            ("HARLEM", date(2021, 1, 1), 1, 1, 100_000.0, None, 25.55),
            ("HARLEM", date(2021, 12, 1), 1, 2, 200_000.0, None, 12.775),
            ("HARLEM", january(1), 1, 2, 500_000.0, 400.0, 5.11),
            ("SOHO", january(1), 1, 1, 1e6, None, None),
        ],
    )


def test_rollup_averages_source_rows_rather_than_group_averages(run):
    listings = [listing(id=1), listing(id=2), listing(neighbourhood=None, price="400")]
    assert_rows_equal(
        run(
            "market_rollup",
            listings=listings,
            property_sales=[sale(neighborhood=None), sale(borough="9")],
        ),
        [
            ("area", "Manhattan", "HARLEM", 2, 0, 100.0, None, None),
            ("area", "Manhattan", None, 1, 1, 400.0, 1e6, 10.22),
            ("area", "Unknown", "HARLEM", 0, 1, None, 1e6, None),
            ("borough", "Manhattan", None, 3, 1, 200.0, 1e6, 5.11),
            ("borough", "Unknown", None, 0, 1, None, 1e6, None),
            ("city", None, None, 3, 2, 200.0, 1e6, 5.11),
        ],
    )


def test_occupancy_scenarios_assign_boundary_roi_values_to_the_correct_band(run):
    listings = [
        listing(),
        listing(neighbourhood_group="Bronx"),
        listing(neighbourhood_group="queens"),
    ]
    sales = [
        sale(sale_price="200000"),
        sale(borough="2", sale_price="400000"),
        sale(borough="4"),
    ]
    assert_rows_equal(
        run("roi_occupancy_scenarios", listings=listings, property_sales=sales).filter(
            "occupancy_percent < 90"
        ),
        [
            ("Manhattan", 50, 2e5, 10_000.0, 5.0, "good"),
            ("Manhattan", 60, 2e5, 12_000.0, 6.0, "good"),
            ("Manhattan", 70, 2e5, 14_000.0, 7.0, "good"),
            ("Manhattan", 80, 2e5, 16_000.0, 8.0, "high"),
            ("Bronx", 50, 4e5, 10_000.0, 2.5, "low"),
            ("Bronx", 60, 4e5, 12_000.0, 3.0, "moderate"),
            ("Bronx", 70, 4e5, 14_000.0, 3.5, "moderate"),
            ("Bronx", 80, 4e5, 16_000.0, 4.0, "moderate"),
        ],
    )


def test_yield_covers_all_room_type_and_building_class_pairs_including_nulls(run):
    listings = [
        listing(),
        listing(room_type=None, price="200"),
        listing(neighbourhood=None),
    ]
    sales = [
        sale(),
        sale(row_index=2),
        sale(building_class_category=None, sale_price="500000"),
    ]
    sales += [sale(neighborhood=None)]
    assert_rows_equal(
        run("yield_by_room_and_building_type", listings=listings, property_sales=sales),
        [
            (
                "HARLEM",
                "Manhattan",
                "Private room",
                "07 RENTALS",
                1,
                2,
                100.0,
                1e6,
                2.555,
            ),
            ("HARLEM", "Manhattan", "Private room", None, 1, 1, 100.0, 5e5, 5.11),
            ("HARLEM", "Manhattan", None, "07 RENTALS", 1, 2, 200.0, 1e6, 5.11),
            ("HARLEM", "Manhattan", None, None, 1, 1, 200.0, 5e5, 10.22),
        ],
    )


def test_cast_loss_report_distinguishes_nulls_failed_casts_and_truncation(run):
    listings = [
        listing(price=price)
        for price in (None, "", "$5", "2147483648", "99.9", "99.0", " 7 ", " 7 ")
    ]
    result_df = run(
        "cast_loss_report",
        listings=listings,
        property_sales=make_sales_on_dates("2022-02-30", "01/11/2022", january(1)),
    )
    assert_rows_equal(
        result_df.filter("column_name IN ('price', 'latitude', 'sale_date', 'city1')"),
        [
            ("listings", "price", 1, 3, 4, 1),
            ("listings", "latitude", 0, 0, 8, 0),
            ("property_sales", "sale_date", 0, 2, 1, 0),
            ("weather_sheet", "city1", 0, 0, 0, 0),
        ],
    )


def test_null_neighbourhoods_are_unmatched_and_empty_ones_match(run):
    listings = [
        listing(neighbourhood=name) for name in ("Harlem", None, "", "Soho", " soho")
    ]
    sales = [
        *(sale(neighborhood=name) for name in ("HARLEM", None, " ")),
        sale(borough="2"),
    ]
    assert_rows_equal(
        run("unmatched_neighborhoods", listings=listings, property_sales=sales),
        [
            ("listings", "Manhattan", None, 1, False),
            ("listings", "Manhattan", "SOHO", 2, False),
            ("property_sales", "Manhattan", None, 1, False),
            ("property_sales", "Bronx", "HARLEM", 1, True),
        ],
    )


def test_spelling_groups_are_transitive_within_a_borough(run):
    listings = [
        listing(neighbourhood=name)
        for name in ("Park", "Parks", "Perks", "Prak", "", None)
    ]
    sales = [
        sale(neighborhood="PERKS"),
        sale(neighborhood="PARKS"),
        sale(neighborhood="PARK", borough="2"),
    ]
    assert_rows_equal(
        run("neighborhood_spelling_groups", listings=listings, property_sales=sales),
        [
            ("Manhattan", "PARK", 1, "PARKS", 3),
            ("Manhattan", "PARKS", 2, "PARKS", 3),
            ("Manhattan", "PERKS", 2, "PARKS", 3),
            ("Manhattan", "PRAK", 1, "PRAK", 1),
            ("Bronx", "PARK", 1, "PARK", 1),
        ],
    )


def test_header_map_renames_empty_blank_and_duplicate_headers(run):
    files = [
        make_landed_file("a.csv", "\N{BOM},  , Sale  Price,NOTE,note\n"),
        make_landed_file("b.csv", ""),
        make_landed_file("c.txt", "x\n"),
    ]
    assert_rows_equal(
        run("landing_header_map", landing_files=files).drop("path"),
        [
            (0, None, "_c0", "_c0"),
            (1, "  ", "Unnamed_Column", "unnamed_column"),
            (2, " Sale  Price", "Sale__Price", "sale__price"),
            (3, "NOTE", "NOTE3", "note3"),
            (4, "note", "note4", "note4"),
        ],
    )


def test_schema_inference_picks_the_first_type_that_fits_all_values(run):
    first_row = "-2147483648,2147483648,9223372036854775808,2020-02-29,2020-01-01,2021-02-29,1e3,"
    content = f"a,b,c,d,e,f,g,h\n{first_row},surplus\n +7 ,1,1,,2020-01-01T23:59:59\n"
    assert_rows_equal(
        run(
            "landing_schema_inference",
            landing_files=[make_landed_file("a.csv", content)],
        ).drop("path"),
        [
            (0, "int", 2, 0),
            (1, "bigint", 2, 0),
            (2, "double", 2, 0),
            (3, "date", 1, 1),
            (4, "timestamp", 2, 0),
            (5, "string", 1, 1),
            (6, "string", 1, 1),
            (7, "string", 0, 2),
        ],
    )


def test_comparables_are_one_to_365_days_older(run):
    sales = [
        *make_sales_on_dates(
            "2021-01-01", sale_price="200000", gross_square_feet="1000"
        ),
        *make_sales_on_dates(
            "2021-01-01", sale_price="200000", gross_square_feet="3000"
        ),
        *make_sales_on_dates(january(1), sale_price="300000"),
        *make_sales_on_dates(january(2), None, sale_price="150000"),
        *make_sales_on_dates(january(3), january(4), building_class_category=None),
    ]
    assert_rows_equal(
        run("comparable_sales_valuation", property_sales=sales).drop(
            "borough_name", "address", "sale_price"
        ),
        [
            (january(1), 2, 200_000.0, 50.0),
            (january(2), 1, 300_000.0, -50.0),
            *(
                (day, 0, None, None)
                for day in (
                    date(2021, 1, 1),
                    date(2021, 1, 1),
                    None,
                    january(3),
                    january(4),
                )
            ),
        ],
    )


def test_outliers_are_strictly_outside_iqr_bounds(run):
    prices_per_sqft = [69, 70, 100, 105, 110, 110, 115, 120, 150, 151]
    sales = [
        sale(row_index=n, sale_price=str(2000 * price))
        for n, price in enumerate(prices_per_sqft)
    ]
    result_df = run(
        "sale_price_outliers",
        property_sales=sales + [row | {"neighborhood": None} for row in sales],
    )
    assert_rows_equal(
        result_df.drop("borough_name", "address", "sale_date"),
        [
            ("HARLEM", 138_000, 69.0, 100.0, 120.0, "low"),
            ("HARLEM", 302_000, 151.0, 100.0, 120.0, "high"),
        ],
    )


def test_resent_files_reference_the_earliest_copy_with_ties_broken_by_path(run):
    resent_at = datetime(2026, 2, 1)
    files = [
        make_landed_file("a", "é") | {"modified_at": resent_at},
        make_landed_file("b", "é"),
        make_landed_file("c", "é"),
    ]
    files += [make_landed_file("d", ""), make_landed_file("e", "")]
    assert_rows_equal(
        run(
            "resent_landing_files",
            landing_files=files,
            weather_workbooks=[make_landed_file("f", b"other")],
        ),
        [
            ("landing-zone/a", resent_at, 2, "landing-zone/b", NEW_YEAR),
            ("landing-zone/c", NEW_YEAR, 2, "landing-zone/b", NEW_YEAR),
        ],
    )


def test_delivery_drift_looks_back_exactly_twelve_months(run):
    prices = {
        (2020, 1): ["131071", "0"],
        (2021, 1): ["65536", "131072", "131072", "131072"],
        (2022, 2): ["0"],
    }
    sales = [
        sale(sale_price=price, delivered_at=datetime(*month, 5))
        for month in prices
        for price in prices[month]
    ]
    assert_rows_equal(
        run("sales_delivery_drift", property_sales=sales),
        [
            (date(2020, 1, 1), 2, 0.5, None, None),
            (date(2021, 1, 1), 4, 0.0, 0.5, 0.75),
            (date(2022, 2, 1), 1, 1.0, None, None),
        ],
    )


def test_month_end_supply_uses_latest_updates_and_forward_fills_months_without_changes(
    run,
):
    hours_to_march = (31 + 28) * 24
    updates = [
        update(2, 1, price="300"),
        update(1, 1, price="900"),
        update(3, hours_to_march, id=2, neighbourhood=None),
    ]
    updates += [
        update(4, hours_to_march, change_type="delete"),
        update(5, hours_to_march, id=3, price="5"),
    ]
    assert_rows_equal(
        run(
            "monthly_listing_supply",
            listings=[listing(id=1), listing(id=2)],
            listing_updates=updates,
        ),
        [
            (date(2026, 1, 1), "HARLEM", "Manhattan", 2, 200.0),
            (date(2026, 2, 1), "HARLEM", "Manhattan", 2, 200.0),
            (date(2026, 3, 1), None, "Manhattan", 1, 100.0),
        ],
    )


def test_inventory_counts_files_in_every_ancestor_folder(run):
    files = [
        make_landed_file("", content) | {"path": path}
        for path, content in {"a/b/c": "é", "a//d": "", "/e": "x"}.items()
    ]
    assert_rows_equal(
        run("landing_folder_inventory", landing_files=files).drop("last_modified_at"),
        [
            ("", 0, 3, 1, 3, 2),
            ("a", 1, 2, 1, 2, 2),
            ("a/", 2, 1, 1, 0, 0),
            ("a/b", 2, 1, 0, 2, 2),
        ],
    )


def test_column_profile_treats_values_as_strings(run):
    listings = [
        listing(id=n % 2 + 9, name=name)
        for n, name in enumerate([None, None, None, "", " ", "é🌿"])
    ]
    result_df = run("raw_column_profile", listings=listings, property_sales=[sale()])
    assert_rows_equal(
        result_df.filter("column_name IN ('id', 'name', 'delivered_at', 'city1')").drop(
            "table_name"
        ),
        [
            ("id", 6, 0, 0, 2, "10", 3, 2),
            ("name", 6, 3, 2, 3, "", 1, 2),
            ("delivered_at", 1, 0, 0, 1, "2022-02-05 06:00:00.000000", 1, 26),
            ("city1", 0, 0, 0, 0, None, 0, None),
        ],
    )
