"""Tests for refreshing all layers and resuming an interrupted refresh."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rentlake.plans import gold, inputs, queries
from rentlake.plans import tables as t
from rentlake.plans.refresh import full_refresh, refresh, run_report, skipped_files
from rentlake.plans.steps import Assumptions, medallion_plan
from rentlake.sources import landing
from rentlake.sources.raw import read_raw
from rentlake.storage.lakehouse import LAYERS, ROOT_SETTING
from rentlake.storage.schema_rules import SchemaMismatchError
from tests.comparing import assert_rows_equal
from tests.landing_zone import (
    BROKEN_FILES,
    EXPECTED_REPORT,
    TEXT_FILES,
    WORKBOOKS,
    write_landing_zone,
)
from tests.making import (
    make_raw_arrow_table,
    make_landed_file,
    listing,
    make_raw_df,
    reading,
    reopen_lakehouse,
    sale,
    write_tables,
)


def make_landed_files(spark, text_files=TEXT_FILES):
    return landing.from_tables(
        make_raw_df(
            spark,
            "landing_files",
            [make_landed_file(*file) for file in text_files.items()],
        ),
        make_raw_df(
            spark,
            "weather_workbooks",
            [make_landed_file(*file) for file in WORKBOOKS.items()],
        ),
    )


def read_landed_files(spark, data_dir):
    return landing.from_tables(
        *(
            read_raw(spark, data_dir, name)
            for name in ("landing_files", "weather_workbooks")
        )
    )


def test_full_refresh_publishes_every_layer_and_is_idempotent(spark, lake):
    for _ in range(2):
        assert_rows_equal(full_refresh(lake, make_landed_files(spark)), EXPECTED_REPORT)
    catalog_tables = [
        (layer, table.name)
        for layer in LAYERS
        for table in spark.catalog.listTables(lake.prefix + layer)
    ]
    assert_rows_equal(catalog_tables, [row[:2] for row in EXPECTED_REPORT])
    assert [lake.read(table).count() for table in t.AUDIT] == [5, 1, 1, 2]
    assert_rows_equal(
        skipped_files(lake).select("path"),
        [(f"landing-zone/{path}",) for path in BROKEN_FILES],
    )


def test_full_refresh_applies_as_of_year_and_preserves_existing_sales_columns(
    spark, lake
):
    full_refresh(
        lake,
        make_landed_files(
            spark, TEXT_FILES | {"property_sales/b.csv": "ZIP CODE\n10001\n"}
        ),
    )
    full_refresh(lake, make_landed_files(spark), Assumptions(as_of_year=2025))
    assert_rows_equal(lake.read(t.BRONZE_SALES).select("ZIP_CODE"), [(None,)] * 5)
    assert_rows_equal(
        lake.read(t.SILVER_SALES).select("year_built", "zip_code"), [(1900, None)] * 2
    )


def test_name_matching_includes_split_area_sales_in_gold_and_leaves_silver_unchanged(
    spark, lake
):
    split_area_csv = TEXT_FILES["property_sales/a.csv"].replace("HARLEM", "HARLEM-EAST")
    files = make_landed_files(
        spark, TEXT_FILES | {"property_sales/b.csv": split_area_csv}
    )
    full_refresh(lake, files, Assumptions(match_names=True))
    assert_rows_equal(
        lake.read(t.INVESTMENT_OPPORTUNITIES).select("neighborhood", "sales_count"),
        [("HARLEM", 6)],
    )
    assert_rows_equal(
        lake.read(t.SILVER_SALES).groupBy("neighborhood").count(),
        [("HARLEM", 3), ("HARLEM-EAST", 3)],
    )
    assert_rows_equal(
        lake.read(t.NEIGHBORHOOD_CROSSWALK).select("match_method"),
        [("exact",), ("split",)],
    )


def test_full_refresh_handles_edge_case_files(spark, lake, awkward_dir):
    assert all(
        row.row_count > 0
        for row in full_refresh(lake, read_landed_files(spark, awkward_dir)).collect()
    )


def test_job_requires_only_its_upstream_raw_tables(spark, tmp_path):
    pq.write_table(
        make_raw_arrow_table("listings", [listing()]), tmp_path / "listings.parquet"
    )
    assert queries.gold_high_demand_neighborhoods(spark, str(tmp_path)).count() == 1


def test_refresh_enforces_table_schema_rules(spark, lake, awkward_dir):
    lake.publish(t.SILVER_WEATHER, spark.range(1))
    with pytest.raises(SchemaMismatchError):
        refresh(
            lake,
            inputs.load_refresh_sources(spark, awkward_dir, *t.SILVER),
            [t.SILVER_WEATHER],
        )


def test_interrupted_refresh_resumes_without_rebuilding_completed_tables(
    spark, lake, awkward_dir
):
    def build_with_error(listings_df, sales_df):
        return gold.property_revenue(listings_df, sales_df).withColumn(
            "roi", F.raise_error("power cut").cast("double")
        )

    sources = inputs.load_refresh_sources(spark, awkward_dir, *t.SILVER)
    tables = [*t.SILVER, t.PROPERTY_REVENUE]
    failing_plan = medallion_plan()
    failing_plan[t.PROPERTY_REVENUE] = replace(
        failing_plan[t.PROPERTY_REVENUE], build=build_with_error
    )
    with pytest.raises(Exception, match="power cut"):
        refresh(lake, sources, tables, failing_plan, refresh_id="monday")
    assert not spark.catalog.tableExists(lake.name(t.PROPERTY_REVENUE))

    lake = reopen_lakehouse(lake)
    with pytest.raises(ValueError, match="began under other assumptions"):
        refresh(
            lake,
            sources,
            tables,
            refresh_id="monday",
            assumptions=Assumptions(as_of_year=2020),
        )
    refreshed_tables = refresh(lake, sources, tables, refresh_id="monday")
    assert [
        row.written_by_run for row in run_report(lake, refreshed_tables).collect()
    ] == [1, 1, 1, 2]
    assert_rows_equal(
        refreshed_tables[t.PROPERTY_REVENUE],
        gold.property_revenue(*inputs.listings_and_sales(spark, awkward_dir)),
    )

    versions = [lake.current(table) for table in tables]
    refresh(lake, sources, tables, refresh_id="monday")
    assert [lake.current(table) for table in tables] == versions
    refresh(lake, sources, tables, refresh_id="tuesday")
    assert all(lake.current(table) not in versions for table in tables)


def test_refresh_scans_on_disk_landing_zone_at_most_twice(spark, lake, tmp_path):
    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    landing_dir = write_landing_zone(tmp_path)
    padding = "\n" * 2_000_000
    for name in (
        "listings/a.csv",
        "property_sales/a.csv",
        "weather/cut.xlsx",
        "listings/notes.txt",
    ):
        (landing_dir / name).write_text(TEXT_FILES.get(name, "") + padding)
    initial_bytes_read = get_bytes_read()
    assert_rows_equal(
        full_refresh(lake, landing.read_landing_zone(spark, str(landing_dir))),
        EXPECTED_REPORT,
    )
    assert (
        round((get_bytes_read() - initial_bytes_read) / len(padding)) == 2 + 2 + 1 + 0
    )


def test_top_n_query_publishes_only_its_own_table(spark, lake, awkward_dir, configure):
    configure({ROOT_SETTING: lake.root})
    queries.gold_top_listings(spark, awkward_dir)
    queries.gold_top_properties(spark, awkward_dir)
    assert [table.name for table in lake.tables()] == ["top_listings", "top_properties"]


def test_custom_assumptions_propagate_to_every_table(spark, tmp_path):
    readings = [reading(f"2022-01-{day:02}") for day in range(1, 12)]
    listings = [
        listing(id=n, neighbourhood_group="Bronx", number_of_reviews=f"{n}0")
        for n in (2, 3, 4)
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[listing(), *listings],
        property_sales=[sale(), sale(borough="2"), sale(year_built="2026")],
        weather_sheet=[
            *readings,
            reading("2022-02-01", high="-1", low="-5", mean="-3"),
        ],
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.medallion_refresh_with_assumptions(spark, data_dir).collect()
    }
    half_occupancy = 165 / 365 * 50
    expected = {
        "silver_property_sales": [(3, 3e6), (2, 2e6)],
        "silver_weather": [(11, 27.5), (3, 2.0)],
        "gold_weather_trends": [(1, 11.0), (2, 3.0)],
        "gold_rentals": [(2, 5.0), (2, 4.0)],
        "gold_property_revenue": [(2, 3.2), (2, 2.8)],
        "gold_rental_yield": [(2, 2 * 2.555), (2, 2 * 2.92)],
        "gold_top_listings": [
            (3, 3 * (2.555 + half_occupancy) + 9),
            (4, 4 * (2.92 + half_occupancy) + 10),
        ],
    }
    assert len(actual) == 28
    for name, expected_stats in expected.items():
        assert [actual[run, name] for run in (1, 2)] == list(
            map(pytest.approx, expected_stats)
        ), name


def test_typed_bronze_has_the_narrowest_types_that_fit_all_files(
    spark, lake, tmp_path, configure
):
    configure({ROOT_SETTING: lake.root})
    files = {
        "a": "BOROUGH,SALE PRICE,SALE DATE,ADDRESS,Day,Big\n00123, 7,2020-01-02,7,2020-02-29,1\n,-0.0,,7.0,,\n",
        "b": "borough,sale price,sale date,address,day,big\n123,7.0,2020-01-02T00:00:00, x,,2147483648\n+4,0,,,,\n",
    }
    landed_files = [
        make_landed_file(f"property_sales/{name}.csv", content)
        for name, content in files.items()
    ]
    profile_df = queries.typed_bronze_load(
        spark, write_tables(tmp_path, landing_files=landed_files)
    )
    assert_rows_equal(
        profile_df.groupBy("table_name").count(),
        [("listings", 14), ("property_sales", 12)],
    )
    assert_rows_equal(
        profile_df.filter("value_count > 0 OR column_name IN ('_c0', 'id')").drop(
            "table_name"
        ),
        [
            ("id", "string", 0, 0, 0),
            ("_c0", "string", 0, 4, 0),
            ("borough", "int", 3, 1, 2),
            ("big", "bigint", 2, 2, 2),
            ("sale_price", "double", 4, 0, 2),
            ("day", "date", 1, 3, 1),
            ("sale_date", "timestamp", 2, 2, 1),
            ("address", "string", 3, 1, 3),
        ],
    )
    typed_sales_df = (
        lake.read(t.TYPED_SALES)
        .filter("big = 1")
        .select("borough", "sale_price", "sale_date", "day")
    )
    assert_rows_equal(
        typed_sales_df, [(123, 7.0, datetime(2020, 1, 2), date(2020, 2, 29))]
    )
