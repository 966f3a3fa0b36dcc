"""Tests for incremental merges of updates and deliveries, including out-of-order and replayed batches."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from rentlake.incremental import listings, merging, queries, sales
from rentlake.operators.batches import arrival_batch
from rentlake.plans import inputs, silver
from rentlake.plans.tables import SILVER_LISTINGS
from rentlake.storage.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.making import (
    NEW_YEAR,
    listing,
    make_raw_df,
    reading,
    reopen_lakehouse,
    sale,
    update,
    write_tables,
)


def make_updates_df(spark, *updates):
    return make_raw_df(spark, "listing_updates", updates)


def refresh_silver(lake, *rows):
    lake.publish(
        SILVER_LISTINGS,
        silver.clean_listings(make_raw_df(lake.spark, "listings", rows)),
    )


def merge(lake, *updates):
    merging.record_updates(lake, make_updates_df(lake.spark, *updates))
    merging.merge_recorded_updates(lake)
    return lake.read(SILVER_LISTINGS)


def test_late_updates_do_not_overwrite_newer_rows_or_restore_deleted_rows(lake):
    initial_listings = [
        listing(id=1),
        listing(id=1, price="101"),
        listing(id=2),
        listing(id=3),
        listing(id=3, price="103"),
    ]
    refresh_silver(lake, *initial_listings)
    merge(
        lake,
        update(10, 5, id=1, price="500", name=None),
        update(11, 5, id=2, change_type="delete"),
        update(12, 5, id=4),
        update(13, 5, id=5, price="$9"),
    )
    merged_df = merge(
        reopen_lakehouse(lake),
        update(9, 5, id=1),
        update(20, 4, id=2),
        update(21, 4, id=5),
    )
    assert_rows_equal(
        merged_df.select("id", "name", "price"),
        [(1, None, 500), (3, "Loft", 100), (3, "Loft", 103), (4, "Loft", 100)],
    )


def test_recorded_updates_only_change_the_log_until_the_next_merge(spark, lake):
    refresh_silver(lake, *(listing(id=n) for n in range(50)))
    initial_version = lake.current(SILVER_LISTINGS)
    merging.record_updates(
        lake, make_updates_df(spark, update(1, 0, id=7, price="700"))
    )
    assert (
        lake.current(SILVER_LISTINGS) == initial_version
        and lake.read(merging.CHANGE_LOG).count() == 1
    )

    merge(lake, *(update(n, 1, id=n, change_type="delete") for n in range(30, 50)))
    assert_rows_equal(
        spark.table(lake.name(SILVER_LISTINGS)).groupBy("price").count(),
        [(100, 29), (700, 1)],
    )


def test_refresh_permanently_overwrites_merged_changes(lake):
    refresh_silver(lake, listing(id=1), listing(id=2))
    merge(lake, update(1, 9, id=1, price="700"), update(2, 9, id=2, price="700"))
    refresh_silver(lake, listing(id=1), listing(id=2))
    assert_rows_equal(
        merge(lake, update(3, 1, id=2, price="300")).select("id", "price"),
        [(1, 100), (2, 300)],
    )


def test_updates_propagate_only_to_gold_tables_that_depend_on_listings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[listing(id=1), listing(id=2)],
        listing_updates=[
            update(1, 1, price="900"),
            update(2, 1, id=2, change_type="delete"),
        ],
        property_sales=[sale()],
        weather_sheet=[reading()],
    )
    stats_by_table = {
        row[0]: row[1:]
        for row in queries.medallion_apply_updates(spark, data_dir).collect()
    }
    unaffected_tables = {
        "silver_property_sales",
        "silver_weather",
        "gold_property_stats",
        "gold_weather_trends",
    }
    assert len(stats_by_table) == 14 and all(
        row[-1] == (1 if name in unaffected_tables else 2)
        for name, row in stats_by_table.items()
    )
    assert stats_by_table["silver_listings"] == (2, 200, 1, 900, 2)
    assert stats_by_table["gold_rentals"] == (1, 2, 1, 1, 2)
    assert stats_by_table["gold_property_revenue"] == (1, 1.6, 1, 14.4, 2)
    assert stats_by_table["gold_rental_yield"] == pytest.approx(
        (1, 2.555, 1, 9 * 2.555, 2)
    )


def test_price_periods_span_hour_boundaries_and_close_on_delete(spark):
    prices = {
        0.0: "100",
        0.25: "110",
        0.5: "100",
        0.75: "100.5",
        1.0: "100",
        30.0: "100",
        30.5: "$1",
        31.0: None,
    }
    updates = [
        update(n, hour, price=price) for n, (hour, price) in enumerate(prices.items())
    ]
    updates += [
        update(50, 40, price="7"),
        update(51, 40, change_type="delete"),
        *[update(52, 60, price=None)] * 2,
    ]
    expected_periods = [
        (0, 0.25, 100),
        (0.25, 0.5, 110),
        (0.5, 30.5, 100),
        (30.5, 40, None),
        (60, None, None),
    ]
    assert_rows_equal(
        listings.build_price_history(make_raw_df(spark, "listing_updates", updates)),
        [
            (
                1,
                NEW_YEAR + timedelta(hours=start),
                end and NEW_YEAR + timedelta(hours=end),
                price,
                end is None,
            )
            for start, end, price in expected_periods
        ],
    )


def test_update_burst_within_one_hour_is_split_into_time_ranges_and_recombined(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        listings,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    updates = [
        update(second, second / 3600, price=str(100 + second // 300))
        for second in range(900)
    ]
    starts = [NEW_YEAR + timedelta(minutes=minute) for minute in (0, 5, 10)]
    assert_rows_equal(
        listings.build_price_history(make_updates_df(spark, *updates)),
        [
            (1, starts[0], starts[1], 100, False),
            (1, starts[1], starts[2], 101, False),
            (1, starts[2], None, 102, True),
        ],
    )
    assert materialized_dfs[0].select("stretch").distinct().count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_yearly_loads_are_incremental_idempotent_and_support_corrections(spark, lake):
    def load_year(year, *prices):
        rows = [
            sale(sale_price=price, delivered_at=datetime(year, 6, 1))
            for price in prices
        ]
        return sales.load_stats(lake, make_raw_df(spark, "property_sales", rows))

    load_year(2020, "100000")
    load_year(2021, "200000", "600000")
    load_year(2023, "0")
    assert_rows_equal(
        load_year(2021, "200000", "600000").drop("neighborhood", "borough_name"),
        [(2020, 1, 1, 100000.0), (2021, 2, 3, 300000.0), (2023, 0, 3, 300000.0)],
    )
    load_year(2022, "700000")
    assert_rows_equal(
        load_year(2020, "0").drop("neighborhood", "borough_name"),
        [(2021, 2, 2, 400000.0), (2022, 1, 3, 500000.0), (2023, 0, 3, 500000.0)],
    )


def test_twelve_monthly_loads_equal_one_yearly_load(spark, lake):
    for month in [*range(1, 13), 1]:
        rows = [
            sale(
                row_index=n,
                sale_price=f"{month}00000",
                delivered_at=datetime(2022, month, 5),
            )
            for n in (1, 2)
        ]
        stats_df = sales.load_stats(lake, make_raw_df(spark, "property_sales", rows))
    assert_rows_equal(stats_df, [(2022, "HARLEM", "Manhattan", 24, 24, 650000.0)])


def test_apply_delivery_is_idempotent_and_restates_only_affected_months(spark, lake):
    old_delivery = datetime(2022, 3, 5)
    new_delivery = datetime(2022, 4, 5)
    raw_df = make_raw_df(
        spark,
        "property_sales",
        [
            sale(
                sale_date="2022-01-10", sale_price="100000", delivered_at=old_delivery
            ),
            sale(
                sale_date="2022-02-10", sale_price="100000", delivered_at=old_delivery
            ),
            sale(
                sale_date="2022-02-10",
                sale_price="100000",
                delivered_at=old_delivery,
                borough="2",
            ),
            sale(
                sale_date="2022-02-20", sale_price="300000", delivered_at=new_delivery
            ),
            sale(
                sale_date="2022-03-20", sale_price="400000", delivered_at=new_delivery
            ),
        ],
    )

    def list_january_files():
        return (
            lake.read(sales.MONTHLY_SALES)
            .filter("month(sale_month) = 1")
            .select(F.input_file_name())
            .collect()
        )

    sales.publish_monthly_sales(lake, raw_df, before=new_delivery)
    initial_files = list_january_files()
    old_delivery_df = raw_df.filter("month(delivered_at) = 3")
    sales.apply_delivery(lake, old_delivery_df, new_delivery)
    for delivery in (new_delivery, new_delivery, old_delivery):
        sales.apply_delivery(reopen_lakehouse(lake), raw_df, delivery)
    assert list_january_files() == initial_files
    assert_rows_equal(
        sales.build_restatement(lake, new_delivery),
        [
            (date(2022, 1, 1), "Manhattan", 1, 100000.0, 1, 100000.0, False),
            (date(2022, 2, 1), "Manhattan", 2, 200000.0, 1, 100000.0, True),
            (date(2022, 2, 1), "Bronx", 1, 100000.0, 1, 100000.0, True),
            (date(2022, 3, 1), "Manhattan", 1, 400000.0, 0, None, True),
        ],
    )


def test_arrival_batches_cover_equal_time_intervals(spark):
    updates_df = make_raw_df(
        spark, "listing_updates", [update(hour, hour) for hour in (0, 2, 3, 5, 7, 9)]
    )
    assert [
        row[0]
        for row in updates_df.select(
            arrival_batch(updates_df, "received_at", 3)
        ).collect()
    ] == [0, 0, 1, 1, 2, 2]
