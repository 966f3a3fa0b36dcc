"""Tests for streaming jobs. Input arrives in batches, and the query is rebuilt and restarted for each one."""

import os
import random
import re
from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rentlake.plans import gold, inputs, silver
from rentlake.plans.tables import INVESTMENT_OPPORTUNITIES, SILVER_SALES
from rentlake.sources.raw import LISTING_COLUMNS, SALE_COLUMNS, stream_raw
from rentlake.storage.lakehouse import Lakehouse
from rentlake.storage.scratch import materialize
from rentlake.streaming import alerts, landing, listings, sales
from tests.comparing import assert_rows_equal
from tests.making import (
    NEW_YEAR,
    make_raw_arrow_table,
    make_csv_text,
    make_landed_file,
    listing,
    make_raw_df,
    reading,
    sale,
    update,
)


class StreamHarness:
    """Writes raw table rows to a source directory and runs a streaming job until they are processed."""

    def __init__(self, lake: Lakehouse, table: str, job: Callable):
        self.lake, self.table, self.job = lake, table, job
        self.inbox = Path(urlparse(lake.root).path, "inbox")
        self.inbox.mkdir(parents=True)

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            make_raw_arrow_table(self.table, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        self.run()

    def run(self) -> None:
        lake = Lakehouse(self.lake.spark, self.lake.root, self.lake.prefix)
        writer = self.job(lake, stream_raw(lake.spark, str(self.inbox), self.table))
        self.query = writer.trigger(availableNow=True).start()
        self.query.awaitTermination()

    def deliver_with_crash(self, after_table: str, *rows: dict) -> None:
        """Inject a failure after `after_table` is written but before the micro-batch commits, then restart."""
        original_finish = Lakehouse._finish

        def finish_and_crash(lake, table, version):
            published_df = original_finish(lake, table, version)
            if table.name == after_table:
                raise RuntimeError("power cut")
            return published_df

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Lakehouse, "_finish", finish_and_crash)
            self.deliver(*rows)
        self.run()


def clean_listings(spark, *rows):
    return materialize(silver.clean_listings(make_raw_df(spark, "listings", rows)))


def build_silver_sales(spark, *rows):
    return materialize(silver.clean_sales(make_raw_df(spark, "property_sales", rows)))


def test_landed_files_are_loaded_and_logged_exactly_once(lake):
    content = make_csv_text(
        [LISTING_COLUMNS, listing().values(), listing(id=2).values()]
    )
    harness = StreamHarness(lake, "landing_files", landing.ingest_listing_files)
    harness.deliver(
        make_landed_file("listings/a.csv", content),
        make_landed_file("listings/b.txt", content),
        make_landed_file("other/c.csv", content),
    )
    harness.deliver(
        make_landed_file("listings/d.csv", "id\n1\n"),
        make_landed_file("listings/e.csv", make_csv_text([LISTING_COLUMNS])),
    )
    harness.deliver_with_crash(
        landing.ARRIVED_LISTINGS.name, make_landed_file("listings/f.csv", content)
    )

    log = {
        "a.csv": ("loaded", 2),
        "b.txt": ("ignored", 0),
        "d.csv": ("refused", 0),
        "e.csv": ("loaded", 0),
    }
    expected = [
        (f"landing-zone/listings/{name}", *entry)
        for name, entry in (log | {"f.csv": ("loaded", 2)}).items()
    ]
    assert_rows_equal(lake.read(landing.LOAD_LOG).drop("batch_id"), expected)
    assert_rows_equal(
        lake.read(landing.ARRIVED_LISTINGS).select("id"), [("1",), ("2",)] * 2
    )
    assert_rows_equal(
        inputs.clean_listings(lake.spark, lake.root).select("id"), [(1,), (2,)]
    )


@pytest.mark.parametrize(
    "crash_after", [landing.ARRIVED_SALES.name, landing.AREA_TOTALS.name]
)
def test_landed_files_reach_gold_without_duplicates_despite_schema_drift(
    lake, crash_after
):
    def make_sales_file(name, header, *notes):
        records = [
            [sale(note=note)[column.lower()] for column in header] for note in notes
        ]
        return make_landed_file(
            f"property_sales/{name}.csv", make_csv_text([header, *records])
        )

    listings_csv = make_csv_text(
        [LISTING_COLUMNS, listing().values(), listing(price="300").values()]
    )
    harness = StreamHarness(lake, "landing_files", landing.carry_to_gold)
    harness.deliver(make_sales_file("a", SALE_COLUMNS, None))
    assert lake.read(INVESTMENT_OPPORTUNITIES).count() == 0
    reordered_file = make_sales_file(
        "b", ["NOTE", *map(str.upper, reversed(SALE_COLUMNS))], None, "differs"
    )
    listing_files = [
        make_landed_file(f"listings/{name}.csv", content)
        for name, content in zip("abc", [listings_csv, listings_csv, "id\n1\n"])
    ]
    harness.deliver_with_crash(crash_after, reordered_file, *listing_files)

    assert_rows_equal(
        lake.read(landing.ARRIVED_SALES).select("NOTE"),
        [(None,), (None,), ("differs",)],
    )
    assert_rows_equal(lake.read(SILVER_SALES).select("note"), [(None,), ("differs",)])
    assert_rows_equal(
        lake.read(landing.LOAD_LOG).select("status", "record_count"),
        [("loaded", 2)] * 2 + [("refused", 0)],
    )
    expected_metrics = (1e6, 200.0, 5.11, 1e6 / 2400, 165 / 3.65, 2, 2)
    assert_rows_equal(
        lake.read(INVESTMENT_OPPORTUNITIES),
        [("HARLEM", "Manhattan", *expected_metrics)],
    )


@pytest.mark.parametrize("store", ["HDFSBacked", "RocksDB"])
def test_sales_are_deduplicated_across_restarts(spark, lake, configure, store):
    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{store}StateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": provider})
    first_batch = [
        sale(),
        sale(),
        sale(sale_date=None, address=None),
        sale(sale_price="0"),
    ]
    second_batch = [
        sale(),
        sale(row_index=2),
        sale(sale_date=None, address=None),
        sale(sale_date="1999-01-01"),
    ]
    harness = StreamHarness(lake, "property_sales", sales.clean_sales)
    harness.deliver(*first_batch)
    assert lake.read(SILVER_SALES).count() == 2
    harness.deliver(*second_batch)
    assert_rows_equal(
        lake.read(SILVER_SALES), build_silver_sales(spark, *first_batch, *second_batch)
    )


def test_large_duplicate_group_is_reduced_before_stateful_deduplication(
    spark, lake, tmp_path
):
    rows = [*[sale(address=None)] * 25_000, sale(address=""), sale()]
    pq.write_table(
        make_raw_arrow_table("property_sales", rows), tmp_path / "copies.parquet"
    )
    writer = sales.clean_sales(lake, stream_raw(spark, str(tmp_path), "property_sales"))
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 5
    )
    assert_rows_equal(
        lake.read(SILVER_SALES).select("address"), [(None,), ("",), ("1 A ST",)]
    )


def test_file_with_old_modification_time_is_not_skipped(lake):
    harness = StreamHarness(lake, "property_sales", sales.clean_sales)
    harness.deliver(sale())
    pq.write_table(
        make_raw_arrow_table("property_sales", [sale(row_index=2)]),
        harness.inbox / "moved in.parquet",
    )
    os.utime(harness.inbox / "moved in.parquet", (10**9, 10**9))
    harness.run()
    assert lake.read(SILVER_SALES).count() == 2


def test_stream_cannot_append_to_table_published_by_batch_job(spark, lake):
    harness = StreamHarness(lake, "property_sales", sales.clean_sales)
    lake.publish(SILVER_SALES, build_silver_sales(spark, sale()))
    with pytest.raises(ValueError, match="published by a batch job"):
        harness.deliver(sale())


def test_late_sales_are_aggregated_by_event_month(spark, lake):
    supply_df = gold.neighborhood_stats(
        clean_listings(spark, listing(price="100"), listing(price="200"))
    )
    readings = [
        reading("2020-01-11", mean="1"),
        reading("2020-01-11", mean="3"),
        reading("2022-07-11", mean="5"),
    ]
    daily_weather_df = gold.daily_weather(
        silver.clean_weather(make_raw_df(spark, "weather_sheet", readings))
    )
    harness = StreamHarness(
        lake,
        "property_sales",
        partial(sales.monthly_trends, supply=supply_df, days=daily_weather_df),
    )
    july_row = (date(2022, 7, 1), "Summer", 150.0, 5.0, 2)

    harness.deliver(sale(sale_date="2022-07-11"), sale(sale_date="2022-07-12"))
    assert_rows_equal(lake.read(sales.MONTHLY_TRENDS), [july_row])
    harness.deliver_with_crash(
        sales.MONTHLY_TRENDS.name,
        sale(sale_date="2022-07-11"),
        sale(sale_date="2020-01-11"),
    )
    assert_rows_equal(
        lake.read(sales.MONTHLY_TRENDS),
        [july_row, (date(2020, 1, 1), "Winter", 150.0, 2.0, 4)],
    )


@pytest.mark.parametrize(
    "crash_after", [listings.CURRENT_REVENUE.name, listings.BOROUGH_TOTALS.name]
)
def test_moved_listing_is_retracted_from_previous_borough(spark, lake, crash_after):
    def read_revenue():
        return lake.read(listings.CURRENT_REVENUE)

    job = partial(
        listings.borough_returns,
        listings=clean_listings(
            spark, listing(id=1), listing(id=1, price="300"), listing(id=2)
        ),
        borough_prices=gold.borough_prices(
            build_silver_sales(spark, sale(borough="1"), sale(borough="2"))
        ),
    )
    harness = StreamHarness(lake, "listing_updates", job)
    bronx_row = ("Bronx", 1000000.0, 8000.0, 0.8, 1)

    harness.deliver(update(1, 10, id=1, neighbourhood_group="Bronx", price="50"))
    assert_rows_equal(
        read_revenue(), [bronx_row, ("Manhattan", 1000000.0, 16000.0, 1.6, 1)]
    )
    late_event = update(2, 5, delay=20, id=1)
    delete_event = update(3, 30, id=2, change_type="delete")
    harness.deliver_with_crash(crash_after, late_event, delete_event)
    assert_rows_equal(read_revenue(), [bronx_row])
    harness.deliver(delete_event, update(4, 40, id=1, price="200"))
    assert_rows_equal(read_revenue(), [("Manhattan", 1000000.0, 32000.0, 3.2, 1)])


def test_each_valid_update_is_scored_once(spark, lake):
    supply_df = gold.neighborhood_stats(
        clean_listings(spark, listing(availability_365="365"))
    )
    opportunities_df = gold.investment_opportunities(
        supply_df, gold.property_stats(build_silver_sales(spark, sale()))
    )
    harness = StreamHarness(
        lake,
        "listing_updates",
        partial(listings.score_updates, opportunities=opportunities_df),
    )
    harness.deliver(
        update(1, 5, price="110"),
        update(2, 6, change_type="delete"),
        update(3, 7, price="5"),
    )
    harness.deliver(
        update(1, 5, price="110"),
        update(4, 1, delay=50),
        update(5, 60, neighbourhood=None),
    )
    assert_rows_equal(
        lake.read(listings.LISTING_SCORES),
        [
            (1, 1, 110, 10.0, 2.555 + 1 - 10),
            (4, 1, 100, 0.0, 2.555 + 1),
            (5, 1, 100, None, None),
        ],
    )


@pytest.mark.parametrize("crash_after", [alerts.PRICE_ALERTS.name, "remembered_prices"])
def test_price_jump_alerts_are_emitted_once_using_persisted_state(lake, crash_after):
    harness = StreamHarness(lake, "listing_updates", alerts.price_jumps)
    harness.deliver(
        update(1, 1, price="100"),
        update(2, 2, price="200"),
        update(3, 3, price="20"),
        update(4, 1, id=2, price="100"),
        update(5, 2, id=2, change_type="delete"),
    )
    harness.deliver_with_crash(
        crash_after,
        update(2, 2, price="200"),
        update(6, 2.5, delay=5, price="900"),
        update(7, 9, price="100"),
        update(8, 9, price="199"),
        update(9, 9, id=2, price="900"),
    )
    alerts_df = lake.read(alerts.PRICE_ALERTS).select(
        "update_id", "previous_price", "price"
    )
    assert_rows_equal(alerts_df, [(2, 100, 200), (7, 200, 100)])


def test_single_listing_burst_is_segmented_and_matches_sequential_processing(lake):
    rng = random.Random(4)
    updates = []
    expected = []
    latest_hour = -1
    previous_price = None
    for n in range(1000):
        hour = (n - rng.choice([0, 0, 0, 2, 300]) + 400) / 4000
        price = rng.choice([None, 5, 50, 100, 150, 400])
        change_type = "upsert" if price else "delete"
        updates.append(
            update(n, hour, price=str(price), change_type=change_type)
            | {"received_at": NEW_YEAR}
        )
        if hour >= latest_hour:
            if (
                previous_price
                and price
                and price > 20
                and not previous_price / 2 < price < previous_price * 2
            ):
                expected.append((n, previous_price, price))
            latest_hour = hour
            previous_price = previous_price if price == 5 else price
    harness = StreamHarness(lake, "listing_updates", alerts.price_jumps)
    harness.deliver(*updates[:200])
    harness.deliver(*updates[200:], *updates[150:300])
    assert_rows_equal(
        lake.read(alerts.PRICE_ALERTS).select("update_id", "previous_price", "price"),
        expected,
    )
    assert (
        lake.read(alerts.LATEST_SEGMENTS)
        .groupBy("stretch")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )


def test_small_batch_reads_and_rewrites_only_affected_price_state_partition(lake):
    harness = StreamHarness(
        lake, "listing_updates", partial(alerts.price_jumps, listings_per_range=40)
    )
    harness.deliver(*(update(n, 1, id=n) for n in range(400)))
    partitions_before = lake.current(alerts.PRICE_STATE).partitions
    affected_range = lake.read(alerts.PRICE_STATE).filter("id = 7").first().id_range
    for file in Path(urlparse(lake.location(alerts.PRICE_STATE)).path).glob(
        "*/id_range=*/*.parquet"
    ):
        if file.parent.name != f"id_range={affected_range}":
            file.write_bytes(b"damaged on purpose, so that reading it would fail")
    harness.deliver(update(500, 2, id=7, price="900"))
    partitions_after = lake.current(alerts.PRICE_STATE).partitions
    assert len(partitions_before) > 8 and [
        value
        for value in partitions_after
        if partitions_after[value] != partitions_before[value]
    ] == [str(affected_range)]
    assert_rows_equal(
        lake.read(alerts.PRICE_ALERTS).select("update_id", "previous_price"),
        [(500, 100)],
    )


def test_burst_updates_one_revenue_state_key_without_rereading_listings(spark, lake):
    initial_listings_df = clean_listings(spark, *(listing(id=n) for n in range(300)))
    prices_df = gold.borough_prices(build_silver_sales(spark, sale()))
    harness = StreamHarness(
        lake,
        "listing_updates",
        partial(
            listings.borough_returns,
            listings=initial_listings_df,
            borough_prices=prices_df,
        ),
    )
    harness.deliver(update(0, 0))
    harness.deliver(*(update(n, 1, price=str(n)) for n in range(1, 401)))
    progress = harness.query.lastProgress
    assert (
        progress.numInputRows == 400 and progress.stateOperators[0].numRowsUpdated == 1
    )
    assert_rows_equal(
        lake.read(listings.BOROUGH_TOTALS),
        [("Manhattan", 300, 299 * 100 + 400, 300 * 200)],
    )


def create_revenue_stream(lake, ids_df):
    """Return a revenue stream harness seeded with one Manhattan listing (100 a night, 200 nights) per row of `ids_df`."""
    initial_listings_df = ids_df.crossJoin(
        clean_listings(lake.spark, listing()).drop("id")
    )
    prices_df = gold.borough_prices(build_silver_sales(lake.spark, sale()))
    return StreamHarness(
        lake,
        "listing_updates",
        partial(
            listings.borough_returns,
            listings=initial_listings_df,
            borough_prices=prices_df,
        ),
    )


def test_revenue_stream_limits_python_calls_and_state_size_at_scale(spark, lake):
    harness = create_revenue_stream(
        lake, spark.range(200_000).select(F.greatest("id", F.lit(29_999)).alias("id"))
    )
    harness.deliver(update(1, 1, id=50_000, price="300"))
    state_metrics = harness.query.lastProgress.stateOperators[0]
    assert_rows_equal(
        lake.read(listings.BOROUGH_TOTALS),
        [("Manhattan", 200_000, 200_000 * 100 + 200, 200_000 * 200)],
    )
    assert state_metrics.customMetrics["stateOnCurrentVersionSizeBytes"] < 200_000 * 20
    assert state_metrics.numRowsUpdated < 1500

    harness.deliver(update(2, 2, id=29_999))
    assert_rows_equal(
        lake.read(listings.BOROUGH_TOTALS),
        [("Manhattan", 170_001, 170_001 * 100 + 200, 170_001 * 200)],
    )


@pytest.mark.parametrize("store", ["HDFSBacked", "RocksDB"])
def test_borough_totals_reflect_latest_updates_with_duplicate_large_and_null_ids(
    spark, lake, configure, store
):
    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{store}StateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": provider})
    rng = random.Random(7)
    ids = range(2**62, 2**62 + 5000)
    initial_ids = [None, None, *rng.choices(ids, k=6000)]
    updates = []
    for n in range(9000):
        row = {
            "id": rng.choice(ids),
            "neighbourhood_group": rng.choice(["Manhattan", "Bronx", ""]),
        }
        change_type = rng.choice(["upsert", "upsert", "delete"])
        price = rng.choice(["5", "50", "400"])
        updates.append(
            update(n, rng.randrange(3), change_type=change_type, price=price, **row)
        )
    harness = create_revenue_stream(
        lake, spark.createDataFrame([(n,) for n in initial_ids], "id bigint")
    )
    harness.deliver(*updates[::2])
    harness.deliver(*updates[1::2], *updates[:1000])

    latest_by_id = {
        row["id"]: row
        for row in sorted(
            updates, key=lambda row: (row["changed_at"], row["update_id"])
        )
    }
    prices_by_borough = {
        "Manhattan": [100 for n in initial_ids if n not in latest_by_id],
        "Bronx": [],
        "": [],
    }
    for row in latest_by_id.values():
        if row["change_type"] == "upsert" and row["price"] != "5":
            prices_by_borough[row["neighbourhood_group"]].append(int(row["price"]))
    expected = [
        (borough, len(nightly_prices), sum(nightly_prices), len(nightly_prices) * 200)
        for borough, nightly_prices in prices_by_borough.items()
    ]
    assert_rows_equal(lake.read(listings.BOROUGH_TOTALS), expected)


def test_stream_joins_salt_hot_keys_when_broadcast_is_disabled(spark, lake, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    supply_df = materialize(gold.neighborhood_stats(clean_listings(spark, listing())))
    opportunities_df = materialize(
        gold.investment_opportunities(
            supply_df, gold.property_stats(build_silver_sales(spark, sale()))
        )
    )
    harness = StreamHarness(
        lake,
        "listing_updates",
        partial(listings.score_updates, opportunities=opportunities_df),
    )
    harness.deliver(*(update(n, 1, id=n) for n in range(1000)))
    counts_by_task = (
        lake.read(listings.LISTING_SCORES)
        .groupBy(F.input_file_name())
        .agg(F.count("listing_score"))
        .collect()
    )
    assert (
        sum(count for _, count in counts_by_task) == 1000
        and max(count for _, count in counts_by_task) < 500
    )

    daily_weather_df = materialize(
        gold.daily_weather(
            silver.clean_weather(make_raw_df(spark, "weather_sheet", [reading()]))
        )
    )
    harness = StreamHarness(
        Lakehouse.new(spark),
        "property_sales",
        partial(sales.monthly_trends, supply=supply_df, days=daily_weather_df),
    )
    harness.deliver(sale())
    joins = re.findall(
        r"SortMergeJoin \[.*?\]", harness.query._jsq.explainInternal(False)
    )
    assert len(joins) == 2 and all("salt" in join_keys for join_keys in joins)
