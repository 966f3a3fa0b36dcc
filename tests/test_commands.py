"""End-to-end CLI tests, from a synthetic landing zone to the jobs downstream of the refreshed tables."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rentlake import cli
from rentlake.incremental import sales as deliveries
from rentlake.plans import tables as t
from rentlake.plans.refresh import read_assumptions
from rentlake.plans.rules import TemperatureLimits
from rentlake.plans.steps import Assumptions
from rentlake.storage.lakehouse import ROOT_SETTING, Lakehouse
from rentlake.streaming import alerts, landing, listings, sales
from tests.comparing import assert_rows_equal
from tests.landing_zone import EXPECTED_REPORT, write_landing_zone
from tests.making import make_raw_arrow_table, sale, update

UPDATES = [update(1, 1, price="150"), update(2, 2, price="400")]


@pytest.fixture(scope="module")
def landing_folder(tmp_path_factory) -> Path:
    return write_landing_zone(tmp_path_factory.mktemp("landed"))


@pytest.fixture(scope="module")
def refreshed(spark, landing_folder, tmp_path_factory) -> Lakehouse:
    root = str(tmp_path_factory.mktemp("lake"))
    cli.main(["refresh", "--landing", str(landing_folder), "--root", root])
    return Lakehouse(spark, root, prefix="refreshed_")


def deliver(delivery_dir: Path, table: str, *rows: dict) -> str:
    pq.write_table(make_raw_arrow_table(table, rows), delivery_dir / "delivery.parquet")
    return str(delivery_dir)


def test_list_shows_every_job(capsys):
    cli.main(["list"])
    names = [line.split()[1] for line in capsys.readouterr().out.splitlines()]
    assert names == [*cli.discover_queries(), *cli.discover_streams()]


def test_refresh_publishes_tables_used_by_report(refreshed, capsys):
    assert [
        refreshed.read(table).count() for table in (*t.BRONZE, *t.SILVER, *t.GOLD)
    ] == [row[2] for row in EXPECTED_REPORT]
    cli.main(["report", "--root", refreshed.root])
    stdout = capsys.readouterr().out
    assert "Best areas overall" in stdout and "HARLEM" in stdout


def test_inventory_shows_folders_or_files(spark, landing_folder, capsys):
    cli.main(["inventory", "--landing", str(landing_folder)])
    assert re.search(r"landing-zone/listings *\|2 *\|2 *\|0 ", capsys.readouterr().out)
    cli.main(["inventory", "--landing", str(landing_folder), "--files"])
    assert re.search(r"cut.xlsx *\|2 ", capsys.readouterr().out)


def test_refresh_options_persist_and_apply_to_later_merges_and_jobs(
    spark, lake, landing_folder, tmp_path
):
    limit_flags = "--lowest-maximum=-5 --highest-maximum=5 --lowest-minimum=-30"
    assumption_flags = "--as-of-year=2025 --borough-occupancy=0.5 --area-occupancy=1 --rank-by-borough --legacy-weather-cut"
    options = f"{limit_flags} {assumption_flags} --match-names --all-gold --typed-bronze".split()
    cli.main(
        ["refresh", "--landing", str(landing_folder), "--root", lake.root, *options]
    )
    assert read_assumptions(lake) == Assumptions(
        2025, True, TemperatureLimits(-5, 5, -30), 0.5, 1, True, True
    )
    assert (
        lake.read(t.WEATHER_TRENDS).count() == 0
        and dict(lake.read(t.TYPED_SALES).dtypes)["SALE_PRICE"] == "int"
    )

    upsert_event = update(1, 1, price="900")
    delete_event = update(2, 1, id=2, change_type="delete")
    merge_command = ["merge-updates", "--root", lake.root, "--updates"]
    cli.main(
        [*merge_command, deliver(tmp_path, "listing_updates", upsert_event), "--defer"]
    )
    assert_rows_equal(lake.read(t.PROPERTY_REVENUE).select("roi"), [(1.5,)])
    cli.main([*merge_command, deliver(tmp_path, "listing_updates", delete_event)])
    assert_rows_equal(spark.sql("SELECT id, price FROM silver.listings"), [(1, 900)])
    assert_rows_equal(lake.read(t.RENTALS).select("rental_count"), [(2,)])
    for yield_df in (
        lake.read(t.RENTAL_YIELD),
        cli.discover_queries()["gold_rental_yield"](spark, lake.root),
    ):
        assert_rows_equal(
            yield_df.select("avg_rental_price", "rental_yield"), [(900.0, 32.85)]
        )


@pytest.mark.parametrize("mode", [[], ["--split-lines"]])
def test_refresh_from_exports(lake, landing_folder, capsys, mode):
    exports = {
        "listings": "listings/a.csv",
        "sales": "property_sales/a.csv",
        "weather": "weather/a.xlsx",
    }
    options = [f"--{name}={landing_folder / path}" for name, path in exports.items()]
    cli.main(["refresh-exports", "--root", lake.root, *options, *mode])
    assert "2500000" in capsys.readouterr().out
    assert [lake.read(table).count() for table in (*t.BRONZE, *t.SILVER, *t.GOLD)] == [
        row[2] for row in EXPECTED_REPORT
    ]


def test_run_on_raw_tables_writes_output(spark, lake, sample_dir, tmp_path, configure):
    configure({ROOT_SETTING: ""})
    output_path = str(tmp_path / "best")
    cli.main(
        [
            "run",
            "best_areas_overall",
            "--root",
            lake.root,
            "--data",
            sample_dir,
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 10


def test_jobs_read_published_tables_after_refresh(spark, refreshed):
    def run_query(name):
        return cli.discover_queries()[name](spark, refreshed.root)

    best_areas_df = run_query("best_areas_by_yield")
    assert (
        best_areas_df.inputFiles()
        == refreshed.read(t.INVESTMENT_OPPORTUNITIES).inputFiles()
    )
    assert_rows_equal(
        best_areas_df.select("neighborhood", "listing_count", "sales_count"),
        [("HARLEM", 2, 3)],
    )
    assert_rows_equal(
        run_query("sales_quarantine"),
        [("1", "1 A ST", "sale_price", "0", "out_of_range")],
    )
    assert_rows_equal(
        run_query("layer_reconciliation"),
        [
            ("listings", 4, 1, 1, 0, 2),
            ("property_sales", 5, 1, 1, 0, 3),
            ("weather_sheet", 2, 0, 1, 0, 1),
        ],
    )


def test_run_adds_gold_table_to_refreshed_lakehouse(refreshed, configure):
    configure({ROOT_SETTING: ""})
    cli.main(["run", "gold_rentals", "--root", refreshed.root])
    assert_rows_equal(
        refreshed.read(t.RENTALS).select("neighbourhood", "rental_count"),
        [("HARLEM", 6)],
    )


def test_landing_stream_ingests_files_once_and_logs_empty_files(lake, tmp_path):
    command = [
        "stream",
        "landing_ingest",
        "--root",
        lake.root,
        "--inbox",
        str(write_landing_zone(tmp_path)),
    ]
    for name in ("empty.csv", "late.csv", "late.csv"):
        (tmp_path / "listings" / name).touch()
        cli.main(command)
    expected = [
        ("a", "loaded", 4, 0),
        ("refused", "refused", 0, 0),
        ("empty", "refused", 0, 0),
        ("late", "refused", 0, 1),
    ]
    assert_rows_equal(
        lake.read(landing.LOAD_LOG),
        [(f"landing-zone/listings/{name}.csv", *entry) for name, *entry in expected],
    )


def test_streaming_gold_output_matches_batch_refresh(lake, refreshed, landing_folder):
    cli.main(
        [
            "stream",
            "landing_to_gold",
            "--root",
            lake.root,
            "--inbox",
            str(landing_folder),
        ]
    )
    assert_rows_equal(
        lake.read(t.INVESTMENT_OPPORTUNITIES),
        refreshed.read(t.INVESTMENT_OPPORTUNITIES),
    )


def test_sales_stream_populates_silver_table(lake, tmp_path):
    inbox = deliver(tmp_path, "property_sales", sale(), sale(), sale(sale_price="0"))
    cli.main(["stream", "silver_sales", "--root", lake.root, "--inbox", inbox])
    assert lake.read(t.SILVER_SALES).count() == 1


@pytest.mark.parametrize(
    ("job", "source", "rows", "table", "column", "expected"),
    [
        (
            "seasonal_trends",
            "property_sales",
            [sale()],
            sales.MONTHLY_TRENDS,
            "rental_count",
            [2],
        ),
        (
            "borough_roi",
            "listing_updates",
            UPDATES,
            listings.CURRENT_REVENUE,
            "estimated_annual_revenue",
            [48000.0],
        ),
        (
            "listing_scores",
            "listing_updates",
            UPDATES[:1],
            listings.LISTING_SCORES,
            "price_difference_percentage",
            [0],
        ),
        (
            "price_jump_alerts",
            "listing_updates",
            UPDATES,
            alerts.PRICE_ALERTS,
            "update_id",
            [2],
        ),
    ],
)
def test_streams_run_against_published_tables(
    refreshed, tmp_path, job, source, rows, table, column, expected
):
    cli.main(
        [
            "stream",
            job,
            "--root",
            refreshed.root,
            "--inbox",
            deliver(tmp_path, source, *rows),
        ]
    )
    assert [row[column] for row in refreshed.read(table).collect()] == expected


def test_loads_sales_deliveries_and_lists_superseded_directories(
    lake, tmp_path, capsys
):
    delivery_dir = deliver(
        tmp_path, "property_sales", sale(), sale(delivered_at=datetime(2023, 3, 5))
    )
    cli.main(
        [
            "apply-delivery",
            "--root",
            lake.root,
            "--sales",
            delivery_dir,
            "--delivered-at",
            "2023-03-05",
        ]
    )
    cli.main(["load-stats", "--root", lake.root, "--sales", delivery_dir])
    assert_rows_equal(
        lake.read(deliveries.MONTHLY_SALES).select("sale_month", "sales_count"),
        [(date(2022, 1, 1), 2)],
    )
    assert_rows_equal(
        lake.read(deliveries.STATS_BY_LOAD).select("load_year", "sales_count"),
        [(2022, 1), (2023, 2)],
    )

    cli.main(["superseded", "--root", lake.root])
    [superseded_dir] = (
        line
        for line in capsys.readouterr().out.splitlines()
        if deliveries.STATS_BY_LOAD.name not in line
    )
    assert superseded_dir.startswith(
        f"{lake.location(deliveries.MONTHLY_SALES)}/0000000001-"
    )
