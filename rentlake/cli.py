"""Command-line interface: `python -m rentlake --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rentlake.analytics import queries as analytics
from rentlake.analytics.report import build_investment_report
from rentlake.incremental import merging, sales
from rentlake.incremental import queries as incremental
from rentlake.models import queries as models
from rentlake.plans import queries as medallion
from rentlake.plans import tables
from rentlake.plans.refresh import full_refresh, refresh_from_exports, skipped_files
from rentlake.plans.rules import TemperatureLimits
from rentlake.plans.steps import Assumptions
from rentlake.quality import queries as quality
from rentlake.session import build_session
from rentlake.sources.landing import (
    folder_inventory,
    list_landing_zone,
    read_landing_zone,
)
from rentlake.sources.raw import read_delivery
from rentlake.storage.lakehouse import ROOT_SETTING, Lakehouse
from rentlake.streaming import jobs as streams

Handler = Callable[[SparkSession, argparse.Namespace], None]

_ASSUMPTION_HELP = {
    "as_of_year": "latest plausible year built",
    "legacy_weather_cut": "cut nine weather rows by sort position, to reproduce older results",
    "lowest_maximum": "a day's maximum temperature must lie above this",
    "highest_maximum": "a day's maximum temperature must lie below this",
    "lowest_minimum": "a day's minimum temperature must lie above this",
    "borough_occupancy": "share of the open nights that is booked, for a borough's revenue",
    "area_occupancy": "share of all nights that is booked, for an area's yield",
    "rank_by_borough": "rank namesakes in different boroughs apart in the top lists",
    "match_names": "map the sales' area names to the listings'",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all batch jobs that take a data directory, keyed by function name."""
    return _find_functions_with_parameter(
        "data_dir", medallion, quality, analytics, incremental, models
    )


def discover_streams() -> dict[str, Callable[[Lakehouse, str], DataStreamWriter]]:
    """Return all streaming jobs that read an inbox directory, keyed by function name."""
    return _find_functions_with_parameter("inbox", streams)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for command, jobs in (
            ("run", discover_queries()),
            ("stream", discover_streams()),
        ):
            for name, job in jobs.items():
                print(f"{command:7}{name:35} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rentlake").setLevel(logging.INFO)
    options.handler(
        SparkSession.getActiveSession() or build_session(options.cores), options
    )


def _find_functions_with_parameter(
    parameter: str, *modules: ModuleType
) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and parameter in inspect.signature(function).parameters
    }


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the folders or files of a landing zone, without opening any file."""
    manifest = list_landing_zone(spark, options.landing)
    inventory_df = (
        manifest.orderBy("path")
        if options.files
        else folder_inventory(manifest).orderBy("folder")
    )
    inventory_df.show(options.rows, truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish bronze, silver and gold from a landing zone."""
    lake = Lakehouse(spark, options.root)
    landing_files = read_landing_zone(spark, options.landing)
    full_refresh(lake, landing_files, **_build_refresh_options(options)).show(
        truncate=False
    )
    print("Skipped files")
    skipped_files(lake).orderBy("path").show(truncate=False)


def _refresh_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish all layers from one large export per source."""
    lake = Lakehouse(spark, options.root)
    exports = (options.listings, options.sales, options.weather)
    report = refresh_from_exports(
        lake,
        *exports,
        split_lines=options.split_lines,
        **_build_refresh_options(options),
    )
    report.show(truncate=False)


def _build_refresh_options(options: argparse.Namespace) -> dict[str, object]:
    def get_kwargs(cls: type) -> dict[str, object]:
        return {
            field.name: getattr(options, field.name)
            for field in fields(cls)
            if field.name in _ASSUMPTION_HELP
        }

    assumptions = Assumptions(
        temperature_limits=TemperatureLimits(**get_kwargs(TemperatureLimits)),
        **get_kwargs(Assumptions),
    )
    return {
        "assumptions": assumptions,
        "refresh_id": options.refresh_id,
        "also": sum(options.also, ()),
    }


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the investment report from the published tables."""
    for title, section_df in build_investment_report(
        Lakehouse(spark, options.root)
    ).items():
        print(title)
        section_df.show(options.rows, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job on the refreshed lakehouse or on a folder of raw tables."""
    spark.conf.set(ROOT_SETTING, options.root)
    result = discover_queries()[options.job](spark, options.data or options.root)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream files from an inbox folder, resuming from the job's last checkpoint."""
    trigger = (
        {"processingTime": f"{options.every} seconds"}
        if options.every
        else {"availableNow": True}
    )
    writer = discover_streams()[options.job](
        Lakehouse(spark, options.root), options.inbox
    )
    writer.trigger(**trigger).start().awaitTermination()


def _merge_updates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of listing updates into silver and republish the downstream gold tables."""
    lake = Lakehouse(spark, options.root)
    updates = read_delivery(spark, options.updates, "listing_updates")
    if options.defer:
        merging.record_updates(lake, updates)
    else:
        merging.apply_updates(lake, updates)


def _load_stats(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert sales deliveries into the area statistics, replacing any that were already loaded."""
    sales.load_stats(
        Lakehouse(spark, options.root),
        read_delivery(spark, options.sales, "property_sales"),
    )


def _apply_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add one sales delivery to the monthly table, backfilling earlier deliveries on the first run."""
    lake = Lakehouse(spark, options.root)
    raw_sales = read_delivery(spark, options.sales, "property_sales")
    if lake.current(sales.MONTHLY_SALES) is None:
        sales.publish_monthly_sales(lake, raw_sales, before=options.delivered_at)
    sales.apply_delivery(lake, raw_sales, options.delivered_at)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that contain only superseded data, for a retention job to remove."""
    lake = Lakehouse(spark, options.root)
    for table in lake.tables():
        for folder in lake.superseded(table):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentlake", description="Property-investment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Handler, needs_root: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if needs_root:
            subparser.add_argument(
                "--root", required=True, help="folder that holds the published tables"
            )
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this machine with so many cores, not on the cluster",
        )
        return subparser

    subparsers.add_parser("list", help="List the jobs that `run` and `stream` know.")

    inventory = add_command("inventory", _inventory, needs_root=False)
    refresh = add_command("refresh", _refresh)
    for command in (inventory, refresh):
        command.add_argument(
            "--landing",
            required=True,
            help="folder with listings/, property_sales/ and workbooks",
        )
    inventory.add_argument(
        "--files", action="store_true", help="show each file instead of each folder"
    )
    inventory.add_argument("--rows", type=int, default=100, help="rows to show")

    exports = add_command("refresh-exports", _refresh_exports)
    exports.add_argument("--listings", required=True, help="CSV export of the listings")
    exports.add_argument(
        "--sales", required=True, help="CSV export of the property sales"
    )
    exports.add_argument(
        "--weather", required=True, help="xlsx workbook with the daily weather"
    )
    exports.add_argument(
        "--split-lines",
        action="store_true",
        help="split files among tasks; no field may span lines",
    )

    for command in (refresh, exports):
        command.add_argument(
            "--refresh-id",
            help="name of this refresh; give it again to resume after a stop",
        )
        append_kwargs = {"dest": "also", "action": "append_const", "default": []}
        command.add_argument(
            "--all-gold",
            const=tables.EXTRA_GOLD,
            help="add rentals and weather trends",
            **append_kwargs,
        )
        command.add_argument(
            "--typed-bronze",
            const=tables.TYPED_BRONZE,
            help="add bronze with types",
            **append_kwargs,
        )
        for field in (*fields(Assumptions), *fields(TemperatureLimits)):
            if field.name in _ASSUMPTION_HELP:
                type_kwargs = (
                    {"action": "store_true"}
                    if field.type is bool
                    else {"type": field.type}
                )
                flag = f"--{field.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    default=field.default,
                    help=_ASSUMPTION_HELP[field.name],
                    **type_kwargs,
                )

    add_command("report", _report).add_argument(
        "--rows", type=int, default=12, help="rows to show per section"
    )

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=discover_queries(),
        metavar="JOB",
        help="a name that `list` shows",
    )
    run.add_argument(
        "--data", help="folder with raw tables to read instead of the published ones"
    )
    run.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    run.add_argument("--rows", type=int, default=20, help="rows to show")

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job",
        choices=discover_streams(),
        metavar="JOB",
        help="a name that `list` shows",
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--every",
        type=int,
        help="seconds between batches; without it, catch up and stop",
    )

    merge = add_command("merge-updates", _merge_updates)
    merge.add_argument("--updates", required=True, help="Parquet listing updates")
    merge.add_argument(
        "--defer",
        action="store_true",
        help="only record them; the next merge applies them too",
    )

    stats = add_command("load-stats", _load_stats)
    delivery = add_command("apply-delivery", _apply_delivery)
    for command in (stats, delivery):
        command.add_argument("--sales", required=True, help="Parquet raw sales")
    delivery.add_argument(
        "--delivered-at",
        required=True,
        type=datetime.fromisoformat,
        help="time of the delivery",
    )

    add_command("superseded", _superseded)
    return parser
