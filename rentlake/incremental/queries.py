"""Backfills that run the incremental jobs over the full history in a directory of raw tables.

Stateful jobs start from a new lakehouse, so each result depends only on that call's input.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.incremental import listings, merging, sales, supply
from rentlake.operators.batches import arrival_batch
from rentlake.plans import tables as t
from rentlake.plans.inputs import clean_listings, load_refresh_sources
from rentlake.plans.refresh import refresh, run_report
from rentlake.sources.raw import read_raw
from rentlake.storage.lakehouse import Lakehouse


def listings_upsert(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Merge the listing updates into the silver table, batched by arrival time."""
    lake = Lakehouse.new(spark)
    updates = read_raw(spark, data_dir, "listing_updates")
    lake.publish(t.SILVER_LISTINGS, clean_listings(spark, data_dir))
    batch_col = arrival_batch(updates, "received_at", batches)
    for batch_id in range(batches):
        merging.record_updates(lake, updates.filter(batch_col == batch_id))
        merging.merge_recorded_updates(lake)
    return lake.read(t.SILVER_LISTINGS)


def medallion_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the listing updates through silver to gold, and report each table's before and after totals."""
    lake = Lakehouse.new(spark)
    tables = t.SILVER_AND_ALL_GOLD
    report_before = run_report(
        lake, refresh(lake, load_refresh_sources(spark, data_dir, *t.SILVER), tables)
    )
    merging.apply_updates(lake, read_raw(spark, data_dir, "listing_updates"))
    report_after = run_report(lake, {table: lake.read(table) for table in tables})
    previous_totals = report_before.drop("written_by_run").toDF(
        "table_name", "previous_count", "previous_total"
    )
    return previous_totals.join(report_after, "table_name")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 price history of each updated listing."""
    history = listings.build_price_history(read_raw(spark, data_dir, "listing_updates"))
    return Lakehouse.of_session(spark).publish(listings.PRICE_HISTORY, history)


def monthly_listing_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end listing count and mean price for each area."""
    return supply.compute_month_end_supply(
        clean_listings(spark, data_dir), read_raw(spark, data_dir, "listing_updates")
    )


def incremental_property_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build area sales statistics incrementally, storing a snapshot after each delivery year."""
    return sales.load_stats(
        Lakehouse.new(spark), read_raw(spark, data_dir, "property_sales")
    )


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest sales delivery to the monthly table, overwriting only the affected partitions."""
    lake = Lakehouse.new(spark)
    raw_sales = read_raw(spark, data_dir, "property_sales")
    latest_delivered_at = (
        raw_sales.agg(F.max("delivered_at")).first()[0] or datetime.min
    )
    sales.publish_monthly_sales(lake, raw_sales, before=latest_delivered_at)
    sales.apply_delivery(lake, raw_sales, latest_delivered_at)
    return sales.build_restatement(lake, latest_delivered_at)
