"""CLI entry points that connect each streaming job to an input folder and a lakehouse's published tables."""

from pyspark.sql.streaming import DataStreamWriter

from rentlake.plans import gold
from rentlake.plans import tables as t
from rentlake.sources.landing import (
    LISTINGS_FOLDER,
    SALES_FOLDER,
    empty_files,
    list_landing_zone,
    stream_landing_zone,
)
from rentlake.sources.raw import stream_raw
from rentlake.storage.lakehouse import Lakehouse
from rentlake.storage.scratch import materialize
from rentlake.streaming import alerts, landing, listings, sales


def landing_ingest(lake: Lakehouse, inbox: str) -> DataStreamWriter:
    """Ingest new listing files from a landing zone into bronze and log each file's load status."""
    file_stream = stream_landing_zone(lake.spark, inbox, LISTINGS_FOLDER)
    return landing.ingest_listing_files(
        lake, file_stream, empty_files(list_landing_zone(lake.spark, inbox))
    )


def landing_to_gold(lake: Lakehouse, inbox: str) -> DataStreamWriter:
    """Update the investment opportunities table from new listing and sales files in a landing zone."""
    file_stream = stream_landing_zone(lake.spark, inbox, LISTINGS_FOLDER, SALES_FOLDER)
    return landing.carry_to_gold(
        lake, file_stream, empty_files(list_landing_zone(lake.spark, inbox))
    )


def silver_sales(lake: Lakehouse, inbox: str) -> DataStreamWriter:
    """Clean incoming raw sales and append them to the silver table, deduplicating across batches."""
    return sales.clean_sales(lake, stream_raw(lake.spark, inbox, "property_sales"))


def seasonal_trends(lake: Lakehouse, inbox: str) -> DataStreamWriter:
    """Update monthly rental and temperature metrics as raw sales arrive."""
    daily_weather = materialize(gold.daily_weather(lake.read(t.SILVER_WEATHER)))
    raw_sales = stream_raw(lake.spark, inbox, "property_sales")
    return sales.monthly_trends(
        lake, raw_sales, lake.read(t.NEIGHBORHOOD_STATS), daily_weather
    )


def borough_roi(lake: Lakehouse, inbox: str) -> DataStreamWriter:
    """Update each borough's revenue and ROI as listing updates arrive."""
    prices = materialize(gold.borough_prices(lake.read(t.SILVER_SALES)))
    updates = stream_raw(lake.spark, inbox, "listing_updates")
    return listings.borough_returns(lake, updates, lake.read(t.SILVER_LISTINGS), prices)


def listing_scores(lake: Lakehouse, inbox: str) -> DataStreamWriter:
    """Score each incoming listing update against the published area metrics."""
    updates = stream_raw(lake.spark, inbox, "listing_updates")
    return listings.score_updates(lake, updates, lake.read(t.INVESTMENT_OPPORTUNITIES))


def price_jump_alerts(lake: Lakehouse, inbox: str) -> DataStreamWriter:
    """Emit an alert when an incoming update at least doubles or halves a listing's nightly price."""
    return alerts.price_jumps(lake, stream_raw(lake.spark, inbox, "listing_updates"))
