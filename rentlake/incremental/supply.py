"""Reconstruct listing supply over time from the initial listings and their updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.calendar import epoch_month
from rentlake.functions.places import AREA_KEY, with_listing_area
from rentlake.incremental.listings import VERSION_COLUMNS, listing_changes
from rentlake.storage.scratch import materialize


def compute_month_end_supply(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each area's month-end listing count and mean price for every month that the updates span.

    Instead of building snapshots, each validity period adds to its area's running totals when it starts
    and subtracts from them when it ends. Totals are forward-filled across months with no changes.
    """
    changes = materialize(_get_last_change_per_month(updates))
    min_month, max_month = (
        F.lit(month).cast("date")
        for month in changes.agg(F.min("month"), F.max("month")).first()
    )
    first_changes = changes.filter("is_first").select(
        "id", F.col("month").alias("until")
    )
    initial_periods = (
        with_listing_area(listings)
        .join(first_changes, "id", "left")
        .withColumn("month", min_month)
    )

    period_columns = [*AREA_KEY, "price", "month", "until"]
    periods = initial_periods.select(*period_columns).union(
        changes.filter("is_live").select(*period_columns)
    )
    signed_deltas = F.stack(F.lit(2), "month", F.lit(1), "until", F.lit(-1)).alias(
        "month", "sign"
    )
    area_window = Window.partitionBy(*AREA_KEY).orderBy("month")
    next_change_month = F.coalesce(
        F.lead("month").over(area_window), F.add_months(max_month, 1)
    )
    return (
        periods.select(*AREA_KEY, "price", signed_deltas)
        .dropna(subset="month")
        .groupBy(*AREA_KEY, "month")
        .agg(
            F.sum(F.sum("sign")).over(area_window).alias("listing_count"),
            F.sum(F.sum(F.col("sign") * F.col("price")))
            .over(area_window)
            .alias("price_total"),
            (epoch_month(next_change_month) - epoch_month("month")).alias("months"),
        )
        .filter(F.col("listing_count") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .select(
            F.add_months("month", F.col("step")).alias("month"),
            *AREA_KEY,
            "listing_count",
            F.try_divide("price_total", "listing_count").alias("avg_rental_price"),
        )
    )


def _get_last_change_per_month(updates: DataFrame) -> DataFrame:
    """Return the latest change per listing and month, with `until` set to the month of its next change."""
    id_window = Window.partitionBy("id").orderBy("month")
    return (
        with_listing_area(listing_changes(updates))
        .groupBy(
            "id", F.trunc(F.col("changed_at").cast("date"), "month").alias("month")
        )
        .agg(
            F.max_by(
                F.struct("is_live", *AREA_KEY, "price"), F.struct(*VERSION_COLUMNS)
            ).alias("change")
        )
        .select(
            "id",
            "month",
            "change.*",
            F.lead("month").over(id_window).alias("until"),
            F.lag("month").over(id_window).isNull().alias("is_first"),
        )
    )
