"""Maintain sales statistics incrementally from counts and sums, without rereading earlier deliveries.

Duplicate raw rows share a delivery timestamp, so each delivery can be cleaned independently.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.places import AREA_KEY, with_sale_area
from rentlake.operators.tasks import repartition_by_keys
from rentlake.plans.silver import clean_sales
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.scratch import materialize

DELIVERY_TOTALS = Table("state", "sales_totals_by_delivery", partition_by="load_year")
STATS_BY_LOAD = Table("gold", "property_stats_by_load", partition_by="load_year")
MONTHLY_SALES = Table("gold", "monthly_sales", partition_by="sale_month")

_MONTH_KEY = ["sale_month", "borough_name"]


def load_stats(lake: Lakehouse, raw_sales: DataFrame) -> DataFrame:
    """Upsert complete deliveries into the area statistics and return a cumulative snapshot per delivery year.

    Totals are stored per delivery, so deliveries can be loaded individually or by year, in any order.
    Reloading a delivery replaces its totals: replays are idempotent, and a correction restates its
    year and all later years. Earlier years and previously loaded raw rows are not touched.
    """
    deliveries = raw_sales.select("delivered_at").distinct()
    totals = (
        with_sale_area(clean_sales(raw_sales))
        .groupBy(*AREA_KEY, "delivered_at")
        .agg(*_total_aggregates())
    )
    # Add a marker row with null totals per delivery, so that deliveries with no valid sales are tracked too.
    totals_with_markers = totals.unionByName(deliveries, allowMissingColumns=True)
    new_totals = materialize(
        totals_with_markers.withColumn("load_year", F.year("delivered_at"))
    )
    changed_years = new_totals.agg(F.collect_set("load_year")).first()[0]
    if lake.current(DELIVERY_TOTALS):
        stored_totals = lake.read(DELIVERY_TOTALS).filter(
            F.col("load_year").isin(changed_years)
        )
        new_totals = new_totals.unionByName(
            stored_totals.join(
                new_totals.select("delivered_at").distinct(),
                "delivered_at",
                "left_anti",
            )
        )
    stored_totals = lake.replace_partitions(DELIVERY_TOTALS, new_totals)

    deltas = (
        stored_totals.dropna(subset="sales_count")
        .drop("delivered_at")
        .withColumn("added_count", F.col("sales_count"))
    )
    snapshots = (
        lake.read(STATS_BY_LOAD)
        if lake.current(STATS_BY_LOAD)
        else lake.publish(STATS_BY_LOAD, deltas.limit(0))
    )
    loaded_years = sorted(map(int, lake.current(DELIVERY_TOTALS).partitions))
    for previous_year, year in zip([None, *loaded_years], loaded_years):
        if any(changed_year <= year for changed_year in changed_years):
            previous_df = snapshots.filter(
                F.col("load_year") == previous_year
            ).withColumn("added_count", F.lit(0))
            sums = (
                F.sum(name).alias(name)
                for name in ("added_count", "sales_count", "price_total")
            )
            snapshot = (
                deltas.filter(F.col("load_year") == year)
                .unionByName(previous_df)
                .groupBy(*AREA_KEY)
                .agg(*sums)
            )
            snapshots = lake.replace_partitions(
                STATS_BY_LOAD, snapshot.withColumn("load_year", F.lit(year)), [year]
            )
    return snapshots.select(
        "load_year", *AREA_KEY, "added_count", "sales_count", _mean_price()
    )


def publish_monthly_sales(
    lake: Lakehouse, raw_sales: DataFrame, before: datetime
) -> DataFrame:
    """Publish sales totals per month and borough, partitioned by month, from deliveries before the cutoff."""
    totals = _compute_monthly_totals(
        raw_sales.filter(F.col("delivered_at") < _timestamp_literal(before))
    )
    restatement_defaults = {
        "previous_count": F.col("sales_count"),
        "previous_total": F.col("price_total"),
        "restated_by": F.lit(None).cast("timestamp_ntz"),
    }
    monthly_df = repartition_by_keys(
        totals.withColumns(restatement_defaults), "sale_month"
    )
    return lake.publish(
        MONTHLY_SALES, monthly_df, complete_before=before.isoformat(), applied=[]
    )


def apply_delivery(
    lake: Lakehouse, raw_sales: DataFrame, delivered_at: datetime
) -> None:
    """Add one delivery to the monthly table, overwriting only the month partitions in which it has sales.

    Applied deliveries are recorded in the same commit as the data, so this operation is idempotent.
    """
    metadata = lake.notes(MONTHLY_SALES)
    delivery_ts = delivered_at.isoformat()
    if delivery_ts < metadata["complete_before"] or delivery_ts in metadata["applied"]:
        return

    new_totals = materialize(
        _compute_monthly_totals(
            raw_sales.filter(F.col("delivered_at") == _timestamp_literal(delivered_at))
        )
    )
    changed_months = new_totals.agg(F.collect_set("sale_month")).first()[0]
    if not changed_months:
        return

    stored_df = lake.read(MONTHLY_SALES).filter(
        F.col("sale_month").isin(changed_months)
    )
    previous_df = stored_df.withColumns(
        {"previous_count": F.col("sales_count"), "previous_total": F.col("price_total")}
    )
    restated_df = (
        previous_df.unionByName(new_totals, allowMissingColumns=True)
        .groupBy(*_MONTH_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sales_count", "price_total", "previous_total")
            ),
            F.zeroifnull(F.sum("previous_count")).alias("previous_count"),
            _timestamp_literal(delivered_at).alias("restated_by"),
        )
    )
    lake.replace_partitions(
        MONTHLY_SALES,
        repartition_by_keys(restated_df, "sale_month"),
        applied=[*metadata["applied"], delivery_ts],
    )


def build_restatement(lake: Lakehouse, delivered_at: datetime) -> DataFrame:
    """Return monthly sales before and after the given delivery, which must be the last one applied."""
    is_restated = F.col("restated_by").eqNullSafe(_timestamp_literal(delivered_at))
    previous_count, previous_total = (
        F.when(is_restated, F.col(previous_col)).otherwise(F.col(current_col))
        for previous_col, current_col in (
            ("previous_count", "sales_count"),
            ("previous_total", "price_total"),
        )
    )
    return lake.read(MONTHLY_SALES).select(
        *_MONTH_KEY,
        "sales_count",
        _mean_price(),
        previous_count.alias("previous_count"),
        F.try_divide(previous_total, previous_count).alias("previous_avg_price"),
        is_restated.alias("month_rewritten"),
    )


def _compute_monthly_totals(raw_sales: DataFrame) -> DataFrame:
    dated_sales = clean_sales(raw_sales).filter(F.col("sale_date").isNotNull())
    return dated_sales.groupBy(
        F.trunc("sale_date", "month").alias("sale_month"), "borough_name"
    ).agg(*_total_aggregates())


def _total_aggregates() -> list[Column]:
    return [F.count("*").alias("sales_count"), F.sum("sale_price").alias("price_total")]


def _mean_price() -> Column:
    return (F.col("price_total") / F.col("sales_count")).alias("avg_sale_price")


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
