"""Analyses that join sales with weather data.

The unpartitioned windows in this module process one row per calendar day, regardless of input size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.plans.gold import daily_weather


def find_gaps(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Find gaps in the cleaned weather data between the first and last sale, with sales totals for each gap."""
    daily_sales = (
        sales.groupBy(F.col("sale_date").alias("date"))
        .agg(
            F.count("*").alias("sales_count"), F.sum("sale_price").alias("sales_value")
        )
        .filter(F.col("date").isNotNull())
    )
    sales_aggregates = (
        F.sum(F.when(F.col("day") == F.col("date"), F.col(name)).otherwise(0)).alias(
            name
        )
        for name in ("sales_count", "sales_value")
    )
    return (
        _forward_fill(daily_sales)
        .join(weather.select(F.col("date").alias("day")).distinct(), "day", "left_anti")
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn(
            "run", F.unix_date("day") - F.row_number().over(Window.orderBy("day"))
        )
        .groupBy("run")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").cast("int").alias("day_count"),
            *sales_aggregates,
        )
        .drop("run")
    )


def with_latest_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each sale to the latest temperature on or before its sale date, with no staleness limit.

    Forward-filling the weather data turns the as-of join into an equi-join on date.
    """
    weather_by_day = daily_weather(weather)
    max_weather_date = weather.agg(F.max("date")).scalar()
    return (
        sales.withColumn(
            "day",
            F.when(
                F.col("sale_date").isNotNull(), F.least("sale_date", max_weather_date)
            ),
        )
        .join(_forward_fill(weather_by_day), "day", "left")
        .select(
            "borough_name",
            "address",
            "sale_price",
            "sale_date",
            F.col("date").alias("weather_date"),
            "mean_temperature",
            F.datediff("sale_date", "date").alias("days_stale"),
        )
    )


def aggregate_by_temperature_band(
    sales: DataFrame, weather: DataFrame, band_width: int = 5
) -> DataFrame:
    """Compute sales per day and mean sale price by borough and daily mean temperature band."""
    daily_bands = daily_weather(weather).select(
        F.col("date").alias("sale_date"),
        (F.floor(F.col("mean_temperature") / band_width) * band_width)
        .cast("int")
        .alias("band_start"),
    )
    return (
        sales.join(
            daily_bands.withColumn(
                "day_count", F.count("*").over(Window.partitionBy("band_start"))
            ),
            "sale_date",
        )
        .groupBy("borough_name", "band_start", "day_count")
        .agg(
            F.count("*").alias("sales_count"),
            (F.count("*") / F.col("day_count")).alias("sales_per_day"),
            F.avg("sale_price").alias("avg_sale_price"),
        )
    )


def _forward_fill(daily_df: DataFrame) -> DataFrame:
    """Repeat each row for every `day` from its `date` up to, but excluding, the next row's `date`."""
    end_date = F.coalesce(
        F.date_sub(F.lead("date").over(Window.orderBy("date")), 1), F.col("date")
    )
    return (
        daily_df.withColumn("until", end_date)
        .withColumn("day", F.explode(F.sequence("date", "until")))
        .drop("until")
    )
