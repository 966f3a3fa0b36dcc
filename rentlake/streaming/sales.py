"""Streaming jobs that clean and aggregate sales.

Sales can arrive years late and late data must not be dropped, so these jobs set no watermark. Their state
holds one key per cleaned sale: run them with the RocksDB state store, which keeps state off-heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlake.functions.calendar import season
from rentlake.plans import gold, silver
from rentlake.plans.rules import AS_OF_YEAR
from rentlake.plans.tables import SILVER_SALES
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.streaming.salting import SALT_COLUMN, replicate_for_salts, add_salt
from rentlake.streaming.sinks import build_append_writer, build_foreach_batch_writer

MONTHLY_TRENDS = Table("gold", "monthly_trends")


def clean_sales(
    lake: Lakehouse, raw_sales: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataStreamWriter:
    """Clean incoming sales with the batch job's rules and append them to silver, deduplicating across batches."""
    return build_append_writer(
        lake, SILVER_SALES, silver.clean_sales(raw_sales, as_of_year)
    )


def monthly_trends(
    lake: Lakehouse,
    raw_sales: DataFrame,
    supply: DataFrame,
    days: DataFrame,
    as_of_year: int = AS_OF_YEAR,
) -> DataStreamWriter:
    """Republish rental and temperature metrics by sale month after each batch.

    `supply` and `days` are the materialized outputs of `gold.neighborhood_stats` and `gold.daily_weather`.
    """
    # Salt before cleaning, so that sales differing only in their export index are also spread across tasks.
    sales = gold.join_daily_weather(
        silver.clean_sales(add_salt(raw_sales), as_of_year),
        replicate_for_salts(days),
        [SALT_COLUMN],
    )
    trends = (
        gold.join_neighborhood_stats(
            sales, replicate_for_salts(supply), also_on=[SALT_COLUMN]
        )
        .groupBy(
            F.trunc("sale_date", "month").alias("sale_month"),
            season(F.month("sale_date")).alias("season"),
        )
        .agg(*gold.rental_averages())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.publish(MONTHLY_TRENDS, batch_df, batch_id=batch_id)

    return build_foreach_batch_writer(
        lake, MONTHLY_TRENDS, trends, process_batch
    ).outputMode("complete")
