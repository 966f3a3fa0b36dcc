"""Data quality checks on supplier deliveries: duplicate files and distribution drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.plans.rules import AS_OF_YEAR, sale_rules
from rentlake.storage.scratch import materialize


def find_duplicate_files(text_files: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return each landed file that duplicates an earlier file's content, along with the first occurrence.

    Bronze ingests duplicate files again, so its row counts overstate the delivery. Files are compared by hash,
    so their content is never shuffled. Empty files are not treated as duplicates.
    """
    files = text_files.withColumn(
        "content", F.col("content").cast("binary")
    ).unionByName(workbooks)
    size = F.octet_length("content").cast("bigint").alias("size_bytes")
    digests = materialize(
        files.select(
            "path", "modified_at", size, F.sha2("content", 256).alias("digest")
        )
    )
    first_occurrences = digests.groupBy("digest").agg(
        F.min(F.struct("modified_at", "path")).alias("first")
    )
    return (
        digests.join(first_occurrences, "digest")
        .filter((F.col("size_bytes") > 0) & (F.col("path") != F.col("first.path")))
        .select(
            "path",
            "modified_at",
            "size_bytes",
            F.col("first.path").alias("first_path"),
            F.col("first.modified_at").alias("first_modified_at"),
        )
    )


def sales_drift(
    raw_sales: DataFrame, lookback_months: int = 12, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compare each month's sales deliveries with a trailing baseline to detect broken exports early.

    `rejected_share` is the fraction of raw rows that fail validation. `price_drift` is the total variation
    distance between the month's valid rows and the baseline's, over power-of-two price bands. The input is
    scanned once and aggregated to counts per month and band.
    """
    rules = sale_rules(as_of_year)
    price_band = F.when(rules.accepts(), F.length(F.bin(rules.typed["sale_price"])))
    is_current_month = F.col("age") == 0
    is_rejected = F.col("band").isNull()

    def sum_if(count_column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_column)).otherwise(0))

    def rejected_share(count_column: str) -> Column:
        return F.try_divide(sum_if(count_column, is_rejected), F.sum(count_column))

    def band_share(count_column: str) -> Column:
        return F.try_divide(
            count_column,
            sum_if(count_column, ~is_rejected).over(
                Window.partitionBy("delivery_month")
            ),
        )

    return (
        raw_sales.groupBy(
            F.trunc(F.col("delivered_at").cast("date"), "month").alias("month"),
            price_band.alias("band"),
        )
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_months))))
        .groupBy(F.add_months("month", F.col("age")).alias("delivery_month"), "band")
        .agg(
            sum_if("count", is_current_month).alias("own"),
            sum_if("count", ~is_current_month).alias("earlier"),
        )
        .withColumn(
            "shift",
            F.when(~is_rejected, F.abs(band_share("own") - band_share("earlier"))),
        )
        .groupBy("delivery_month")
        .agg(
            F.sum("own").alias("raw_rows"),
            rejected_share("own").alias("rejected_share"),
            rejected_share("earlier").alias("usual_rejected_share"),
            (F.sum("shift") / 2).alias("price_drift"),
        )
        .filter(F.col("raw_rows") > 0)
    )
