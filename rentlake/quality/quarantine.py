"""Quarantine of rows that fail validation, with failure reasons, and deduplication of resubmitted sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.names import quoted
from rentlake.operators.copies import with_copy_counts, deduplicate
from rentlake.plans.rules import AS_OF_YEAR, listing_rules, sale_rules
from rentlake.plans.silver import cast_sales
from rentlake.sources.raw import SALE_COLUMNS
from rentlake.storage.lakehouse import Table

LISTING_QUARANTINE = Table("audit", "listing_quarantine")
SALES_QUARANTINE = Table("audit", "sales_quarantine")


def rejected_listings(raw_listings: DataFrame) -> DataFrame:
    """Return each distinct rejected listing with its occurrence count (`copies`) and all its `failed_columns`."""
    rules = listing_rules()
    failed_columns = F.concat_ws(
        ",", *(F.when(rules.fails(name), name) for name in rules.checks)
    )
    return with_copy_counts(raw_listings.filter(rules.rejects())).withColumn(
        "failed_columns", failed_columns
    )


def rejected_sales(raw_sales: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Return each distinct rejected sale with its first `failed_column`, that column's `raw_value` and the `reason`."""
    rules = sale_rules(as_of_year)
    failures = (
        F.when(
            rules.fails(name),
            F.struct(
                F.lit(name).alias("failed_column"),
                F.col(name).alias("raw_value"),
                F.when(F.col(name).isNull(), "missing")
                .when(rules.typed[name].isNull(), "unreadable")
                .otherwise("out_of_range")
                .alias("reason"),
            ),
        )
        for name in rules.checks
    )
    rejected = deduplicate(raw_sales.filter(rules.rejects())).withColumn(
        "failure", F.coalesce(*failures)
    )
    return rejected.select(*map(quoted, raw_sales.columns), "failure.*")


def deduplicate_resubmitted_sales(
    raw_sales: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return cleaned sales, deduplicating rows that differ only in export index and delivery time."""
    rules = sale_rules(as_of_year)
    unique_sales = (
        deduplicate(raw_sales.filter(rules.accepts()))
        .groupBy(F.struct(*SALE_COLUMNS).alias("sale"))
        .agg(
            F.min("delivered_at").alias("first_delivered_at"),
            F.count("*").alias("submissions"),
        )
    )
    return cast_sales(
        unique_sales.select("sale.*", "first_delivered_at", "submissions"), rules
    )
