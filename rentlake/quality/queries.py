"""Data quality reports over a data directory. See `plans.inputs` for the expected layout."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.plans import inputs
from rentlake.plans import tables as t
from rentlake.plans.rules import listing_rules
from rentlake.quality import (
    accounting,
    crosswalk,
    deliveries,
    landed,
    neighborhoods,
    profiles,
    quarantine,
)
from rentlake.sources.raw import read_raw
from rentlake.storage.lakehouse import Lakehouse
from rentlake.storage.scratch import materialize


def landing_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed file's raw headers to their bronze and silver column names."""
    return landed.header_map(read_raw(spark, data_dir, "landing_files"))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types from all its values to detect schema drift between deliveries."""
    return landed.inferred_types(read_raw(spark, data_dir, "landing_files"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, cardinality and mode to detect placeholders and skew."""
    raw_tables = {
        name: inputs.load_bronze_as_raw(spark, data_dir, table)
        for table, name in inputs.RAW_TABLES.items()
    }
    return profiles.column_profiles(raw_tables)


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate earlier content and are therefore loaded into bronze twice."""
    text_files, workbooks = (
        read_raw(spark, data_dir, name)
        for name in ("landing_files", "weather_workbooks")
    )
    return deliveries.find_duplicate_files(text_files, workbooks)


def sales_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rejection rate and price distribution of each month's sales deliveries with the prior 12 months."""
    return deliveries.sales_drift(read_raw(spark, data_dir, "property_sales"))


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected listings and return their checked columns with all validation failures."""
    rejected = quarantine.rejected_listings(
        inputs.load_bronze_as_raw(spark, data_dir, t.BRONZE_LISTINGS)
    )
    published = Lakehouse.of_session(spark).publish(
        quarantine.LISTING_QUARANTINE, rejected
    )
    return published.select("id", *listing_rules().checks, "failed_columns", "copies")


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected sales, classifying invalid values as missing, unreadable or out of range."""
    rejected = quarantine.rejected_sales(
        inputs.load_bronze_as_raw(spark, data_dir, t.BRONZE_SALES)
    )
    published = Lakehouse.of_session(spark).publish(
        quarantine.SALES_QUARANTINE, rejected
    )
    return published.select(
        "row_index", "address", "failed_column", "raw_value", "reason"
    )


def sales_without_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales and deduplicate those resubmitted under a new export index."""
    return quarantine.deduplicate_resubmitted_sales(
        read_raw(spark, data_dir, "property_sales")
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost or truncated by casting, per converted column."""
    return accounting.cast_losses(
        *(inputs.load_bronze_as_raw(spark, data_dir, table) for table in t.BRONZE)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts across layers: removed as duplicates, rejected, dropped by a join, or used."""
    return accounting.reconciliation(
        *(inputs.load_bronze_as_raw(spark, data_dir, table) for table in t.BRONZE)
    )


def unmatched_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the areas dropped from the yield tables because they appear in only one source."""
    return neighborhoods.unmatched_areas(inputs.area_totals(spark, data_dir))


def neighborhood_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the misspelt neighbourhood names of both sources under their most common spelling."""
    return neighborhoods.spelling_groups(inputs.area_totals(spark, data_dir))


def neighborhood_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map abbreviated, split and misspelt names in the sales register to listing neighbourhoods."""
    mapping = crosswalk.crosswalk(inputs.area_totals(spark, data_dir))
    return Lakehouse.of_session(spark).publish(t.NEIGHBORHOOD_CROSSWALK, mapping)


def crosswalked_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's yield including sales recovered by the crosswalk, and count the recovered sales."""
    totals = materialize(inputs.area_totals(spark, data_dir))
    return crosswalk.recovered_yield(totals, crosswalk.crosswalk(totals))
