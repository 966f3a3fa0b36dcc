"""Load a job's bronze, silver and gold inputs from its data directory.

If the directory is the root of a refreshed lakehouse, inputs are read from its published tables, so raw
data is cleaned once for all jobs. Otherwise they are computed from the rows that the landing streams
have appended to bronze, or from the raw tables in the directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rentlake.functions.names import with_lower_case_names
from rentlake.plans import market
from rentlake.plans import tables as t
from rentlake.plans.bronze import EXPORT_INDEX_COLUMN
from rentlake.plans.refresh import read_assumptions
from rentlake.plans.steps import Step, medallion_plan
from rentlake.sources.raw import read_raw
from rentlake.storage.appending import BATCH_ID_COLUMN
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.scratch import materialize_all

RAW_TABLES = {
    t.BRONZE_LISTINGS: "listings",
    t.BRONZE_SALES: "property_sales",
    t.BRONZE_WEATHER: "weather_sheet",
}
_STREAMED_TABLES = {
    t.BRONZE_LISTINGS: (t.ARRIVED_LISTINGS, "path"),
    t.BRONZE_SALES: (t.ARRIVED_SALES,),
}


def load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a medallion table if it is published in `data_dir`; otherwise build it from the data available there."""
    lake = Lakehouse(spark, data_dir)
    return _read_or_build(lake, medallion_plan(read_assumptions(lake)), table)


def load_refresh_sources(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Load the upstream tables needed to refresh `tables`: silver where published, otherwise bronze."""
    lake, sources = Lakehouse(spark, data_dir), {}
    plan = medallion_plan(read_assumptions(lake))
    dependencies = [source for table in tables for source in plan[table].inputs]
    while dependencies:
        source = dependencies.pop()
        if not (
            source in t.BRONZE or (source.layer == "silver" and lake.current(source))
        ):
            dependencies += plan[source].inputs
        elif source not in sources:
            sources[source] = _read_or_build(lake, plan, source)
    return sources


def materialize_unless_published(data_dir: str, *dfs: DataFrame) -> list[DataFrame]:
    """Materialize DataFrames derived from the tables in `data_dir` for reuse, unless those tables are published."""
    if Lakehouse(dfs[0].sparkSession, data_dir).current(t.INVESTMENT_OPPORTUNITIES):
        return list(dfs)
    return materialize_all(*dfs)


def load_bronze_as_raw(
    spark: SparkSession, data_dir: str, bronze_table: Table
) -> DataFrame:
    """Load a bronze table with its columns renamed to match the raw table."""
    return with_lower_case_names(
        load_table(spark, data_dir, bronze_table)
    ).withColumnRenamed(EXPORT_INDEX_COLUMN, "row_index")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver listings table."""
    return load_table(spark, data_dir, t.SILVER_LISTINGS)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver sales table."""
    return load_table(spark, data_dir, t.SILVER_SALES)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver weather table."""
    return load_table(spark, data_dir, t.SILVER_WEATHER)


def listings_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the silver listings and sales tables."""
    return clean_listings(spark, data_dir), clean_sales(spark, data_dir)


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-area counts and sums from the silver listings and sales."""
    return market.area_totals(*listings_and_sales(spark, data_dir))


def neighborhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold neighbourhood statistics table."""
    return load_table(spark, data_dir, t.NEIGHBORHOOD_STATS)


def property_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold property statistics table."""
    return load_table(spark, data_dir, t.PROPERTY_STATS)


def opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold investment opportunities table."""
    return load_table(spark, data_dir, t.INVESTMENT_OPPORTUNITIES)


def _read_or_build(
    lake: Lakehouse, plan: Mapping[Table, Step], table: Table
) -> DataFrame:
    if lake.current(table):
        return lake.read(table)
    streamed_table, *lineage_columns = _STREAMED_TABLES.get(table, [None])
    if streamed_table and lake.current(streamed_table):
        return lake.read(streamed_table).drop(BATCH_ID_COLUMN, *lineage_columns)
    if table in RAW_TABLES:
        return read_raw(lake.spark, lake.root, RAW_TABLES[table])
    return plan[table].build(
        *(_read_or_build(lake, plan, source) for source in plan[table].inputs)
    )
