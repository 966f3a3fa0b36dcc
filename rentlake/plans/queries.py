"""Jobs that publish medallion tables from a data directory and return the results.

All jobs write to `Lakehouse.of_session`. Silver and gold jobs get their inputs from `inputs.load_refresh_sources`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.plans import gold, silver
from rentlake.plans import tables as t
from rentlake.plans.bronze import EXPORT_INDEX_COLUMN
from rentlake.plans.inputs import load_refresh_sources, load_bronze_as_raw
from rentlake.plans.refresh import read_assumptions, full_refresh, refresh, run_report
from rentlake.plans.rules import TemperatureLimits
from rentlake.plans.steps import Assumptions
from rentlake.quality.profiles import stored_types
from rentlake.sources import landing
from rentlake.sources.raw import SALE_COLUMNS, read_raw
from rentlake.storage.lakehouse import Lakehouse, Table

# Comparison scenario for the default results: each value is the commonly used alternative to its default.
ALTERNATE_ASSUMPTIONS = Assumptions(
    as_of_year=2025,
    legacy_weather_cut=True,
    temperature_limits=TemperatureLimits(lowest_maximum=-20),
    borough_occupancy=0.7,
    area_occupancy=0.8,
    rank_by_borough=True,
)

_RAW_FILES = {
    t.LANDED_LISTING_FILES: "landing_files",
    t.LANDED_SALES_FILES: "landing_files",
    t.LANDED_WORKBOOKS: "weather_workbooks",
}


def landing_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bronze, silver and gold schemas if missing, and return the landing file manifest."""
    Lakehouse.of_session(spark).create_schemas()
    return _load_landed_files(spark, data_dir).manifest


def landing_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total bytes and latest arrival time for each landing folder."""
    return landing.folder_inventory(_load_landed_files(spark, data_dir).manifest)


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every layer from the landed files and report each table's row count and control total."""
    return full_refresh(
        Lakehouse.of_session(spark), _load_landed_files(spark, data_dir)
    )


def medallion_refresh_with_assumptions(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Assumptions] = (Assumptions(), ALTERNATE_ASSUMPTIONS),
) -> DataFrame:
    """Show how every silver and gold table moves when a trial lakehouse is refreshed under other assumptions."""
    lake = Lakehouse.new(spark)
    sources = load_refresh_sources(spark, data_dir, *t.SILVER)
    reports = []
    for run_number, assumptions in enumerate(runs, 1):
        published = refresh(
            lake,
            sources,
            t.SILVER_AND_ALL_GOLD,
            assumptions=assumptions,
            first_run=run_number,
        )
        reports.append(run_report(lake, published))
    report_df = reduce(DataFrame.union, reports)
    return report_df.select(
        F.col("written_by_run").alias("run"), "table_name", "row_count", "control_total"
    )


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed listing files as strings and log files rejected for a header mismatch."""
    sources = _read_file_tables(spark, data_dir, t.LANDED_LISTING_FILES)
    published = refresh(
        Lakehouse.of_session(spark),
        sources,
        [t.BRONZE_LISTINGS, t.REFUSED_LISTING_FILES],
    )
    return published[t.BRONZE_LISTINGS]


def bronze_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed sales files using each file's own header, and return the commonly used columns."""
    sources = _read_file_tables(spark, data_dir, t.LANDED_SALES_FILES)
    sales_df = refresh(
        Lakehouse.of_session(spark), sources, [t.BRONZE_SALES, t.SALES_FILE_HEADERS]
    )[t.BRONZE_SALES]
    zip_code = (
        F.col("zip_code")
        if "zip_code" in map(str.lower, sales_df.columns)
        else F.lit(None).cast("string")
    )
    output_columns = [F.col(name).alias(name) for name in SALE_COLUMNS]
    output_columns.insert(SALE_COLUMNS.index("address") + 1, zip_code.alias("zip_code"))
    return sales_df.select(
        F.col(EXPORT_INDEX_COLUMN).alias("row_index"), *output_columns
    )


def bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed weather workbooks as strings and log unreadable workbooks."""
    sources = _read_file_tables(spark, data_dir, t.LANDED_WORKBOOKS)
    tables = [t.BRONZE_WEATHER, t.WORKBOOK_LOG]
    return refresh(
        Lakehouse.of_session(spark), sources, tables, scratch=[t.SHEET_ROWS]
    )[t.BRONZE_WEATHER]


def typed_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed listing and sales files with types inferred from all values, and describe the columns."""
    sources = _read_file_tables(
        spark, data_dir, t.LANDED_LISTING_FILES, t.LANDED_SALES_FILES
    )
    tables = [*t.TYPED_BRONZE, t.REFUSED_LISTING_FILES, t.SALES_FILE_HEADERS]
    published = refresh(
        Lakehouse.of_session(spark),
        sources,
        tables,
        scratch=[t.BRONZE_LISTINGS, t.BRONZE_SALES],
    )
    return stored_types(
        {
            "listings": published[t.TYPED_LISTINGS],
            "property_sales": published[t.TYPED_SALES],
        }
    )


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated listings with numeric columns cast and invalid rows dropped."""
    return _publish(spark, data_dir, t.SILVER_LISTINGS)


def silver_property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish validated, deduplicated and typed sales with borough names."""
    return _publish(spark, data_dir, t.SILVER_SALES)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid daily weather readings with their season."""
    return _publish(spark, data_dir, t.SILVER_WEATHER)


def weather_positional_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce legacy weather results by dropping the first nine distinct rows in sort order before cleaning."""
    return silver.clean_weather(
        silver.drop_leading_rows(load_bronze_as_raw(spark, data_dir, t.BRONZE_WEATHER))
    )


def gold_property_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each borough's average property price, estimated annual revenue and return on investment."""
    return _publish(spark, data_dir, t.PROPERTY_REVENUE)


def gold_neighborhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing count and mean price, reviews and availability per area."""
    return _publish(spark, data_dir, t.NEIGHBORHOOD_STATS)


def gold_property_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales count and mean sale price per area."""
    return _publish(spark, data_dir, t.PROPERTY_STATS)


def gold_weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly temperatures alongside the baseline for each calendar month."""
    return _publish(spark, data_dir, t.WEATHER_TRENDS)


def gold_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts of listing-sale pairs in the same area, by sale date and building class."""
    return _publish(spark, data_dir, t.RENTALS)


def gold_high_demand_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten areas with the most listings."""
    return gold.high_demand_neighborhoods(
        _publish(spark, data_dir, t.HIGH_DEMAND_NEIGHBORHOODS)
    )


def gold_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each area's annual rental income as a percentage of its mean sale price; return highest first."""
    return _publish(spark, data_dir, t.RENTAL_YIELD).orderBy(F.desc("rental_yield"))


def gold_seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rental price, temperature and rental count by season and month; return in month order."""
    return _publish(spark, data_dir, t.SEASONAL_TRENDS).orderBy("month")


def gold_investment_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yield, price-to-rent ratio and occupancy for every area with both listings and sales."""
    return _publish(spark, data_dir, t.INVESTMENT_OPPORTUNITIES)


def gold_top_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten highest-scoring sold properties from the top three ranks of each neighbourhood."""
    return _publish(
        spark,
        data_dir,
        t.TOP_PROPERTIES,
        t.SILVER_SALES,
        t.NEIGHBORHOOD_STATS,
        t.INVESTMENT_OPPORTUNITIES,
    )


def gold_top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten highest-scoring listings from the top three ranks of each neighbourhood."""
    top_df = _publish(
        spark,
        data_dir,
        t.TOP_LISTINGS,
        t.SILVER_LISTINGS,
        t.PROPERTY_STATS,
        t.INVESTMENT_OPPORTUNITIES,
    )
    metric_columns = [
        "rental_yield",
        "occupancy_rate",
        "price_difference_percentage",
        "listing_score",
        "rank",
    ]
    return top_df.select(*gold.TOP_LISTING_SUMMARY_COLUMNS, *metric_columns)


def _load_landed_files(spark: SparkSession, data_dir: str) -> landing.LandedFiles:
    return landing.from_tables(
        *_read_file_tables(
            spark, data_dir, t.LANDED_LISTING_FILES, t.LANDED_WORKBOOKS
        ).values()
    )


def _read_file_tables(
    spark: SparkSession, data_dir: str, *landed: Table
) -> dict[Table, DataFrame]:
    return {table: read_raw(spark, data_dir, _RAW_FILES[table]) for table in landed}


def _publish(
    spark: SparkSession, data_dir: str, table: Table, *scratch: Table
) -> DataFrame:
    """Publish a single table using the assumptions from the data directory's last refresh.

    `scratch` lists inputs to materialize first, because they are read twice or a join needs their size statistics.
    """
    sources = load_refresh_sources(spark, data_dir, table)
    assumptions = read_assumptions(Lakehouse(spark, data_dir))
    return refresh(
        Lakehouse.of_session(spark),
        sources,
        [table],
        assumptions=assumptions,
        scratch=scratch,
    )[table]
