"""Streaming ingestion from the landing zone: listings into bronze, or listings and sales through to gold."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from rentlake.functions.places import AREA_KEY, LISTING_COLUMN_MAP
from rentlake.operators.copies import with_fewer_copies
from rentlake.plans import bronze, gold, market, silver
from rentlake.plans.tables import (
    ARRIVED_LISTINGS,
    ARRIVED_SALES,
    INVESTMENT_OPPORTUNITIES,
)
from rentlake.session import run_concurrently
from rentlake.sources import delimited, landing
from rentlake.sources.raw import LISTING_COLUMNS
from rentlake.storage.appending import BATCH_ID_COLUMN, append_batch
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.schema_rules import SchemaRule
from rentlake.streaming.sinks import add_to_totals, build_foreach_batch_writer

LOAD_LOG = Table("audit", "listing_load_log", partition_by=BATCH_ID_COLUMN)
INCREMENTAL_LISTINGS = Table("silver", "listings", partition_by=BATCH_ID_COLUMN)
INCREMENTAL_SALES = Table("silver", "property_sales", SchemaRule.MERGE, BATCH_ID_COLUMN)
LATEST_BATCH = Table("state", "latest_landing_batch")
AREA_TOTALS = Table("state", "landed_area_totals")

_FILE = "file"
_NEW_LISTING = "new listing"
_NEW_SALE = "new sale"


def ingest_listing_files(
    lake: Lakehouse, text_files: DataFrame, empty_files: DataFrame | None = None
) -> DataStreamWriter:
    """Append records from incoming files with their source path, and log each file's load status.

    An empty file triggers a batch in a file source but produces no row, so `empty_files` lists those separately.
    """
    listing_files = text_files.filter(landing.in_folder(landing.LISTINGS_FOLDER))
    return build_foreach_batch_writer(
        lake,
        ARRIVED_LISTINGS,
        listing_files,
        partial(_load_listings, lake, "ingest", empty_files),
    )


def carry_to_gold(
    lake: Lakehouse, text_files: DataFrame, empty_files: DataFrame | None = None
) -> DataStreamWriter:
    """Append incoming listing and sales files to bronze and silver, and update the investment opportunities.

    The result matches a full refresh of the same files. The state store holds a hash of every record seen,
    so duplicates reach bronze but not silver. Gold is computed from running totals per area, so no batch
    rescans the rows of earlier batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = lake.publish(LATEST_BATCH, batch_df)
        files = batch_df.filter(F.col("part") == _FILE)

        def parse_new_records(record_type: str, columns: list[str]) -> DataFrame:
            schema = StructType(
                [StructField(name.lower(), StringType()) for name in columns]
            )
            return batch_df.filter(F.col("part") == record_type).select(
                F.inline(F.array(F.from_json("content", schema)))
            )

        def append_listings() -> DataFrame:
            cleaned_df = silver.clean_listings(
                parse_new_records(_NEW_LISTING, LISTING_COLUMNS)
            )
            return append_batch(lake, INCREMENTAL_LISTINGS, cleaned_df, batch_id)

        def append_sales() -> DataFrame:
            columns = append_batch(
                lake, ARRIVED_SALES, bronze.property_sales(files), batch_id
            ).columns
            return append_batch(
                lake,
                INCREMENTAL_SALES,
                silver.clean_sales(parse_new_records(_NEW_SALE, columns)),
                batch_id,
            )

        load_bronze_listings = partial(
            _load_listings, lake, "to gold", empty_files, files, batch_id
        )
        listings, sales, _ = run_concurrently(
            lake.spark, [append_listings, append_sales, load_bronze_listings]
        )
        totals = add_to_totals(
            lake, AREA_TOTALS, market.area_totals(listings, sales), AREA_KEY, batch_id
        )
        lake.publish(INVESTMENT_OPPORTUNITIES, _compute_opportunities(totals))

    files = text_files.select(F.lit(_FILE).alias("part"), "path", "content")
    files_and_records = files.unionByName(
        _deduplicate_records(text_files), allowMissingColumns=True
    )
    return build_foreach_batch_writer(
        lake, INVESTMENT_OPPORTUNITIES, files_and_records, process_batch
    )


def _load_listings(
    lake: Lakehouse,
    stream: str,
    empty_files: DataFrame | None,
    files: DataFrame,
    batch_id: int,
) -> None:
    if lake.notes(ARRIVED_LISTINGS).get("stream", stream) != stream:
        raise ValueError(
            f"Another stream appends to {lake.name(ARRIVED_LISTINGS)}; give each a root of its own"
        )
    appended_df = append_batch(
        lake, ARRIVED_LISTINGS, bronze.listings(files, "path"), batch_id, stream=stream
    )
    statuses = bronze.listing_files(files).select("path", "status")
    if empty_files is not None:
        unlogged = bronze.listing_files(empty_files).select("path", "status")
        if lake.current(LOAD_LOG):
            logged = lake.read(LOAD_LOG).filter(
                (F.col(BATCH_ID_COLUMN) < batch_id) & (F.col("status") != bronze.LOADED)
            )
            unlogged = unlogged.join(logged, "path", "left_anti")
        statuses = statuses.union(unlogged)
    counts = appended_df.groupBy("path").agg(F.count("*").alias("record_count"))
    append_batch(
        lake,
        LOAD_LOG,
        statuses.join(counts, "path", "left").fillna({"record_count": 0}),
        batch_id,
    )


def _deduplicate_records(text_files: DataFrame) -> DataFrame:
    """Deduplicate records across the stream, returning each as JSON of its non-empty fields sorted by name.

    This canonical form is independent of the source file's column set, column order and header case.
    """

    def to_map_entry(name: Column, position: Column) -> Column:
        value = F.get("fields", position)
        return F.when(
            (value != "") & (F.array_position("names", name) == position + 1),
            F.struct(name, value),
        )

    is_listing = landing.in_folder(landing.LISTINGS_FOLDER) & (
        F.col("titles") == F.lit(LISTING_COLUMNS)
    )
    record_type = F.when(is_listing, _NEW_LISTING).when(
        landing.in_folder(landing.SALES_FOLDER), _NEW_SALE
    )
    files = (
        delimited.with_column_names(
            delimited.with_header(text_files.filter(landing.is_csv()))
        )
        .withColumns(
            {
                "part": record_type,
                "names": F.transform("names", lambda name: F.lower(name)),
            }
        )
        .dropna(subset="part")
    )
    record_json = F.to_json(
        F.map_from_entries(
            F.sort_array(F.array_compact(F.transform("names", to_map_entry)))
        )
    )
    records = with_fewer_copies(
        delimited.parse_data_records(files, "part", "names").select(
            "part", record_json.alias("content")
        )
    )
    hashed_records = records.withColumn("digest", F.unhex(F.sha2("content", 256)))
    return hashed_records.dropDuplicates(["part", "digest"]).drop("digest")


def _compute_opportunities(area_totals: DataFrame) -> DataFrame:
    areas = area_totals.groupBy(*AREA_KEY).agg(*market.combined_aggregates())
    listing_stats = (
        areas.filter("listing_count > 0")
        .drop("sales_count", "avg_sale_price")
        .withColumnsRenamed(LISTING_COLUMN_MAP)
    )
    sales_stats = areas.filter("sales_count > 0").select(
        *AREA_KEY, "sales_count", "avg_sale_price"
    )
    return gold.investment_opportunities(listing_stats, sales_stats)
