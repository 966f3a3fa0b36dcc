"""Schemas and readers for the raw Parquet tables.

Explicit schemas avoid a schema inference job per read and keep types stable regardless of which files are present.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_BYTES_PER_BATCH = 64 << 30

_TEXT = StringType()
_ID = LongType()
_TIME = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_LISTING_TYPES = {
    "id": _ID,
    "name": _TEXT,
    "host_id": _ID,
    "neighbourhood_group": _TEXT,
    "neighbourhood": _TEXT,
    "latitude": _TEXT,
    "longitude": _TEXT,
    "room_type": _TEXT,
    "price": _TEXT,
    "minimum_nights": _TEXT,
    "number_of_reviews": _TEXT,
    "last_review": _TEXT,
    "reviews_per_month": _TEXT,
    "availability_365": _TEXT,
}
LISTING_COLUMNS = list(_LISTING_TYPES)
SALE_COLUMNS = [
    "borough",
    "neighborhood",
    "building_class_category",
    "address",
    "land_square_feet",
    "gross_square_feet",
    "year_built",
    "sale_price",
    "sale_date",
]
WEATHER_COLUMNS = ["location", "city1", "city2", "city3"]

SCHEMAS = {
    "listings": _build_schema(**_LISTING_TYPES),
    "property_sales": _build_schema(
        row_index=_ID, **dict.fromkeys(SALE_COLUMNS, _TEXT), delivered_at=_TIME
    ),
    "weather_sheet": _build_schema(**dict.fromkeys(WEATHER_COLUMNS, _TEXT)),
    "listing_updates": _build_schema(
        update_id=_ID,
        changed_at=_TIME,
        received_at=_TIME,
        change_type=_TEXT,
        **_LISTING_TYPES,
    ),
    "landing_files": _build_schema(path=_TEXT, modified_at=_TIME, content=_TEXT),
    "weather_workbooks": _build_schema(
        path=_TEXT, modified_at=_TIME, content=BinaryType()
    ),
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from the file or folder `<data_dir>/<table>.parquet`."""
    return read_delivery(spark, f"{data_dir}/{table}.parquet", table)


def read_delivery(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder using the given raw table's schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def stream_raw(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a raw table from the Parquet files that arrive anywhere under `source_dir`.

    A backlog is processed in micro-batches of `max_bytes_per_batch`, oldest files first.
    """
    return (
        build_file_stream_reader(spark, max_bytes_per_batch)
        .schema(SCHEMAS[table])
        .parquet(source_dir)
    )


def build_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their age.

    Spark's default `maxFileAge` silently skips files more than a week older than the newest file.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes_per_batch,
        maxFileAge="36500d",
    )
