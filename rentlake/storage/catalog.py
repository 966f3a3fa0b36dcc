"""Catalog DDL for Parquet folders. All tables are external, so these statements only affect metadata."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rentlake.functions.names import quoted


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return an external table's location, or None if the table is not in the catalog."""
    if not spark.catalog.tableExists(name):
        return None
    [[description]] = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
    metadata = json.loads(description)
    if metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table; replacing it could destroy its data"
        )
    return metadata["location"]


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    if get_table_location(spark, name):
        spark.sql(f"DROP TABLE {name}")


def register(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: str | None,
) -> None:
    """Create an external table at `location`. A partitioned table starts with no registered partitions."""
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING PARQUET {partition_clause} LOCATION {_quote_sql_string(location)}"
    )


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Update a table's location atomically so that it remains available to readers."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")


def point_partitions(
    spark: SparkSession,
    name: str,
    column: str,
    locations: Mapping[str, str],
    before: Mapping[str, str],
) -> None:
    """Add new partitions and update changed partition locations.

    `locations` and `before` map partition values to their new and previous locations, respectively.
    """

    def format_partition_spec(value: str) -> str:
        return f"PARTITION ({quoted(column)} = {_quote_sql_string(value)})"

    add_clauses = [
        f"{format_partition_spec(value)} LOCATION {_quote_sql_string(locations[value])}"
        for value in locations
        if value not in before
    ]
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    for value, location in before.items():
        if locations[value] != location:
            spark.sql(
                f"ALTER TABLE {name} {format_partition_spec(value)} SET LOCATION {_quote_sql_string(locations[value])}"
            )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
