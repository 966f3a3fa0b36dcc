"""Ingest landed files into bronze, keeping all values as raw strings and preserving duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.sources import delimited, landing
from rentlake.sources.raw import LISTING_COLUMNS, SALE_COLUMNS, WEATHER_COLUMNS
from rentlake.sources.workbooks import read_first_sheet_rows

# The unnamed first column of a sales export.
EXPORT_INDEX_COLUMN = "_c0"

LOADED = "loaded"
REFUSED = "refused"
IGNORED = "ignored"


def listing_files(text_files: DataFrame) -> DataFrame:
    """Assign a `status` to each file in the listings folder. Only CSV files with the expected header are loaded."""
    status = (
        F.when(~landing.is_csv(), IGNORED)
        .when(F.col("titles") == F.lit(LISTING_COLUMNS), LOADED)
        .otherwise(REFUSED)
    )
    folder_files = text_files.filter(landing.in_folder(landing.LISTINGS_FOLDER))
    return delimited.with_header(folder_files).withColumn("status", status)


def listings(text_files: DataFrame, *keep: str) -> DataFrame:
    """Parse the accepted listing files into records, prepending the file-level columns named in `keep`."""
    accepted_files = listing_files(text_files).filter(F.col("status") == LOADED)
    return delimited.read_by_position(accepted_files, LISTING_COLUMNS, *keep)


def refused_listing_files(text_files: DataFrame) -> DataFrame:
    """Return the rejected listing files with their missing and unexpected header columns."""
    expected_columns = F.lit(LISTING_COLUMNS)
    actual_columns = F.coalesce("titles", F.array())
    return (
        listing_files(text_files)
        .filter(F.col("status") == REFUSED)
        .select(
            "path",
            "titles",
            F.array_except(expected_columns, actual_columns).alias("missing_titles"),
            F.array_except(actual_columns, expected_columns).alias("unexpected_titles"),
        )
    )


def filter_sales_files(text_files: DataFrame) -> DataFrame:
    """Return the completed CSV uploads in the sales folder. Sales files are never rejected."""
    return text_files.filter(landing.in_folder(landing.SALES_FOLDER) & landing.is_csv())


def sales_headers(text_files: DataFrame) -> DataFrame:
    """Return each sales file's column `names`. A file with no known column still loads, but likely has no header."""
    headers = delimited.with_column_names(
        delimited.with_header(filter_sales_files(text_files))
    )
    has_known_column = F.exists("names", lambda name: F.lower(name).isin(SALE_COLUMNS))
    return headers.select(
        "path",
        "names",
        F.coalesce(has_known_column, F.lit(False)).alias("has_known_title"),
    )


def property_sales(
    text_files: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Parse each sales file by its own header to handle schema drift. Pass stored `headers` to avoid an extra scan."""
    return delimited.read_by_header(
        filter_sales_files(text_files), [EXPORT_INDEX_COLUMN, *SALE_COLUMNS], headers
    )


def sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Read the first sheet of each weather workbook, as input to `weather` and `workbook_log`."""
    return read_first_sheet_rows(workbooks, len(WEATHER_COLUMNS))


def weather(sheets: DataFrame) -> DataFrame:
    """Return the non-empty `sheet_rows` below the header of each readable workbook, including metadata rows.

    The header repeats the location name three times. Those columns are named `city` plus their position,
    regardless of location; `workbook_log` records the names from each source header.
    """
    return (
        sheets.filter(F.col("row_number") > 1)
        .select(
            *(
                F.col("cells")[position].alias(name)
                for position, name in enumerate(WEATHER_COLUMNS)
            )
        )
        .dropna(how="all")
    )


def workbook_log(sheets: DataFrame) -> DataFrame:
    """Return each workbook's cleaned, unique column `names`, or its read error in `problem`."""
    headers = sheets.filter("row_number = 1 OR problem IS NOT NULL").withColumnRenamed(
        "cells", "titles"
    )
    return delimited.with_column_names(headers).select("path", "names", "problem")
