"""Helpers for normalizing file headers into column names and quoting identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column name for a whitespace-only header, and name prefix for a null or empty header.
BLANK_HEADER_NAME = "Unnamed_Column"
MISSING_HEADER_PREFIX = "_c"


def normalize_headers(headers: Column) -> Column:
    """Trim each header in an array, replace spaces with underscores, and name blank or missing headers."""

    def normalize_header(header: Column, position: Column) -> Column:
        trimmed = F.regexp_replace(header, r"\A\s+|\s+\z", "")
        return (
            F.when(
                header.isNull() | (header == ""),
                F.concat(F.lit(MISSING_HEADER_PREFIX), position.cast("string")),
            )
            .when(trimmed == "", BLANK_HEADER_NAME)
            .otherwise(F.translate(trimmed, " ", "_"))
        )

    return F.transform(headers, normalize_header)


def suffix_duplicate_names(names: Column) -> Column:
    """Append the array position to every name that occurs more than once, ignoring case."""

    def suffix_if_duplicate(name: Column, position: Column) -> Column:
        matches = F.filter(names, lambda other: F.lower(other) == F.lower(name))
        return F.when(
            F.size(matches) > 1, F.concat(name, position.cast("string"))
        ).otherwise(name)

    return F.transform(names, suffix_if_duplicate)


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def with_lower_case_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)
