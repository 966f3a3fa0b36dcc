"""CSV readers for landed files with per-file headers and for single large exports."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions import csv_text
from rentlake.functions.names import suffix_duplicate_names, quoted, normalize_headers
from rentlake.operators.tasks import ensure_min_parallelism


def with_header(files: DataFrame) -> DataFrame:
    """Add `titles`, the header fields from each file's first record, or null if the file has no records."""
    files_with_header = files.withColumn(
        "titles", csv_text.first_record(F.col("content"))
    )
    return files_with_header.withColumn(
        "titles", csv_text.split_fields(F.col("titles"))
    )


def with_column_names(df: DataFrame) -> DataFrame:
    """Add `names`, the normalized column names derived from the raw headers in `titles`."""
    normalized = df.withColumn("names", normalize_headers(F.col("titles")))
    return normalized.withColumn("names", suffix_duplicate_names(F.col("names")))


def parse_data_records(files: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per non-header record, with a `fields` array and the file's `keep_columns`."""
    records = files.select(
        *keep_columns,
        F.posexplode(csv_text.split_records(F.col("content"))).alias("line", "record"),
    )
    return records.filter(F.col("line") > 0).select(
        *keep_columns, csv_text.split_fields(F.col("record")).alias("fields")
    )


def read_by_position(
    files: DataFrame, columns: Sequence[str], *keep_columns: str
) -> DataFrame:
    """Read records as strings from files that all have the given columns in the given order."""
    field_exprs = (_field_sql(position, name) for position, name in enumerate(columns))
    return parse_data_records(
        ensure_min_parallelism(files.select(*keep_columns, "content")), *keep_columns
    ).selectExpr(*keep_columns, *field_exprs)


def read_by_header(
    files: DataFrame, expected: Sequence[str] = (), headers: DataFrame | None = None
) -> DataFrame:
    """Read files with differing headers, matching columns case-insensitively by normalized name.

    The result has the union of all files' columns, with no limit, followed by any missing `expected` columns.
    Discovering the columns takes a scan of the files, unless `headers` provides their `names`.
    """
    files_with_names = with_column_names(with_header(files))
    columns = _collect_column_names(files_with_names if headers is None else headers)
    for name in expected:
        columns.setdefault(name.lower(), name)

    lowercased = files_with_names.select(
        "content", F.transform("names", lambda name: F.lower(name)).alias("names")
    )
    keys = F.from_json(F.lit(json.dumps(list(columns))), "array<string>")
    # Wrap `names` in a single-element array so that Spark doesn't re-evaluate it for every key.
    positions = F.transform(
        F.array("names"),
        lambda names: F.transform(keys, lambda key: F.array_position(names, key)),
    )
    files_with_positions = lowercased.select(
        "content", positions[0].cast("array<int>").alias("places")
    )
    field_exprs = (
        _field_sql(f"places[{index}] - 1", name)
        for index, name in enumerate(columns.values())
    )
    return parse_data_records(
        ensure_min_parallelism(files_with_positions), "places"
    ).selectExpr(*field_exprs)


def read_export(spark: SparkSession, path: str, split_lines: bool = False) -> DataFrame:
    """Read a CSV export of any size with Spark's built-in reader, as string columns with normalized names.

    Quoted fields may span lines, so each file is read by one task. With `split_lines`, files are split across
    tasks instead, after a validation pass that raises ValueError if any line has an unbalanced quote.
    """
    if split_lines:
        quote_count = F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit('"'))
        )
        if (
            unbalanced_line := spark.read.text(path)
            .filter(quote_count % 2 == 1)
            .select(F.left("value", F.lit(80)))
            .first()
        ):
            raise ValueError(
                f"{path} can't be split by lines; this one has an unbalanced quote: {unbalanced_line[0]}"
            )
    reader = spark.read.options(escape='"', multiLine=not split_lines)
    header = reader.csv(path).limit(1)
    header_row = with_column_names(
        header.select(F.array(*header.columns).alias("titles"))
    ).first()
    return reader.csv(path, header=True).toDF(*header_row["names"])


def _field_sql(position: int | str, name: str) -> str:
    """Build SQL that selects a zero-based position from `fields`, or null if it is empty or out of bounds."""
    return f"if(get(fields, {position}) = '', NULL, get(fields, {position})) AS {quoted(name)}"


def _collect_column_names(headers: DataFrame) -> dict[str, str]:
    """Map each lowercase column name to one of its spellings, ordered by earliest header position."""
    distinct_columns = (
        headers.select(F.posexplode_outer("names").alias("position", "name"))
        .filter(F.col("name").isNotNull())
        .groupBy(F.lower("name").alias("key"))
        .agg(F.min("position").alias("position"), F.min("name").alias("name"))
        .select("position", "key", "name")
    )
    return {key: name for _, key, name in sorted(distinct_columns.collect())}
