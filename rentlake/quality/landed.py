"""Profiling of landed CSV files to detect schema drift between deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions import csv_text
from rentlake.operators.inference import compatible_type_mask, narrowest_type
from rentlake.operators.tasks import ensure_min_parallelism
from rentlake.sources import delimited, landing


def header_map(text_files: DataFrame) -> DataFrame:
    """Map each CSV file's raw headers to their bronze and silver column names."""
    files_with_names = delimited.with_column_names(
        delimited.with_header(text_files.filter(landing.is_csv()))
    )
    cells = files_with_names.select(
        "path", F.posexplode(F.arrays_zip("titles", "names")).alias("position", "cell")
    )
    return cells.select(
        "path",
        "position",
        F.nullif(F.col("cell.titles"), F.lit("")).alias("raw_name"),
        F.col("cell.names").alias("bronze_name"),
        F.lower("cell.names").alias("silver_name"),
    )


def inferred_types(text_files: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count non-empty values per CSV file and column position."""
    files = ensure_min_parallelism(text_files.filter(landing.is_csv())).withColumn(
        "records", csv_text.split_records(F.col("content"))
    )
    files_with_counts = delimited.with_header(files).select(
        "path",
        (F.size("records") - 1).alias("record_count"),
        F.array_size("titles").alias("width"),
        "records",
    )
    records = files_with_counts.select(
        "path",
        "record_count",
        "width",
        F.posexplode_outer("records").alias("line", "record"),
    )
    fields_within_width = F.slice(
        csv_text.split_fields(F.col("record")), 1, F.col("width")
    )
    fields = records.select(
        "*", F.posexplode(fields_within_width).alias("position", "field")
    )

    # Keep the header row, without counting it, so that header-only files still appear in the output.
    is_value = (F.col("line") > 0) & (F.col("field") != "")
    return (
        fields.withColumn(
            "fits", F.when(is_value, compatible_type_mask(F.trim("field")))
        )
        .groupBy("path", "position", "record_count")
        .agg(F.bit_and("fits").alias("fits"), F.count("fits").alias("value_count"))
        .select(
            "path",
            "position",
            narrowest_type(F.col("fits")).alias("inferred_type"),
            "value_count",
            (F.col("record_count") - F.col("value_count")).alias("null_count"),
        )
    )
