"""Exact column profiles, computed in a single scan per table.

Counts are partially aggregated in each task, so a placeholder that dominates a column does not become a hot key.
"""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.names import quoted
from rentlake.operators.inference import unpivot_columns

# SQL templates that cast values to strings for comparison. Adding zero normalizes -0.0 to 0.0.
_TO_STRING_SQL = {
    "timestamp_ntz": "rpad(concat(string({0}), if(contains(string({0}), '.'), '', '.')), 26, '0')",
    "double": "string({0} + 0D)",
}


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per column, including for empty tables.

    `top_value` is the most frequent non-null value, with ties broken by ascending code point order.
    """
    return _profile_tables(tables).drop("data_type")


def stored_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's lowercase name, data type, and non-null, null and distinct counts."""
    return _profile_tables(tables).select(
        "table_name",
        F.lower("column_name").alias("column_name"),
        F.replace("data_type", F.lit("timestamp_ntz"), F.lit("timestamp")).alias(
            "data_type"
        ),
        (F.col("row_count") - F.col("null_count")).alias("value_count"),
        "null_count",
        "distinct_count",
    )


def _profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, map(_profile_table, tables, tables.values()))


def _profile_table(table_name: str, rows: DataFrame) -> DataFrame:
    value, count = F.col("value"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count))

    string_df = rows.selectExpr(
        *(
            _TO_STRING_SQL.get(dtype, "string({0})").format(quoted(name))
            for name, dtype in rows.dtypes
        )
    )
    stats = (
        unpivot_columns(string_df)
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(F.trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.when(value.isNotNull(), F.struct(-count, value)))["value"].alias(
                "top_value"
            ),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    names, dtypes = zip(*rows.dtypes)
    metadata = {
        "position": range(len(names)),
        "table_name": [table_name] * len(names),
        "column_name": names,
    }
    metadata_df = rows.sparkSession.createDataFrame(
        pa.table(metadata | {"data_type": dtypes})
    )
    count_columns = [name for name in stats.columns if name.endswith("_count")]
    return (
        metadata_df.join(stats, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )
