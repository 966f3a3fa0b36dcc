"""Silver transformations that validate, deduplicate and cast raw string data.

Deduplication compares the raw values of all columns. Validation runs first, so rejected rows are never shuffled.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.calendar import season
from rentlake.functions.conversions import whole_number
from rentlake.functions.names import quoted, with_lower_case_names
from rentlake.functions.places import borough_name
from rentlake.operators.copies import deduplicate
from rentlake.plans.bronze import EXPORT_INDEX_COLUMN
from rentlake.plans.rules import (
    AS_OF_YEAR,
    Rules,
    TemperatureLimits,
    listing_rules,
    sale_rules,
    weather_rules,
)
from rentlake.sources.raw import WEATHER_COLUMNS

METADATA_ROWS = 9

_WEATHER_COLUMN_MAPPING = {
    "location": "date",
    "city1": "maximum_temperature",
    "city2": "minimum_temperature",
    "city3": "mean_temperature",
}


def clean_listings(raw: DataFrame) -> DataFrame:
    """Validate, deduplicate and cast raw listings. IDs are not guaranteed to be unique."""
    raw, rules = with_lower_case_names(raw), listing_rules()
    string_id_columns = [
        name
        for name, data_type in raw.dtypes
        if name in ("id", "host_id") and data_type == "string"
    ]
    casts = rules.typed_if_accepted() | {
        name: whole_number(name, "bigint") for name in string_id_columns
    }
    return deduplicate(raw.filter(rules.accepts())).withColumns(casts)


def clean_sales(raw: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Validate, deduplicate and cast raw sales from a batch or streaming DataFrame.

    The export index is part of the deduplication key, so resubmitted sales are retained.
    """
    rules = sale_rules(as_of_year)
    return cast_sales(
        deduplicate(with_lower_case_names(raw).filter(rules.accepts())), rules
    )


def cast_sales(valid_df: DataFrame, rules: Rules) -> DataFrame:
    """Cast validated sales, add the borough name and drop the export index."""
    casts = rules.typed_if_accepted() | {"neighborhood": F.upper("neighborhood")}
    other_columns = [
        name
        for name in valid_df.columns
        if name not in ("borough", "borough_name", "row_index", EXPORT_INDEX_COLUMN)
    ]
    return valid_df.withColumns(casts).select(
        "borough",
        borough_name(F.col("borough")).alias("borough_name"),
        *map(quoted, other_columns),
    )


def clean_weather(
    raw: DataFrame, limits: TemperatureLimits = TemperatureLimits()
) -> DataFrame:
    """Validate, deduplicate and cast daily readings, and add the season. A date may have multiple readings."""
    rules = weather_rules(limits)
    return (
        deduplicate(raw.filter(rules.accepts()))
        .select(
            *(
                rules.typed[column].alias(name)
                for column, name in _WEATHER_COLUMN_MAPPING.items()
            )
        )
        .withColumn("season", season(F.month("date")))
    )


def drop_leading_rows(
    raw_weather: DataFrame, num_rows: int = METADATA_ROWS
) -> DataFrame:
    """Drop the first `num_rows` distinct rows of the weather sheet in lexicographic order.

    This legacy method of removing metadata rows usually drops the earliest dates instead, because digits
    sort before letters. It is kept so that older results can be reproduced.
    """
    leading_df = (
        raw_weather.select(*WEATHER_COLUMNS)
        .distinct()
        .orderBy(*WEATHER_COLUMNS)
        .limit(num_rows)
    )
    join_condition = reduce(
        and_,
        (
            F.col(f"sheet.{name}").eqNullSafe(F.col(f"cut.{name}"))
            for name in WEATHER_COLUMNS
        ),
    )
    return raw_weather.alias("sheet").join(
        leading_df.alias("cut"), join_condition, "left_anti"
    )
