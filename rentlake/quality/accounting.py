"""Reconciliation reports for silent data loss in casts, cleaning and joins."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.conversions import has_fraction, whole_number
from rentlake.functions.names import quoted
from rentlake.functions.places import AREA_KEY, borough_name, place_name
from rentlake.operators.copies import with_copy_counts
from rentlake.plans import rules

_union = partial(reduce, DataFrame.unionByName)


def cast_losses(listings: DataFrame, sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Count nulls, failed casts, successful casts and truncated values for each converted raw column.

    All raw rows are included, and each table is scanned once.
    """
    tables = (
        ("listings", listings, rules.LISTING_CONVERSIONS),
        ("property_sales", sales, rules.SALE_CONVERSIONS),
        ("weather_sheet", weather, rules.WEATHER_CONVERSIONS),
    )
    return _union(
        raw.agg(
            F.array(
                *(_cast_loss_counts(*entry) for entry in conversions.items())
            ).alias("columns")
        ).select(F.lit(name).alias("table_name"), F.inline_outer("columns"))
        for name, raw, conversions in tables
    )


def reconciliation(
    listings: DataFrame, sales: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count duplicate, rejected, unmatched and matched rows for each raw table.

    Each table is scanned once and aggregated by the join key of its clean rows: area for listings and sales, date
    for weather. Sales are also aggregated by date. A key is matched when it has clean rows in two aggregates.
    """
    listing_rules = rules.listing_rules()
    sale_rules = rules.sale_rules()
    weather_rules = rules.weather_rules()
    listing_area_key = _build_key_struct(
        "listings", place_name("neighbourhood"), F.col("neighbourhood_group")
    )
    sale_area_key = _build_key_struct(
        "property_sales",
        place_name("neighborhood"),
        borough_name(sale_rules.typed["borough"]),
    )
    sale_date_key = _build_key_struct("sale_dates", date=sale_rules.typed["sale_date"])
    counts_df = _union(
        [
            _count_rows_by_key(
                listings,
                listing_rules,
                ["neighbourhood", "neighbourhood_group"],
                listing_area_key,
            ),
            _count_rows_by_key(
                sales,
                sale_rules,
                ["neighborhood", "borough", "sale_date"],
                sale_area_key,
                sale_date_key,
            ),
            _count_rows_by_key(
                weather,
                weather_rules,
                ["location"],
                _build_key_struct(
                    "weather_sheet", date=weather_rules.typed["location"]
                ),
            ),
        ]
    )
    has_key = F.col("neighborhood").isNotNull() | F.col("date").isNotNull()
    flagged_df = counts_df.withColumn(
        "matched",
        has_key
        & (F.count_if("clean").over(Window.partitionBy(*AREA_KEY, "date")) == 2),
    )

    def summarize_table(table_name: str) -> Column:
        def sum_counts(row_count: Column, name: str) -> Column:
            return F.zeroifnull(
                F.sum(F.when(F.col("tally") == table_name, row_count))
            ).alias(name)

        distinct_count = F.col("distinct_rows")
        is_valid = F.col("clean")
        is_matched = F.col("matched")
        return F.struct(
            F.lit(table_name).alias("table_name"),
            sum_counts(F.col("raw_rows"), "raw_rows"),
            sum_counts(F.col("raw_rows") - distinct_count, "repeated_rows"),
            sum_counts(F.when(~is_valid, distinct_count), "rejected_rows"),
            sum_counts(
                F.when(is_valid & ~is_matched, distinct_count), "unmatched_rows"
            ),
            sum_counts(F.when(is_valid & is_matched, distinct_count), "matched_rows"),
        )

    summaries = F.array(
        *map(summarize_table, ("listings", "property_sales", "weather_sheet"))
    )
    return flagged_df.agg(summaries.alias("accounts")).select(
        F.inline_outer("accounts")
    )


def _cast_loss_counts(column: str, convert: Callable[[str], Column]) -> Column:
    non_null_count = F.count(column)
    converted_count = F.count(convert(column))
    is_truncated = (
        has_fraction(column) & convert(column).isNotNull()
        if convert is whole_number
        else F.lit(False)
    )
    return F.struct(
        F.lit(column).alias("column_name"),
        (F.count("*") - non_null_count).alias("null_count"),
        (non_null_count - converted_count).alias("lost_count"),
        converted_count.alias("converted_count"),
        F.count_if(is_truncated).alias("cut_count"),
    )


def _build_key_struct(
    source: str,
    name: Column | None = None,
    borough: Column | None = None,
    date: Column | None = None,
) -> Column:
    fields = "tally string, neighborhood string, borough_name string, date date"
    return F.struct(*map(F.lit, (source, name, borough, date))).cast(
        f"struct<{fields}>"
    )


def _count_rows_by_key(
    raw: DataFrame, table_rules: rules.Rules, key_columns: list[str], *keys: Column
) -> DataFrame:
    """Count raw and distinct rows by validation result and key. `keys` may reference only `key_columns`.

    Validation runs first, so non-key string columns are then needed only to detect duplicates. They are shuffled
    as a single string, because Spark adds 8 bytes plus padding per field, which exceeds the size of most values.
    """
    packed_columns = [
        name
        for name, data_type in raw.dtypes
        if data_type == "string" and name not in key_columns
    ]
    passthrough_columns = [
        quoted(name) for name in raw.columns if name not in packed_columns
    ]
    flagged_df = raw.select(
        *passthrough_columns,
        _serialize_row(packed_columns).alias("other_text"),
        (~table_rules.rejects()).alias("clean"),
    )
    return (
        with_copy_counts(flagged_df)
        .select("clean", "copies", F.inline_outer(F.array(*keys)))
        .groupBy("tally", "clean", *AREA_KEY, "date")
        .agg(F.sum("copies").alias("raw_rows"), F.count("*").alias("distinct_rows"))
    )


def _serialize_row(columns: list[str]) -> Column:
    """Concatenate string columns with `|`, escaping with `~` and encoding null as `~N` to prevent collisions."""

    def escape_field(name: str) -> Column:
        # `contains` is cheaper than `replace`, and few values include either character.
        needs_escaping = f"contains({name}, '|') OR contains({name}, '~')"
        return F.expr(
            f"if({needs_escaping}, replace(replace({name}, '~', '~~'), '|', '~|'), coalesce({name}, '~N'))"
        )

    return F.concat_ws("|", *(escape_field(quoted(name)) for name in columns))
