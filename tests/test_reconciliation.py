"""Tests that reconciliation shuffles narrow rows without treating distinct raw rows as duplicates."""

import itertools

from pyspark.sql import functions as F

from rentlake.operators.copies import with_copy_counts
from rentlake.quality import accounting
from rentlake.quality.queries import layer_reconciliation
from tests.comparing import assert_rows_equal
from tests.making import listing, make_raw_df, reading, sale, write_tables


def test_duplicate_counting_uses_a_reduced_set_of_string_columns(
    spark, empty_dir, monkeypatch
):
    def spy_with_copy_counts(df):
        string_column_counts.append(
            sum(data_type == "string" for _, data_type in df.dtypes)
        )
        return with_copy_counts(df)

    string_column_counts = []
    monkeypatch.setattr(accounting, "with_copy_counts", spy_with_copy_counts)
    assert_rows_equal(
        layer_reconciliation(spark, empty_dir).drop("table_name"), [(0, 0, 0, 0, 0)] * 3
    )
    assert string_column_counts == [3, 4, 2]


def test_nulls_and_delimiters_do_not_cause_false_duplicates(spark, tmp_path):
    # Synthetic data: all short strings of the delimiter, escape and null marker characters.
    values = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product("|~N", repeat=length)
        ),
    ]
    pairs = list(itertools.product(values, values))
    tables = {
        "listings": [listing(name=first, latitude=second) for first, second in pairs],
        "property_sales": [
            sale(building_class_category=first, address=second)
            for first, second in pairs
        ],
        "weather_sheet": [reading(high=first, low=second) for first, second in pairs],
    }
    all_null_rows = [{}, {}]
    data_dir = write_tables(
        tmp_path,
        **{name: rows + rows[:50] + all_null_rows for name, rows in tables.items()}
    )
    pair_count = len(pairs)
    assert_rows_equal(
        layer_reconciliation(spark, data_dir),
        [
            ("listings", pair_count + 52, 51, 1, 0, pair_count),
            ("property_sales", pair_count + 52, 51, 1, 0, pair_count),
            ("weather_sheet", pair_count + 52, 51, pair_count + 1, 0, 0),
        ],
    )


def test_extra_sales_columns_are_compared_bytewise(spark):
    # Synthetic data: invalid UTF-8 strings that differ only in the invalid byte.
    invalid_utf8 = F.explode(
        F.array(*(F.unhex(F.lit(byte)).cast("string") for byte in ("FE", "FF", "FF")))
    )
    sales_df = (
        make_raw_df(spark, "property_sales", [sale()])
        .withColumn("no.", invalid_utf8)
        .withColumn("clean", invalid_utf8)
    )
    result_df = accounting.reconciliation(
        make_raw_df(spark, "listings", []),
        sales_df,
        make_raw_df(spark, "weather_sheet", []),
    )
    assert_rows_equal(
        result_df.filter("raw_rows > 0"), [("property_sales", 9, 5, 0, 4, 0)]
    )
