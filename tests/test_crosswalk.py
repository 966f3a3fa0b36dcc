"""Tests for the crosswalk using synthetic neighbourhood names with deliberate misspellings."""

import pytest
from pyspark.sql import functions as F

from rentlake.plans import gold, inputs
from rentlake.quality import crosswalk, queries
from tests.comparing import assert_rows_equal
from tests.making import listing, sale, write_tables

LISTING_COUNTS = {
    "Jackson Heights": 40,
    "Jackson Heightss": 1,
    "Kew Gardens": 3,
    "Flushing": 5,
    "Côte d'Or": 2,
    "Park West": 2,
    "Park": 9,
    "SoHo": 4,
}
EXPECTED_MATCHES = {
    "FLUSHING": ("FLUSHING", "exact"),
    "PARK WEST": ("PARK WEST", "exact"),
    "JACKSON HTS": ("JACKSON HEIGHTS", "spelling"),
    "KEW  GDNS.": ("KEW GARDENS", "spelling"),
    "COTE-DOR": ("CÔTE D'OR", "spelling"),
    "FLUSHING-NORTH": ("FLUSHING", "split"),
    "FLU?HING": ("FLUSHING", "misread"),
    "FLUSH1NG-SOUTH": ("FLUSHING", "misread"),
    "JACKS0N HTS": ("JACKSON HEIGHTS", "misread"),
    "JACKSON HEIGHTSS": ("JACKSON HEIGHTS", "misread"),
    "NOHO": (None, "unmatched"),
    "ELSEWHERE": (None, "unmatched"),
    "": (None, "unmatched"),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    listings = [
        listing(id=n, neighbourhood=name)
        for name, count in LISTING_COUNTS.items()
        for n in range(count)
    ]
    sales = [
        *(sale(neighborhood=name) for name in [*EXPECTED_MATCHES, None]),
        sale(borough="2", neighborhood="FLUSHING"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("names"), listings=listings, property_sales=sales
    )


def test_matches_name_variants_within_same_borough(spark, data_dir):
    expected = [("Manhattan", name, *match) for name, match in EXPECTED_MATCHES.items()]
    assert_rows_equal(
        queries.neighborhood_crosswalk(spark, data_dir).drop(
            "sales_count", "listing_count"
        ),
        [*expected, ("Bronx", "FLUSHING", None, "unmatched")],
    )


def test_small_valid_area_is_not_merged_into_larger_area_with_similar_name(
    spark, tmp_path
):
    listing_counts = {
        "Midtown": 200,
        "Midtown East": 10,
        "Midtown West": 1,
        "Midtowne": 10,
    }
    sales_counts = {
        "MIDTOWN EAST": 50,
        "MIDTOWN-EAST": 1,
        "MIDTOWN WEST": 1,
        "MIDTOWNE": 50,
    }
    listings = [
        listing(id=n, neighbourhood=name)
        for name, count in listing_counts.items()
        for n in range(count)
    ]
    sales = [
        sale(row_index=n, neighborhood=name)
        for name, count in sales_counts.items()
        for n in range(count)
    ]
    result_df = queries.neighborhood_crosswalk(
        spark, write_tables(tmp_path, listings=listings, property_sales=sales)
    )
    assert_rows_equal(
        result_df.select("sales_neighborhood", "listing_neighbourhood"),
        [(n, n.replace("-", " ")) for n in sales_counts],
    )


def test_recovered_sales_are_counted(spark, data_dir):
    assert_rows_equal(
        queries.crosswalked_rental_yield(spark, data_dir).select(
            "neighborhood", "sales_count", "recovered_count"
        ),
        [
            ("FLUSHING", 4, 3),
            ("JACKSON HEIGHTS", 3, 3),
            ("KEW GARDENS", 1, 1),
            ("CÔTE D'OR", 1, 1),
            ("PARK WEST", 1, 0),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_crosswalked_yield_matches_gold_yield_on_remapped_sales(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sales_df = inputs.clean_sales(spark, data_dir)
    remapped_df = crosswalk.with_listing_names(
        sales_df, queries.neighborhood_crosswalk(spark, data_dir)
    )
    assert remapped_df.count() == sales_df.count()
    result_df = queries.crosswalked_rental_yield(spark, data_dir).drop(
        "recovered_count"
    )
    expected_df = gold.investment_opportunities(
        inputs.neighborhood_stats(spark, data_dir), gold.property_stats(remapped_df)
    )
    assert_rows_equal(result_df, expected_df.select(result_df.columns))


def test_recovers_most_sample_sales_without_exact_match(spark, sample_dir):
    by_method_df = (
        queries.neighborhood_crosswalk(spark, sample_dir)
        .groupBy("match_method")
        .agg(F.sum("sales_count"))
    )
    sales_counts = dict(by_method_df.collect())
    assert (
        sales_counts["spelling"] + sales_counts["split"] + sales_counts["misread"]
        > 2 * sales_counts["unmatched"]
    )
