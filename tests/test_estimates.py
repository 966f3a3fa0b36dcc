"""Tests for analytics with no exact SQL equivalent: sketches, uncertainty estimates and the price index."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.analytics import queries, resales, sketches
from rentlake.functions.places import (
    AREA_KEY,
    PROPERTY_KEY,
    with_listing_area,
    with_property,
    with_sale_area,
)
from rentlake.plans import inputs, silver
from tests.comparing import assert_rows_equal
from tests.making import listing, make_raw_df, sale, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    listings_df, sales_df = inputs.listings_and_sales(spark, data_dir)
    prices = {
        "listings": dict(
            listings_df.groupBy("neighbourhood_group")
            .agg(F.collect_list("price"))
            .collect()
        ),
        "property_sales": dict(
            sales_df.groupBy("borough_name").agg(F.collect_list("sale_price")).collect()
        ),
    }
    rows = queries.approx_price_percentiles(spark, data_dir).collect()
    assert len(rows) == 7 * sum(map(len, prices.values()))
    for row in rows:
        values = np.array(prices[row.source][row.borough_name])
        assert row.row_count == len(values) and row.price in values
        assert (values < row.price).mean() * 100 <= row.percentile + 0.5
        assert (values <= row.price).mean() * 100 >= row.percentile - 0.5


def test_approx_distinct_properties_are_close_to_exact_counts(spark, data_dir):
    sales_df = with_property(inputs.clean_sales(spark, data_dir)).withColumn(
        "property", F.struct(*PROPERTY_KEY)
    )
    cube_df = sales_df.cube("borough_name", F.year("sale_date")).agg(
        F.count("*"), F.count_distinct("property")
    )
    exact = {row[:2]: row[2:] for row in cube_df.collect()}
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_properties(spark, data_dir).collect()
    }
    assert actual == {
        key: (n_sales, pytest.approx(n_distinct, rel=0.05, abs=2))
        for key, (n_sales, n_distinct) in exact.items()
    }


def test_finds_top_hosts_when_cardinality_exceeds_sketch_capacity(spark):
    shares = {-1: 0.3, -2: 0.005, -3: 0.0039}
    hosts = [
        host for host, share in shares.items() for _ in range(round(share * 200_000))
    ]
    hosts += range(200_000 - len(hosts))
    random.Random(1).shuffle(hosts)
    result_df = sketches.find_top_hosts(
        spark.createDataFrame([(host,) for host in [*hosts, None]], "host_id bigint")
    )
    counts = Counter(hosts)
    assert result_df.collect() == [
        (host, pytest.approx(counts[host], abs=200), 200_000) for host in (-1, -2)
    ]


def test_standard_errors_match_delta_method(spark, sample_dir):
    def compute_relative_variance(df, price_col):
        variance_expr = F.var_pop(price_col) / (F.count("*") * F.avg(price_col) ** 2)
        return {
            row[:2]: row[2]
            for row in df.groupBy(*AREA_KEY).agg(variance_expr).collect()
        }

    listings_df, sales_df = inputs.listings_and_sales(spark, sample_dir)
    rent_variances = compute_relative_variance(with_listing_area(listings_df), "price")
    price_variances = compute_relative_variance(with_sale_area(sales_df), "sale_price")
    rows = sorted(queries.yield_uncertainty(spark, sample_dir).collect())
    large_sample_rows = [
        row for row in rows if min(row.listing_count, row.sales_count) >= 100
    ]
    assert large_sample_rows
    for row in large_sample_rows:
        assert row.yield_low <= row.rental_yield <= row.yield_high
        expected = row.rental_yield * math.sqrt(
            rent_variances[row[:2]] + price_variances[row[:2]]
        )
        assert row.std_error == pytest.approx(expected, rel=0.35)
    assert sorted(queries.yield_uncertainty(spark, sample_dir).collect()) == rows


def test_uncertainty_is_estimated_for_opportunities_with_at_least_two_listings_and_sales(
    spark, data_dir
):
    result_df = queries.yield_uncertainty(spark, data_dir)
    rows = result_df.collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        inputs.opportunities(spark, data_dir).select(result_df.columns[:5]),
    )
    for row in rows:
        assert row[5:].count(None) == (
            3 if min(row.listing_count, row.sales_count) < 2 else 0
        )


def test_price_index_links_quarters_transitively_and_excludes_disconnected_quarters(
    spark,
):
    history = {
        "1 A ST": [
            ("2020-01-05", 100_000),
            ("2020-02-05", 100_000),
            ("2020-12-05", 200_000),
        ],
        "2 A ST": [("2020-05-05", 300_000), ("2020-11-05", 400_000)],
        "3 A ST": [("2022-01-05", 100_000), ("2022-07-05", 900_000)],
    }
    rows = [
        sale(address=key, sale_date=day, sale_price=str(price))
        for key in history
        for day, price in history[key]
    ]
    assert_rows_equal(
        resales.build_price_index(
            resales.compute_returns(
                silver.clean_sales(make_raw_df(spark, "property_sales", rows))
            )
        ),
        [
            ("Manhattan", date(2020, 1, 1), 100.0, 1),
            ("Manhattan", date(2020, 4, 1), 150.0, 1),
            ("Manhattan", date(2020, 10, 1), 200.0, 2),
        ],
    )


def test_historical_sale_prices_are_adjusted_to_latest_index_quarter(spark, tmp_path):
    sales = [
        sale(
            address="1 A ST",
            sale_date="2020-01-05",
            sale_price="100000",
            neighborhood="UNLISTED",
        ),
        sale(address="1 A ST", sale_date="2024-05-05", sale_price="300000"),
        sale(
            address=None,
            sale_date="2020-03-05",
            sale_price="200000",
            neighborhood=" harlem",
        ),
        sale(address="quarter without index", sale_date="2022-01-05"),
        sale(address="undated", sale_date=None),
        sale(borough="2"),
    ]
    listings = [listing(), listing(neighbourhood_group="Bronx")]
    result_df = queries.index_adjusted_yield(
        spark, write_tables(tmp_path, listings=listings, property_sales=sales)
    )
    assert_rows_equal(
        result_df,
        [
            (
                "HARLEM",
                "Manhattan",
                4,
                2,
                625_000.0,
                450_000.0,
                25_550 / 6_250,
                25_550 / 4_500,
            ),
            ("HARLEM", "Bronx", 1, 0, 1_000_000.0, None, 2.555, None),
        ],
    )


def test_adjusted_yield_preserves_gold_areas_counts_and_unadjusted_yield(
    spark, sample_dir
):
    columns = ["neighborhood", "borough_name", "sales_count", "rental_yield"]
    result_df = queries.index_adjusted_yield(spark, sample_dir)
    assert_rows_equal(
        result_df.select(columns),
        inputs.opportunities(spark, sample_dir).select(columns),
    )


def test_price_index_matches_least_squares_on_individual_resales(spark, data_dir):
    def truncate_to_quarter(day):
        return date(day.year, (day.month - 1) // 3 * 3 + 1, 1)

    returns = queries.repeat_sale_returns(spark, data_dir).collect()
    expected = []
    for borough in {row.borough_name for row in returns}:
        pairs = [
            (
                truncate_to_quarter(row.previous_date),
                truncate_to_quarter(row.sale_date),
                math.log(row.sale_price / row.previous_price),
            )
            for row in returns
            if row.borough_name == borough
            and truncate_to_quarter(row.previous_date)
            != truncate_to_quarter(row.sale_date)
        ]
        if not pairs:
            continue
        connected = {min(pairs)[0]}
        while (
            frontier := {
                quarter
                for pair in pairs
                if connected & set(pair[:2])
                for quarter in pair[:2]
            }
            - connected
        ):
            connected |= frontier
        quarters = sorted(connected)
        design_matrix = [
            [(quarter == end) - (quarter == start) for quarter in quarters[1:]]
            for start, end, _ in pairs
        ]
        log_levels = [
            0,
            *np.linalg.lstsq(np.array(design_matrix), [pair[2] for pair in pairs])[0],
        ]
        for start, log_level in zip(quarters, log_levels):
            expected.append(
                (
                    borough,
                    start,
                    100 * math.exp(log_level),
                    sum(start in pair for pair in pairs),
                )
            )
    assert_rows_equal(queries.repeat_sales_price_index(spark, data_dir), expected)
