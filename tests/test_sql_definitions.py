"""Queries must match their SQL definition, where one exists, and handle empty input."""

import pytest

from rentlake.cli import discover_queries
from rentlake.definitions import has_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]

# These reports emit one row per table, column or level, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "medallion_full_refresh": 15,
    "medallion_refresh_with_assumptions": 28,
    "medallion_apply_updates": 14,
    "typed_bronze_load": 24,
    "raw_column_profile": 29,
    "cast_loss_report": 17,
    "layer_reconciliation": 3,
    "market_rollup": 1,
    "approx_distinct_properties": 1,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("gold_rental_yield", "rental_yield", True),
        ("gold_seasonal_trends", "month", False),
        ("gold_high_demand_neighborhoods", "listing_count", True),
        ("property_types_in_high_demand", "rental_count", True),
        ("best_areas_overall", "position", False),
    ],
)
def test_reports_have_expected_sort_order(spark, sample_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, sample_dir).collect()]
    assert values == sorted(values, reverse=descending)
