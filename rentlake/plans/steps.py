"""Build steps and dependencies for each medallion table, parameterized by the run's assumptions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from rentlake.functions.metrics import AREA_OCCUPANCY, BOROUGH_OCCUPANCY
from rentlake.operators.inference import with_inferred_types
from rentlake.plans import bronze, gold, market, silver
from rentlake.plans import tables as t
from rentlake.plans.rules import AS_OF_YEAR, TemperatureLimits
from rentlake.quality import crosswalk
from rentlake.storage.lakehouse import Table


@dataclass(frozen=True)
class Assumptions:
    """Run parameters that, together with the input data, determine the published results.

    `legacy_weather_cut` applies `silver.drop_leading_rows`. `rank_by_borough` ranks same-named neighbourhoods in
    different boroughs separately in the top-N tables. `match_names` applies a crosswalk so that gold also
    includes sales with abbreviated, sub-area or misspelled area names.
    """

    as_of_year: int = AS_OF_YEAR
    legacy_weather_cut: bool = False
    temperature_limits: TemperatureLimits = TemperatureLimits()
    borough_occupancy: float = BOROUGH_OCCUPANCY
    area_occupancy: float = AREA_OCCUPANCY
    rank_by_borough: bool = False
    match_names: bool = False

    def __post_init__(self) -> None:
        if not (0 <= self.borough_occupancy <= 1 and 0 <= self.area_occupancy <= 1):
            raise ValueError("An occupancy is a share from 0 to 1")

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> "Assumptions":
        """Create an instance from the output of `dataclasses.asdict`."""
        return cls(
            **{
                **values,
                "temperature_limits": TemperatureLimits(**values["temperature_limits"]),
            }
        )


@dataclass(frozen=True)
class Step:
    """Build step for one table. `build` receives one DataFrame per table in `inputs`, in order."""

    build: Callable[..., DataFrame]
    inputs: Sequence[Table]


def medallion_plan(assumptions: Assumptions = Assumptions()) -> dict[Table, Step]:
    """Return the build step for each table, in topological order."""

    def clean_weather(raw: DataFrame) -> DataFrame:
        weather_df = (
            silver.drop_leading_rows(raw) if assumptions.legacy_weather_cut else raw
        )
        return silver.clean_weather(weather_df, assumptions.temperature_limits)

    def build_crosswalk(listings: DataFrame, sales: DataFrame) -> DataFrame:
        return crosswalk.crosswalk(market.area_totals(listings, sales))

    sales_table = t.RENAMED_SALES if assumptions.match_names else t.SILVER_SALES
    build_revenue = partial(
        gold.property_revenue, occupancy=assumptions.borough_occupancy
    )
    build_opportunities = partial(
        gold.investment_opportunities, occupancy=assumptions.area_occupancy
    )
    build_top_properties = partial(
        gold.top_properties, by_borough=assumptions.rank_by_borough
    )
    build_top_listings = partial(
        gold.top_listings, by_borough=assumptions.rank_by_borough
    )
    return {
        t.LANDING_MANIFEST: Step(lambda files: files, [t.LANDED_FILE_LIST]),
        t.REFUSED_LISTING_FILES: Step(
            bronze.refused_listing_files, [t.LANDED_LISTING_FILES]
        ),
        t.SALES_FILE_HEADERS: Step(bronze.sales_headers, [t.LANDED_SALES_FILES]),
        t.SHEET_ROWS: Step(bronze.sheet_rows, [t.LANDED_WORKBOOKS]),
        t.WORKBOOK_LOG: Step(bronze.workbook_log, [t.SHEET_ROWS]),
        t.BRONZE_LISTINGS: Step(bronze.listings, [t.LANDED_LISTING_FILES]),
        t.BRONZE_SALES: Step(
            bronze.property_sales, [t.LANDED_SALES_FILES, t.SALES_FILE_HEADERS]
        ),
        t.BRONZE_WEATHER: Step(bronze.weather, [t.SHEET_ROWS]),
        t.TYPED_LISTINGS: Step(with_inferred_types, [t.BRONZE_LISTINGS]),
        t.TYPED_SALES: Step(with_inferred_types, [t.BRONZE_SALES]),
        t.SILVER_LISTINGS: Step(silver.clean_listings, [t.BRONZE_LISTINGS]),
        t.SILVER_SALES: Step(
            partial(silver.clean_sales, as_of_year=assumptions.as_of_year),
            [t.BRONZE_SALES],
        ),
        t.SILVER_WEATHER: Step(clean_weather, [t.BRONZE_WEATHER]),
        t.NEIGHBORHOOD_CROSSWALK: Step(
            build_crosswalk, [t.SILVER_LISTINGS, t.SILVER_SALES]
        ),
        t.RENAMED_SALES: Step(
            crosswalk.with_listing_names, [t.SILVER_SALES, t.NEIGHBORHOOD_CROSSWALK]
        ),
        t.PROPERTY_REVENUE: Step(build_revenue, [t.SILVER_LISTINGS, t.SILVER_SALES]),
        t.NEIGHBORHOOD_STATS: Step(gold.neighborhood_stats, [t.SILVER_LISTINGS]),
        t.PROPERTY_STATS: Step(gold.property_stats, [sales_table]),
        t.WEATHER_TRENDS: Step(gold.weather_trends, [t.SILVER_WEATHER]),
        t.HIGH_DEMAND_NEIGHBORHOODS: Step(
            gold.high_demand_neighborhoods, [t.NEIGHBORHOOD_STATS]
        ),
        t.RENTALS: Step(gold.rentals, [t.NEIGHBORHOOD_STATS, sales_table]),
        t.SEASONAL_TRENDS: Step(
            gold.seasonal_trends, [t.NEIGHBORHOOD_STATS, sales_table, t.SILVER_WEATHER]
        ),
        t.INVESTMENT_OPPORTUNITIES: Step(
            build_opportunities, [t.NEIGHBORHOOD_STATS, t.PROPERTY_STATS]
        ),
        t.RENTAL_YIELD: Step(gold.rental_yield, [t.INVESTMENT_OPPORTUNITIES]),
        t.TOP_PROPERTIES: Step(
            build_top_properties, [sales_table, t.INVESTMENT_OPPORTUNITIES]
        ),
        t.TOP_LISTINGS: Step(
            build_top_listings, [t.SILVER_LISTINGS, t.INVESTMENT_OPPORTUNITIES]
        ),
    }


def get_downstream_tables(plan: Mapping[Table, Step], source: Table) -> list[Table]:
    """Return the tables that depend on `source`, directly or transitively."""
    reachable = [source]
    for table, step in plan.items():
        if any(dependency in reachable for dependency in step.inputs):
            reachable.append(table)
    return reachable[1:]
