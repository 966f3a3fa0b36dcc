"""Publish the medallion tables in dependency order, with support for resuming an interrupted refresh."""

from collections.abc import Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.plans import tables as t
from rentlake.plans.steps import Assumptions, Step, medallion_plan
from rentlake.session import submit_job
from rentlake.sources.delimited import read_export
from rentlake.sources.landing import LandedFiles
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.scratch import materialize

# Column to sum for each table, so operators can reconcile it across runs and against its source.
CONTROL_TOTALS = {
    t.SILVER_LISTINGS: "price",
    t.SILVER_SALES: "sale_price",
    t.SEASONAL_TRENDS: "rental_count",
    t.HIGH_DEMAND_NEIGHBORHOODS: "listing_count",
    t.INVESTMENT_OPPORTUNITIES: "listing_count",
}

# In priority order: the first column present in a table is the best indicator of whether a run changed it.
KEY_METRICS = (
    "property_score",
    "listing_score",
    "rental_yield",
    "roi",
    "rental_count",
    "day_count",
    "listing_count",
    "sales_count",
    "price",
    "sale_price",
    "mean_temperature",
)


def refresh(
    lake: Lakehouse,
    sources: Mapping[Table, DataFrame],
    tables: Collection[Table],
    step_overrides: Mapping[Table, Step] | None = None,
    refresh_id: str | None = None,
    assumptions: Assumptions = Assumptions(),
    scratch: Collection[Table] = (),
    first_run: int = 1,
) -> dict[Table, DataFrame]:
    """Build and publish `tables` from `sources`, and return the published DataFrames.

    Tables are built with `medallion_plan(assumptions)`; `step_overrides` replaces individual steps.
    An input is read from storage if it is also published, or if it is listed in `scratch` and therefore
    materialized in the shared directory. Other inputs are computed on the fly. Each table is written
    as soon as its inputs are ready.

    Each write records the `refresh_id`, assumptions and run number. Calling again with the same ID
    resumes the refresh and skips tables it has already completed. Resuming with different
    assumptions raises `ValueError`.
    """
    plan = medallion_plan(assumptions) | dict(step_overrides or {})
    completed = (
        _find_completed_tables(lake, plan, refresh_id, assumptions)
        if refresh_id
        else {}
    )
    metadata = {"refresh_id": refresh_id, "assumptions": asdict(assumptions)}
    metadata["run"] = max(completed.values()) + 1 if completed else first_run
    futures: dict[Table, Future[DataFrame]] = {}

    def resolve_input(table: Table) -> DataFrame:
        if table in futures:
            return futures[table].result()
        return sources[table] if table in sources else build_table(table)

    def build_table(table: Table) -> DataFrame:
        return plan[table].build(*map(resolve_input, plan[table].inputs))

    def write_table(table: Table) -> DataFrame:
        if table not in tables:
            return materialize(build_table(table))
        return (
            lake.register(table)
            if table in completed
            else lake.publish(table, build_table(table), **metadata)
        )

    with ThreadPoolExecutor(len(plan)) as pool:
        for table in plan:
            if table in tables or (table in scratch and table not in sources):
                futures[table] = submit_job(
                    lake.spark, pool, partial(write_table, table)
                )
    return {table: futures[table].result() for table in tables}


def read_assumptions(lake: Lakehouse) -> Assumptions:
    """Return the assumptions recorded in the silver table metadata, or the defaults if there are none."""
    recorded = filter(
        None, (lake.notes(table).get("assumptions") for table in t.SILVER)
    )
    return next(map(Assumptions.from_dict, recorded), Assumptions())


def full_refresh(
    lake: Lakehouse,
    landed: LandedFiles,
    assumptions: Assumptions = Assumptions(),
    refresh_id: str | None = None,
    also: Collection[Table] = (),
) -> DataFrame:
    """Refresh bronze, silver and gold from the landed files, and return the `control_report`.

    The file manifest and load failures are recorded in the audit schema. Each CSV file is read twice
    (header and records) and each workbook once. `also` lists extra tables to publish, such as `EXTRA_GOLD`.
    """
    return _refresh_layers(
        lake,
        dict(zip(t.LANDED, landed, strict=True)),
        t.AUDIT,
        {},
        assumptions,
        refresh_id,
        also,
    )


def refresh_from_exports(
    lake: Lakehouse,
    listings_csv: str,
    sales_csv: str,
    weather_xlsx: str,
    assumptions: Assumptions = Assumptions(),
    refresh_id: str | None = None,
    also: Collection[Table] = (),
    split_lines: bool = False,
) -> DataFrame:
    """Run the equivalent of `full_refresh` on export files of any size. See `read_export` for `split_lines`."""
    step_overrides = {
        table: Step(partial(read_export, lake.spark, path, split_lines), [])
        for table, path in (
            (t.BRONZE_LISTINGS, listings_csv),
            (t.BRONZE_SALES, sales_csv),
        )
    }
    sources = {
        t.LANDED_WORKBOOKS: lake.spark.read.format("binaryFile").load(weather_xlsx)
    }
    return _refresh_layers(
        lake, sources, [t.WORKBOOK_LOG], step_overrides, assumptions, refresh_id, also
    )


def control_report(published: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per published table with its `row_count` and, if configured, its `control_total`."""

    def summarize_table(table: Table) -> DataFrame:
        total = (
            F.zeroifnull(F.sum(CONTROL_TOTALS[table]))
            if table in CONTROL_TOTALS
            else F.lit(None)
        )
        return published[table].select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total.cast("bigint").alias("control_total"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, published))


def skipped_files(lake: Lakehouse) -> DataFrame:
    """Return the `path` and `problem` of each file that the last `full_refresh` rejected or failed to read."""
    rejected_df = lake.read(t.REFUSED_LISTING_FILES).select(
        "path", F.lit("Not the declared header").alias("problem")
    )
    return rejected_df.unionByName(
        lake.read(t.WORKBOOK_LOG).select("path", "problem").dropna()
    )


def run_report(lake: Lakehouse, published: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's `row_count`, the sum of its key metric as `control_total`, and the run that wrote it."""

    def summarize_table(table: Table) -> DataFrame:
        metric = next(
            (F.col(name) for name in KEY_METRICS if name in published[table].columns),
            F.lit(0),
        )
        return published[table].select(
            F.lit(f"{table.layer}_{table.name}").alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(metric.try_cast("double"))).alias("control_total"),
            F.lit(lake.notes(table)["run"]).alias("written_by_run"),
        )

    return reduce(DataFrame.union, map(summarize_table, published))


def _find_completed_tables(
    lake: Lakehouse,
    tables: Collection[Table],
    refresh_id: str,
    assumptions: Assumptions,
) -> dict[Table, int]:
    """Return the run number for each table whose current version was written by the given refresh."""
    completed = {}
    for table in tables:
        metadata = lake.notes(table)
        if metadata.get("refresh_id") == refresh_id:
            if metadata.get("assumptions") != asdict(assumptions):
                raise ValueError(
                    f"Refresh {refresh_id} began under other assumptions: {metadata.get('assumptions')}"
                )
            completed[table] = metadata["run"]
    return completed


def _refresh_layers(
    lake: Lakehouse,
    sources: Mapping[Table, DataFrame],
    audit_tables: Collection[Table],
    step_overrides: Mapping[Table, Step],
    assumptions: Assumptions,
    refresh_id: str | None,
    also: Collection[Table],
) -> DataFrame:
    lake.create_schemas()
    tables = (*t.BRONZE, *t.SILVER, *t.GOLD, *also)
    crosswalk = [t.NEIGHBORHOOD_CROSSWALK] if assumptions.match_names else []
    published = refresh(
        lake,
        sources,
        (*audit_tables, *crosswalk, *tables),
        step_overrides,
        refresh_id,
        assumptions,
        [t.SHEET_ROWS],
    )
    return control_report({table: published[table] for table in tables})
