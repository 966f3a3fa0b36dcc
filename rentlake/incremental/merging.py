"""Merge listing updates into the silver table and propagate them to gold.

Updates are first appended to a change log, at a cost proportional to the batch size. Only the latest change
per id determines its rows, so stale, duplicate and replayed updates have no effect. A merge then rewrites the
silver table once for all batches logged since the previous merge, without cleaning any rows again.

A refresh rebuilds silver from bronze. The log is tied to the version that the refresh replaced, so the next
update starts a new log.
"""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.incremental.listings import VERSION_COLUMNS, listing_changes
from rentlake.plans.refresh import read_assumptions, refresh
from rentlake.plans.steps import get_downstream_tables, medallion_plan
from rentlake.plans.tables import SILVER_LISTINGS
from rentlake.storage.appending import BATCH_ID_COLUMN, append_batch
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.storage.scratch import materialize

CHANGE_LOG = Table("state", "listing_changes", partition_by=BATCH_ID_COLUMN)


def record_updates(lake: Lakehouse, updates: DataFrame) -> None:
    """Append a batch of raw updates to the change log for the next merge."""
    base_version = _get_base_version(lake)
    log_meta = lake.notes(CHANGE_LOG)
    changes = _get_latest_changes(listing_changes(updates))
    if log_meta.get("origin") == base_version:
        append_batch(
            lake,
            CHANGE_LOG,
            changes,
            log_meta["batches"],
            batches=log_meta["batches"] + 1,
        )
    else:
        lake.publish(
            CHANGE_LOG,
            changes.withColumn(BATCH_ID_COLUMN, F.lit(0).cast("bigint")),
            origin=base_version,
            batches=1,
        )


def merge_recorded_updates(lake: Lakehouse, **metadata: Any) -> None:
    """Upsert or delete each listing that has unmerged changes, according to its latest logged change."""
    base_version = _get_base_version(lake)
    log_meta = lake.notes(CHANGE_LOG)
    silver_meta = lake.notes(SILVER_LISTINGS)
    merged_batches = silver_meta.get("merged_batches", 0)
    if log_meta.get("origin") != base_version or log_meta["batches"] == merged_batches:
        return
    changes = lake.read(CHANGE_LOG)
    # Materialize so that Spark knows the size and can broadcast a small id set instead of shuffling the listings.
    changed_ids = materialize(
        changes.filter(F.col(BATCH_ID_COLUMN) >= merged_batches).select("id")
    )
    upserts = (
        _get_latest_changes(changes.join(changed_ids, "id", "left_semi"))
        .filter("is_live")
        .drop(*VERSION_COLUMNS, "is_live", BATCH_ID_COLUMN)
    )
    merged_df = (
        lake.read(SILVER_LISTINGS)
        .join(changed_ids, "id", "left_anti")
        .unionByName(upserts, allowMissingColumns=True)
    )
    lake.publish(
        SILVER_LISTINGS,
        merged_df,
        **silver_meta
        | metadata
        | {"origin": base_version, "merged_batches": log_meta["batches"]},
    )


def apply_updates(lake: Lakehouse, updates: DataFrame) -> None:
    """Merge the updates and republish the existing tables downstream of the listings as a new run.

    Downstream tables use the assumptions of the last refresh, and all other tables are unchanged. If
    interrupted, retry with the same updates.
    """
    assumptions = read_assumptions(lake)
    run_number = lake.notes(SILVER_LISTINGS).get("run", 0) + 1
    record_updates(lake, updates)
    merge_recorded_updates(lake, run=run_number)

    plan = medallion_plan(assumptions)
    downstream_tables = get_downstream_tables(plan, SILVER_LISTINGS)
    sources = {
        table: lake.read(table)
        for table in plan
        if table not in downstream_tables and lake.current(table)
    }
    refresh(
        lake,
        sources,
        list(filter(lake.current, downstream_tables)),
        assumptions=assumptions,
        first_run=run_number,
    )


def _get_base_version(lake: Lakehouse) -> str:
    """Return the version of the silver listings on which all subsequent merges are based."""
    current_version = lake.current(SILVER_LISTINGS)
    if current_version is None or current_version.partition_by:
        raise LookupError(
            f"{lake.name(SILVER_LISTINGS)} has not been published by a batch job below {lake.root}"
        )
    return current_version.notes.get("origin", current_version.folder)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(*map(F.desc, VERSION_COLUMNS))
    )
    return (
        changes.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
