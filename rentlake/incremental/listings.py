"""Build typed change records and price history from listing updates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.conversions import whole_number
from rentlake.plans.rules import listing_rules
from rentlake.sources.raw import LISTING_COLUMNS
from rentlake.storage.lakehouse import Table
from rentlake.storage.scratch import materialize

PRICE_HISTORY = Table("silver", "listing_price_history")

# Columns that order a listing's updates from oldest to latest.
VERSION_COLUMNS = ["changed_at", "update_id"]


def is_delete() -> Column:
    """Return whether an update is a delete. All other updates contain the listing's full new row."""
    return F.col("change_type") == "delete"


def listing_changes(updates: DataFrame) -> DataFrame:
    """Cast raw updates to silver types, with `VERSION_COLUMNS` and `is_live`. Invalid updates act as deletes."""
    rules = listing_rules()
    typed_columns = (
        rules.typed.get(name, F.col(name)).alias(name) for name in LISTING_COLUMNS
    )
    return updates.select(
        *typed_columns,
        *VERSION_COLUMNS,
        (~is_delete() & ~rules.rejects()).alias("is_live")
    )


def build_price_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per constant-price period of each updated listing.

    Updates are range-partitioned evenly by listing and time, and periods are first computed within each
    partition. Only a listing's first and last period in a partition can cross a boundary, so even with
    heavy skew, the per-listing window receives at most two rows from each partition.
    """
    state = F.struct(
        is_delete().alias("deleted"),
        F.when(~is_delete(), whole_number("price")).alias("price"),
    )
    states = updates.groupBy("id", F.col("changed_at").alias("valid_from")).agg(
        F.max_by(state, "update_id").alias("state")
    )

    num_partitions = int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_window = Window.partitionBy("id", "stretch").orderBy("valid_from")
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    periods = materialize(
        states.repartitionByRange(num_partitions, "id", "valid_from")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("before", F.lag("state").over(partition_window))
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(partition_window))
    )
    is_boundary = F.col("before").isNull() | F.col("valid_to").isNull()

    id_window = Window.partitionBy("id").orderBy("valid_from")
    is_continuation = F.col("before").isNull() & F.col("state").eqNullSafe(
        F.lag("state").over(id_window)
    )
    merged_periods = (
        periods.filter(is_boundary)
        .withColumns(
            {
                "starts": ~is_continuation,
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(id_window)
                ),
            }
        )
        .withColumn("period", F.count_if("starts").over(id_window))
        .groupBy("id", "period", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    return (
        merged_periods.unionByName(
            periods.filter(~is_boundary), allowMissingColumns=True
        )
        .filter(~F.col("state.deleted"))
        .select(
            "id",
            "valid_from",
            "valid_to",
            "state.price",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
