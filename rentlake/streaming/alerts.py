"""Alerts for jumps in a listing's nightly price.

Whether an update is stale depends on all earlier arrivals for its listing, so a burst can't be pre-aggregated, and
Spark's per-key state would send all of it to one task. Instead, each batch is range-partitioned into equal-sized
segments that are processed independently. One summary row per listing and segment seeds the later segments' state.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlake.functions.conversions import whole_number
from rentlake.incremental.listings import VERSION_COLUMNS, is_delete
from rentlake.plans.rules import NOMINAL_NIGHTLY_PRICE
from rentlake.storage.appending import BATCH_ID_COLUMN, append_batch
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.streaming.sinks import build_foreach_batch_writer

PRICE_ALERTS = Table("gold", "price_jump_alerts", partition_by=BATCH_ID_COLUMN)
LATEST_ARRIVALS = Table("state", "latest_price_arrivals")
LATEST_SEGMENTS = Table("state", "latest_price_stretches")
PRICE_STATE = Table("state", "remembered_prices", partition_by="id_range")

_ARRIVAL_ORDER = ["received_at", "update_id"]
_MIN_ID_RANGES = 8


def price_jumps(
    lake: Lakehouse,
    updates: DataFrame,
    factor: float = 2.0,
    listings_per_range: int = 1_000_000,
) -> DataStreamWriter:
    """Append an alert for each update that moves a listing's price up or down by `factor` or more.

    Batches must arrive in `received_at` order. An update is ignored unless it is newer than all earlier arrivals
    for its listing. A delete clears the stored price, and a nominal price leaves it unchanged.

    Each listing's latest version and price are bucketed by id hash, and a batch reads and writes only the
    buckets it affects. The state is rebucketed when their average size exceeds `listings_per_range`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = lake.notes(PRICE_STATE)
        if metadata.get(BATCH_ID_COLUMN) == batch_id:
            return
        num_buckets = metadata.get("ranges", _MIN_ID_RANGES)
        segments = lake.publish(
            LATEST_SEGMENTS,
            _drop_stale_within_segment(lake.publish(LATEST_ARRIVALS, batch_df)),
        )
        affected_buckets = segments.agg(F.collect_set(_id_range(num_buckets))).first()[
            0
        ]
        prior_state = (
            lake.read(PRICE_STATE).filter(F.col("id_range").isin(affected_buckets))
            if metadata
            else None
        )
        summaries = _summarize_segments(segments, prior_state)
        append_batch(
            lake,
            PRICE_ALERTS,
            _detect_price_jumps(segments, summaries, factor),
            batch_id,
        )

        updated_state = _partition_by_id_range(
            summaries.groupBy("id").agg(*_latest_state_aggregates()), num_buckets
        )
        full_state = lake.replace_partitions(
            PRICE_STATE, updated_state, batch_id=batch_id, ranges=num_buckets
        )
        load_factor = (
            full_state.filter(F.col("id_range").isin(affected_buckets)).count()
            / max(len(affected_buckets), 1)
            / listings_per_range
        )
        if load_factor > 1:
            num_buckets *= math.ceil(2 * load_factor)
            lake.publish(
                PRICE_STATE,
                _partition_by_id_range(full_state, num_buckets),
                batch_id=batch_id,
                ranges=num_buckets,
            )

    return build_foreach_batch_writer(
        lake, PRICE_ALERTS, _prepare_arrivals(updates), process_batch
    )


def _prepare_arrivals(updates: DataFrame) -> DataFrame:
    """Select each update's `version` and, if it sets or clears the price, a `setting` struct of version and price."""
    price = whole_number("price")
    version = F.struct(*VERSION_COLUMNS).alias("version")
    valid_price = F.when(~is_delete() & (price > NOMINAL_NIGHTLY_PRICE), price)
    price_event = F.when(
        is_delete() | valid_price.isNotNull(),
        F.struct(version, valid_price.alias("price")),
    )
    return updates.select("id", *_ARRIVAL_ORDER, version, price_event.alias("setting"))


def _drop_stale_within_segment(arrivals: DataFrame) -> DataFrame:
    """Split arrivals into segments (`stretch`), drop stale ones within each, and add the prior `setting` as `previous`."""
    num_partitions = int(arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    preceding_rows = (
        Window.partitionBy("id", "stretch")
        .orderBy(*_ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        arrivals.distinct()
        .repartitionByRange(num_partitions, *_ARRIVAL_ORDER)
        .withColumn("stretch", F.spark_partition_id())
        .withColumn("newest", F.max("version").over(preceding_rows))
        .filter(_is_newer("version"))
        .select(
            "id",
            "stretch",
            "version",
            "setting",
            F.max("setting").over(preceding_rows).alias("previous"),
        )
    )


def _summarize_segments(
    segments: DataFrame, prior_state: DataFrame | None
) -> DataFrame:
    """Return the latest `version` and non-stale `setting` per listing and segment.

    `newest` and `opening` hold their values at the start of the segment. `prior_state` sorts before all segments.
    """
    summaries = segments.groupBy("id", "stretch").agg(*_latest_state_aggregates())
    if prior_state is not None:
        summaries = summaries.unionByName(
            prior_state.drop("id_range").withColumn("stretch", F.lit(-1))
        )
    preceding_segments = (
        Window.partitionBy("id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumn("newest", F.max("version").over(preceding_segments))
        .withColumn("setting", F.when(_is_newer("setting.version"), F.col("setting")))
        .withColumn("opening", F.max("setting").over(preceding_segments))
    )


def _detect_price_jumps(
    segments: DataFrame, summaries: DataFrame, factor: float
) -> DataFrame:
    price = F.col("setting.price")
    previous_price = F.coalesce(
        F.when(_is_newer("previous.version"), F.col("previous")), "opening"
    )["price"]
    return (
        segments.join(summaries.drop("version", "setting"), ["id", "stretch"])
        .filter(
            _is_newer("version")
            & ((price >= previous_price * factor) | (price * factor <= previous_price))
        )
        .select(
            "version.update_id",
            "id",
            "version.changed_at",
            previous_price.alias("previous_price"),
            price,
        )
    )


def _is_newer(version_col: str) -> Column:
    return F.col("newest").isNull() | (F.col(version_col) > F.col("newest"))


def _latest_state_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("version", "setting")]


def _id_range(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets))


def _partition_by_id_range(state_df: DataFrame, num_buckets: int) -> DataFrame:
    return state_df.withColumn("id_range", _id_range(num_buckets)).hint(
        "rebalance", "id_range"
    )
