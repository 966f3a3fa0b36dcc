"""Streaming jobs that compute borough ROI and listing scores from listing updates."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rentlake.functions.calendar import epoch_microseconds
from rentlake.functions.metrics import round_to_cents
from rentlake.incremental.listings import VERSION_COLUMNS, listing_changes
from rentlake.operators.copies import with_fewer_copies
from rentlake.operators.tasks import register_pickle_by_value
from rentlake.plans import gold
from rentlake.session import run_concurrently
from rentlake.storage.lakehouse import Lakehouse, Table
from rentlake.streaming.salting import SALT_COLUMN, replicate_for_salts, add_salt
from rentlake.streaming.sinks import (
    add_to_totals,
    build_append_writer,
    build_foreach_batch_writer,
)

register_pickle_by_value(__name__)

INITIAL_LISTINGS = Table("state", "starting_listings")
INITIAL_PRICES = Table("state", "starting_borough_prices")
BOROUGH_TOTALS = Table("state", "borough_totals")
CURRENT_REVENUE = Table("gold", "current_property_revenue")
LISTING_SCORES = Table("gold", "listing_update_scores")

_SUM_COLUMNS = ["listing_count", "price_total", "open_night_total"]
_AMOUNT_COLUMNS = ["borough_name", *_SUM_COLUMNS]
_AMOUNT_SCHEMA = "borough_name string, listing_count bigint, price_total bigint, open_night_total bigint"
_ENTRY_SCHEMA = pa.schema(
    (name, "string" if name == "borough_name" else "int64")
    for name in ("id", *VERSION_COLUMNS, *_AMOUNT_COLUMNS)
)
# Store each key's entries as one compressed Arrow table; Spark would convert an array of structs value by value.
_STATE_SCHEMA = "entries binary"

# Sentinel timestamp for listings in the initial snapshot, so that any update supersedes them.
_MIN_VERSION = -(2**63)
# Bucket listings into shared state keys: the per-key Python call costs more than merging a few thousand entries.
_LISTINGS_PER_KEY, _FEWEST_KEYS = 2048, 1024


def borough_returns(
    lake: Lakehouse, updates: DataFrame, listings: DataFrame, borough_prices: DataFrame
) -> DataStreamWriter:
    """Republish each borough's revenue and ROI after every batch of updates.

    The state store holds each listing's contribution to its borough's totals. The first batch seeds it with
    the cleaned `listings`; later batches look up only the state keys for their own ids and emit deltas.
    `listings` and the `gold.borough_prices` are snapshotted on the first run, so that refreshing either
    later doesn't make the totals inconsistent.
    """
    change_defaults = {
        "is_live": F.lit(True),
        "changed_at": F.lit(_MIN_VERSION),
        "update_id": F.lit(0).cast("bigint"),
    }
    snapshots = {
        INITIAL_LISTINGS: _entries(listings.withColumns(change_defaults)),
        INITIAL_PRICES: borough_prices,
    }
    initial_entries, prices = run_concurrently(
        lake.spark,
        [partial(_get_or_create_snapshot, lake, *entry) for entry in snapshots.items()],
    )
    snapshot_path = lake.location(INITIAL_LISTINGS, lake.current(INITIAL_LISTINGS))

    changes = _entries(
        listing_changes(updates).withColumn(
            "changed_at", epoch_microseconds(F.col("changed_at"))
        )
    )
    num_keys = max(initial_entries.count() // _LISTINGS_PER_KEY, _FEWEST_KEYS)
    # Null ids get their own key: a null would make pandas cast the other ids to float and lose precision.
    state_key = F.when(F.isnull("id"), -1).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(num_keys))
    )
    deltas = (
        changes.mapInArrow(_keep_latest_per_batch, changes.schema)
        .union(
            lake.spark.readStream.schema(initial_entries.schema).parquet(snapshot_path)
        )
        .withColumn("key", state_key)
        .groupBy("key")
        .applyInPandasWithState(
            _upsert_state_entries,
            _AMOUNT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = add_to_totals(
            lake, BOROUGH_TOTALS, batch_df, ["borough_name"], batch_id
        )
        lake.publish(CURRENT_REVENUE, _compute_revenue(totals, prices))

    return build_foreach_batch_writer(lake, CURRENT_REVENUE, deltas, process_batch)


def score_updates(
    lake: Lakehouse, updates: DataFrame, opportunities: DataFrame
) -> DataStreamWriter:
    """Score each valid new or changed listing against the static `opportunities`, appending one row per update.

    Listings in areas without metrics are kept with a null score. Updates can be redelivered at
    any time, so the deduplication state retains every update id.
    """
    unique_updates = (
        listing_changes(updates)
        .where("is_live")
        .select(
            "update_id",
            "id",
            "neighbourhood",
            "neighbourhood_group",
            "price",
            "number_of_reviews",
        )
        .transform(with_fewer_copies)
        .dropDuplicates(["update_id"])
    )
    scores = gold.score_listings(
        add_salt(unique_updates),
        replicate_for_salts(opportunities),
        "left",
        [SALT_COLUMN],
    ).select("update_id", "id", "price", "price_difference_percentage", "listing_score")
    return build_append_writer(lake, LISTING_SCORES, scores)


def _get_or_create_snapshot(
    lake: Lakehouse, table: Table, rows: DataFrame
) -> DataFrame:
    return lake.read(table) if lake.current(table) else lake.publish(table, rows)


def _entries(changes: DataFrame) -> DataFrame:
    """Map each change to its listing's contribution to the borough totals, which is zero for a removed listing."""
    values = (
        F.col("neighbourhood_group"),
        F.lit(1),
        F.col("price"),
        F.col("availability_365"),
    )
    contributions = (
        F.when(F.col("is_live"), value).otherwise(default)
        for value, default in zip(values, ["", 0, 0, 0])
    )
    return changes.select("id", *VERSION_COLUMNS, *contributions).toDF(
        "id", *VERSION_COLUMNS, *_AMOUNT_COLUMNS
    )


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest change per id in each Arrow batch, to limit the rows a burst sends to one state key."""
    for batch in batches:
        sorted_batch = batch.sort_by([(name, "descending") for name in VERSION_COLUMNS])
        yield sorted_batch.filter(~pd.Index(sorted_batch["id"].to_numpy()).duplicated())


def _upsert_state_entries(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming entries into a key's state and emit the resulting deltas to the borough totals."""
    previous = merged = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _ENTRY_SCHEMA.empty_table()
    )
    for pdf in arrivals:
        entries = pa.table(
            [pdf[name] for name in _ENTRY_SCHEMA.names], schema=_ENTRY_SCHEMA
        )
        merged = _compact_entries(pa.concat_tables([merged, entries]))
    state.update((_serialize_entries(merged),))
    retractions = pa.table(
        [
            previous["borough_name"],
            *(pc.negate(previous[name]) for name in _SUM_COLUMNS),
        ],
        _AMOUNT_COLUMNS,
    )
    yield _sum_by_keys(
        pa.concat_tables([merged.select(_AMOUNT_COLUMNS), retractions]), "borough_name"
    ).to_pandas(use_threads=False)


def _compact_entries(entries: pa.Table) -> pa.Table:
    """Keep the latest update per id. For ids without updates, sum their initial snapshot entries per borough."""
    sorted_entries = entries.sort_by(
        [(name, "descending") for name in ("id", *VERSION_COLUMNS)]
    )
    ids = sorted_entries["id"].to_numpy()
    is_latest = np.append(True, ids[1:] != ids[:-1])
    latest_changed_at = sorted_entries["changed_at"].to_numpy()[is_latest][
        np.cumsum(is_latest) - 1
    ]
    return _sum_by_keys(
        sorted_entries.filter(is_latest | (latest_changed_at == _MIN_VERSION)),
        "id",
        *VERSION_COLUMNS,
        "borough_name"
    )


def _sum_by_keys(entries: pa.Table, *keys: str) -> pa.Table:
    sums = entries.group_by(list(keys), use_threads=False).aggregate(
        [(name, "sum") for name in _SUM_COLUMNS]
    )
    return sums.rename_columns(
        [name.removesuffix("_sum") for name in sums.column_names]
    )


def _serialize_entries(entries: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, entries.schema, options=options) as writer:
        writer.write_table(entries)
    return sink.getvalue().to_pybytes()


def _compute_revenue(totals: DataFrame, borough_prices: DataFrame) -> DataFrame:
    mean_to_total = {"nightly_price": "price_total", "open_nights": "open_night_total"}
    return (
        totals.where(F.col("listing_count") > 0)
        .withColumns(
            {
                mean: round_to_cents(F.try_divide(total, "listing_count"))
                for mean, total in mean_to_total.items()
            }
        )
        .join(borough_prices, "borough_name")
        .select("borough_name", *gold.revenue_columns(), "listing_count")
    )
