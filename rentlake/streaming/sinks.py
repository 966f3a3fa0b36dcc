"""Exactly-once streaming sinks for lakehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlake.storage.appending import BATCH_ID_COLUMN
from rentlake.storage.lakehouse import Lakehouse, Table


def build_append_writer(
    lake: Lakehouse, table: Table, stream_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends via Spark's file sink, whose metadata log hides uncommitted batches from readers."""
    version = lake.current(table) or lake.create(table, stream_df.schema, streamed=True)
    if not version.notes.get("streamed"):
        raise ValueError(
            f"{lake.name(table)} was published by a batch job; a stream can't append to it"
        )
    return (
        _build_checkpointed_writer(lake, table, stream_df)
        .format("parquet")
        .option("path", lake.location(table, version))
    )


def build_foreach_batch_writer(
    lake: Lakehouse,
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that maintains a table by calling `process_batch` on each batch. A failed batch is replayed."""
    return _build_checkpointed_writer(lake, table, stream_df).foreachBatch(
        process_batch
    )


def add_to_totals(
    lake: Lakehouse,
    table: Table,
    amounts: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Add a batch's amounts to the running totals per key and return the totals. Idempotent on batch replay."""
    if lake.notes(table).get(BATCH_ID_COLUMN) == batch_id:
        # Force evaluation: Spark's state store only advances when the batch is computed.
        amounts.write.format("noop").mode("overwrite").save()
        return lake.read(table)
    if lake.current(table):
        amounts = amounts.unionByName(lake.read(table))
    sums = (F.sum(name).alias(name) for name in amounts.columns if name not in keys)
    return lake.publish(table, amounts.groupBy(*keys).agg(*sums), batch_id=batch_id)


def _build_checkpointed_writer(
    lake: Lakehouse, table: Table, stream_df: DataFrame
) -> DataStreamWriter:
    checkpoint_location = f"{lake.root}/progress/{table.layer}/{table.name}"
    return stream_df.writeStream.queryName(lake.name(table)).option(
        "checkpointLocation", checkpoint_location
    )
