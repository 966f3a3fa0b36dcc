"""Idempotent batch appends, with compaction to limit the number of partitions."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.storage.lakehouse import Lakehouse, Table

BATCH_ID_COLUMN = "batch_id"

_MERGED_AT_ONCE = 8


def append_batch(
    lake: Lakehouse, table: Table, rows: DataFrame, batch_id: int, **metadata: Any
) -> DataFrame:
    """Write a batch to its own partition of a table partitioned by `BATCH_ID_COLUMN`, so replays are idempotent.

    Tiered compaction runs first: every 8 earlier batches are merged into the last one's partition, every 8 of
    those likewise, and so on. After a million batches, a table has fewer than 50 partitions and no row has
    been rewritten more than 6 times.
    """
    compaction_span = 1
    while batch_id and batch_id % (compaction_span * _MERGED_AT_ONCE) == 0:
        compaction_span *= _MERGED_AT_ONCE
    snapshot = lake.current(table)
    ids_to_compact = [
        partition_id
        for partition_id in map(int, snapshot.partitions if snapshot else ())
        if 0 < batch_id - partition_id <= compaction_span
    ]
    if len(ids_to_compact) > 1:
        rows_to_compact = lake.read(table).filter(
            F.col(BATCH_ID_COLUMN).isin(ids_to_compact)
        )
        lake.replace_partitions(
            table,
            _with_batch_id(rows_to_compact, batch_id - 1),
            emptying=ids_to_compact,
        )
    snapshot = lake.replace_partitions(
        table, _with_batch_id(rows, batch_id), emptying=[batch_id], **metadata
    )
    return snapshot.filter(F.col(BATCH_ID_COLUMN) == batch_id).drop(BATCH_ID_COLUMN)


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
