"""Remove and count exact duplicate rows, using null-safe equality on all columns.

Rows are grouped as a single struct. This gives the same result as `DataFrame.distinct` but is faster
for wide rows, because Spark hashes and compares the struct as one block of bytes. Each task partially
deduplicates before the shuffle, so even a huge group of duplicates shuffles only a few rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate(df: DataFrame) -> DataFrame:
    """Return the distinct rows of a batch or streaming DataFrame."""
    if df.isStreaming:
        df = with_fewer_copies(df)
    return df.selectExpr("struct(*) AS row").distinct().select("row.*")


def with_fewer_copies(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream within each Arrow batch of several thousand rows.

    Batch queries get this from partial aggregation. In a stream, Spark would shuffle every duplicate to one task.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema)


def with_copy_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    counts = (
        df.selectExpr("struct(*) AS row")
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
    )
    return counts.select("row.*", "copies")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()
