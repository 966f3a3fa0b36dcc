"""Helpers for computing columns over Arrow batches in Python workers."""

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 2 << 20


def text_or_empty(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def slice_batches(batches: Iterator[Any]) -> Iterator[Any]:
    """Recursively halve Arrow arrays or record batches until each fits in `_SLICE_BYTES` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
            yield from slice_batches(
                iter([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
            )
        elif len(batch):
            yield batch


def map_column(
    source: Column, return_type: str, make_batch_fn: Callable[[], Callable[[list], Any]]
) -> Column:
    """Compute a column of DDL type `return_type` from `source` using an Arrow UDF, without a shuffle.

    `make_batch_fn` returns a function that maps a list of values to their results. It is called once per
    task, so compressors or caches are built only once and reused across batches.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for values in slice_batches(batches):
            yield pa.array(batch_fn(values.to_pylist()), arrow_type)

    # Mark the UDF as nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(source)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
