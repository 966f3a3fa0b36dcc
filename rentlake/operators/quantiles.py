"""Exact order statistics per key. Avoids Spark's exact `percentile`, which holds all of a key's values in one buffer."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gives a relative bucket width of about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1024


def get_order_statistics(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the values at the given positions in each key's ascending sort order, counting duplicates.

    `value_counts` holds the `count` of each distinct value per key and must not contain nulls. `positions`
    maps each output column to a function from the key's total count to a 1-based position. A log-scale
    histogram locates the buckets containing those positions, so only their values need sorting.
    """
    bucket = F.floor(
        F.signum(value_column)
        * F.log1p(F.abs(F.col(value_column).cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = value_counts.withColumn("_bucket", bucket)

    def contains_position(name: str, end: Column, size: Column) -> Column:
        return positions[name](F.col("_total")).between(end - size + 1, end)

    key_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_last": F.sum("_size").over(key_window.orderBy("_bucket")),
                "_total": F.sum("_size").over(key_window),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    contains_position(name, F.col("_last"), F.col("_size"))
                    for name in positions
                ),
            )
        )
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_column)
    )
    aggregates = (
        F.max(
            F.when(
                contains_position(name, F.col("_place"), F.col("count")),
                F.col(value_column),
            )
        ).alias(name)
        for name in positions
    )
    return (
        value_counts.join(target_buckets, [*keys, "_bucket"])
        .withColumn("_place", F.col("_last") - F.col("_size") + bucket_running_count)
        .groupBy(*keys)
        .agg(*aggregates)
    )


def compute_medians(
    value_counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact `median` per key from value counts, averaging the two middle values if the total is even."""
    middle_positions = {
        "_low": lambda count: F.ceil(count / 2),
        "_high": lambda count: F.floor(count / 2) + 1,
    }
    median = (F.col("_low").cast("double") + F.col("_high")) / 2
    return get_order_statistics(
        value_counts, keys, value_column, middle_positions
    ).select(*keys, median.alias("median"))
