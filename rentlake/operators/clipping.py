"""Iterative sigma clipping of integers, repeated until convergence.

The values retained in a group always form an interval. All bounds use integer arithmetic, so a
value exactly on a bound is retained.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "row_count bigint, kept_count bigint, kept_mean double, passes int"


def compute_sigma_clipped_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    deviations: int = 3,
    values_per_task: int = 500_000,
) -> DataFrame:
    """Return `row_count`, `kept_count`, `kept_mean` and the number of `passes` that removed outliers, per key.

    Each pass removes values more than `deviations` population standard deviations from the mean of
    the remaining values. Rows are first aggregated to counts per distinct value. Keys with at most
    `values_per_task` distinct values run all passes in one task; other keys need one distributed
    aggregation per pass. Keys and values must not be null.
    """
    counts = materialize(
        df.groupBy(*keys, F.col(value_col).cast("bigint").alias("value")).count()
    )
    schema = StructType(
        [*counts.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def clip_in_task(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return _clip_group(group, list(keys), deviations)

    large_groups = (
        counts.groupBy(*keys)
        .agg(F.count("*").alias("values"), F.sum("count").alias("row_count"))
        .filter(F.col("values") > values_per_task)
    )
    if large_groups.isEmpty():
        return counts.groupBy(*keys).applyInArrow(clip_in_task, schema)

    large_groups = materialize(large_groups.drop("values"))
    small_groups = (
        counts.join(large_groups, list(keys), "left_anti")
        .groupBy(*keys)
        .applyInArrow(clip_in_task, schema)
    )
    return small_groups.unionByName(
        _clip_distributed(counts, large_groups, list(keys), deviations)
    )


def _compute_clip_bounds(
    count: int, total: int, squares: int, deviations: int
) -> tuple[int, int]:
    """Return the smallest and largest integers within `deviations` standard deviations of the mean."""
    scaled_margin = math.isqrt(deviations**2 * (count * squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_group(group: pa.Table, keys: list[str], deviations: int) -> pa.Table:
    values, counts = zip(
        *sorted(zip(group["value"].to_pylist(), group["count"].to_pylist()))
    )
    prefix_sums = [
        [0, *accumulate(n * value**power for value, n in zip(values, counts))]
        for power in range(3)
    ]
    start, end, passes = 0, len(values), 0
    while True:
        count, total, squares = (sums[end] - sums[start] for sums in prefix_sums)
        low, high = _compute_clip_bounds(count, total, squares, deviations)
        new_range = bisect_left(values, low, start, end), bisect_right(
            values, high, start, end
        )
        if new_range == (start, end):
            break
        (start, end), passes = new_range, passes + 1
    return pa.table(
        {name: group[name][:1] for name in keys}
        | {
            "row_count": [prefix_sums[0][-1]],
            "kept_count": [count],
            "kept_mean": [total / count],
            "passes": pa.array([passes], pa.int32()),
        }
    )


def _clip_distributed(
    counts: DataFrame, groups: DataFrame, keys: list[str], deviations: int
) -> DataFrame:
    compute_bounds = partial(_compute_clip_bounds, deviations=deviations)

    @F.arrow_udf("array<bigint>")
    def bounds_udf(count: pa.Array, total: pa.Array, squares: pa.Array) -> pa.Array:
        moments = zip(count.to_pylist(), total.to_pylist(), squares.to_pylist())
        return pa.array(
            [compute_bounds(*map(int, group)) for group in moments],
            pa.list_(pa.int64()),
        )

    weighted_value = F.col("value").cast("decimal(19,0)") * F.col("count")
    low = F.greatest("least", F.col("limits")[0])
    high = F.least("greatest", F.col("limits")[1])
    state = groups.withColumns(
        {
            "kept_count": F.col("row_count"),
            "kept_mean": F.lit(None).cast("double"),
            "passes": F.lit(-1),
            "low": F.lit(-(2**63)),
            "high": F.lit(2**63 - 1),
            "shrinking": F.lit(True),
        }
    )
    while not state.filter("shrinking").isEmpty():
        next_state = (
            counts.join(state.filter("shrinking"), keys)
            .filter(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(*keys, "row_count", "passes")
            .agg(
                F.sum("count").alias("kept_count"),
                F.sum(weighted_value).alias("total"),
                F.sum(weighted_value * F.col("value")).alias("squares"),
                F.min("value").alias("least"),
                F.max("value").alias("greatest"),
            )
            .withColumn("limits", bounds_udf("kept_count", "total", "squares"))
            .withColumns(
                {
                    "kept_mean": F.col("total").cast("double") / F.col("kept_count"),
                    "passes": F.col("passes") + 1,
                    "low": low,
                    "high": high,
                    "shrinking": (low > F.col("least")) | (high < F.col("greatest")),
                }
            )
        )
        state = materialize(
            next_state.select(*state.columns).unionByName(
                state.filter(~F.col("shrinking"))
            )
        )
    return state.drop("low", "high", "shrinking")
