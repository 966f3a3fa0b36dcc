"""Aggregate at multiple levels of granularity."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by the keys of each named `level` and union the results, with nulls for unused keys.

    Unlike Spark's grouping sets, a level without keys returns a row even for empty input. Pre-aggregate
    the input to the finest grain so that all levels reuse that shuffle.
    """
    level_dfs = (
        df.groupBy(*keys).agg(F.lit(level).alias("level"), *aggregates)
        for level, keys in levels.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs)
