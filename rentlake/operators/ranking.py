"""Ranking and top-N operators. Higher scores rank first; ties share a rank and leave gaps (1, 1, 3).

Keys and scores must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.storage.scratch import materialize


def top_n_with_position(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position` as the first column. The limit runs before the window."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")


def top_n_within_max_rank(
    df: DataFrame,
    keys: Sequence[str],
    score: Column,
    tie_breakers: Sequence[str],
    max_rank: int,
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows among those whose `rank` within their key is at most `max_rank`.

    No key can contribute more than `limit` rows, so each task shuffles at most that many per key,
    regardless of ties. Only trailing rows are dropped, so the remaining ranks are exact.
    """
    order_by = [F.desc("_score"), *tie_breakers]
    key_window = Window.partitionBy(*keys)
    return (
        df.withColumn("_score", score)
        .withColumn("_place", F.row_number().over(key_window.orderBy(*order_by)))
        .filter(F.col("_place") <= limit)
        .withColumn("rank", F.rank().over(key_window.orderBy(order_by[0])))
        .filter(F.col("rank") <= max_rank)
        .orderBy(*order_by)
        .limit(limit)
        .drop("_score", "_place")
    )


def filter_by_max_rank(
    df: DataFrame, keys: Sequence[str], score: Column, max_rank: int
) -> DataFrame:
    """Return all rows whose `rank` within their key is at most `max_rank`.

    Qualifying scores are computed first and joined back as a filter, so tied rows stay distributed across partitions.
    """
    scored_df = df.withColumn("_score", score)
    score_window = Window.partitionBy(*keys).orderBy(F.desc("_score"))
    higher_score_count = F.sum("count").over(
        score_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        scored_df.groupBy(*keys, "_score")
        .count()
        .withColumn("_place", F.row_number().over(score_window))
        .filter(F.col("_place") <= max_rank)
        .select(*keys, "_score", (F.zeroifnull(higher_score_count) + 1).alias("rank"))
        .filter(F.col("rank") <= max_rank)
        .withColumn("rank", F.col("rank").cast("int"))
    )
    return scored_df.join(materialize(ranks), [*keys, "_score"]).drop("_score")


def with_rank(
    df: DataFrame, keys: Sequence[str], score: Column, weight: Column | int = 1
) -> DataFrame:
    """Add each row's `rank` within its key, counting the row as `weight` identical rows.

    Scores are split into buckets of width 1. Bucket totals give the number of rows in higher buckets, so
    each sort covers only one bucket of a key. If ties are common, pre-aggregate duplicates into weighted rows.
    """
    bucketed_df = df.withColumns(
        {"_score": score, "_band": F.floor(score), "_weight": F.lit(weight)}
    )
    bucket_keys = [*keys, "_band"]
    cumulative_weight = F.sum(F.sum("_weight")).over(
        Window.partitionBy(*keys).orderBy(F.desc("_band"))
    )
    cumulative_totals = bucketed_df.groupBy(*bucket_keys).agg(
        cumulative_weight.alias("_reach")
    )
    weight_at_or_below = F.sum("_weight").over(
        Window.partitionBy(*bucket_keys).orderBy("_score")
    )
    return (
        bucketed_df.join(cumulative_totals, bucket_keys)
        .withColumn("rank", (F.col("_reach") - weight_at_or_below + 1).cast("int"))
        .select(*df.columns, "rank")
    )
