"""Summary statistics for small numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def array_stddev(values: Column) -> Column:
    """Compute the sample standard deviation using Welford's one-pass algorithm."""

    def update_state(state: Column, value: Column) -> Column:
        mean = state["mean"] + (value - state["mean"]) / (state["count"] + 1)
        return build_state(
            state["count"] + 1,
            mean,
            state["squares"] + (value - state["mean"]) * (value - mean),
        )

    def build_state(count: Column, mean: Column, sum_squared_diffs: Column) -> Column:
        return F.struct(
            count.alias("count"), mean.alias("mean"), sum_squared_diffs.alias("squares")
        )

    initial_state = build_state(*[F.lit(0.0)] * 3)
    return F.aggregate(
        values,
        initial_state,
        update_state,
        lambda acc: F.sqrt(F.try_divide(acc["squares"], acc["count"] - 1)),
    )


def array_percentile(sorted_values: Column, quantile: float) -> Column:
    """Return the given quantile (0 to 1) of an array sorted in ascending order, using linear interpolation."""
    position = (F.array_size(sorted_values) - 1) * quantile
    lower, upper = (
        F.get(sorted_values, index.cast("int"))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))
