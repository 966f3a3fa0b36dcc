"""Split historical data into batches for a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.calendar import epoch_microseconds


def arrival_batch(df: DataFrame, time_col: str, num_batches: int) -> Column:
    """Return a zero-based batch index, splitting the timezone-naive `time_col` into `num_batches` equal intervals."""
    micros = epoch_microseconds(F.col(time_col))
    start, end = df.agg(F.min(micros), F.max(micros)).first()
    if start == end:
        return F.lit(0)
    return F.least(
        F.floor((micros - start) / (end - start) * num_batches), F.lit(num_batches - 1)
    ).cast("int")
