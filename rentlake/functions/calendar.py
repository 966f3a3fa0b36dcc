"""Date and time expressions for seasons, month indexes and epoch timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons of three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def season(month: Column) -> Column:
    """Map a month number (1 to 12) to its season."""
    return F.get(F.lit(list(SEASONS)), (month % 12 / 3).cast("int"))


def epoch_month(date: Column | str) -> Column:
    """Convert a date to a sequential month index, so that subtracting two gives calendar months."""
    return F.year(date) * 12 + F.month(date)


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch, regardless of the session time zone."""
    return (
        (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(20,6)")
        * 1_000_000
    ).cast("bigint")
