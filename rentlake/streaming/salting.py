"""Key salting to mitigate skew in stream-static joins.

Stateful streams run without adaptive query execution, so Spark doesn't split skewed keys automatically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "salt"

_NUM_SALTS = 32


def add_salt(stream_df: DataFrame) -> DataFrame:
    """Add `SALT_COLUMN`, derived from a hash of the whole row, for use as an additional join key."""
    return stream_df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64("*"), F.lit(_NUM_SALTS)).cast("int")
    )


def replicate_for_salts(static_df: DataFrame) -> DataFrame:
    """Replicate each row once per value of `SALT_COLUMN`."""
    return static_df.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
