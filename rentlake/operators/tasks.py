"""Helpers for shipping code to executors and controlling task parallelism."""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that it doesn't need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def ensure_min_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if its partitions would occupy at most half the cores.

    Large inputs already have enough partitions and are never shuffled.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() * 2 <= parallelism
        else scan_df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` into exactly `spark.sql.shuffle.partitions` partitions.

    AQE coalesces partitions by byte size. An explicit count prevents that for small but compute-heavy partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
