"""Intermediate results, kept in the folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from rentlake.session import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder within the shared folder.

    The setting is optional only in local mode, which falls back to a temporary folder without modifying the session.
    """
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_folder = _temporary_folder()
    return f"{shared_folder.rstrip('/')}/rentlake-{sc.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics: a join broadcasts the result only if it is below `spark.sql.autoBroadcastJoinThreshold`,
    and otherwise shuffles both sides, where adaptive query execution can split skewed partitions.
    """
    spark = rows.sparkSession
    location = new_folder(spark, "rows")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@cache
def _temporary_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rentlake-')}"
