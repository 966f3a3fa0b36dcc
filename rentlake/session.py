"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Defaults for sessions started by the CLI. Job results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many queries start with the same cleaning stage; these settings let them reuse its compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state retains every sale and update, which exceeds the executor heap at cluster scale.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with `cores` cores, or use the master set by spark-submit if `cores` is None."""
    builder = SparkSession.builder.appName("rentlake").config(map=SETTINGS)
    if cores is None:
        builder = builder.config(map=CLUSTER_SETTINGS)
    else:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def submit_job(
    spark: SparkSession, pool: ThreadPoolExecutor, job: Callable[[], Result]
) -> Future[Result]:
    """Submit a job to the thread pool, inheriting the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    All jobs finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [submit_job(spark, pool, job) for job in jobs]
    return [future.result() for future in futures]
