"""File system access from Spark tasks and distributed file listing."""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.folders import Folder

register_pickle_by_value(__name__)

# A null size marks a folder that has not been listed yet.
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a `Folder.location` on a shared disk, HDFS or an object store."""
    scheme, _, path = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def list_files(spark: SparkSession, location: str, fanout_depth: int = 2) -> DataFrame:
    """Recursively list files, including empty ones, with their relative `path`, `size_bytes` and `modified_at`.

    Folders in the first `fanout_depth` levels are distributed across tasks. No files are opened, and the
    listing reruns each time the DataFrame is evaluated.
    """
    root_uri = Folder(spark, location).location
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    entries = spark.range(1, numPartitions=1).select(F.lit("").alias("path")).to(schema)
    for _ in range(fanout_depth):
        entries = entries.mapInArrow(partial(_expand_folders, root_uri, False), schema)
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
    files = entries.mapInArrow(partial(_expand_folders, root_uri, True), schema)
    return files.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))


def _expand_folders(
    top: str, to_the_bottom: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(top)
    for batch in batches:
        is_folder = batch["size_bytes"].is_null()
        yield batch.filter(pc.invert(is_folder)).cast(_ENTRY_SCHEMA)
        for folder in batch["path"].filter(is_folder).to_pylist():
            file_infos = file_system.get_file_info(
                fs.FileSelector(f"{root}/{folder}".rstrip("/"), recursive=to_the_bottom)
            )
            entries = [
                {
                    "path": entry.path[len(root) + 1 :],
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime,
                }
                for entry in file_infos
                if entry.is_file or not to_the_bottom
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
