"""Landing zone readers that expose delivered files as rows of `path`, `modified_at` and `content`.

Paths start with the landing zone folder, as in `landing-zone/listings/2026-07-03/export.csv`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.sources.raw import build_file_stream_reader
from rentlake.storage.folders import Folder
from rentlake.storage.listing import list_files
from rentlake.storage.scratch import materialize

LANDING_ZONE = "landing-zone/"
LISTINGS_FOLDER = LANDING_ZONE + "listings/"
SALES_FOLDER = LANDING_ZONE + "property_sales/"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandedFiles(NamedTuple):
    """Inputs to a refresh. `listing_files` and `sales_files` may also contain files from other folders."""

    manifest: DataFrame
    listing_files: DataFrame
    sales_files: DataFrame
    workbooks: DataFrame


def is_csv() -> Column:
    """Return a predicate matching completed CSV uploads, excluding files such as notes or `.csv.tmp`."""
    return F.col("path").endswith(".csv")


def in_folder(folder: str) -> Column:
    """Return a predicate matching landed files under the given folder."""
    return F.col("path").startswith(folder)


def from_tables(text_files: DataFrame, workbooks: DataFrame) -> LandedFiles:
    """Build `LandedFiles` from text file and workbook tables with one row per file."""
    size = F.octet_length("content").cast("bigint")
    manifest = _to_manifest(text_files, F.lit("text"), size).union(
        _to_manifest(workbooks, F.lit("workbook"), size)
    )
    return LandedFiles(manifest, text_files, text_files, workbooks)


def list_landing_zone(spark: SparkSession, location: str) -> DataFrame:
    """Build a manifest of each file's kind, name, size and modification time without opening any files."""
    files = list_files(spark, location).withColumn(
        "path", F.concat(F.lit(LANDING_ZONE), "path")
    )
    return _to_manifest(
        files,
        F.when(F.col("path").endswith(".xlsx"), "workbook").otherwise("text"),
        F.col("size_bytes"),
    )


def empty_files(manifest: DataFrame, kind: str = "text") -> DataFrame:
    """Return the zero-byte files, which Spark's readers skip."""
    empty = manifest.filter((F.col("size_bytes") == 0) & (F.col("kind") == kind))
    return empty.select(
        "path", "modified_at", F.lit("" if kind == "text" else b"").alias("content")
    )


def read_landing_zone(spark: SparkSession, location: str) -> LandedFiles:
    """Read the files under `location`, using a separate reader per kind that opens only matching files."""
    root = Folder(spark, location)
    manifest = materialize(list_landing_zone(spark, location))

    def read_files(folder: str, extension: str) -> DataFrame:
        binary_files = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=f"*{extension}",
        )
        return _to_landed_files(root, binary_files)

    def read_csv_files(folder: str) -> DataFrame:
        name = _folder_name(folder)
        empty = empty_files(manifest)
        return (
            _decode_content(read_files((root / name).location, ".csv")).union(empty)
            if name in root.names()
            else empty
        )

    workbooks = read_files(root.location, ".xlsx").union(
        empty_files(manifest, "workbook")
    )
    return LandedFiles(
        manifest,
        read_csv_files(LISTINGS_FOLDER),
        read_csv_files(SALES_FOLDER),
        workbooks,
    )


def stream_landing_zone(spark: SparkSession, location: str, *folders: str) -> DataFrame:
    """Stream the non-empty files in the given landing zone folders as text.

    Files must appear atomically, for example through a rename.
    """
    root = Folder(spark, location)
    folder_glob = f"{root.location}/{{{','.join(map(_folder_name, folders))}}}"
    return _decode_content(
        _to_landed_files(
            root,
            build_file_stream_reader(spark).load(
                folder_glob, "binaryFile", _BINARY_FILE_SCHEMA
            ),
        )
    )


def folder_inventory(manifest: DataFrame) -> DataFrame:
    """Roll up file counts, sizes and the latest modification time per folder, including subfolders.

    The root folder is represented by an empty string.
    """
    depths = F.sequence(F.lit(0), F.regexp_count("path", F.lit("/")))
    return (
        manifest.withColumn("depth", F.explode(depths))
        .groupBy(F.expr("substring_index(path, '/', depth)").alias("folder"), "depth")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .filter("folder != '' OR depth = 0")
    )


def _folder_name(folder: str) -> str:
    return folder.removeprefix(LANDING_ZONE).rstrip("/")


def _to_manifest(files: DataFrame, kind: Column, size: Column) -> DataFrame:
    name = F.substring_index("path", "/", -1).alias("file_name")
    return files.select(
        kind.alias("kind"), "path", name, size.alias("size_bytes"), "modified_at"
    )


def _to_landed_files(root: Folder, binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        F.concat(
            F.lit(LANDING_ZONE), F.substr("path", F.lit(len(root.location) + 2))
        ).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def _decode_content(files: DataFrame) -> DataFrame:
    return files.withColumn("content", F.col("content").cast("string"))
