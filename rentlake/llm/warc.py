"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with an index from record to frame and offset.

An archive is a directory containing `bundles/*.warc.zst` and the Parquet table `index`. Executors access the
bundles through PyArrow, so the directory may be on a shared disk, HDFS or an object store.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlake.llm.columns import slice_batches
from rentlake.llm.joining import bloom_filter_join
from rentlake.llm.seekable import SeekableReader, SeekableWriter
from rentlake.operators.tasks import register_pickle_by_value, repartition_by_keys
from rentlake.storage.folders import Folder
from rentlake.storage.listing import resolve_file_system
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# WARC 1.1 profile for revisit records with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 512 << 10,
    bundle_bytes: int = 1 << 30,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> DataFrame:
    """Write one record per page to a new archive and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest integer `key` becomes
    a response record and the others become revisit records. Each task streams its records into frames of
    `frame_bytes` and rolls over to a new bundle after `bundle_bytes`. Only indexed bundles belong to the
    archive, and Spark commits the index, so a failed task at worst leaves an orphan file. Raises
    `FileExistsError` if `archive_dir` is not empty.

    Null payloads are written as empty, and a record larger than a frame gets its own frame. Null or empty URLs
    become `NO_URL`; spaces, control and non-ASCII characters are percent-encoded. A page with a null key is
    always a response. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, archive_dir)
    if target.names():
        raise FileExistsError(f"{archive_dir} is not empty")
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    df = pages.select(
        F.col(key).cast("bigint").alias("page_id"),
        F.col(url).alias("url"),
        content.alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in each record is open to collision attacks.
    df = df.withColumn("fingerprint", F.unhex(F.sha2("payload", 256)))
    revisits = _find_revisits(df, min_revisit_bytes)
    records = bloom_filter_join(df, revisits, ["page_id", "fingerprint"], "left").drop(
        "fingerprint"
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_bundles, (target / "bundles").location, date, frame_bytes, bundle_bytes
    )
    records.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        (target / "index").location
    )
    return read_index(pages.sparkSession, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's `record_id`, `page_id`, `bundle`, `frame`, and `offset` and `length` within that frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by the given index rows into a DataFrame with `RECORD_SCHEMA`.

    Only the required frames are read, in ranges distributed across tasks. A revisit has a null `payload` and
    the response's record ID in `refers_to`. The read fails if a record doesn't match its index row or digest.
    """
    runs = repartition_by_keys(
        index.withColumn("run", F.floor(F.col("frame") / _FRAMES_PER_READ)),
        "bundle",
        "run",
    )
    read = partial(
        _read_frames, (Folder(index.sparkSession, archive_dir) / "bundles").location
    )
    return runs.sortWithinPartitions("bundle", "frame").mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages to write as revisits, each with the ID and URL of its original.

    Payloads are dropped before the shuffle, so heavily duplicated pages don't create a hot key.
    """
    eligible = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = materialize(
        eligible.groupBy("fingerprint")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    revisits = eligible.join(originals, "fingerprint").where(
        "page_id < original.page_id"
    )
    return materialize(revisits.select("page_id", "fingerprint", "original").distinct())


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else NO_URL


def _record_id(page: dict, payload_digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL,
        f"{_target_uri(page['url'])} {page['page_id']} {payload_digest}",
    ).urn


def _format_record(page: dict, date: str) -> tuple[str, bytes]:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    record_id = _record_id(page, digest)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and f"<{_record_id(original, digest)}>",
        "WARC-Refers-To-Target-URI": original and _target_uri(original["url"]),
        "WARC-Refers-To-Date": original and date,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return record_id, "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes, record_id: str) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(
        line.partition(": ")[::2]
        for line in header.decode(errors="replace").split("\r\n")
    )
    if "WARC/1.1" not in fields or fields.get("WARC-Record-ID") != f"<{record_id}>":
        raise ValueError(f"Record {record_id} is not where the index says")
    block = body[: int(fields["Content-Length"])]
    payload = (
        block.partition(_BLANK_LINE)[2] if fields["WARC-Type"] == "response" else None
    )
    digest = fields["WARC-Payload-Digest"]
    if _digest(block) != fields["WARC-Block-Digest"] or (
        payload is not None and _digest(payload) != digest
    ):
        raise ValueError(f"Record {record_id} does not match its digest")
    return {
        "record_id": record_id,
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload,
    }


def _write_bundles(
    location: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_file_system(location)
    slices = slice_batches(batches)
    for first_slice in slices:
        file_system.create_dir(path)
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as file:
            writer = SeekableWriter(file, frame_bytes)
            for pages in chain([first_slice], slices):
                entries = []
                for page in pages.to_pylist():
                    record_id, record = _format_record(page, date)
                    entries.append(
                        (
                            record_id,
                            page["page_id"],
                            bundle_name,
                            *writer.add(record),
                            len(record),
                        )
                    )
                yield pa.record_batch(list(zip(*entries)), schema=INDEX_SCHEMA)
                if writer.bytes_written >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_file_system(location)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with file_system.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                spans = map(itemgetter("record_id", "offset", "length"), frame_entries)
                records = [
                    _parse_record(frame[pos : pos + length], record_id)
                    for record_id, pos, length in spans
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
