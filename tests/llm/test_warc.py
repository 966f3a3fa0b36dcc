"""Tests for WARC archives of synthetic pages: round trips, on-disk format, seeking and corruption."""

import io
import re
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.sql import functions as F

from rentlake.llm import warc
from rentlake.llm.seekable import SeekableReader, SeekableWriter
from rentlake.llm.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.llm.making import EDGE_CASE_TEXTS, frame, make_prose


def write_test_archive(spark, archive_dir, rows, **options):
    pages_df = frame(spark, SCHEMAS["pages"], rows).withColumns(
        {"payload": F.lit(1), "original": F.lit(1)}
    )
    return warc.write_archive(pages_df.coalesce(1), str(archive_dir), **options)


def test_seek_table_lists_independent_frames():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=10)
    assert list(map(writer.add, [b"1234", b"567890", b"x" * 30, b"y"])) == [
        (0, 0),
        (0, 4),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    seek_table = buffer.getvalue()[writer.bytes_written :]
    assert seek_table[:8] == bytes.fromhex("5e2a4d18 21000000") and seek_table[
        -9:
    ] == bytes.fromhex("03000000 00 b1ea928f")
    assert [size for _, size in struct.iter_unpack("<II", seek_table[8:-9])] == [
        10,
        30,
        1,
    ]
    reader = SeekableReader(buffer)
    assert [reader.frame(i) for i in reversed(range(len(reader)))] == [
        b"y",
        b"x" * 30,
        b"1234567890",
    ]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_payloads_round_trip_unchanged(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        make_prose(1, 500_000),
        make_prose(2, 500_000),
    ]
    rows = [(n, f"http://a.example/{n}", text) for n, text in enumerate(texts)]
    index_df = write_test_archive(
        spark, tmp_path / "odd %20 name", rows, frame_bytes=2000, bundle_bytes=1000
    )
    assert index_df.select("bundle").distinct().count() > 1
    records_df = warc.read_records(index_df, str(tmp_path / "odd %20 name"))
    assert_rows_equal(
        records_df.select("page_id", "url", F.col("payload").cast("string")), rows
    )


@pytest.mark.parametrize(
    ("min_bytes", "revisits"), [(0, {1: 3, 2: 3, 4: 5}), (4, {1: 3, 2: 3}), (5, {})]
)
def test_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, min_bytes, revisits
):
    rows = [
        (1, "u", "same"),
        (3, None, "same"),
        (3, None, "same"),
        (2, "a b\r\né", "same"),
        (None, "", "same"),
    ]
    rows += [(4, "u", None), (5, "u", "")]
    records = warc.read_records(
        write_test_archive(spark, tmp_path, rows, min_revisit_bytes=min_bytes),
        str(tmp_path),
    ).collect()
    response_page_ids = {
        row.record_id: row.page_id for row in records if row.record_type == "response"
    }
    assert {
        row.page_id: response_page_ids[row.refers_to]
        for row in records
        if row.payload is None
    } == revisits
    assert sorted(row.url for row in records) == [
        "a%20b%0D%0A%C3%A9",
        *["about:blank"] * 3,
        *"uuu",
    ]


def test_standard_zstd_decoder_reads_bundle_as_warc_records(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>é"), (2, "http://b.example/", "<p>é")]
    write_test_archive(
        spark,
        tmp_path,
        rows,
        frame_bytes=1,
        captured_at=datetime(2026, 7, 1, 12, tzinfo=timezone.utc),
    )
    [bundle] = tmp_path.glob("bundles/*.warc.zst")
    rest = (
        zstandard.ZstdDecompressor()
        .stream_reader(bundle.read_bytes(), read_across_frames=True)
        .read()
    )
    headers = []
    while rest:
        header, _, rest = rest.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        headers = [*headers, header.decode()]
        rest = rest[length + 4 :]
    response, revisit = sorted(headers)
    assert "WARC-Date: 2026-07-01T12:00:00Z" in response
    assert (
        warc.REVISIT_PROFILE in revisit
        and "WARC-Refers-To-Target-URI: http://b.example/" in revisit
    )


def test_lookup_reads_only_target_frame_and_corruption_is_detected(spark, tmp_path):
    index_df = write_test_archive(
        spark,
        tmp_path,
        [(n, "u", make_prose(n, 100)) for n in range(30)],
        frame_bytes=4000,
    )
    [bundle] = tmp_path.glob("bundles/*")
    # Corrupt the first frame and leave an orphan file to simulate a failed task.
    bundle.write_bytes(bundle.read_bytes()[:50] + b"\0" * 20 + bundle.read_bytes()[70:])
    bundle.with_name("unlisted.warc.zst").write_bytes(b"half written")
    target = index_df.filter("frame = 3 AND offset > 0").first()
    result_df = warc.read_records(
        index_df.filter(F.col("record_id") == target.record_id), str(tmp_path)
    )
    assert_rows_equal(
        result_df.select("payload"), [(make_prose(target.page_id, 100).encode(),)]
    )
    with pytest.raises(Exception, match="decompression error"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_existing_archive_is_not_overwritten(spark, tmp_path):
    write_test_archive(spark, tmp_path, [])
    with pytest.raises(FileExistsError):
        write_test_archive(spark, tmp_path, [])
