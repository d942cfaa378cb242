"""Tests for WARC round trips and corruption detection. All corrupt inputs are synthetic."""

import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, isnull, lit

from fieldtally.llm import queries
from fieldtally.llm.warc import read_warc, write_warc
from fieldtally.llm.warc_format import (
    ArchiveWriter,
    WarcError,
    format_record,
    read_archive,
)
from fieldtally.sinks import task_files
from tests.compare import assert_matches_sql, assert_rows
from tests.frames import make_df
from tests.llm.corpus import prose

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01",
}
VALID_RECORD = format_record(HEADERS, b"body")


def read(*frames: bytes, max_record_bytes: int = 10**6) -> list:
    return [
        result
        for _, result in read_archive(io.BytesIO(b"".join(frames)), max_record_bytes)
    ]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "WARC header"),
        (VALID_RECORD.replace(b"WARC-Date:", b"WARC Date"), "malformed"),
        (VALID_RECORD.replace(b"WARC-Type", b"Other"), "missing header warc-type"),
        (VALID_RECORD.replace(b"Length: 4", b"Length: 5"), "content-length"),
        (
            VALID_RECORD.replace(b"Length: 4", b"Length: -4").replace(
                b"body\r\n\r\n", b""
            ),
            "content-length",
        ),
        (VALID_RECORD + VALID_RECORD, "content-length"),
        (
            format_record(HEADERS | {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b""),
            "digest",
        ),
        (format_record(HEADERS, b"x" * 10**6), "larger"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(record, complaint):
    error, valid = read(zstandard.compress(record), zstandard.compress(VALID_RECORD))
    assert isinstance(error, WarcError) and complaint in str(error)
    assert valid.payload == b"body"


def test_handles_corrupt_truncated_skippable_and_non_zstd_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    skippable = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    unsized = zstandard.ZstdCompressor(write_content_size=False).compress(VALID_RECORD)
    corrupted, valid, truncated = read(
        frame[:-4] + b"....", skippable, unsized, frame[:-9]
    )
    assert (
        "damaged" in str(corrupted)
        and valid.payload == b"body"
        and "cut off" in str(truncated)
    )
    assert "not a Zstandard frame" in str(read(VALID_RECORD)[0])


def test_dictionary_is_required_and_may_be_compressed_or_uncompressed():
    records = [format_record(HEADERS, prose(n).encode()) for n in range(200)]
    writer = ArchiveWriter(file := io.BytesIO(), records)
    writer.write(records[7])
    magic, size = struct.unpack_from("<II", data := file.getvalue())
    dictionary = zstandard.decompress(data[8 : 8 + size])
    record_frame = data[8 + size :]
    assert magic == 0x184D2A5D and isinstance(read(record_frame)[0], WarcError)
    for archive in (
        data,
        struct.pack("<II", magic, len(dictionary)) + dictionary + record_frame,
    ):
        assert [record.payload.decode() for record in read(archive)] == [prose(7)]


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, at_scale, store
):
    large = "é" * 500
    small = "x" * 999
    nested = "\r\n\r\nWARC/1.1\r\n\r\n" + prose(0, 50_000)
    pages = [
        (1, "http://example.com/a b\r\nX: é", large),
        (3, None, large),
        (2, "", large),
    ] * 2
    pages += [(None, "u", large), (4, "u", small), (5, "u", small)]
    pages += [(6, "u", None), (7, "u", nested)]
    extra_cols = dict.fromkeys(["content", "payload", "original"], lit(0))
    output_dir = f"{store}/odd name 100%"
    write_warc(
        make_df(spark, PAGES_SCHEMA, pages).withColumns(extra_cols),
        output_dir,
        archive_bytes=600,
    )
    records = read_warc(spark, output_dir)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        stored = (
            ("revisit", "3", b"") if page_id in (1, 2) else ("response", None, payload)
        )
        expected.append(
            (page_id and str(page_id), *stored, hashlib.sha1(payload).hexdigest())
        )
    headers = [
        col("headers")[f"warc-{n}"] for n in ("page-id", "type", "refers-to-page-id")
    ]
    assert_rows(records.select(*headers, "payload", "payload_sha1"), expected)
    headers_by_id = {
        row.headers.get("warc-page-id"): row.headers for row in records.collect()
    }
    assert headers_by_id["1"]["warc-refers-to"] == headers_by_id["3"]["warc-record-id"]
    assert (
        headers_by_id["1"]["warc-target-uri"]
        == "http://example.com/a%20b%0D%0AX:%20%C3%A9"
    )


def test_empty_input_produces_no_records(spark, store):
    write_warc(make_df(spark, PAGES_SCHEMA, []), store)
    assert read_warc(spark, store).isEmpty()


def test_invalid_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        (valid_frame := zstandard.compress(VALID_RECORD)) + b"rubbish"
    )
    with pytest.raises(PythonException, match=f"at offset {len(valid_frame)}"):
        read_warc(spark, str(tmp_path)).collect()
    permissive_df = read_warc(spark, str(tmp_path), strict=False)
    assert_rows(
        permissive_df.select("offset", isnull("error")),
        [(0, True), (len(valid_frame), False)],
    )


def test_failed_attempt_leaves_no_archive_and_retries_are_idempotent(spark, store):
    path = f"{store}/a.warc.zst"
    with pytest.raises(RuntimeError), task_files.create(path) as file:
        file.write(b"half")
        raise RuntimeError
    assert not Path(path).exists()
    for _ in range(2):
        with task_files.create(path) as file:
            file.write(zstandard.compress(VALID_RECORD))
    assert read_warc(spark, store).count() == 1


def test_sample_matches_reference_sql(spark, larger_dir):
    records = queries.archived_pages(spark, larger_dir)
    assert_matches_sql(records, larger_dir, queries.ARCHIVED_PAGES_SQL)
