"""Read and write web pages as Zstandard WARC archives. Each task handles one archive at a time."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldtally.llm import warc_format
from fieldtally.llm.documents import sanitize_text
from fieldtally.llm.warc_format import WarcError
from fieldtally.llm.workers import (
    TARGET_BATCH_BYTES,
    Batches,
    split_batches_by_size,
    map_batches,
)
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks import task_files

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
        "error": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_SAMPLE_BYTES = 2**20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 10**9,
    fetched_at: datetime | None = None,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record, into an empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes a response record and the others become revisit records. The headers ``WARC-Page-ID``
    and ``WARC-Refers-To-Page-ID`` hold the IDs. The Parquet table ``_index`` lists the archives and
    is committed last.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and characters
    not allowed in a URI are percent-encoded. Duplicate rows each get a record of the same type. A
    row with a null ID is always a response. Other columns are ignored, and an empty DataFrame
    produces no archives.
    """
    folder = task_files.resolve_empty_folder(pages.sparkSession, folder)
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(url).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions exist in real-world data.
    eligible = (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
    pages = pages.withColumn("content", when(eligible, sha2("payload", 256)))
    payload_groups = pages.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original"),
        F.count("content").alias("copies"),
    )
    originals = Lookup(
        payload_groups.where(col("copies") > 1).drop("copies"), "content"
    )
    # Sort deterministically so that every task attempt writes the same archives.
    output_df = originals.attach(pages, "page_id", "left").drop("content")
    output_df = output_df.sortWithinPartitions("page_id", "url", "payload")

    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_archives, folder, date, archive_bytes)
    map_batches(output_df, write, "archive STRING, n_records LONG").write.parquet(
        f"{folder}/_index"
    )


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the records of all ``*.warc.zst`` files at or below ``path``.

    Each row has its ``archive`` and ``offset``, ``headers`` keyed by lowercase name, the
    ``http_head`` of an HTTP message, and the ``payload``. ``payload_sha1`` is the declared digest,
    verified unless the payload is stored elsewhere. A corrupt record fails the job. If ``strict``
    is false, it produces a row with an ``error`` instead, and reading resumes at the next frame.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    read = partial(_read_archives, strict, max_record_bytes)
    return map_batches(files_df.select("path"), read, from_arrow_schema(_RECORD_SCHEMA))


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Batches:
    pages = (
        page
        for batch in split_batches_by_size(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (_build_record(date, **page) for page in pages)
    for archive_index in count():
        if not (
            samples := _take_sample_records(
                records, min(archive_bytes, _DICTIONARY_SAMPLE_BYTES)
            )
        ):
            return
        filename = (
            f"part-{TaskContext.get().partitionId():08d}-{archive_index:04d}.warc.zst"
        )
        with task_files.create(f"{folder}/{filename}") as file:
            writer = warc_format.ArchiveWriter(file, samples)
            for n_written, record in enumerate(chain(samples, records), start=1):
                writer.write(record)
                if n_written >= len(samples) and file.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [filename], "n_records": [n_written]})


def _take_sample_records(records: Iterable[bytes], byte_budget: int) -> list[bytes]:
    samples = []
    for record in records:
        samples.append(record)
        if (byte_budget := byte_budget - len(record)) <= 0:
            break
    return samples


def _build_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = warc_format.format_sha1_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARACTERS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return warc_format.format_record(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARACTERS),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _read_archives(strict: bool, max_record_bytes: int, batches: Batches) -> Batches:
    rows, batch_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _rows(path, strict, max_record_bytes):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= TARGET_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _rows(path: str, strict: bool, max_record_bytes: int) -> Iterator[dict]:
    with io.BufferedReader(task_files.open_file(path), TARGET_BATCH_BYTES) as file:
        for offset, result in warc_format.read_archive(file, max_record_bytes):
            location = {"archive": path, "offset": offset}
            if not isinstance(result, WarcError):
                yield location | {
                    "headers": result.headers,
                    "http_head": result.http_head.decode("latin-1"),
                    "payload": result.payload,
                    "payload_sha1": result.stated_sha1(),
                }
            elif strict:
                raise WarcError(f"{path} at offset {offset}: {result}")
            else:
                yield location | {"error": str(result)}
