"""Write pages to compressed WARC archives, and read archives in byte-range splits of any size.

Each read task scans its split for the gzip magic bytes, validates each candidate by decoding it, and reads the
records that start inside the split. This lets many tasks read one large archive in parallel without an index.
Tasks open the files with PyArrow, which supports ``file``, ``hdfs``, ``viewfs``, ``s3``, ``gs`` and ``abfs`` paths.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.tasks import prepare_workers, to_valid_utf8
from tillhouse.llm.warc_records import (
    ArchiveFile,
    Record,
    encode_base32,
    build_compressed_record,
    build_message,
    payload_digest,
    split_message,
)
from tillhouse.plans.joins import lookup_join
from tillhouse.sources.folders import Folder

RESPONSE, REVISIT = "response", "revisit"

RECORD_SCHEMA = (
    StructType()
    .add("page_id", "long")
    .add("url", "string")
    .add("record_type", "string")
    .add("record_id", "string")
    .add("date", "string")
    .add("refers_to", "long")
    .add("refers_to_record", "string")
    .add("payload", "binary")
    .add("payload_bytes", "long")
    .add("payload_digest", "string")
    .add("file", "string")
    .add("offset", "long")
)

# WARC 1.1 profile for a revisit whose payload is identical to that of the record it refers to.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]|^<")
_BATCH_BYTES = 2**22


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as the response and the others as revisits. Rows that tie for that id are all responses; null ids sort lowest.
    Null html becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control characters in a
    URL are percent-encoded. Other columns are ignored. Empty input produces no archive files.

    Each task writes a hidden temporary file and renames it on completion, so a retry overwrites an earlier attempt.
    A ``_SUCCESS`` file marks the output as complete.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder).qualified()
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        to_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    is_revisit = F.col("original_id").isNotNull() & ~F.col("original_id").eqNullSafe(
        F.col("page_id")
    )
    records = lookup_join(
        hashed_pages,
        _find_revisit_targets(hashed_pages, min_revisit_bytes),
        ["content"],
    ).select(
        "page_id",
        "url",
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("body"),
        F.octet_length("payload").alias("size"),
        F.unhex(F.sha1("payload")).alias("digest"),
        F.when(is_revisit, F.col("original_id")).alias("original_id"),
        "original_url",
    )

    prepare_workers(spark)
    date = f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    partition_counts = records.mapInArrow(
        partial(_write_archive, output_dir.create().path, date), "records long"
    )
    count = partition_counts.agg(F.sum("records")).collect()[0][0] or 0
    output_dir.write_text("_SUCCESS", "")
    return count


def _find_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page for each duplicate payload. Uses SHA-256 because SHA-1 is not collision-resistant."""
    return (
        pages.where(F.octet_length("payload") >= min_bytes)
        .select("content", "page_id", "url")
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("pages")
        )
        .where(F.col("pages") > 1)
        .select(
            "content",
            F.col("last.page_id").alias("original_id"),
            F.col("last.url").alias("original_url"),
        )
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    first_row = next(rows, None)
    if first_row is None:
        return
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        for row in chain([first_row], rows):
            archive.write(_build_page_record(date, **row))
            count += 1
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def _target(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def _record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest.hex()}').urn}>"


def _build_page_record(
    date: str, page_id, url, body, size, digest, original_id, original_url
) -> bytes:
    headers = {
        "WARC-Type": RESPONSE if original_id is None else REVISIT,
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": f"sha1:{encode_base32(digest)}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original_id, original_url, digest),
            "WARC-Refers-To-Target-URI": _target(original_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_id,
        }
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    return build_compressed_record(
        headers, build_message("HTTP/1.1 200 OK", http_headers, body)
    )


def read_warc(spark: SparkSession, path: str, *, split_bytes: int = 2**25) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path``, if any, into one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the raw HTTP body, or the whole content block for non-HTTP records. Its size and base32 SHA-1
    digest are computed from the bytes read. A revisit has a null payload and takes its size and digest from its
    headers. ``page_id`` and ``refers_to`` are null for third-party archives. A corrupt file fails the read.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.where(F.col("length") > 0).select(
        "path", "length", F.explode(start_offsets).alias("start")
    )
    prepare_workers(spark)
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), "path", "start"
    )
    return partitioned_splits.mapInArrow(
        partial(_read_splits, split_bytes), RECORD_SCHEMA
    )


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(RECORD_SCHEMA)
    rows = []
    buffered_bytes = 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_file_system(split["path"])
        with fs.open_input_file(path) as file:
            archive = ArchiveFile(file, split["length"], split["path"])
            for record in archive.records(split["start"], split["start"] + split_bytes):
                rows.append(_record_to_row(record, split["path"]))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_long(text: str | None) -> int | None:
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _strip_angle_brackets(text: str | None) -> str | None:
    """Remove the angle brackets that WARC 1.0 puts around URIs."""
    return text[1:-1] if text and text[0] + text[-1] == "<>" else text


def _record_to_row(record: Record, path: str) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if headers["warc-type"] == REVISIT:
        payload = None
        size = _parse_long(http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "page_id": _parse_long(headers.get("warc-page-id")),
        "url": _strip_angle_brackets(headers.get("warc-target-uri")),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "refers_to": _parse_long(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "file": path,
        "offset": record.start,
    }
