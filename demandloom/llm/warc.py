"""Read and write ``.warc.zst`` archives of web pages, deduplicating payloads on write.

All file I/O goes through Spark, so any file system it supports works, and task retries leave no
duplicate files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.grouping import join_ids, deduplicate_by_id, with_group_aggregates
from demandloom.llm.tables import read_pages
from demandloom.llm.warc_format import (
    EMPTY_EXTENSION_FRAME,
    Record,
    WarcError,
    compress_archive,
    format_record,
    read_archive,
    sha1_base32,
)
from demandloom.sources.folders import Folder
from demandloom.sources.scratch import resolve_output_folder, stage

ARCHIVE_BYTES = 16 * 2**20
MAX_RECORD_BYTES = 2**30

_BATCH_BYTES = 4 * 2**20
# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\b", re.IGNORECASE | re.MULTILINE
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "error": pa.string(),
    }
)

Item = TypeVar("Item")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per page to a new directory, with the UTF-8 ``html`` as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written
    as a response record and its duplicates as revisit records. The ``Page-ID`` and
    ``Refers-To-Page-ID`` fields hold the ids. Null ``html`` becomes an empty payload, a null
    ``url`` becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Rows with a null id are dropped and the rest are deduplicated by id. Each archive holds about
    ``archive_bytes`` of uncompressed records.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
    pages = pages.select("page_id", "url", payload)
    pages = join_ids(pages, _find_revisits(pages, min_revisit_bytes), "page_id", "left")

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for chunk in _batch_by_size(
            ((record, len(record)) for record in records), archive_bytes
        ):
            yield pa.record_batch({"archive": [compress_archive(chunk)]})

    # The text writer copies bytes verbatim, and the line separator it appends is a valid frame.
    archives = pages.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    separator = EMPTY_EXTENSION_FRAME.decode()
    archives.write.option("maxRecordsPerFile", 1).text(output_dir, "none", separator)
    Folder(pages.sparkSession, output_dir).change_suffixes(".txt", ".warc.zst")


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one row per record.

    Each file is read in full by a single task. Rows contain the archive ``path``, frame ``offset``,
    ``record_type``, ``url``, all header ``fields`` keyed by lowercase name, and the ``payload``.
    Revisit records have no payload, so their ``payload_bytes`` comes from the HTTP header. Empty
    files and directories produce no rows.

    Versions, mandatory fields, lengths, frame checksums and SHA-1 digests are validated. In
    ``strict`` mode, a corrupt record fails the job with its file path and offset. Otherwise it
    produces a row with ``error`` set, and the rest of the file is still read.
    """

    def parse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, record in read_archive(content.as_py(), max_record_bytes):
                    location = {"path": file_path, "offset": offset}
                    if not isinstance(record, WarcError):
                        yield location | _record_to_row(record), len(
                            record.block
                        ) + 2**10
                    elif strict:
                        raise WarcError(f"{file_path} at byte {offset}: {record}")
                    else:
                        yield location | {"error": str(record)}, 2**10

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_by_size(parse_rows(batches), _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, _RECORDS_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to a new directory, then read back each page's record metadata."""
    output_dir = resolve_output_folder(spark, output, "archives")
    write_archives(read_pages(spark, data_dir), output_dir)
    return read_archives(spark, output_dir).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        "payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to their ``original`` by SHA-256, since SHA-1 has known collisions."""
    candidates = pages.filter(length("payload") >= min_bytes)
    digests = stage(
        candidates.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    groups = with_group_aggregates(
        digests, ["digest"], "page_id", {"original": col("page_id")}
    )
    return stage(groups.filter("page_id != original").drop("digest"))


def _format_page(
    date: str, page_id: int, url: str | None, payload: bytes, original: int | None
) -> bytes:
    def make_record_id(source_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{source_id}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\0- \x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original,
    }
    return format_record(fields | revisit_fields, http_header)


def _record_to_row(record: Record) -> dict:
    fields, (http_header, payload) = record.fields, record.split_block()
    record_type = fields["warc-type"]
    row = {
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "fields": fields,
    }
    if record_type != "revisit":
        return row | {"payload": payload, "payload_bytes": len(payload)}
    length_match = _HTTP_LENGTH.search(http_header)
    return row | {"payload_bytes": int(length_match[1]) if length_match else None}


def _batch_by_size(
    sized_items: Iterable[tuple[Item, int]], target_bytes: int
) -> Iterator[list[Item]]:
    batch, batch_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_bytes += size
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
