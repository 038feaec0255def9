"""Write web pages to WARC archives with payload deduplication."""

import functools
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2

from offerlens.functions.columns import named_columns
from offerlens.llm import runtime
from offerlens.llm.warc_records import format_record, payload_digest
from offerlens.operators.joins import lookup_join
from offerlens.sources import files

# WARC-Target-URI is required, so pages with a null URL use this placeholder.
PLACEHOLDER_URL = "urn:offerlens:no-url"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1024**2


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to a new directory and return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` gets a response
    record, and the others get revisit records that reference it. Only digests are shuffled to find
    duplicates. Records are dated `captured_at` (default: now) and store the page id in `Page-ID`.

    Null `html` is treated as empty. Spaces and control characters in URLs are percent-encoded. All
    rows sharing the lowest id become responses, and pages with a null id are never referenced.
    Other columns are ignored. Empty input produces a directory with no archives.

    Each task renames its file on completion, so an executor failure leaves only hidden temp files.
    """
    spark = pages.sparkSession
    runtime.prepare_session(spark)
    files.require_absent(spark, path)
    payload = runtime.text_or_empty("html").cast("binary")
    hashed = pages.select(
        named_columns(
            page_id="bigint(page_id)",
            url="string(url)",
            payload=payload,
            content=sha2(payload, 256),
        )
    )
    originals = (
        hashed.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(*named_columns(original_id="min(page_id)", pages="count(*)"))
        .filter("pages > 1")
        .drop("pages")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = functools.partial(
        _write_file, files.qualify_path(spark, path), uuid.uuid4(), date, compressed
    )
    counts = lookup_join(hashed, originals, ["content"], "left").mapInArrow(
        write, "records long"
    )
    [(total,)] = counts.agg(F.sum("records")).collect()
    files.touch(spark, f"{path}/_SUCCESS")
    return total or 0


def _write_file(
    folder: str,
    archive: uuid.UUID,
    date: str,
    compressed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, base_path = runtime.resolve_filesystem(folder)
    fs.create_dir(base_path)
    filename = (
        f"part-{TaskContext.get().partitionId():06}.warc{'.gz' if compressed else ''}"
    )
    temp_path = f"{base_path}/_{uuid.uuid4().hex}.draft"
    n_records = 0
    with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        stream.write(
            format_record(*_build_warcinfo_record(filename, archive, date), compressed)
        )
        for batch in itertools.chain([first_batch], batches):
            for page in batch.to_pylist():
                stream.write(
                    format_record(*_build_page_record(page, archive, date), compressed)
                )
            n_records += len(batch)
    fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch({"records": [n_records]})


def _build_warcinfo_record(
    name: str, archive: uuid.UUID, date: str
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(archive, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return fields, b"software: offerlens\r\nformat: WARC File Format 1.1\r\n"


def _build_page_record(page: dict, archive: uuid.UUID, date: str) -> tuple[dict, bytes]:
    url = PLACEHOLDER_URL if page["url"] is None else page["url"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(archive, page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if page["original_id"] in (None, page["page_id"]):
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(archive, page["original_id"], page["content"]),
    }
    return fields | revisit_fields, http_header


def _record_id(archive: uuid.UUID, *key_parts: object) -> str:
    """Derive a deterministic record id, so a revisit can reference a record in another file."""
    return f"<{uuid.uuid5(archive, repr(key_parts)).urn}>"
