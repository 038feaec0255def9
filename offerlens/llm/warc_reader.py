"""Read WARC archives in parallel splits, validating boundaries by following the record chain.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks
therefore only emit candidates: offsets at which a well-formed record starts, each paired with its
successor's offset. The real records are the candidates reachable from the start of the file.

Reachability is computed by pointer jumping, which doubles the hop length on each iteration. It
runs within each split first, so the joins only process one hop per split, and the number of joins
is logarithmic in the split count of the largest file.
"""

import functools
import io
import itertools
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.pandas.types import from_arrow_schema

from offerlens.llm import runtime
from offerlens.llm.warc_records import (
    GZIP_MAGIC,
    WARC_MAGIC,
    Record,
    parse_record,
    payload_digest,
)
from offerlens.llm.warc_writer import PLACEHOLDER_URL
from offerlens.operators.joins import lookup_join
from offerlens.operators.skew import shuffle_partitions
from offerlens.session import materialize

SPLIT_BYTES = 32 * 1024**2

_BUFFER_BYTES = 1024**2
_OFFSETS_TYPE = pa.list_(pa.int64())
_CANDIDATES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` (one member per record) files at `path`.

    Returns `file`, `offset`, `record_type`, `record_id`, `refers_to`, `date`, `url`, `page_id`, and
    the record's own `payload`, along with its computed `payload_bytes` and `payload_digest`.
    Missing fields are null. If there are no files, the result is empty.

    A record chain that breaks before the end of its file raises an error. With `strict=False`, the
    preceding records are returned instead, plus one `damaged` row with the offset of the break.
    """
    runtime.prepare_session(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = materialize(
        reader.load(path).selectExpr("path AS file", "length AS size")
    )
    splits = archives.where("size > 0").selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
    )
    scan = functools.partial(_scan_candidates, split_bytes)
    candidates = runtime.store(
        _repartition_splits(splits).mapInArrow(
            scan, from_arrow_schema(_CANDIDATES_SCHEMA)
        ),
        "warc-candidates",
    )
    entries = (
        _find_entry_offsets(archives, candidates, split_bytes)
        .groupBy("file", expr(f"offset - offset % {split_bytes}").alias("start"))
        .agg(F.min("offset").alias("entry"))
    )
    splits_to_read = _repartition_splits(
        candidates.drop("exits").join(entries, ["file", "start"])
    )
    read = functools.partial(_read_record_batches, split_bytes, strict)
    return splits_to_read.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from `read_warc`, filling in each revisit's payload.

    Adds `original_page_id`, the page id of the referenced response. Only payload columns present
    in `records` are looked up. They are null if the referenced response is not in `records`.
    """
    pages = runtime.store(
        records.where("record_type IN ('response', 'revisit')"), "warc-pages"
    )
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in pages.columns]
    is_revisit = col("record_type") == "revisit"
    referenced_ids = (
        pages.where(is_revisit).selectExpr("refers_to AS record_id").distinct()
    )
    originals = (
        lookup_join(pages.where(~is_revisit), referenced_ids, ["record_id"], "semi")
        .selectExpr(
            "record_id AS refers_to",
            *(f"{name} AS original_{name}" for name in ("page_id", *payload_columns)),
        )
        .dropDuplicates(["refers_to"])
    )
    payload_exprs = {
        name: when(is_revisit, col(f"original_{name}")).otherwise(col(name))
        for name in payload_columns
    }
    resolved = lookup_join(pages, originals, ["refers_to"], "left").withColumns(
        payload_exprs
    )
    return resolved.select(*pages.columns, "original_page_id")


def _repartition_splits(splits: DataFrame) -> DataFrame:
    """Set an explicit partition count to prevent AQE coalescing; splits are small, costly rows."""
    return splits.repartition(shuffle_partitions(splits), "file", "start")


def _find_entry_offsets(
    archives: DataFrame, candidates: DataFrame, split_bytes: int
) -> DataFrame:
    """Return each `file` and `offset` at which a record chain enters a split or ends."""
    reachable = archives.selectExpr("file", "0L AS offset")
    hops = candidates.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    targets = hops.selectExpr("file", "target AS offset").distinct().union(reachable)
    hops = hops.join(targets, ["file", "offset"], "semi")
    [(max_file_size,)] = archives.agg(F.max("size")).collect()
    for _ in range(((max_file_size or 0) // split_bytes).bit_length()):
        hops = materialize(hops)
        frontier = reachable.join(hops, ["file", "offset"]).selectExpr(
            "file", "target AS offset"
        )
        reachable = materialize(reachable.union(frontier).distinct())
        first_hops = hops.selectExpr("file", "offset AS origin", "target AS offset")
        two_hop_paths = first_hops.join(hops, ["file", "offset"])
        hops = two_hop_paths.selectExpr("file", "origin AS offset", "target")
    return reachable


def _open(uri: str) -> BinaryIO:
    fs, path = runtime.resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _scan_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate offsets, their successors, and where chains exit or break."""
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        compressed = split["file"].endswith(".gz")
        magic = GZIP_MAGIC if compressed else WARC_MAGIC
        candidates = []
        with _open(split["file"]) as file:
            file.seek(split["start"])
            for match in re.finditer(
                re.escape(magic), file.read(split_bytes + len(magic) - 1)
            ):
                offset = split["start"] + match.start()
                record = parse_record(
                    file, offset, split["size"], compressed, with_block=False
                )
                if record:
                    candidates.append((offset, record.successor))
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        *_, chain_tails = _iter_jump_tables(offsets, successors)
        columns = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[chain_tails],
        }
        yield pa.RecordBatch.from_pylist([split | columns], _CANDIDATES_SCHEMA)


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield jump tables for 1, 2, 4, ... hops, clamped to each chain's tail within the split."""
    jump_table = np.where(
        np.isin(successors, offsets),
        offsets.searchsorted(successors),
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _read_record_batches(
    split_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_split_records(split, split_bytes, strict):
            rows.append(row)
            batch_bytes += (
                row.get("payload_bytes", 0) + len(row.get("url") or "") + 1024
            )
            if batch_bytes >= runtime.BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_split_records(split: dict, split_bytes: int, strict: bool) -> Iterator[dict]:
    """Yield the records reachable from the split's entry offset."""
    path, end = split["file"], split["entry"]
    offsets, successors = (
        np.array(split[key], np.int64) for key in ("offsets", "successors")
    )
    is_reachable = offsets == split["entry"]
    for jump_table in _iter_jump_tables(offsets, successors):
        is_reachable[jump_table[is_reachable]] = True
    with _open(path) as file:
        for offset in offsets[is_reachable].tolist():
            record = parse_record(file, offset, split["size"], path.endswith(".gz"))
            yield {"file": path, "offset": offset} | _record_to_row(record)
            end = record.successor
    if end < min(split["start"] + split_bytes, split["size"]):
        if strict:
            raise ValueError(f"{path} is damaged: no record starts at byte {end}.")
        yield {"file": path, "offset": end, "record_type": "damaged"}


def _record_to_row(record: Record) -> dict:
    fields, payload = record.fields, record.payload
    url = fields.get("warc-target-uri")
    page_id = fields.get("page-id", "")
    is_valid_id = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
        "url": None if url == PLACEHOLDER_URL else url,
        "page_id": int(page_id) if is_valid_id else None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
    }
