"""Store a tokenized corpus as grammar-compressed binary shards with random access.

A token store is a directory of `.tokens` files plus a Parquet `manifest` table, which is written
last and records the shard order. Each task attempt writes to a unique file, so an executor failure
can only leave orphaned files that the manifest does not reference.

Each file is a sequence of self-contained shards with the following little-endian layout:

    header     "RPT1", then uint32: bytes per symbol, terminals, documents, rules, symbols
    documents  int64 doc_id, uint8 doc_id validity flag, uint32 token count
    lengths    uint32 per rule, its expanded length in tokens
    rules      two symbols per rule
    sequence   the symbols that expand to the concatenated token ids of all documents
    trailer    uint32 CRC-32 of all the above
"""

import functools
import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from offerlens.llm import runtime
from offerlens.llm.arrays import lengths_to_offsets, to_binary
from offerlens.llm.encoding import Encoder, shared_encoder
from offerlens.llm.grammar import Grammar, compress, symbol_dtype
from offerlens.operators.skew import shuffle_partitions
from offerlens.sources import files, tables

_MAGIC = b"RPT1"
_HEADER = struct.Struct("<4s5I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_MANIFEST_SCHEMA = (
    "file string, offset long, bytes long, start long, n_tokens long, min_doc_id long, "
    "max_doc_id long"
)


@dataclass(frozen=True)
class Shard:
    """Consecutive documents and their compressed token ids. Sufficient for a training loader."""

    documents: np.ndarray
    grammar: Grammar

    @functools.cached_property
    def offsets(self) -> np.ndarray:
        """Token offset of each document within the shard, followed by the final end offset."""
        return lengths_to_offsets(self.documents["n_tokens"])

    def ids_of(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index `number` without decoding the others."""
        return self.grammar.expand(*self.offsets[number : number + 2])

    def to_bytes(self) -> bytes:
        """Serialize the shard to its on-disk format."""
        grammar = self.grammar
        counts = map(len, (self.documents, grammar.rules, grammar.sequence))
        header = _HEADER.pack(
            _MAGIC, grammar.sequence.itemsize, grammar.terminals, *counts
        )
        arrays = (self.documents, grammar.lengths, grammar.rules, grammar.sequence)
        content = b"".join([header, *(array.tobytes() for array in arrays)])
        return content + zlib.crc32(content).to_bytes(4, "little")

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialize a shard, raising `ValueError` if the data is corrupt."""
        content = memoryview(data)[:-4]
        checksum = int.from_bytes(data[-4:], "little")
        if content[:4] != _MAGIC or zlib.crc32(content) != checksum:
            raise ValueError("The token shard is damaged.")
        _, width, terminals, n_documents, n_rules, n_symbols = _HEADER.unpack_from(
            content
        )
        documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
        content = content[_HEADER.size + documents.nbytes :]
        lengths = np.frombuffer(content, "<u4", n_rules)
        symbols = np.frombuffer(
            content, f"<u{width}", 2 * n_rules + n_symbols, lengths.nbytes
        )
        rules, sequence = np.split(symbols.copy(), [2 * n_rules])
        return cls(
            documents, Grammar(terminals, rules.reshape(-1, 2), lengths, sequence)
        )


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize each full text, append `end_id`, and write a new token store sorted by `doc_id`.

    `tokenizer_file` is read on the driver and broadcast to the executors. Null text is treated as
    empty and produces only `end_id`. Every row is written: null ids sort first, and ties on
    `doc_id` are broken by text hash. A document is never split across shards.
    Other columns are ignored. Empty input produces an empty store.
    """
    if not 0 <= end_id < 2**24:
        raise ValueError(f"end_id must be a token id, but is {end_id}.")
    spark = docs.sparkSession
    files.require_absent(spark, path)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    # The source partition id lets range partitioning split large groups of duplicate rows.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    sorted_docs = (
        runtime.select_texts(docs)
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    write = functools.partial(
        _write_file, files.qualify_path(spark, path), tokenizer_bc, end_id
    )
    with runtime.Scratch(spark, "token-shards") as scratch:
        shards = scratch.store(
            sorted_docs.mapInArrow(write, f"part long, {_MANIFEST_SCHEMA}")
        )
        _with_global_offsets(shards).write.parquet(f"{path}/manifest")
    tokenizer_bc.destroy()


def read_tokens(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` per stored document.

    `ids` holds little-endian uint32 token ids. If the inclusive range `doc_ids` is given, only
    overlapping shards are read and only documents within the range are decoded.
    """
    runtime.prepare_session(spark)
    shards = tables.read_table(spark, f"{path}/manifest", _MANIFEST_SCHEMA)
    if doc_ids:
        shards = shards.filter(
            (col("max_doc_id") >= doc_ids[0]) & (col("min_doc_id") <= doc_ids[1])
        )
    read = functools.partial(_read_shards, files.qualify_path(spark, path), doc_ids)
    partitioned = shards.repartitionByRange(shuffle_partitions(shards), "start")
    return partitioned.mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert `start` to a global offset. The unpartitioned window has only one row per file."""
    file_offsets = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .selectExpr("part", "sum(total) OVER (ORDER BY part) - total AS earlier")
    )
    rebased = shards.join(file_offsets, "part").withColumn(
        "start", expr("start + earlier")
    )
    return rebased.drop("part", "earlier")


def _build_shard(batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> Shard:
    ids, offsets = encoder.encode(batch["text"])
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets) + 1
    terminals = max(encoder.id_limit, end_id + 1)
    terminated_ids = np.insert(
        ids.astype(symbol_dtype(terminals), copy=False), offsets[1:], end_id
    )
    return Shard(documents, compress(terminated_ids, terminals))


def _write_file(
    folder: str, definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one shard per batch and yield manifest entries with file-relative token offsets."""
    if (first_batch := next(batches, None)) is None:
        return
    runtime.reuse_freed_memory()
    partition_id = TaskContext.get().partitionId()
    filename = f"part-{partition_id:06}-{uuid.uuid4().hex}.tokens"
    fs, base_path = runtime.resolve_filesystem(folder)
    fs.create_dir(base_path)
    manifest_entries, start = [], 0
    with fs.open_output_stream(f"{base_path}/{filename}") as stream:
        for batch in itertools.chain([first_batch], batches):
            shard = _build_shard(batch, shared_encoder(definition.value), end_id)
            manifest_entries.append(
                {
                    "part": partition_id,
                    "file": filename,
                    "offset": stream.tell(),
                    "bytes": stream.write(shard.to_bytes()),
                    "start": start,
                    "n_tokens": int(shard.offsets[-1]),
                    "min_doc_id": pc.min(batch["doc_id"]),
                    "max_doc_id": pc.max(batch["doc_id"]),
                }
            )
            start += manifest_entries[-1]["n_tokens"]
    yield pa.RecordBatch.from_pylist(manifest_entries)


def _read_shards(
    folder: str, doc_ids: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runtime.reuse_freed_memory()
    fs, base_path = runtime.resolve_filesystem(folder)
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
            shard = Shard.from_bytes(file.read_at(entry["bytes"], entry["offset"]))
        start, stop = _find_row_range(shard.documents, doc_ids)
        documents = shard.documents[start:stop]
        offsets = shard.offsets[start : stop + 1]
        ids = shard.grammar.expand(offsets[0], offsets[-1]).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(ids, offsets - offsets[0]),
            }
        )
    runtime.release_freed_memory()


def _find_row_range(
    documents: np.ndarray, doc_ids: tuple[int, int] | None
) -> tuple[int, int]:
    if doc_ids is None:
        return 0, len(documents)
    start = np.count_nonzero(~documents["has_id"] | (documents["doc_id"] < doc_ids[0]))
    return start, start + np.count_nonzero(documents["doc_id"][start:] <= doc_ids[1])
