"""Cluster runtime support for the corpus operators: code distribution and shared storage."""

import ctypes
import functools
import io
import platform
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from offerlens.session import shared_folder, work_folder
from offerlens.sources import files

# Python tasks process one Arrow batch at a time, so their memory usage scales with this size and
# with the longest text.
BATCH_BYTES = 4 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate rows can be megabytes each, so the Parquet writer must check its buffer sizes often.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 * 1024**2,
    "parquet.page.size.row.check.min": 1,
}

# glibc mallopt parameters: how much freed memory to retain, and the minimum block size for mmap.
_M_TRIM_THRESHOLD = -1
_M_MMAP_THRESHOLD = -3

_prepared_contexts = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    package = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_contexts or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    path = files.qualify_path(spark, f"{work_folder(spark, package.name)}.zip")
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


@functools.cache
def reuse_freed_memory() -> None:
    """Configure the Python worker's allocator to reuse freed memory across batches.

    By default, the memory of temporary arrays is returned to the OS. On a virtual machine, the
    resulting page faults can cost more than the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_TRIM_THRESHOLD, 64 * BATCH_BYTES)
        mallopt(_M_MMAP_THRESHOLD, 8 * BATCH_BYTES)
        pa.set_memory_pool(pa.system_memory_pool())


def release_freed_memory() -> None:
    """Release the memory retained by `reuse_freed_memory` to the OS."""
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Prepare the session for Python tasks and select `doc_id`, `text` and `extra_cols`.

    Null texts become empty strings.
    """
    prepare_session(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text"), *extra_cols
    )


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def pack_rows(df: DataFrame, *keys: Column) -> DataFrame:
    """Select `keys` and nest all input columns in a `row` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *keys)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a table in the shared folder, so it survives executor loss."""
    return _write_table(df, work_folder(df.sparkSession, label))


class Scratch:
    """Context manager for temporary tables in the shared folder, which are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = files.ScratchFolder(spark, f"{shared_folder(spark)}/{label}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and truncate its lineage."""
        return _write_table(df, f"{self._folder.path}/{uuid.uuid4().hex}")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `files.qualify_path` to a PyArrow filesystem and path for use in tasks."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _shuffle_file_cleanup(spark):
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are unused after a table write."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
