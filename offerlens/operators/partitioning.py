"""Partition sizing that uses the available cores while limiting the number of rows per task."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# A task needs a few hundred MB of memory to sort or group this many offer rows.
ROWS_PER_TASK = 1_000_000

# A split of up to this multiple of `ROWS_PER_TASK` does not justify shuffling the whole input.
_MAX_SPLIT_TASKS = 3

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024**2

# Parsing this much compressed JSON outweighs the task startup overhead.
_MIN_BYTES_PER_TASK = 64 * 1024

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def scan_load(rows: DataFrame) -> float:
    """Estimate the fraction of cores a scan of `rows` could use, based on plan statistics."""
    return _estimate_size_bytes(rows) / (_MIN_SPLIT_BYTES * _default_parallelism(rows))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the cores. Large and streaming inputs are not shuffled."""
    if rows.isStreaming or scan_load(rows) >= 1:
        return rows
    return rows.repartition(
        min(
            _default_parallelism(rows),
            1 + _estimate_size_bytes(rows) // _MIN_BYTES_PER_TASK,
        )
    )


def required_partitions(row_count: int) -> int:
    """Return the partition count needed for `row_count` rows, with at most `ROWS_PER_TASK` each."""
    return math.ceil(row_count / ROWS_PER_TASK)


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into enough partitions for up to `row_count` rows.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by
    compressed size, which for offers is a small fraction of their in-memory size. The partition
    count is rounded up to a multiple of the core count.
    """
    num_partitions = required_partitions(row_count)
    num_cores = _default_parallelism(rows)
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(num_cores * math.ceil(num_partitions / num_cores), *keys)


@contextmanager
def bounded_scans(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Yield `rows` in splits small enough for a task to sort, for actions run inside the context.

    Spark sizes splits by bytes on disk, but offers are about 30 times larger in memory, so the
    number of file splits is derived from the row count. A row group cannot be divided this way,
    so if a split is still too large, the rows are range-partitioned by `keys` instead.
    """
    row_count, max_split_rows = _count_split_rows(rows)
    num_partitions = required_partitions(row_count)
    row_limit = _MAX_SPLIT_TASKS * ROWS_PER_TASK
    with _override_min_partitions(rows, num_partitions):
        if max_split_rows > row_limit:
            _, max_split_rows = _count_split_rows(rows)
        if max_split_rows > row_limit:
            # The partition id breaks ties between equal keys and is stable across task retries.
            rows = rows.repartitionByRange(num_partitions, *keys, spark_partition_id())
        yield rows


def _count_split_rows(rows: DataFrame) -> tuple[int, int]:
    """Return the total row count and the row count of the largest split."""
    split_counts = (
        rows.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    total_rows, max_split_rows = split_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    return total_rows or 0, max_split_rows or 0


@contextmanager
def _override_min_partitions(rows: DataFrame, tasks: int) -> Iterator[None]:
    conf = rows.sparkSession.conf
    previous_value = conf.get(_MIN_PARTITIONS_CONF, None)
    if tasks <= int(previous_value or _default_parallelism(rows)):
        yield
        return
    conf.set(_MIN_PARTITIONS_CONF, tasks)
    try:
        yield
    finally:
        if previous_value is None:
            conf.unset(_MIN_PARTITIONS_CONF)
        else:
            conf.set(_MIN_PARTITIONS_CONF, previous_value)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
