"""The snapshot table: the append-only history of all offers.

The table is partitioned as `snapshot_date=<UTC date>/batch_id=<write>/`. Every write creates its
own partitions and commits each with a single rename. A snapshot belongs to one date, so it is
written atomically on file systems with atomic renames. Files are sorted by cohort and `ts`, so
queries on a single cohort can skip most of each file.
"""

import re
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from offerlens.functions import utc
from offerlens.operators.partitioning import bounded_scans, scan_load
from offerlens.schema import COHORT, NEWEST_DATE, OFFER_COLUMNS, OFFER_SCHEMA
from offerlens.sources import files, tables

DATED_SCHEMA = StructType(list(OFFER_SCHEMA)).add("snapshot_date", "date")
ROW_ORDER = (*COHORT, "ts")

_PARTITION_COLUMNS = ("snapshot_date", "batch_id")
_BATCH_SCHEMA = "snapshot_date date, batch_id string"
_DATE_FOLDER = re.compile(r"snapshot_date=(\d{4}-\d\d-\d\d)")

# Writes that would use less than this fraction of the cores are rebalanced into well-sized files.
_SMALL_WRITE_LOAD = 0.25


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    """Read the offer history. Columns missing from older files are null.

    Date-partitioned tables retain `snapshot_date`, which time filters use for partition pruning.
    """
    offers = tables.read_table(spark, path, OFFER_SCHEMA).drop("batch_id")
    dates = (
        _list_partition_dates(spark, path) if "snapshot_date" in offers.columns else []
    )
    return (
        offers.withMetadata("snapshot_date", {NEWEST_DATE: dates[-1]})
        if dates
        else offers
    )


def read_complete_offers(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_offers`, but raise if any of the 16 offer columns is missing from every file."""
    tables.require_table(spark, path)
    existing_columns = spark.read.option("mergeSchema", True).parquet(path).columns
    if missing := [name for name in OFFER_COLUMNS if name not in existing_columns]:
        raise tables.MissingColumnsError(
            f"The table at {path} lacks {', '.join(missing)}."
        )
    return read_offers(spark, path)


def conform_to_schema(rows: DataFrame) -> DataFrame:
    """Select and cast the 16 offer columns in schema order, filling missing columns with null."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in OFFER_SCHEMA
        )
    )


def new_batch_id() -> str:
    """Generate a unique batch ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"


def write_batch(
    rows: DataFrame, path: str, batch_id: str, rebalance: bool = False
) -> None:
    """Write `rows` under `batch_id`, creating the table if needed. Other batches are unchanged.

    Large inputs are shuffled only if `rebalance` is set or they cannot be read in splits small
    enough for a task to sort. Inputs in arrival order need no rebalancing, because each task covers
    only a few dates.
    """
    batch_df = conform_to_schema(rows).withColumns(
        {"snapshot_date": utc.to_utc_date(), "batch_id": lit(batch_id)}
    )
    if rebalance or scan_load(rows) < _SMALL_WRITE_LOAD:
        write_in_order(tables.rebalance_by_partition(batch_df, "snapshot_date"), path)
    else:
        with bounded_scans(batch_df, "ts", "offer_id") as bounded_df:
            write_in_order(bounded_df, path)


def write_in_order(placed: DataFrame, path: str) -> None:
    """Write files sorted by `ROW_ORDER`. The input must include `snapshot_date` and `batch_id`."""
    sorted_df = placed.sortWithinPartitions(*_PARTITION_COLUMNS, *ROW_ORDER)
    tables.replace_partitions(sorted_df, path, _PARTITION_COLUMNS, rebalance=False)


def read_date_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dates: Iterable[date] | None = None,
) -> DataFrame:
    """Read the given `snapshot_date` partitions (default: all) without listing files in others."""
    if dates is None:
        return tables.read_or_empty(spark, path, schema)
    existing_dates = sorted(
        set(map(str, dates)).intersection(_list_partition_dates(spark, path))
    )
    if not existing_dates:
        return tables.empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/snapshot_date={day}" for day in existing_dates))


def list_batch_partitions(
    spark: SparkSession, path: str, dates: Iterable[date] | None = None
) -> DataFrame:
    """Return each partition's `snapshot_date` and `batch_id` without reading any data columns."""
    schema = StructType(list(DATED_SCHEMA)).add("batch_id", "string")
    return (
        read_date_partitions(spark, path, schema, dates)
        .select(*_PARTITION_COLUMNS)
        .distinct()
    )


def read_compacted_batches(spark: SparkSession, path: str) -> DataFrame:
    """Return the `snapshot_date` and `batch_id` of the partitions merged into compacted files."""
    return tables.read_or_empty(spark, f"{path}/_compaction/absorbed", _BATCH_SCHEMA)


def staging_folder(spark: SparkSession, path: str) -> files.ScratchFolder:
    """Return a staging directory for the partitions that `replace_date_partitions` will swap in."""
    return files.ScratchFolder(spark, f"{path}/_compaction/staged/run")


def replace_date_partitions(
    spark: SparkSession, path: str, staged: files.ScratchFolder, absorbed: DataFrame
) -> None:
    """Record the `absorbed` batches as compacted and swap in the staged partitions holding them."""
    tables.append_new_rows(absorbed, f"{path}/_compaction/absorbed", _PARTITION_COLUMNS)
    files.touch(spark, f"{staged.path}/_READY")
    resume_partition_replacement(spark, path)
    staged.remove()


def resume_partition_replacement(spark: SparkSession, path: str) -> None:
    """Complete any pending `replace_date_partitions`. Writers must call this before reading."""
    for run_id in files.list_folder(spark, f"{path}/_compaction/staged"):
        staging_path = f"{path}/_compaction/staged/{run_id}"
        if not files.exists(spark, f"{staging_path}/_READY"):
            continue
        for partition in (
            f"snapshot_date={day}" for day in _list_partition_dates(spark, staging_path)
        ):
            if files.exists(spark, f"{path}/{partition}"):
                files.move(
                    spark,
                    f"{path}/{partition}",
                    f"{path}/_retired/{run_id}/{partition}",
                )
            files.move(spark, f"{staging_path}/{partition}", f"{path}/{partition}")


def _list_partition_dates(spark: SparkSession, path: str) -> list[str]:
    return [
        match[1]
        for match in map(_DATE_FOLDER.fullmatch, files.list_folder(spark, path))
        if match
    ]
