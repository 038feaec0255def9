"""Parquet table helpers for explicit-schema reads and idempotent writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from offerlens.operators.joins import null_safe_join_condition
from offerlens.sources import files

# Part of the on-disk table layout. It does not limit parallelism, as a bucket can have many files.
HASH_BUCKETS = 8


class MissingTableError(FileNotFoundError):
    """There is no table at the given location."""


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_table(spark: SparkSession, path: str) -> None:
    """Raise `MissingTableError` if `path` does not exist."""
    if not files.exists(spark, path):
        raise MissingTableError(f"There is no table at {path}.")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with an explicit schema. Columns missing from a file are null."""
    require_table(spark, path)
    return spark.read.schema(schema).format(file_format).load(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table with columns in schema order, or return an empty DataFrame if it is missing."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.fieldNames())


def hash_bucket(key: str) -> Column:
    """Return the hash bucket of `key`, for tables that have no date to partition by."""
    return pmod(xxhash64(key), HASH_BUCKETS).cast("int")


def rebalance_by_partition(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance for evenly sized files: small partitions get one file and large ones are split."""
    return rows.hint("rebalance", *partition_cols)


def replace_partitions(
    rows: DataFrame, path: str, partition_cols: Sequence[str], rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in `rows`, committing each with a single rename.

    Pass `rebalance=False` to skip the shuffle if the rows are already clustered by partition.
    """
    writer = (
        rebalance_by_partition(rows, *partition_cols) if rebalance else rows
    ).write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def append_new_rows(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only rows whose keys are not already in the table, so reruns are idempotent."""
    spark = rows.sparkSession
    if files.exists(spark, path):
        existing_keys = read_table(spark, path, rows.select(*keys).schema)
        rows = rows.join(
            existing_keys,
            null_safe_join_condition(rows, existing_keys, keys),
            "left_anti",
        )
    rebalance_by_partition(rows).write.mode("append").parquet(path)


def get_partition_values(rows: DataFrame, partition_col: str) -> list:
    """Collect the distinct values of a partition column to the driver, one per partition."""
    return [row[0] for row in rows.select(partition_col).distinct().collect()]


def prune_partitions(
    table: DataFrame, rows: DataFrame, partition_col: str
) -> DataFrame:
    """Filter `table` to the partitions present in `rows`, so no others are scanned."""
    return table.filter(
        col(partition_col).isin(get_partition_values(rows, partition_col))
    )
