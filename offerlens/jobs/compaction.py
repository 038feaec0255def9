"""Compact the history into a few sorted files per date partition to speed up cohort lookups.

Stop any streams reading the table before compacting it, and restart them from scratch afterwards.
Otherwise they would process the compacted files as new rows.
"""

import logging
import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from offerlens.functions.columns import named_columns
from offerlens.operators.filters import filter_dates
from offerlens.operators.joins import lookup_join
from offerlens.schema import OFFER_COLUMNS
from offerlens.session import materialize
from offerlens.sources import files, history, tables

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 10_000_000

_BATCH_PREFIX = "compacted-"

# Null-safe cohort join key that distinguishes a null GPU name from an empty string.
_COHORT_KEY_EXPR = "concat_ws(':', coalesce(string(num_gpus), ''), gpu_name)"


def compact_history(
    spark: SparkSession, table_path: str, rows_per_file: int = ROWS_PER_FILE
) -> list[date]:
    """Compact partitions with new rows since their last compaction, and return their dates.

    Rows are sorted by cohort and `ts` across all files in a date partition. Output is staged and
    its row counts validated before it replaces the old files, which are retained in the table's
    `_retired` directory.
    """
    tables.require_table(spark, table_path)
    history.resume_partition_replacement(spark, table_path)
    batches_df = materialize(history.list_batch_partitions(spark, table_path))
    new_batches_df = batches_df.filter(~col("batch_id").startswith(_BATCH_PREFIX))
    dates = sorted(tables.get_partition_values(new_batches_df, "snapshot_date"))
    if dates:
        offers_df = filter_dates(history.read_offers(spark, table_path), dates)
        snapshot_counts_df = materialize(
            offers_df.groupBy("snapshot_date", *history.ROW_ORDER).count()
        )
        counts_by_date = dict(
            snapshot_counts_df.groupBy("snapshot_date").sum("count").collect()
        )
        staging_dir = history.staging_folder(spark, table_path)
        history.write_in_order(
            _assign_rows_to_files(
                offers_df, snapshot_counts_df, counts_by_date, rows_per_file
            ),
            staging_dir.path,
        )
        _validate_row_counts(
            counts_by_date, history.read_offers(spark, staging_dir.path), staging_dir
        )
        history.replace_date_partitions(
            spark, table_path, staging_dir, absorbed=new_batches_df
        )
    logger.info(
        "Compacted days: %s.",
        ", ".join(map(str, dates)) or "none, as none has new rows",
    )
    return dates


def read_with_row_positions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the 16 offer columns plus the table-relative `file_name` and per-file `row_no`."""
    return tables.read_table(spark, table_path, history.DATED_SCHEMA).select(
        *OFFER_COLUMNS,
        *named_columns(
            file_name="substring_index(_metadata.file_path, '/', -3)",
            row_no="_metadata.row_index + 1",
        ),
    )


def _assign_rows_to_files(
    offers_df: DataFrame,
    snapshot_counts_df: DataFrame,
    counts_by_date: dict[date, int],
    rows_per_file: int,
) -> DataFrame:
    """Assign each row its output file's `batch_id` and repartition to one task per file.

    Rows with equal sort keys are distributed by hash, so one cohort's snapshot can span many files.
    """
    dates = sorted(counts_by_date)
    task_offsets = [
        0,
        *accumulate(math.ceil(counts_by_date[day] / rows_per_file) for day in dates),
    ]
    first_task = map_from_arrays(lit(dates), lit(task_offsets[:-1]))[
        col("snapshot_date")
    ]
    ranges_df = _compute_snapshot_ranges(snapshot_counts_df, rows_per_file).withColumn(
        "first_task", first_task
    )
    hash_expr = "xxhash64(offer_id, machine_id, origin)"
    keyed_df = offers_df.select(
        "*", *named_columns(cohort=_COHORT_KEY_EXPR, origin="spark_partition_id()")
    )
    return (
        lookup_join(keyed_df, ranges_df, ["snapshot_date", "cohort"])
        .filter("ts BETWEEN first_ts AND last_ts")
        .withColumn(
            "file_no", expr(f"(first + pmod({hash_expr}, count)) DIV {rows_per_file}")
        )
        .select(*OFFER_COLUMNS, "snapshot_date", "file_no", "first_task")
        .repartitionById(task_offsets[-1], expr("int(first_task + file_no)"))
        .withColumn("batch_id", expr(f"format_string('{_BATCH_PREFIX}%06d', file_no)"))
        .select(*OFFER_COLUMNS, "snapshot_date", "batch_id")
    )


def _compute_snapshot_ranges(
    snapshot_counts_df: DataFrame, rows_per_file: int
) -> DataFrame:
    """Group a cohort's consecutive snapshots that map to the same output files into ranges.

    Each range has a starting row offset (`first`) and a row `count`. There is one range per date
    and cohort, plus at most two per file, so unlike individual snapshots they are few enough to
    broadcast. Each date's window partition has only one row per cohort and poll.
    """
    window_spec = f"PARTITION BY snapshot_date ORDER BY {', '.join(history.ROW_ORDER)}"
    file_range = named_columns(
        first_file=f"start DIV {rows_per_file}",
        last_file=f"(start + count - 1) DIV {rows_per_file}",
    )
    return (
        snapshot_counts_df.select(
            "*",
            *named_columns(
                cohort=_COHORT_KEY_EXPR,
                start=f"sum(count) OVER ({window_spec}) - count",
            ),
        )
        .groupBy("snapshot_date", "cohort", *file_range)
        .agg(
            *named_columns(
                first_ts="min(ts)",
                last_ts="max(ts)",
                first="min(start)",
                count="sum(count)",
            )
        )
        .drop("first_file", "last_file")
    )


def _validate_row_counts(
    expected_counts: dict[date, int],
    staged_df: DataFrame,
    staging_dir: files.ScratchFolder,
) -> None:
    actual_counts = dict(staged_df.groupBy("snapshot_date").count().collect())
    if expected_counts != actual_counts:
        staging_dir.remove()
        mismatched_dates = sorted(
            {day for day, _ in expected_counts.items() ^ actual_counts.items()}
        )
        raise RuntimeError(
            f"Nothing was replaced, as the row counts differ on {mismatched_dates}."
        )
