"""History table maintenance: legacy migration, incremental appends and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.operators import snapshots
from offerlens.operators.joins import broadcast_if_small
from offerlens.operators.partitioning import repartition_by_row_count
from offerlens.schema import OFFER_COLUMNS, OFFER_SCHEMA
from offerlens.session import materialize
from offerlens.sources import files, history, tables

# Use a fixed batch id so that rerunning the migration overwrites only its own directories.
MIGRATION_BATCH = "migration"


def migrate_history(
    spark: SparkSession, legacy: str, current: str, table: str, quarantine: str
) -> DataFrame:
    """Combine legacy files (with a string `ts`) and the current table into `table`, and return it.

    Columns missing from the legacy files are filled with null; nothing is inferred. Legacy rows
    with an unparseable `ts` are written to `quarantine` unchanged.
    """
    for source in (legacy, current):
        tables.require_table(spark, source)
        files.require_disjoint_paths(spark, source, table)
    legacy_rows = spark.read.option("mergeSchema", True).parquet(legacy)
    parsed_ts = utc.parse_timestamp("ts")
    invalid_rows = legacy_rows.filter(isnull(parsed_ts)).withColumn(
        "reason", lit("unreadable_ts")
    )
    tables.replace_partitions(invalid_rows, quarantine, ["reason"])

    valid_rows = legacy_rows.withColumn("ts", parsed_ts).filter("ts IS NOT NULL")
    current_rows = history.read_offers(spark, current)
    combined = history.conform_to_schema(valid_rows).unionByName(
        history.conform_to_schema(current_rows)
    )
    history.resume_partition_replacement(spark, table)
    compacted = history.read_compacted_batches(spark, table).filter(
        col("batch_id") == MIGRATION_BATCH
    )
    is_compacted = utc.to_utc_date().isin(
        tables.get_partition_values(compacted, "snapshot_date")
    )
    history.write_batch(combined.filter(~is_compacted), table, MIGRATION_BATCH)
    return tables.read_or_empty(spark, table, OFFER_SCHEMA)


def build_delivery_receipt(delivery: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per delivered `ts` with `delivered_rows` and `is_replay` (already stored)."""
    receipt = delivery.groupBy("ts").agg(*named_columns(delivered_rows="count(*)"))
    if "snapshot_date" in existing.columns:
        with_date = receipt.withColumn("snapshot_date", utc.to_utc_date())
        existing = tables.prune_partitions(existing, with_date, "snapshot_date")
    existing_ts = existing.select("ts").distinct().withColumn("is_replay", lit(True))
    return materialize(
        receipt.join(existing_ts, "ts", "left").fillna(False, "is_replay")
    )


def drop_replayed_snapshots(delivery: DataFrame, receipt: DataFrame) -> DataFrame:
    """Drop the rows of snapshots that `build_delivery_receipt` flagged as replays."""
    return delivery.join(
        broadcast_if_small(receipt.filter("is_replay")), "ts", "left_anti"
    )


def create_history(offers: DataFrame, table: str) -> None:
    """Create a new snapshot table from `offers`."""
    files.require_absent(offers.sparkSession, table)
    history.write_batch(offers, table, history.new_batch_id())


def append_snapshots(delivery: DataFrame, table: str) -> DataFrame:
    """Append new snapshots, skip those already in the table, and return the delivery receipt.

    Existing rows are never modified. Each snapshot is written atomically, so a retry appends only
    the missing ones.
    """
    history.resume_partition_replacement(delivery.sparkSession, table)
    existing = tables.read_or_empty(delivery.sparkSession, table, history.DATED_SCHEMA)
    receipt = build_delivery_receipt(delivery, existing)
    history.write_batch(
        drop_replayed_snapshots(delivery, receipt), table, history.new_batch_id()
    )
    return receipt


def build_delivery_report(offers: DataFrame, receipt: DataFrame) -> DataFrame:
    """Return each stored snapshot's counts and whether it was appended, replayed or untouched."""
    rows = offers.select(
        "ts", "offer_id", *named_columns(is_rented="availability_state = 'rented'")
    )
    # (ts, offer_id) is nearly unique, so partial aggregation would not reduce the shuffle.
    snapshot_counts = (
        repartition_by_row_count(rows, rows.count(), "ts", "offer_id")
        .groupBy("ts", "offer_id")
        .agg(*named_columns(copies="count(*)", rented="count_if(is_rented)"))
        .groupBy("ts")
        .agg(
            *named_columns(
                total_rows="sum(copies)",
                offers="count(offer_id)",
                rented_rows="sum(rented)",
            )
        )
    )
    return snapshot_counts.join(receipt, "ts", "left").selectExpr(
        "ts",
        "CASE WHEN is_replay THEN 'replayed' WHEN NOT is_replay THEN 'appended' "
        "ELSE 'untouched' END AS action",
        "total_rows",
        "offers",
        "rented_rows",
        "IF(is_replay, delivered_rows, 0) AS skipped_rows",
    )


def write_deduplicated(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> DataFrame:
    """Write a copy of the history with one row per offer and snapshot, and return it.

    Rows without an offer id cannot be deduplicated, so they are written to `quarantine`.
    """
    for target in (table, quarantine):
        files.require_disjoint_paths(spark, source, target)
    offers = history.read_offers(spark, source).selectExpr(*OFFER_COLUMNS)
    missing_id_rows = offers.filter("offer_id = 0").withColumn(
        "reason", lit("no_offer_id")
    )
    tables.replace_partitions(missing_id_rows, quarantine, ["reason"])

    deduplicated = snapshots.deduplicate_snapshots(offers)
    with_date = deduplicated.withColumn("snapshot_date", utc.to_utc_date())
    tables.replace_partitions(with_date, table, ["snapshot_date"], rebalance=False)
    return tables.read_or_empty(spark, table, deduplicated.schema)
