"""Tables derived from the history: the daily rollup, current offers and machine tier history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerlens.functions import utc
from offerlens.jobs.history import build_delivery_receipt, drop_replayed_snapshots
from offerlens.operators import catalog, filters, machines, pricing, snapshots
from offerlens.operators.partitioning import bounded_scans
from offerlens.schema import OFFER_SCHEMA
from offerlens.sources import history, tables
from offerlens.sources.logged import LoggedTable

logger = logging.getLogger(__name__)

DAILY_SCHEMA = (
    "date date, gpu_name string, geolocation string, type string, rented_offers bigint, "
    "available_offers bigint, utilization_pct double, median_price_rented double, "
    "median_price_avail double, p10_price_avail double, p90_price_avail double"
)

_CURRENT_SCHEMA = StructType(list(OFFER_SCHEMA)).add("first_seen_ts", "timestamp")


def write_daily_rollup(offers: DataFrame, table: str) -> None:
    """Overwrite the rollup partitions for the dates in `offers`, which must hold complete days."""
    tables.replace_partitions(pricing.daily_rollup(offers), table, ["date"])


def read_daily_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Read the daily rollup table."""
    return tables.read_or_empty(spark, table, DAILY_SCHEMA)


def refresh_daily_rollup(
    existing: DataFrame, delivery: DataFrame, table: str
) -> list[date]:
    """Recompute the rollup for dates with new snapshots in `delivery`, and return those dates.

    Percentiles cannot be merged incrementally, so each affected day is recomputed in full.
    `existing` is the history without the delivery: refresh first and append afterwards.
    """
    receipt = build_delivery_receipt(delivery, existing)
    new_snapshot_dates = receipt.filter("NOT is_replay").select(
        utc.to_utc_date().alias("date")
    )
    dates = sorted(tables.get_partition_values(new_snapshot_dates, "date"))
    if dates:
        existing_rows = history.conform_to_schema(filters.filter_dates(existing, dates))
        new_rows = history.conform_to_schema(drop_replayed_snapshots(delivery, receipt))
        write_daily_rollup(existing_rows.unionByName(new_rows), table)
    logger.info(
        "Refreshed days: %s.",
        ", ".join(map(str, dates)) or "none, as no snapshot is new",
    )
    return dates


def merge_current_offers(delivery: DataFrame, table: str) -> DataFrame:
    """Upsert the latest row per offer into `table`, creating it if needed, and return the table.

    The merge is idempotent, and a late-arriving row can only lower `first_seen_ts`. Only offers in
    the delivery are written; see `LoggedTable`.
    """
    target = _current_offers_table(delivery.sparkSession, table)
    with bounded_scans(delivery, "offer_id", "ts") as bounded:
        target.upsert(snapshots.current_offers(bounded))
    return target.read()


def read_current_offers(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by `merge_current_offers`, with one row per offer."""
    return _current_offers_table(spark, table).read()


def write_model_catalog(offers: DataFrame, table: str) -> DataFrame:
    """Write and return the lookup table that maps GPU name variants to canonical names.

    Variants are never removed from the history, so a rerun overwrites every partition.
    """
    model_catalog = catalog.gpu_model_catalog(offers)
    bucketed = model_catalog.withColumn("bucket", tables.hash_bucket("model_key"))
    tables.replace_partitions(bucketed, table, ["bucket"])
    return tables.read_or_empty(offers.sparkSession, table, model_catalog.schema)


def write_machine_tier_history(offers: DataFrame, table: str) -> DataFrame:
    """Write each machine's host tier periods and return the table.

    The table is partitioned by machine hash rather than by time. Late-arriving rows can shift a
    period, but machines are never removed, so a rerun overwrites every partition.
    """
    periods = machines.machine_tier_history(offers)
    bucketed = periods.withColumn("bucket", tables.hash_bucket("machine_id"))
    tables.replace_partitions(bucketed, table, ["bucket"])
    return tables.read_or_empty(offers.sparkSession, table, periods.schema)


def _current_offers_table(spark: SparkSession, table: str) -> LoggedTable:
    return LoggedTable(spark, table, _CURRENT_SCHEMA, snapshots.current_offers)
