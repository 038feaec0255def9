"""Ingest landed polls into the snapshot table with exactly-once semantics.

The table has no poll IDs, so a separate ledger maps each poll to its batch. The ledger acts as a
write-ahead log: an entry is committed only once its batch partition exists in the table. An
interrupted run therefore leaves each poll either fully stored or still pending.

Response bodies are parsed once, without being shuffled. Redelivered polls are deduplicated by ID.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.operators import responses
from offerlens.operators.joins import lookup_join
from offerlens.operators.quality import state_count_aggregates
from offerlens.schema import OFFER_SCHEMA, POLL_SCHEMA
from offerlens.session import materialize
from offerlens.sources import files, history, tables

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("available_rows", "rented_rows", "unavailable_rows", "total_rows")
_LEDGER_COLUMNS = (
    "poll_id bigint, ts timestamp, available_rows bigint, rented_rows bigint, "
    "unavailable_rows bigint, total_rows bigint, batch_id string, snapshot_date date"
)
_REJECTED_SCHEMA = (
    StructType(list(POLL_SCHEMA))
    .add("reason", "string")
    .add("failed_state", "string")
    .add("valid_responses", "integer")
)


@dataclass(frozen=True)
class Collector:
    """Stores polls in the snapshot table at `table`. Run one collector per table at a time."""

    spark: SparkSession
    table: str

    def store(self, polls_df: DataFrame) -> None:
        """Append valid polls that are not yet stored, and quarantine rejected polls."""
        history.resume_partition_replacement(self.spark, self.table)
        parsed_df = materialize(responses.parse_polls(self._not_yet_stored(polls_df)))
        selected_copies_df = materialize(
            parsed_df.groupBy("poll_id", "ts", "copy", "reason")
            .agg(
                *state_count_aggregates(),
                *named_columns(total_rows="count_if(NOT is_poll)"),
            )
            .groupBy("poll_id")
            .agg(F.min(struct("reason", "copy", "ts", *_COUNT_COLUMNS)).alias("first"))
            .select("poll_id", "first.*")
        )
        deduplicated_df = lookup_join(
            parsed_df, selected_copies_df.select("copy"), ["copy"], "semi"
        )
        rejected_df = deduplicated_df.filter("reason IS NOT NULL").select(
            _REJECTED_SCHEMA.names
        )
        tables.append_new_rows(rejected_df, self._rejected_path, ["poll_id"])

        batch_id = history.new_batch_id()
        ledger_df = selected_copies_df.filter("reason IS NULL").select(
            "poll_id",
            "ts",
            *_COUNT_COLUMNS,
            *named_columns(batch_id=lit(batch_id), snapshot_date=utc.to_utc_date()),
        )
        ledger_writer = tables.rebalance_by_partition(
            ledger_df, "snapshot_date"
        ).write.partitionBy("snapshot_date")
        ledger_writer.mode("append").parquet(self._ledger_path)
        history.write_batch(
            deduplicated_df.filter("NOT is_poll"), self.table, batch_id, rebalance=True
        )
        logger.info(
            "Stored batch %s; its rows per poll are in %s.", batch_id, self._ledger_path
        )

    def offers(self) -> DataFrame:
        """Read the 16 offer columns from the snapshot table."""
        return tables.read_or_empty(self.spark, self.table, OFFER_SCHEMA)

    def stored_polls(self) -> DataFrame:
        """Return each stored poll with its available, rented, unavailable and total row counts."""
        return self._completed().select("poll_id", "ts", *_COUNT_COLUMNS)

    def rejected_polls(self) -> DataFrame:
        """Return the raw quarantined polls with their rejection reasons."""
        return tables.read_or_empty(self.spark, self._rejected_path, _REJECTED_SCHEMA)

    def snapshot_counts(self) -> DataFrame:
        """Return each snapshot's row counts by state and its number of contributing polls."""
        row_counts_df = (
            self.offers()
            .groupBy("ts")
            .agg(*state_count_aggregates(), *named_columns(total_rows="count(*)"))
        )
        non_empty_polls_df = self.stored_polls().filter("total_rows > 0")
        poll_counts_df = non_empty_polls_df.groupBy("ts").agg(
            *named_columns(polls="count(*)")
        )
        return (
            row_counts_df.join(poll_counts_df, "ts", "left")
            .fillna(0, "polls")
            .select("ts", "polls", *_COUNT_COLUMNS)
        )

    @property
    def _ledger_path(self) -> str:
        return f"{self.table}/_collector/ledger"

    @property
    def _rejected_path(self) -> str:
        return f"{self.table}/_collector/rejected"

    def _not_yet_stored(self, polls_df: DataFrame) -> DataFrame:
        if not files.exists(self.spark, self._ledger_path):
            return polls_df
        incoming_keys_df = materialize(
            polls_df.select("poll_id", utc.to_utc_date().alias("date")).distinct()
        )
        dates = tables.get_partition_values(
            incoming_keys_df.filter("date IS NOT NULL"), "date"
        )
        existing_keys_df = incoming_keys_df.join(
            self._completed(dates), "poll_id", "semi"
        )
        return lookup_join(
            polls_df, existing_keys_df.select("poll_id"), ["poll_id"], "anti"
        )

    def _completed(self, dates: list[date] | None = None) -> DataFrame:
        """Return ledger entries whose rows are committed, optionally limited to `dates`."""
        schema = StructType.fromDDL(_LEDGER_COLUMNS)
        join_keys = ["snapshot_date", "batch_id"]
        ledger_df = history.read_date_partitions(
            self.spark, self._ledger_path, schema, dates
        )
        committed_batches_df = (
            history.list_batch_partitions(self.spark, self.table, dates)
            .union(history.read_compacted_batches(self.spark, self.table))
            .distinct()
            .withColumn("arrived", lit(True))
        )
        return lookup_join(ledger_df, committed_batches_df, join_keys, "left").filter(
            "arrived OR total_rows = 0"
        )


def collect_snapshots(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    file_format: str = "parquet",
) -> Collector:
    """Ingest all polls from the Parquet or JSON Lines files in the landing directory."""
    collector = Collector(spark, table_path)
    polls_df = tables.read_table(spark, landing_path, POLL_SCHEMA, file_format)
    collector.store(polls_df.select(POLL_SCHEMA.fieldNames()))
    return collector
