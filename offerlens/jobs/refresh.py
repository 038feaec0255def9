"""End-to-end pipeline: load all sources into the history, then build the rollup and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs import collector, derived, history, reports
from offerlens.sources import files, tables
from offerlens.sources.history import new_batch_id, read_offers


@dataclass(frozen=True)
class Sources:
    """Input paths: legacy files, the current table, a delivery and the poll landing zone."""

    legacy: str
    current: str
    delivery: str
    landing: str


def collect_and_report(
    spark: SparkSession, sources: Sources, table: str, output: str
) -> DataFrame:
    """Update the history at `table`, publish the rollup and reports, and return the report records.

    Writes `agg_gpu_daily`, `unreadable_legacy_rows` and a new `reports` subdirectory to `output`.
    Rejected polls are stored by the table's collector. Every step is safe to retry, so an
    interrupted run can simply be restarted. Once the migration is complete, later runs skip it.
    """
    for source in vars(sources).values():
        tables.require_table(spark, source)
    if not files.exists(spark, migration_marker := f"{table}/_migrated"):
        quarantine = f"{output}/unreadable_legacy_rows"
        history.migrate_history(
            spark, sources.legacy, sources.current, table, quarantine
        )
        files.touch(spark, migration_marker)
    history.append_snapshots(read_offers(spark, sources.delivery), table)
    collector.collect_snapshots(spark, sources.landing, table)
    derived.write_daily_rollup(read_offers(spark, table), f"{output}/agg_gpu_daily")
    return reports.export_both_reports(
        spark, table, f"{output}/reports/{new_batch_id()}"
    )
