"""Table build and maintenance queries. Each writes a new table and returns results from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.jobs import compaction, derived, history
from offerlens.session import work_folder
from offerlens.sources.dataset import Dataset
from offerlens.sources.history import read_offers


def migrate_offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy files and the current table into a single table."""
    dataset = Dataset(spark, folder)
    output_dir = work_folder(spark, "migration")
    legacy_path = dataset.path("offers_legacy")
    current_path = dataset.path("offers_raw")
    return history.migrate_history(
        spark,
        legacy_path,
        current_path,
        f"{output_dir}/offers",
        f"{output_dir}/rejects",
    )


def append_snapshot_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Append the incoming batch to a copy of the history and return a per-snapshot report."""
    dataset = Dataset(spark, folder)
    table_path = work_folder(spark, "offers")
    history.create_history(dataset.offers(), table_path)
    append_result = history.append_snapshots(dataset.incoming(), table_path)
    return history.build_delivery_report(read_offers(spark, table_path), append_result)


def compact_offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a copy of the history and return each row with its file and position in that file."""
    table_path = work_folder(spark, "offers")
    history.create_history(Dataset(spark, folder).offers(), table_path)
    compaction.compact_history(spark, table_path)
    return compaction.read_with_row_positions(spark, table_path)


def deduplicate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated history for consumers, with one row per offer and snapshot."""
    source_path = Dataset(spark, folder).path("offers_raw")
    output_dir = work_folder(spark, "clean")
    return history.write_deduplicated(
        spark, source_path, f"{output_dir}/offers", f"{output_dir}/rejects"
    )


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build `agg_gpu_daily`: utilisation and price percentiles by GPU model, region and type."""
    table_path = f"{work_folder(spark, 'rollup')}/agg_gpu_daily"
    derived.write_daily_rollup(Dataset(spark, folder).offers(), table_path)
    return derived.read_daily_rollup(spark, table_path)


def daily_rollup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh `agg_gpu_daily` with the incoming batch and flag the overwritten dates."""
    dataset = Dataset(spark, folder)
    table_path = f"{work_folder(spark, 'rollup')}/agg_gpu_daily"
    derived.write_daily_rollup(dataset.offers(), table_path)
    refreshed_dates = derived.refresh_daily_rollup(
        dataset.offers(), dataset.incoming(), table_path
    )
    rollup = derived.read_daily_rollup(spark, table_path)
    return rollup.withColumn("refreshed", col("date").isin(refreshed_dates))


def current_offers_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build a table of the latest record per offer and upsert the incoming batch into it."""
    dataset = Dataset(spark, folder)
    table_path = work_folder(spark, "current_offers")
    derived.merge_current_offers(dataset.offers(), table_path)
    return derived.merge_current_offers(dataset.incoming(), table_path)


def machine_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension table that tracks changes in each machine's verification status."""
    offers = Dataset(spark, folder).offers()
    return derived.write_machine_tier_history(
        offers, work_folder(spark, "machine_tiers")
    )


def gpu_model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup table that maps host-provided GPU model names to canonical names."""
    offers = Dataset(spark, folder).offers()
    return derived.write_model_catalog(offers, work_folder(spark, "gpu_models"))
