"""Queries that parse landed polls and raw offers into typed rows and check data quality."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs import collector, intake
from offerlens.operators import normalize, quality, responses, search
from offerlens.session import work_folder
from offerlens.sources.dataset import Dataset
from offerlens.sources.history import read_complete_offers


def collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed polls into a new snapshot table and return it."""
    landing_path = Dataset(spark, folder).path("polls")
    return collector.collect_snapshots(
        spark, landing_path, work_folder(spark, "offers")
    ).offers()


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each response's first failed check, if any, and write failures to a rejects table."""
    return intake.validate_responses(
        Dataset(spark, folder).polls(), work_folder(spark, "rejects")
    )


def rejected_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Return polls that produce no snapshot because a search failed or is missing."""
    return responses.rejected_polls(Dataset(spark, folder).polls())


def unwrap_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract raw offers from all valid responses, regardless of envelope format."""
    return responses.unwrap_offers(Dataset(spark, folder).polls())


def normalize_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw offers into 16 typed columns, quarantining payloads that are not JSON objects."""
    payloads = Dataset(spark, folder).payloads()
    output_dir = work_folder(spark, "normalized")
    return intake.normalize_payloads(
        payloads, f"{output_dir}/offers", f"{output_dir}/quarantine"
    )


def normalize_offer_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the offer ID, machine ID, GPU model and GPU count from each raw offer."""
    return normalize.normalize_offers(
        Dataset(spark, folder).payloads(), normalize.IDENTITY_COLUMNS
    )


def normalize_offer_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the GPU fraction, memory in GB, price and reliability from each raw offer."""
    return normalize.normalize_offers(
        Dataset(spark, folder).payloads(), normalize.MEASURE_COLUMNS
    )


def normalize_offer_location_type(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the region and rental type from each raw offer."""
    payloads = Dataset(spark, folder).payloads()
    return normalize.normalize_offers(payloads, normalize.LOCATION_TYPE_COLUMNS)


def normalize_offer_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the rental flags, host verification and availability state from each raw offer."""
    return normalize.normalize_offers(
        Dataset(spark, folder).payloads(), normalize.FLAG_COLUMNS
    )


def search_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw offers matching each saved search."""
    dataset = Dataset(spark, folder)
    return search.run_saved_searches(dataset.payloads(), dataset.search_specs())


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in raw offers to detect upstream schema drift."""
    return quality.payload_field_profile(Dataset(spark, folder).payloads())


def poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by state for each stored snapshot."""
    return quality.poll_counts(Dataset(spark, folder).offers())


def collector_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report collector outages over one hour and the offers seen both before and after each."""
    return quality.collector_gaps(Dataset(spark, folder).offers())


def offer_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily violations of eleven data quality rules. Fails if a column is missing."""
    table_path = Dataset(spark, folder).path("offers_raw")
    return quality.offer_quality_audit(read_complete_offers(spark, table_path))
