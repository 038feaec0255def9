"""Market utilisation queries by hardware, region, host tier, price and time."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs.intake import process_requests
from offerlens.operators import filters, utilization
from offerlens.session import work_folder
from offerlens.sources.dataset import Dataset


def host_tier_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the host tier SQL views and return a market summary per tier."""
    offers = Dataset(spark, folder).offers()
    filters.register_tier_views(offers)
    return utilization.host_tier_summary(offers)


def state_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupancy by GPU model, by region, by rental type, by all three and overall."""
    return utilization.occupancy_breakdowns(Dataset(spark, folder).offers())


def gpu_weighted_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both GPU-weighted and unweighted occupancy per GPU model and rental type."""
    return utilization.gpu_weighted_utilization(Dataset(spark, folder).offers())


def utilization_by_vram_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupancy by VRAM band and rental type."""
    return utilization.utilization_by_vram_band(Dataset(spark, folder).offers())


def utilization_by_price_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupancy by GPU model and price-per-GPU band."""
    return utilization.utilization_by_price_band(Dataset(spark, folder).offers())


def utilization_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupancy per cohort and snapshot over the trailing week."""
    return utilization.utilization_history(Dataset(spark, folder).offers())


def hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occupancy per host tier, cohort and hour over the trailing week."""
    return utilization.hourly_utilization(Dataset(spark, folder).offers())


def rolling_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling 24-hour occupancy and mean price per GPU model, region and snapshot."""
    return utilization.rolling_utilization(Dataset(spark, folder).offers())


def utilization_basis_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare assumed, flag-based and state-based utilisation per day and GPU model."""
    return utilization.utilization_basis_comparison(Dataset(spark, folder).offers())


def market_appeal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank (GPU model, region, price band) groups by occupancy over the trailing week."""
    return utilization.market_appeal_ranking(Dataset(spark, folder).offers())


def hour_of_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute demand per GPU model, weekday and hour."""
    return utilization.hour_of_week_demand(Dataset(spark, folder).offers())


def request_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Process occupancy requests using each request's time window, cohort and tier."""
    dataset = Dataset(spark, folder)
    quarantine_path = work_folder(spark, "quarantine")
    return process_requests(
        "utilization", dataset.requests(), dataset.offers(), quarantine_path
    )
