"""Asking price and clearing price queries."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs.intake import process_requests
from offerlens.operators import clearing, cohorts, filters, pricing
from offerlens.session import work_folder
from offerlens.sources.dataset import Dataset

WATCHED_COHORT = {
    "gpu_name": "Korvel K470",
    "num_gpus": 1,
    "tier": "verified",
    "since": "2026-04-29T00:00:00Z",
}


def cohort_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return supply, occupancy, minimum and clearing prices per snapshot for `WATCHED_COHORT`."""
    offers = Dataset(spark, folder).offers()
    filters.register_tier_views(offers)
    return cohorts.cohort_lookup(offers, **WATCHED_COHORT)


def market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current offer's price per GPU and state, for every cohort and host tier."""
    return pricing.market_snapshot(Dataset(spark, folder).offers())


def cheapest_available_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest currently available whole-GPU offers per cohort."""
    return pricing.cheapest_available_offers(Dataset(spark, folder).offers())


def bid_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bids per cohort needed to match an offer 50, 90 and 99% of the time last week."""
    return pricing.bid_guide(Dataset(spark, folder).offers())


def price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and exact percentiles of rented and available prices per GPU model."""
    return pricing.price_distribution(Dataset(spark, folder).offers())


def rental_type_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare price and occupancy of on-demand and interruptible offers per day and GPU model."""
    return pricing.rental_type_comparison(Dataset(spark, folder).offers())


def offer_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer's price changes and how long the previous price was in effect."""
    return pricing.offer_price_changes(Dataset(spark, folder).offers())


def daily_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained daily price index per GPU model, controlling for listing mix."""
    return pricing.daily_price_index(Dataset(spark, folder).offers())


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find offers priced above 4x or below 0.25x their GPU model's daily median."""
    return pricing.price_outliers(Dataset(spark, folder).offers())


def snapshot_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each snapshot of a cohort with the previous snapshot."""
    return clearing.snapshot_pairs(Dataset(spark, folder).offers())


def clearing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return machines' asking prices per GPU in the snapshot before they were rented."""
    return clearing.clearing_prices(Dataset(spark, folder).offers())


def clearing_prices_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise last week's clearing prices per host tier and cohort as a guide for bidders."""
    return clearing.clearing_prices_by_tier(Dataset(spark, folder).offers())


def clearing_vs_asking_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean clearing and asking prices per cohort and day."""
    return clearing.clearing_vs_asking_daily(Dataset(spark, folder).offers())


def request_market_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Process market lookup requests using the latest snapshot as of each request's timestamp."""
    dataset = Dataset(spark, folder)
    quarantine_path = work_folder(spark, "quarantine")
    return process_requests(
        "market", dataset.requests(), dataset.offers(), quarantine_path
    )


def request_clearing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Process clearing price requests using each request's time window, cohort and tier."""
    dataset = Dataset(spark, folder)
    quarantine_path = work_folder(spark, "quarantine")
    return process_requests(
        "clearing", dataset.requests(), dataset.offers(), quarantine_path
    )


def bid_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest bidding the last clearing price, with fill status, time and price per request."""
    dataset = Dataset(spark, folder)
    quarantine_path = work_folder(spark, "quarantine")
    return process_requests(
        "bids", dataset.requests(), dataset.offers(), quarantine_path
    )
