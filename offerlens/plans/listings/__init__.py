"""Listing and machine lifecycle queries: time to rent, state changes, churn and lineage."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import lifecycle, machines
from offerlens.sources.dataset import Dataset


def time_to_rent(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hours from each offer's first unrented to first rented observation, up to 48."""
    return lifecycle.time_to_rent(Dataset(spark, folder).offers())


def time_to_rent_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise time to rent per GPU model and report the offers excluded from the metric."""
    return lifecycle.time_to_rent_by_model(Dataset(spark, folder).offers())


def time_to_rent_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability of rental within 1 to 48 hours.

    Accounts for censored offers, which disappear or remain unrented.
    """
    return lifecycle.time_to_rent_survival(Dataset(spark, folder).offers())


def state_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer's contiguous episodes in the available, rented or unavailable state."""
    return lifecycle.state_spells(Dataset(spark, folder).offers())


def rental_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wait time, asking price and duration of each rental."""
    return lifecycle.rental_waits(Dataset(spark, folder).offers())


def offer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Report new, returning and removed listings between consecutive snapshots."""
    return lifecycle.offer_churn(Dataset(spark, folder).offers())


def machine_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Link machine IDs that belong to the same re-registered host, based on shared listings."""
    return machines.machine_lineage(Dataset(spark, folder).offers())
