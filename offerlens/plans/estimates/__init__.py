"""Queries that produce estimates using sketches and statistical models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from offerlens.models import forecast, hidden_rentals, prices, rentals, segments
from offerlens.models.evaluation import compute_roc_auc
from offerlens.operators import sketches
from offerlens.session import materialize
from offerlens.sources.dataset import Dataset

logger = logging.getLogger(__name__)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price-per-GPU percentiles by GPU model and state, with at most 0.1% rank error."""
    return sketches.approx_price_quantiles(Dataset(spark, folder).offers())


def approx_distinct_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing-week distinct machine and offer counts per GPU model."""
    return sketches.approx_distinct_supply(Dataset(spark, folder).offers())


def approx_dominant_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter machines that reach 5% of a GPU model's rows and skew its statistics."""
    return sketches.approx_dominant_machines(Dataset(spark, folder).offers())


def price_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how rental probability varies with price for each GPU model."""
    return prices.price_sensitivity(Dataset(spark, folder).offers())


def model_region_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the interaction effects of GPU model and region on price."""
    return prices.model_region_price_effects(Dataset(spark, folder).offers())


def fair_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each current offer's fair price per GPU from its features and log holdout error."""
    offers = Dataset(spark, folder).offers()
    predictions = prices.fair_price_model(offers)
    logger.info(
        "Mean absolute log error on %s held-out offers: %s, against %s for the median price.",
        *prices.fair_price_errors(predictions, offers),
    )
    return predictions


def rent_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of rental within six hours for the last day and log ROC AUC."""
    predictions = rentals.rent_probability_model(Dataset(spark, folder).offers())
    auc = compute_roc_auc(predictions, "probability", "label")
    logger.info("Area under the ROC curve on the held-out examples: %s.", auc)
    return predictions


def utilization_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last day's hourly occupancy per GPU model from the preceding days."""
    return forecast.utilization_forecast(Dataset(spark, folder).offers())


def state_share_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each GPU model's distribution of offer states up to 240 polls ahead."""
    return forecast.state_share_projection(Dataset(spark, folder).offers())


def machine_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster machines into four behavioural segments and log each segment's centroid and size."""
    segmented_machines = segments.machine_segments(Dataset(spark, folder).offers())
    for centroid in sorted(
        segments.compute_segment_centroids(segmented_machines).collect()
    ):
        logger.info(
            "Segment %d: rented share %.3f, unavailable share %.3f, presence %.3f, %d machines.",
            *centroid,
        )
    return segmented_machines


def hidden_rental_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each unavailable episode was a rental rather than an outage."""
    episodes = materialize(
        hidden_rentals.find_unavailable_episodes(Dataset(spark, folder).offers())
    )
    auc = hidden_rentals.compute_holdout_auc(episodes)
    logger.info("Area under the ROC curve for spells of held-out machines: %s.", auc)
    return hidden_rentals.infer_hidden_rentals(episodes)


def corrected_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported and corrected utilisation per GPU model.

    Corrected utilisation includes hidden rentals and excludes outages.
    """
    return hidden_rentals.corrected_utilization(Dataset(spark, folder).offers())
