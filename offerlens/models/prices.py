"""Regression models of offer prices and the price sensitivity of demand.

Rows with identical features are aggregated to a count and mean before fitting. Weighted least
squares on these aggregates gives the same coefficients as fitting the raw rows.
"""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, percentile_approx

from offerlens.functions import market
from offerlens.functions.columns import named_columns
from offerlens.models.additive import INTERCEPT, AdditiveModel
from offerlens.models.features import host_features
from offerlens.operators.filters import latest_snapshot, latest_ts_literal
from offerlens.session import materialize

logger = logging.getLogger(__name__)

PRICE_FEATURES = (
    "gpu_name",
    "num_gpus",
    "gpu_frac",
    "gpu_total_ram_gb",
    "reliability2",
    "geolocation",
    "type",
    "verified",
    "deverified",
)

_IS_PRICED = "dph_total_usd > 0 AND num_gpus > 0"
_LOG_PRICE = "ln(dph_total_usd) - ln(num_gpus)"

# Fractional GPUs are priced pro rata, so the model is trained on whole-GPU prices.
_LOG_SHARE = "IF(gpu_frac > 0 AND gpu_frac < 1, ln(gpu_frac), 0D)"

_GPU_REGION_MODEL = AdditiveModel({"gpu_name": 0, "geolocation": 0})

# Prices vary far more by hardware than by host, so hardware features get a weaker penalty. When the
# two are confounded, as for a GPU model sold in only one region, the effect is attributed to hardware.
_FAIR_PRICE_MODEL = AdditiveModel(
    traits={
        "model": 0.1,
        "memory": 0.1,
        "size": 10,
        "region": 10,
        "type": 10,
        "tier": 10,
    },
    numbers={
        INTERCEPT: 0,
        "IF(reliability2 BETWEEN 0 AND 1, reliability2 - 1, 0)": 0.1,
    },
)


def price_sensitivity(offers: DataFrame) -> DataFrame:
    """Regress the rented indicator on log price per GPU and return each GPU model's slope.

    The slope is null if it cannot be estimated: prices vary by under 1% or the outcome is constant.
    """
    observations = (
        offers.filter(f"gpu_name IS NOT NULL AND type = 'on-demand' AND {_IS_PRICED}")
        .filter(market.is_on_market() & market.is_whole_gpu())
        .select(
            "gpu_name",
            *named_columns(x=_LOG_PRICE, y="IF(availability_state = 'rented', 1D, 0D)"),
        )
    )
    return observations.groupBy("gpu_name").agg(
        *named_columns(
            row_count="count(*)",
            occupancy="avg(y)",
            typical_price="exp(avg(x))",
            slope="IF(min(y) < max(y) AND max(x) - min(x) >= 0.01D, regr_slope(y, x), NULL)",
        )
    )


def model_region_price_effects(offers: DataFrame) -> DataFrame:
    """Compare each GPU model's regional price with a fit of model and region main effects.

    A `price_ratio` below 1 means the GPU model is cheaper in that region than the fit predicts.
    """
    train_df = materialize(
        offers.filter(
            f"gpu_name IS NOT NULL AND geolocation IS NOT NULL AND {_IS_PRICED}"
        )
        .filter(market.is_whole_gpu())
        .groupBy("gpu_name", "geolocation")
        .agg(*named_columns(weight="count(*)", label=f"avg({_LOG_PRICE})"))
    )
    fitted = _GPU_REGION_MODEL.predict(
        train_df, _GPU_REGION_MODEL.least_squares(train_df)
    )
    return fitted.selectExpr(
        "gpu_name",
        "geolocation",
        "weight AS row_count",
        "exp(label) AS observed_price",
        "exp(prediction) AS fitted_price",
        "exp(label - prediction) AS price_ratio",
    )


def fair_price_model(offers: DataFrame, holdout_hours: int = 24) -> DataFrame:
    """Predict prices for the latest snapshot's offers from their features alone.

    A ridge regression of log price is trained on rows at least `holdout_hours` old. Memory per GPU
    is a separate feature, so it acts as a fallback for missing or unseen GPU names.
    """
    train_df = materialize(
        _get_training_rows(offers, holdout_hours)
        .groupBy(*PRICE_FEATURES)
        .agg(
            *named_columns(weight="count(*)", label=f"avg({_LOG_PRICE} - {_LOG_SHARE})")
        )
        .transform(_with_price_features)
    )
    latest_offers = (
        latest_snapshot(offers).filter(_IS_PRICED).transform(_with_price_features)
    )
    output_columns = [
        "offer_id",
        "machine_id",
        "gpu_name",
        market.price_per_gpu().alias("price_per_gpu"),
    ]
    if train_df.isEmpty():
        logger.warning(
            "No priced rows are %d hours old, so nothing is predicted.", holdout_hours
        )
        return latest_offers.select(
            *output_columns, *named_columns(predicted_price="CAST(NULL AS DOUBLE)")
        )

    predictions = _FAIR_PRICE_MODEL.predict(
        latest_offers, _FAIR_PRICE_MODEL.least_squares(train_df)
    )
    # Clamp the exponent to avoid underflow and overflow.
    price = f"exp(least(greatest(prediction + {_LOG_SHARE}, -700), 700))"
    return materialize(
        predictions.select(*output_columns, *named_columns(predicted_price=price))
    )


def fair_price_errors(
    predictions: DataFrame, offers: DataFrame, holdout_hours: int = 24
) -> Row:
    """Return the mean absolute log error of `fair_price_model` and of a training-median baseline."""
    train_df = _get_training_rows(offers, holdout_hours)
    median = train_df.agg(percentile_approx(market.price_per_gpu(), 0.5, 1000)).scalar()
    return (
        predictions.withColumn("median_price", median)
        .agg(
            *named_columns(
                offers="count(*)",
                model_error="avg(abs(ln(predicted_price) - ln(price_per_gpu)))",
                baseline_error="avg(abs(ln(median_price) - ln(price_per_gpu)))",
            )
        )
        .first()
    )


def _get_training_rows(offers: DataFrame, holdout_hours: int) -> DataFrame:
    return offers.filter(_IS_PRICED).filter(
        col("ts") <= latest_ts_literal(offers, holdout_hours)
    )


def _with_price_features(rows: DataFrame) -> DataFrame:
    memory_bucket = expr("round(4 * log2(gpu_total_ram_gb / num_gpus))")
    return rows.withColumns(host_features() | {"memory": memory_bucket})
