"""Predict the probability that an available offer is rented within a time horizon."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, when

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.models.additive import INTERCEPT, AdditiveModel, chance
from offerlens.models.features import normalize_text
from offerlens.operators.filters import latest_ts_literal
from offerlens.operators.timeline import build_offer_series
from offerlens.session import materialize

logger = logging.getLogger(__name__)

# Numeric features are coarsely binned so that identical training examples aggregate into counts.
_NUMERIC_FEATURES = {
    "log_price": "coalesce(rint(10 * log_price) / 10, 0D)",
    "past_log_odds": "rint(2 * ln((times_rented + 5) / (times_available + 10))) / 2",
}
_CATEGORICAL_FEATURES = ("gpu_name", "is_interruptible", "is_verified", "time_of_day")

_MODEL = AdditiveModel(
    dict.fromkeys(_CATEGORICAL_FEATURES, 5),
    dict.fromkeys([INTERCEPT, *_NUMERIC_FEATURES], 1),
)


def rent_probability_model(
    offers: DataFrame, horizon_hours: int = 6, holdout_hours: int = 24
) -> DataFrame:
    """Score holdout observations of available offers and return them with their true `label`.

    A logistic regression is trained on GPU model, price, rental type, verification, time of day and
    the offer's rental history. Training ends one horizon before the holdout period to avoid label
    leakage, and scoring ends one horizon before the data does to avoid censored labels.
    """
    examples = build_rental_examples(offers, horizon_hours).withColumn(
        "newest", latest_ts_literal(offers)
    )
    age_hours = utc.hours_between("ts", "newest")
    is_holdout = (age_hours >= horizon_hours) & (age_hours < holdout_hours)
    # Holdout examples keep their keys; training examples get null keys and aggregate into weighted rows.
    holdout_keys = {
        column: when(is_holdout, col(column)) for column in ("offer_id", "ts")
    }
    weighted_examples = materialize(
        examples.filter(is_holdout | (age_hours >= holdout_hours + horizon_hours))
        .groupBy(
            *named_columns(**holdout_keys),
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
            "label",
        )
        .agg(*named_columns(weight="count(*)"))
        .withColumn("gpu_name", normalize_text("gpu_name"))
    )
    train_df = weighted_examples.filter("ts IS NULL")
    holdout_df = weighted_examples.filter("ts IS NOT NULL")
    if train_df.isEmpty():
        logger.warning("No example is old enough to train on, so nothing is predicted.")
        return holdout_df.selectExpr(
            "offer_id", "ts", "label", "CAST(NULL AS DOUBLE) AS probability"
        )

    predictions = _MODEL.predict(
        holdout_df, _MODEL.logistic(train_df.drop(*holdout_keys))
    )
    return materialize(
        predictions.select("offer_id", "ts", "label", chance().alias("probability"))
    )


def build_rental_examples(offers: DataFrame, horizon_hours: int) -> DataFrame:
    """Build one example per observation of an available offer. Only `label` uses future rows."""
    observation_columns = {
        "is_available": expr("availability_state = 'available'"),
        "is_rented": expr("availability_state = 'rented'"),
        "is_interruptible": expr("type = 'interruptible'"),
        "is_verified": expr("verified = 1 AND deverified = 0"),
        "log_price": expr(
            "ln(dph_total_usd) - ln(num_gpus) - ln(coalesce(gpu_frac, 1D))"
        ),
        "gpu_name": col("gpu_name"),
    }
    series = build_offer_series(
        offers.withColumns(observation_columns),
        **dict.fromkeys(observation_columns, "max"),
    )
    offer_window = "OVER (PARTITION BY offer_id ORDER BY ts)"
    is_rented_within_horizon = utc.hours_between("ts", "next_rented") <= horizon_hours
    label = when(is_rented_within_horizon, 1).otherwise(0)
    return (
        series.select(
            "*",
            *named_columns(
                times_rented=f"count_if(is_rented) {offer_window}",
                times_available=f"count_if(is_available) {offer_window}",
                next_rented=f"lead(IF(is_rented, ts, NULL)) IGNORE NULLS {offer_window}",
                time_of_day=floor(utc.hour_of_day() / 3),
            ),
        )
        .filter("is_available")
        .select(
            "offer_id",
            "ts",
            *_CATEGORICAL_FEATURES,
            *named_columns(**_NUMERIC_FEATURES, label=label),
        )
    )
