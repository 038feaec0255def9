"""Forecast hourly occupancy from seasonality, and state shares from state transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators import timeline
from offerlens.operators.filters import latest_ts_literal
from offerlens.session import materialize

# Decay of a GPU model's deviation from the seasonal estimate: multi-day drift and last-hour residual.
DRIFT_HALF_LIFE_HOURS = 72
RESIDUAL_HALF_LIFE_HOURS = 2

POLLS_AHEAD = (0, 1, 10, 240)


def utilization_forecast(offers: DataFrame, test_hours: int = 24) -> DataFrame:
    """Forecast each GPU model's occupancy for the last `test_hours` from the preceding hours.

    In log-odds, expected occupancy is the GPU model's level plus hour-of-day and weekend effects.
    The effects are pooled across the market because rare models have too little data to estimate
    them. The forecast then adds the model's recent drift and the quickly decaying residual of its
    last observed hour.
    """
    hourly_counts = materialize(
        offers.filter(market.is_on_market() & isnotnull("gpu_name"))
        .groupBy("gpu_name", utc.hour_start().alias("hour_start"))
        .agg(
            *named_columns(
                samples="count(*)", rented="count_if(availability_state = 'rented')"
            )
        )
        .withColumn("cutoff", latest_ts_literal(offers, test_hours - 1))
        .withColumn("cutoff", utc.hour_start("cutoff"))
    )
    train_df = hourly_counts.filter("hour_start < cutoff")
    expected = 1 / (1 + exp(-col("level") - _market_seasonality(train_df)))

    recency_weight = f"pow(0.5, (age - least_age) / {DRIFT_HALF_LIFE_HOURS})"
    gpu_window = "OVER (PARTITION BY gpu_name)"
    gpu_params = (
        train_df.withColumn("age", utc.hours_between("hour_start", "cutoff"))
        .select(
            "*",
            *named_columns(
                level=_log_odds(gpu_window), least_age=f"min(age) {gpu_window}"
            ),
        )
        .withColumn("error", col("rented") / col("samples") - expected)
        .groupBy("gpu_name", "cutoff", "level", "least_age")
        .agg(
            *named_columns(
                baseline_occupancy="sum(rented) / sum(samples)",
                drift=f"sum(error * samples * {recency_weight}) / sum(samples * {recency_weight})",
                last_error="min_by(error, age)",
            )
        )
    )
    correction = expr(
        f"drift + (last_error - drift) * pow(0.5, (least_age + ahead) / {RESIDUAL_HALF_LIFE_HOURS})"
    )
    return (
        gpu_params.selectExpr("*", f"explode(sequence(0, {test_hours - 1})) AS ahead")
        .withColumn("hour_start", utc.add_seconds("cutoff", f"ahead * {utc.HOUR}"))
        .withColumn("forecast", expected + correction)
        .join(hourly_counts.drop("cutoff"), ["gpu_name", "hour_start"], "left")
        .selectExpr(
            "gpu_name",
            "hour_start",
            "coalesce(samples, 0) AS samples",
            "rented / samples AS actual_occupancy",
            "baseline_occupancy",
            "least(greatest(forecast, 0D), 1D) AS forecast_occupancy",
        )
    )


def _log_odds(window: str = "") -> str:
    """Return SQL for the rental log-odds, smoothed by 0.5 to stay finite if all or none are rented."""
    return (
        f"ln((sum(rented) {window} + 0.5D) / (sum(samples - rented) {window} + 0.5D))"
    )


def _market_seasonality(train_df: DataFrame) -> Column:
    """Return the market-wide log-odds offset at `hour_start`, from at most 24 + 2 seasonal effects."""
    season_keys = array(
        concat(lit("hour "), utc.hour_of_day("hour_start")),
        when(utc.weekday("hour_start") > 5, "weekend").otherwise("workday"),
    )
    pooled = train_df.withColumn("season", explode(array_append(season_keys, "always")))
    log_odds = dict(pooled.groupBy("season").agg(expr(_log_odds())).collect())
    global_log_odds = log_odds.setdefault("always", 0.0)
    effects = map_from_arrays(
        lit(list(log_odds)),
        lit([value - global_log_odds for value in log_odds.values()]),
    )
    return aggregate(
        season_keys, lit(0.0), lambda acc, key: acc + zeroifnull(effects[key])
    )


def state_share_projection(
    offers: DataFrame, polls_ahead: Sequence[int] = POLLS_AHEAD
) -> DataFrame:
    """Project each GPU model's state distribution `polls_ahead` polls forward with a Markov chain.

    Transition probabilities are estimated from consecutive observations of each offer.
    """
    states = range(len(timeline.STATES))
    series = timeline.build_offer_series(
        offers.withColumn("state", timeline.state_code()), state="max", gpu_name="min"
    )
    transition_counts = (
        series.selectExpr(
            "min(gpu_name) OVER (PARTITION BY offer_id) AS gpu_name",
            "state",
            "lead(state) OVER (PARTITION BY offer_id ORDER BY ts) AS next_state",
        )
        .groupBy("gpu_name", "state", "next_state")
        .count()
    )

    def build_distribution_sql(column: str, condition: str) -> str:
        """Return SQL for the distribution of `column` where `condition` holds; null if no rows match."""
        total = f"sum(IF({condition}, count, NULL))"
        shares = (
            f"sum(IF({condition} AND {column} = {state}, count, 0)) / {total}"
            for state in states
        )
        return f"IF({total} IS NULL, NULL, array({', '.join(shares)}))"

    def build_transition_row(origin: int) -> Column:
        observed = expr(
            build_distribution_sql(
                "next_state", f"state = {origin} AND next_state IS NOT NULL"
            )
        )
        return coalesce(observed, lit([float(state == origin) for state in states]))

    initial = build_distribution_sql("state", "next_state IS NULL")
    matrix = array(*map(build_transition_row, states))
    chains = transition_counts.groupBy("gpu_name").agg(
        *named_columns(now=initial, chances=matrix)
    )
    next_shares = ", ".join(
        " + ".join(
            f"shares[{origin}] * chances[{origin}][{target}]" for origin in states
        )
        for target in states
    )
    projected = f"aggregate(array_repeat(0, polls_ahead), now, (shares, poll) -> array({next_shares}))"
    return (
        chains.withColumn("polls_ahead", explode(lit(list(polls_ahead))))
        .selectExpr(
            "gpu_name", "polls_ahead", f"posexplode({projected}) AS (state, share)"
        )
        .withColumn("state", timeline.state_name("state"))
    )
