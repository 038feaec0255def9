"""Time-weighted metrics, which unlike row counts are independent of the polling frequency.

Row durations come from `timeline.with_durations`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, row_number, try_divide

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.functions.numbers import percent, rounded_ratio
from offerlens.operators.filters import filter_time_window
from offerlens.operators.ordering import shuffle_and_sort
from offerlens.operators.timeline import with_durations
from offerlens.schema import POLL_INTERVAL_SECONDS

# SQL predicate for each duration category. All categories except `api_rented` sum to the total.
DURATION_CONDITIONS = {
    "available": "rentable <> 0",
    "assumed_rented": "rentable = 0",
    "api_rented": "rented <> 0",
    "unknown": "rentable IS NULL",
}


def normalize_poll_interval(seconds: int | str | None) -> int:
    """Parse the interval, falling back to the collector's minimum if it is invalid or shorter."""
    try:
        return max(int(seconds), POLL_INTERVAL_SECONDS)
    except (TypeError, ValueError, OverflowError):
        return POLL_INTERVAL_SECONDS


def duration_aggregates() -> dict[str, str]:
    """Return named aggregates for samples, total seconds and seconds per `DURATION_CONDITIONS` key."""
    return {
        "samples": "sum(samples)",
        "total_seconds": "sum(seconds)",
        **{
            f"{category}_seconds": f"sum(IF({cond}, seconds, 0))"
            for category, cond in DURATION_CONDITIONS.items()
        },
    }


def offer_occupancy(
    offers: DataFrame,
    since: utc.Instant | None = None,
    until: utc.Instant | None = None,
    min_samples: int = 2,
    min_total_minutes: float = 0,
    poll_interval: int | str | None = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute each offer's hours and percentage of time in each duration category.

    `machine_id` and `gpu_name` come from the offer's first row. Rows outside the time window are
    filtered out first, so they affect neither the durations nor these attributes.
    """
    durations = with_durations(
        filter_time_window(offers, since, until),
        normalize_poll_interval(poll_interval),
        until,
    )
    # Use the first row's values as grouping keys so the large aggregation stays a hash aggregate.
    first_row_cols = named_columns(
        machine_id="IF(is_first, machine_id, NULL)",
        gpu_name="IF(is_first, gpu_name, NULL)",
    )
    totals = (
        durations.groupBy("offer_id", *first_row_cols)
        .agg(*named_columns(**duration_aggregates()))
        .groupBy("offer_id")
        .agg(
            *named_columns(machine_id="max(machine_id)", gpu_name="max(gpu_name)"),
            *named_columns(**{name: f"sum({name})" for name in duration_aggregates()}),
        )
    )
    return totals.filter(
        f"samples >= {int(min_samples)} AND total_seconds > 0 "
        f"AND total_seconds >= {float(min_total_minutes) * 60}"
    ).select(
        "offer_id",
        "machine_id",
        "gpu_name",
        "samples",
        *(_hours(category) for category in ("total", *DURATION_CONDITIONS)),
        *(_duration_pct(category) for category in DURATION_CONDITIONS),
    )


def top_occupancy(occupancy: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort `offer_occupancy` output by descending occupancy, optionally keeping the top `limit`."""
    if limit is None:
        return shuffle_and_sort(occupancy, *_occupancy_order())
    if limit < 0:
        raise ValueError(f"The limit must not be negative, but is {limit}.")
    return occupancy.orderBy(*_occupancy_order()).limit(limit)


def numbered_top_occupancy(occupancy: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` offers by occupancy with a 1-based `sort_position`."""
    position = row_number().over(Window.orderBy(*_occupancy_order())).cast("bigint")
    return top_occupancy(occupancy, limit).select(position.alias("sort_position"), "*")


def device_occupancy(
    offers: DataFrame,
    since: utc.Instant | None = None,
    until: utc.Instant | None = None,
    poll_interval: int = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute the time flagged as rented per offer, machine and model, highest occupancy first."""
    totals = (
        with_durations(
            filter_time_window(offers, since, until), int(poll_interval), until
        )
        .filter("seconds > 0")
        .groupBy("offer_id", "machine_id", "gpu_name")
        .agg(
            *named_columns(
                total_seconds="sum(seconds)",
                rented_seconds="sum(IF(rented = 1, seconds, 0))",
            )
        )
    )
    devices = totals.select(
        "offer_id",
        "machine_id",
        "gpu_name",
        _duration_pct("rented"),
        _hours("rented"),
        _hours("total"),
    )
    return shuffle_and_sort(
        devices, desc("rented_pct"), desc("rented_hours"), "offer_id", "machine_id"
    )


def machine_earnings(offers: DataFrame) -> DataFrame:
    """Compute each machine's earnings from rented offers, in total and per listed GPU hour."""
    rented_seconds = "IF(availability_state = 'rented', seconds, 0)"
    time_weighted_exprs = {
        "offer_hours": "seconds",
        "rented_hours": rented_seconds,
        "earnings_usd": f"{rented_seconds} * coalesce(dph_total_usd, 0D)",
        "gpu_hours": "seconds * coalesce(num_gpus, 0D)",
    }
    return (
        with_durations(offers.filter("offer_id <> 0"))
        .groupBy("offer_id", "machine_id")
        .agg(
            *named_columns(
                **{name: f"sum({expr})" for name, expr in time_weighted_exprs.items()}
            )
        )
        .groupBy("machine_id")
        .agg(
            *named_columns(offers="count(*)"),
            *named_columns(
                **{name: f"sum({name}) / {utc.HOUR}" for name in time_weighted_exprs}
            ),
        )
        .withColumn("earnings_per_gpu_hour", try_divide("earnings_usd", "gpu_hours"))
    )


def daily_gpu_hours(offers: DataFrame) -> DataFrame:
    """Aggregate supply, demand and spend per day and model. Durations are split at midnight UTC."""
    daily_intervals = (
        with_durations(offers.filter("offer_id <> 0"))
        .filter("seconds > 0")
        .select("*", *named_columns(start="unix_seconds(ts)", gpus=market.gpu_weight()))
        .selectExpr(
            "*",
            f"explode(sequence(start - pmod(start, {utc.DAY}), start + seconds - 1, {utc.DAY})) "
            "AS midnight",
        )
        .withColumn(
            "seconds",
            F.expr(
                f"least(start + seconds, midnight + {utc.DAY}) - greatest(start, midnight)"
            ),
        )
    )

    def sum_weighted_hours(state: str, weight: str) -> str:
        return f"sum(IF(availability_state = '{state}', seconds * {weight}, 0D)) / {utc.HOUR}"

    return (
        daily_intervals.groupBy(
            utc.to_utc_date("timestamp_seconds(midnight)").alias("date"), "gpu_name"
        )
        .agg(
            *named_columns(
                offer_hours=f"sum(seconds) / {utc.HOUR}",
                rented_gpu_hours=sum_weighted_hours("rented", "gpus"),
                available_gpu_hours=sum_weighted_hours("available", "gpus"),
                spend_usd=sum_weighted_hours("rented", "coalesce(dph_total_usd, 0D)"),
            )
        )
        .withColumn(
            "occupancy", market.occupancy("rented_gpu_hours", "available_gpu_hours")
        )
    )


def _hours(category: str) -> Column:
    return rounded_ratio(f"{category}_seconds", str(utc.HOUR), 3).alias(
        f"{category}_hours"
    )


def _duration_pct(category: str) -> Column:
    return percent(f"{category}_seconds", "total_seconds", 2).alias(f"{category}_pct")


def _occupancy_order() -> list[Column]:
    return [desc("assumed_rented_pct"), desc("assumed_rented_hours"), asc("offer_id")]
