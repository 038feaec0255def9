"""Offer lifecycle metrics: time to rent, state intervals and churn."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, explode, expr, lit, product, when

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.operators import timeline
from offerlens.operators.quantiles import summarize_distribution
from offerlens.schema import POLL_INTERVAL_SECONDS

MAX_HOURS_TO_RENT = 48
SURVIVAL_HORIZONS = (1, 2, 4, 8, 12, 24, 48)


def get_first_seen_times(offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return when each offer was first flagged unrented (`ts_avail`) and rented (`ts_rented`).

    `offers` may be a streaming DataFrame.
    """
    return offers.groupBy("offer_id", *by).agg(
        *named_columns(
            ts_avail="min(IF(rented = 0, ts, NULL))",
            ts_rented="min(IF(rented = 1, ts, NULL))",
        )
    )


def hours_to_rent(max_hours: float = MAX_HOURS_TO_RENT) -> Column:
    """Return the hours from `ts_avail` to `ts_rented` if `0 < hours <= max_hours`, else null."""
    hours = utc.hours_between("ts_avail", "ts_rented")
    return when((hours > 0) & (hours <= max_hours), hours)


def time_to_rent(offers: DataFrame, max_hours: float = MAX_HOURS_TO_RENT) -> DataFrame:
    """Return each offer's time to first rental, ascending. Excludes offers first seen as rented."""
    durations = get_first_seen_times(offers).withColumn(
        "hours_to_rent", hours_to_rent(max_hours)
    )
    return durations.filter("hours_to_rent IS NOT NULL").orderBy(
        "hours_to_rent", "offer_id"
    )


def time_to_rent_by_model(
    offers: DataFrame, max_hours: float = MAX_HOURS_TO_RENT
) -> DataFrame:
    """Summarise `time_to_rent` per model, with counts of excluded offers by reason.

    An offer whose `gpu_name` changes is grouped under its minimum name.
    """
    outcome = expr("""CASE WHEN ts_rented IS NULL THEN 'never_rented'
            WHEN hours IS NOT NULL THEN 'rented_in_time'
            WHEN ts_avail < ts_rented THEN 'rented_later' ELSE 'rented_first' END""")
    per_offer = (
        get_first_seen_times(offers, ["gpu_name"])
        .groupBy("offer_id")
        .agg(
            *named_columns(
                gpu_name="min(gpu_name)",
                ts_avail="min(ts_avail)",
                ts_rented="min(ts_rented)",
            )
        )
        .withColumn("hours", hours_to_rent(max_hours))
        .withColumn("outcome", outcome)
    )
    outcomes = ("never_rented", "rented_first", "rented_in_time", "rented_later")
    return (
        summarize_distribution(
            per_offer, ["gpu_name", "outcome"], "hours", {"median": 0.5, "p90": 0.9}
        )
        .groupBy("gpu_name")
        .agg(
            *named_columns(offers="sum(row_count)"),
            *named_columns(
                **{
                    name: f"sum(IF(outcome = '{name}', row_count, 0))"
                    for name in outcomes
                }
            ),
            *named_columns(
                avg_hours="max(mean_value)",
                median_hours="max(median)",
                p90_hours="max(p90)",
            ),
        )
    )


def time_to_rent_survival(
    offers: DataFrame, horizons: Sequence[int] = SURVIVAL_HORIZONS
) -> DataFrame:
    """Estimate the Kaplan-Meier probability of rental within each horizon, per model.

    Offers that disappear or remain unrented are right-censored at their last observation. Durations
    are whole seconds, capped just past the longest horizon to bound the rows in each model's curve.
    """
    cap_seconds = max(horizons) * utc.HOUR + 1
    observations = timeline.build_offer_series(
        offers.selectExpr(
            "*",
            "availability_state = 'available' AS is_available",
            "availability_state = 'rented' AS is_rented",
        ),
        is_available="max",
        is_rented="max",
        gpu_name="min",
    )
    durations = (
        observations.selectExpr(
            "*",
            "min(IF(is_available, ts, NULL)) OVER (PARTITION BY offer_id) AS listed_ts",
        )
        .filter("listed_ts IS NOT NULL")
        .withColumn("age", utc.seconds_between("listed_ts", "ts"))
        .groupBy("offer_id")
        .agg(
            *named_columns(
                gpu_name="min(gpu_name)",
                rented_at="min(IF(is_rented AND age > 0, age, NULL))",
                seen_for="max(age)",
            )
        )
    )
    at_risk_window = Window.partitionBy("gpu_name").orderBy(desc("seconds"))
    event_table = (
        durations.groupBy(
            "gpu_name",
            *named_columns(
                seconds=f"least(coalesce(rented_at, seen_for), {cap_seconds})"
            ),
        )
        .agg(*named_columns(leaving="count(*)", rentals="count(rented_at)"))
        .withColumn("waiting", F.sum("leaving").over(at_risk_window))
    )
    horizon_seconds = f"horizon_hours * {utc.HOUR}L"
    return (
        event_table.withColumn("horizon_hours", explode(lit(sorted(set(horizons)))))
        .groupBy("gpu_name", "horizon_hours")
        .agg(
            *named_columns(
                offers="sum(leaving)",
                at_risk=f"sum(IF(seconds >= {horizon_seconds}, leaving, 0))",
                rented_offers=f"sum(IF(seconds <= {horizon_seconds}, rentals, 0))",
                rented_share=1
                - product(
                    expr(f"IF(seconds <= {horizon_seconds}, 1 - rentals / waiting, 1D)")
                ),
            )
        )
    )


def state_spells(
    offers: DataFrame, poll_interval: int = POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Return each offer's state intervals, which are contiguous even across missing snapshots."""
    series = timeline.build_offer_series(
        offers.withColumn("state", timeline.state_code()),
        in_stretches=True,
        state="max",
    )
    return timeline.compute_runs(series, "offer_id", "state").select(
        "offer_id",
        "start_ts",
        *named_columns(
            end_ts=coalesce("next_start", utc.add_seconds("series_end", poll_interval)),
            state=timeline.state_name("state"),
            snapshots="snapshots",
            next_state=timeline.state_name("next_state"),
        ),
    )


def rental_waits(offers: DataFrame) -> DataFrame:
    """Return the wait time, asking price and rental duration per available-to-rented transition."""
    with_state = offers.withColumn("state", timeline.state_code())
    series = timeline.build_offer_series(
        with_state, in_stretches=True, state="max", dph_total_usd="min"
    )
    available_code, rented_code = map(timeline.STATES.index, ("available", "rented"))
    return (
        timeline.compute_runs(series, "offer_id", "state", recall=["dph_total_usd"])
        .filter(f"previous_state = {available_code} AND state = {rented_code}")
        .select(
            "offer_id",
            *named_columns(
                rented_ts="start_ts",
                available_ts="previous_start",
                rental_no="row_number() OVER (PARTITION BY offer_id ORDER BY start_ts)",
                wait_hours=utc.hours_between("previous_start", "start_ts"),
                asking_price="previous_dph_total_usd",
                rental_hours=utc.hours_between("start_ts", "next_start"),
            ),
        )
    )


def offer_churn(offers: DataFrame) -> DataFrame:
    """Count new, returning, delisted and permanently delisted offers per snapshot.

    Observations are pre-aggregated by current and previous timestamp, so only the counts, rather
    than individual offers, are joined to the snapshot calendar.
    """
    series = timeline.build_offer_series(offers, in_stretches=True)
    transition_counts = (
        timeline.with_previous(series, "offer_id", last_seen="ts")
        .groupBy("ts", "last_seen")
        .agg(*named_columns(offers="count(*)", finals="count_if(is_last)"))
    )
    snapshots = (
        timeline.snapshot_calendar(offers)
        .join(transition_counts.hint("shuffle_hash"), "ts", "left")
        .fillna(0, ["offers", "finals"])
        .groupBy("ts")
        .agg(
            *named_columns(
                listed="sum(offers)",
                new_offers="sum(IF(last_seen IS NULL, offers, 0))",
                stayed="sum(IF(last_seen = prev_ts, offers, 0))",
                finals="sum(finals)",
            )
        )
    )
    with_prev_counts = timeline.with_previous(
        timeline.with_time_bucket(snapshots), prev_listed="listed", prev_finals="finals"
    )
    return with_prev_counts.selectExpr(
        "ts",
        "listed",
        "new_offers",
        "listed - new_offers - stayed AS returned_offers",
        "coalesce(prev_listed, 0) - stayed AS vanished_offers",
        "coalesce(prev_finals, 0) AS gone_offers",
    )
