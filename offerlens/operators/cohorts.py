"""Supply, occupancy and price metrics for one cohort, computed in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators.filters import (
    filter_cohort,
    tier_condition,
    filter_time_window,
)


def cohort_lookup(
    offers: DataFrame,
    gpu_name: str,
    num_gpus: int,
    tier: str = "all",
    since: utc.Instant | None = None,
) -> DataFrame:
    """Return the tier's supply, occupancy, and minimum and clearing prices per cohort snapshot.

    Consecutive snapshots are determined across all tiers. Both the per-machine window and the final
    unpartitioned window process only one row per snapshot.
    """
    if gpu_name is None or num_gpus is None:
        raise ValueError("A lookup needs both the GPU name and the GPU count.")
    is_available, is_rented = (
        f"{tier_condition(tier)} AND availability_state = '{state}'"
        for state in ("available", "rented")
    )
    machine_snapshots = (
        filter_cohort(filter_time_window(offers, since), gpu_name, num_gpus)
        .withColumn("price", when(expr(is_available), market.price_per_gpu()))
        .groupBy("machine_id", "ts")
        .agg(
            *named_columns(
                asking=f"count_if({is_available})",
                rented=f"count_if({is_rented})",
                least="min(price)",
            ),
            *named_columns(priced="count(price)", total="sum(price)"),
        )
    )
    prev_observation = "lag(struct(ts, asking, priced, total)) OVER (PARTITION BY machine_id ORDER BY ts)"
    # Within a snapshot, only machines with the latest prior observation can match the previous one.
    steps = (
        machine_snapshots.withColumn("before", expr(prev_observation))
        .groupBy("ts", col("before.ts").alias("seen"))
        .agg(
            *named_columns(
                rented="sum(rented)", asking="sum(asking)", least="min(least)"
            ),
            *named_columns(
                **{
                    name: f"sum(nullif(rented, 0) * before.{name})"
                    for name in ("priced", "total")
                }
            ),
            *named_columns(matches="sum(rented * before.asking)"),
        )
        .groupBy("ts")
        .agg(
            *named_columns(
                rented_count="sum(rented)",
                available_count="sum(asking)",
                least="min(least)",
            ),
            *named_columns(
                step="max(struct(seen, matches, try_divide(total, priced) AS price))"
            ),
        )
        .select(
            "*",
            *named_columns(prev_ts="lag(ts) OVER (ORDER BY ts)", hour=utc.hour_start()),
        )
    )
    hourly_totals = (
        f"sum({count_col}) OVER (PARTITION BY hour)"
        for count_col in ("rented_count", "available_count")
    )
    return steps.select(
        "ts",
        "prev_ts",
        "rented_count",
        "available_count",
        *named_columns(
            occupancy=market.occupancy(),
            hour_occupancy=market.occupancy(*hourly_totals),
            min_price="least",
            matches="IF(step.seen = prev_ts, step.matches, 0)",
            avg_clearing_price="IF(step.seen = prev_ts, step.price, NULL)",
        ),
    )
