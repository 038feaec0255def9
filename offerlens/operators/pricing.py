"""Asking price analytics: current prices, distributions, changes and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    expr,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.functions.numbers import percent
from offerlens.operators import filters, timeline
from offerlens.operators.joins import broadcast_if_small
from offerlens.operators.quantiles import summarize_distribution
from offerlens.operators.utilization import state_occupancy
from offerlens.schema import COHORT, DEFAULT_LOOKBACK_HOURS

_DECILES_AND_MEDIAN = {"p10_price": 0.1, "median_price": 0.5, "p90_price": 0.9}


def market_snapshot(
    offers: DataFrame,
    gpu_name: str | None = None,
    num_gpus: int | None = None,
    tier: str | None = None,
    ts: utc.Instant | None = None,
) -> DataFrame:
    """Return the price per GPU and state of every offer in one snapshot, by default the latest.

    Without filters, all cohorts are included and each offer appears under every tier it belongs to.
    """
    snapshot = filters.filter_cohort(
        filters.get_snapshot(offers, ts), gpu_name, num_gpus
    )
    if tier is None:
        snapshot = snapshot.withColumn(
            "host_tier", market.explode_tiers(market.own_tier())
        )
    else:
        snapshot = filters.host_tier(snapshot, tier).withColumn("host_tier", lit(tier))
    price = market.price_per_gpu().alias("price_per_gpu")
    return snapshot.select(
        "host_tier", *COHORT, "ts", "offer_id", price, "availability_state"
    )


def cheapest_available_offers(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each cohort's `top_n` cheapest available whole-GPU offers in the latest snapshot."""
    candidates = (
        _filter_biddable(filters.latest_snapshot(offers))
        .groupBy(*COHORT, "offer_id")
        .agg(*named_columns(best="min(struct(dph_total_usd, machine_id))"))
        .select(*COHORT, "offer_id", "best.*")
    )
    # Count separately from the ranking so Spark can apply the per-cohort limit before the shuffle.
    cohort_counts = candidates.groupBy(*COHORT).agg(
        *named_columns(cohort_offers="count(*)")
    )
    price_window = Window.partitionBy(*COHORT).orderBy("dph_total_usd", "offer_id")
    price = market.price_per_gpu().alias("price_per_gpu")
    return (
        candidates.withColumn("price_rank", row_number().over(price_window))
        .filter(col("price_rank") <= top_n)
        .join(cohort_counts, list(COHORT))
        .select(*COHORT, "price_rank", "offer_id", "machine_id", price, "cohort_offers")
    )


def bid_guide(
    offers: DataFrame,
    lookback_hours: int | None = DEFAULT_LOOKBACK_HOURS,
    success_percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute the lowest per-GPU bid for a whole-GPU offer, per cohort and target success rate.

    For example, `bid_90` would have succeeded in 90% of recent snapshots. It is null if the cohort
    was sold out too often for any bid to reach that rate.
    """
    recent_offers = filters.filter_trailing_hours(offers, lookback_hours)
    bid_exprs = {
        f"bid_{target_pct}": f"min(IF(100 * successes >= {target_pct} * snapshots, price, NULL))"
        for target_pct in map(int, success_percents)
    }
    return (
        _filter_biddable(recent_offers)
        .groupBy(*COHORT, "ts")
        .agg(F.min(market.price_per_gpu()).alias("price"))
        .withColumn(
            "successes", count("*").over(Window.partitionBy(*COHORT).orderBy("price"))
        )
        .withColumn("snapshots", recent_offers.agg(count_distinct("ts")).scalar())
        .groupBy(*COHORT)
        .agg(
            *named_columns(
                snapshots="max(snapshots)", supplied_snapshots="count(*)", **bid_exprs
            )
        )
    )


def price_distribution(
    offers: DataFrame, by: Sequence[str] = ("gpu_name",), basis: str = "state"
) -> DataFrame:
    """Compute the mean and exact percentiles of total offer price for rented and available rows."""
    keys = [*by, "availability_state"]
    is_rented, is_available, _ = market.get_utilization_basis(basis)
    state = expr(f"IF({is_rented}, 'rented', 'available')")
    on_market = offers.filter(f"{is_rented} OR {is_available}").withColumn(
        "availability_state", state
    )
    return summarize_distribution(
        on_market, keys, "dph_total_usd", _DECILES_AND_MEDIAN
    ).selectExpr(
        *keys,
        "row_count",
        "value_count AS priced_rows",
        "mean_value AS avg_price",
        *_DECILES_AND_MEDIAN,
    )


def daily_rollup(offers: DataFrame) -> DataFrame:
    """Compute flag-based utilization and exact price percentiles per day, model, region and type."""
    keys = ["date", "gpu_name", "geolocation", "type"]
    enriched = offers.withColumns(
        {"date": utc.to_utc_date(), "type": market.rental_type()}
    )
    rented_offers = "sum(IF(rented = 1, row_count, 0))"
    return (
        summarize_distribution(
            enriched, [*keys, "rented"], "dph_total_usd", _DECILES_AND_MEDIAN
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                rented_offers=rented_offers,
                available_offers="sum(IF(rented = 0, row_count, 0))",
                utilization_pct=percent(rented_offers, "sum(row_count)", 2),
                median_price_rented="max(IF(rented = 1, median_price, NULL))",
                median_price_avail="max(IF(rented = 0, median_price, NULL))",
                p10_price_avail="max(IF(rented = 0, p10_price, NULL))",
                p90_price_avail="max(IF(rented = 0, p90_price, NULL))",
            )
        )
    )


def rental_type_comparison(offers: DataFrame) -> DataFrame:
    """Compare occupancy and median price per GPU of on-demand and interruptible whole-GPU offers."""
    rental_types = {"on_demand": "on-demand", "interruptible": "interruptible"}
    eligible_offers = offers.filter(
        market.is_whole_gpu()
        & market.is_on_market()
        & col("type").isin(*rental_types.values())
    ).select("*", *named_columns(date=utc.to_utc_date(), price=market.price_per_gpu()))
    keys = ["date", "gpu_name", "type"]
    medians = summarize_distribution(eligible_offers, keys, "price", {"median": 0.5})
    type_stats = medians.unionByName(
        state_occupancy(eligible_offers, keys), allowMissingColumns=True
    )
    measures = {"rows": "row_count", "occupancy": "occupancy", "price": "median"}
    pivot_exprs = {
        f"{prefix}_{suffix}": f"max(IF(type = '{rental_type}', {measure}, NULL))"
        for suffix, measure in measures.items()
        for prefix, rental_type in rental_types.items()
    }
    return (
        type_stats.groupBy("date", "gpu_name")
        .agg(*named_columns(**pivot_exprs))
        .fillna(0, ["on_demand_rows", "interruptible_rows"])
        .withColumn("price_ratio", try_divide("interruptible_price", "on_demand_price"))
    )


def offer_price_changes(offers: DataFrame) -> DataFrame:
    """Return each offer's price changes, based on its lowest positive price in each snapshot."""
    priced_offers = offers.filter("dph_total_usd > 0").withColumnRenamed(
        "dph_total_usd", "price"
    )
    price_series = timeline.build_offer_series(
        priced_offers, in_stretches=True, price="min"
    )
    return (
        timeline.compute_runs(price_series, "offer_id", "price")
        .filter("previous_ts IS NOT NULL")
        .select(
            "offer_id",
            *named_columns(
                ts="start_ts",
                prev_ts="previous_ts",
                old_price="previous_price",
                new_price="price",
                price_ratio="price / previous_price",
                held_hours=utc.hours_between("previous_start", "start_ts"),
            ),
        )
    )


def daily_price_index(offers: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index (base 100) per model from offers matched across days."""
    offer_window = "OVER (PARTITION BY offer_id, gpu_name ORDER BY date)"
    log_changes = (
        offers.filter("offer_id <> 0 AND gpu_name IS NOT NULL AND dph_total_usd > 0")
        .groupBy("offer_id", "gpu_name", utc.to_utc_date().alias("date"))
        .agg(*named_columns(log_price="ln(avg(dph_total_usd))"))
        .selectExpr(
            "gpu_name",
            "date",
            f"lag(date) {offer_window} AS last_priced",
            f"log_price - lag(log_price) {offer_window} AS log_change",
        )
        .groupBy("gpu_name", "date", "last_priced")
        .agg(*named_columns(offers="count(*)", log_change="sum(log_change)"))
    )
    model_window = Window.partitionBy("gpu_name").orderBy(unix_date("date"))
    base_date = F.max("date").over(
        model_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    daily_factors = (
        log_changes.withColumn("is_matched", col("last_priced") == base_date)
        .groupBy("gpu_name", "date")
        .agg(
            *named_columns(
                offers="sum(offers)",
                matched_offers="sum(IF(is_matched, offers, 0))",
                log_change="sum(IF(is_matched, log_change, 0D))",
            )
        )
        .withColumn("log_factor", expr("log_change / greatest(matched_offers, 1)"))
    )
    price_index = 100 * exp(F.sum("log_factor").over(model_window))
    return daily_factors.select(
        "gpu_name",
        "date",
        "offers",
        "matched_offers",
        *named_columns(day_factor="exp(log_factor)", price_index=price_index),
    )


def price_outliers(offers: DataFrame, factor: float = 4) -> DataFrame:
    """Find offers priced above `factor` times, or below 1/`factor` of, their model's daily median."""
    priced_offers = offers.filter(
        "gpu_name IS NOT NULL AND dph_total_usd > 0 AND num_gpus > 0 AND coalesce(gpu_frac, 1) > 0"
    ).select(
        "gpu_name",
        "offer_id",
        "ts",
        *named_columns(
            date=utc.to_utc_date(),
            unit_price=col("dph_total_usd") / market.gpu_weight(),
        ),
    )
    keys = ["date", "gpu_name"]
    medians = summarize_distribution(
        priced_offers, keys, "unit_price", {"median_price": 0.5}
    )
    direction = expr(
        f"CASE WHEN unit_price > median_price * {float(factor)}D THEN 'high' "
        f"WHEN unit_price < median_price / {float(factor)}D THEN 'low' END"
    )
    return (
        priced_offers.join(
            broadcast_if_small(medians.select(*keys, "median_price")), keys
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
        .groupBy(*keys, "offer_id", "direction")
        .agg(
            *named_columns(
                outlier_rows="count(*)",
                first_ts="min(ts)",
                extreme_price="IF(direction = 'high', max(unit_price), min(unit_price))",
                median_price="max(median_price)",
            )
        )
    )


def _filter_biddable(offers: DataFrame) -> DataFrame:
    """Filter to available whole-GPU offers that have an id, a cohort and a positive price."""
    return (
        filters.filter_cohort(offers)
        .filter(market.is_whole_gpu())
        .filter("availability_state = 'available' AND offer_id <> 0")
        .filter("num_gpus > 0 AND dph_total_usd > 0")
    )
