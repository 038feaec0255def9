"""Row-count-based utilisation metrics by hardware, region, price and time.

Occupancy is rented / (rented + available) rows, based on `availability_state`. Functions that
accept a `basis` also support the other definitions in `market.UTILIZATION_BASES`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide, unix_seconds

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators.filters import (
    host_tier,
    filter_cohort,
    filter_recent_cohort,
    filter_trailing_hours,
)
from offerlens.operators.ordering import rank_by_share
from offerlens.schema import COHORT, DEFAULT_LOOKBACK_HOURS, HOST_TIERS
from offerlens.session import materialize

BREAKDOWNS = {
    "gpu": ("gpu_name",),
    "region": ("geolocation",),
    "type": ("type",),
    "gpu_region_type": ("gpu_name", "geolocation", "type"),
    "market": (),
}


def state_occupancy(
    offers: DataFrame,
    by: Sequence[Column | str] = ("gpu_name",),
    tier: str = "all",
    basis: str = "state",
) -> DataFrame:
    """Compute `rented_count`, `available_count` and `occupancy` per group for one host tier."""
    grouped = host_tier(offers, tier).groupBy(*by)
    return grouped.agg(
        *market.state_counts(basis), *named_columns(occupancy=market.utilization(basis))
    )


def occupancy_breakdowns(offers: DataFrame) -> DataFrame:
    """Compute occupancy for all `BREAKDOWNS`, rolling up the finest grain to count rows once."""
    dimensions = BREAKDOWNS["gpu_region_type"]
    stack_args = ", ".join(
        f"'{name}', " + ", ".join(key if key in keys else "NULL" for key in dimensions)
        for name, keys in BREAKDOWNS.items()
    )
    counts = state_occupancy(offers, dimensions).selectExpr(
        f"stack({len(BREAKDOWNS)}, {stack_args}) AS (breakdown, {', '.join(dimensions)})",
        "rented_count",
        "available_count",
    )
    empty_market = offers.sparkSession.sql(
        "SELECT 'market' AS breakdown, 0L AS rented_count, 0L AS available_count"
    )
    return (
        counts.unionByName(empty_market, allowMissingColumns=True)
        .groupBy("breakdown", *dimensions)
        .agg(*market.summed_state_counts())
        .withColumn("occupancy", market.occupancy())
    )


def host_tier_summary(offers: DataFrame) -> DataFrame:
    """Summarise the size and occupancy of each of the four host tiers, including empty tiers."""
    listing_counts = (
        offers.groupBy(market.own_tier().alias("host_tier"), "offer_id", "machine_id")
        .agg(*named_columns(row_count="count(*)"), *market.state_counts())
        .withColumn("host_tier", market.explode_tiers(col("host_tier")))
    )
    empty_tiers = offers.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(HOST_TIERS))).alias("host_tier"),
        *named_columns(row_count="0L", rented_count="0L", available_count="0L"),
    )
    tier_counts = (
        listing_counts.unionByName(empty_tiers, allowMissingColumns=True)
        .groupBy("host_tier")
        .agg(
            *named_columns(
                row_count="sum(row_count)",
                offers="count(DISTINCT offer_id)",
                machines="count(DISTINCT machine_id)",
            ),
            *market.summed_state_counts(),
        )
    )
    return tier_counts.selectExpr(
        "host_tier",
        "row_count",
        "try_divide(row_count, max(row_count) OVER ()) AS row_share",
        "offers",
        "machines",
        "rented_count",
        "available_count",
    ).withColumn("occupancy", market.occupancy())


def gpu_weighted_utilization(
    offers: DataFrame, by: Sequence[str] = ("gpu_name", "type"), basis: str = "state"
) -> DataFrame:
    """Compute both GPU-weighted and unweighted occupancy per group."""
    rented_condition, available_condition, _ = market.get_utilization_basis(basis)
    weighted_offers = offers.withColumn("gpus", market.gpu_weight())
    return weighted_offers.groupBy(*by).agg(
        *named_columns(
            rented_gpus=f"sum(IF({rented_condition}, gpus, 0D))",
            available_gpus=f"sum(IF({available_condition}, gpus, 0D))",
            weighted_occupancy=market.utilization(basis, weight="gpus"),
            offer_occupancy=market.utilization(basis),
        )
    )


def utilization_by_band(
    offers: DataFrame,
    value: Column,
    edges: Sequence[float],
    by: Sequence[str] = ("band",),
    basis: str = "state",
) -> DataFrame:
    """Bucket `value` and return each band's bounds and occupancy. `by` must include 'band'."""
    banded_offers = offers.withColumn("band", market.band(value, edges))
    return state_occupancy(banded_offers, by, basis=basis).select(
        *by, *market.band_bounds(edges), "rented_count", "available_count", "occupancy"
    )


def utilization_by_vram_band(
    offers: DataFrame, edges: Sequence[float] = market.MEMORY_BAND_EDGES
) -> DataFrame:
    """Compute occupancy per VRAM band and rental type. Uses VRAM as stored (total or per GPU)."""
    return utilization_by_band(offers, col("gpu_total_ram_gb"), edges, ["band", "type"])


def utilization_by_price_band(
    offers: DataFrame, edges: Sequence[float] = market.PRICE_BAND_EDGES
) -> DataFrame:
    """Compute occupancy by GPU model and price-per-GPU band."""
    return utilization_by_band(
        offers, market.price_per_gpu(), edges, ["gpu_name", "band"]
    )


def utilization_history(
    offers: DataFrame,
    lookback_hours: int | None = DEFAULT_LOOKBACK_HOURS,
    gpu_name: str | None = None,
    num_gpus: int | None = None,
    tier: str = "all",
    since: utc.Instant | None = None,
) -> DataFrame:
    """Compute occupancy per cohort and snapshot.

    The time range starts at `since`, or `lookback_hours` before the latest snapshot.
    """
    recent_offers = filter_recent_cohort(
        offers, lookback_hours, since, gpu_name, num_gpus
    )
    return state_occupancy(recent_offers, [*COHORT, "ts"], tier)


def tier_snapshot_counts(offers: DataFrame) -> DataFrame:
    """Count states per `host_tier`, cohort and `ts`. Callers must sum the partial 'all' counts.

    The few rows per snapshot are repartitioned by cohort so downstream steps need no shuffle.
    """
    return (
        filter_cohort(offers)
        .groupBy(market.own_tier().alias("host_tier"), *COHORT, "ts")
        .agg(*market.state_counts())
        .repartition(*COHORT)
        .withColumn("host_tier", market.explode_tiers(col("host_tier")))
    )


def hourly_utilization(
    offers: DataFrame,
    lookback_hours: int | None = DEFAULT_LOOKBACK_HOURS,
    gpu_name: str | None = None,
    num_gpus: int | None = None,
    tier: str | None = None,
    since: utc.Instant | None = None,
) -> DataFrame:
    """Compute occupancy per host tier, cohort and calendar hour as a ratio of hourly sums.

    Includes all four tiers if `tier` is not set.
    """
    recent_offers = filter_recent_cohort(
        offers, lookback_hours, since, gpu_name, num_gpus
    )
    return (
        tier_snapshot_counts(host_tier(recent_offers, tier or "all"))
        .filter(col("host_tier") == tier if tier else lit(True))
        .groupBy("host_tier", *COHORT, utc.hour_start().alias("hour_start"))
        .agg(
            *named_columns(snapshots="count(DISTINCT ts)"),
            *market.summed_state_counts(),
        )
        .withColumn("occupancy", market.occupancy())
    )


def rolling_utilization(
    offers: DataFrame,
    by: Sequence[str] = ("gpu_name", "geolocation"),
    lookback_hours: int = 24,
    basis: str = "state",
) -> DataFrame:
    """Compute rolling occupancy and mean price at each snapshot, with inclusive window bounds.

    Rows are pre-aggregated per snapshot, so each window partition has one row per poll.
    """
    measures = ("rented_count", "available_count", "counted", "priced", "price_sum")
    snapshot_totals = offers.groupBy(*by, "ts").agg(
        *market.state_counts(basis),
        *named_columns(
            counted=f"count_if({market.get_utilization_basis(basis).counted})",
            priced="count(dph_total_usd)",
            price_sum="sum(dph_total_usd)",
        ),
    )
    lookback_window = (
        Window.partitionBy(*by)
        .orderBy("second")
        .rangeBetween(-lookback_hours * utc.HOUR, 0)
    )
    return (
        snapshot_totals.withColumn("second", unix_seconds("ts"))
        .withColumns(
            {measure: F.sum(measure).over(lookback_window) for measure in measures}
        )
        .select(
            *by,
            "ts",
            "rented_count",
            "available_count",
            *named_columns(
                occupancy="try_divide(rented_count, counted)",
                avg_price="try_divide(price_sum, priced)",
            ),
        )
    )


def utilization_basis_comparison(offers: DataFrame) -> DataFrame:
    """Compare the three utilisation definitions per day and GPU model, with mismatch counts."""
    return offers.groupBy(utc.to_utc_date().alias("date"), "gpu_name").agg(
        *named_columns(
            row_count="count(*)",
            util_assumed=market.utilization("assumed"),
            util_api=market.utilization("api"),
            util_state=market.utilization("state"),
            assumed_not_rented="count_if(rentable = 0 AND NOT availability_state <=> 'rented')",
            rented_not_flagged="count_if(availability_state = 'rented' AND NOT rented <=> 1)",
        )
    )


def market_appeal_ranking(
    offers: DataFrame,
    lookback_hours: int | None = DEFAULT_LOOKBACK_HOURS,
    edges: Sequence[float] = market.PRICE_BAND_EDGES,
    min_rows: int = 100,
) -> DataFrame:
    """Rank (GPU model, region, price band) groups by occupancy, overall and within each model.

    Groups with fewer than `min_rows` rented or available rows are excluded as too noisy. Each
    model's window partition has one row per region and band.
    """
    price_band = market.band(market.price_per_gpu(), edges).alias("band")
    group_occupancy = state_occupancy(
        filter_trailing_hours(offers, lookback_hours),
        ["gpu_name", "geolocation", price_band],
    ).filter(f"rented_count + available_count >= {max(min_rows, 1)}")
    return rank_by_share(
        materialize(group_occupancy), "occupancy", "appeal_rank"
    ).selectExpr(
        "*",
        "bigint(rank() OVER (PARTITION BY gpu_name ORDER BY occupancy DESC)) AS rank_in_model",
    )


def hour_of_week_demand(offers: DataFrame) -> DataFrame:
    """Compute occupancy per GPU model, weekday and hour, and its ratio to the model overall."""
    time_columns = named_columns(weekday=utc.weekday(), hour_of_day=utc.hour_of_day())
    overall_occupancy = market.occupancy(
        "sum(rented_count) OVER (PARTITION BY gpu_name)",
        "sum(available_count) OVER (PARTITION BY gpu_name)",
    )
    return state_occupancy(offers, ["gpu_name", *time_columns]).withColumn(
        "demand_index", try_divide("occupancy", overall_occupancy)
    )
