"""Clearing prices: machines' asking prices in the snapshot before they were rented.

A match pairs an available row with a rented row of the same machine and cohort in the cohort's next
snapshot. A pooled host with m available and then n rented rows has m * n matches. To avoid this
join fan-out, the rented rows are counted first and the count is used as a weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators import skew
from offerlens.operators.filters import (
    host_tier,
    filter_cohort,
    filter_recent_cohort,
    tier_condition,
    filter_trailing_hours,
)
from offerlens.operators.joins import broadcast_if_small
from offerlens.operators.quantiles import summarize_distribution
from offerlens.schema import COHORT, DEFAULT_LOOKBACK_HOURS, EXCLUSIVE_TIERS
from offerlens.session import materialize

# Join keys that identify a machine's step from one snapshot to the next.
STEP_KEYS = ("machine_id", "prev_ts", *COHORT)


def snapshot_pairs(
    offers: DataFrame,
    gpu_name: str | None = None,
    num_gpus: int | None = None,
    since: utc.Instant | None = None,
) -> DataFrame:
    """Pair each snapshot of a cohort with its previous snapshot, regardless of state or tier."""
    return (
        filter_recent_cohort(offers, None, since, gpu_name, num_gpus)
        .select(*COHORT, "ts")
        .distinct()
        .selectExpr(
            "*", "lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts"
        )
        .withColumn("gap_seconds", utc.seconds_between("prev_ts", "ts"))
    )


def count_rented_by_step(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count `rented_rows` by `STEP_KEYS`, with the `ts` at which they were observed.

    `prev_ts` is joined on first so that the downstream join can reuse the aggregation's shuffle.
    """
    return (
        rows.filter("availability_state = 'rented'")
        .join(_build_snapshot_lookup(pairs), ["ts", *COHORT])
        .groupBy(*STEP_KEYS)
        .agg(*named_columns(ts="max(ts)", rented_rows="count(*)"))
    )


def summarize_asks(rows: DataFrame) -> DataFrame:
    """Aggregate the counts and per-GPU prices of available rows by `STEP_KEYS`."""
    return (
        _get_asks(rows)
        .groupBy(*STEP_KEYS)
        .agg(
            *named_columns(
                asking_rows="count(*)",
                priced_rows="count(price)",
                price_sum="sum(price)",
                min_price="min(price)",
            )
        )
    )


def clearing_prices(
    offers: DataFrame,
    lookback_hours: int | None = None,
    gpu_name: str | None = None,
    num_gpus: int | None = None,
    tier: str = "all",
    since: utc.Instant | None = None,
) -> DataFrame:
    """Return each matched available row with its price per GPU and match count.

    Both rows of a match must be in `tier`, but consecutive snapshots are determined across all
    tiers. A machine that is absent from a snapshot has no match across the gap.
    """
    rows = filter_recent_cohort(offers, lookback_hours, since, gpu_name, num_gpus)
    return _match_cleared_offers(
        host_tier(rows, tier), rows, rented_rows=tier_condition(tier)
    ).selectExpr(
        *COHORT,
        "machine_id",
        "offer_id",
        "prev_ts",
        "ts",
        "price AS clearing_price",
        "rented_rows AS matches",
    )


def clearing_events(offers: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Return the match count and minimum and mean per-GPU price for each matched machine and step.

    Pass `pairs` to reuse the offers' precomputed `snapshot_pairs`.
    """
    rows = filter_cohort(offers)
    pairs = snapshot_pairs(rows) if pairs is None else pairs
    steps = summarize_asks(rows).join(
        count_rented_by_step(rows, pairs).hint("merge"), list(STEP_KEYS)
    )
    return steps.selectExpr(
        *COHORT,
        "machine_id",
        "ts",
        "prev_ts",
        "asking_rows * rented_rows AS matches",
        "min_price",
        "try_divide(price_sum, priced_rows) AS avg_price",
    )


def match_clearings_by_tier(offers: DataFrame) -> DataFrame:
    """Return available rows with `price` and `matches`, once per `host_tier` they match in."""
    rows = filter_cohort(offers)
    tier_conditions = {f"{tier}_rows": tier_condition(tier) for tier in EXCLUSIVE_TIERS}
    tier_cases = " ".join(f"WHEN '{tier}' THEN {tier}_rows" for tier in EXCLUSIVE_TIERS)
    return (
        _match_cleared_offers(rows, rows, rented_rows="true", **tier_conditions)
        .withColumn("host_tier", market.explode_tiers(market.own_tier()))
        .withColumn(
            "matches", expr(f"CASE host_tier {tier_cases} ELSE rented_rows END")
        )
        .filter("matches > 0")
        .select("host_tier", *STEP_KEYS, "ts", "price", "matches")
    )


def clearing_prices_by_tier(
    offers: DataFrame, lookback_hours: int | None = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Summarise the distribution of recent clearing prices per host tier and cohort."""
    keys = ["host_tier", *COHORT]
    prices = materialize(
        match_clearings_by_tier(filter_trailing_hours(offers, lookback_hours))
        .groupBy(*keys, "machine_id", "price")
        .agg(*named_columns(matches="sum(matches)"))
    )
    machine_counts = prices.groupBy(*keys).agg(
        *named_columns(machines="count(DISTINCT machine_id)")
    )
    return (
        summarize_distribution(
            prices, keys, "price", {"median_price": 0.5}, weight="matches"
        )
        .join(machine_counts, keys)
        .selectExpr(
            *keys,
            "row_count AS matches",
            "machines",
            "min_value AS min_price",
            "mean_value AS avg_price",
            "median_price",
            "max_value AS max_price",
        )
    )


def clearing_vs_asking_daily(offers: DataFrame) -> DataFrame:
    """Compare the mean price of matches with that of all available rows, per cohort and day."""
    rows = filter_cohort(offers)
    rentals = count_rented_by_step(rows, snapshot_pairs(rows))
    steps = summarize_asks(rows).join(rentals.hint("merge"), list(STEP_KEYS), "left")
    return (
        steps.groupBy(*COHORT, utc.to_utc_date("prev_ts").alias("date"))
        .agg(
            *named_columns(
                asking_rows="sum(asking_rows)",
                cleared_rows="sum(IF(rented_rows IS NULL, 0, asking_rows))",
                matches="sum(asking_rows * coalesce(rented_rows, 0))",
                avg_asking_price="try_divide(sum(price_sum), sum(priced_rows))",
                avg_clearing_price="try_divide(sum(price_sum * rented_rows), "
                "sum(priced_rows * rented_rows))",
            )
        )
        .withColumn("price_ratio", try_divide("avg_clearing_price", "avg_asking_price"))
    )


def _build_snapshot_lookup(pairs: DataFrame) -> DataFrame:
    return broadcast_if_small(pairs.filter("prev_ts IS NOT NULL").drop("gap_seconds"))


def _match_cleared_offers(
    candidates: DataFrame, rows: DataFrame, **counts: str
) -> DataFrame:
    """Return available `candidates` whose machine has `rented_rows` in the next snapshot of `rows`.

    `counts` maps count column names to SQL conditions on those rented rows. Each table is scanned
    once: one aggregation of `rows` provides the counts, the snapshot lookup and a sample for
    detecting hot keys.
    """
    is_rented = "availability_state = 'rented'"
    is_sampled = (
        f"availability_state = 'available' AND rand(0) < {skew.SAMPLE_FRACTION}"
    )
    summary = materialize(
        rows.withColumn("is_sampled", expr(is_sampled))
        .groupBy(
            *COHORT,
            "ts",
            *named_columns(
                machine_id=f"IF({is_rented} OR is_sampled, machine_id, NULL)"
            ),
        )
        .agg(
            *named_columns(
                **{
                    name: f"count_if({is_rented} AND {condition})"
                    for name, condition in counts.items()
                }
            ),
            *named_columns(
                asking_rows=f"count_if(is_sampled) * {round(1 / skew.SAMPLE_FRACTION)}"
            ),
        )
    )
    sample = summary.filter("asking_rows > 0").withColumnRenamed("ts", "prev_ts")
    hot_keys = skew.find_hot_keys_from_counts(
        sample, skew.key_hash(STEP_KEYS), "asking_rows"
    )
    snapshot_lookup = _build_snapshot_lookup(snapshot_pairs(summary))
    rentals = summary.filter("rented_rows > 0").join(snapshot_lookup, ["ts", *COHORT])
    return skew.salted_join(_get_asks(candidates), rentals, STEP_KEYS, crowds=hot_keys)


def _get_asks(rows: DataFrame) -> DataFrame:
    """Return the available rows with their price per GPU and `ts` renamed to `prev_ts`."""
    available = rows.filter("availability_state = 'available'")
    return available.withColumnRenamed("ts", "prev_ts").withColumn(
        "price", market.price_per_gpu()
    )
