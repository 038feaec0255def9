"""Batch evaluation of consumer requests, each as of its `asked_at` timestamp.

Requests are never joined to individual offers. The history is pre-aggregated to one row per host
tier, cohort and snapshot, and each request looks up one such row, or the running totals at both
bounds of its window. Cost therefore scales with requests plus offers, regardless of lookback length.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators.clearing import match_clearings_by_tier
from offerlens.operators.filters import filter_cohort, latest_ts_literal
from offerlens.operators.joins import as_of_join, broadcast_if_small
from offerlens.operators.quantiles import summarize_distribution
from offerlens.operators.skew import salted_join
from offerlens.operators.utilization import tier_snapshot_counts
from offerlens.schema import COHORT, DEFAULT_LOOKBACK_HOURS, HOST_TIERS
from offerlens.session import materialize

_REQUEST_KEYS = ("host_tier", *COHORT)


def rejected_requests(requests: DataFrame, uses_lookback: bool) -> DataFrame:
    """Return the requests that fail validation, with a `reason` column."""
    return requests.withColumn("reason", _rejection_reason(uses_lookback)).filter(
        "reason IS NOT NULL"
    )


def request_market_snapshots(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return supply, occupancy and prices for each request's cohort from its as-of snapshot."""
    calendar = offers.select("ts").distinct()
    as_of_requests = materialize(
        as_of_join(
            _filter_valid_requests(requests, uses_lookback=False), calendar, "asked_at"
        )
    )
    keys = ["ts", *_REQUEST_KEYS]
    requested_offers = (
        offers.filter(market.is_on_market())
        .withColumn("host_tier", market.explode_tiers(market.own_tier()))
        .join(
            broadcast_if_small(as_of_requests.select(keys).distinct()),
            keys,
            "left_semi",
        )
        .withColumn("is_rented", expr("availability_state = 'rented'"))
        .withColumn("price", market.price_per_gpu())
    )
    state_stats = summarize_distribution(
        requested_offers,
        [*keys, "is_rented"],
        "IF(is_rented, NULL, price)",
        {"median_price": 0.5},
    )
    snapshot_stats = state_stats.groupBy(keys).agg(
        *named_columns(
            rented_count="sum(IF(is_rented, row_count, 0))",
            available_count="sum(IF(is_rented, 0, row_count))",
            min_price="min(min_value)",
            median_price="min(median_price)",
        )
    )
    return (
        salted_join(as_of_requests, snapshot_stats, keys, "left")
        .fillna(0, ["rented_count", "available_count"])
        .select(
            "request_id",
            *named_columns(snapshot_ts="ts"),
            "rented_count",
            "available_count",
            *named_columns(occupancy=market.occupancy()),
            "min_price",
            "median_price",
        )
    )


def request_utilization(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute occupancy for each request's cohort and tier over its lookback window."""
    snapshots = (
        tier_snapshot_counts(offers)
        .groupBy(*_REQUEST_KEYS, "ts")
        .agg(*market.summed_state_counts())
        .selectExpr("*", "1L AS snapshots", "ts AS prev_ts")
    )
    count_columns = ("snapshots", "rented_count", "available_count")
    totals = _compute_window_totals(requests, snapshots, count_columns)
    return totals.select(
        "request_id", *count_columns, *named_columns(occupancy=market.occupancy())
    )


def request_clearing_prices(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the count and mean price of matches fully within each request's window and tier."""
    interval_stats = materialize(
        match_clearings_by_tier(offers)
        .groupBy(*_REQUEST_KEYS, "prev_ts", "ts")
        .agg(
            *named_columns(
                matches="sum(matches)",
                priced="sum(IF(price IS NULL, 0, matches))",
                price_sum="sum(price * matches)",
            )
        )
    )
    totals = materialize(
        _compute_window_totals(requests, interval_stats, ["matches", "priced"])
    )
    return _with_range_sum(totals, interval_stats, "price_sum").selectExpr(
        "request_id", "matches", "try_divide(price_sum, priced) AS avg_clearing_price"
    )


def bid_backtest(
    requests: DataFrame, offers: DataFrame, patience_hours: int = 48
) -> DataFrame:
    """Backtest a bid at the last clearing price in each request's window.

    The bid is `filled` by the cheapest offer in the first later snapshot with a price at or below
    the bid. It is `expired` after `patience_hours`, or still `open` if the history ends earlier.
    """
    clearings = (
        match_clearings_by_tier(offers)
        .filter("price > 0 AND num_gpus > 0")
        .groupBy(*_REQUEST_KEYS, "prev_ts", "ts")
        .agg(*named_columns(price="min(price)"))
    )
    ttl_seconds = patience_hours * utc.HOUR
    bids = as_of_join(
        _filter_valid_requests(requests, uses_lookback=True),
        clearings,
        "asked_at",
        _REQUEST_KEYS,
    ).select(
        "request_id",
        "asked_at",
        *_REQUEST_KEYS,
        *named_columns(
            bid=when(col("prev_ts") >= _window_start(), col("price")),
            date=utc.to_utc_date("asked_at"),
            deadline=utc.add_seconds("asked_at", ttl_seconds),
        ),
    )
    fills = (
        "filter(outlook, o -> o.price <= bid AND o.ts > asked_at AND o.ts <= deadline)"
    )
    outcome = (
        when(isnull("bid"), "no_bid")
        .when(isnotnull("fill"), "filled")
        .when(latest_ts_literal(offers) < col("deadline"), "open")
        .otherwise("expired")
    )
    return (
        salted_join(
            materialize(bids),
            _collect_cheapest_offers(offers, ttl_seconds),
            [*_REQUEST_KEYS, "date"],
            "left",
        )
        .withColumn("fill", expr(f"get({fills}, 0)"))
        .select(
            "request_id",
            "bid",
            *named_columns(outcome=outcome, filled_ts="fill.ts"),
            *named_columns(offer_id="fill.offer_id", paid_price="fill.price"),
        )
    )


def _collect_cheapest_offers(offers: DataFrame, ttl_seconds: int) -> DataFrame:
    """Collect, per request key and `date`, each snapshot's cheapest offer open to that day's bids.

    The `outlook` array holds one entry per poll over a few days, regardless of market size.
    """
    first_date = date_sub(utc.to_utc_date(), math.ceil(ttl_seconds / utc.DAY))
    return (
        filter_cohort(offers)
        .filter(
            "availability_state = 'available' AND dph_total_usd > 0 AND num_gpus > 0"
        )
        .withColumn("price", market.price_per_gpu())
        .withColumn("host_tier", market.explode_tiers(market.own_tier()))
        .groupBy(*_REQUEST_KEYS, "ts")
        .agg(*named_columns(cheapest="min(struct(ts, price, offer_id))"))
        .withColumn("date", explode(sequence(first_date, utc.to_utc_date())))
        .groupBy(*_REQUEST_KEYS, "date")
        .agg(*named_columns(outlook="sort_array(collect_list(cheapest))"))
    )


def _window_start() -> Column:
    return utc.add_seconds("asked_at", f"-{utc.HOUR}L * lookback_hours")


def _rejection_reason(uses_lookback: bool) -> Column:
    reason = when(~col("host_tier").isin(*HOST_TIERS), "unknown_host_tier")
    return (
        reason.when(col("lookback_hours") < 1, "lookback_below_1")
        if uses_lookback
        else reason
    )


def _filter_valid_requests(requests: DataFrame, uses_lookback: bool) -> DataFrame:
    defaults = {"host_tier": "all", "lookback_hours": DEFAULT_LOOKBACK_HOURS}
    return requests.filter(isnull(_rejection_reason(uses_lookback))).fillna(defaults)


def _compute_window_totals(
    requests: DataFrame, intervals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the integer `measures` over the intervals contained in each request's window.

    An interval runs from `prev_ts` to `ts`, and intervals of the same key do not overlap. A window
    contains those that end by its end, minus those that start before its start. `first` and `last`
    give their 1-based index range within the key.
    """
    time_window = Window.partitionBy(*_REQUEST_KEYS).orderBy("ts")
    running_totals = intervals.select(
        *_REQUEST_KEYS,
        *named_columns(
            span_end="ts", ts="prev_ts", number=row_number().over(time_window)
        ),
        *measures,
        *(
            F.sum(measure).over(time_window).alias(f"running_{measure}")
            for measure in measures
        ),
    )
    bounds = (
        _filter_valid_requests(requests, uses_lookback=True)
        .withColumn("before_start", timestamp_micros(unix_micros(_window_start()) - 1))
        .selectExpr(
            "request_id",
            *_REQUEST_KEYS,
            "stack(2, false, before_start, true, asked_at) AS (is_end, edge)",
        )
    )
    # Match each bound to the last interval started by then. Exclude one that overruns the window end.
    matched_bounds = as_of_join(
        bounds, running_totals, "edge", _REQUEST_KEYS
    ).withColumn("unfinished", expr("is_end AND span_end > edge"))
    # If both bounds match the same interval, no interval started within the window.
    is_empty = "max(IF(is_end, ts, NULL)) <=> max(IF(is_end, NULL, ts))"

    def build_total_expr(measure: str) -> str:
        total_at_bound = f"running_{measure} - IF(unfinished, {measure}, 0)"
        return f"IF({is_empty}, 0, sum(IF(is_end, 1, -1) * ({total_at_bound})))"

    return matched_bounds.groupBy("request_id", *_REQUEST_KEYS).agg(
        *named_columns(**{name: build_total_expr(name) for name in measures}),
        *named_columns(
            first="1 + coalesce(max(IF(is_end, NULL, number)), 0)",
            last="coalesce(max(IF(is_end, number - int(unfinished), NULL)), 0)",
        ),
    )


def _with_range_sum(ranges: DataFrame, intervals: DataFrame, measure: str) -> DataFrame:
    """Add the sum of `measure` over each key's intervals `first` to `last`, without subtraction.

    Subtracting running sums would let one extreme price destroy precision in all later windows.
    Instead, build a disjoint sparse table: prefix and suffix sums within blocks of 1, 2, 4, ...
    intervals. At the highest bit where its endpoints differ, any range splits into a suffix of one
    block and a prefix of the next.
    """
    time_window = Window.partitionBy(*_REQUEST_KEYS).orderBy("ts")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_window = Window.partitionBy(
        *_REQUEST_KEYS, "level", expr("shiftright(number, level)")
    )
    block_sums = (
        intervals.select(
            "*",
            *named_columns(
                number=row_number().over(time_window), n=count("*").over(full_window)
            ),
        )
        .selectExpr("*", "explode(sequence(0, length(bin(n)) - 1)) AS level")
        .select(
            *_REQUEST_KEYS,
            "level",
            "number",
            F.sum(measure).over(block_window.orderBy("number")).alias("head"),
            F.sum(measure).over(block_window.orderBy(desc("number"))).alias("tail"),
        )
    )
    endpoints = ranges.selectExpr(
        "*",
        "length(bin(first ^ last)) - 1 AS level",
        "explode(array_distinct(array(first, last))) AS number",
    )
    return (
        salted_join(
            endpoints,
            block_sums,
            [*_REQUEST_KEYS, "level", "number"],
            "left",
            spread_by="request_id",
        )
        .groupBy(ranges.columns)
        .agg(
            expr("sum(IF(first > last, 0, IF(number = first, tail, head)))").alias(
                measure
            )
        )
    )
