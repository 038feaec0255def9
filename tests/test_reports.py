"""Check the reports against hand-computed results for a small market dataset."""

from datetime import date

import pytest
from pytest import approx

from offerlens.operators import (
    clearing,
    latest,
    lifecycle,
    occupancy,
    pricing,
    utilization,
)
from tests.builders import at, make_df, offer, make_small_market, collect_tuples


@pytest.fixture(scope="module")
def market(spark):
    return make_df(spark, make_small_market())


def test_latest_report(market):
    assert collect_tuples(latest.sort_report(latest.latest_report(market))) == [
        (
            1,
            "K470",
            "1x",
            3,
            1,
            2,
            1,
            1,
            0,
            66.7,
            33.3,
            0.7,
            0.4,
            0.2668,
            2,
            1,
            37.5,
            25.0,
            8,
        ),
        (
            2,
            "T90",
            "8x",
            1,
            1,
            0,
            0,
            0,
            0,
            0.0,
            0.0,
            24.0,
            None,
            None,
            0,
            0,
            50.0,
            50.0,
            4,
        ),
        (
            3,
            None,
            "10x+",
            1,
            0,
            0,
            0,
            0,
            1,
            0.0,
            0.0,
            None,
            None,
            None,
            1,
            1,
            0.0,
            0.0,
            0,
        ),
    ]


@pytest.mark.parametrize(
    ("sort", "ranks"),
    [
        ("price_avail_avg", [2, 1, 3]),
        (" -price_avail_avg ", [2, 1, 3]),
        ("+price_avail_avg", [3, 1, 2]),
        ("+gpu_name", [3, 1, 2]),
        ("+offers_total", [2, 3, 1]),
        ("no_such_column", [1, 2, 3]),
        ("", [1, 2, 3]),
    ],
)
def test_sort_treats_null_as_lowest_and_breaks_ties_by_rank(market, sort, ranks):
    numbered_df = latest.number_report(latest.latest_report(market), sort)
    assert collect_tuples(numbered_df, "sort_position", "util_rank") == list(
        enumerate(ranks, 1)
    )


def test_segments_are_ranked_separately_but_share_history(market):
    segments_df = latest.latest_report_split(market, names="k4")
    assert sorted(
        collect_tuples(
            segments_df, "segment", "util_rank", "offers_total", "occupancy_samples"
        )
    ) == [
        ("not_verified", 1, 1, 8),
        ("verified", 1, 2, 8),
    ]


def test_filter_does_not_fall_back_to_older_snapshot(spark):
    offers_df = make_df(spark, [offer(0, 1, gpu_name="Old"), offer(6, 2)])
    assert latest.latest_report(offers_df, names="old").isEmpty()


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        ([1.0005], 1.001),
        ([0.1, 0.201], 0.151),
        ([-0.1, -0.201], -0.151),
        ([1e300, 3e300], 2e300),
    ],
)
def test_mean_prices_round_half_away_from_zero(spark, prices, mean):
    offers_df = make_df(spark, [offer(0, 1, price=price) for price in prices])
    assert collect_tuples(latest.latest_report(offers_df), "price_avail_avg") == [
        (mean,)
    ]


def test_occupancy_spans_gaps_and_requires_two_samples(market):
    assert collect_tuples(
        occupancy.top_occupancy(occupancy.offer_occupancy(market))
    ) == [
        (1, 10, "K470", 4, 0.4, 0.2, 0.2, 0.2, 0.0, 50.0, 50.0, 50.0, 0.0),
        (3, 30, "T90", 4, 0.4, 0.2, 0.2, 0.2, 0.0, 50.0, 50.0, 50.0, 0.0),
        (2, 20, "K470", 2, 0.4, 0.3, 0.1, 0.0, 0.0, 75.0, 25.0, 0.0, 0.0),
        (5, 50, "K470", 2, 0.2, 0.2, 0.0, 0.0, 0.0, 100.0, 0.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            {"since": "2026-05-01T00:03:00", "until": "2026-05-01T02:15:00+02:00"},
            (2, 0.15, 0.05),
        ),
        ({"since": "2026-05-01", "until": at(12)}, (3, 0.2, 0.0)),
        ({"poll_interval": 60}, (4, 0.4, 0.2)),
        ({"poll_interval": "soon"}, (4, 0.4, 0.2)),
        ({"poll_interval": "720"}, (4, 0.5, 0.3)),
        ({"min_samples": 4, "min_total_minutes": 24}, (4, 0.4, 0.2)),
    ],
)
def test_occupancy_window_and_poll_interval(market, arguments, expected):
    occupancy_df = occupancy.offer_occupancy(market, **arguments).filter("offer_id = 1")
    assert collect_tuples(
        occupancy_df, "samples", "total_hours", "assumed_rented_hours"
    ) == [expected]


def test_occupancy_rejects_empty_window_and_negative_limit(market):
    with pytest.raises(ValueError, match="must be after"):
        occupancy.offer_occupancy(
            market, since="2026-05-01", until="2026-05-01T00:00:00Z"
        )
    with pytest.raises(ValueError, match="negative"):
        occupancy.top_occupancy(occupancy.offer_occupancy(market), -1)


def test_device_occupancy_accepts_any_poll_interval(market):
    devices_df = occupancy.device_occupancy(market, poll_interval=36)
    assert collect_tuples(devices_df, "offer_id", "rented_pct", "total_hours") == [
        (3, 64.52, 0.31),
        (1, 35.48, 0.31),
        (2, 0.0, 0.31),
        (4, 0.0, 0.01),
        (5, 0.0, 0.11),
    ]


def test_dashboard_is_ordered_by_status_and_utilization(market):
    assert collect_tuples(latest.latest_utilization(market)) == [
        ("K470", "on-demand", "verified", 1, 1, 50.0, 0.6, 0.7),
        (None, "any", "verified", 0, 0, 0.0, None, None),
        ("T90", "any", "unverified", 0, 1, 0.0, None, 24.0),
        ("K470", "on-demand", "deverified", 0, 1, 0.0, None, 0.2),
    ]


def test_daily_rollup_interpolates_percentiles(market):
    [row] = collect_tuples(pricing.daily_rollup(market).filter("gpu_name = 'K470'"))
    assert row[:4] == (date(2026, 5, 1), "K470", "North", "on-demand")
    assert row[4:] == approx((2, 6, 25.0, 0.6, 0.45, 0.25, 0.7))


def test_weighted_utilization_accounts_for_fractional_gpus(market):
    weighted_df = utilization.gpu_weighted_utilization(market, ["gpu_name"]).filter(
        "gpu_name = 'K470'"
    )
    assert collect_tuples(weighted_df) == [
        ("K470", 2.0, 4.5, approx(2 / 6.5), approx(2 / 7))
    ]


@pytest.mark.parametrize(
    ("basis", "expected"),
    [("state", (4, 7, 4 / 11)), ("assumed", (5, 7, 5 / 13)), ("api", (4, 8, 4 / 13))],
)
def test_utilization_basis_is_consistent_across_reports(market, basis, expected):
    assert collect_tuples(utilization.state_occupancy(market, [], basis=basis)) == [
        expected
    ]
    rolling_df = utilization.rolling_utilization(market, ["reliability2"], basis=basis)
    assert collect_tuples(rolling_df.orderBy("ts"))[-1][2:5] == expected
    distribution_df = pricing.price_distribution(market, [], basis).orderBy(
        "availability_state"
    )
    assert collect_tuples(distribution_df, "row_count") == [
        (expected[1],),
        (expected[0],),
    ]


def test_history_filters_by_lookback_cohort_and_tier(market):
    history_df = utilization.utilization_history(market, 0, "K470", 1, tier="verified")
    assert collect_tuples(history_df) == [("K470", 1, at(18), 1, 1, 0.5)]


def test_market_snapshot_filters_by_cohort_tier_and_time(market):
    snapshot_df = pricing.market_snapshot(
        market, "T90", 8, "unverified", "2026-05-01T00:06:00Z"
    )
    assert collect_tuples(snapshot_df) == [
        ("unverified", "T90", 8, at(6), 3, 2.5, "available")
    ]


def test_time_to_rent_excludes_offers_first_seen_rented(market):
    assert collect_tuples(lifecycle.time_to_rent(market)) == [(1, at(0), at(12), 0.2)]


def test_clearing_price_uses_previous_price_per_gpu(market):
    clearing_rows = collect_tuples(
        clearing.clearing_prices(market), "machine_id", "ts", "clearing_price"
    )
    assert sorted(clearing_rows) == [(10, at(12), 0.5), (30, at(12), 2.5)]


def test_clearing_does_not_skip_snapshot_containing_only_other_tiers(spark):
    offers_df = make_df(
        spark, [offer(0, 1), offer(6, 2, verified=0), offer(12, 1, "rented")]
    )
    assert clearing.clearing_prices(offers_df, tier="verified").isEmpty()


def test_cross_tier_match_counts_only_toward_overall_total(spark):
    offers_df = make_df(spark, [offer(0, 1), offer(6, 1, "rented", deverified=1)])
    assert collect_tuples(
        clearing.clearing_prices_by_tier(offers_df), "host_tier", "matches"
    ) == [("all", 1)]


def test_pooled_host_matches_are_counted_without_materializing_pairs(spark):
    transition_df = make_df(spark, [offer(0, 1), offer(6, 1, "rented")])
    pooled_df = transition_df.selectExpr("*", "explode(sequence(1, 100000))")
    prices_df = clearing.clearing_prices_by_tier(pooled_df).filter("host_tier = 'all'")
    assert collect_tuples(prices_df, "matches", "median_price") == [(10**10, 1.0)]
