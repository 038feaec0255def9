"""Tests on small market datasets with hand-calculated expected results."""

import math

from pytest import approx

from offerlens.models import prices
from offerlens.operators import (
    catalog,
    clearing,
    latest,
    lifecycle,
    occupancy,
    pricing,
    quality,
    requests,
    utilization,
)
from offerlens.schema import PAYLOAD_SCHEMA, REQUEST_SCHEMA
from tests.builders import at, make_df, offer, make_small_market, collect_tuples

HOUR = 60
DAY = 24 * HOUR


def day(offset):
    return at(offset * DAY).date()


def assert_rows(df, expected):
    """Assert that the rows match in any order, comparing floats approximately."""
    actual = collect_tuples(df)
    assert len(actual) == len(expected), actual
    for row in expected:
        assert tuple(approx(v) if isinstance(v, float) else v for v in row) in actual


def test_survival_censors_offers_delisted_before_rental(spark):
    end_events = [
        offer(HOUR, 1, "rented"),
        offer(2 * HOUR, 2),
        offer(3 * HOUR, 3, "rented"),
    ]
    rows = [
        *(offer(0, n) for n in range(5)),
        *end_events,
        offer(5 * HOUR, 4),
        offer(0, 9, "rented"),
    ]
    assert_rows(
        lifecycle.time_to_rent_survival(make_df(spark, rows)).filter(
            "horizon_hours <= 8"
        ),
        [
            ("K470", 1, 4, 4, 1, 1 / 4),
            ("K470", 2, 4, 3, 1, 1 / 4),
            ("K470", 4, 4, 1, 2, 1 - 3 / 4 * 1 / 2),
            ("K470", 8, 4, 0, 2, 1 - 3 / 4 * 1 / 2),
        ],
    )


def test_price_index_compares_matched_offers_across_date_gap(spark):
    rows = [
        offer(0, 1, price=1.0),
        offer(6, 1, price=3.0),
        offer(0, 2),
        offer(0, 3, price=50.0),
    ]
    rows += [
        offer(2 * DAY, 1, price=4.0),
        offer(2 * DAY, 2, price=8.0),
        offer(3 * DAY, 3),
    ]
    assert_rows(
        pricing.daily_price_index(make_df(spark, rows)).drop("gpu_name"),
        [
            (day(0), 3, 0, 1.0, 100.0),
            (day(2), 2, 2, 4.0, 400.0),
            (day(3), 1, 0, 1.0, 400.0),
        ],
    )


def test_gpu_hours_split_at_midnight_including_days_without_polls(spark):
    half_gpu_fields = {"num_gpus": 4, "gpu_frac": 0.5}
    rows = [
        offer(22 * HOUR, 1, "rented", 3.0, **half_gpu_fields),
        offer(2 * DAY + 24, 1, **half_gpu_fields),
    ]
    assert_rows(
        occupancy.daily_gpu_hours(make_df(spark, rows)).drop("gpu_name"),
        [
            (day(0), 2.0, 4.0, 0.0, 6.0, 1.0),
            (day(1), 24.0, 48.0, 0.0, 72.0, 1.0),
            (day(2), 0.5, 0.8, 0.2, 1.2, 0.8),
        ],
    )


def test_churn_distinguishes_returning_from_permanently_delisted_offers(spark):
    ids_by_minute = {0: [1, 2, 3, 3], 6: [1, 4, 0], 12: [2, 4], 18: [0]}
    rows = [offer(minutes, n) for minutes, ids in ids_by_minute.items() for n in ids]
    assert_rows(
        lifecycle.offer_churn(make_df(spark, rows)),
        [
            (at(0), 3, 3, 0, 0, 0),
            (at(6), 2, 1, 0, 2, 1),
            (at(12), 2, 0, 1, 1, 1),
            (at(18), 0, 0, 0, 2, 2),
        ],
    )


def test_state_spells_and_rental_waits_for_offer_rented_twice(spark):
    rows = [
        offer(0, 1),
        offer(30, 1, price=0.8),
        offer(HOUR, 1),
        offer(HOUR, 1, "rented"),
    ]
    offers = make_df(
        spark, [*rows, offer(3 * HOUR, 1, price=None), offer(6 * HOUR, 1, "rented")]
    )
    assert_rows(
        lifecycle.state_spells(offers).drop("offer_id"),
        [
            (at(0), at(HOUR), "available", 2, "rented"),
            (at(HOUR), at(3 * HOUR), "rented", 1, "available"),
            (at(3 * HOUR), at(6 * HOUR), "available", 1, "rented"),
            (at(6 * HOUR), at(6 * HOUR + 6), "rented", 1, None),
        ],
    )
    assert_rows(
        lifecycle.rental_waits(offers).drop("offer_id"),
        [
            (at(HOUR), at(0), 1, 1.0, 0.8, 2.0),
            (at(6 * HOUR), at(3 * HOUR), 2, 3.0, None, None),
        ],
    )


def test_time_to_rent_by_model_accounts_for_every_offer(spark):
    wait_hours = {2: 0, 3: 2, 4: 48, 5: 49}
    rows = [offer(hours * HOUR, n, "rented") for n, hours in wait_hours.items()]
    result = lifecycle.time_to_rent_by_model(
        make_df(spark, rows + [offer(0, n) for n in (1, *wait_hours)])
    )
    assert_rows(result, [("K470", 5, 1, 1, 2, 1, 25.0, 25.0, 2 + 0.9 * 46)])


def test_collector_gaps_reports_only_intervals_over_one_hour(spark):
    ids_by_minute = {0: [1], 60: [0, 1, 1, 2], 121: [0, 1, 3]}
    rows = [offer(minutes, n) for minutes, ids in ids_by_minute.items() for n in ids]
    assert_rows(
        quality.collector_gaps(make_df(spark, rows)), [(at(60), at(121), 3660, 4, 3, 1)]
    )


def test_quality_audit_counts_violations_per_rule(spark):
    invalid_fields = {
        "gpu_name": "",
        "num_gpus": 0,
        "reliability2": 1.5,
        "deverified": 1,
        "rented": None,
    }
    rows = [offer(0, 0, "rented", 0.0, **invalid_fields)] * 2
    rows += [
        offer(0, 1, None, verified=None),
        offer(0, 2, gpu_name=" ", reliability2=None),
    ]
    rules_violated_twice = (
        "no_offer_id no_machine_id no_gpu_name bad_gpu_count bad_price bad_reliability"
    )
    counts = dict.fromkeys(
        [*rules_violated_twice.split(), "both_tiers", "rented_not_flagged"], 2
    )
    counts |= dict.fromkeys(["no_tier", "bad_state", "repeated_key"], 1)
    audit = quality.offer_quality_audit(make_df(spark, rows))
    assert_rows(audit, [(day(0), rule, count, 4) for rule, count in counts.items()])


def test_field_profile_counts_top_level_keys_of_json_objects(spark):
    json_strings = [
        '{"id": 1, "host": {"id": 2}}',
        '{"id": "1"}',
        '{"id": 2.5, "ID": null}',
        "{}",
        "[]",
    ]
    payloads = make_df(
        spark,
        [(n, at(n), None, text) for n, text in enumerate(json_strings)],
        PAYLOAD_SCHEMA,
    )
    assert_rows(
        quality.payload_field_profile(payloads),
        [
            ("id", "number", 2, 0.5, at(0), at(2)),
            ("id", "string", 1, 0.25, at(1), at(1)),
            ("ID", "null", 1, 0.25, at(2), at(2)),
            ("host", "object", 1, 0.25, at(0), at(0)),
        ],
    )


def test_small_market_utilization_and_earnings(spark):
    offers = make_df(spark, make_small_market())
    assert_rows(
        latest.whole_gpu_utilization(offers),
        [("K470", 50.0), ("T90", 0.0), (None, 0.0)],
    )
    assert_rows(
        utilization.hourly_utilization(offers).drop("num_gpus", "hour_start"),
        [
            ("all", "K470", 4, 2, 5, 2 / 7),
            ("verified", "K470", 4, 2, 4, 1 / 3),
            ("deverified", "K470", 2, 0, 1, 0.0),
            ("all", "T90", 4, 2, 2, 0.5),
            ("unverified", "T90", 4, 2, 2, 0.5),
        ],
    )
    assert_rows(
        occupancy.machine_earnings(offers).filter("machine_id <= 30"),
        [
            (10, 1, 0.4, 0.2, 0.12, 0.4, 0.3),
            (20, 1, 0.4, 0.0, 0.0, 0.4, 0.0),
            (30, 1, 0.4, 0.2, 4.0, 3.2, 1.25),
        ],
    )
    assert_rows(
        utilization.utilization_basis_comparison(offers).drop("date"),
        [
            ("K470", 8, 3 / 8, 2 / 8, 2 / 7, 1, 0),
            ("T90", 4, 0.5, 0.5, 0.5, 0, 0),
            (None, 1, 0.0, 0.0, None, 0, 0),
        ],
    )


def test_band_lower_bound_is_inclusive(spark):
    offer_specs = [
        ("rented", 24.0, 1.0),
        ("available", 47.9, 1.9),
        ("rented", 384.0, 0.1),
    ]
    rows = [
        offer(0, 1, s, p, gpu_total_ram_gb=ram, num_gpus=2) for s, ram, p in offer_specs
    ]
    offers = make_df(
        spark, [*rows, offer(0, 2, "unavailable", gpu_total_ram_gb=None, num_gpus=0)]
    )
    null_band_row = (None, None, None, 0, 0, None)
    assert_rows(
        utilization.utilization_by_vram_band(offers).drop("type"),
        [(3, 24.0, 48.0, 1, 1, 0.5), (7, 384.0, None, 1, 0, 1.0), null_band_row],
    )
    assert_rows(
        utilization.utilization_by_price_band(offers).drop("gpu_name"),
        [(3, 0.5, 1.0, 1, 1, 0.5), (0, None, 0.1, 1, 0, 1.0), null_band_row],
    )


def test_snapshot_pairs_finds_previous_snapshot_within_cohort(spark):
    rows = [
        offer(0, 1),
        offer(6, 2, num_gpus=2),
        offer(9, 3, num_gpus=None),
        offer(12, 1, None),
    ]
    assert_rows(
        clearing.snapshot_pairs(make_df(spark, rows)).drop("gpu_name"),
        [(1, at(0), None, None), (1, at(12), at(0), 720), (2, at(6), None, None)],
    )


def test_daily_ranks_use_last_snapshot_of_each_day(spark):
    rows = [offer(0, 1, "rented"), offer(6, 1), offer(6, 2, "rented", num_gpus=11)]
    rows += [offer(DAY, 1, "rented"), offer(DAY, 3), offer(DAY, 4), offer(3 * DAY, 1)]
    assert_rows(
        latest.daily_rank_history(make_df(spark, rows)).drop("date", "gpu_name"),
        [
            ("10x+", at(6), 1, 0, 1, 100.0, 1, None),
            ("1x", at(6), 1, 1, 0, 0.0, 2, None),
            ("1x", at(DAY), 3, 2, 1, 33.3, 1, 2),
            ("1x", at(3 * DAY), 1, 1, 0, 0.0, 1, None),
        ],
    )


def test_appeal_ranking_requires_100_rows_and_ranks_ties_equally(spark):
    counts = {
        ("A", "x"): (80, 20),
        ("A", "y"): (10, 90),
        ("B", "x"): (160, 40),
        ("B", "y"): (99, 0),
    }
    rows = [
        offer(0, 1, state, gpu_name=model, geolocation=region)
        for (model, region), (rented, available) in counts.items()
        for state in ["rented"] * rented + ["available"] * available
    ]
    assert_rows(
        utilization.market_appeal_ranking(make_df(spark, rows)),
        [
            ("A", "x", 4, 80, 20, 0.8, 1, 1),
            ("B", "x", 4, 160, 40, 0.8, 1, 1),
            ("A", "y", 4, 10, 90, 0.1, 3, 2),
        ],
    )


def test_hour_of_week_demand_with_data_starting_on_friday(spark):
    rows = [offer(0, 1, "rented"), offer(7 * DAY + 59, 1), *[offer(3 * DAY - 1, 1)] * 2]
    assert_rows(
        utilization.hour_of_week_demand(make_df(spark, rows)).drop("gpu_name"),
        [(5, 0, 1, 1, 0.5, 2.0), (7, 23, 0, 2, 0.0, 0.0)],
    )


def test_cheapest_offers_are_deduplicated_to_lowest_price(spark):
    offer_prices = [
        (1, 5.0),
        (1, 2.0),
        (2, 2.0),
        (3, 1.0),
        (4, 3.0),
        (0, 0.1),
        (5, 0.0),
    ]
    rows = [offer(6, n, price=price, num_gpus=2) for n, price in offer_prices]
    assert_rows(
        pricing.cheapest_available_offers(make_df(spark, [*rows, offer(0, 6)])).drop(
            "gpu_name"
        ),
        [(2, 1, 3, 30, 0.5, 4), (2, 2, 1, 10, 1.0, 4), (2, 3, 2, 20, 1.0, 4)],
    )


def test_bid_success_rate_is_capped_by_availability(spark):
    rows = [
        *(offer(6 * n, 1, price=float(n)) for n in range(1, 10)),
        offer(0, 1, "rented"),
    ]
    assert_rows(
        pricing.bid_guide(make_df(spark, rows)), [("K470", 1, 10, 9, 5.0, 9.0, None)]
    )


def test_rental_types_are_compared_by_median_price(spark):
    rows = [offer(0, 1, "rented", 1.0), offer(0, 2, price=3.0), offer(0, 3, price=None)]
    rows += [
        offer(0, 4, price=0.5, type="interruptible"),
        offer(0, 5, price=9.0, gpu_frac=0.5),
    ]
    comparison = pricing.rental_type_comparison(make_df(spark, rows))
    assert_rows(comparison, [(day(0), "K470", 3, 1, 1 / 3, 0.0, 2.0, 0.5, 0.25)])


def test_price_changes_carry_price_forward_over_unpriced_rows(spark):
    hourly_prices = [
        (0, 1.0),
        (1, 1.0),
        (2, None),
        (3, 2.0),
        (3, 5.0),
        (4, 0.0),
        (5, 1.0),
    ]
    rows = [offer(hour * HOUR, 1, price=price) for hour, price in hourly_prices]
    assert_rows(
        pricing.offer_price_changes(make_df(spark, rows)).drop("offer_id"),
        [(at(180), at(60), 1.0, 2.0, 2.0, 3.0), (at(300), at(180), 2.0, 1.0, 0.5, 2.0)],
    )


def test_price_outliers_differ_from_median_by_more_than_4x(spark):
    offer_prices = [(1, 0.2), (2, 0.25), *[(3, 1.0)] * 4, (4, 4.0), (5, 5.0)]
    rows = [
        *(offer(6, n, price=p) for n, p in offer_prices),
        offer(0, 5, price=3.0, gpu_frac=0.5),
    ]
    assert_rows(
        pricing.price_outliers(make_df(spark, rows)).drop("date", "gpu_name"),
        [(1, "low", 1, at(6), 0.2, 1.0), (5, "high", 2, at(0), 6.0, 1.0)],
    )


def test_clearing_match_is_attributed_to_ask_date(spark):
    rows = [offer(-6, n, price=price) for n, price in [(1, 1.0), (2, 4.0), (3, 7.0)]]
    rows += [offer(0, n, "rented") for n in (1, 1, 2)]
    daily = clearing.clearing_vs_asking_daily(make_df(spark, rows))
    assert_rows(daily, [("K470", 1, day(-1), 3, 2, 3, 4.0, 2.0, 0.5)])


def test_rental_probability_decreases_with_log_price(spark):
    rows = [
        offer(0, 1, "rented", 1.0),
        offer(0, 2, price=math.e**2),
        offer(0, 3, gpu_name="T90"),
    ]
    slopes = prices.price_sensitivity(make_df(spark, rows))
    assert_rows(slopes, [("K470", 2, 0.5, math.e, -0.5), ("T90", 1, 0.0, 1.0, None)])


def test_backtest_classifies_bids_as_filled_expired_or_open(spark):
    rows = [offer(0, 1, price=2.0), offer(6, 1, "rented"), offer(12, 2, price=2.5)]
    rows += [
        offer(18, 4, price=2.0),
        offer(18, 3, price=2.0),
        offer(3 * DAY, 5, price=3.0),
    ]
    request_rows = [
        (n, at(minutes), "K470", 1, None, None)
        for n, minutes in enumerate([5, 6, 18, 2 * DAY])
    ]
    assert_rows(
        requests.bid_backtest(
            make_df(spark, request_rows, REQUEST_SCHEMA), make_df(spark, rows)
        ),
        [
            (0, None, "no_bid", None, None, None),
            (1, 2.0, "filled", at(18), 3, 2.0),
            (2, 2.0, "expired", None, None, None),
            (3, 2.0, "open", None, None, None),
        ],
    )


def test_canonical_model_name_is_variant_used_by_most_machines(spark):
    name_variants = [
        (1, "K 470"),
        (2, "K 470"),
        (2, " k_ 470"),
        *[(0, " k_ 470")] * 2,
        (3, "_"),
    ]
    rows = [
        offer(0, n, "rented" if n == 1 else "available", gpu_name=name)
        for n, name in name_variants
    ]
    assert_rows(
        catalog.gpu_model_catalog(make_df(spark, rows)),
        [
            ("K 470", "k 470", "K 470", 2, 2, 2, 0.2),
            (" k_ 470", "k 470", "K 470", 3, 1, 2, 0.2),
        ],
    )
