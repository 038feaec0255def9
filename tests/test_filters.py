"""Tests for snapshot table filters and partition pruning."""

import pytest
from pyspark.sql.functions import col

from offerlens.functions import market, utc
from offerlens.operators import clearing, filters, pricing
from offerlens.schema import OFFER_COLUMNS
from offerlens.sources import history
from tests.builders import (
    at,
    read_data_files,
    make_df,
    offer,
    make_small_market,
    collect_tuples,
)
from tests.reads import parquet_reads

DAY = 24 * 60


def offer_ids(df):
    return {offer_id for (offer_id,) in collect_tuples(df, "offer_id")}


@pytest.mark.parametrize(
    ("names", "counts", "expected"),
    [
        (None, None, {1, 2, 3, 4, 5}),
        (" , ", "x,1.5", {1, 2, 3, 4, 5}),
        ("k_70, ,t90", "1,x", {1, 2, 5}),
        (["k%0", "nothing,T9"], [8, "12"], {3}),
        ("%", None, {1, 2, 3, 5}),
        ("k.70,\\,(", None, set()),
        (None, "+12", {4}),
    ],
)
def test_gpu_filters(spark, names, counts, expected):
    assert (
        offer_ids(
            filters.filter_gpus(make_df(spark, make_small_market()), names, counts)
        )
        == expected
    )


def test_tier_views_are_queryable_with_sql(spark):
    filters.register_tier_views(
        make_df(spark, [*make_small_market(), offer(0, 6, deverified=None)])
    )
    views = {
        "raw": {*range(1, 7)},
        "verified": {1, 5},
        "deverified": {2, 4},
        "unverified": {3},
    }
    for tier, expected in views.items():
        view = spark.sql(f"SELECT * FROM offers_{tier}")
        assert (tuple(view.columns), offer_ids(view)) == (OFFER_COLUMNS, expected)


def test_unknown_tier_raises(spark):
    with pytest.raises(ValueError, match="Unknown host tier 'Verified'"):
        filters.host_tier(make_df(spark, []), "Verified")


@pytest.mark.parametrize("edges", [[], [2, 1], [1, 1]])
def test_band_edges_must_be_ascending(spark, edges):
    with pytest.raises(ValueError, match="ascending"):
        market.band(col("dph_total_usd"), edges)


@pytest.mark.parametrize(
    "text",
    [
        "2026-05-01",
        " 2026-05-01T00:00:00Z ",
        "2026-05-01T00:00",
        "2026-04-30T19:00-05:00",
    ],
)
def test_time_bounds_are_parsed_as_utc(text):
    assert utc.to_instant(text) == at(0)


@pytest.fixture(scope="module")
def three_days(spark, tmp_path_factory):
    table = tmp_path_factory.mktemp("history")
    rows = [offer(day * DAY + 60, day + 1) for day in range(3)]
    history.write_batch(make_df(spark, rows), str(table), "first")
    assert len(read_data_files(table)) == 3
    return history.read_offers(spark, str(table))


@pytest.mark.parametrize(
    ("narrow", "expected"),
    [
        (filters.latest_snapshot, {3}),
        (lambda offers: filters.filter_trailing_hours(offers, 24), {2, 3}),
        (lambda offers: filters.filter_time_window(offers, at(DAY), at(DAY + 60)), {2}),
        (lambda offers: filters.get_snapshot(offers, at(60)), {1}),
        (
            lambda offers: filters.filter_snapshots(
                offers, offers.filter("offer_id <> 2")
            ),
            {1, 3},
        ),
        (lambda offers: filters.filter_dates(offers, [at(0).date()]), {1}),
    ],
)
def test_time_filters_prune_date_partitions(three_days, narrow, expected):
    filtered_df = narrow(three_days)
    assert {row.offer_id for row in filtered_df.collect()} == expected
    plan = filtered_df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan().plan()
    assert plan.collectLeaves().head().metrics().apply("numFiles").value() == len(
        expected
    )


def test_latest_snapshot_does_not_scan_older_partitions(spark, three_days):
    with parquet_reads(spark) as scan_metrics:
        assert offer_ids(pricing.market_snapshot(three_days)) == {3}
    assert scan_metrics == {"files": 2, "rows": 2}


def test_latest_snapshot_of_filtered_data_can_be_in_older_partition(three_days):
    assert offer_ids(filters.latest_snapshot(three_days.filter("offer_id < 3"))) == {2}


@pytest.mark.parametrize(
    "operator", [clearing.clearing_prices, clearing.clearing_prices_by_tier]
)
def test_clearing_prices_scan_lookback_window_twice(spark, tmp_path, operator):
    rows = [
        offer(day * DAY + n, 1, ["available", "rented"][n % 2])
        for day in range(4)
        for n in range(10)
    ]
    history.write_batch(make_df(spark, rows), str(tmp_path), "first")
    with parquet_reads(spark) as scan_metrics:
        assert operator(
            history.read_offers(spark, str(tmp_path)), lookback_hours=25
        ).collect()
    latest_day_rows, window_rows = 10, 20
    assert scan_metrics["rows"] == latest_day_rows + 2 * window_rows


def test_snapshot_list_over_limit_is_joined_without_truncation(three_days, monkeypatch):
    monkeypatch.setattr(filters, "MAX_LISTED_SNAPSHOTS", 1)
    assert offer_ids(filters.filter_snapshots(three_days, three_days.select("ts"))) == {
        1,
        2,
        3,
    }
