"""Tests that compare the general-purpose operators with brute-force reference results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from offerlens.operators.components import connected_components
from offerlens.operators.joins import as_of_join, broadcast_if_small
from offerlens.operators.ordering import rank_by_share
from offerlens.operators.quantiles import summarize_distribution
from offerlens.operators.requests import request_clearing_prices
from offerlens.schema import REQUEST_SCHEMA
from offerlens.session import materialize
from tests.builders import at, make_df, offer, records, collect_tuples

QUANTILES = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.9, "most": 1}


def test_weighted_quantiles_match_numpy(spark):
    rng = random.Random(1)
    samplers = {
        "wide": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "narrow": lambda: 1 + rng.random() * 1e-9,
        "tied": lambda: rng.choice([-0.0, 0.0, 5e-324, 1.0, None]),
        None: rng.random,
    }
    rows = [
        (key, sample(), rng.randint(1, 9))
        for key, sample in samplers.items()
        for _ in range(300)
    ]
    rows += [
        ("single", 2.5, 1),
        ("pair", 1.0, 1),
        ("pair", 1000.0, 1),
        ("valueless", None, 3),
    ]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [value] * weight

    prices_df = make_df(spark, rows, "name string, price double, copies long")
    summary_rows = records(
        summarize_distribution(prices_df, ["name"], "price", QUANTILES, weight="copies")
    )

    assert {row["name"] for row in summary_rows} == set(values_by_key)
    for row in summary_rows:
        non_null_values = [
            value for value in values_by_key[row["name"]] if value is not None
        ]
        assert (row["row_count"], row["value_count"]) == (
            len(values_by_key[row["name"]]),
            len(non_null_values),
        )
        actual = [row[name] for name in ("min_value", *QUANTILES, "max_value")]
        if non_null_values:
            expected = np.quantile(
                non_null_values, [0, *QUANTILES.values(), 1]
            ).tolist()
            assert actual == approx(expected, rel=1e-13, abs=1e-320)
        else:
            assert set(actual) == {None}


def test_as_of_join_returns_latest_reading_at_or_before_timestamp(spark):
    rng = random.Random(2)
    timestamps = [at(rng.randrange(-50, 50) * 15) for _ in range(200)] + [
        at(-3e7),
        at(3e7),
    ]
    series = {
        (rng.choice("ab"), rng.choice(timestamps)): rng.choice([None, n])
        for n in range(60)
    }
    probes = [
        (n, rng.choice(["a", "b", "c", None]), ts) for n, ts in enumerate(timestamps)
    ]

    def get_latest_reading(key, as_of_ts):
        candidates = [
            (ts, value)
            for (k, ts), value in series.items()
            if k == key and ts <= as_of_ts
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        make_df(spark, probes, "id int, key string, asked timestamp"),
        make_df(
            spark,
            [(*k, v) for k, v in series.items()],
            "key string, ts timestamp, value int",
        ),
        "asked",
        ["key"],
    )
    assert collect_tuples(joined_df.orderBy("id")) == [
        (*probe, *get_latest_reading(*probe[1:])) for probe in probes
    ]


@pytest.mark.parametrize(
    ("width", "strategy"), [(1, "BroadcastHash"), (100, "SortMerge")]
)
def test_broadcasts_only_within_size_limit(spark, width, strategy):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS label")
    joined_df = spark.range(100).join(
        broadcast_if_small(lookup_df, max_bytes=1000), "id"
    )
    assert len(joined_df.collect()) == 10
    assert (
        strategy
        in joined_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df.toDF("id"), "id"))
    assert sorted(collect_tuples(df)) == [(0,), (1,), (2,)]
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63


def test_rank_by_share_matches_global_rank(spark):
    shares = [0.0, 1.0, 1.0, 0.5, 0.5 + 1e-12, 0.5, *(n / 37 for n in range(37))]
    ranked_df = rank_by_share(
        make_df(spark, [(s,) for s in shares], "share double"), "share", "place"
    )
    assert sorted(collect_tuples(ranked_df)) == sorted(
        (s, 1 + sum(other > s for other in shares)) for s in shares
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        *[(7000, 7001), (7001, 7002), (7002, 7000), (7001, 7000), (9000, 9000)],
    ]
    expected = (
        dict.fromkeys(range(-99, 200), -100)
        | dict.fromkeys([*range(1001, 1200), 2000], 1000)
        | dict.fromkeys([7001, 7002], 7000)
    )
    roots_df = connected_components(make_df(spark, edges, "one long, other long"))
    assert sorted(collect_tuples(roots_df)) == sorted(expected.items())


def test_outlier_price_outside_window_does_not_affect_mean(spark):
    rows = [
        offer(hour * 60 + offset_minutes, 1, state, price)
        for hour, price in enumerate([1e300, 9e11, 0.1, 0.3])
        for offset_minutes, state in ((0, "available"), (6, "rented"))
    ]
    requests_df = make_df(spark, [(1, at(4 * 60), "K470", 1, "all", 2)], REQUEST_SCHEMA)
    result_df = request_clearing_prices(requests_df, make_df(spark, rows))
    assert collect_tuples(result_df) == [(1, 2, approx(0.2, rel=1e-14))]


def test_window_means_are_numerically_stable_with_extreme_prices(spark):
    prices = [1e30, 2e12, 0.4, 1e-18, 7.0, 1e300, 3e-300, 5.0, 1e15]
    rows = [
        offer(hour * 60 + offset_minutes, 1, state, price)
        for hour, price in enumerate(prices)
        for offset_minutes, state in ((0, "available"), (6, "rented"))
    ]
    windows = [
        (end - hours, end) for end in range(1, 10) for hours in range(1, end + 1)
    ]
    request_rows = [
        (n, at(end * 60), "K470", 1, None, end - start)
        for n, (start, end) in enumerate(windows)
    ]
    result_df = request_clearing_prices(
        make_df(spark, request_rows, REQUEST_SCHEMA), make_df(spark, rows)
    )
    assert [
        row.avg_clearing_price for row in result_df.orderBy("request_id").collect()
    ] == approx(
        [np.mean(prices[start:end]) for start, end in windows], rel=1e-14, abs=0
    )
