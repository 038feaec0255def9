"""Tests that time bucketing distributes long histories across tasks without changing results."""

import random

import pytest

from offerlens.operators import lifecycle, partitioning, skew, timeline
from offerlens.plans import catalog, reference_sql
from offerlens.sources.dataset import Dataset
from tests import odd_data
from tests.builders import at, make_df, offer
from tests.comparison import assert_same_rows, run_sql
from tests.test_plans import get_final_plan
from tests.test_task_sizes import max_partition_size, offer_shuffle_partition_counts

POLLS, ROWS_PER_TASK = 1200, 200
DAY_MINUTES = 24 * 60


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 10)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a multi-year poll history with outages.

    Offer 1 appears in most polls, sometimes duplicated. Other offers appear intermittently.
    """
    rng = random.Random(0)
    rows = []
    minutes = 0
    state = "available"
    price = 1.0
    for poll in range(POLLS):
        minutes += 30 * DAY_MINUTES if rng.random() < 0.02 else DAY_MINUTES // 2
        is_stable_period = poll % 200 >= 150
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            if not is_stable_period and rng.random() < 0.8:
                state = rng.choice(["available", "rented", "unavailable", None])
                price = rng.choice([1.0, 2.0, 4.0, None])
            rows.append(offer(minutes, 1, state, price))
        if rng.random() < 0.2:
            rows.append(offer(minutes, rng.choice([0, 2 + poll // 50])))
    return odd_data.write_dataset(
        tmp_path_factory.mktemp("years"), {"offers_raw": rows}
    )


@pytest.mark.parametrize(
    "name", ["state_spells", "rental_waits", "offer_price_changes"]
)
def test_long_lived_offer_runs_match_reference_sql(spark, folder, name):
    query = catalog()[name]
    assert_same_rows(
        query(spark, folder).toArrow(), run_sql(reference_sql(query), folder)
    )


def test_long_lived_offer_episodes_are_spread_across_partitions(spark, folder):
    episodes = lifecycle.state_spells(Dataset(spark, folder).offers())
    assert max_partition_size(episodes) <= episodes.count() / 2


def test_time_bucketing_does_not_change_runs(spark):
    rng, rows = random.Random(1), []
    for key in [None, *range(60)]:
        values = rng.choice([[1], [None], [1, 1, 1, 1, 2], [1, 2, 3, None]])
        days = rng.sample(range(50), rng.randint(1, 50))
        timestamps = [at(day * DAY_MINUTES) for day in days] + [None] * rng.randint(
            0, 1
        )
        rows += [
            (key, ts, rng.choice(values), rng.choice([7, 8, None])) for ts in timestamps
        ]
    series = make_df(spark, rows, "id long, ts timestamp, level int, note int")
    unbucketed_runs, bucketed_runs = (
        timeline.compute_runs(df, "id", "level", recall=["note"])
        .orderBy("id", "start_ts")
        .collect()
        for df in (series, timeline.with_time_bucket(series))
    )
    assert bucketed_runs == unbucketed_runs


@pytest.mark.parametrize("name", ["offer_churn", "collector_gaps"])
def test_snapshots_are_linked_across_time_buckets_and_outages(spark, folder, name):
    query = catalog()[name]
    assert_same_rows(
        query(spark, folder).toArrow(), run_sql(reference_sql(query), folder)
    )


def test_churn_avoids_per_offer_and_single_partition_shuffles(spark, folder):
    churn = lifecycle.offer_churn(Dataset(spark, folder).offers())
    assert offer_shuffle_partition_counts(churn) == []
    assert "SinglePartition" not in get_final_plan(churn)
