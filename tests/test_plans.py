"""Check the physical plan properties that let the operators scale to large tables."""

import re

import pytest

from offerlens.operators import (
    clearing,
    lifecycle,
    occupancy,
    pricing,
    snapshots,
    utilization,
)
from offerlens.sources.dataset import Dataset


@pytest.fixture(scope="module")
def offers(spark, odd_folder):
    return Dataset(spark, odd_folder).offers()


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.mark.parametrize(
    "operator",
    [
        occupancy.offer_occupancy,
        lifecycle.state_spells,
        lifecycle.rental_waits,
        pricing.offer_price_changes,
        snapshots.deduplicate_snapshots,
    ],
)
def test_per_offer_operators_use_single_shuffle(offers, operator):
    assert get_final_plan(operator(offers)).count("Exchange") == 1


@pytest.mark.parametrize(
    "operator",
    [
        pricing.daily_rollup,
        pricing.price_distribution,
        lifecycle.time_to_rent_by_model,
        utilization.occupancy_breakdowns,
        utilization.host_tier_summary,
    ],
)
def test_percentiles_and_breakdowns_use_single_scan(offers, operator):
    assert get_final_plan(operator(offers)).count("FileScan") == 1


def test_scan_prunes_columns_and_pushes_down_tier_filter(offers):
    plan = get_final_plan(
        utilization.state_occupancy(offers, ["type"], tier="deverified")
    )
    columns = re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
    assert columns == ["type", "deverified", "availability_state"]
    assert "EqualTo(deverified,1)" in plan


def test_clearing_join_reuses_rental_count_partitioning(offers):
    plan = get_final_plan(clearing.clearing_events(offers))
    assert plan.count("Exchange hashpartitioning") == 2


def test_cheapest_offers_applies_group_limit_before_shuffle(offers):
    plan = get_final_plan(pricing.cheapest_available_offers(offers))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
