"""Check sketch error bounds on inputs large enough to force approximation."""

import math
from datetime import timedelta

import numpy as np
import pytest

from offerlens.operators import sketches
from offerlens.sources.dataset import Dataset

ROWS = 400_000


@pytest.fixture(scope="module", params=["large", "odd"])
def offers(request, spark, odd_folder):
    if request.param == "odd":
        return Dataset(spark, odd_folder).offers()
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "timestamp_seconds(86400 * (id DIV 40000 * 2)) AS ts",
        "pmod(xxhash64(id), 150000) AS offer_id",
        "CASE WHEN id % 1000 < 50 THEN 0 WHEN id % 1000 < 89 THEN 1 ELSE id END AS machine_id",
        "IF(id % 7 = 0, NULL, 'K470') AS gpu_name",
        "int(id % 3) AS num_gpus",
        "exp(randn(1)) AS dph_total_usd",
        "IF(id % 11 < 4, 'rented', 'available') AS availability_state",
    )


@pytest.fixture(scope="module")
def exact(offers):
    pdf = offers.toArrow().to_pandas()
    return pdf.assign(gpu_name=pdf.gpu_name.map(repr), date=pdf.ts.dt.date)


def test_quantile_rank_error_is_within_half_percent(offers, exact):
    on_market_pdf = exact.query(
        "availability_state in ('rented', 'available') and num_gpus != 0"
    )
    prices = (on_market_pdf.dph_total_usd / on_market_pdf.num_gpus).dropna()
    groups = dict(list(prices.groupby([exact.gpu_name, exact.availability_state])))
    for row in sketches.approx_price_quantiles(offers).collect():
        sorted_prices = np.sort(
            groups.pop((repr(row.gpu_name), row.availability_state))
        )
        count = len(sorted_prices)
        assert row.priced_rows == count
        for name, q in sketches.QUANTILES.items():
            rank_bounds = [
                math.floor((q - 0.005) * count),
                math.ceil((q + 0.005) * count) + 1,
            ]
            low, high = sorted_prices[np.clip(rank_bounds, 1, count) - 1]
            assert low <= row[name] <= high
    assert not groups


def test_distinct_count_error_is_within_five_percent(offers, exact):
    estimates = sketches.approx_distinct_supply(offers).collect()
    assert len(estimates) == exact.groupby(["date", "gpu_name"]).ngroups
    for row in estimates:
        model_pdf = exact[exact.gpu_name == repr(row.gpu_name)]
        day_pdf = model_pdf[model_pdf.date == row.date]
        week_pdf = model_pdf[
            model_pdf.date.between(row.date - timedelta(days=6), row.date)
        ]
        expected = [
            pdf[key].nunique()
            for pdf in (day_pdf, week_pdf)
            for key in ("machine_id", "offer_id")
        ]
        assert row.row_count == len(day_pdf)
        assert list(row[3:]) == pytest.approx(expected, rel=0.05, abs=2)


def test_finds_all_dominant_machines(offers, exact):
    machine_counts = exact.groupby(["gpu_name", "machine_id"]).size()
    model_counts = machine_counts.groupby("gpu_name").transform("sum")
    heavy_hitters = {
        (repr(row.gpu_name), row.machine_id): row
        for row in sketches.approx_dominant_machines(offers).collect()
    }
    assert set(machine_counts[20 * machine_counts >= model_counts].index) <= set(
        heavy_hitters
    )
    for key, row in heavy_hitters.items():
        assert row.model_rows == model_counts[key] <= 25 * machine_counts[key]
        assert abs(row.estimated_rows - machine_counts[key]) <= 0.01 * model_counts[key]
