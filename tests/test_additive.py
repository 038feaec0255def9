"""Tests that additive models fit an effect per feature value and raise on non-convergence."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from offerlens.models import additive, equations, prices, segments
from offerlens.models.additive import AdditiveModel
from tests.builders import make_df, offer, collect_tuples

TWO_WAY_MODEL = AdditiveModel({"model": 0, "region": 0})


def test_weighted_mean_residuals_are_zero_for_5000_chained_effects(spark):
    cells_df = spark.range(7500).selectExpr(
        "id DIV 3 AS model",
        "id DIV 3 + id % 3 AS region",
        "array(1, 30, 1000)[pmod(hash(id), 3)] AS weight",
        "hash(id, 1) / 1e9 AS label",
    )
    predictions_pdf = (
        TWO_WAY_MODEL.predict(cells_df, TWO_WAY_MODEL.least_squares(cells_df))
        .toArrow()
        .to_pandas()
    )
    predictions_pdf["error"] = predictions_pdf.weight * (
        predictions_pdf.label - predictions_pdf.prediction
    )
    for feature in ("model", "region"):
        sums = predictions_pdf.groupby(feature).sum()
        assert (sums.error / sums.weight).abs().max() < 1e-9


@pytest.mark.parametrize(
    "limits",
    [{"CORE_UNKNOWNS": 3}, {"CORE_UNKNOWNS": 3, "MAX_NEIGHBOURS": 1}],
    ids=["by elimination", "by conjugate gradients"],
)
def test_each_solver_matches_numpy_least_squares(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(equations, name, value)
    pairs = [(model, region) for model in range(2) for region in range(3)] + [
        (0, 7),
        (9, 9),
    ]
    cells_pdf = pd.DataFrame(pairs, columns=["model", "region"]).astype(str)
    design_matrix = pd.get_dummies(cells_pdf).to_numpy(float)
    rng = np.random.default_rng(1)
    cells_pdf = cells_pdf.assign(
        weight=rng.integers(1, 50, len(cells_pdf)),
        label=rng.normal(size=len(cells_pdf)),
    )
    sqrt_weights = np.sqrt(cells_pdf.weight.to_numpy())
    expected = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], cells_pdf.label * sqrt_weights
        )[0]
    )

    cells_df = spark.createDataFrame(cells_pdf.reset_index())
    predictions_df = TWO_WAY_MODEL.predict(
        cells_df, TWO_WAY_MODEL.least_squares(cells_df)
    ).orderBy("index")
    assert [row.prediction for row in predictions_df.collect()] == approx(
        list(expected), abs=1e-8
    )


def test_fits_single_region_gpu_model_despite_high_region_cardinality(spark):
    cheap_offers = [
        offer(0, 1, gpu_name=m, geolocation=f"{r}") for m in "abc" for r in range(5100)
    ]
    expensive_offers = [
        offer(0, 2, price=20.0, gpu_name="z", geolocation="home")
    ] * 4000
    current_offers = [
        offer(1440, n, price=20.0, gpu_name="z", geolocation=f"{n}") for n in range(60)
    ]
    offers_df = make_df(spark, cheap_offers + expensive_offers + current_offers)
    errors = prices.fair_price_errors(prices.fair_price_model(offers_df), offers_df)
    assert errors.model_error <= errors.baseline_error / 20


def test_logistic_fit_matches_observed_rates_and_preserves_duplicate_rows(spark):
    rows = [("a", 1, 9), ("a", 0, 1), (None, 1, 1), (None, 0, 2), (None, 0, 2)]
    cells_df = make_df(spark, rows, "name string, label int, weight int")
    model = AdditiveModel({"name": 0})
    predictions_df = model.predict(cells_df, model.logistic(cells_df)).select(
        additive.chance().alias("chance")
    )
    assert sorted(
        probability for (probability,) in collect_tuples(predictions_df)
    ) == approx([0.2] * 3 + [0.9] * 2, abs=1e-4)


def test_fits_raise_when_not_converged(spark, monkeypatch):
    rows = [(0, 0, 1, 9), (0, 1, 0, 2), (1, 1, 1, 5), (1, 2, 0, 1)]
    cells_df = make_df(spark, rows, "model int, region int, label int, weight int")
    monkeypatch.setattr(additive, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(equations.NotConvergedError, match="log-odds"):
        TWO_WAY_MODEL.logistic(cells_df)

    for name in ("CORE_UNKNOWNS", "MAX_NEIGHBOURS"):
        monkeypatch.setattr(equations, name, 0)
    monkeypatch.setattr(equations, "MAX_ITERATIONS", 1)
    with pytest.raises(equations.NotConvergedError, match="still off"):
        TWO_WAY_MODEL.least_squares(cells_df)

    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    with pytest.raises(equations.NotConvergedError, match="centres"):
        segments.machine_segments(
            make_df(spark, [offer(m, n) for n in range(9) for m in range(n)])
        )
