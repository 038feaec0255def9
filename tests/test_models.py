"""Tests for models against reference computations, holdout data and known synthetic effects."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pytest import approx

from offerlens.models import forecast, hidden_rentals, prices, rentals, segments
from offerlens.models.evaluation import compute_roc_auc
from offerlens.operators.timeline import STATES
from offerlens.session import materialize
from offerlens.sources.dataset import Dataset
from tests.builders import make_df, offer, records, collect_tuples


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return Dataset(spark, sample_folder).offers()


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def offers(request, spark):
    return Dataset(spark, request.getfixturevalue(request.param)).offers()


def to_pandas(df):
    return df.toArrow().to_pandas()


def overwrite_last_hours(offers, hours_before_end, column, value):
    """Return the offers with `column` set to `value` in the last `hours_before_end` hours."""
    [(max_ts,)] = collect_tuples(offers.agg(F.max("ts")))
    is_recent = col("ts") > max_ts - timedelta(hours=hours_before_end)
    return offers.withColumn(column, when(is_recent, value).otherwise(col(column)))


def test_price_effects_match_least_squares_fit(offers):
    pdf = to_pandas(offers).dropna(subset=["gpu_name", "geolocation"])
    pdf = pdf[(pdf.dph_total_usd > 0) & (pdf.num_gpus > 0) & ~(pdf.gpu_frac < 0.999)]
    y = np.log(pdf.dph_total_usd / pdf.num_gpus)
    design = pd.get_dummies(pdf[["gpu_name", "geolocation"]]).to_numpy(float)
    pdf = pdf.assign(y=y, fit=design @ np.linalg.lstsq(design, y)[0])
    groups = pdf.groupby(["gpu_name", "geolocation"])

    effects = to_pandas(prices.model_region_price_effects(offers))
    effects = effects.set_index(["gpu_name", "geolocation"]).sort_index()
    assert effects.row_count.to_dict() == groups.size().to_dict()
    assert list(effects.observed_price) == approx(
        list(np.exp(groups.y.mean())), rel=1e-9
    )
    assert list(effects.fitted_price) == approx(
        list(np.exp(groups.fit.mean())), rel=1e-8
    )


@pytest.mark.parametrize("asked", [[2.0], [2.0, 2.0], [1.0, 8.0]])
def test_disconnected_models_and_regions_are_fitted_exactly(spark, asked):
    rows = [
        offer(0, 1, price=p, gpu_name=f"{n}", geolocation=f"{n}")
        for n, p in enumerate(asked)
    ]
    effects = prices.model_region_price_effects(make_df(spark, rows))
    assert collect_tuples(effects, "price_ratio") == [(approx(1),)] * len(asked)


def test_fair_price_model_halves_median_baseline_error_without_leakage(sample):
    predictions = prices.fair_price_model(sample)
    errors = prices.fair_price_errors(predictions, sample)
    assert errors.offers >= 50 and errors.model_error <= errors.baseline_error / 2

    perturbed_predictions = prices.fair_price_model(
        overwrite_last_hours(sample, 24, "dph_total_usd", col("dph_total_usd") * 10)
    )
    assert sorted(to_pandas(perturbed_predictions).predicted_price) == approx(
        sorted(to_pandas(predictions).predicted_price)
    )


def test_fair_price_model_handles_unseen_and_null_features_but_needs_training_data(
    spark,
):
    null_features = dict.fromkeys(prices.PRICE_FEATURES) | {"num_gpus": 3}
    current = [
        offer(1440, 2, gpu_name="new", gpu_frac=1e-320),
        offer(1440, 3, **null_features),
    ]
    trained = to_pandas(
        prices.fair_price_model(make_df(spark, [offer(0, 1, price=2.0), *current]))
    )
    assert (
        len(trained) == 2
        and trained.predicted_price.between(0, np.inf, "neither").all()
    )
    untrained = prices.fair_price_model(make_df(spark, current))
    assert collect_tuples(untrained, "predicted_price") == [(None,), (None,)]


def test_holdout_rental_labels_are_correct(offers):
    pdf = to_pandas(offers)
    age_hours = (pdf.ts.max() - pdf.ts) / timedelta(hours=1)
    rented = (
        pdf[pdf.availability_state == "rented"]
        .groupby("offer_id")
        .ts.agg(set)
        .to_dict()
    )
    examples = pdf[
        (pdf.availability_state == "available") & age_hours.between(6, 24, "left")
    ]
    expected = {
        (
            offer_id,
            ts,
            int(
                any(ts < t <= ts + timedelta(hours=6) for t in rented.get(offer_id, ()))
            ),
        )
        for offer_id, ts in zip(examples.offer_id, examples.ts)
        if offer_id != 0
    }
    scored = collect_tuples(rentals.rent_probability_model(offers))
    assert sorted(row[:3] for row in scored) == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in scored)


def test_rent_probability_meets_auc_threshold_without_leakage(sample):
    scored = rentals.rent_probability_model(sample).orderBy("offer_id", "ts")
    assert compute_roc_auc(scored, "probability", "label") >= 0.65

    perturbed_offers = overwrite_last_hours(sample, 6, "availability_state", "rented")
    rescored = rentals.rent_probability_model(perturbed_offers).orderBy(
        "offer_id", "ts"
    )
    assert list(to_pandas(rescored).probability) == approx(
        list(to_pandas(scored).probability)
    )


def test_rent_probability_handles_single_class_and_empty_training_data(spark):
    recent = [offer(1800, 2, price=None, gpu_name=None), offer(2400, 3)]
    single_class = rentals.rent_probability_model(
        make_df(spark, [offer(0, 1), *recent])
    )
    assert collect_tuples(single_class, "offer_id", "probability") == [
        (2, approx(0, abs=0.5))
    ]
    untrained = rentals.rent_probability_model(make_df(spark, recent))
    assert collect_tuples(untrained, "offer_id", "probability") == [(2, None)]


def test_roc_auc_counts_ties_as_half(spark):
    scored = make_df(
        spark, [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1), (None, 1)], "p double, y int"
    )
    assert compute_roc_auc(scored, "p", "y") == 3.5 / 4
    assert compute_roc_auc(scored.where("y = 1"), "p", "y") is None


def test_forecast_beats_baseline_without_leakage(sample):
    def run_forecast(offers):
        return to_pandas(
            forecast.utilization_forecast(offers).orderBy("gpu_name", "hour_start")
        )

    hourly = run_forecast(sample)
    assert set(hourly.groupby("gpu_name").size()) == {24}
    assert hourly.forecast_occupancy.between(0, 1).all()
    model_error, baseline_error = (
        (
            (hourly[prediction_col] - hourly.actual_occupancy).abs() * hourly.samples
        ).sum()
        for prediction_col in ("forecast_occupancy", "baseline_occupancy")
    )
    assert model_error <= baseline_error

    perturbed = run_forecast(
        overwrite_last_hours(sample, 23, "availability_state", "rented")
    )
    assert list(perturbed.forecast_occupancy) == approx(list(hourly.forecast_occupancy))


def test_forecast_reduces_baseline_error_by_25_percent_on_large_sample(
    spark, sample_folder
):
    offers = Dataset(spark, str(Path(sample_folder).with_name("sf0.1"))).offers()
    hourly = to_pandas(forecast.utilization_forecast(offers))
    errors = hourly[["forecast_occupancy", "baseline_occupancy"]].sub(
        hourly.actual_occupancy, axis=0
    )
    model_error, baseline_error = errors.abs().mul(hourly.samples, axis=0).sum()
    assert hourly.samples.sum() >= 100_000 and model_error <= 0.75 * baseline_error


def test_holdout_covers_24_calendar_hours_up_to_latest_row(spark):
    rows = [
        offer(59, 1, "rented"),
        offer(60, 1),
        offer(24 * 60 + 59, 2, "unknown", gpu_name="T90"),
    ]
    hourly = forecast.utilization_forecast(make_df(spark, rows)).orderBy("hour_start")
    assert collect_tuples(
        hourly, "samples", "actual_occupancy", "baseline_occupancy"
    ) == [
        (1, 0.0, 1.0),
        *[(0, None, 1.0)] * 23,
    ]


def test_state_shares_match_transition_matrix_powers(offers):
    states = defaultdict(dict)
    names = defaultdict(set)
    for row in records(offers.where("offer_id <> 0")):
        state = row["availability_state"]
        code, code_by_ts = STATES.index(state) if state in STATES else 0, states[
            row["offer_id"]
        ]
        code_by_ts[row["ts"]] = max(code, code_by_ts.get(row["ts"], 0))
        names[row["offer_id"]] |= {row["gpu_name"]} - {None}
    transitions = defaultdict(lambda: np.zeros((4, 4)))
    last_counts = defaultdict(lambda: np.zeros(4))
    for offer_id, code_by_ts in states.items():
        name = min(names[offer_id], default=None)
        codes = [code_by_ts[ts] for ts in sorted(code_by_ts)]
        last_counts[name][codes[-1]] += 1
        for transition in pairwise(codes):
            transitions[name][transition] += 1

    projected = collect_tuples(forecast.state_share_projection(offers))
    assert len(projected) == len(last_counts) * 4 * len(forecast.POLLS_AHEAD)
    for name, polls_ahead, state, share in projected:
        counts = transitions[name] + np.diag(transitions[name].sum(axis=1) == 0)
        probs = np.linalg.matrix_power(
            counts / counts.sum(axis=1, keepdims=True), polls_ahead
        )
        assert share == approx(
            (last_counts[name] / last_counts[name].sum() @ probs)[STATES.index(state)]
        )


def test_segments_are_compact_and_machines_are_assigned_to_nearest_centroid(sample):
    machines = (
        to_pandas(segments.machine_segments(sample))
        .set_index("machine_id")
        .sort_index()
    )
    features = machines[list(segments.BEHAVIOUR_FEATURES)]

    pdf = to_pandas(sample)
    by_machine = pdf[pdf.machine_id != 0].groupby("machine_id")
    assert list(features.presence) == approx(
        list(by_machine.ts.nunique() / pdf.ts.nunique())
    )
    rented_share = by_machine.availability_state.agg(
        lambda states: (states == "rented").mean()
    )
    assert list(features.rented_share) == approx(list(rented_share))

    centroids = features.groupby(machines.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(machines.distance) == approx(
        list(distances[np.arange(len(distances)), machines.segment])
    )
    assert (distances.argmin(axis=1) == machines.segment).mean() >= 0.95
    assert (machines.distance**2).sum() <= 0.45 * (
        (features - features.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("states", [["rented"], ["rented", "available", "unavailable"]])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, states):
    rows = [offer(0, n + 1, state) for n, state in enumerate(states * 3)]
    actual = collect_tuples(
        segments.machine_segments(make_df(spark, rows)), "segment", "distance"
    )
    assert Counter(actual) == {(segment, 0.0): 3 for segment in range(len(states))}


def test_distinguishes_hidden_rentals_from_outages_even_without_sibling_offers(spark):
    """In this synthetic market, hidden rentals last hours and outages last minutes."""
    rng, rows, is_rental = random.Random(5), [], {}
    for machine in range(1, 201):
        first_id, rental = 2 * machine, rng.random() < 0.5
        unavailable = range(
            2, 2 + (rng.randint(20, 30) if rental else rng.randint(1, 2))
        )
        is_rental[first_id] = rental
        for offer_id in [first_id, first_id + 1] if machine <= 150 else [first_id]:
            for poll in range(35):
                is_unavailable = poll in unavailable and (
                    offer_id == first_id or not rental
                )
                state = "unavailable" if is_unavailable else "available"
                rows.append(offer(6 * poll, offer_id, state, machine_id=machine))
    offers = make_df(spark, rows)

    episodes = hidden_rentals.find_unavailable_episodes(offers)
    inferred = {
        row.offer_id: row
        for row in hidden_rentals.infer_hidden_rentals(episodes).collect()
    }
    for offer_id, rental in is_rental.items():
        assert (inferred[offer_id]["rental_probability"] > 0.5) == rental
        assert (inferred[offer_id]["evidence"] == "sibling_offers") == (offer_id <= 300)
    assert hidden_rentals.compute_holdout_auc(episodes) == 1

    [result] = records(hidden_rentals.corrected_utilization(offers))
    unavailable = [
        row["offer_id"] for row in rows if row["availability_state"] == "unavailable"
    ]
    hidden_count = sum(is_rental.get(offer_id, False) for offer_id in unavailable)
    assert (result["util_visible"], result["util_off_market"]) == (
        0,
        len(unavailable) / len(rows),
    )
    assert result["util_corrected"] == approx(hidden_count / len(rows), rel=0.05)


def test_reported_and_assumed_utilization_use_same_flags_as_reports(spark):
    rows = [
        offer(0, 1, "rented", rentable=1, rented=0),
        offer(0, 2, "unavailable"),
        offer(0, 3),
    ]
    [result] = records(
        hidden_rentals.corrected_utilization(make_df(spark, [*rows, offer(0, 0)]))
    )
    assert (result["util_reported"], result["util_assumed"]) == (0, 1 / 4)
    assert (
        1 / 3
        == result["util_visible"]
        < result["util_corrected"]
        < result["util_off_market"]
        == 2 / 3
    )


def test_inferred_rentals_agree_with_host_reports(spark, sample, sample_folder):
    episodes = materialize(hidden_rentals.find_unavailable_episodes(sample))
    reports = spark.read.parquet(f"{sample_folder}/host_reports.parquet")
    inferred = hidden_rentals.infer_hidden_rentals(episodes)
    assert hidden_rentals.compute_spot_check_auc(inferred, reports) >= 0.8
