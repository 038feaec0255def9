"""Tests for raw input validation and normalization. The malformed JSON is synthetic test data."""

import json
import random

import pytest

from offerlens.operators import normalize, responses
from offerlens.schema import PAYLOAD_SCHEMA, POLL_SCHEMA
from tests.builders import at, make_df, make_poll, records, response, collect_tuples

OFFERS = {
    "{}": {
        "offer_id": 0,
        "machine_id": 0,
        "gpu_name": None,
        "num_gpus": 1,
        "gpu_frac": 1.0,
        "verified": 0,
        "deverified": 0,
        "availability_state": "unknown",
    },
    '{"id": 0, "offer_id": "7", "machineID": -3.9}': {"offer_id": 7, "machine_id": -3},
    '{"id": "x", "offer_id": 7}': {"offer_id": 0},
    '{"id": [ ], "offer_id": 2}': {"offer_id": 2},
    '{"machine_id": 0.00, "machine": 3}': {"machine_id": 3},
    '{"gpu_name": "~\\"a\\": \\\\", "~id": 4}': {"gpu_name": '~"a": \\', "offer_id": 0},
    '{"id": -0e0, "offer_id": true}': {"offer_id": 1},
    '{"id": 9223372036854775807}': {"offer_id": 2**63 - 1},
    '{"id": 9223372036854775808}': {"offer_id": 0},
    '{"id": 9.223372036854775808e18}': {"offer_id": 0},
    '{"host": {"id": 5}, "ID": 6}': {"offer_id": 0},
    '{"\\u0069d": " +8\\u3000"}': {"offer_id": 8},
    '{"gpu_name": 470}': {"gpu_name": "470"},
    '{"gpu_name": 470.0, "gpu": "K"}': {"gpu_name": None},
    '{"gpu_name": "", "gpu": ""}': {"gpu_name": ""},
    '{"num_gpus": 0}': {"num_gpus": 1},
    '{"num_gpus": "0"}': {"num_gpus": 0},
    '{"num_gpus": "2.5"}': {"num_gpus": 0},
    '{"num_gpus": 2147483648}': {"num_gpus": 0},
    '{"gpu_frac": 0}': {"gpu_frac": 1.0},
    '{"gpu_frac": "half"}': {"gpu_frac": None},
    '{"dph_total": 0}': {"dph_total_usd": None},
    '{"usd_per_hour": 0}': {"dph_total_usd": 0.0},
    '{"dph_total": 1e999, "gpu_frac": "1e999"}': {
        "dph_total_usd": None,
        "gpu_frac": None,
    },
    '{"reliability": "Infinity"}': {"reliability2": None},
    '{"gpu_ram": 200}': {"gpu_total_ram_gb": 200.0},
    '{"gpu_ram": 24576}': {"gpu_total_ram_gb": 24.0},
    '{"gpu_mem": 25769803776}': {"gpu_total_ram_gb": 24.0},
    '{"gpu_total_ram_gb": 640}': {"gpu_total_ram_gb": 0.625},
    '{"gpu_total_ram": "x", "gpu_ram": 0, "gpu_mem": 48}': {"gpu_total_ram_gb": 0.0},
    '{"city": "Ostquay", "country": "Brevland"}': {"geolocation": "Brevland"},
    '{"city": 4417, "country_code": "XA", "region": 1.5}': {"geolocation": "4417, XA"},
    '{"interruptible": false, "preemptible": true}': {"type": "interruptible"},
    '{"type": "", "preemptible": false}': {"type": "on-demand"},
    '{"type": 2, "interruptible": 1, "preemptible": "true"}': {"type": None},
    '{"rentable": " ON ", "rented": 0.5}': {
        "rented": 0,
        "availability_state": "available",
    },
    '{"rentable": "t", "rented": false}': {
        "rentable": None,
        "availability_state": "unknown",
    },
    '{"verified": false, "is_verified": true}': {"verified": 0},
    '{"verified": null, "is_verified": true}': {"verified": 1},
    '{"verification": " Verified ", "is_vm_deverified": true}': {
        "verified": 1,
        "deverified": 1,
    },
}

BODIES = {
    '{"offers": [{"id": 1}, 2, null, {"id": 4}]}': (None, [1, 4]),
    '{"offers": [], "matches": [{"id": 3}]}': (None, [3]),
    '{"offers": []}': (None, []),
    '{"z": [{"id": 4}], "a": [{"id": 5}], "offers": []}': (None, [4]),
    '{"z": [], "offers": "many", "data": [{"id": 5}]}': (None, []),
    '{"ok": true, "data": {"offers": []}}': ("no_offer_list", []),
    '[{"id": 1}]': ("no_offer_list", []),
    "null": ("no_offer_list", []),
    '{"offers":': ("invalid_json", []),
    '{"offers": [{"id": 1}]} and more': ("invalid_json", []),
    '{"offers": [{"id": 1}]}, 0]': ("invalid_json", []),
    '{"offers": [{"id": 1}]}, {"seal": 1}]}': ("invalid_json", []),
    '{"offers": [], "a": {"b": 1,}}}': ("invalid_json", []),
    '{"offers": [], "a": "\\q"}': ("invalid_json", []),
    '{"offers": [{"id": 1},]}': ("invalid_json", []),
    '{"offers": [{"id": NaN}]}': ("invalid_json", []),
}


@pytest.fixture(scope="module")
def normalised(spark):
    payloads = [
        (payload_id, at(0), None, text) for payload_id, text in enumerate(OFFERS)
    ]
    offers = normalize.normalize_offers(make_df(spark, payloads, PAYLOAD_SCHEMA))
    return dict(zip(OFFERS, records(offers.orderBy("payload_id")), strict=True))


@pytest.mark.parametrize("text", OFFERS)
def test_normalizes_offer_fields(normalised, text):
    assert {column: normalised[text][column] for column in OFFERS[text]} == OFFERS[text]


def test_search_state_overrides_rented_flag_but_not_rentable_flag(spark):
    payload = (1, at(0), " Rented\n", '{"rentable": true, "rented": false}')
    offers = normalize.normalize_offers(make_df(spark, [payload], PAYLOAD_SCHEMA))
    assert collect_tuples(offers, "rentable", "rented", "availability_state") == [
        (1, 1, "rented")
    ]


def test_parses_response_envelopes(spark):
    other_responses = [response("rented"), response("unavailable")]
    rows = [
        (n, at(n), [response(body=body), *other_responses])
        for n, body in enumerate(BODIES)
    ]
    polls = make_df(spark, rows + rows, POLL_SCHEMA)
    validated_df = (
        responses.validate_distinct_responses(polls)
        .filter("response_no = 1")
        .orderBy("poll_id")
    )
    stored = sorted(
        collect_tuples(responses.assemble_snapshots(polls), "ts", "offer_id")
    )
    results = [
        (error, [offer_id for stored_ts, offer_id in stored if stored_ts == ts])
        for ts, error in collect_tuples(validated_df, "ts", "error")
    ]
    assert dict(zip(BODIES, results, strict=True)) == BODIES


def test_validation_of_fuzzed_bodies_matches_strict_json_parser(spark):
    rng = random.Random(4)
    valid_body = '{"a": {"b": [1.5e3, -0, true]}, "c\\\\": "x\\"\\u00e9", "offers": [{"id": null}, ""]}'
    bodies = []
    for _ in range(5000):
        characters = list(valid_body)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(characters) + 1)
            replacement = rng.choices('{}[]",:\\~ \n01.e/', k=rng.randrange(2))
            characters[position : position + rng.choice([0, 1, 1, 30])] = replacement
        bodies.append("".join(characters))

    def get_expected_error(body):
        try:
            value = json.loads(body)
        except ValueError:
            return "invalid_json"
        has_list = isinstance(value, dict) and list in map(type, value.values())
        return None if has_list else "no_offer_list"

    polls = [(n, at(0), [response(body=body)]) for n, body in enumerate(bodies)]
    validated_df = responses.validate_distinct_responses(
        make_df(spark, polls, POLL_SCHEMA)
    )
    actual = {
        bodies[n]: error
        for n, error in collect_tuples(validated_df, "poll_id", "error")
    }
    assert actual == {body: get_expected_error(body) for body in bodies}


def test_poll_requires_exactly_one_valid_response_per_search(spark):
    complete = make_poll(0, 0)["responses"]
    failing = [
        response("rented", content_type="text/html"),
        response(status=429),
        complete[2],
    ]
    cases = [
        complete[::-1],
        None,
        complete[:2],
        [*complete, complete[0]],
        failing,
        [None],
    ]
    polls = make_df(
        spark, [(n, at(0), case) for n, case in enumerate(cases)], POLL_SCHEMA
    )
    assert sorted(collect_tuples(responses.rejected_polls(polls).drop("ts"))) == [
        (1, "incomplete", None, 0),
        (2, "incomplete", None, 2),
        (3, "incomplete", None, 4),
        (4, "content_type", "rented", 1),
        (5, "http_status", None, 0),
    ]
