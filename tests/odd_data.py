"""Edge-case test dataset.

All data is synthetic, including the deliberately malformed JSON and timestamps.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

from pyspark.sql.types import StructType

from offerlens import schema
from offerlens.operators import normalize
from tests.builders import write_parquet_file, response

LEGACY_SCHEMA = StructType(
    [*StructType().add("ts", "string"), *schema.OFFER_SCHEMA[1:13]]
)

SCHEMAS = {
    "offers_raw": schema.OFFER_SCHEMA,
    "offers_incoming": schema.OFFER_SCHEMA,
    "offers_legacy": LEGACY_SCHEMA,
    "polls": schema.POLL_SCHEMA,
    "offer_payloads": schema.PAYLOAD_SCHEMA,
    "market_requests": schema.REQUEST_SCHEMA,
    "search_specs": schema.SEARCH_SPEC_SCHEMA,
}

# Anchors are midnights and query window bounds. Offsets put snapshots on and near each threshold.
_ANCHORS = ("04-29T00:00", "05-08T00:00", "05-09T12:00", "05-11T09:03", "05-11T17:00")
_OFFSETS = (-172_801, -172_800, -86_400, -3601, -200, -1, 0, 1, 360, 3960)
_LATEST_TS = datetime(2026, 5, 11, 23, 57, tzinfo=UTC)
SNAPSHOTS = sorted(
    {
        datetime.fromisoformat(f"2026-{anchor}Z") + timedelta(seconds=offset)
        for anchor in _ANCHORS
        for offset in _OFFSETS
    }
    | {
        _LATEST_TS,
        _LATEST_TS - timedelta(hours=168),
        _LATEST_TS - timedelta(hours=168, seconds=1),
    }
)

_FLAG_VALUES = [0, 0, 0, 1, 1, 1, None, 2, -1]
_ATTRIBUTE_VALUES = {
    "machine_id": [0, 7, 7, 7, 7, -3, 2**40, *range(100, 130)],
    "gpu_name": [
        *["Korvel K470"] * 6,
        *[
            "korvel k470 ",
            "KORVEL-K570",
            "Korvel\nK570",
            "\N{KELVIN SIGN}470",
            "Ž T90 🚀",
            "ﬁ t90",
        ],
        *[' T90 "x",\ty\\', "#1\r\nT90\r", "", None],
    ],
    "num_gpus": [1, 1, 1, 1, 2, 2, 8, 10, 11, 12, 0, -2, None],
    "gpu_frac": [1.0, 1.0, 1.0, 0.999, 0.9989, 0.5, 0.0, -1.0, None],
    "gpu_total_ram_gb": [0.0, 11.9, 12.0, 24.0, 384.0, 1e9, -1.0, None],
    "dph_total_usd": [
        0.1,
        0.1235,
        0.25,
        0.5,
        1.0,
        1.0005,
        2.675,
        4.0,
        40.0,
        1e-7,
        0.0,
        -1.5,
        None,
    ],
    "reliability2": [0.0, 0.9, 1.0, 98.5, -0.1, None],
    "geolocation": ["North, XA", "North, XA", 'Hall "C"\n霧', " ", "", None],
    "type": ["on-demand", "on-demand", "interruptible", "On-Demand", "any", "", None],
    "verified": _FLAG_VALUES,
    "deverified": [0, 0, 0, *_FLAG_VALUES],
}
_STATES = [
    *["available"] * 6,
    *["rented"] * 5,
    "unavailable",
    "unknown",
    "Rented",
    "",
    None,
]
_STATUS_VALUES = {
    "availability_state": _STATES,
    "rentable": _FLAG_VALUES,
    "rented": _FLAG_VALUES,
}

_JSON_VALUES = [
    *[
        None,
        True,
        False,
        0,
        0.0,
        1,
        -2,
        7,
        200,
        201,
        24576,
        1_000_001,
        2**31,
        2**53 + 1,
    ],
    *[0.5, -0.7, 2.75, 470.0, 1e30, [], [1], {}, {"id": 3}],
    *[
        "",
        " ",
        "0",
        "1",
        "+5",
        "-07",
        "3.7",
        "1.0",
        ".5",
        "3e-1",
        "5.",
        "1_000",
        "1.5d",
        "NaN",
    ],
    *[
        "\u2003 4\n",
        "\xa0On\t",
        "٣",
        "9" * 20,
        "N",
        "t",
        "true",
        " Verified ",
        "deverified",
    ],
    *["on-demand", "interruptible", "Korvel K470", 'say "\\hi"', "霧 🚀"],
]
_JSON_KEYS = [*normalize.KNOWN_KEYS, "external", "ID", "odd key"]
_SOURCE_STATES = [None, None, "", "all", "available", "\tRENTED ", "unavailable"]
_INVALID_OFFERS = [
    None,
    "",
    "null",
    "[]",
    "17",
    '"{}"',
    '{"id": 1',
    '{"id": 1} x',
    "{}{}",
    "{'id': 1}",
]
_ENVELOPES = [
    *['{"offers": %s}'] * 12,
    '{"notes": ["x"], "offers": %s}',
    '{"offers": [], "matches": %s}',
    '{"offers": null, "matches": 0.0, "data": "", "result": %s}',
    '{"z": %s, "a": [{"id": 5}], "offers": {"n": 1}, "matches": [{"id": 6}]}',
    '{"odd.key [0]": %s, "a": [{"id": 5}]}',
    ' {"offers": "0", "data": %s}\n',
    '{"offers": %s} trailing',
    '{"data": {"offers": %s}}',
    "%s",
]
_LEGACY_TIMES = [
    *[
        "2026-04-25T03:05:26Z",
        "2026-04-25T03:05:26",
        "2026-04-24",
        "\u2003 2026-04-24\n",
    ],
    *["2026-04-25T00:32:13+05:30", "2026-04-24T19:05:26-08:00", "1969-12-31T23:59:59"],
    *[
        "",
        "2026-04-31",
        "2026-02-29T00:00:00Z",
        "2026-4-25",
        "2026-04-25T03:05",
        "2026-04-25Z",
    ],
    *["2026-04-25 03:05:26", "2026-04-25T24:00:00", "2026-04-25T03:05:26.5Z"],
    *["2026-04-25T03:05:60", "2024-02-29"],
]


@cache
def tables() -> dict[str, list[dict]]:
    """Return deterministically generated rows, keyed by table name."""
    rng = random.Random(7)
    listings = {
        offer_id: _sample_fields(rng, _ATTRIBUTE_VALUES)
        for offer_id in [0, -5, 2**40, *range(1, 40)]
    }
    late_timestamps = [
        SNAPSHOTS[3],
        SNAPSHOTS[0] - timedelta(days=1),
        SNAPSHOTS[9] + timedelta(seconds=7),
    ]
    legacy_rows = _generate_offers(rng, listings, SNAPSHOTS[:3])
    return {
        "offers_raw": _generate_offers(
            rng, listings, [*SNAPSHOTS, _LATEST_TS, _LATEST_TS, _LATEST_TS]
        ),
        "offers_incoming": _generate_offers(
            rng,
            listings | {99: listings[1]},
            [*late_timestamps, _LATEST_TS, _LATEST_TS + timedelta(minutes=6)],
        ),
        "offers_legacy": [
            row | {"ts": _LEGACY_TIMES[i % len(_LEGACY_TIMES)]}
            for i, row in enumerate(legacy_rows)
        ],
        "polls": _generate_polls(rng),
        "offer_payloads": [
            _generate_payload(rng, payload_id) for payload_id in range(1500)
        ],
        "market_requests": [
            _generate_request(rng, request_id) for request_id in range(1500)
        ],
        "search_specs": [
            {"spec_id": 1},
            {"spec_id": 2, "rented": True, "extra_filters": "{"},
        ],
    }


def write_dataset(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, table_schema in SCHEMAS.items():
        write_parquet_file(
            output_dir / f"{name}.parquet", rows_by_table.get(name, []), table_schema
        )
    return str(output_dir)


def _sample_fields(rng: random.Random, choices: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _generate_offers(
    rng: random.Random, listings: dict[int, dict], timestamps: list[datetime]
) -> list[dict]:
    rows = []
    for ts in timestamps:
        for offer_id, attributes in listings.items():
            for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 1, 2, 3])):
                overrides = {
                    k: v
                    for k, v in _sample_fields(rng, _ATTRIBUTE_VALUES).items()
                    if rng.random() < 0.08
                }
                if offer_id % 8:
                    overrides.pop("machine_id", None)
                row = (
                    {"ts": ts, "offer_id": offer_id}
                    | attributes
                    | overrides
                    | _sample_fields(rng, _STATUS_VALUES)
                )
                rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _generate_raw_offer(rng: random.Random) -> dict:
    keys = rng.sample(_JSON_KEYS, rng.choice([0, 3, 10, 20, 30]))
    return {key: rng.choice(_JSON_VALUES[: rng.choice([5, 99])]) for key in keys}


def _generate_payload(rng: random.Random, payload_id: int) -> dict:
    offer_json = json.dumps(_generate_raw_offer(rng), ensure_ascii=rng.random() < 0.5)
    return {
        "payload_id": payload_id,
        "ts": rng.choice(SNAPSHOTS),
        "source_state": rng.choice(_SOURCE_STATES),
        "offer": rng.choice(_INVALID_OFFERS) if payload_id % 20 == 0 else offer_json,
    }


def _generate_response(rng: random.Random, state: str | None) -> dict | None:
    elements = [
        rng.choice([_generate_raw_offer(rng)] * 5 + [None, 3, "{}", [{}]])
        for _ in range(4)
    ]
    body = rng.choice(_ENVELOPES) % json.dumps(elements[: rng.randrange(5)])
    faulty_responses = [
        *[response(state, body, status=status) for status in (None, 429, 500)],
        *[
            response(state, body, content_type=content_type)
            for content_type in (None, "text/html", "X/JSON; q=1")
        ],
        *[
            response(state, invalid_body)
            for invalid_body in (None, "", " ", body[:-2], "null")
        ],
        None,
    ]
    return (
        rng.choice(faulty_responses) if rng.random() < 0.12 else response(state, body)
    )


def _generate_polls(rng: random.Random) -> list[dict]:
    all_states = list(schema.SEARCH_STATES)
    state_lists = [
        *[all_states] * 12,
        all_states[::-1],
        all_states[:2],
        [*all_states, "rented"],
        [],
    ]
    state_lists += [["available", "Rented", "unavailable"], [None, *all_states[1:]]]
    polls = [
        {
            "poll_id": poll_id,
            "ts": rng.choice(SNAPSHOTS[:20]),
            "responses": [
                _generate_response(rng, state) for state in rng.choice(state_lists)
            ],
        }
        for poll_id in range(300)
    ]
    polls.append({"poll_id": -1, "ts": SNAPSHOTS[0], "responses": None})
    return polls + rng.choices(polls, k=60)


def _generate_request(rng: random.Random, request_id: int) -> dict:
    offset_seconds = rng.choice(
        [0, 0, 0, 1e-6, -1e-6, 0.5, 3600, 3600.000001, 86_400, -9e6, 9e6]
    )
    return {
        "request_id": request_id,
        "asked_at": rng.choice(SNAPSHOTS) + timedelta(seconds=offset_seconds),
        "gpu_name": rng.choice(
            [*["Korvel K470"] * 20, "unheard of", *_ATTRIBUTE_VALUES["gpu_name"]]
        ),
        "num_gpus": rng.choice(_ATTRIBUTE_VALUES["num_gpus"]),
        "host_tier": rng.choice([*schema.HOST_TIERS, "all", None, "Verified", ""]),
        "lookback_hours": rng.choice([1, 1, 24, 48, 168, None, 0, -1, 2**31 - 1]),
    }
