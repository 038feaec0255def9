"""Tests that the collector ingests each poll exactly once across reruns and failures."""

import json

import pytest

from offerlens.jobs import intake
from offerlens.jobs.collector import Collector, collect_snapshots
from offerlens.operators import partitioning
from offerlens.schema import PAYLOAD_SCHEMA, POLL_SCHEMA, REQUEST_SCHEMA
from offerlens.session import materialize
from offerlens.sources import history
from offerlens.streaming.feed import Feed
from offerlens.streaming.polls import start_collector
from tests.builders import (
    at,
    read_data_files,
    make_df,
    write_parquet_file,
    offer,
    make_poll,
    response,
    collect_tuples,
)
from tests.faults import stopped_at

THROTTLED_POLL = {
    "poll_id": 4,
    "ts": at(12),
    "responses": [response(body="x" * 300, status=429)],
}
POLLS = [
    make_poll(1, 0, available=[11, 11], rented=[12]),
    make_poll(1, 0, available=[11, 11], rented=[12]),
    make_poll(2, 6),
    make_poll(3, 24 * 60, unavailable=[31]),
    THROTTLED_POLL,
]


def stored_ids(collector):
    return sorted(
        offer_id for (offer_id,) in collect_tuples(collector.offers(), "offer_id")
    )


@pytest.fixture
def landing(tmp_path):
    return write_parquet_file(
        tmp_path / "landing" / "first.parquet", POLLS, POLL_SCHEMA
    )


def test_rerun_appends_only_new_polls(spark, tmp_path, landing):
    table = tmp_path / "offers"
    collect_snapshots(spark, landing, str(table))
    files_before = read_data_files(table)
    second_batch = [POLLS[0], make_poll(5, 0, rented=[51])]
    write_parquet_file(
        tmp_path / "landing" / "second.parquet", second_batch, POLL_SCHEMA
    )
    collector = collect_snapshots(spark, landing, str(table))

    assert stored_ids(collector) == [11, 11, 12, 31, 51]
    assert files_before.items() < read_data_files(table).items()
    assert collect_tuples(collector.rejected_polls(), "poll_id", "reason") == [
        (4, "http_status")
    ]
    assert sorted(collect_tuples(collector.stored_polls().drop("ts"))) == [
        (1, 2, 1, 0, 3),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 1, 1),
        (5, 0, 1, 0, 1),
    ]


def test_backfill_parses_without_shuffle_and_writes_one_file_per_day(
    spark, tmp_path, monkeypatch
):
    for file_no in range(3):
        polls = [
            make_poll(3 * day + file_no, day * 24 * 60 + file_no, available=[1])
            for day in range(4)
        ]
        landing = write_parquet_file(
            tmp_path / "backfill" / f"{file_no}.parquet", polls * 2, POLL_SCHEMA
        )
    monkeypatch.setattr(partitioning, "scan_load", lambda df: 1)
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr("offerlens.jobs.collector.materialize", materialize_spy)
    assert (
        stored_ids(collect_snapshots(spark, landing, str(tmp_path / "offers")))
        == [1] * 12
    )
    [parse_plan] = [plan for plan in plans if "FileScan" in plan]
    assert (
        "Exchange" not in parse_plan and len(read_data_files(tmp_path / "offers")) == 4
    )


def test_rerun_completes_partially_written_batch(spark, tmp_path, landing):
    table = str(tmp_path / "offers")
    original_write = history.write_batch

    def write_first_day(df, path, batch_id):
        original_write(df.filter("offer_id < 30"), path, batch_id)
        return True

    with stopped_at(history, "write_batch", when=write_first_day):
        collect_snapshots(spark, landing, table)
    assert stored_ids(Collector(spark, table)) == [11, 11, 12]

    collector = collect_snapshots(spark, landing, table)
    assert stored_ids(collector) == [11, 11, 12, 31]
    assert sorted(collect_tuples(collector.stored_polls(), "poll_id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_streaming_collector_resumes_and_ignores_late_duplicates(
    spark, tmp_path, landing
):
    table = str(tmp_path / "offers")
    config = Feed(landing, str(tmp_path / "checkpoint"), max_files=1)
    with stopped_at(history, "write_batch"):
        start_collector(spark, config, table).awaitTermination()
    second_batch = [*POLLS, make_poll(5, 0, rented=[51])]
    write_parquet_file(
        tmp_path / "landing" / "second.parquet", second_batch, POLL_SCHEMA
    )
    start_collector(spark, config, table).awaitTermination()

    assert sorted(collect_tuples(Collector(spark, table).snapshot_counts())) == [
        (at(0), 2, 2, 2, 0, 4),
        (at(24 * 60), 1, 0, 0, 1, 1),
    ]


def test_ingests_json_lines_and_quarantines_malformed_line(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    # The second line is intentionally truncated.
    lines = [
        json.dumps(POLLS[0], default=lambda ts: ts.isoformat()),
        '{"poll_id": 2, "ts": "20',
    ]
    (tmp_path / "landing" / "polls.json").write_text("\n".join(lines))
    collector = collect_snapshots(
        spark, str(tmp_path / "landing"), str(tmp_path / "t"), "json"
    )

    assert set(collect_tuples(collector.offers(), "ts", "offer_id")) == {
        (at(0), 11),
        (at(0), 12),
    }
    assert collect_tuples(collector.rejected_polls(), "reason") == [("unidentified",)]


def test_failed_responses_are_stored_once_with_truncated_body(spark, tmp_path):
    rejects_path = str(tmp_path / "rejects")
    for _ in range(2):
        assert (
            intake.validate_responses(
                make_df(spark, POLLS, POLL_SCHEMA), rejects_path
            ).count()
            == 10
        )
    rejected_df = spark.read.parquet(rejects_path)
    assert collect_tuples(rejected_df, "error", "body_start") == [
        ("http_status", "x" * 200)
    ]


def test_non_object_payloads_are_quarantined(spark, tmp_path):
    rows = [(n, at(0), None, text) for n, text in enumerate(["{}", "[]", "{", None])]
    quarantine = str(tmp_path / "quarantine")
    payloads = make_df(spark, rows, PAYLOAD_SCHEMA)
    assert (
        intake.normalize_payloads(
            payloads, str(tmp_path / "offers"), quarantine
        ).count()
        == 1
    )
    assert sorted(
        collect_tuples(spark.read.parquet(quarantine), "payload_id", "reason")
    ) == [
        (1, "not_an_object"),
        (2, "invalid_json"),
        (3, "invalid_json"),
    ]


@pytest.mark.parametrize(
    ("question", "rejected"),
    [
        ("market", [(1, "unknown_host_tier")]),
        ("utilization", [(1, "unknown_host_tier"), (2, "lookback_below_1")]),
    ],
)
def test_invalid_requests_are_quarantined(spark, tmp_path, question, rejected):
    params = [(None, None), ("Verified", 1), ("all", 0)]
    requests = make_df(
        spark, [(n, at(1), "K470", 1, *p) for n, p in enumerate(params)], REQUEST_SCHEMA
    )
    quarantine = str(tmp_path / "quarantine")
    results = intake.process_requests(
        question, requests, make_df(spark, [offer(0, 1)]), quarantine
    )
    assert collect_tuples(results, "available_count") == [(1,)] * (3 - len(rejected))
    assert (
        sorted(collect_tuples(spark.read.parquet(quarantine), "request_id", "reason"))
        == rejected
    )
