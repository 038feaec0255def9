"""Check that live tables match their batch SQL across micro-batches, a crash and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest

from offerlens.jobs.collector import collect_snapshots
from offerlens.plans import streams
from offerlens.schema import POLL_SCHEMA
from offerlens.sources import files, history
from offerlens.streaming import machines, market, offers, polls
from offerlens.streaming.feed import Feed
from offerlens.streaming.live import LoggedLiveTable
from tests import odd_data
from tests.builders import (
    at,
    read_data_files,
    make_df,
    write_parquet_file,
    offer,
    make_poll,
    collect_tuples,
)
from tests.faults import stopped_at
from tests.reads import parquet_reads

DAY = 24 * 60


def in_any_order(rows):
    return [rows[offset::3] for offset in range(3)]


def in_time_order(rows):
    """Split rows between closely spaced snapshots so that transitions cross batch boundaries."""
    boundaries = (odd_data.SNAPSHOTS[7], odd_data.SNAPSHOTS[-4])
    return [
        [
            row
            for row in rows
            if sum(row["ts"] > boundary for boundary in boundaries) == n
        ]
        for n in range(3)
    ]


JOBS = [
    (polls.PollHealth, streams.stream_poll_health, in_any_order),
    (market.HourlyUtilization, streams.stream_hourly_utilization, in_any_order),
    (market.RollingUtilization, streams.stream_rolling_utilization, in_any_order),
    (market.LatestMarket, streams.stream_latest_market, in_any_order),
    (offers.TimeToRent, streams.stream_time_to_rent, in_any_order),
    (offers.OfferOccupancy, streams.stream_offer_occupancy, in_time_order),
    (offers.OfferOccupancy, streams.stream_offer_occupancy, in_any_order),
    (machines.ClearingEvents, streams.stream_clearing_events, in_time_order),
    (machines.ClearingEvents, streams.stream_clearing_events, in_any_order),
    (machines.MachineSessions, streams.stream_machine_sessions, in_time_order),
    (machines.MachineSessions, streams.stream_machine_sessions, in_any_order),
]


class StreamingJobRunner:
    """Write source files and restart a job from its checkpoint to process all available data."""

    def __init__(self, spark, folder: Path, job, **options):
        self.folder = folder
        self.job = job(spark, str(folder / "table"), **options)
        self.feed = Feed(str(folder / "source"), str(folder / "checkpoint"))
        self.files = 0

    def feed_in(self, rows):
        self.files += 1
        write_parquet_file(
            self.folder / "source" / f"{self.files}.parquet",
            rows,
            self.job.source_schema,
        )
        return self.resume()

    def resume(self):
        self.job.start(self.feed).awaitTermination()
        return self.job.result()

    def stopped_before_commit(self, batch_id):
        """Inject a failure at the last step of applying a batch, after all other writes."""
        if isinstance(self.job, LoggedLiveTable):
            segment_prefix = f"{self.job.table.path}/{batch_id:09}"
            return stopped_at(
                files, "move", when=lambda _, src, dst: dst.startswith(segment_prefix)
            )
        return stopped_at(
            files, "touch", when=lambda _, path: path.endswith(f"/_applied/{batch_id}")
        )

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash just after the table write."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.folder / "checkpoint" / "commits" / name).unlink(missing_ok=True)


def test_late_row_updates_or_retracts_time_to_rent(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, offers.TimeToRent)
    runner.feed_in(
        [offer(0, 1), offer(0, 2), offer(60, 1, "rented"), offer(60, 2, "rented")]
    )
    result = runner.feed_in([offer(-60, 1), offer(-60, 2, "rented")])
    assert collect_tuples(result) == [(1, at(-60), at(60), 2.0)]


def test_rows_read_ahead_during_recompute_are_not_double_counted(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, offers.OfferOccupancy)
    runner.feed = replace(runner.feed, max_files=1)
    runner.feed_in([offer(0, 1), offer(30, 1)])
    for minutes in (12, 18, 60, -6):
        write_parquet_file(
            tmp_path / "source" / f"at{minutes}.parquet", [offer(minutes, 1, "rented")]
        )
    totals = collect_tuples(
        runner.resume(), "samples", "available_seconds", "api_rented_seconds"
    )
    assert totals == [(6, (12 + 30) * 60, (6 + 6 + 12 + 6) * 60)]


def test_new_snapshot_only_appends_and_late_snapshot_scans_only_its_date(
    spark, tmp_path
):
    runner = StreamingJobRunner(spark, tmp_path, offers.OfferOccupancy)

    def write_snapshots(*minutes):
        df = make_df(
            spark, [offer(minute, n) for minute in minutes for n in range(1, 11)]
        )
        history.write_batch(df, runner.feed.source, history.new_batch_id())

    write_snapshots(*(day * DAY + 6 * n for day in range(9) for n in range(20)))
    runner.resume()
    files_before = read_data_files(tmp_path / "table")
    write_snapshots(8 * DAY + 200)
    with parquet_reads(spark, "last_ts") as table_reads, parquet_reads(
        spark, "machine_id"
    ) as source_reads:
        runner.job.start(runner.feed).awaitTermination()
    # These metrics exclude the streaming query's scan of its own micro-batch.
    assert (table_reads["rows"], source_reads["rows"]) == (0, 0) and table_reads[
        "files"
    ]
    assert files_before.items() < read_data_files(tmp_path / "table").items()
    assert runner.job.table.entries(since_batch=1).count() == 10

    write_snapshots(3 * DAY + 3)
    with parquet_reads(spark, "machine_id") as source_reads:
        result = runner.resume()
    assert source_reads["rows"] == 210
    assert set(collect_tuples(result, "samples", "total_seconds")) == {
        (182, (8 * DAY + 206) * 60)
    }


def test_late_snapshot_updates_adjacent_events(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, machines.ClearingEvents)
    runner.feed_in(
        [
            offer(0, 1),
            offer(0, 2),
            offer(3 * DAY, 1, "rented"),
            offer(3 * DAY, 3, "rented"),
        ]
    )
    result = runner.feed_in([offer(DAY, 2, "rented"), offer(DAY, 3)])
    assert sorted(collect_tuples(result, "machine_id", "prev_ts", "ts")) == [
        (20, at(0), at(DAY)),
        (30, at(DAY), at(3 * DAY)),
    ]


def test_events_are_complete_when_end_snapshot_spans_batches(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, machines.ClearingEvents)
    runner.feed_in([offer(0, 1), offer(0, 2), offer(6, 1, "rented")])
    result = runner.feed_in([offer(6, 1, "rented"), offer(6, 2, "rented")])
    assert sorted(collect_tuples(result, "machine_id", "matches")) == [(10, 2), (20, 1)]


def test_events_are_complete_when_start_snapshot_spans_batches(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, machines.ClearingEvents)
    runner.feed_in([offer(0, 1)])
    runner.feed_in([offer(0, 1), offer(0, 2)])
    result = runner.feed_in([offer(6, 1, "rented"), offer(6, 2, "rented")])
    assert sorted(collect_tuples(result, "machine_id", "matches")) == [(10, 2), (20, 1)]
    assert runner.job.events.entries().filter("matches > 0").count() == 2


def test_watermark_bounds_hourly_state(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, market.HourlyUtilization, watermark="1 hour"
    )
    write_parquet_file(
        tmp_path / "source" / "day.parquet", [offer(hour * 60, 1) for hour in range(24)]
    )
    query = runner.job.start(runner.feed)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert runner.job.result().count() == 24
    assert len(read_data_files(tmp_path / "table")) == 1


def test_rejects_new_checkpoint_for_existing_table(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, market.LatestMarket)
    runner.feed_in([offer(0, 1)])
    with pytest.raises(ValueError, match="counted twice"):
        runner.job.start(Feed(runner.feed.source, str(tmp_path / "another")))


def test_running_job_processes_new_collector_output(spark, tmp_path):
    table_path = tmp_path / "offers"
    table_path.mkdir()
    job = offers.TimeToRent(spark, str(tmp_path / "waits"))
    query = job.start(
        Feed(str(table_path), str(tmp_path / "checkpoint"), every="1 second")
    )
    try:
        poll_rows = [
            make_poll(1, 0, available=[7]),
            make_poll(2, 30, rented=[7]),
            {"poll_id": 3, "ts": at(9)},
        ]
        landing_path = write_parquet_file(
            tmp_path / "landing" / "a.parquet", poll_rows, POLL_SCHEMA
        )
        collect_snapshots(spark, landing_path, str(table_path))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result()) == [(7, at(0), at(30), 0.5)]
