"""Streaming queries. Each starts from a new checkpoint and processes all available input."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs.collector import Collector
from offerlens.session import work_folder
from offerlens.sources.dataset import Dataset
from offerlens.streaming import machines, market, offers, polls
from offerlens.streaming.feed import Feed
from offerlens.streaming.live import LiveTable

# Limit files per micro-batch so a restart reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 5000


def stream_collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest polls as they arrive and count the rows each snapshot added to the table."""
    output_dir = work_folder(spark, "stream")
    config = Feed(
        Dataset(spark, folder).path("polls"),
        f"{output_dir}/state",
        max_files=FILES_PER_BATCH,
    )
    polls.start_collector(spark, config, f"{output_dir}/offers").awaitTermination()
    return Collector(spark, f"{output_dir}/offers").snapshot_counts()


def stream_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain counts of throttled, failed and malformed responses per hour and search."""
    return _run_streaming_job(spark, folder, polls.PollHealth, source="polls")


def stream_hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly occupancy per cohort."""
    return _run_streaming_job(spark, folder, market.HourlyUtilization)


def stream_rolling_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain rolling six-hour occupancy and mean price per GPU model and region."""
    return _run_streaming_job(spark, folder, market.RollingUtilization)


def stream_latest_market(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a serving table of each cohort's latest supply, occupancy and minimum price."""
    return _run_streaming_job(spark, folder, market.LatestMarket)


def stream_offer_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each offer's time-weighted occupancy without rescanning its history."""
    return _run_streaming_job(spark, folder, offers.OfferOccupancy)


def stream_time_to_rent(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each offer's time to rent, correcting it for late-arriving rows."""
    return _run_streaming_job(spark, folder, offers.TimeToRent)


def stream_clearing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Emit clearing prices when machines transition from available to rented."""
    return _run_streaming_job(spark, folder, machines.ClearingEvents)


def stream_machine_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Track each machine's continuous online sessions."""
    return _run_streaming_job(spark, folder, machines.MachineSessions)


def _run_streaming_job(
    spark: SparkSession, folder: str, job: type[LiveTable], source: str = "offers_raw"
) -> DataFrame:
    output_dir = work_folder(spark, "stream")
    config = Feed(
        Dataset(spark, folder).path(source),
        f"{output_dir}/state",
        max_files=FILES_PER_BATCH,
    )
    live_table = job(spark, f"{output_dir}/table")
    live_table.start(config).awaitTermination()
    return live_table.result()
