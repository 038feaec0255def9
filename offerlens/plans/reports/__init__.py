"""Standard latest-snapshot and time-weighted occupancy reports, and their exports."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs import refresh
from offerlens.jobs.reports import (
    LatestOptions,
    OccupancyOptions,
    export_both_reports,
    export_slice,
    run_reports,
)
from offerlens.operators import latest, occupancy
from offerlens.session import work_folder
from offerlens.sources.dataset import Dataset

# These filters mimic raw user input: the blank name and the invalid count "x" are ignored.
WATCHED_MODELS = LatestOptions(
    names="k470, ,KORVEL_K570,t90", counts="1,2,x,4,8", sort="-ex_price_per_gpu"
)
BUSIEST_OFFERS = OccupancyOptions(
    since="2026-04-29",
    until="2026-05-09T14:00:00+02:00",
    min_samples=4,
    min_total_minutes=60,
    limit=50,
)
DEVICE_WINDOW = {"since": "2026-05-08T00:00:00Z", "until": "2026-05-11T09:03:00Z"}
VERIFIED_SLICE = {
    "since": "2026-04-29T00:00:00Z",
    "until": "2026-05-11T17:00:00Z",
    "tier": "verified",
    "names": "korvel,t90",
    "counts": "1,2,4,8,12",
}


def latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main report: GPU models and sizes by current utilisation, with revenue per GPU."""
    return _export_report(spark, folder, "latest")


def latest_report_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main report for `WATCHED_MODELS`, with rows numbered by revenue per GPU."""
    report = _export_report(spark, folder, "latest", latest_options=WATCHED_MODELS)
    return latest.number_report(report, WATCHED_MODELS.sort)


def latest_report_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and export the main report separately for verified hosts and all other hosts."""
    return _export_report(
        spark, folder, "latest", latest_options=LatestOptions(split_verified=True)
    )


def occupancy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each offer's hours and share of time in the available, rented and unknown states."""
    return _export_report(spark, folder, "occupancy")


def occupancy_report_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return a time window's top 50 offers by occupancy that meet sample and duration minimums."""
    report = _export_report(
        spark, folder, "occupancy", occupancy_options=BUSIEST_OFFERS
    )
    return occupancy.numbered_top_occupancy(report, BUSIEST_OFFERS.limit)


def combined_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export both reports as TSV and return the records read back from the files."""
    table_path = Dataset(spark, folder).path("offers_raw")
    return export_both_reports(spark, table_path, work_folder(spark, "reports"))


def collect_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all four sources into one history table and return the records of both reports."""
    table_names = ("offers_legacy", "offers_raw", "offers_incoming", "polls")
    output_dir = work_folder(spark, "refresh")
    sources = refresh.Sources(*map(Dataset(spark, folder).path, table_names))
    return refresh.collect_and_report(
        spark, sources, f"{output_dir}/offers", f"{output_dir}/published"
    )


def offer_slice_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export offers matching `VERIFIED_SLICE` as CSV and return the rows read back."""
    offers = Dataset(spark, folder).offers()
    return export_slice(offers, work_folder(spark, "slice"), **VERIFIED_SLICE)


def latest_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the latest snapshot by model, rental type and verification for the dashboard."""
    return latest.latest_utilization(Dataset(spark, folder).offers())


def whole_gpu_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest snapshot's flag-based utilisation per model, excluding fractional GPUs."""
    return latest.whole_gpu_utilization(Dataset(spark, folder).offers())


def sample_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all-time utilisation per GPU model and size, including those no longer listed."""
    return latest.sample_occupancy(Dataset(spark, folder).offers())


def daily_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main report's end-of-day rankings to track rank changes."""
    return latest.daily_rank_history(Dataset(spark, folder).offers())


def device_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time flagged as rented per offer, machine and GPU model over the full history."""
    return occupancy.device_occupancy(Dataset(spark, folder).offers())


def device_occupancy_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time flagged as rented per offer, machine and GPU model within `DEVICE_WINDOW`."""
    return occupancy.device_occupancy(Dataset(spark, folder).offers(), **DEVICE_WINDOW)


def machine_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each machine's rental revenue, in total and per listed GPU hour."""
    return occupancy.machine_earnings(Dataset(spark, folder).offers())


def daily_gpu_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute offered GPU hours, rented GPU hours and spend per day and GPU model."""
    return occupancy.daily_gpu_hours(Dataset(spark, folder).offers())


def _export_report(spark: SparkSession, folder: str, mode: str, **options) -> DataFrame:
    table_path = Dataset(spark, folder).path("offers_raw")
    return run_reports(
        spark, table_path, work_folder(spark, "reports"), mode, **options
    )[mode]
