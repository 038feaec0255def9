"""Jobs that run the reports and export them as delimited files for spreadsheets.

Exports are written to new directories. Existing output is never overwritten.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.functions.utc import Instant
from offerlens.operators import filters, latest, occupancy
from offerlens.schema import POLL_INTERVAL_SECONDS
from offerlens.session import materialize
from offerlens.sources import delimited
from offerlens.sources.history import read_offers

logger = logging.getLogger(__name__)

MODES = ("latest", "occupancy", "both")

UTILIZATION_CAVEAT = (
    "Assumed utilisation counts every offer with rentable=0 as in use, so offline hosts overstate "
    "it. The 'api' columns show only what the marketplace flags as rented."
)

SLICE_COLUMNS = (
    "ts",
    "offer_id",
    "machine_id",
    "gpu_name",
    "gpus",
    "geolocation",
    "rental_type",
    "price_per_gpu",
    "availability_state",
)


@dataclass(frozen=True)
class LatestOptions:
    """Options for `latest_report` and `sort_report`, and whether to split by verification."""

    names: filters.Tokens = None
    counts: filters.Tokens = None
    sort: str | None = None
    split_verified: bool = False


@dataclass(frozen=True)
class OccupancyOptions:
    """Options for `offer_occupancy` and `top_occupancy`."""

    since: Instant | None = None
    until: Instant | None = None
    min_samples: int = 2
    min_total_minutes: float = 0
    poll_interval: int | str | None = POLL_INTERVAL_SECONDS
    limit: int | None = None


def run_reports(
    spark: SparkSession,
    table: str,
    output: str,
    mode: str = "latest",
    latest_options: LatestOptions = LatestOptions(),
    occupancy_options: OccupancyOptions = OccupancyOptions(),
    separator: str = delimited.TAB,
) -> dict[str, DataFrame]:
    """Write the sorted reports selected by `mode` to subdirectories of `output`, and return them.

    The subdirectories are `occupancy` and `latest`, or `latest_<segment>` for a split report.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose one of {', '.join(MODES)}.")
    offers = read_offers(spark, table)
    reports, exports = {}, {}
    if mode != "latest":
        reports["occupancy"] = exports["occupancy"] = _build_occupancy_report(
            offers, occupancy_options
        )
    if mode != "occupancy":
        reports["latest"] = _build_latest_report(offers, latest_options)
        exports |= _build_latest_exports(reports["latest"], latest_options)
    logger.warning(UTILIZATION_CAVEAT)
    for name, rows in exports.items():
        delimited.write_delimited(rows, f"{output}/{name}", separator)
    return reports


def export_both_reports(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Export both reports as TSV and return the records read back from the files."""
    reports = run_reports(spark, table, output, "both")
    occupancy_df, latest_df = (
        delimited.read_numbered(spark, f"{output}/{name}", reports[name].schema)
        for name in ("occupancy", "latest")
    )
    return occupancy_df.selectExpr(
        "'occupancy' AS report",
        "record_no",
        "offer_id",
        "gpu_name",
        "NULL AS gpus",
        "samples",
        "assumed_rented_pct AS assumed_pct",
    ).union(
        latest_df.selectExpr(
            "'latest'",
            "record_no",
            "NULL",
            "gpu_name",
            "gpus",
            "offers_total",
            "util_pct_assumed",
        )
    )


def export_slice(
    offers: DataFrame,
    output: str,
    since: Instant | None = None,
    until: Instant | None = None,
    tier: str = "all",
    names: filters.Tokens = None,
    counts: filters.Tokens = None,
) -> DataFrame:
    """Write a slice of the history as CSV with its reporting dimensions, and read it back."""
    rows = filters.host_tier(filters.filter_time_window(offers, since, until), tier)
    rows = filters.with_dimensions(filters.filter_gpus(rows, names, counts))
    export = rows.selectExpr(*SLICE_COLUMNS)
    delimited.write_delimited(export, output, delimited.COMMA)
    return delimited.read_delimited(
        offers.sparkSession, output, export.schema, delimited.COMMA
    )


def _build_occupancy_report(offers: DataFrame, options: OccupancyOptions) -> DataFrame:
    per_offer = occupancy.offer_occupancy(
        offers,
        options.since,
        options.until,
        options.min_samples,
        options.min_total_minutes,
        options.poll_interval,
    )
    return materialize(occupancy.top_occupancy(per_offer, options.limit))


def _build_latest_report(offers: DataFrame, options: LatestOptions) -> DataFrame:
    build_report = (
        latest.latest_report_split if options.split_verified else latest.latest_report
    )
    report = build_report(offers, options.names, options.counts)
    return materialize(latest.sort_report(report, options.sort))


def _build_latest_exports(
    report: DataFrame, options: LatestOptions
) -> dict[str, DataFrame]:
    if not options.split_verified:
        return {"latest": report}
    return {
        f"latest_{segment}": report.filter(col("segment") == segment).drop("segment")
        for segment in latest.SEGMENTS
    }
