"""The command line: one subcommand per job."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlens import plans
from offerlens.jobs import (
    collector,
    compaction,
    derived,
    history,
    intake,
    refresh,
    reports,
)
from offerlens.operators import clearing, cohorts, pricing, utilization
from offerlens.operators.filters import filter_dates, register_tier_views
from offerlens.schema import HOST_TIERS, POLL_INTERVAL_SECONDS, REQUEST_SCHEMA
from offerlens.session import build_session
from offerlens.sources import delimited
from offerlens.sources.history import read_offers
from offerlens.sources.tables import read_table
from offerlens.streaming import machines, market, offers, polls
from offerlens.streaming.feed import Feed

LIVE_TABLES = {
    "poll-health": polls.PollHealth,
    "hourly-utilization": market.HourlyUtilization,
    "rolling-utilization": market.RollingUtilization,
    "latest-market": market.LatestMarket,
    "offer-occupancy": offers.OfferOccupancy,
    "time-to-rent": offers.TimeToRent,
    "clearing-events": machines.ClearingEvents,
    "machine-sessions": machines.MachineSessions,
}

# What a consumer can look up, with the options that it takes besides the cohort.
LOOKUPS = {
    "summary": (cohorts.cohort_lookup, ("tier", "since")),
    "market": (pricing.market_snapshot, ("tier", "ts")),
    "history": (utilization.utilization_history, ("tier", "since")),
    "hourly": (utilization.hourly_utilization, ("tier", "since")),
    "pairs": (clearing.snapshot_pairs, ("since",)),
    "clearing": (clearing.clearing_prices, ("tier", "since")),
}

_PATH_ARG_HELP = {
    "table": "the snapshot table",
    "landing": "the folder in which polls land",
    "legacy": "files of the older 13-column layout",
    "current": "the rows collected so far, in the current layout",
    "delivery": "a batch of snapshots",
    "requests": "the table of consumers' questions",
    "source": "the snapshot table, or the landing folder for jobs over polls",
    "output": "where the result goes",
    "quarantine": "where unusable input goes",
    "checkpoint": "the job's restart state",
}

Command = Callable[[SparkSession, Namespace], None]


def collect(spark: SparkSession, args: Namespace) -> None:
    """Store landed polls in the snapshot table, and show the rows that the newest ones added."""
    stored = collector.collect_snapshots(spark, args.landing, args.table, args.format)
    stored.stored_polls().orderBy("ts", "poll_id", ascending=False).show(truncate=False)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append a delivery's snapshots to the table, skipping those it has."""
    receipt = history.append_snapshots(read_offers(spark, args.delivery), args.table)
    receipt.groupBy("is_replay").sum("delivered_rows").show()


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Write files of the older layout and the current table as one new table."""
    history.migrate_history(
        spark, args.legacy, args.table, args.output, args.quarantine
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the days that have gained rows into few files, ordered by cohort and time."""
    compaction.compact_history(spark, args.table)


def collect_and_report(spark: SparkSession, args: Namespace) -> None:
    """Bring all sources into the table, then publish the daily rollup and both reports."""
    sources = refresh.Sources(args.legacy, args.current, args.delivery, args.landing)
    refresh.collect_and_report(spark, sources, args.table, args.output).show()


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the table with one row per offer and snapshot."""
    history.write_deduplicated(spark, args.table, args.output, args.quarantine)


def rollup(spark: SparkSession, args: Namespace) -> None:
    """Write the daily rollup: whole, for some dates, or for a delivery about to be appended."""
    stored = read_offers(spark, args.table)
    if args.delivery:
        derived.refresh_daily_rollup(
            stored, read_offers(spark, args.delivery), args.output
        )
    else:
        days = filter_dates(stored, args.date) if args.date else stored
        derived.write_daily_rollup(days, args.output)


def current_offers(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the table of each offer's last known row."""
    derived.merge_current_offers(read_offers(spark, args.delivery), args.output)


def tier_history(spark: SparkSession, args: Namespace) -> None:
    """Write each machine's periods in one host tier."""
    derived.write_machine_tier_history(read_offers(spark, args.table), args.output)


def model_catalog(spark: SparkSession, args: Namespace) -> None:
    """Write the table that maps each spelling of a GPU model to one name."""
    derived.write_model_catalog(read_offers(spark, args.table), args.output)


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up a cohort's market, history or clearing prices. The table is only read."""
    stored = read_offers(spark, args.table)
    register_tier_views(stored)
    look_up, options = LOOKUPS[args.view]
    chosen = {name: getattr(args, name) for name in ("gpu_name", "num_gpus", *options)}
    _write_or_show(look_up(stored, **chosen), args.output)


def report(spark: SparkSession, args: Namespace) -> None:
    """Export the latest report, the occupancy report or both, and show their first rows."""
    options = [
        kind(**{option.name: getattr(args, option.name) for option in fields(kind)})
        for kind in (reports.LatestOptions, reports.OccupancyOptions)
    ]
    separator = delimited.COMMA if args.csv else delimited.TAB
    written = reports.run_reports(
        spark, args.table, args.output, args.mode, *options, separator
    )
    for rows in written.values():
        rows.show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a slice of the table as CSV."""
    selection = (args.since, args.until, args.tier, args.names, args.counts)
    reports.export_slice(read_offers(spark, args.table), args.output, *selection)


def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of consumers' questions."""
    asked = read_table(spark, args.requests, REQUEST_SCHEMA)
    stored = read_offers(spark, args.table)
    _write_or_show(
        intake.process_requests(args.question, asked, stored, args.quarantine),
        args.output,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run the collector, or keep a result table current, as files arrive."""
    feed = Feed(args.source, args.checkpoint, args.every, args.max_files, args.format)
    if args.job == "collect":
        running = polls.start_collector(spark, feed, args.output)
    else:
        running = LIVE_TABLES[args.job](spark, args.output).start(feed)
    running.awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a dataset folder."""
    _write_or_show(plans.catalog()[args.name](spark, args.folder), args.output)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands; `run` in its result is the function to call."""
    parser = ArgumentParser(
        prog="offerlens", description="GPU rental marketplace analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *locations: str, **options) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        sub.set_defaults(run=run)
        for location in locations:
            sub.add_argument(
                f"--{location}", required=True, help=_PATH_ARG_HELP[location]
            )
        return sub

    _add_format_option(command(collect, "landing", "table"))
    command(append, "delivery", "table")
    command(migrate, "legacy", "table", "output", "quarantine")
    command(deduplicate, "table", "output", "quarantine")
    command(current_offers, "delivery", "output")
    command(tier_history, "table", "output")
    command(model_catalog, "table", "output")
    command(compact, "table")
    command(
        collect_and_report,
        "legacy",
        "current",
        "delivery",
        "landing",
        "table",
        "output",
    )
    _add_lookup_options(command(lookup, "table"))

    scope = command(rollup, "table", "output").add_mutually_exclusive_group()
    scope.add_argument("--delivery", help=_PATH_ARG_HELP["delivery"])
    scope.add_argument(
        "--date", action="append", type=date.fromisoformat, help="repeatable"
    )

    _add_report_options(_add_filter_options(command(report, "table", "output")))
    sliced = _add_filter_options(command(export, "table", "output"))
    sliced.add_argument("--tier", choices=HOST_TIERS, default="all")

    answers = command(answer, "requests", "table", "output", "quarantine")
    answers.add_argument("question", choices=intake.REQUEST_HANDLERS)

    live = _add_format_option(command(stream, "source", "output", "checkpoint"))
    live.add_argument("job", choices=["collect", *LIVE_TABLES])
    live.add_argument(
        "--every", help="such as '6 minutes'; by default, catch up and stop"
    )
    live.add_argument("--max-files", type=int, help="the most files in one batch")

    listing = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in plans.catalog().items()
    )
    named = command(
        query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    named.add_argument(
        "name", choices=plans.catalog(), metavar="NAME", help="see below"
    )
    named.add_argument("folder", help="holds the tables as <name>.parquet")
    named.add_argument(
        "--output", help="a new Parquet folder; by default, show the first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Wrong arguments and missing tables end with a message and status 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerlens").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"offerlens: {error}\n")


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()


def _add_format_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    return parser


def _add_filter_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--since", help="ISO 8601; a bare date is midnight, no offset means UTC"
    )
    parser.add_argument("--until", help="like --since; both ends are included")
    several = "comma-separated or repeated"
    parser.add_argument(
        "--gpu-name", dest="names", action="append", help=f"name parts, {several}"
    )
    parser.add_argument(
        "--gpu-count", dest="counts", action="append", help=f"sizes, {several}"
    )
    return parser


def _add_lookup_options(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=LOOKUPS, nargs="?", default="summary")
    parser.add_argument(
        "--gpu-name", help="the exact name; only the summary needs a cohort"
    )
    parser.add_argument("--gpu-count", dest="num_gpus", type=int)
    parser.add_argument(
        "--tier", choices=HOST_TIERS, default="all", help="pairs ignore it"
    )
    parser.add_argument(
        "--since", help="ISO 8601; without it, history and hourly cover a week"
    )
    parser.add_argument("--ts", help="the market's snapshot; by default the newest")
    parser.add_argument(
        "--output", help="a new Parquet folder; by default, show the first rows"
    )


def _add_report_options(parser: ArgumentParser) -> None:
    parser.add_argument("--mode", choices=reports.MODES, default="latest")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of TSV")
    latest = parser.add_argument_group(
        "latest report, which also takes the GPU filters"
    )
    latest.add_argument(
        "--sort", help="+column ascends; column or --sort=-column descends"
    )
    latest.add_argument(
        "--split-verified", action="store_true", help="rank verified hosts apart"
    )
    occupancy = parser.add_argument_group(
        "occupancy report, which also takes the time window"
    )
    occupancy.add_argument("--min-samples", type=int, default=2)
    occupancy.add_argument("--min-total-minutes", type=float, default=0)
    occupancy.add_argument(
        "--poll-interval", default=POLL_INTERVAL_SECONDS, help="in seconds"
    )
    occupancy.add_argument("--limit", type=int, help="keep only the busiest offers")
