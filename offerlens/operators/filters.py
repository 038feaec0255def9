"""Filters on the snapshot table by time, host tier, cohort and GPU."""

import operator
import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_micros

from offerlens.functions import market, utc
from offerlens.functions.text import contains_any
from offerlens.schema import HOST_TIERS, NEWEST_DATE, OFFER_COLUMNS

# The same tiers as `market.own_tier`, as plain comparisons to allow Parquet predicate pushdown.
_TIER_CONDITIONS = {
    "all": "true",
    "verified": "verified = 1 AND deverified = 0",
    "deverified": "deverified = 1",
    "unverified": "verified = 0 AND deverified = 0",
}

MAX_LISTED_SNAPSHOTS = 1000

Tokens = str | Iterable[str | int] | None


def get_latest_timestamp(offers: DataFrame) -> datetime | None:
    """Return the table's maximum `ts`, or None if the table is empty.

    If `read_offers` detected date partitioning, only the latest partition is scanned, falling back
    to a full scan if it has no timestamps.
    """

    def get_max_ts(rows: DataFrame) -> datetime | None:
        [(micros,)] = rows.agg(unix_micros(F.max("ts"))).collect()
        return None if micros is None else utc.EPOCH + timedelta(microseconds=micros)

    metadata = (
        offers.schema["snapshot_date"].metadata
        if "snapshot_date" in offers.columns
        else {}
    )
    if NEWEST_DATE not in metadata:
        return get_max_ts(offers)
    latest_partition = offers.filter(
        col("snapshot_date") >= date.fromisoformat(metadata[NEWEST_DATE])
    )
    return get_max_ts(latest_partition) or get_max_ts(offers)


def latest_ts_literal(offers: DataFrame, hours_earlier: int = 0) -> Column:
    """Return the table's maximum `ts` minus `hours_earlier` as a timestamp literal."""
    latest_ts = get_latest_timestamp(offers)
    return lit(latest_ts and latest_ts - timedelta(hours=hours_earlier)).cast(
        "timestamp"
    )


def latest_snapshot(offers: DataFrame) -> DataFrame:
    """Return the rows at the table's maximum `ts`, rather than each offer's latest row."""
    return filter_trailing_hours(offers, 0)


def filter_trailing_hours(offers: DataFrame, hours: int | None) -> DataFrame:
    """Return rows at most `hours` older than the latest snapshot, or all if `hours` is None."""
    if hours is None:
        return offers
    if hours < 0:
        raise ValueError(f"The lookback must not be negative, but is {hours} hours.")
    latest_ts = get_latest_timestamp(offers)
    return _filter_between(
        offers, latest_ts and latest_ts - timedelta(hours=hours), None
    )


def filter_recent_cohort(
    offers: DataFrame,
    lookback_hours: int | None,
    since: utc.Instant | None,
    gpu_name: str | None,
    num_gpus: int | None,
) -> DataFrame:
    """Apply `filter_cohort` to rows from `since` on or, if unset, the trailing `lookback_hours`."""
    recent = (
        filter_trailing_hours(offers, lookback_hours)
        if since is None
        else filter_time_window(offers, since)
    )
    return filter_cohort(recent, gpu_name, num_gpus)


def filter_time_window(
    offers: DataFrame,
    since: utc.Instant | None = None,
    until: utc.Instant | None = None,
) -> DataFrame:
    """Return the rows with `since <= ts <= until`. Both bounds are optional."""
    start, end = (
        None if bound is None else utc.to_instant(bound) for bound in (since, until)
    )
    if start and end and end <= start:
        raise ValueError(
            f"until ({end.isoformat()}) must be after since ({start.isoformat()})."
        )
    return _filter_between(offers, start, end)


def filter_dates(offers: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter to the given UTC dates, using predicates that allow partition or row group pruning."""
    dates = sorted(dates)
    if "snapshot_date" in offers.columns:
        return offers.filter(col("snapshot_date").isin(dates))
    if dates:
        first, last = (utc.to_instant(day.isoformat()) for day in (dates[0], dates[-1]))
        offers = _filter_between(
            offers, first, last + timedelta(days=1, microseconds=-1)
        )
    return offers.filter(utc.to_utc_date().isin(dates))


def get_snapshot(offers: DataFrame, ts: utc.Instant | None = None) -> DataFrame:
    """Return the rows of the snapshot taken at `ts`, defaulting to the latest snapshot."""
    if ts is None:
        return latest_snapshot(offers)
    return _filter_between(offers, utc.to_instant(ts), utc.to_instant(ts))


def filter_snapshots(offers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows whose `ts` appears in `snapshots`.

    Up to `MAX_LISTED_SNAPSHOTS` timestamps become an IN predicate, so the scan can skip the files
    of other snapshots. Longer lists use a left semi join.
    """
    epoch_micros = [
        row[0]
        for row in snapshots.select(unix_micros("ts")).take(MAX_LISTED_SNAPSHOTS + 1)
    ]
    if len(epoch_micros) > MAX_LISTED_SNAPSHOTS:
        return offers.join(snapshots, "ts", "left_semi")
    instants = [utc.EPOCH + timedelta(microseconds=micros) for micros in epoch_micros]
    if "snapshot_date" in offers.columns:
        offers = filter_dates(offers, {instant.date() for instant in instants})
    return offers.filter(col("ts").isin(instants))


def tier_condition(tier: str) -> str:
    """Return the SQL condition for `tier`, which must be one of `HOST_TIERS`."""
    if tier not in HOST_TIERS:
        raise ValueError(
            f"Unknown host tier {tier!r}; choose one of {', '.join(HOST_TIERS)}."
        )
    return _TIER_CONDITIONS[tier]


def host_tier(offers: DataFrame, tier: str = "all") -> DataFrame:
    """Filter to one host tier. A row with a null flag may match no tier except 'all'."""
    return offers.filter(tier_condition(tier))


def register_tier_views(offers: DataFrame) -> None:
    """Register a temp view per host tier: `offers_raw` for 'all', otherwise `offers_<tier>`."""
    for tier in HOST_TIERS:
        view = host_tier(offers, tier).selectExpr(*OFFER_COLUMNS)
        view.createOrReplaceTempView(
            "offers_raw" if tier == "all" else f"offers_{tier}"
        )


def filter_cohort(
    offers: DataFrame, gpu_name: str | None = None, num_gpus: int | None = None
) -> DataFrame:
    """Return rows with non-null `gpu_name` and `num_gpus`, matching any given values exactly."""
    for column, value in (("gpu_name", gpu_name), ("num_gpus", num_gpus)):
        offers = offers.filter(
            isnotnull(column) if value is None else col(column) == value
        )
    return offers


def filter_gpus(
    offers: DataFrame, names: Tokens = None, counts: Tokens = None
) -> DataFrame:
    """Return rows whose `gpu_name` contains one of `names` and whose `num_gpus` is in `counts`.

    Both accept a comma-separated string or a list of them. Blank tokens and non-integer counts are
    dropped, and an empty token list applies no filter. See `contains_any` for wildcards.
    """
    if name_tokens := _parse_tokens(names):
        offers = offers.filter(contains_any(col("gpu_name"), name_tokens))
    if gpu_counts := [
        int(token)
        for token in _parse_tokens(counts)
        if re.fullmatch("[+-]?[0-9]+", token)
    ]:
        offers = offers.filter(col("num_gpus").isin(gpu_counts))
    return offers


def with_dimensions(offers: DataFrame) -> DataFrame:
    """Add `gpus`, `rental_type`, `verification_status` and `price_per_gpu` to every row."""
    return offers.withColumns(
        {
            "gpus": market.size_label(),
            "rental_type": market.rental_type(),
            "verification_status": market.verification_status(),
            "price_per_gpu": market.price_per_gpu(),
        }
    )


def _filter_between(
    offers: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    has_snapshot_date = "snapshot_date" in offers.columns
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound:
            offers = offers.filter(compare(col("ts"), lit(bound)))
            if has_snapshot_date:
                offers = offers.filter(compare(col("snapshot_date"), lit(bound.date())))
    return offers


def _parse_tokens(values: Tokens) -> list[str]:
    text = values if isinstance(values, str) else ",".join(map(str, values or ()))
    return [token for token in map(str.strip, text.split(",")) if token]
