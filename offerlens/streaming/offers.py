"""Live tables with one row per offer that support out-of-order and arbitrarily late data.

Every snapshot updates nearly all active offers, so these tables append each batch's changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.operators.joins import lookup_join
from offerlens.operators.lifecycle import get_first_seen_times, hours_to_rent
from offerlens.operators.occupancy import DURATION_CONDITIONS, duration_aggregates
from offerlens.operators.timeline import with_durations
from offerlens.schema import OFFER_SCHEMA, POLL_INTERVAL_SECONDS
from offerlens.session import materialize
from offerlens.sources.tables import get_partition_values
from offerlens.streaming.live import MicroBatch, LoggedLiveTable

_FLAGS = ("rentable", "rented")
_OFFER_DAY_KEYS = ["offer_id", "date"]


class TimeToRent(LoggedLiveTable):
    """Time to first rental per offer.

    The table stores when each offer was first seen available and first seen rented. Each batch
    appends its own timestamps without reading existing ones. Offers that do not qualify, or no
    longer qualify, are excluded from the result.
    """

    schema = "offer_id bigint, ts_avail timestamp, ts_rented timestamp"

    def changes(self, batch: MicroBatch) -> DataFrame:
        return get_first_seen_times(batch.rows.filter("rented IN (0, 1)"))

    def merge(self, entries: DataFrame) -> DataFrame:
        min_timestamps = named_columns(
            ts_avail="min(ts_avail)", ts_rented="min(ts_rented)"
        )
        return entries.groupBy("offer_id").agg(*min_timestamps)

    def result(self) -> DataFrame:
        time_to_rent_df = self.table.read().withColumn("hours_to_rent", hours_to_rent())
        return time_to_rent_df.filter("hours_to_rent IS NOT NULL")


class OfferOccupancy(LoggedLiveTable):
    """Seconds spent in each state per offer.

    The table stores intervals: totals over consecutive rows for one offer and date, along with the
    last row's flags, which apply until the next interval starts. An in-order batch appends its own
    intervals. A late row causes that offer and date to be recomputed from the source, producing an
    interval with `replaces` set that supersedes the earlier ones.
    """

    schema = (
        "offer_id bigint, date date, samples bigint, first_ts timestamp, last_ts timestamp, "
        "total_seconds bigint, available_seconds bigint, assumed_rented_seconds bigint, "
        "unknown_seconds bigint, api_rented_seconds bigint, rentable int, rented int, "
        "replaces boolean"
    )

    def changes(self, batch: MicroBatch) -> DataFrame:
        new_intervals = _aggregate_intervals(batch.rows, replaces=False)
        if not self.table.exists():
            return new_intervals
        new_intervals = materialize(new_intervals)
        late_offer_days = materialize(self._late_days(new_intervals))
        if not (dates := get_partition_values(late_offer_days, "date")):
            return new_intervals
        # This may read rows the stream has not delivered yet. They are not double-counted, because
        # they are also treated as late when they arrive.
        source_df = lookup_join(
            batch.feed.read_days(self.spark, OFFER_SCHEMA, dates).withColumn(
                "date", utc.to_utc_date()
            ),
            late_offer_days,
            _OFFER_DAY_KEYS,
        )
        recomputed_intervals = _aggregate_intervals(
            source_df.filter("ts <= until"), replaces=True
        )
        return new_intervals.join(
            late_offer_days, _OFFER_DAY_KEYS, "left_anti"
        ).unionByName(recomputed_intervals)

    def merge(self, entries: DataFrame) -> DataFrame:
        first_valid_segment = (
            "max(IF(replaces, segment, 0)) OVER (PARTITION BY offer_id, date)"
        )
        entries_by_offer = entries.repartition("offer_id").withColumn(
            "since", expr(first_valid_segment)
        )
        return _merge_intervals(
            entries_by_offer.filter("segment >= since"), _OFFER_DAY_KEYS
        )

    def result(self) -> DataFrame:
        metrics = ("total", "available", "assumed_rented", "unknown", "api_rented")
        totals = _merge_intervals(self.table.read(), ["offer_id"])
        return totals.select(
            "offer_id",
            "samples",
            "last_ts",
            *(f"{metric}_seconds" for metric in metrics),
        )

    def _late_days(self, new_intervals: DataFrame) -> DataFrame:
        """Return the offer and date keys with late data, and `until`, the recomputation cutoff.

        A new interval is late if it starts at or before the end of a stored one with the same keys.
        """
        [(min_ts_micros,)] = new_intervals.select(
            F.min(unix_micros("first_ts"))
        ).collect()
        stored_end_times = (
            self.table.entries()
            .filter(col("date").isin(get_partition_values(new_intervals, "date")))
            .filter(col("last_ts") >= timestamp_micros(lit(min_ts_micros).cast("long")))
            .groupBy(_OFFER_DAY_KEYS)
            .agg(*named_columns(stored_until="max(last_ts)"))
        )
        late_intervals = new_intervals.join(stored_end_times, _OFFER_DAY_KEYS).filter(
            "first_ts <= stored_until"
        )
        return late_intervals.selectExpr(
            *_OFFER_DAY_KEYS, "greatest(last_ts, stored_until) AS until"
        )


def _aggregate_intervals(offers: DataFrame, replaces: bool) -> DataFrame:
    """Aggregate durations per offer and date, including the time range and the last row's flags."""
    return (
        with_durations(offers, per_day=True)
        .groupBy("offer_id", utc.to_utc_date().alias("date"))
        .agg(
            *named_columns(
                **duration_aggregates(), first_ts="min(ts)", last_ts="max(ts)"
            ),
            *named_columns(
                **{flag: f"max(IF(is_last, {flag}, NULL))" for flag in _FLAGS}
            ),
        )
        .withColumn("replaces", lit(replaces))
    )


def _merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Sum intervals by key, counting each one's last state until the next interval starts."""
    next_start_ts = (
        f"lead(first_ts) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_ts)"
    )
    correction = utc.seconds_between("last_ts", next_start_ts) - POLL_INTERVAL_SECONDS
    corrected_sums = {
        f"{metric}_seconds": f"sum({metric}_seconds + IF({condition}, correction, 0))"
        for metric, condition in {"total": "true", **DURATION_CONDITIONS}.items()
    }
    return (
        intervals.withColumn("correction", coalesce(correction, lit(0)))
        .groupBy(keys)
        .agg(
            *named_columns(
                samples="sum(samples)", first_ts="min(first_ts)", last_ts="max(last_ts)"
            ),
            *named_columns(
                **corrected_sums,
                **{flag: f"max_by({flag}, last_ts)" for flag in _FLAGS},
            ),
            *named_columns(replaces="bool_or(replaces)"),
        )
    )
