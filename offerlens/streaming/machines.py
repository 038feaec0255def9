"""Live tables that track machine state across snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    desc,
    explode,
    lit,
    rank,
    when,
)

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.operators import clearing
from offerlens.operators.filters import filter_cohort, filter_snapshots
from offerlens.operators.joins import lookup_join
from offerlens.operators.machines import (
    SESSION_GAP_SECONDS,
    merge_sessions,
    machine_sessions,
)
from offerlens.schema import COHORT, OFFER_SCHEMA
from offerlens.session import materialize
from offerlens.sources import tables
from offerlens.sources.logged import LoggedTable
from offerlens.streaming.live import MicroBatch, LiveTable, LoggedLiveTable

_SNAPSHOT_KEYS = [*COHORT, "ts"]


class MachineSessions(LiveTable):
    """Online sessions per machine. Open sessions are also stored and are updated in place.

    Late rows can move a session's start earlier or merge two sessions. A session merged into
    another remains as a tombstone with a `row_count` of 0 and is excluded from the result.
    """

    schema = (
        "machine_id bigint, first_ts timestamp, last_ts timestamp, row_count bigint, "
        "rented_count bigint, started_on date"
    )
    keys = ("machine_id", "first_ts")
    partition = "started_on"

    def changes(self, batch: MicroBatch) -> DataFrame:
        sessions = machine_sessions(batch.rows)
        if self.table.exists():
            sessions = self._merged_with_stored(materialize(sessions))
        return sessions.withColumn("started_on", utc.to_utc_date("first_ts"))

    def result(self) -> DataFrame:
        return super().result().filter("row_count > 0")

    def _merged_with_stored(self, new_sessions: DataFrame) -> DataFrame:
        earliest_starts = new_sessions.groupBy("machine_id").agg(
            *named_columns(earliest="min(first_ts)")
        )
        cutoff_ts = new_sessions.agg(
            utc.add_seconds("min(first_ts)", -SESSION_GAP_SECONDS)
        ).scalar()
        merge_candidates = materialize(
            self.result()
            .filter(col("last_ts") >= cutoff_ts)
            .join(earliest_starts, "machine_id")
            .filter(utc.seconds_between("last_ts", "earliest") <= SESSION_GAP_SECONDS)
            .drop("earliest")
        )
        merged_sessions = merge_sessions(new_sessions.unionByName(merge_candidates))
        superseded = merge_candidates.join(
            merged_sessions, list(self.keys), "left_anti"
        )
        tombstones = superseded.withColumns(
            {"row_count": lit(0), "rented_count": lit(0)}
        )
        return merged_sessions.unionByName(tombstones)


class ClearingEvents(LoggedLiveTable):
    """Machine transitions from available to rented, appended as events to `<path>/events`.

    The state in `<path>/calendar` holds each cohort's snapshot timestamps. A batch computes events
    for every pair of consecutive snapshots that includes one of its own, rereading previously seen
    snapshots from the source. With in-order data, only the preceding snapshot is reread and each
    event is written once.

    A late snapshot, or additional rows for an existing one, causes both adjacent pairs to be
    rewritten. Readers see the latest version of each pair, so the result always matches the batch
    `clearing_events` operator.
    """

    schema = "gpu_name string, num_gpus int, date date, times array<timestamp>"

    event_schema = (
        "gpu_name string, num_gpus int, machine_id bigint, ts timestamp, prev_ts timestamp, "
        "matches bigint, min_price double, avg_price double"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, f"{path}/calendar")
        self.events = LoggedTable(
            spark, f"{path}/events", self.event_schema, _get_latest_versions
        )

    def changes(self, batch: MicroBatch) -> DataFrame:
        batch_snapshots = materialize(
            filter_cohort(batch.rows).select(_SNAPSHOT_KEYS).distinct()
        )
        if not self.events.has_batch(batch.id):
            self.events.upsert(
                self._events(batch, materialize(self._steps(batch_snapshots))), batch.id
            )
        return self.merge(
            batch_snapshots.select(
                *COHORT, *named_columns(date=utc.to_utc_date(), times="array(ts)")
            )
        )

    def merge(self, entries: DataFrame) -> DataFrame:
        times = "sort_array(array_distinct(flatten(collect_list(times))))"
        return entries.groupBy(*COHORT, "date").agg(*named_columns(times=times))

    def result(self) -> DataFrame:
        return self.events.read().filter("matches IS NOT NULL")

    def _steps(self, batch_snapshots: DataFrame) -> DataFrame:
        """Return the batch's snapshots and those adjacent to them, each with its `prev_ts`.

        `is_known` marks previously seen snapshots, and `is_due` those whose events need computing.
        On dates with no new data, only the first and last snapshots can be adjacent to a new one.
        """
        dates = tables.get_partition_values(
            batch_snapshots.withColumn("date", utc.to_utc_date()), "date"
        )
        boundary_times = array(array_min("times"), array_max("times"))
        times = when(col("date").isin(dates), col("times")).otherwise(boundary_times)
        known_snapshots = self.table.entries().select(
            *COHORT, explode(times).alias("ts")
        )
        cohort_window = "OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts)"
        return (
            known_snapshots.withColumn("is_new", lit(False))
            .unionByName(batch_snapshots.withColumn("is_new", lit(True)))
            .groupBy(_SNAPSHOT_KEYS)
            .agg(
                *named_columns(
                    has_arrived="bool_or(is_new)", is_known="bool_or(NOT is_new)"
                )
            )
            .selectExpr(
                "*",
                f"lag(ts) {cohort_window} AS prev_ts",
                f"has_arrived OR lag(has_arrived) {cohort_window} AS is_due",
                f"lead(has_arrived) {cohort_window} AS precedes",
            )
            .filter("is_due OR precedes")
        )

    def _events(self, batch: MicroBatch, snapshot_pairs: DataFrame) -> DataFrame:
        """Compute events for the `is_due` pairs, plus tombstones that invalidate earlier versions."""
        offers = batch.rows
        known_snapshots = snapshot_pairs.filter("is_known").select(_SNAPSHOT_KEYS)
        if dates := tables.get_partition_values(
            known_snapshots.withColumn("date", utc.to_utc_date()), "date"
        ):
            source_df = batch.feed.read_days(self.spark, OFFER_SCHEMA, dates)
            reloaded_offers = filter_snapshots(
                source_df, known_snapshots.select("ts").distinct()
            )
            offers = lookup_join(
                offers, known_snapshots, _SNAPSHOT_KEYS, "anti"
            ).unionByName(
                lookup_join(reloaded_offers, known_snapshots, _SNAPSHOT_KEYS, "semi")
            )
        events = clearing.clearing_events(
            offers, snapshot_pairs.filter("is_due").select(*_SNAPSHOT_KEYS, "prev_ts")
        )
        tombstones = snapshot_pairs.filter("is_due AND is_known").select(_SNAPSHOT_KEYS)
        return events.unionByName(tombstones, allowMissingColumns=True)


def _get_latest_versions(events: DataFrame) -> DataFrame:
    """Return the events from the latest segment for each cohort and snapshot.

    Each window partition holds only the machines of one cohort that were rented in one snapshot.
    """
    version_rank = rank().over(
        Window.partitionBy(_SNAPSHOT_KEYS).orderBy(desc("segment"))
    )
    return events.withColumn("age", version_rank).filter("age = 1")
