"""Task count scales with table size, keeping tasks bounded and results unchanged."""

import re
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    input_file_name,
    lit,
    sequence,
    spark_partition_id,
)

from offerlens.jobs import derived
from offerlens.jobs.history import (
    append_snapshots,
    create_history,
    build_delivery_report,
    migrate_history,
)
from offerlens.operators import (
    lifecycle,
    occupancy,
    partitioning,
    pricing,
    skew,
    snapshots,
)
from offerlens.sources import history
from tests.builders import (
    at,
    read_data_files,
    make_df,
    write_parquet_file,
    offer,
    collect_tuples,
)
from tests.odd_data import LEGACY_SCHEMA
from tests.test_plans import get_final_plan

OFFERS, POLLS = 200, 12
VETERANS, LIFETIME = 12, 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", OFFERS, raising=False)


@pytest.fixture(scope="module")
def market_folder(tmp_path_factory):
    """Write one file per poll. Halfway through, every offer is rented and its price doubles."""
    folder = tmp_path_factory.mktemp("market")
    for poll in range(POLLS):
        state, price = ("available", 1.0) if poll < POLLS // 2 else ("rented", 2.0)
        rows = [offer(6 * poll, n + 1, state, price) for n in range(OFFERS)]
        write_parquet_file(folder / f"{poll}.parquet", rows)
    return str(folder)


@pytest.fixture
def offers(spark, market_folder):
    return history.read_offers(spark, market_folder)


@pytest.fixture
def one_row_group(tmp_path):
    """Write two large snapshots, with every row duplicated, to one unsplittable row group."""
    rows = [
        offer(minutes, n + 1) for minutes in (0, 6) for n in range(OFFERS * POLLS // 4)
    ]
    return write_parquet_file(tmp_path / "whole" / "a.parquet", rows * 2)


@pytest.fixture
def long_lived(spark, tmp_path, monkeypatch):
    """Return a few offers with enough snapshots to be hot keys. State and price change halfway."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 10)
    rows = [
        offer(
            6 * poll,
            n + 1,
            *(("available", 1.0) if poll < LIFETIME // 2 else ("rented", 2.0)),
        )
        for poll in range(LIFETIME)
        for n in range(VETERANS)
    ]
    return history.read_offers(
        spark, write_parquet_file(tmp_path / "long" / "a.parquet", rows)
    )


@pytest.fixture
def large_on_disk(monkeypatch):
    monkeypatch.setattr(history, "scan_load", lambda df: 1)


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def offer_shuffle_partition_counts(df):
    """Return the partition count of each shuffle whose last key is offer_id."""
    counts = re.findall(
        r"hashpartitioning\(.*?offer_id#\d+L, (\d+)", get_final_plan(df)
    )
    return list(map(int, counts))


def offer_snapshot_shuffle_partition_counts(df):
    """Return the partition count of each shuffle keyed on (offer_id, ts)."""
    counts = re.findall(
        r"hashpartitioning\(offer_id#\d+L, ts#\d+, (\d+)", get_final_plan(df)
    )
    return list(map(int, counts))


@contextmanager
def stage_widths(spark):
    """Yield a list that is filled on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts.extend(stage.numTasks for stage in stages if stage)


def test_rental_waits_bounds_partition_size(offers):
    waits = lifecycle.rental_waits(offers)
    assert max_partition_size(waits) <= 2 * OFFERS / POLLS
    assert (
        collect_tuples(waits, "available_ts", "rented_ts") == [(at(0), at(36))] * OFFERS
    )


def test_key_exceeding_rows_per_task_is_hot_regardless_of_share(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100_000)
    key_counts = spark.range(1000).selectExpr("id", "IF(id < 20, 150000, 5000) AS size")
    assert set(skew.find_hot_keys_from_counts(key_counts, "id", "size")) == set(
        range(20)
    )


def test_offer_price_changes_bounds_partition_size(offers):
    changes = pricing.offer_price_changes(offers)
    assert max_partition_size(changes) <= 2 * OFFERS / POLLS
    assert (
        collect_tuples(changes, "ts", "old_price", "new_price")
        == [(at(36), 1.0, 2.0)] * OFFERS
    )


def test_offer_price_changes_scales_shuffle_partitions_for_hot_keys(long_lived):
    changes = pricing.offer_price_changes(long_lived)
    assert offer_snapshot_shuffle_partition_counts(changes) == [VETERANS]
    assert (
        collect_tuples(changes, "ts", "price_ratio", "held_hours")
        == [(at(600), 2.0, 10.0)] * VETERANS
    )


def test_deduplication_pre_aggregates_hot_key_duplicates(long_lived):
    first_row = long_lived.filter((col("offer_id") == 1) & (col("ts") == at(0)))
    duplicates = first_row.withColumn("copy", explode(sequence(lit(1), lit(600)))).drop(
        "copy"
    )
    deduped = snapshots.deduplicate_snapshots(long_lived.unionByName(duplicates))
    partition_counts = re.findall(
        r"hashpartitioning\(ts#\d+, offer_id#\d+L, (\d+)", get_final_plan(deduped)
    )
    assert sorted(map(int, partition_counts)) == [skew.shuffle_partitions(deduped), 15]
    assert sorted(collect_tuples(deduped, "source_rows")) == [(1,)] * (
        VETERANS * LIFETIME - 1
    ) + [(601,)]


def test_state_spells_bounds_partition_size(offers):
    spells = lifecycle.state_spells(offers)
    assert max_partition_size(spells.filter("state = 'rented'")) <= 2 * OFFERS / POLLS
    expected = [("available", 6)] * OFFERS + [("rented", 6)] * OFFERS
    assert sorted(collect_tuples(spells, "state", "snapshots")) == expected


def test_state_spells_scales_shuffle_partitions_for_hot_keys(long_lived):
    spells = lifecycle.state_spells(long_lived)
    assert offer_snapshot_shuffle_partition_counts(spells) == [VETERANS]
    expected = [("available", at(600), 100)] * VETERANS + [
        ("rented", at(1200), 100)
    ] * VETERANS
    assert sorted(collect_tuples(spells, "state", "end_ts", "snapshots")) == expected


def test_offer_churn_scales_shuffle_partitions(offers):
    churn = lifecycle.offer_churn(offers)
    assert offer_shuffle_partition_counts(churn) == [POLLS]
    expected = [(OFFERS, OFFERS)] + [(OFFERS, 0)] * (POLLS - 1)
    assert collect_tuples(churn.orderBy("ts"), "listed", "new_offers") == expected


def test_offer_churn_scales_shuffle_partitions_for_hot_keys(long_lived):
    churn = lifecycle.offer_churn(long_lived)
    assert offer_snapshot_shuffle_partition_counts(churn) == [VETERANS]
    expected = [(VETERANS, VETERANS)] + [(VETERANS, 0)] * (LIFETIME - 1)
    assert collect_tuples(churn.orderBy("ts"), "listed", "new_offers") == expected


def test_merge_current_offers_scans_delivery_in_small_splits(spark, offers, tmp_path):
    with stage_widths(spark) as task_counts:
        current = derived.merge_current_offers(offers, str(tmp_path))
    assert max(task_counts) == POLLS
    assert collect_tuples(current, "first_seen_ts", "ts") == [(at(0), at(66))] * OFFERS


@pytest.mark.parametrize("chosen", [None, "2", "500"])
def test_bounded_scans_restores_min_partition_num_on_failure(spark, chosen):
    session = spark.newSession()
    conf_key = "spark.sql.files.minPartitionNum"
    if chosen:
        session.conf.set(conf_key, chosen)
    with pytest.raises(OSError), partitioning.bounded_scans(
        session.range(OFFERS * POLLS)
    ):
        assert int(session.conf.get(conf_key)) == max(POLLS, int(chosen or 0))
        raise OSError
    assert session.conf.get(conf_key, None) == chosen


def test_history_write_and_delivery_report_scale_task_count(
    spark, offers, large_on_disk, tmp_path
):
    create_history(offers, table_path := f"{tmp_path}/t")
    assert len(read_data_files(tmp_path / "t")) == POLLS
    append_result = append_snapshots(
        make_df(spark, [offer(0, 1), *[offer(72, 0, "rented")] * 2]), table_path
    )
    report = build_delivery_report(
        history.read_offers(spark, table_path), append_result
    )
    # The two new rows require a 13th task, which rounds up to 15 (five waves on three cores).
    assert offer_shuffle_partition_counts(report) == [15]
    assert sorted(collect_tuples(report.filter("action <> 'untouched'"))) == [
        (at(0), "replayed", OFFERS, OFFERS, 0, 1),
        (at(72), "appended", 2, 1, 2, 0),
    ]


def test_migration_bounds_rows_per_sort_task(
    spark, market_folder, large_on_disk, tmp_path
):
    legacy_path = write_parquet_file(
        tmp_path / "old" / "a.parquet", [offer(0, 1, ts="2026-04-30")], LEGACY_SCHEMA
    )
    migrated = migrate_history(
        spark, legacy_path, market_folder, f"{tmp_path}/t", f"{tmp_path}/rejects"
    )
    rows_per_file = [
        count for _, count in migrated.groupBy(input_file_name()).count().collect()
    ]
    assert sorted(rows_per_file) == [1] + [OFFERS] * POLLS


def test_migration_repartitions_large_row_group(
    spark, one_row_group, large_on_disk, tmp_path
):
    legacy_path = write_parquet_file(
        tmp_path / "old" / "a.parquet", [offer(0, 1, ts="2026-04-30")], LEGACY_SCHEMA
    )
    current_rows = sorted(collect_tuples(history.read_offers(spark, one_row_group)))
    for _ in range(2):
        migrated = migrate_history(
            spark, legacy_path, one_row_group, f"{tmp_path}/t", f"{tmp_path}/q"
        )
        rows_per_file = [
            count for _, count in migrated.groupBy(input_file_name()).count().collect()
        ]
        assert max(rows_per_file) <= 2 * OFFERS
        assert sum(rows_per_file) == len(current_rows) + 1
        assert (
            sorted(collect_tuples(migrated.filter("availability_state IS NOT NULL")))
            == current_rows
        )


def test_merge_current_offers_repartitions_large_row_group(
    spark, one_row_group, tmp_path
):
    delivery = history.read_offers(spark, one_row_group)
    with stage_widths(spark) as task_counts:
        current = derived.merge_current_offers(delivery, f"{tmp_path}/t")
    assert max(task_counts) == POLLS
    assert collect_tuples(current, "first_seen_ts", "ts") == [(at(0), at(6))] * (
        OFFERS * POLLS // 4
    )


def test_bounded_scans_spreads_duplicate_keys_across_partitions(spark):
    df = spark.range(0, OFFERS * POLLS, numPartitions=3).selectExpr(
        "id % 4 = 0 AS is_copy", "id"
    )
    keys = df.selectExpr("IF(is_copy, NULL, id) AS key")
    with partitioning.bounded_scans(keys, "key") as bounded:
        assert max_partition_size(bounded) <= 2 * OFFERS
        assert bounded.count() == OFFERS * POLLS


def test_bounded_scans_avoids_shuffle_for_splittable_input(offers):
    with partitioning.bounded_scans(offers, "ts") as bounded:
        assert "Exchange" not in bounded._jdf.queryExecution().sparkPlan().toString()


def test_offer_occupancy_bounds_partition_size(offers):
    report = occupancy.offer_occupancy(offers)
    assert max_partition_size(report) <= 2 * OFFERS / POLLS
    assert (
        collect_tuples(report, "samples", "assumed_rented_pct")
        == [(POLLS, 50.0)] * OFFERS
    )
