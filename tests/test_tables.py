"""Check that table jobs are idempotent, recover from interruptions and preserve unrelated data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offerlens.jobs import derived
from offerlens.jobs.history import (
    append_snapshots,
    create_history,
    migrate_history,
    write_deduplicated,
)
from offerlens.schema import OFFER_COLUMNS
from offerlens.sources import files, history, logged, tables
from offerlens.sources.keyed import KeyedTable
from tests.builders import (
    make_arrow_table,
    at,
    read_data_files,
    make_df,
    write_parquet_file,
    offer,
    collect_tuples,
)
from tests.faults import stopped_at
from tests.odd_data import LEGACY_SCHEMA

DAY = 24 * 60


def test_missing_columns_read_as_null_but_fail_strict_validation(spark, tmp_path):
    pq.write_table(
        make_arrow_table([offer(0, 1)]).select(OFFER_COLUMNS[:13]),
        tmp_path / "old.parquet",
    )
    assert collect_tuples(
        history.read_offers(spark, str(tmp_path)), *OFFER_COLUMNS[13:]
    ) == [(None,) * 3]
    with pytest.raises(
        tables.MissingColumnsError, match="lacks verified, deverified, availab"
    ):
        history.read_complete_offers(spark, str(tmp_path))


def test_migration_is_idempotent_and_preserves_later_appends(spark, tmp_path):
    # The invalid date is synthetic test data.
    legacy_rows = [
        offer(0, 1, ts=" 2026-04-30T19:00:00-05:00\n"),
        offer(0, 2, ts="2026-04-31"),
    ]
    legacy_path = write_parquet_file(
        tmp_path / "legacy" / "a.parquet", legacy_rows, LEGACY_SCHEMA
    )
    current_path = write_parquet_file(tmp_path / "current" / "a.parquet", [offer(6, 3)])
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")

    migrate_history(spark, legacy_path, current_path, table_path, quarantine_path)
    append_snapshots(make_df(spark, [offer(12, 4)]), table_path)
    migrated_df = migrate_history(
        spark, legacy_path, current_path, table_path, quarantine_path
    )

    assert sorted(collect_tuples(migrated_df, "ts", "verified")) == [
        (at(0), None),
        (at(6), 1),
        (at(12), 1),
    ]
    assert collect_tuples(spark.read.parquet(quarantine_path), "ts") == [
        ("2026-04-31",)
    ]


def test_append_skips_replayed_snapshots_and_preserves_existing_files(spark, tmp_path):
    table_path = tmp_path / "table"
    create_history(make_df(spark, [offer(6, 1)]), str(table_path))
    files_before = read_data_files(table_path)
    batch_df = make_df(
        spark, [offer(6, 9), offer(0, 2), offer(0, 2), offer(DAY, 3)]
    ).drop("verified")

    # Simulate a partial first attempt that wrote only one of the two days.
    append_snapshots(batch_df.filter("offer_id = 3"), str(table_path))
    summary_df = append_snapshots(batch_df, str(table_path))
    assert sorted(collect_tuples(summary_df)) == [
        (at(0), 2, False),
        (at(6), 1, True),
        (at(DAY), 1, True),
    ]
    files_after = read_data_files(table_path)
    append_snapshots(batch_df, str(table_path))
    append_snapshots(batch_df.limit(0), str(table_path))

    assert (
        files_before.items() < files_after.items()
        and read_data_files(table_path) == files_after
    )
    stored_rows = collect_tuples(
        history.read_offers(spark, str(table_path)), "offer_id", "verified"
    )
    assert sorted(stored_rows) == [(1, 1), (2, None), (2, None), (3, None)]
    with pytest.raises(FileExistsError):
        create_history(batch_df, str(table_path))


def test_deduplication_accounts_for_all_rows_and_never_overwrites_source(
    spark, tmp_path
):
    rows = [
        offer(0, 1),
        offer(0, 1, "rented"),
        offer(0, 2),
        offer(0, 2),
        offer(0, 0),
        offer(0, 0),
    ]
    source_path = write_parquet_file(tmp_path / "source" / "a.parquet", rows)
    table_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        deduplicated_df = write_deduplicated(
            spark, source_path, table_path, quarantine_path
        )
        assert sorted(
            collect_tuples(
                deduplicated_df, "availability_state", "source_rows", "conflicting"
            )
        ) == [
            ("available", 2, False),
            ("rented", 2, True),
        ]
        assert spark.read.parquet(quarantine_path).count() == 2
    with pytest.raises(ValueError, match="apart"):
        write_deduplicated(spark, source_path, f"{source_path}/clean", quarantine_path)


def test_refresh_overwrites_only_partitions_with_new_snapshots(spark, tmp_path):
    table_path = tmp_path / "agg_gpu_daily"
    existing_df = make_df(spark, [offer(0, 1), offer(DAY, 1)])
    batch_df = make_df(
        spark, [offer(0, 9), offer(DAY + 6, 1, price=3.0), offer(2 * DAY, 1)]
    )
    derived.write_daily_rollup(existing_df, str(table_path))
    first_day_files = read_data_files(table_path / "date=2026-05-01")

    for _ in range(2):
        dates = derived.refresh_daily_rollup(existing_df, batch_df, str(table_path))
        assert dates == [at(DAY).date(), at(2 * DAY).date()]
        rollup_df = derived.read_daily_rollup(spark, str(table_path)).orderBy("date")
        assert collect_tuples(rollup_df, "available_offers", "median_price_avail") == [
            (1, 1),
            (2, 2),
            (1, 1),
        ]
    assert read_data_files(table_path / "date=2026-05-01") == first_day_files


def lose_the_partitions(rows, path, *_):
    """Simulate a worst-case crash: old data files are deleted but not yet replaced."""
    for file in read_data_files(Path(path)):
        file.unlink()
    return True


@pytest.mark.parametrize(
    "fault",
    [
        (files, "touch", lambda _, path: path.endswith("_READY")),
        (tables, "replace_partitions", lose_the_partitions),
        (files, "touch", lambda _, path: "/_applied/" in path),
    ],
    ids=["while staging", "while publishing", "after publishing"],
)
def test_upsert_recovers_after_interruption(spark, tmp_path, fault):
    table = KeyedTable(
        spark, str(tmp_path / "t"), "id int, value int, part int", ("id",), "part"
    )
    table.upsert(make_df(spark, [(1, 10, 0), (2, 20, 0), (3, 30, 1)], table.schema))
    changes_df = make_df(spark, [(1, 11, 0), (4, 40, 1)], table.schema)
    with stopped_at(*fault):
        table.upsert(changes_df)
    table.recover()
    table.upsert(changes_df)
    assert sorted(collect_tuples(table.read(), "id", "value")) == [
        (1, 11),
        (2, 20),
        (3, 30),
        (4, 40),
    ]


def test_merge_writes_only_incoming_offers(spark, tmp_path):
    derived.merge_current_offers(
        make_df(spark, [offer(0, n) for n in range(100)]), str(tmp_path)
    )
    files_before = read_data_files(tmp_path)
    derived.merge_current_offers(make_df(spark, [offer(6, 1)]), str(tmp_path))
    files_after = read_data_files(tmp_path)
    assert files_before.items() < files_after.items()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in files_after.keys() - files_before.keys()
        )
        == 1
    )
    assert derived.read_current_offers(spark, str(tmp_path)).count() == 99


def test_compaction_runs_on_schedule_and_removes_only_current_run_segments(
    spark, tmp_path, monkeypatch
):
    def sum_by_id(entries_df):
        return entries_df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(logged, "SEGMENTS_PER_MERGE", 2)
    for num_batches in (1, 6):
        table = logged.LoggedTable(spark, str(tmp_path), "id long, n long", sum_by_id)
        for _ in range(num_batches):
            table.upsert(make_df(spark, [(1, 1)], "id long, n long"))
    batch_ranges = sorted(
        tuple(map(int, folder.name.split("-"))) for folder in tmp_path.iterdir()
    )
    assert batch_ranges == [(0, 0), (0, 3), (4, 5), (6, 6)]
    assert (table.entries().count(), collect_tuples(table.read())) == (3, [(1, 7)])


@pytest.mark.parametrize(
    "fault",
    [
        (files, "move", lambda _, src, dst: dst.endswith("000000001-000000001")),
        (files, "move", lambda _, src, dst: dst.endswith("000000000-000000001")),
        (files.ScratchFolder, "remove"),
    ],
    ids=["before publishing", "while compacting", "after compacting"],
)
def test_merge_recovers_after_interruption(spark, tmp_path, monkeypatch, fault):
    monkeypatch.setattr(logged, "SEGMENTS_PER_MERGE", 2)
    table_path = str(tmp_path / "current")
    derived.merge_current_offers(
        make_df(spark, [offer(DAY, n) for n in (1, 2, 3)]), table_path
    )
    batch_df = make_df(
        spark, [offer(0, 1, price=9.0), offer(2 * DAY, 2, price=None), offer(0, 4)]
    )
    with stopped_at(*fault):
        derived.merge_current_offers(batch_df, table_path)

    merged_df = derived.merge_current_offers(batch_df, table_path)
    assert sorted(
        collect_tuples(merged_df, "offer_id", "first_seen_ts", "ts", "dph_total_usd")
    ) == [
        (1, at(0), at(DAY), 1.0),
        (2, at(DAY), at(2 * DAY), None),
        (3, at(DAY), at(DAY), 1.0),
        (4, at(0), at(0), 1.0),
    ]


def test_late_row_updates_tier_period_without_leaving_stale_record(spark, tmp_path):
    table_path = str(tmp_path / "tiers")
    rows = [offer(DAY, 1), offer(2 * DAY, 1, deverified=1)]
    derived.write_machine_tier_history(make_df(spark, rows), table_path)
    periods_df = derived.write_machine_tier_history(
        make_df(spark, [*rows, offer(0, 1)]), table_path
    )
    assert sorted(collect_tuples(periods_df)) == [
        (10, at(0), at(2 * DAY), "verified", None, 2),
        (10, at(2 * DAY), None, "deverified", "verified", 1),
    ]
