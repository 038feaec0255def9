"""Tests for compaction: sort order, idempotency, recovery and compatibility with other jobs."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from offerlens.jobs import refresh
from offerlens.jobs.collector import collect_snapshots
from offerlens.jobs.compaction import compact_history, read_with_row_positions
from offerlens.jobs.derived import read_daily_rollup
from offerlens.jobs.history import append_snapshots, migrate_history
from offerlens.operators import joins
from offerlens.plans import ingest, reference_sql, reports, tables
from offerlens.schema import POLL_SCHEMA
from offerlens.sources import files, history
from tests.builders import (
    at,
    read_data_files,
    make_df,
    write_parquet_file,
    offer,
    make_poll,
    records,
    collect_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopped_at
from tests.odd_data import LEGACY_SCHEMA
from tests.reads import parquet_reads
from tests.test_plans import get_final_plan

DAY = 24 * 60
ROWS = [
    offer(
        day * DAY + 6 * (n % 4),
        100 * day + n,
        gpu_name=[None, "b", "Z", "é"][n % 7 % 4],
    )
    for day in range(2)
    for n in range(25)
]


@pytest.fixture
def table(spark, tmp_path):
    for parity in (0, 1):
        append_snapshots(
            make_df(spark, [r for r in ROWS if r["offer_id"] % 2 == parity]),
            f"{tmp_path}/t",
        )
    return tmp_path / "t"


def stored_ids(spark, table):
    return sorted(
        row.offer_id for row in history.read_offers(spark, str(table)).collect()
    )


def test_compaction_sorts_across_files_and_rewrites_only_changed_partitions(
    spark, table
):
    assert compact_history(spark, str(table), rows_per_file=10) == [
        at(0).date(),
        at(DAY).date(),
    ]
    by_file = defaultdict(list)
    for row in records(
        read_with_row_positions(spark, str(table)).orderBy("file_name", "row_no")
    ):
        by_file[row["file_name"]].append(row)
    keys = [
        (r["ts"].date(), r["gpu_name"] or "", r["ts"])
        for rs in by_file.values()
        for r in rs
    ]
    assert len(by_file) == 6 and len(keys) == len(ROWS) and keys == sorted(keys)
    assert all(rows[-1]["row_no"] == len(rows) for rows in by_file.values())

    first_day_files = read_data_files(table / "snapshot_date=2026-05-01")
    append_result = append_snapshots(
        make_df(spark, [offer(0, 777), offer(DAY + 1, 888)]), str(table)
    )
    assert sorted(collect_tuples(append_result, "ts", "is_replay")) == [
        (at(0), True),
        (at(DAY + 1), False),
    ]
    assert compact_history(spark, str(table)) == [at(DAY).date()]
    assert compact_history(spark, str(table)) == []
    assert read_data_files(table / "snapshot_date=2026-05-01") == first_day_files
    assert stored_ids(spark, table) == [*(row["offer_id"] for row in ROWS), 888]


@pytest.mark.parametrize(
    "fault",
    [
        ("touch", lambda _, path: path.endswith("_READY")),
        (
            "move",
            lambda _, source, target: "/staged/" in source and source.endswith("05-02"),
        ),
    ],
    ids=["after staging", "between a day's two renames"],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, table, fault):
    with stopped_at(files, *fault):
        compact_history(spark, str(table))
    append_snapshots(make_df(spark, ROWS), str(table))
    compact_history(spark, str(table))
    assert stored_ids(spark, table) == [row["offer_id"] for row in ROWS]
    assert len(read_data_files(table)) == 2


def test_row_count_mismatch_leaves_table_unchanged(spark, table, monkeypatch):
    files_before = read_data_files(table)
    original_write = history.write_in_order
    monkeypatch.setattr(
        history,
        "write_in_order",
        lambda df, path: original_write(df.filter("offer_id > 0"), path),
    )
    with pytest.raises(RuntimeError, match="row counts differ"):
        compact_history(spark, str(table))
    assert read_data_files(table) == files_before


def test_compacting_many_polls_uses_one_shuffle_and_one_task_per_file(
    spark, tmp_path, monkeypatch
):
    cohorts = [(name, size) for name in (None, "", "1") for size in (None, 1)]
    rows = [
        offer(12 * n, n, gpu_name=name, num_gpus=size)
        for n in range(240)
        for name, size in cohorts
    ]
    append_snapshots(make_df(spark, rows), table := f"{tmp_path}/t")
    plans = []
    tasks = set()
    original_write = history.write_in_order

    def write_spy(df, path):
        plans.append(get_final_plan(df))
        tasks.update(
            collect_tuples(
                df.selectExpr("spark_partition_id()", "snapshot_date", "batch_id")
            )
        )
        original_write(df, path)

    monkeypatch.setattr(history, "write_in_order", write_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 40_000)
    compact_history(spark, table, rows_per_file=200)
    assert plans[0].count("Exchange") - plans[0].count("BroadcastExchange") == 1
    assert sorted(partition_id for partition_id, _, _ in tasks) == list(range(8))
    stored = records(
        read_with_row_positions(spark, table).orderBy("file_name", "row_no")
    )
    assert [(row["gpu_name"], row["num_gpus"], row["offer_id"]) for row in stored] == [
        (*cohort, 120 * day + n)
        for day in range(2)
        for cohort in cohorts
        for n in range(120)
    ]


def test_cohort_filter_skips_most_rows_in_partition(spark, tmp_path):
    columns = (
        "TIMESTAMP '2026-05-01 00:00:00Z' AS ts",
        "id AS offer_id",
        "id % 10 AS gpu_name",
    )
    history.write_batch(
        spark.range(200_000).selectExpr(*columns), str(tmp_path), "first", True
    )
    with parquet_reads(spark) as scan_metrics:
        assert (
            history.read_offers(spark, str(tmp_path)).filter("gpu_name = '3'").count()
            == 20_000
        )
    assert scan_metrics["rows"] <= 60_000


def test_pipeline_reruns_after_interruption_and_compaction(spark, tmp_path):
    sources = refresh.Sources(
        write_parquet_file(
            tmp_path / "old" / "a.parquet",
            [offer(0, 1, ts="2026-05-01")],
            LEGACY_SCHEMA,
        ),
        write_parquet_file(tmp_path / "current" / "a.parquet", [offer(12, 1)]),
        write_parquet_file(
            tmp_path / "delivery" / "a.parquet", [offer(6, 1, "rented"), offer(12, 9)]
        ),
        write_parquet_file(
            tmp_path / "landing" / "a.parquet",
            [make_poll(1, 18, available=[1])] * 2,
            POLL_SCHEMA,
        ),
    )
    table = str(tmp_path / "table")
    output = str(tmp_path / "output")
    with stopped_at(refresh.derived, "write_daily_rollup"):
        refresh.collect_and_report(spark, sources, table, output)
    compact_history(spark, table)
    migrate_history(
        spark, sources.legacy, sources.current, table, str(tmp_path / "unreadable")
    )
    report_df = refresh.collect_and_report(spark, sources, table, output)

    assert stored_ids(spark, table) == [1, 1, 1, 1]
    assert collect_snapshots(spark, sources.landing, table).stored_polls().count() == 1
    assert sorted(collect_tuples(report_df, "report", "samples", "assumed_pct")) == [
        ("latest", 1, 0.0),
        ("occupancy", 4, 25.0),
    ]
    daily = read_daily_rollup(spark, f"{output}/agg_gpu_daily")
    assert sorted(collect_tuples(daily, "rented_offers", "available_offers")) == [
        (0, 1),
        (1, 2),
    ]


def test_pipeline_reports_on_union_of_sources(spark, odd_folder, tmp_path):
    full_history_sql = f"""
        WITH migrated AS ({reference_sql(tables.migrate_offer_history)})
        SELECT * FROM migrated
        UNION ALL SELECT * FROM offers_incoming WHERE ts NOT IN (SELECT ts FROM migrated)
        UNION ALL ({reference_sql(ingest.collect_snapshots)})"""
    pq.write_table(
        run_sql(full_history_sql, odd_folder), tmp_path / "offers_raw.parquet"
    )
    expected = run_sql(reference_sql(reports.combined_report_export), tmp_path)
    assert_same_rows(reports.collect_and_report(spark, odd_folder).toArrow(), expected)
