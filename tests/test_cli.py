"""Tests for the CLI and the session's shared working directory."""

from types import SimpleNamespace

import pytest

from offerlens import cli, session
from offerlens.jobs import derived
from offerlens.schema import POLL_SCHEMA, REQUEST_SCHEMA
from tests.builders import (
    at,
    write_parquet_file,
    make_poll,
    make_small_market,
    collect_tuples,
)


def test_cli_pipeline_end_to_end(spark, tmp_path, capsys):
    write_parquet_file(
        tmp_path / "landing" / "a.parquet",
        [make_poll(1, -6, available=[1])],
        POLL_SCHEMA,
    )
    write_parquet_file(tmp_path / "delivery" / "a.parquet", make_small_market())
    write_parquet_file(
        tmp_path / "asked" / "a.parquet",
        [{"request_id": 1, "asked_at": at(9)}],
        REQUEST_SCHEMA,
    )
    table_arg = "--table ~/offers_raw.parquet"
    for command in (
        f"collect --landing ~/landing {table_arg}",
        f"rollup {table_arg} --output ~/daily --date 2026-04-30",
        f"rollup {table_arg} --output ~/daily --delivery ~/delivery",
        f"append --delivery ~/delivery {table_arg}",
        f"compact {table_arg}",
        f"model-catalog {table_arg} --output ~/models",
        "current-offers --delivery ~/delivery --output ~/current",
        f"deduplicate {table_arg} --output ~/clean --quarantine ~/anonymous",
        f"tier-history {table_arg} --output ~/tiers",
        f"answer clearing --requests ~/asked {table_arg} --output ~/answers --quarantine ~/refused",
        "stream latest-market --source ~/offers_raw.parquet --output ~/market --checkpoint ~/state",
        "query poll_counts ~ --output ~/counts",
        f"export {table_arg} --output ~/slice --tier unverified --since 2026-05-01",
        f"report {table_arg} --output ~/reports --mode both --gpu-name t9 --limit 1 --sort=-gpus --csv",
    ):
        cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()])

    assert derived.read_current_offers(spark, str(tmp_path / "current")).count() == 5
    counts = dict(daily=4, models=2, clean=14, tiers=5, answers=1, market=2, counts=5)
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in counts
    } == counts
    for name, count in {
        "slice": 4,
        "reports/latest": 1,
        "reports/occupancy": 1,
    }.items():
        assert spark.read.csv(str(tmp_path / name), header=True).count() == count
    assert "ex_price_per_gpu" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "columns", "expected"),
    [
        ("", ("available_count", "matches"), [(1, 0), (1, 0), (1, 1)]),
        ("market --ts 2026-05-01", ("offer_id",), [(1,)]),
        ("history", ("ts", "occupancy"), [(at(6), 0.0), (at(12), 0.5), (at(18), 0.5)]),
        ("hourly", ("host_tier", "snapshots", "occupancy"), [("verified", 3, 0.4)]),
        (
            "pairs --tier unverified",
            ("ts", "prev_ts"),
            [(at(6), None), (at(12), at(6)), (at(18), at(12))],
        ),
        ("clearing", ("clearing_price",), [(0.5,)]),
        ("clearing --since 2026-05-01T00:07", ("clearing_price",), []),
    ],
)
def test_lookup_filters_by_cohort_tier_and_time(
    spark, tmp_path, options, columns, expected
):
    table = write_parquet_file(tmp_path / "table" / "a.parquet", make_small_market())
    filter_args = (
        "--gpu-name K470 --gpu-count 1 --tier verified --since 2026-05-01T00:06"
    )
    cli.main(
        f"lookup --table {table} --output {tmp_path}/found {filter_args} {options}".split()
    )
    assert (
        sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/found"), *columns))
        == expected
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "poll_counts", str(tmp_path)])
    assert "There is no table at" in capsys.readouterr().err


def fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    configured_session = fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.work_folder(configured_session, "run").startswith(
        "hdfs:///shared/run-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_folder(fake_cluster_session({}), "run")
