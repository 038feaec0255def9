"""Tests that exports preserve row order and text, and the report job writes requested outputs."""

import csv

import pytest

from offerlens.jobs import reports
from offerlens.operators.latest import REPORT_COLUMNS
from offerlens.sources import delimited
from offerlens.sources.tables import MissingTableError
from tests.builders import (
    make_df,
    write_parquet_file,
    offer,
    make_small_market,
    collect_tuples,
)

# Synthetic names covering common quoting, escaping and encoding pitfalls in delimited files.
EDGE_CASE_STRINGS = [
    *[
        "a\tb",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
    ],
    *[" padded ", " ", "#comment", "null", "\\N", "霧 🚀", "a\x00b"],
]


def read_as_spreadsheet(folder, separator="\t"):
    rows = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines, delimiter=separator)
    return rows


@pytest.mark.parametrize("separator", [delimited.TAB, delimited.COMMA])
def test_round_trip_preserves_text_and_order_across_files(spark, tmp_path, separator):
    rows = [
        (text, number) for number, text in enumerate([*EDGE_CASE_STRINGS, None, ""], 1)
    ]
    df = make_df(spark, rows, "text string, number long")
    partitioned_df = df.repartitionByRange(3, "number").sortWithinPartitions("number")
    delimited.write_delimited(
        partitioned_df, str(tmp_path / "out"), separator, records_per_file=2
    )

    read_back = delimited.read_numbered(
        spark, str(tmp_path / "out"), df.schema, separator
    )
    assert sorted(collect_tuples(read_back)) == [
        (n, text or None, n) for text, n in rows
    ]
    csv_rows = read_as_spreadsheet(tmp_path / "out", separator)
    assert [row["text"] for row in csv_rows] == [text or "" for text, _ in rows]


def test_export_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        delimited.write_delimited(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_both_reports_are_sorted_and_caveat_is_logged_once(spark, tmp_path, caplog):
    table = write_parquet_file(tmp_path / "offers" / "a.parquet", make_small_market())
    reports.run_reports(spark, table, str(tmp_path), "both")

    latest = read_as_spreadsheet(tmp_path / "latest")
    assert tuple(latest[0]) == REPORT_COLUMNS
    assert [row["gpu_name"] for row in latest] == ["K470", "T90", ""]
    assert [
        row["offer_id"] for row in read_as_spreadsheet(tmp_path / "occupancy")
    ] == list("1325")
    assert caplog.text.count(reports.UTILIZATION_CAVEAT) == 1


def test_split_report_writes_one_sorted_export_per_segment(spark, tmp_path):
    table = write_parquet_file(tmp_path / "offers" / "a.parquet", make_small_market())
    options = reports.LatestOptions(split_verified=True, sort="gpus")
    reports.run_reports(spark, table, str(tmp_path), latest_options=options)
    for segment, sizes in {
        "verified": ["1x", "10x+"],
        "not_verified": ["8x", "1x"],
    }.items():
        assert [
            row["gpus"] for row in read_as_spreadsheet(tmp_path / f"latest_{segment}")
        ] == sizes


def test_export_slice_writes_iso_timestamps_in_utc(spark, tmp_path):
    reports.export_slice(
        make_df(spark, [offer(6, 1, price=None)]), str(tmp_path / "slice")
    )
    [row] = read_as_spreadsheet(tmp_path / "slice", ",")
    assert (row["ts"], row["price_per_gpu"]) == ("2026-05-01T00:06:00Z", "")


def test_unknown_mode_or_missing_table_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown mode"):
        reports.run_reports(spark, str(tmp_path), str(tmp_path), "all")
    with pytest.raises(MissingTableError, match="nowhere"):
        reports.run_reports(spark, str(tmp_path / "nowhere"), str(tmp_path))
