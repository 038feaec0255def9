"""Tests that pages round-trip through WARC archives regardless of input split size."""

import base64
import gzip
import hashlib

import pytest

from offerlens.llm.warc_reader import read_warc, resolve_revisits
from offerlens.llm.warc_writer import write_warc
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text,
    sort_null_safe,
    with_conflicting_columns,
)


def pages(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string").repartition(2)


def make_warc_record(page_id, block):
    """Build a raw WARC record to simulate the output of a third-party writer."""
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nPage-ID: %d\r\nNote: two\r\n lines\r\n"
        % page_id
    )
    return header + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)


@pytest.mark.parametrize("compressed", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compressed):
    rows = [
        (page_id, None if page_id == 1 else f"a://é/{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ]
    output_dir = str(tmp_path / "web archive")
    written_count = write_warc(
        with_conflicting_columns(pages(spark, rows)), output_dir, compressed=compressed
    )
    assert written_count == len(rows)
    resolved_df = resolve_revisits(read_warc(spark, output_dir, split_bytes=50_000))
    expected_pages = [
        (page_id, url, (html or "").encode()) for page_id, url, html in rows
    ]
    actual = collect_tuples(
        resolved_df, "page_id", "url", "payload", "payload_bytes", "payload_digest"
    )
    assert sort_null_safe(actual) == sort_null_safe(
        (*page, len(page[2]), base64.b32encode(hashlib.sha1(page[2]).digest()).decode())
        for page in expected_pages
    )


def test_duplicate_payloads_become_revisits_of_min_page_id_unless_too_small(
    spark, tmp_path
):
    rows = [
        (7, "long enough"),
        (3, "long enough"),
        (3, "long enough"),
        (None, "long enough"),
        (4, "x"),
        (5, "x"),
    ]
    output_dir = tmp_path / "warc"
    write_warc(
        pages(spark, [(i, "a://b c\r\nPage-ID: 9", html) for i, html in rows]),
        str(output_dir),
        2,
    )
    resolved_df = resolve_revisits(read_warc(spark, str(output_dir)))
    assert sort_null_safe(
        resolved_df.select("page_id", "record_type", "original_page_id")
    ) == sort_null_safe(
        [
            (7, "revisit", 3),
            (None, "revisit", 3),
            *((i, "response", None) for i in (3, 3, 4, 5)),
        ]
    )
    assert {row.url for row in resolved_df.collect()} == {"a://b%20c%0D%0APage-ID:%209"}
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert warc_bytes.count(b"long enough") == 2


@pytest.mark.parametrize(
    "name, split_bytes", [("a.warc", 97), ("a.warc.gz", 1500), ("a.warc", 10**6)]
)
def test_records_nested_in_payloads_are_not_parsed(spark, tmp_path, name, split_bytes):
    def maybe_gzip(content):
        return (
            gzip.compress(content, compresslevel=0) if name.endswith(".gz") else content
        )

    nested = maybe_gzip(make_warc_record(-1, b"inner")) + maybe_gzip(
        make_warc_record(-2, b"inner")
    )
    # Without its trailing CRLFs, an uncompressed inner record ends exactly where the outer one does.
    blocks = [
        [nested, nested[:-4], make_text(i, 40).encode(), b""][i % 4] for i in range(24)
    ]
    (tmp_path / name).write_bytes(
        b"".join(
            maybe_gzip(make_warc_record(*indexed_block))
            for indexed_block in enumerate(blocks)
        )
    )
    records_df = read_warc(spark, str(tmp_path), split_bytes).orderBy("offset")
    assert collect_tuples(records_df, "page_id", "payload") == list(enumerate(blocks))


@pytest.mark.parametrize("split_bytes", [60, 10**6])
def test_reports_truncated_record(spark, tmp_path, split_bytes):
    valid_bytes = make_warc_record(1, b"one") + make_warc_record(2, b"two")
    # Deliberately truncate the last record.
    (tmp_path / "a.warc").write_bytes(valid_bytes + make_warc_record(3, b"three")[:-6])
    lenient_df = read_warc(spark, str(tmp_path), split_bytes, strict=False).orderBy(
        "offset"
    )
    assert collect_tuples(lenient_df, "record_type", "offset")[1:] == [
        ("resource", len(valid_bytes) // 2),
        ("damaged", len(valid_bytes)),
    ]
    with pytest.raises(Exception, match=f"no record starts at byte {len(valid_bytes)}"):
        read_warc(spark, str(tmp_path), split_bytes).collect()


def test_empty_input_yields_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    output_dir = str(tmp_path / "warc")
    assert write_warc(pages(spark, []), output_dir) == 0
    assert resolve_revisits(read_warc(spark, output_dir)).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), output_dir)
