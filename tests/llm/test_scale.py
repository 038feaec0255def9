"""Test that large-input code paths and task retries do not change results."""

import subprocess
import sys
from pathlib import Path

import pytest

from offerlens.llm import decontamination, mixing, near_duplicates, queries, url_filter
from offerlens.operators import joins, skew
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.test_skew import every_other_key

SCHEMA = "doc_id long, text string, source string, url string"


def rules(docs):
    rules_df = make_df(
        docs.sparkSession,
        [("block", "org", "/1")],
        "verdict string, host string, path string",
    )
    return url_filter.compile_site_rules(rules_df)


OPERATORS = {
    "mixing": lambda docs: mixing.mix_sources(docs, queries.rotating_weights(docs)),
    "urls": lambda docs: url_filter.drop_blocked(docs, rules(docs)),
    "near-duplicates": near_duplicates.drop_near_duplicates,
    "decontamination": lambda docs: decontamination.drop_contaminated(
        docs,
        make_df(
            docs.sparkSession, [(1, make_text(22, 40))], "item_id long, text string"
        ),
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *EDGE_CASE_ROWS[:9],
        *((i, f"{make_text(20 + i % 4)} {i % 7}") for i in range(100, 160)),
    ]
    enriched = [
        (*row, f"s{min(n % 6, 2)}", f"a://b.org/{n % 5}") for n, row in enumerate(rows)
    ]
    return with_conflicting_columns(make_df(spark, enriched, SCHEMA))


@pytest.mark.parametrize("name", OPERATORS)
def test_salted_joins_match_broadcast_joins(docs, monkeypatch, name):
    expected = sort_null_safe(OPERATORS[name](docs))
    assert expected != sort_null_safe(docs)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "crowded_keys", every_other_key)
    monkeypatch.setattr(near_duplicates, "crowded_keys", every_other_key)
    assert sort_null_safe(OPERATORS[name](docs)) == expected


def test_writers_recover_from_mid_write_task_failures(tmp_path, tokenizer_folder):
    """Run in a subprocess because task retries are configured per Spark application."""
    args = [tmp_path, tokenizer_folder / queries.TOKENIZER_FILE]
    command = [sys.executable, "-m", "tests.llm.dying_tasks", *args]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[2], timeout=600)
