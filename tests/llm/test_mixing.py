"""Test that each source reaches its target word count via full epochs, then weighted sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from offerlens.llm.mixing import build_mix_plan, mix_sources
from tests.builders import make_df, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text,
    sort_null_safe,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def weights(spark, *rows):
    return make_df(spark, rows, "source string, weight double")


def get_values_by_source(plan, column):
    values = defaultdict(list)
    for row in plan:
        values[row["source"]].append(row[column])
    return values


@pytest.fixture(scope="module")
def docs(spark):
    """Create ten-word documents: 100 words in source a, 300 in b and 3,600 with a null source."""
    sources = ["a"] * 10 + ["b"] * 30 + [None] * 360
    return make_df(
        spark, [(i, make_text(i, 10), s) for i, s in enumerate(sources)], SCHEMA
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, docs):
    plan = records(
        build_mix_plan(docs, weights(spark, ("a", 6.0), ("b", 2.0), (None, 2.0)))
    )
    assert {s: set(t) for s, t in get_values_by_source(plan, "target").items()} == {
        "a": {300},
        "b": {900},
        None: {2800},
    }
    assert {s: sum(t) for s, t in get_values_by_source(plan, "taken").items()} == {
        "a": 300,
        "b": 900,
        None: 2800,
    }


def test_full_epochs_are_allocated_before_sampling_extra_copies(spark, docs):
    plan = records(
        build_mix_plan(docs, weights(spark, ("b", 1.0), (None, 4.0), ("a", -1.0)))
    )
    copies = {
        source: Counter(values)
        for source, values in get_values_by_source(plan, "copies").items()
    }
    assert copies == {"a": {0: 10}, "b": {2: 10, 3: 20}, None: {0: 40, 1: 320}}


def test_plan_is_within_half_a_document_of_target_regardless_of_partitioning(spark):
    rows = [
        (i, make_text(i, 1 + i * 7 % 90), "hot" if i % 3 else f"s{i % 7}")
        for i in range(600)
    ]
    weights_df = weights(spark, ("hot", 5.0), *((f"s{i}", 1.0) for i in range(7)))
    plan = build_mix_plan(make_df(spark, rows, SCHEMA), weights_df, total_share=0.7)
    targets = get_values_by_source(records(plan), "target")
    for source, word_counts in get_values_by_source(records(plan), "taken").items():
        assert abs(sum(word_counts) - targets[source][0]) <= 45
    reordered = make_df(spark, rows[::-1], SCHEMA).repartition(5)
    assert sort_null_safe(
        build_mix_plan(reordered, weights_df, total_share=0.7)
    ) == sort_null_safe(plan)
    assert sort_null_safe(
        build_mix_plan(reordered, weights_df, total_share=0.7, seed=1)
    ) != sort_null_safe(plan)


def test_sampling_is_weighted_by_document_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = expr("IF(doc_id % 2 = 0, 4, 1)")
    plan = build_mix_plan(
        docs, weights(spark, ("a", 1.0)), total_share=0.3, quality=quality
    )
    high_quality_drop_rate, low_quality_drop_rate = (
        1 - plan.filter(f"doc_id % 2 = {r} AND copies = 1").count() / 1e4
        for r in (0, 1)
    )
    assert high_quality_drop_rate + low_quality_drop_rate == pytest.approx(1.4)
    assert high_quality_drop_rate == pytest.approx(low_quality_drop_rate**4, abs=0.03)


def test_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(*row, "a") for row in EDGE_CASE_ROWS], SCHEMA)
    )
    weights_df = weights(spark, ("a", 1.0), ("a", None), ("b", float("nan")))
    plan = records(build_mix_plan(docs, weights_df, 1.5))
    mixed = mix_sources(docs, weights_df, 1.5)
    assert len(plan) == len(EDGE_CASE_ROWS) and mixed.columns == docs.columns
    assert {row["doc_id"]: row["size"] for row in plan}.items() >= {
        1: 0,
        2: 0,
        3: 0,
        9: 1,
    }.items()
    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row["doc_id"] for row in mixed.collect()) == planned_counts


def test_empty_table_or_null_text_produces_empty_mix(spark):
    weights_df = weights(spark, ("a", 1.0))
    assert build_mix_plan(make_df(spark, [], SCHEMA), weights_df).count() == 0
    assert sort_null_safe(
        build_mix_plan(make_df(spark, [(1, None, "a")], SCHEMA), weights_df)
    ) == [(1, 0, 0, 0.0, 0, "a", 0)]
