"""Test that decontamination matches exactly the benchmark items within the edit distance limit."""

import random

import numpy as np
import pytest

from offerlens.llm.decontamination import drop_contaminated, find_contamination
from offerlens.llm.edit_distance import batch_min_distances, find_closest_span
from offerlens.llm.pigeonhole import Matcher
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    sort_null_safe,
    with_conflicting_columns,
)

BENCHMARK_ITEM = "Which of the following planets has the greatest number of known moons"


def least_distance(pattern, text):
    """Return the minimum edit distance to any substring, using plain dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(prev[j] + (pattern_char != text_char), prev[j + 1] + 1, row[-1] + 1)
            )
    return min(row)


def corrupt_text(rng, text, num_edits):
    """Apply `num_edits` random character deletions, substitutions or insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", "a", "š", text[pos] + "b"]) + text[pos + 1 :]
        )
    return text


def benchmark(spark, *rows):
    return make_df(spark, rows, "item_id long, text string")


def test_bit_parallel_distances_match_reference():
    rng = random.Random(1)
    patterns = ["".join(rng.choices("abc", k=rng.randint(1, 64))) for _ in range(200)]
    texts = ["".join(rng.choices("abc", k=70)) for _ in patterns]
    expected = list(map(least_distance, patterns, texts))
    padded, windows = (
        np.array([list(s.ljust(64).encode()) for s in strings])
        for strings in (patterns, texts)
    )
    lengths = np.array(list(map(len, patterns)))
    assert batch_min_distances(padded, lengths, windows).tolist() == expected
    for pattern, text in zip(patterns, texts):
        distance, start, end = find_closest_span(pattern * 2, text)
        assert (
            distance
            == least_distance(pattern * 2, text)
            == least_distance(pattern * 2, text[start:end])
        )


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.25])
def test_matcher_finds_exactly_the_pairs_within_max_edit_distance(rate):
    rng = random.Random(2)
    items = [
        " ".join("".join(rng.choices("abc ", k=k)).split())
        for k in (12, 25, 40, 70, 130)
    ]
    texts = [
        "abcab"[: rng.randint(0, 5)]
        + corrupt_text(rng, item, rng.randint(0, 2 + int(1.5 * rate * len(item))))
        for item in items * 16
    ]
    distances = {
        (t, i): least_distance(item, " ".join(text.split()))
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: d for pair, d in distances.items() if d <= rate * len(items[pair[1]])
    }
    assert 10 < len(expected) < len(distances)
    assert {
        match[:2]: match.distance for match in Matcher(items, rate, 1).search(texts)
    } == expected


def test_span_offsets_refer_to_original_text(spark):
    reformatted = BENCHMARK_ITEM.upper().replace(" HAS ", ",\n   has -- ")
    texts = [
        f"😀  İ. {BENCHMARK_ITEM}?",
        f"{make_text(1, 50_000)} {reformatted}",
        BENCHMARK_ITEM.replace("greatest", "largest"),
    ]
    docs = documents(
        spark, [*enumerate(texts), (3, BENCHMARK_ITEM[:40]), (4, BENCHMARK_ITEM[40:])]
    )
    matches = (
        find_contamination(docs, benchmark(spark, (8, BENCHMARK_ITEM)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (r.item_id, r.distance, texts[r.doc_id][r.start : r.end]) for r in matches
    ] == [
        (8, 0, BENCHMARK_ITEM),
        (8, 0, reformatted),
        (8, 5, texts[2]),
    ]


def test_splitting_benchmark_into_blocks_preserves_matches(spark):
    items = benchmark(spark, *((i, make_text(i, 20)) for i in range(9)))
    docs = documents(
        spark, [(i, f"{make_text(99 + i, 30)} {make_text(i, 20)}") for i in range(20)]
    )
    matches = find_contamination(docs, items, block_chars=400)
    assert sort_null_safe(matches.select("doc_id", "item_id")) == [
        (i, i) for i in range(9)
    ]


def test_edge_case_rows_are_filtered_by_text_not_doc_id(spark):
    items = benchmark(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (4, "again"),
        (5, "?" * 40),
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, BENCHMARK_ITEM),
                (6, BENCHMARK_ITEM),
                (6, BENCHMARK_ITEM),
            ],
        )
    )
    matches = find_contamination(docs, items).select("doc_id", "item_id")
    assert sort_null_safe(matches) == sort_null_safe([(None, 1), (6, 1), (6, 1)])
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert sort_null_safe(clean_docs.select("doc_id", "text")) == sort_null_safe(
        EDGE_CASE_ROWS
    )


def test_empty_tables_have_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark)
        ).count()
        == 1
    )
