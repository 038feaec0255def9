"""Test near-duplicate groups against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from offerlens.llm import prefix_filter
from offerlens.llm.lsh_forest import Forest
from offerlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    tokenize_ascii,
    documents,
    sort_null_safe,
    with_conflicting_columns,
    make_words,
)


def shingles(text, width):
    tokens = tokenize_ascii(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(sets, threshold):
    pairs = itertools.combinations(sorted(node for node in sets if sets[node]), 2)
    return {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def cluster_by_brute_force(rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in find_similar_pairs(sets, threshold):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [(d, len(sets[d]), min(groups[d]), d == min(groups[d])) for d in sets]


def make_variant(rng, words, num_edits):
    variant = list(words)
    for _ in range(num_edits):
        variant[rng.randrange(len(variant))] = f"w{rng.getrandbits(30)}"
    return variant


def make_near_duplicate_corpus():
    """Build a dense cluster, its variants, an edit chain, boilerplate, copies and short texts."""
    rng = random.Random(1)
    cluster = [
        make_variant(rng, make_words(1, 120), rng.randint(1, 5)) for _ in range(200)
    ]
    variants = [make_variant(rng, rng.choice(cluster), 3) for _ in range(60)]
    chain = list(
        itertools.accumulate(
            range(30),
            lambda words, _: make_variant(rng, words, 2),
            initial=make_words(2, 100),
        )
    )
    boilerplate = [
        make_words(3, 80) + make_words(100 + i, rng.randint(5, 40)) for i in range(120)
    ]
    texts = [" ".join(words) for words in cluster + variants + chain + boilerplate]
    texts += [texts[0].upper().replace("É", "é")] * 40 + [
        "a b",
        "A\tb ",
        "a b c",
        "b a",
        "",
        None,
        " ",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, threshold", [(4, "0.8"), (5, "0.8"), (2, "0.9")])
def test_groups_match_brute_force_clustering(spark, width, threshold):
    rows = make_near_duplicate_corpus()
    expected = cluster_by_brute_force(rows, width, Fraction(threshold))
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 400
    actual = near_duplicate_groups(documents(spark, rows), width, float(threshold))
    assert sort_null_safe(actual) == sort_null_safe(expected)


def test_pairs_match_at_threshold_but_not_below(spark):
    lengths = {0: 100, 1: 80, 2: 100, 3: 79}
    rows = [
        (4 * i + j, " ".join(f"{i}.{j // 2}.{k}" for k in range(n)))
        for i in range(150)
        for j, n in lengths.items()
    ]
    dropped = near_duplicate_groups(documents(spark, rows), 1).filter("NOT kept")
    assert sorted(row.doc_id for row in dropped.collect()) == list(range(1, 600, 4))


def test_lsh_forest_depth_adapts_to_bucket_size():
    forest = Forest(0.8, min_depth=1, max_depth=3, leaf_size=3)
    signatures = ["000", "100", "110", "120", "200", "201", "202", "210", "211", "300"]
    left, right, unresolved = forest.neighbours(
        np.array([[0, *map(int, s)] for s in signatures])
    )
    sparse = {(1, 2), (2, 3), (1, 3)}
    dense = {(4, 5), (5, 6), (4, 6), (6, 7), (7, 8)}
    assert set(zip(left, right)) == sparse | dense
    assert unresolved.tolist() == [0, 4, 5, 6, 7, 8, 9]


def test_prefix_filter_finds_all_similar_cross_component_pairs(spark):
    rng = random.Random(2)
    sets = {node: set(rng.sample(range(16), rng.randint(1, 14))) for node in range(120)}
    sets_df = make_df(
        spark,
        [(n, sorted(s)) for n, s in sets.items()],
        "node long, shingles array<long>",
    )
    index = prefix_filter.build_prefix_index(sets_df, Fraction(4, 5)).withColumn(
        "root", col("node") % 5
    )
    candidates = {
        tuple(sorted(pair))
        for pair in prefix_filter.find_cross_component_pairs(index).collect()
    }
    assert all((a - b) % 5 for a, b in candidates)
    assert (
        candidates
        >= {(a, b) for a, b in find_similar_pairs(sets, Fraction(4, 5)) if (a - b) % 5}
        != set()
    )


def test_prefix_filter_skips_pairs_sharing_only_boilerplate(spark):
    unique = "sequence(1000 * id + 100, 1000 * id + 115)"
    sets_df = spark.range(300).selectExpr(
        "id AS node", f"sequence(0L, 99L) || {unique} AS shingles"
    )
    index = prefix_filter.build_prefix_index(sets_df, Fraction(4, 5)).withColumn(
        "root", col("node")
    )
    assert prefix_filter.find_cross_component_pairs(index).count() == 0


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    duplicates = [(11, "Again " * 10), (None, "again " * 10)]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sort_null_safe(deduped.select("doc_id", "text")) == sort_null_safe(
        {*EDGE_CASE_ROWS, duplicates[1]}
    )


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, 0, 1, True)])])
def test_handles_empty_table_and_null_text(spark, rows, expected):
    assert sort_null_safe(near_duplicate_groups(documents(spark, rows))) == expected
