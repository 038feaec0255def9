"""Test that Merkle root hashes identify identical texts and tree diffs locate edits."""

import pytest
from pyspark.sql.functions import expr

from offerlens.llm.fingerprints import compare_trees, fingerprint_documents, merkle_tree
from tests.builders import make_df, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    with_conflicting_columns,
)


def compare_pairs(spark, *pairs):
    texts = make_df(spark, pairs, "before string, after string")
    result = texts.select(
        compare_trees(merkle_tree("before"), merkle_tree("after")).alias("c")
    )
    return records(result.select("c.*"))


def extract_span_texts(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a\nb",
        "a\nb\n",
        "b\na",
        "a\n\nb",
        "ab",
        "\n",
    ]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    roots = {
        row.doc_id: row.fingerprint for row in fingerprint_documents(docs).collect()
    }
    for doc_id, text in enumerate(texts):
        expected = [
            i
            for i, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        assert sorted(i for i in roots if roots[i] == roots[doc_id]) == expected


def test_edits_are_located_in_both_versions(spark):
    lines = make_text(1, 2400).splitlines(keepends=True)
    before = "".join(["😀\n", *lines])
    after = "".join(
        ["😀\n", *lines[:20], "new\n", *lines[20:150], "changed\n", *lines[152:]]
    )
    [result] = compare_pairs(spark, (before, after))
    assert extract_span_texts(before, result["removed"]) == [lines[150] + lines[151]]
    assert extract_span_texts(after, result["added"]) == ["new\n", "changed\n"]
    changed_chars = len(lines[150] + lines[151] + "new\nchanged\n")
    assert result["likeness"] == pytest.approx(1 - changed_chars / len(before + after))


def test_insertion_preserves_other_section_digests(spark):
    docs = documents(
        spark, [(1, make_text(1, 2400)), (2, "first\n" + make_text(1, 2400))]
    )
    old, new = (
        {bytes(s.digest) for s in r.tree.sections}
        for r in fingerprint_documents(docs).collect()
    )
    assert len(old) > 15 and len(old ^ new) <= 2


def test_similarity_of_empty_disjoint_reordered_and_repeated_paragraphs(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", "b"),
        ("a\nb\n", "b\na\n"),
        ("a\n", "a\na\na\n"),
    ]
    assert [row["likeness"] for row in compare_pairs(spark, *pairs)] == [
        1,
        0,
        0,
        1,
        0.5,
    ]


def test_comparison_with_null_tree_returns_null(spark):
    trees = fingerprint_documents(documents(spark, [(1, "a")]))
    null_tree = expr("IF(doc_id < 0, tree, NULL)")
    assert trees.select(compare_trees("tree", null_tree)).first()[0] is None


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_every_row_gets_a_fingerprint(spark, rows):
    fingerprinted = fingerprint_documents(documents(spark, rows))
    assert fingerprinted.filter("fingerprint > ''").count() == len(rows)
