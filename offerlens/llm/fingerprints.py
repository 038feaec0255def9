"""Document fingerprints: a Merkle tree over paragraphs and sections.

A paragraph is a line including its line feed. A section ends at a blank line or at a boundary
chosen by paragraph digest (content-defined chunking), which keeps sections short and their
boundaries stable when text is inserted before them. Equal roots mean equal texts. When roots
differ, only the differing sections are inspected to locate the edit, so two versions can be
compared from their stored trees alone.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from offerlens.llm import runtime

MEAN_SECTION_PARAGRAPHS = 8
DIGEST_BYTES = 16

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")

# A section stores its concatenated paragraph digests and the paragraph lengths in code points.
_SECTION_TYPE = pa.struct(
    {"digest": pa.binary(), "paragraphs": pa.binary(), "lengths": pa.list_(pa.int32())}
)
_TREE_TYPE = pa.struct({"root": pa.string(), "sections": pa.list_(_SECTION_TYPE)})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the Merkle root) and `tree` for every row.

    Null text is treated as empty, and long texts are hashed in full. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    trees = runtime.select_texts(docs).select(
        "doc_id", merkle_tree("text").alias("tree")
    )
    return trees.selectExpr("doc_id", "tree.root AS fingerprint", "tree")


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree, with a hex `root` and `sections`. Null is treated as empty."""
    return _apply_rowwise_udf(_build_tree, _TREE_TYPE, runtime.text_or_empty(text))


def compare_trees(before: Column | str, after: Column | str) -> Column:
    """Diff two trees, returning their similarity (`likeness`) and the `removed` and `added` spans.

    Spans are runs of paragraphs found in only one text, given as end-exclusive code point offsets
    into that text. Similarity is the fraction of both texts outside those spans, or 1 if both are
    empty. Reordering paragraphs changes the root but not the similarity. Returns null if either
    tree is null.
    """
    return _apply_rowwise_udf(_diff_trees, _COMPARISON_TYPE, before, after)


class _Node(NamedTuple):
    digest: bytes
    start: int
    end: int
    section: dict | None = None


def _apply_rowwise_udf(
    function: Callable, return_type: pa.DataType, *columns: Column | str
) -> Column:
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(array.to_pylist() for array in arrays))), return_type
        )

    runtime.prepare_session(SparkSession.active())
    return arrow_udf(apply, from_arrow_type(return_type))(*columns)


def _digest(level_prefix: bytes, content: bytes) -> bytes:
    """Hash with a domain separation prefix, so text cannot be mistaken for a list of digests."""
    return hashlib.sha256(level_prefix + content).digest()[:DIGEST_BYTES]


def _build_tree(text: str) -> dict:
    sections, digests, lengths = [], [], []
    paragraphs = _PARAGRAPH_PATTERN.findall(text)
    for position, paragraph in enumerate(paragraphs, 1):
        digests.append(_digest(b"P", paragraph.encode()))
        lengths.append(len(paragraph))
        is_boundary = digests[-1][0] % MEAN_SECTION_PARAGRAPHS == 0
        if is_boundary or paragraph.isspace() or position == len(paragraphs):
            leaves = b"".join(digests)
            sections.append((_digest(b"S", leaves), leaves, lengths))
            digests, lengths = [], []
    root = _digest(b"D", b"".join(digest for digest, _, _ in sections))
    return {"root": root.hex(), "sections": sections}


def _diff_trees(before: dict | None, after: dict | None) -> dict | None:
    if before is None or after is None:
        return None
    if before["root"] == after["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    old, new = _section_nodes(before), _section_nodes(after)
    total_length = sum(nodes[-1].end for nodes in (old, new) if nodes)
    old, new = _paragraph_nodes(_find_unmatched_nodes(old, new)), _paragraph_nodes(
        _find_unmatched_nodes(new, old)
    )
    removed = _merge_spans(_find_unmatched_nodes(old, new))
    added = _merge_spans(_find_unmatched_nodes(new, old))
    changed_length = sum(end - start for start, end in removed + added)
    return {
        "likeness": 1 - changed_length / total_length,
        "removed": removed,
        "added": added,
    }


def _section_nodes(tree: dict) -> list[_Node]:
    nodes, start = [], 0
    for section in tree["sections"]:
        nodes.append(
            _Node(section["digest"], start, start + sum(section["lengths"]), section)
        )
        start = nodes[-1].end
    return nodes


def _paragraph_nodes(sections: list[_Node]) -> list[_Node]:
    nodes = []
    for _, start, _, section in sections:
        for index, length in enumerate(section["lengths"]):
            digest = section["paragraphs"][
                index * DIGEST_BYTES : (index + 1) * DIGEST_BYTES
            ]
            nodes.append(_Node(digest, start, start + length))
            start += length
    return nodes


def _find_unmatched_nodes(nodes: list[_Node], other_nodes: list[_Node]) -> list[_Node]:
    """Return the multiset difference `nodes - other_nodes` by digest, dropping earliest matches."""
    remaining_counts = Counter(node.digest for node in other_nodes)
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node.digest):
            remaining_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_spans(nodes: list[_Node]) -> list[tuple[int, int]]:
    spans = []
    for node in nodes:
        start = spans.pop()[0] if spans and spans[-1][1] == node.start else node.start
        spans.append((start, node.end))
    return spans
