"""Near-duplicate document detection with MinHash and an LSH forest.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Range-partition and sort the node labels of all trees, keeping partitions balanced despite skew.
   Rows with the longest common prefixes become candidates, at a depth that adapts to each region.
3. Fall back to exact candidate generation (`prefix_filter`) for regions too dense to be one leaf.
4. Verify each node's best candidates against the full sets and build connected components.
   Of the remaining candidates, only cross-component pairs still need to be verified.

Texts are scanned twice and not shuffled, unless there are too many candidate ids to broadcast.
"""

import functools
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from offerlens.functions.columns import named_columns
from offerlens.llm import prefix_filter, runtime
from offerlens.llm.arrays import from_binary, to_binary
from offerlens.llm.lsh_forest import Forest, build_shingle_sets
from offerlens.operators.components import connected_components
from offerlens.operators.joins import lookup_join
from offerlens.operators.skew import crowded_keys, key_hash, salted_join

_BATCHES_PER_CHUNK = 32


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    `threshold`. `component_id` is the minimum `doc_id` in the connected component, and that
    document is kept. There are no false positives. A pair exactly at the threshold is missed with
    a probability of about `miss_rate`.

    A-Z is lowercased, and a text with fewer than `shingle_words` words is a single shingle. Rows
    with a null text, no words or a null id are never linked and always kept. Rows that share an id
    are each evaluated on their own text. Long texts are not truncated, other columns are ignored,
    and empty input returns an empty result.
    """
    if shingle_words < 1 or not 0.3 <= threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must lie between 0.3 and 1."
        )
    forest = Forest(threshold, miss_rate)
    texts = runtime.select_texts(docs)
    with runtime.Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.store(_compute_signatures(texts, shingle_words, forest))
        nodes = scratch.store(
            signatures.filter("digest IS NOT NULL")
            .groupBy("digest", "labels", "sketch")
            .agg(*named_columns(doc_id="min(doc_id)", copies="count(*)"))
            .withColumn("node", monotonically_increasing_id())
        )
        candidates = scratch.store(_find_lsh_candidates(nodes, forest))
        candidate_ids = candidates.selectExpr("explode(array(a, b)) AS node").distinct()
        sets = scratch.store(
            _compute_node_shingles(
                texts, nodes.join(candidate_ids, "node", "semi"), shingle_words
            )
        )
        roots = _find_connected_components(
            candidates, sets, Fraction(threshold).limit_denominator(10**6), scratch
        )
        groups = lookup_join(
            signatures, _min_component_ids(nodes, roots), ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least_id, doc_id) AS component_id",
            "coalesce(least_id = doc_id, true) AS kept",
        )
        return runtime.store(groups, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Deduplicate `docs`, retaining the rows whose id `near_duplicate_groups` marks as kept.

    Rows with the same id and text are reduced to one. All rows with a null id are retained.
    """
    flagged_ids = (
        near_duplicate_groups(docs, shingle_words, threshold, miss_rate)
        .groupBy("doc_id")
        .agg(*named_columns(kept="bool_or(kept)", repeated="count(*) > 1"))
        .filter("repeated OR NOT kept")
    )
    rows = runtime.pack_rows(
        docs, *named_columns(doc_id="bigint(doc_id)", text_hash="xxhash64(text)")
    )
    unflagged_rows = lookup_join(rows, flagged_ids.select("doc_id"), ["doc_id"], "anti")
    duplicate_id_rows = lookup_join(
        rows, flagged_ids.filter("kept").select("doc_id"), ["doc_id"], "semi"
    )
    return unflagged_rows.unionByName(
        duplicate_id_rows.dropDuplicates(["doc_id", "text_hash"])
    ).select("row.*")


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    """Compute each row's LSH labels, sketch and shingle set `digest` (null if not linkable)."""

    def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], shingle_words)
            labels, sketches = forest.sign(sets)
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(sets.offsets),
                    "digest": sets.digests(),
                    "labels": to_binary(labels, row_offsets * labels[0].size),
                    "sketch": to_binary(sketches, row_offsets * sketches[0].size),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, labels binary, sketch binary"
    digest_expr = "IF(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)"
    return texts.mapInArrow(sign_batches, schema).withColumn(
        "digest", expr(digest_expr)
    )


def _find_lsh_candidates(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Return candidate pairs (`a`, `b`) with the Hamming `distance` between their sketches.

    A null `b` marks `a` as part of a dense region that needs exact prefix filtering.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk_batches := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
            chunk = pa.Table.from_batches(chunk_batches)
            ids = chunk["node"].to_numpy()
            labels = from_binary(chunk["label"], np.uint16).reshape(len(ids), -1)
            sketches = from_binary(chunk["sketch"], np.uint64).reshape(len(ids), -1)
            a, b, dense_rows = forest.neighbours(labels)
            distances = np.bitwise_count(sketches[a] ^ sketches[b]).sum(
                axis=1, dtype=np.int64
            )
            is_close = distances <= forest.max_sketch_distance
            yield pa.record_batch(
                [ids[a[is_close]], ids[b[is_close]], distances[is_close]], columns
            )
            dense_ids = np.unique(ids[dense_rows])
            yield pa.record_batch(
                [dense_ids, *[pa.nulls(len(dense_ids), pa.int64())] * 2], columns
            )

    columns = ["a", "b", "distance"]
    label_bytes = 2 * (1 + forest.max_depth)
    return (
        nodes.selectExpr("*", f"explode(sequence(0, {forest.trees - 1})) AS tree")
        .selectExpr(
            f"substring(labels, 1 + tree * {label_bytes}, {label_bytes}) AS label",
            "node",
            "sketch",
        )
        .repartitionByRange("label", "node")
        .sortWithinPartitions("label", "node")
        .mapInArrow(generate_pairs, "a long, b long, distance long")
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full set of `shingles` for each node."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], shingle_words)
            shingles = pa.ListArray.from_arrays(
                sets.offsets, sets.values.view(np.int64)
            )
            yield pa.record_batch({"digest": sets.digests(), "shingles": shingles})

    return (
        lookup_join(texts, nodes.select("doc_id"), ["doc_id"], "semi")
        .mapInArrow(extract_shingles, "digest binary, shingles array<long>")
        .dropDuplicates(["digest"])
        .join(nodes.select("digest", "node"), "digest")
        .select("node", "shingles")
    )


def _find_connected_components(
    lsh_results: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    scratch: runtime.Scratch,
) -> DataFrame:
    """Return the component `root` of every linked `node`, excluding the roots themselves."""
    verify = functools.partial(
        _verify_pairs, sets=sets, threshold=threshold, scratch=scratch
    )
    candidates = lsh_results.filter("b IS NOT NULL")
    dense_nodes = lsh_results.filter("b IS NULL").selectExpr("a AS node").distinct()
    dense_sets = lookup_join(sets, dense_nodes, ["node"], "semi")
    prefix_index = scratch.store(
        prefix_filter.build_prefix_index(dense_sets, threshold)
    )

    seed_pairs = _select_closest_candidates(candidates).union(
        prefix_filter.find_central_pairs(prefix_index)
    )
    roots = connected_components(verify(seed_pairs))

    with_root_a = _with_root(
        candidates.select("a", "b").distinct(), roots, "a", "root_a"
    )
    cross_component_pairs = (
        _with_root(with_root_a, roots, "b", "root_b")
        .filter("root_a <> root_b")
        .select("a", "b")
    )
    prefix_pairs = prefix_filter.find_cross_component_pairs(
        _with_root(prefix_index, roots, "node", "root")
    )
    edges = verify(cross_component_pairs.union(prefix_pairs))
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _select_closest_candidates(candidates: DataFrame) -> DataFrame:
    """Pair each node with its nearest candidate by sketch distance and its lowest-id candidate."""
    return (
        candidates.selectExpr("stack(2, a, b, b, a) AS (node, other)", "distance")
        .groupBy("node")
        .agg(*named_columns(closest="min_by(other, distance)", least="min(other)"))
        .selectExpr("node AS a", "explode(array(closest, least)) AS b")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, scratch: runtime.Scratch
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least `threshold`."""
    pairs = pairs.filter("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    pairs = scratch.store(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    hot_keys = crowded_keys(
        pairs.selectExpr("explode(array(a, b)) AS node"), key_hash(["node"])
    )
    for join_key, other_key in (("a", "b"), ("b", "a")):
        pairs = salted_join(
            pairs,
            sets.toDF(join_key, f"set_{join_key}"),
            [join_key],
            "inner",
            hot_keys,
            other_key,
        )
    numerator, denominator = threshold.as_integer_ratio()
    overlap = "size(array_intersect(set_a, set_b))"
    total_size = "(size(set_a) + size(set_b))"
    similar_pairs = pairs.filter(
        f"{numerator + denominator}L * {overlap} >= {numerator}L * {total_size}"
    )
    return scratch.store(similar_pairs.select("a", "b"))


def _with_root(rows: DataFrame, roots: DataFrame, node: str, root: str) -> DataFrame:
    joined = lookup_join(rows, roots.toDF(node, root), [node], "left")
    return joined.withColumn(root, coalesce(root, node))


def _min_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each `digest` in a multi-row component to the component's minimum id, `least_id`."""
    members = _with_root(
        nodes.select("node", "digest", "doc_id", "copies"), roots, "node", "root"
    )
    components = members.groupBy("root").agg(
        *named_columns(least_id="min(doc_id)", size="sum(copies)")
    )
    return lookup_join(members, components.filter("size > 1"), ["root"]).select(
        "digest", "least_id"
    )
