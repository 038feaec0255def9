"""Exact candidate generation for a Jaccard similarity join, using prefix filtering.

With shingles in a global order, rarest first, the overlap of two sets is bounded by the number of
shingles either has from their first common shingle onward (Xiao et al., 2008). Each prefix shingle
therefore has a `reach`: the maximum size of a matching set for which it can be the first common
shingle. Sets that share only boilerplate fail this bound and are never paired.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offerlens.functions.columns import named_columns
from offerlens.operators.joins import lookup_join
from offerlens.operators.skew import grid_join
from offerlens.session import materialize

_SIZE_FILTER = "size <= other_reach AND other_size <= reach"

# The smaller set of a similar pair must have a `reach` of at least its own size.
_CAN_BE_SMALLER = "reach >= size"


def build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the prefix shingles that occur in more than one set.

    Takes `node` and `shingles` columns, and returns `node`, `size`, `shingle` and `reach`.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "shingles"
    ).selectExpr("node", "size", "explode(shingles) AS shingle")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    suffix_length = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle DESC)"
    )
    return (
        lookup_join(postings, shared_shingles, ["shingle"])
        .withColumn("rest", expr(f"bigint({suffix_length})"))
        .filter(f"rest * {denominator} >= size * {numerator}")
        .selectExpr(
            "node",
            "size",
            "shingle",
            f"rest * {numerator + denominator} DIV {numerator} - size AS reach",
        )
    )


def find_central_pairs(prefix_index: DataFrame) -> DataFrame:
    """Pair each set `a` with the most central set `b` for each of its prefix shingles.

    These few pairs connect most of a near-duplicate cluster, since they link the variants to their
    common original.
    """
    center_expr = "max(struct(reach - size, node AS other, size AS other_size, reach AS other_reach))"
    centers = (
        prefix_index.filter(_CAN_BE_SMALLER)
        .groupBy("shingle")
        .agg(*named_columns(best=center_expr))
        .select("shingle", "best.other", "best.other_size", "best.other_reach")
    )
    candidates = lookup_join(prefix_index, centers, ["shingle"]).filter(_SIZE_FILTER)
    return candidates.selectExpr("node AS a", "other AS b")


def find_cross_component_pairs(prefix_index: DataFrame) -> DataFrame:
    """Return all candidate pairs (`a`, `b`) with different `root` values.

    Sets are first joined to per-component aggregates, so pairs within a component are never
    enumerated. A grid join spreads large clusters on either side across many tasks.
    """
    others = prefix_index.filter(_CAN_BE_SMALLER).selectExpr(
        "shingle",
        "root AS other_root",
        "node AS other",
        "size AS other_size",
        "reach AS other_reach",
    )
    component_bounds = others.groupBy("shingle", "other_root").agg(
        *named_columns(other_size="min(other_size)", other_reach="max(other_reach)")
    )
    cross_component_hits = materialize(
        lookup_join(prefix_index, component_bounds, ["shingle"])
        .filter(f"root <> other_root AND {_SIZE_FILTER}")
        .drop("other_size", "other_reach")
    )
    candidates = grid_join(
        cross_component_hits, others, ["shingle", "other_root"], "node", "other"
    )
    return candidates.filter(_SIZE_FILTER).selectExpr("node AS a", "other AS b")
