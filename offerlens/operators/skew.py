"""Detect hot keys and mitigate data skew with salting and pre-aggregation.

Counts only determine which execution path a key's rows take. Every row is processed, and both paths
give the same result. Unlike adaptive query execution, this also helps window functions, and it
applies before the shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from offerlens.operators.partitioning import (
    repartition_by_row_count,
    required_partitions,
)

SAMPLE_FRACTION = 0.001

# A key is hot if it would fill this fraction of an average shuffle partition and has at least this
# many rows. The fraction also bounds the number of hot keys. If a table needs more partitions than
# the session's shuffle partition count, the required count is used instead.
HOT_KEY_PARTITION_SHARE = 0.25
MIN_CROWDED_ROWS = 10_000

# Maps each hot key to its number of salt buckets.
HotKeys = dict[int, int]


def crowded_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find the hot values of `key`, a non-null integer column or SQL expression.

    Counts are estimated from a sample, which requires one pass over `rows`.
    """
    sample = rows.sample(SAMPLE_FRACTION, seed=0)
    return find_hot_keys_from_counts(sample, key, str(round(1 / SAMPLE_FRACTION)))


def find_hot_keys_from_counts(summary: DataFrame, key: str, row_count: str) -> HotKeys:
    """Find hot keys like `crowded_keys`, where each `summary` row represents `row_count` rows."""
    num_partitions = shuffle_partitions(summary)
    max_hot_keys = int(num_partitions / HOT_KEY_PARTITION_SHARE)
    weighted = summary.selectExpr(f"{key} AS key", f"{row_count} AS size")
    totals = (
        weighted.rollup("key").agg(F.sum("size").alias("size")).orderBy(desc("size"))
    )
    key_counts = dict(totals.take(max_hot_keys + 1))
    if (num_tasks := required_partitions(key_counts.get(None, 0))) > num_partitions:
        max_hot_keys = int(num_tasks / HOT_KEY_PARTITION_SHARE)
        key_counts = dict(totals.take(max_hot_keys + 1))
    threshold = max(key_counts.pop(None, 0) // max_hot_keys, MIN_CROWDED_ROWS)
    return {
        value: 2 ** (count // threshold).bit_length()
        for value, count in key_counts.items()
        if count >= threshold
    }


def preaggregate_hot_keys(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
) -> tuple[DataFrame, bool]:
    """Apply `aggregate`, a schema-preserving aggregation by `group_keys`, to hot keys only.

    Partial aggregation is enough when hot keys have few groups. If the groups exceed one task's
    capacity, only hot groups are pre-aggregated, and the shuffle is sized for the rest. The keys
    then remain skewed, which the second return value indicates.
    """
    still_skewed = False

    def aggregate_hot_rows(hot_rows: DataFrame) -> DataFrame:
        nonlocal still_skewed
        group_hash = key_hash(group_keys)
        counts = hot_rows.selectExpr("count(*)", f"approx_count_distinct({group_hash})")
        row_count, group_count = counts.first()
        still_skewed = required_partitions(group_count) > 1
        if still_skewed:
            hot_rows = repartition_by_row_count(
                _apply_to_hot_keys(hot_rows, group_hash, aggregate),
                row_count,
                *group_keys,
            )
        return aggregate(hot_rows)

    preaggregated = _apply_to_hot_keys(rows, key, aggregate_hot_rows)
    return preaggregated, still_skewed


def key_hash(keys: Sequence[str]) -> str:
    """Return the SQL hash expression that `salted_join` uses to identify hot keys."""
    return f"xxhash64({', '.join(keys)})"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    crowds: HotKeys | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a `lookup` of any size with few rows per key.

    Each hot key's rows are split into salt buckets according to their count, and its lookup rows
    are replicated to every bucket. The salt comes from the `spread_by` column if given, otherwise
    from the source partition id. Both are deterministic across task retries.

    Pass the known hot keys of `key_hash(keys)` as `crowds` to skip the sampling pass.
    """
    crowds = crowded_keys(rows, key_hash(keys)) if crowds is None else crowds
    if not crowds:
        return rows.join(lookup.hint("merge"), list(keys), how)
    salted_rows, replicated_lookup = _salt_join_inputs(
        rows, lookup, keys, crowds, spread_by, "salt"
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_by: str,
    right_salt_by: str,
) -> DataFrame:
    """Run an inner join where keys may be skewed on either or both sides.

    Each side salts its hot keys by the `left_salt_by` or `right_salt_by` column and is replicated
    across the other side's buckets, so every pair of buckets gets its own join key.
    """
    left_hot_keys, right_hot_keys = (
        crowded_keys(side, key_hash(keys)) for side in (left, right)
    )
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(keys))
    left, right = _salt_join_inputs(
        left, right, keys, left_hot_keys, left_salt_by, "left_salt"
    )
    right, left = _salt_join_inputs(
        right, left, keys, right_hot_keys, right_salt_by, "right_salt"
    )
    return left.join(right, [*keys, "left_salt", "right_salt"]).drop(
        "left_salt", "right_salt"
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the shuffle partition count configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _apply_to_hot_keys(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    hot_keys = crowded_keys(rows, key)
    if not hot_keys:
        return rows
    is_hot = expr(key).isin(list(hot_keys))
    return rows.filter(~is_hot).unionByName(aggregate(rows.filter(is_hot)))


def _salt_join_inputs(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    crowds: HotKeys,
    spread_by: str | None,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_column` to `rows`, and replicate each `other` row per salt bucket of its key."""
    num_buckets = _salt_bucket_count(expr(key_hash(keys)), crowds)
    salt_source = xxhash64(spread_by) if spread_by else spark_partition_id()
    salted_rows = rows.withColumn(
        salt_column, pmod(salt_source, num_buckets).cast("int")
    )
    return salted_rows, other.withColumn(
        salt_column, explode(sequence(lit(0), num_buckets - 1))
    )


def _salt_bucket_count(key: Column, crowds: HotKeys) -> Column:
    """Return the number of salt buckets for `key`, or 1 if it is not hot.

    Bucket counts are powers of two, so a few set lookups cover any number of keys.
    """
    keys_by_bucket_count = defaultdict(list)
    for value, num_buckets in crowds.items():
        keys_by_bucket_count[num_buckets].append(value)
    cases = (
        when(key.isin(values), num_buckets)
        for num_buckets, values in keys_by_bucket_count.items()
    )
    return coalesce(*cases, lit(1))
