"""Sorting and ranking results that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor

# Number of buckets the range [0, 1] is divided into when ranking shares.
_RANK_BUCKETS = 4096


def shuffle_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort the small result of an expensive stage.

    A global sort samples its input before reading it. Shuffling first lets it sample the shuffle
    files instead of computing the stage twice.
    """
    return df.hint("rebalance").orderBy(*sort_cols)


def rank_by_share(df: DataFrame, share_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, equal to 1 plus the number of rows with a higher `share_col` (a fraction).

    Distinct shares are ranked within buckets, so only the bucket counts need a global window.
    """
    share_counts = df.groupBy(share_col).agg(count("*").alias("ties"))
    share_counts = share_counts.withColumn(
        "slice", floor(col(share_col) * _RANK_BUCKETS)
    )
    buckets = share_counts.groupBy("slice").agg(F.sum("ties").alias("ties"))
    buckets = buckets.select("slice", _count_above("slice").alias("in_higher_slices"))
    ranks = share_counts.join(buckets, "slice").select(
        share_col,
        (col("in_higher_slices") + _count_above(share_col, ["slice"]) + 1).alias(
            rank_col
        ),
    )
    return df.join(ranks, share_col).select(*df.columns, rank_col)


def _count_above(order_col: str, partition_cols: Sequence[str] = ()) -> Column:
    return F.sum("ties").over(
        Window.partitionBy(*partition_cols).orderBy(desc(order_col))
    ) - col("ties")
