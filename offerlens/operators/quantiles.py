"""Exact quantiles per group, without collecting a group's values in one task.

Spark's `percentile` holds all distinct values of a group in the memory of a single task. This
module first builds a histogram with narrow buckets. The bucket counts identify which buckets
contain the quantile positions, and only those are sorted, each independently.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide

from offerlens.functions.columns import named_columns

# Values in the same bucket differ by less than 0.02%.
BUCKETS_PER_DOUBLING = 4096

# Offset that keeps log2 positive even for the smallest positive double.
_EXPONENT_BIAS = 1076


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Summarize `value_expr`, a column name or SQL expression, per group in one scan of `df`.

    The result has the keys, `row_count`, `value_count` (non-null values), `min_value`,
    `mean_value`, `max_value`, and a column for each entry of `quantiles`, interpolated linearly at
    position p * (n - 1). `weight` is each row's frequency weight, a positive integer. Null keys
    form their own group, and a group with only null values has null statistics.
    """
    histogram = (
        df.groupBy(*keys, *named_columns(value=f"CAST({value_expr} AS DOUBLE)"))
        .agg(*named_columns(weight=f"sum({weight})"))
        .select(
            *named_columns(key=struct(*keys), range=_value_bucket()), "value", "weight"
        )
        .repartition("key", "range")
    )
    quantile_buckets = _find_quantile_buckets(histogram, quantiles.values())
    bucket_window = Window.partitionBy("key", "range").orderBy("value")
    candidates = histogram.join(quantile_buckets.hint("shuffle_hash"), ["key", "range"])
    candidates = candidates.withColumn(
        "reached", col("before") + F.sum("weight").over(bucket_window)
    )
    stat_cols = ("row_count", "value_count", "min_value", "mean_value", "max_value")
    return (
        candidates.groupBy("key")
        .agg(
            *named_columns(**{name: f"max({name})" for name in stat_cols}),
            *named_columns(
                **{name: _interpolate_quantile(p) for name, p in quantiles.items()}
            ),
        )
        .selectExpr("key.*", *stat_cols, *quantiles)
    )


def _value_bucket() -> Column:
    """Return a bucket id that is non-decreasing in `value`. Nulls get a separate, last bucket."""
    magnitude = f"floor((log2(abs(value)) + {_EXPONENT_BIAS}) * {BUCKETS_PER_DOUBLING})"
    return expr(
        f"coalesce(CASE WHEN value > 0 THEN {magnitude} WHEN value < 0 THEN -{magnitude} "
        f"WHEN value = 0 THEN 0 END, {2**63 - 1})"
    )


def _quantile_position(p: float) -> str:
    if not 0 <= p <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, unlike {p}.")
    return f"{float(p)}D * greatest(value_count - 1, 0)"


def _find_quantile_buckets(
    histogram: DataFrame, quantiles: Iterable[float]
) -> DataFrame:
    """Return the buckets containing a quantile position's floor or ceiling, with group statistics."""
    group_window = "OVER (PARTITION BY key)"
    buckets = (
        histogram.groupBy("key", "range")
        .agg(
            *named_columns(
                size="sum(weight)",
                low="min(value)",
                high="max(value)",
                total="sum(value * weight)",
            )
        )
        .selectExpr(
            "key",
            "range",
            "size",
            "sum(size) OVER (PARTITION BY key ORDER BY range) - size AS before",
            f"sum(size) {group_window} AS row_count",
            f"sum(IF(low IS NULL, 0, size)) {group_window} AS value_count",
            f"min(low) {group_window} AS min_value",
            f"max(high) {group_window} AS max_value",
            f"sum(total) {group_window} AS total",
        )
    )
    contains_quantile = " OR ".join(
        f"({position} > before - 1 AND {position} < before + size)"
        for position in map(_quantile_position, quantiles)
    )
    return buckets.filter(contains_quantile).withColumn(
        "mean_value", try_divide("total", "value_count")
    )


def _interpolate_quantile(p: float) -> str:
    position = _quantile_position(p)
    lower, upper = (
        f"min(IF(reached > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({position} - floor({position}))"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
