"""Join helpers: null-safe join keys, size-checked broadcasts and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, isnotnull, last, lead, struct

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.operators.skew import salted_join
from offerlens.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024**2


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build an equi-join condition that treats null keys as equal."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise a flat-schema `lookup` and hint a broadcast or sort-merge join based on its size.

    Adaptive query execution would make a similar choice, but only after shuffling the large side.
    """
    lookup = materialize(lookup)
    return lookup.hint(
        "broadcast" if _measure_size_bytes(lookup) <= max_bytes else "merge"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a flat-schema `lookup` with few rows per key.

    The lookup is materialised and, if small enough, broadcast to avoid shuffling `rows`. Otherwise
    this falls back to `salted_join`.
    """
    lookup = materialize(lookup)
    # Use a lower threshold because a plan may build several broadcast lookups concurrently.
    if _measure_size_bytes(lookup) <= MAX_BROADCAST_BYTES // 4:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, spread_by=spread_by)


def as_of_join(
    left: DataFrame, series: DataFrame, ts_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each `left` row on `keys` to the latest `series` row with `ts` at or before `ts_col`.

    `series` must be unique on `keys` and `ts`. The added columns are null if there is no matching
    row, or if any of the left row's join keys is null.

    `left` is never sorted by key, so a hot key does not overload one task. Instead, each hour
    present in `left` is split into intervals at the series timestamps, and rows are matched to
    intervals by an equi-join on keys and hour. The window processes only series rows and hours.
    """
    left = left.withColumn("hour", utc.hour_start(ts_col))
    observations = series.select(
        *keys, "ts", struct(*series.drop(*keys).columns).alias("reading")
    )
    hour_buckets = left.selectExpr(*keys, "hour AS ts").distinct()
    time_window = Window.partitionBy(*keys).orderBy("ts", isnotnull("reading"))
    forward_fill_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = observations.unionByName(hour_buckets, allowMissingColumns=True).select(
        *keys,
        *named_columns(
            hour=utc.hour_start(),
            valid_from="ts",
            valid_to=lead("ts").over(time_window),
            reading=last("reading", ignorenulls=True).over(forward_fill_window),
        ),
    )
    return (
        salted_join(left, intervals, [*keys, "hour"], "left")
        .filter(f"({ts_col} < valid_from OR {ts_col} >= valid_to) IS NOT TRUE")
        .select(*left.columns, "reading.*")
        .drop("hour")
    )


def _measure_size_bytes(rows: DataFrame) -> int:
    variable_width_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    lengths = (f"coalesce(octet_length({name}), 0)" for name in variable_width_cols)
    row_bytes = " + ".join([f"8L * {1 + len(rows.columns)}", *lengths])
    return rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
