"""Offer time series: durations, per-snapshot series and runs of equal values.

A typical offer has about one row per snapshot, so its history fits in one task and a single shuffle
by offer is enough. A hot key, such as 0 for a missing id or a repeatedly delivered listing, can
account for any fraction of the table. Its rows are pre-aggregated per snapshot, using partial
aggregation, before that shuffle. The shuffle is sized by row count.

Offers that still have too many snapshots can be split into time buckets (the `stretch` column)
handled by separate tasks. Only the few boundary rows of each bucket need to be merged afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators import skew
from offerlens.operators.partitioning import repartition_by_row_count
from offerlens.schema import OFFER_COLUMNS, POLL_INTERVAL_SECONDS, SEARCH_STATES

# States in ascending precedence, used when an offer's rows conflict within a snapshot.
STATES = ("unknown", *SEARCH_STATES)

# Snapshots are whole seconds apart, so one time bucket of a series always fits in a task.
TIME_BUCKET_SECONDS = 7 * utc.DAY


def with_durations(
    offers: DataFrame,
    poll_interval: int = POLL_INTERVAL_SECONDS,
    until: utc.Instant | None = None,
    per_day: bool = False,
) -> DataFrame:
    """Return the 16 offer columns plus `seconds`, `samples`, `is_first` and `is_last` for summing.

    A row lasts until the offer's next row, regardless of the gap, and the final row lasts one poll
    interval. Durations are truncated at `until`. Within a snapshot, only the last row has a
    duration. With `per_day`, durations are computed independently for each UTC day.

    Every input row is returned with `samples` = 1. For hot offer ids these rows have zero duration;
    added copies of each snapshot's first and last row, with `samples` = 0, hold the durations.
    """
    rows = offers.selectExpr(*OFFER_COLUMNS, "1 AS samples")
    row_count = offers.count()
    hot_ids = list(skew.crowded_keys(offers, "offer_id"))
    if not hot_ids:
        return _compute_durations(rows, row_count, poll_interval, until, per_day)

    is_hot = col("offer_id").isin(hot_ids)
    hot_rows = rows.filter(is_hot)
    boundary_rows = (
        hot_rows.groupBy("offer_id", "ts")
        .agg(array(F.min(market.sighting()), F.max(market.sighting())).alias("ends"))
        .select("offer_id", inline("ends"))
        .selectExpr(*OFFER_COLUMNS, "0 AS samples")
    )
    preaggregated = rows.filter(~is_hot).unionByName(boundary_rows)
    return _compute_durations(
        preaggregated, row_count, poll_interval, until, per_day
    ).unionByName(
        hot_rows.select(
            "*", *named_columns(seconds="0L", is_first="false", is_last="false")
        )
    )


def _compute_durations(
    rows: DataFrame,
    row_count: int,
    poll_interval: int,
    until: utc.Instant | None,
    per_day: bool,
) -> DataFrame:
    rows = repartition_by_row_count(rows, row_count, "offer_id")
    time_window = Window.partitionBy(
        "offer_id", *[utc.to_utc_date()] * per_day
    ).orderBy("ts", market.search_order(), *market.TIE_BREAK_COLUMNS)
    end = f"coalesce(unix_seconds(next_ts), unix_seconds(ts) + {poll_interval})"
    if until is not None:
        end = f"least({end}, {int(utc.to_instant(until).timestamp())})"
    return rows.select(
        "*",
        *named_columns(
            next_ts=lead("ts").over(time_window), prev_ts=lag("ts").over(time_window)
        ),
    ).selectExpr(
        *rows.columns,
        f"greatest({end} - unix_seconds(ts), 0) AS seconds",
        "prev_ts IS NULL AS is_first",
        "next_ts IS NULL AS is_last",
    )


def build_offer_series(
    rows: DataFrame, *, in_stretches: bool = False, **aggregations: str
) -> DataFrame:
    """Return one row per non-zero `offer_id` and snapshot, partitioned by offer for later windows.

    Each keyword maps a column of `rows` to its aggregation, 'min' or 'max'. With `in_stretches`, a
    series with very long-lived offers gets a `stretch` time bucket and is also partitioned by it.
    """

    def merge_duplicates(df: DataFrame) -> DataFrame:
        if not aggregations:
            return df.distinct()
        agg_exprs = named_columns(
            **{column: f"{func}({column})" for column, func in aggregations.items()}
        )
        return df.groupBy(*_partition_keys(df, "offer_id"), "ts").agg(*agg_exprs)

    rows = rows.filter("offer_id <> 0").selectExpr("offer_id", "ts", *aggregations)
    row_count = rows.count()
    preaggregated, still_skewed = skew.preaggregate_hot_keys(
        rows, "offer_id", merge_duplicates, ["offer_id", "ts"]
    )
    if in_stretches and still_skewed:
        preaggregated = with_time_bucket(preaggregated, row_count)
    return merge_duplicates(
        repartition_by_row_count(
            preaggregated, row_count, *_partition_keys(preaggregated, "offer_id")
        )
    )


def with_time_bucket(series: DataFrame, row_count: int = 0) -> DataFrame:
    """Add `stretch`, the time bucket of `ts`, with `row_count` as metadata to size later shuffles."""
    time_bucket = expr(f"floor(unix_seconds(ts) / {TIME_BUCKET_SECONDS})")
    return series.select(
        "*", time_bucket.alias("stretch", metadata={"row_count": row_count})
    )


def _partition_keys(series: DataFrame, *keys: str) -> tuple[str, ...]:
    return (*keys, "stretch") if "stretch" in series.columns else keys


def _group_boundary_rows(rows: DataFrame, is_boundary: str, *keys: str) -> DataFrame:
    """Co-locate the boundary rows of a series' time buckets by moving them to the null bucket."""
    row_count = rows.schema["stretch"].metadata["row_count"]
    rebucketed = rows.withColumn("stretch", expr(f"IF({is_boundary}, NULL, stretch)"))
    return repartition_by_row_count(rebucketed, row_count, *keys, "stretch")


def state_code() -> Column:
    """Encode a row's state as its index in `STATES`, so the highest code takes precedence."""
    return market.search_order() % len(STATES)


def state_name(code: str) -> Column:
    """Decode a `state_code` to its state name."""
    return get(lit(list(STATES)), code)


def compute_runs(
    series: DataFrame, key: str, value: str, recall: Sequence[str] = ()
) -> DataFrame:
    """Run-length encode a series with one row per `key` and `ts` into maximal runs of equal `value`.

    Each run has `key`, `value`, `start_ts`, `snapshots`, and the adjacent runs' `previous_start`,
    `next_start` and `next_<value>`. The final run also has `series_end`, the key's last `ts`.
    `previous_<column>` holds `ts`, `value` and the `recall` columns of the row preceding the run.
    A series with a `stretch` column is processed per time bucket, with the same result.
    """
    keys = _partition_keys(series, key)
    lag_columns = ("ts", value, *recall)
    time_window, full_window = _window_specs(keys, "ts")
    run_starts = series.selectExpr(
        *keys,
        "ts",
        value,
        *(
            f"lag({column}) OVER {time_window} AS previous_{column}"
            for column in lag_columns
        ),
        *(
            f"last({column}) OVER {full_window} AS last_{column}"
            for column in lag_columns
        ),
        f"row_number() OVER {time_window} AS position",
        f"count(*) OVER {full_window} AS length",
    ).filter(f"position = 1 OR {value} IS DISTINCT FROM previous_{value}")
    last_row_columns = [f"last_{column}" for column in lag_columns]
    runs = run_starts.selectExpr(
        *keys,
        value,
        "ts AS start_ts",
        f"coalesce(lead(position) OVER {time_window}, length + 1) - position AS snapshots",
        f"lag(ts) OVER {time_window} AS previous_start",
        f"lead(ts) OVER {time_window} AS next_start",
        f"lead({value}) OVER {time_window} AS next_{value}",
        *(f"previous_{column}" for column in lag_columns),
        f"row_number() OVER {time_window} AS run_no",
        *last_row_columns,
    )
    if "stretch" in keys:
        runs = _merge_runs_across_buckets(runs, key, value, lag_columns)
    runs_with_end = runs.withColumn(
        "series_end", expr("IF(next_start IS NULL, last_ts, NULL)")
    )
    return runs_with_end.drop("stretch", "run_no", *last_row_columns)


def _merge_runs_across_buckets(
    runs: DataFrame, key: str, value: str, lag_columns: Sequence[str]
) -> DataFrame:
    """Merge runs that cross time bucket boundaries, and update the adjacent runs.

    This affects each bucket's first and last run, and its second, whose predecessor may have
    started in an earlier bucket. All other runs pass through unchanged.
    """
    time_window, full_window = _window_specs((key, "stretch"), "start_ts")
    boundary_exprs = {
        f"previous_{name}": f"IF(run_no = 1, lag(last_{name}) OVER {time_window}, previous_{name})"
        for name in lag_columns
    } | {
        "position": f"sum(snapshots) OVER {time_window} - snapshots + 1",
        "length": f"sum(snapshots) OVER {full_window}",
        "last_ts": f"max(last_ts) OVER {full_window}",
    }
    next_value = f"next_{value}"
    merged_run_exprs = {
        "snapshots": f"coalesce(lead(position) OVER {time_window}, length + 1) - position",
        "previous_start": f"IF(run_no <= 2, lag(start_ts) OVER {time_window}, previous_start)",
        "next_start": f"coalesce(next_start, lead(start_ts) OVER {time_window})",
        next_value: f"IF(next_start IS NULL, lead({value}) OVER {time_window}, {next_value})",
    }
    return (
        _group_boundary_rows(runs, "run_no <= 2 OR next_start IS NULL", key)
        .withColumns({name: expr(sql) for name, sql in boundary_exprs.items()})
        .filter(f"position = 1 OR {value} IS DISTINCT FROM previous_{value}")
        .withColumns({name: expr(sql) for name, sql in merged_run_exprs.items()})
        .drop("position", "length")
    )


def _window_specs(keys: Sequence[str], order_by: str) -> tuple[str, str]:
    """Return two SQL window specs: one up to the current row, and one over the whole partition."""
    base_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    return (
        f"({base_spec})",
        f"({base_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )


def with_previous(series: DataFrame, *keys: str, **lag_columns: str) -> DataFrame:
    """Add values from the previous row to a series with one row per `keys` and `ts`.

    Each keyword maps an output column to the source column to lag. `is_last` marks the end of the
    series. A series with a `stretch` column is processed per time bucket, with the same result.
    """
    time_window = Window.partitionBy(*_partition_keys(series, *keys)).orderBy("ts")
    lag_exprs = {
        name: lag(column).over(time_window) for name, column in lag_columns.items()
    }
    is_first = row_number().over(time_window) == 1
    is_last = lead("ts").over(time_window).isNull()
    lagged = series.withColumns(lag_exprs | {"is_first": is_first, "is_last": is_last})
    if "stretch" in series.columns:
        boundary_exprs = {
            name: when(col("is_first"), value).otherwise(col(name))
            for name, value in lag_exprs.items()
        } | {"is_last": col("is_last") & is_last}
        lagged = _group_boundary_rows(lagged, "is_first OR is_last", *keys).withColumns(
            boundary_exprs
        )
    return lagged.drop("stretch", "is_first")


def snapshot_calendar(offers: DataFrame) -> DataFrame:
    """Return each snapshot's `ts` and `row_count`, with the lagged `prev_ts` and `prev_row_count`.

    Only the first and last poll of each time bucket are shuffled to a single task.
    """
    polls = with_time_bucket(
        offers.groupBy("ts").agg(*named_columns(row_count="count(*)"))
    )
    return with_previous(polls, prev_ts="ts", prev_row_count="row_count").drop(
        "is_last"
    )
