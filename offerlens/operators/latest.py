"""Reports on the latest snapshot, and the same ranking for each day's last snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, dense_rank, desc, expr, row_number

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.functions.numbers import percent, rounded_mean, rounded_ratio
from offerlens.operators.filters import (
    Tokens,
    filter_gpus,
    filter_snapshots,
    latest_snapshot,
)

SEGMENTS = ("verified", "not_verified")

REPORT_COLUMNS = (
    "util_rank",
    "gpu_name",
    "gpus",
    "offers_total",
    "offers_avail",
    "offers_util_assumed",
    "offers_util_api",
    "offers_unflagged",
    "offers_rentable_unknown",
    "util_pct_assumed",
    "util_pct_api",
    "price_avail_avg",
    "price_util_avg",
    "ex_price_per_gpu",
    "verified_offers",
    "deverified_offers",
    "time_pct_assumed",
    "time_pct_api",
    "occupancy_samples",
)


def snapshot_metrics(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate counts, utilisation and prices per `by` columns, model and machine size.

    "Assumed" metrics treat every unrentable offer as utilised; "api" metrics use the rented flag.
    `ex_price_per_gpu`, the expected hourly revenue per GPU, is computed from the rounded price
    and percentage so that it can be reproduced from the printed report.
    """
    totals = rows.groupBy(*by, "gpu_name", market.size_label().alias("gpus")).agg(
        *named_columns(
            offers_total="count(*)",
            offers_avail="count_if(rentable = 1)",
            offers_util_assumed="count_if(rentable = 0)",
            offers_util_api="count_if(rented = 1)",
            offers_unflagged="count_if(rentable = 0 AND coalesce(rented, 0) = 0)",
            offers_rentable_unknown="count_if(rentable IS NULL)",
            price_avail_avg=rounded_mean("IF(rentable = 1, dph_total_usd, NULL)", 3),
            price_util_avg=rounded_mean("IF(rentable = 0, dph_total_usd, NULL)", 3),
            verified_offers="count_if(verified = 1)",
            deverified_offers="count_if(deverified = 1)",
            gpu_total="sum(num_gpus)",
            sized_offers="count(num_gpus)",
        )
    )
    revenue_micro_usd = "rint(price_util_avg * 1000) * rint(util_pct_assumed * 10)"
    return (
        totals.withColumns(
            {
                "util_pct_assumed": percent("offers_util_assumed", "offers_total", 1),
                "util_pct_api": percent("offers_util_api", "offers_total", 1),
            }
        )
        .withColumn(
            "ex_price_per_gpu",
            rounded_ratio(f"{revenue_micro_usd} * sized_offers", "1e6 * gpu_total", 4),
        )
        .drop("gpu_total", "sized_offers")
    )


def sample_occupancy(offers: DataFrame) -> DataFrame:
    """Compute utilisation per model and machine size, weighting all rows equally."""
    return offers.groupBy("gpu_name", market.size_label().alias("gpus")).agg(
        *named_columns(
            time_pct_assumed=percent("count_if(rentable = 0)", "count(*)", 2),
            time_pct_api=percent("count_if(rented = 1)", "count(*)", 2),
            occupancy_samples="count(*)",
        )
    )


def latest_report(
    offers: DataFrame, names: Tokens = None, counts: Tokens = None
) -> DataFrame:
    """Rank models and machine sizes by utilisation in the latest snapshot, with historical metrics.

    `names` and `counts` filter the snapshot's rows, but affect neither the choice of snapshot nor
    the historical metrics. Offers without a model name have no history.
    """
    return _build_ranked_report(
        filter_gpus(latest_snapshot(offers), names, counts), offers
    )


def latest_report_split(
    offers: DataFrame, names: Tokens = None, counts: Tokens = None
) -> DataFrame:
    """Build `latest_report` ranked within each of the `SEGMENTS`, with shared historical metrics."""
    segment = expr("IF(verified = 1, 'verified', 'not_verified')")
    current = filter_gpus(latest_snapshot(offers), names, counts)
    current = current.filter("coalesce(verified, 0) IN (0, 1)").withColumn(
        "segment", segment
    )
    return _build_ranked_report(current, offers, by=["segment"])


def sort_report(report: DataFrame, sort: str | None = None) -> DataFrame:
    """Sort a latest report by one column, breaking ties by rank. Ranks are not recomputed.

    '+column' sorts ascending, '-column' and 'column' sort descending, and nulls sort lowest. A
    blank or unknown column falls back to rank order.
    """
    return report.orderBy(*_report_order(sort))


def number_report(report: DataFrame, sort: str | None = None) -> DataFrame:
    """Prepend `sort_position`, the 1-based row number in `sort_report` order."""
    position = row_number().over(Window.orderBy(*_report_order(sort))).cast("bigint")
    return report.select(position.alias("sort_position"), "*").orderBy("sort_position")


def latest_utilization(offers: DataFrame) -> DataFrame:
    """Summarise the latest snapshot by model, rental type and verification, using the rented flag."""
    group_cols = named_columns(
        type=market.rental_type(), verification_status=market.verification_status()
    )
    return (
        latest_snapshot(offers)
        .groupBy("gpu_name", *group_cols)
        .agg(
            *named_columns(
                rented_offers="count_if(rented = 1)",
                available_offers="count_if(rented = 0)",
                utilization_pct=percent("count_if(rented = 1)", "count(*)", 1),
                avg_price_rented=rounded_mean("IF(rented = 1, dph_total_usd, NULL)", 3),
                avg_price_available=rounded_mean(
                    "IF(rented = 0, dph_total_usd, NULL)", 3
                ),
            )
        )
        .orderBy(
            "verification_status", "utilization_pct", "rented_offers", ascending=False
        )
    )


def whole_gpu_utilization(offers: DataFrame) -> DataFrame:
    """Return each model's rented percentage of whole-GPU offers in the latest snapshot, descending."""
    return (
        latest_snapshot(offers)
        .filter(market.is_whole_gpu())
        .groupBy("gpu_name")
        .agg(*named_columns(util_pct=percent("count_if(rented = 1)", "count(*)", 1)))
        .orderBy(desc("util_pct"))
    )


def daily_rank_history(offers: DataFrame) -> DataFrame:
    """Compute the `latest_report` rank at each day's last snapshot, with the previous day's rank."""
    closing_rows = filter_snapshots(
        offers, offers.groupBy(utc.to_utc_date()).agg(*named_columns(ts="max(ts)"))
    )
    by = ["date", "close_ts"]
    metrics = snapshot_metrics(
        closing_rows.select("*", *named_columns(date=utc.to_utc_date(), close_ts="ts")),
        by,
    )
    date_window = "OVER (PARTITION BY gpu_name, gpus ORDER BY date)"
    return metrics.withColumn("util_rank", _util_rank(by)).selectExpr(
        "date",
        "gpu_name",
        "gpus",
        "close_ts",
        "offers_total",
        "offers_avail",
        "offers_util_assumed",
        "util_pct_assumed",
        "util_rank",
        f"IF(lag(date) {date_window} = date - 1, lag(util_rank) {date_window}, NULL) AS previous_rank",
    )


def _build_ranked_report(
    current: DataFrame, history: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return (
        snapshot_metrics(current, by)
        .join(sample_occupancy(history), ["gpu_name", "gpus"], "left")
        .fillna(0, ["time_pct_assumed", "time_pct_api", "occupancy_samples"])
        .withColumn("util_rank", _util_rank(by))
        .selectExpr(*by, *REPORT_COLUMNS)
    )


def _util_rank(by: Sequence[str]) -> Column:
    """Rank by utilisation. The window input is pre-aggregated to at most twelve rows per model."""
    rank_order = map(desc, ("offers_util_assumed", "util_pct_assumed", "offers_avail"))
    return (
        dense_rank().over(Window.partitionBy(*by).orderBy(*rank_order)).cast("bigint")
    )


def _report_order(sort: str | None) -> list[Column | str]:
    rank_order = ["util_rank", "gpu_name", "gpus"]
    sort = (sort or "").strip()
    column = sort[1:] if sort.startswith(("+", "-")) else sort
    if column not in REPORT_COLUMNS:
        return rank_order
    return [asc(column) if sort.startswith("+") else desc(column), *rank_order]
