"""Approximate aggregations that scan once and shuffle mergeable sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, percentile_approx

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns

QUANTILES = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9, "p99_price": 0.99}


def approx_price_quantiles(offers: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate `QUANTILES` of price per GPU by model and state, within `rank_error` of each rank."""
    priced_offers = offers.filter(market.is_on_market()).withColumn(
        "price", market.price_per_gpu()
    )
    estimates = percentile_approx(
        "price", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        priced_offers.filter("price IS NOT NULL")
        .groupBy("gpu_name", "availability_state")
        .agg(*named_columns(priced_rows="count(*)", estimates=estimates))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def approx_distinct_supply(offers: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct machines and offers per model, daily and over a rolling 7-day window.

    Weekly counts union the daily HyperLogLog sketches. With 14 bits the standard error is 0.8%.
    """
    rolling_window = "OVER (PARTITION BY gpu_name ORDER BY date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    id_columns = {"machines": "machine_id", "offers": "offer_id"}
    daily_sketches = offers.groupBy(utc.to_utc_date().alias("date"), "gpu_name").agg(
        *named_columns(row_count="count(*)"),
        *named_columns(
            **{
                name: f"hll_sketch_agg({key}, {precision_bits})"
                for name, key in id_columns.items()
            }
        ),
    )
    weekly_exprs = {
        f"{name}_7d": f"hll_union_agg({name}) {rolling_window}" for name in id_columns
    }
    # Union each sketch with itself to make the estimate independent of insertion order.
    estimates = {
        name: f"hll_sketch_estimate(hll_union({name}, {name}))"
        for name in (*id_columns, *weekly_exprs)
    }
    sketches = daily_sketches.select("*", *named_columns(**weekly_exprs))
    return sketches.select("date", "gpu_name", "row_count", *named_columns(**estimates))


def approx_dominant_machines(
    offers: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find machines with at least `min_share` of a model's rows, using a frequent-items sketch.

    There are no false negatives, and false positives are within `tolerance` of `min_share`. The
    error in `estimated_rows` is less than `tolerance` times the model's row count.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must be positive and less than the share.")
    # The sketch's error bound is 3.5 / num_counters, which this keeps below half the tolerance.
    num_counters = math.ceil(8 / tolerance)
    num_candidates = math.ceil(1 / (min_share - tolerance))
    top_k_expr = f"approx_top_k(machine_id, {num_candidates}, {num_counters})"
    return (
        offers.groupBy("gpu_name")
        .agg(*named_columns(model_rows="count(*)", top=top_k_expr))
        .selectExpr(
            "gpu_name", "inline(top) AS (machine_id, estimated_rows)", "model_rows"
        )
        .filter(
            col("estimated_rows") >= (min_share - tolerance / 2) * col("model_rows")
        )
    )
