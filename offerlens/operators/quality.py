"""Data quality checks for the collector and its stored data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from offerlens.functions import json_values, utc
from offerlens.functions.columns import named_columns
from offerlens.operators.filters import filter_snapshots
from offerlens.operators.joins import broadcast_if_small
from offerlens.operators.normalize import parse_payloads
from offerlens.operators.timeline import snapshot_calendar
from offerlens.schema import SEARCH_STATES
from offerlens.session import materialize

# Maps each rule name to the SQL predicate that matches violating rows.
ROW_RULES = {
    "no_offer_id": "offer_id = 0",
    "no_machine_id": "machine_id = 0",
    "no_gpu_name": "gpu_name IS NULL OR gpu_name = ''",
    "bad_gpu_count": "num_gpus IS NULL OR num_gpus < 1",
    "bad_price": "dph_total_usd IS NULL OR dph_total_usd <= 0",
    "bad_reliability": "reliability2 NOT BETWEEN 0 AND 1",
    "no_tier": "verified IS NULL OR deverified IS NULL",
    "both_tiers": "verified = 1 AND deverified = 1",
    "bad_state": f"availability_state IS NULL OR availability_state NOT IN {SEARCH_STATES}",
    "rented_not_flagged": "availability_state = 'rented' AND NOT rented <=> 1",
}


def state_count_aggregates() -> list[Column]:
    """Return the `available_rows`, `rented_rows` and `unavailable_rows` aggregates."""
    return named_columns(
        **{
            f"{state}_rows": f"count_if(availability_state = '{state}')"
            for state in SEARCH_STATES
        }
    )


def poll_counts(offers: DataFrame) -> DataFrame:
    """Count each snapshot's rows by availability state."""
    return offers.groupBy("ts").agg(
        *state_count_aggregates(),
        *named_columns(
            other_rows=f"count_if({ROW_RULES['bad_state']})", total_rows="count(*)"
        ),
    )


def collector_gaps(offers: DataFrame, threshold_seconds: int = utc.HOUR) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive snapshots.

    `bridged_offers` counts offers present on both sides of a gap. Time-weighted metrics include
    the entire gap in those offers' durations.
    """
    gap_cols = ["gap_start", "gap_end"]
    gap_boundaries = broadcast_if_small(
        snapshot_calendar(offers)
        .filter(utc.seconds_between("prev_ts", "ts") > threshold_seconds)
        .selectExpr(
            "prev_ts AS gap_start",
            "ts AS gap_end",
            "explode(array(prev_ts, ts)) AS edge",
        )
    )
    return (
        filter_snapshots(offers, gap_boundaries.selectExpr("edge AS ts"))
        .join(gap_boundaries, expr("ts = edge"))
        .groupBy(*gap_cols, "offer_id")
        .agg(
            *named_columns(
                before="count_if(ts = gap_start)", after="count_if(ts = gap_end)"
            )
        )
        .groupBy(*gap_cols)
        .agg(
            *named_columns(
                gap_seconds=utc.seconds_between(*gap_cols),
                rows_before="sum(before)",
                rows_after="sum(after)",
                bridged_offers="count_if(offer_id <> 0 AND before > 0 AND after > 0)",
            )
        )
    )


def offer_quality_audit(offers: DataFrame) -> DataFrame:
    """Count violations of each `ROW_RULES` rule and duplicate (`offer_id`, `ts`) keys per day."""
    date = utc.to_utc_date().alias("date")
    daily_counts = offers.groupBy(date).agg(
        *named_columns(row_count="count(*)"),
        *named_columns(
            **{rule: f"count_if({predicate})" for rule, predicate in ROW_RULES.items()}
        ),
    )
    key_counts = (
        offers.select("offer_id", "ts")
        .distinct()
        .groupBy(date)
        .agg(*named_columns(keys="count(*)"))
    )
    return (
        daily_counts.join(key_counts, "date")
        .withColumn("repeated_key", expr("row_count - keys"))
        .unpivot(
            ["date", "row_count"],
            [*ROW_RULES, "repeated_key"],
            "rule_name",
            "violations",
        )
        .select("date", "rule_name", "violations", "row_count")
    )


def payload_field_profile(payloads: DataFrame) -> DataFrame:
    """Count raw offers per top-level key and JSON type, with first and last seen timestamps.

    Every payload, even an empty one, explodes to exactly one row at its first position. Counting
    those rows gives the total number of payloads without parsing them again.
    """
    fields = parse_payloads(payloads).selectExpr(
        "ts", "posexplode_outer(document) AS (position, key, value)"
    )
    field_name = json_values.strict_string("key")
    json_type = json_values.json_type("value")
    profile = materialize(
        fields.groupBy(*named_columns(field_name=field_name, json_type=json_type)).agg(
            *named_columns(
                payloads="count(*)",
                first_ts="min(ts)",
                last_ts="max(ts)",
                leading="count_if(coalesce(position, 0) = 0)",
            )
        )
    )
    share = try_divide("payloads", profile.agg(F.sum("leading")).scalar())
    return profile.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "payloads",
        share.alias("payload_share"),
        "first_ts",
        "last_ts",
    )
