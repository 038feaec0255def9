"""Deduplicate offer records within each snapshot and across snapshots."""

from pyspark.sql import DataFrame

from offerlens.functions import market
from offerlens.functions.columns import named_columns
from offerlens.operators.skew import preaggregate_hot_keys
from offerlens.schema import OFFER_COLUMNS


def deduplicate_snapshots(offers: DataFrame) -> DataFrame:
    """Return the latest record for each non-zero `offer_id` in each snapshot.

    `source_rows` counts the merged rows, and `conflicting` flags whether they differed. The only
    large shuffle range-partitions by time, so the result can be written by date without another.
    """

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ts", "offer_id").agg(
            *named_columns(
                sighting="max(sighting)",
                source_rows="sum(source_rows)",
                conflicting="bool_or(conflicting) OR min(sighting) <> max(sighting)",
            )
        )

    observations = offers.filter("offer_id <> 0").select(
        "ts",
        "offer_id",
        *named_columns(
            sighting=market.sighting(), source_rows="1L", conflicting="false"
        )
    )
    preaggregated, _ = preaggregate_hot_keys(
        observations, "offer_id", merge_duplicates, ["ts", "offer_id"]
    )
    return (
        merge_duplicates(preaggregated.repartitionByRange("ts", "offer_id"))
        .selectExpr("offer_id", "sighting.*", "source_rows", "conflicting")
        .selectExpr(*OFFER_COLUMNS, "source_rows", "conflicting")
    )


def current_offers(offers: DataFrame) -> DataFrame:
    """Return the latest record for each non-zero `offer_id`, with `first_seen_ts`.

    The output is also valid input, so results can be merged by applying this function to their union.
    """
    first_seen_column = "first_seen_ts" if "first_seen_ts" in offers.columns else "ts"
    return (
        offers.filter("offer_id <> 0")
        .select(
            "offer_id",
            *named_columns(sighting=market.sighting(), first_seen_ts=first_seen_column)
        )
        .groupBy("offer_id")
        .agg(*named_columns(last="max(sighting)", first_seen_ts="min(first_seen_ts)"))
        .selectExpr("offer_id", "last.*", "first_seen_ts")
        .selectExpr(*OFFER_COLUMNS, "first_seen_ts")
    )
