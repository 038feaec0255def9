"""Machine dimensions: verification tier history, sessions and lineage across machine ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, get, lit

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators import timeline
from offerlens.operators.components import connected_components
from offerlens.operators.skew import salted_join
from offerlens.session import materialize

SESSION_GAP_SECONDS = utc.HOUR

# Tiers in ascending precedence, used when a machine has conflicting rows in one snapshot.
_TIERS = ("unknown", "unverified", "verified", "deverified")


def machine_tier_history(offers: DataFrame) -> DataFrame:
    """Build each machine's host tier history as a type 2 slowly changing dimension.

    Rows are aggregated to one per machine and snapshot before the window, to limit skew from
    pooled hosts.
    """
    tiers = lit(list(_TIERS))
    tier_index = array_position(tiers, coalesce(market.own_tier(), lit("unknown"))) - 1
    tier_series = (
        offers.filter("machine_id <> 0")
        .groupBy("machine_id", "ts")
        .agg(F.max(tier_index).alias("tier"))
    )
    return timeline.compute_runs(tier_series, "machine_id", "tier").select(
        "machine_id",
        *named_columns(
            valid_from="start_ts",
            valid_to="next_start",
            host_tier=get(tiers, "tier"),
            previous_tier=get(tiers, "previous_tier"),
        ),
        "snapshots",
    )


def machine_sessions(
    offers: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each machine's on-market rows, splitting at gaps longer than `gap_seconds`."""
    snapshot_counts = (
        offers.filter(market.is_on_market() & (col("machine_id") != 0))
        .groupBy("machine_id", col("ts").alias("first_ts"))
        .agg(
            *named_columns(
                row_count="count(*)",
                rented_count="count_if(availability_state = 'rented')",
            )
        )
    )
    return merge_sessions(
        snapshot_counts.withColumn("last_ts", col("first_ts")), gap_seconds
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a machine's sessions that overlap or are at most `gap_seconds` apart."""
    window_spec = "PARTITION BY machine_id ORDER BY first_ts"
    prev_max_ts = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.withColumn("pause", utc.seconds_between(prev_max_ts, "first_ts"))
        .selectExpr(
            "*", f"count_if(pause > {int(gap_seconds)}) OVER ({window_spec}) AS session"
        )
        .groupBy("machine_id", "session")
        .agg(
            *named_columns(
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
                row_count="sum(row_count)",
                rented_count="sum(rented_count)",
            )
        )
        .drop("session")
    )


def machine_lineage(offers: DataFrame) -> DataFrame:
    """Group machine ids into connected components, linked by shared offers.

    Each of an offer's machines is linked to the smallest machine id rather than pairwise, so k
    machines produce k - 1 edges.
    """
    offer_machines = materialize(
        offers.filter("machine_id <> 0")
        .groupBy("offer_id", "machine_id")
        .agg(*named_columns(first_ts="min(ts)", last_ts="max(ts)"))
    )
    hubs = (
        offer_machines.filter("offer_id <> 0")
        .groupBy("offer_id")
        .agg(*named_columns(hub="min(machine_id)", machines="count(*)"))
        .filter("machines > 1")
    )
    edges = salted_join(offer_machines, hubs, ["offer_id"]).select("machine_id", "hub")
    components = connected_components(edges)
    time_range_aggs = named_columns(first_ts="min(first_ts)", last_ts="max(last_ts)")
    members = materialize(
        offer_machines.groupBy("machine_id")
        .agg(*time_range_aggs)
        .join(components.withColumnRenamed("node", "machine_id"), "machine_id", "left")
        .withColumn("lineage_id", coalesce("root", "machine_id"))
    )
    lineages = members.groupBy("lineage_id").agg(
        *named_columns(lineage_size="count(*)"), *time_range_aggs
    )
    enriched = salted_join(
        members.select("machine_id", "lineage_id"), lineages, ["lineage_id"]
    )
    return enriched.select(
        "machine_id", "lineage_id", "lineage_size", "first_ts", "last_ts"
    )
