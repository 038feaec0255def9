"""Table schemas and marketplace domain constants."""

from pyspark.sql.types import ArrayType, StructType

# The three searches in each poll, in execution order.
SEARCH_STATES = ("available", "rented", "unavailable")

# Every row belongs to the 'all' tier and to at most one other tier.
EXCLUSIVE_TIERS = ("verified", "deverified", "unverified")
HOST_TIERS = ("all", *EXCLUSIVE_TIERS)

# Offers with the same GPU model and count are interchangeable, so consumers query them as a group.
COHORT = ("gpu_name", "num_gpus")

# Minimum interval between polls, and the assumed duration of an offer's last observation.
POLL_INTERVAL_SECONDS = 360

# Default lookback window for consumer queries.
DEFAULT_LOOKBACK_HOURS = 168

# Metadata key on the `snapshot_date` column that stores the table's latest date partition.
NEWEST_DATE = "newest_date"

OFFER_SCHEMA = (
    StructType()
    .add("ts", "timestamp")
    .add("offer_id", "long")
    .add("machine_id", "long")
    .add("gpu_name", "string")
    .add("num_gpus", "integer")
    .add("gpu_frac", "double")
    .add("gpu_total_ram_gb", "double")
    .add("dph_total_usd", "double")
    .add("reliability2", "double")
    .add("geolocation", "string")
    .add("type", "string")
    .add("rentable", "integer")
    .add("rented", "integer")
    .add("verified", "integer")
    .add("deverified", "integer")
    .add("availability_state", "string")
)
OFFER_COLUMNS = tuple(OFFER_SCHEMA.fieldNames())

RESPONSE_SCHEMA = (
    StructType()
    .add("source_state", "string")
    .add("status", "integer")
    .add("content_type", "string")
    .add("body", "string")
)

POLL_SCHEMA = (
    StructType()
    .add("poll_id", "long")
    .add("ts", "timestamp")
    .add("responses", ArrayType(RESPONSE_SCHEMA))
)

PAYLOAD_SCHEMA = (
    StructType()
    .add("payload_id", "long")
    .add("ts", "timestamp")
    .add("source_state", "string")
    .add("offer", "string")
)

REQUEST_SCHEMA = (
    StructType()
    .add("request_id", "long")
    .add("asked_at", "timestamp")
    .add("gpu_name", "string")
    .add("num_gpus", "integer")
    .add("host_tier", "string")
    .add("lookback_hours", "integer")
)

SEARCH_SPEC_SCHEMA = (
    StructType()
    .add("spec_id", "long")
    .add("rented", "boolean")
    .add("rentable", "boolean")
    .add("include_unverified", "boolean")
    .add("extra_filters", "string")
)
