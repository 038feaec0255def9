"""Derive model features from offer attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim

from offerlens.functions import market


def normalize_text(column: str) -> Column:
    """Lowercase, collapse whitespace and underscores, and trim. Empty results become null."""
    return nullif(trim(regexp_replace(lower(column), r"[\s_]+", " ")), lit(""))


def host_features() -> dict[str, Column]:
    """Return the categorical features that affect both price and demand."""
    return {
        "model": normalize_text("gpu_name"),
        "size": market.size_label(),
        "region": normalize_text("geolocation"),
        "type": normalize_text("type"),
        "tier": market.own_tier(),
    }
