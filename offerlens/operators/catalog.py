"""Normalisation of host-reported GPU names to one canonical name per model."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace, translate, trim

from offerlens.functions import market
from offerlens.functions.columns import named_columns
from offerlens.functions.text import WHITE_SPACE
from offerlens.session import materialize


def model_key(name_col: str = "gpu_name") -> Column:
    """Normalise a name: lowercase A-Z, collapse whitespace and `_` runs to one space, and trim."""
    lowercased = translate(name_col, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowercased, f"[{WHITE_SPACE}_]+", " "))


def gpu_model_catalog(offers: DataFrame) -> DataFrame:
    """Map each spelling to its model's `canonical_name`, with supply metrics for both.

    The canonical spelling has the most machines, with ties broken by most rows, then lowest name.
    Names are normalised only after aggregating the history to one row per spelling and machine.
    """
    name_usage = materialize(
        offers.groupBy("gpu_name", expr("nullif(machine_id, 0)").alias("machine_id"))
        .agg(*named_columns(row_count="count(*)"), *market.state_counts())
        .withColumn("model_key", model_key())
    ).filter("model_key <> ''")
    spellings = name_usage.groupBy("model_key", "gpu_name").agg(
        *named_columns(row_count="sum(row_count)", machines="count(machine_id)")
    )
    canonical_names = spellings.groupBy("model_key").agg(
        *named_columns(
            canonical_name="min_by(gpu_name, struct(-machines, -row_count, gpu_name))"
        )
    )
    model_stats = name_usage.groupBy("model_key").agg(
        *named_columns(
            model_machines="count(DISTINCT machine_id)",
            model_occupancy=market.occupancy(
                "sum(rented_count)", "sum(available_count)"
            ),
        )
    )
    return spellings.join(
        canonical_names.join(model_stats, "model_key"), "model_key"
    ).select(
        "gpu_name",
        "model_key",
        "canonical_name",
        "row_count",
        "machines",
        "model_machines",
        "model_occupancy",
    )
