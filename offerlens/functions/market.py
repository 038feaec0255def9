"""Column expressions for marketplace measures and dimensions over the snapshot table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, get, lit, struct, when

from offerlens.functions.columns import named_columns
from offerlens.schema import OFFER_COLUMNS

# Default band edges: memory in GB, and price in USD per GPU-hour.
MEMORY_BAND_EDGES = (12, 16, 24, 48, 96, 192, 384)
PRICE_BAND_EDGES = (0.1, 0.25, 0.5, 1, 2, 4)

# Columns that break ties between rows for the same offer and snapshot.
TIE_BREAK_COLUMNS = tuple(
    name for name in OFFER_COLUMNS if name not in ("ts", "offer_id")
)


class UtilizationBasis(NamedTuple):
    """SQL predicates defining which rows are busy, free, and in the utilization denominator."""

    busy: str
    free: str
    counted: str


UTILIZATION_BASES = {
    # Use the availability state from the searches, excluding offline hosts.
    "state": UtilizationBasis(
        busy="availability_state = 'rented'",
        free="availability_state = 'available'",
        counted="availability_state IN ('available', 'rented')",
    ),
    # Treat every unrentable offer as in use. Offline hosts inflate this measure.
    "assumed": UtilizationBasis(
        busy="rentable = 0", free="rentable = 1", counted="true"
    ),
    # Use the marketplace's `rented` flag, which is only set for some models.
    "api": UtilizationBasis(busy="rented = 1", free="rented = 0", counted="true"),
}


def get_utilization_basis(name: str) -> UtilizationBasis:
    """Look up a basis in `UTILIZATION_BASES`, raising ValueError for an unknown name."""
    if name not in UTILIZATION_BASES:
        raise ValueError(
            f"Unknown basis {name!r}; choose one of {', '.join(UTILIZATION_BASES)}."
        )
    return UTILIZATION_BASES[name]


def price_per_gpu() -> Column:
    """Return the hourly price per GPU, or null if the offer has no price or no GPUs."""
    return expr("try_divide(dph_total_usd, num_gpus)")


def gpu_weight() -> Column:
    """Return an offer's whole-GPU equivalent. A null fraction defaults to 1, a null count to 0."""
    return expr("coalesce(num_gpus, 0) * coalesce(gpu_frac, 1D)")


def is_whole_gpu() -> Column:
    """Check whether the offer is for whole GPUs, tolerating fractions reported just below 1."""
    return expr("gpu_frac IS NULL OR gpu_frac >= 0.999D")


def is_on_market() -> Column:
    """Check whether the offer is rented or available, rather than offline or in an unknown state."""
    return expr(UTILIZATION_BASES["state"].counted)


def size_label() -> Column:
    """Return the machine size label used in reports: '1x' to '10x', '10x+' or 'unknown'."""
    return expr(
        "CASE WHEN num_gpus > 10 THEN '10x+' WHEN num_gpus > 0 THEN concat(num_gpus, 'x') "
        "ELSE 'unknown' END"
    )


def rental_type() -> Column:
    """Return the rental type, defaulting to 'any' when null."""
    return expr("coalesce(type, 'any')")


def own_tier() -> Column:
    """Return the row's specific host tier (not 'all'), or null. `deverified` takes precedence."""
    return expr(
        "CASE WHEN deverified = 1 THEN 'deverified' "
        "WHEN deverified = 0 AND verified = 1 THEN 'verified' "
        "WHEN deverified = 0 AND verified = 0 THEN 'unverified' END"
    )


def explode_tiers(tier: Column) -> Column:
    """Explode into one row for 'all' and another for `tier` if it is not null."""
    return explode(when(tier.isNull(), lit(["all"])).otherwise(array(lit("all"), tier)))


def verification_status() -> Column:
    """Return the dashboard status, never null. Unlike `own_tier`, `verified` takes precedence."""
    return expr(
        "CASE 1 WHEN verified THEN 'verified' WHEN deverified THEN 'deverified' "
        "ELSE 'unverified' END"
    )


def search_order() -> Column:
    """Return the row's search order within a poll: available, rented, unavailable, then others."""
    return expr(
        "CASE availability_state WHEN 'available' THEN 1 WHEN 'rented' THEN 2 "
        "WHEN 'unavailable' THEN 3 ELSE 4 END"
    )


def sighting() -> Column:
    """Pack a row into a struct that sorts an offer's observations from earliest to latest.

    This is a total ordering, so results are deterministic regardless of file or partition layout.
    """
    return struct("ts", search_order().alias("search_order"), *TIE_BREAK_COLUMNS)


def state_counts(basis: str = "state") -> list[Column]:
    """Return the `rented_count` and `available_count` aggregates over snapshot rows."""
    is_busy, is_free, _ = get_utilization_basis(basis)
    return named_columns(
        rented_count=f"count_if({is_busy})", available_count=f"count_if({is_free})"
    )


def utilization(basis: str = "state", weight: str = "1") -> Column:
    """Aggregate the weighted busy fraction of rows counted by `basis`; null if there are none."""
    is_busy, _, is_counted = get_utilization_basis(basis)
    return expr(
        f"try_divide(sum(IF({is_busy}, {weight}, 0)), sum(IF({is_counted}, {weight}, 0)))"
    )


def summed_state_counts() -> list[Column]:
    """Return aggregates that roll up `state_counts` from finer-grained groups."""
    return named_columns(
        rented_count="sum(rented_count)", available_count="sum(available_count)"
    )


def occupancy(
    rented: str = "rented_count", available: str = "available_count"
) -> Column:
    """Return rented / (rented + available), or null if the denominator is zero."""
    return expr(f"try_divide({rented}, {rented} + {available})")


def band(value: Column, edges: Sequence[float]) -> Column:
    """Return the value's zero-based band index. Each band includes its lower edge."""
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(
            f"Band edges must be one or more ascending numbers, not {list(edges)}."
        )
    band_expr = when(value.isNull(), lit(None).cast("int"))
    for index, edge in enumerate(edges):
        band_expr = band_expr.when(value < float(edge), index)
    return band_expr.otherwise(len(edges))


def band_bounds(edges: Sequence[float]) -> list[Column]:
    """Return `band_low` and `band_high` for the `band` column, with null for an unbounded end."""
    bounds = lit([None, *map(float, edges), None])
    return named_columns(
        band_low=get(bounds, "band"), band_high=get(bounds, expr("band + 1"))
    )
