"""Distinguish hidden rentals from outages among offers listed as unavailable.

Reports count every unavailable offer as utilised, although its host may just be offline. Hosts
rarely report the cause, but machines with multiple offers provide labels: an outage takes all of
their offers off the market, a rental only one. Rental rates are estimated from these labelled
episodes and applied to unlabelled episodes with the same feature pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.functions.text import normalize_keyword
from offerlens.models.evaluation import compute_roc_auc
from offerlens.operators.joins import broadcast_if_small
from offerlens.operators.skew import salted_join
from offerlens.operators.timeline import build_offer_series
from offerlens.schema import POLL_INTERVAL_SECONDS
from offerlens.session import materialize

# Episode features that need no sibling offers. There are at most 3 * 3 * 8 * 6 = 432 patterns.
PATTERN_COLUMNS = ("previous_state", "next_state", "length_class", "host_class")

# Prior weight, in episodes, for smoothing each pattern's rate towards its host class rate, and
# that rate towards the global rate.
PRIOR_EPISODES = 10


def find_unavailable_episodes(offers: DataFrame) -> DataFrame:
    """Return each offer's continuously unavailable episodes, with `PATTERN_COLUMNS` and `host_online`.

    `host_online` is 1 if the machine had another offer on the market at any time in the episode, 0
    if its other offers were unavailable throughout, and null if it had none. Rows with an unknown
    state are ignored.
    """
    valid_offers = offers.filter(
        "availability_state IN ('available', 'rented', 'unavailable')"
    )
    machine_offers = valid_offers.filter("machine_id <> 0 AND offer_id <> 0")
    unavailable = materialize(_get_unavailable_observations(valid_offers))
    return (
        salted_join(
            unavailable,
            _get_host_online_status(machine_offers),
            ["machine_id", "ts"],
            "left",
        )
        .groupBy("offer_id", "spell")
        .agg(
            *named_columns(
                machine_id="max(machine_id)",
                gpu_name="min(gpu_name)",
                start_ts="min(ts)",
                end_ts="max(next_ts)",
                snapshots="count(*)",
                previous_state="coalesce(min_by(previous_state, ts), 'none')",
                next_state="coalesce(max_by(next_state, ts), 'none')",
                host_online="max(online)",
            )
        )
        .join(broadcast_if_small(_classify_hosts(machine_offers)), "machine_id", "left")
        .fillna(0, "host_class")
        .withColumn("length_class", _duration_bucket())
        .drop("spell")
    )


def infer_hidden_rentals(episodes: DataFrame) -> DataFrame:
    """Return the rental probability and evidence type for each `find_unavailable_episodes` row."""
    return _with_pattern_rate(episodes, learn_from=episodes).selectExpr(
        "offer_id",
        "start_ts",
        "end_ts",
        "machine_id",
        "gpu_name",
        "snapshots",
        "IF(host_online IS NULL, 'similar_spells', 'sibling_offers') AS evidence",
        "coalesce(host_online, pattern_rate) AS rental_probability",
    )


def compute_holdout_auc(episodes: DataFrame) -> float | None:
    """Return the ROC AUC of pattern rates alone on labelled episodes from a 20% machine holdout."""
    is_holdout = pmod(xxhash64("machine_id"), 5) == 0
    labelled = episodes.filter("host_online IS NOT NULL")
    predictions = _with_pattern_rate(
        labelled.filter(is_holdout), labelled.filter(~is_holdout)
    )
    return compute_roc_auc(predictions, "pattern_rate", "host_online")


def compute_spot_check_auc(predictions: DataFrame, reports: DataFrame) -> float | None:
    """Return the ROC AUC of `infer_hidden_rentals` against host spot checks, unseen in training.

    `reports` has `ts`, `offer_id` and `cause`. Each report is joined on offer and date to the
    episode that covers its timestamp.
    """
    causes = reports.select(
        "offer_id",
        "ts",
        *named_columns(date=utc.to_utc_date(), cause=normalize_keyword("cause")),
    ).filter("cause IN ('rental', 'outage')")
    episode_dates = explode(
        sequence(utc.to_utc_date("start_ts"), utc.to_utc_date("end_ts"))
    )
    matched = (
        causes.join(predictions.withColumn("date", episode_dates), ["offer_id", "date"])
        .filter("start_ts <= ts AND ts < end_ts")
        .withColumn("is_rental", expr("int(cause = 'rental')"))
    )
    return compute_roc_auc(matched, "rental_probability", "is_rental")


def corrected_utilization(offers: DataFrame) -> DataFrame:
    """Compute `util_corrected` per GPU model: the share of observations rented or inferred as rented.

    It lies between `util_visible`, which counts no unavailable observations as rented, and
    `util_off_market`, which counts all of them. `util_reported` and `util_assumed` are the reports'
    row-level shares, included for comparison. Neither is a bound, since their underlying flags have
    both false negatives and false positives.
    """
    hidden_rentals = infer_hidden_rentals(
        materialize(find_unavailable_episodes(offers))
    ).selectExpr(
        "gpu_name",
        "snapshots AS unavailable",
        "snapshots * rental_probability AS hidden",
    )
    on_market = (
        offers.filter("offer_id <> 0 AND availability_state IN ('available', 'rented')")
        .groupBy("offer_id", "ts", "gpu_name")
        .agg(*named_columns(rented="max(IF(availability_state = 'rented', 1L, 0L))"))
        .selectExpr("gpu_name", "rented", "1 - rented AS available")
    )
    reported_utilization = offers.groupBy("gpu_name").agg(
        *named_columns(
            util_reported=market.utilization("api"),
            util_assumed=market.utilization("assumed"),
        )
    )
    measures = (
        "available",
        "rented",
        "unavailable",
        "hidden",
        "util_reported",
        "util_assumed",
    )
    total = "available + rented + unavailable"
    return (
        on_market.unionByName(hidden_rentals, allowMissingColumns=True)
        .unionByName(reported_utilization, allowMissingColumns=True)
        .groupBy("gpu_name")
        .agg(
            *named_columns(
                **{measure: f"coalesce(sum({measure}), 0)" for measure in measures}
            )
        )
        .selectExpr(
            "gpu_name",
            f"{total} AS sightings",
            "hidden AS hidden_rentals",
            f"try_divide(rented, {total}) AS util_visible",
            f"try_divide(rented + hidden, {total}) AS util_corrected",
            f"try_divide(rented + unavailable, {total}) AS util_off_market",
            "util_reported",
            "util_assumed",
        )
    )


def _get_unavailable_observations(valid_offers: DataFrame) -> DataFrame:
    """Return the snapshots where no search found an offer on the market, with `spell` as episode ID."""
    observations = build_offer_series(
        valid_offers.selectExpr(
            "*",
            "availability_state = 'rented' AS is_rented",
            "availability_state = 'unavailable' AS is_off",
        ),
        is_rented="max",
        is_off="min",
        machine_id="max",
        gpu_name="min",
    )
    state = "CASE WHEN is_off THEN 'unavailable' WHEN is_rented THEN 'rented' ELSE 'available' END"
    offer_window = "OVER (PARTITION BY offer_id ORDER BY ts)"
    return (
        observations.selectExpr(
            "*",
            f"lag({state}) {offer_window} AS previous_state",
            f"lead({state}) {offer_window} AS next_state",
            f"lead(ts) {offer_window} AS next_ts",
            f"count_if(NOT is_off) {offer_window} AS spell",
        )
        .filter("is_off")
        .withColumn(
            "next_ts", coalesce("next_ts", utc.add_seconds("ts", POLL_INTERVAL_SECONDS))
        )
    )


def _get_host_online_status(machine_offers: DataFrame) -> DataFrame:
    """Return each machine's `online` flag for the snapshots in which it had multiple offers."""
    return (
        machine_offers.groupBy("machine_id", "ts")
        .agg(
            *named_columns(
                has_several="min(offer_id) < max(offer_id)",
                online="max(IF(availability_state = 'unavailable', 0D, 1D))",
            )
        )
        .filter("has_several")
    )


def _classify_hosts(machine_offers: DataFrame) -> DataFrame:
    """Bucket machines by their non-available offers, from 0 (all rented) to 5 (all unavailable)."""
    return (
        machine_offers.filter("availability_state <> 'available'")
        .groupBy("machine_id")
        .agg(
            *named_columns(
                host_class="int(5 * avg(int(availability_state = 'unavailable')))"
            )
        )
    )


def _duration_bucket() -> Column:
    """Bucket episode duration on a log2 scale, from under 15 minutes to 16 hours or more."""
    log2_hours = floor(log2(utc.hours_between("start_ts", "end_ts")))
    return least(greatest(log2_hours, lit(-3)), lit(4))


def _with_pattern_rate(episodes: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add `pattern_rate`: the smoothed `host_online` rate of labelled episodes with the same pattern.

    The rates are broadcast, since the number of patterns is bounded.
    """
    label_counts = named_columns(
        rentals="sum(host_online)", witnessed="count(host_online)"
    )
    global_rate = learn_from.agg(expr("coalesce(avg(host_online), 0.5D)")).scalar()
    smoothed_rate = expr(
        f"(coalesce(rentals, 0) + {PRIOR_EPISODES} * pattern_rate) "
        f"/ (coalesce(witnessed, 0) + {PRIOR_EPISODES})"
    )
    episodes = episodes.withColumn("pattern_rate", global_rate)
    for keys in (["host_class"], list(PATTERN_COLUMNS)):
        joined = episodes.join(
            broadcast(learn_from.groupBy(keys).agg(*label_counts)), keys, "left"
        )
        episodes = joined.withColumn("pattern_rate", smoothed_rate).drop(
            "rentals", "witnessed"
        )
    return episodes
