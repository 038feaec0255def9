"""Ingestion jobs that validate raw input, quarantine invalid records and process the rest."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from offerlens.operators import normalize, requests, responses
from offerlens.session import materialize
from offerlens.sources.tables import append_new_rows, read_table

RequestHandler = Callable[[DataFrame, DataFrame], DataFrame]

# Maps each request type to its handler and whether it uses a lookback window.
REQUEST_HANDLERS: dict[str, tuple[RequestHandler, bool]] = {
    "market": (requests.request_market_snapshots, False),
    "utilization": (requests.request_utilization, True),
    "clearing": (requests.request_clearing_prices, True),
    "bids": (requests.bid_backtest, True),
}


def validate_responses(polls: DataFrame, quarantine: str) -> DataFrame:
    """Return each response's validation result, quarantining failures with their body prefix."""
    results = materialize(responses.validate_distinct_responses(polls))
    append_new_rows(
        results.filter("error IS NOT NULL"), quarantine, ["poll_id", "response_no"]
    )
    return results.drop("body_start")


def normalize_payloads(payloads: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Normalise payloads into a new `output` table partitioned by outcome; return the typed offers.

    Payloads that are not JSON objects are also appended to the `quarantine` table.
    """
    outcomes = normalize.normalize_or_reject(payloads).selectExpr(
        "*", "IF(reason IS NULL, 'normalized', 'rejected') AS outcome"
    )
    outcomes.write.partitionBy("outcome").parquet(output)
    stored = read_table(payloads.sparkSession, output, outcomes.schema)
    rejected = stored.filter("outcome = 'rejected'").select("rejected.*", "reason")
    append_new_rows(rejected, quarantine, ["payload_id"])
    return stored.filter("outcome = 'normalized'").drop("reason", "rejected", "outcome")


def process_requests(
    request_type: str, requests_df: DataFrame, offers: DataFrame, quarantine: str
) -> DataFrame:
    """Run the `REQUEST_HANDLERS` entry for `request_type`, quarantining invalid requests."""
    if request_type not in REQUEST_HANDLERS:
        raise ValueError(
            f"Unknown question {request_type!r}; choose one of {', '.join(REQUEST_HANDLERS)}."
        )
    handler, uses_lookback = REQUEST_HANDLERS[request_type]
    append_new_rows(
        requests.rejected_requests(requests_df, uses_lookback),
        quarantine,
        ["request_id"],
    )
    return handler(requests_df, offers)
