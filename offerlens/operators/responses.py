"""Validate landed polls and their responses, and extract raw offers from the JSON envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from offerlens.functions import json_values
from offerlens.functions.columns import evaluate_once, let_expr, named_columns
from offerlens.operators.normalize import normalize_documents
from offerlens.operators.partitioning import repartition_if_small
from offerlens.schema import OFFER_COLUMNS, SEARCH_STATES

# Response keys that may hold the offer list, in priority order.
LIST_KEYS = ("offers", "matches", "data", "result")

# Number of characters of a failed response's body to keep for debugging.
BODY_EXCERPT_LENGTH = 200


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate by `poll_id`. Redeliveries are exact copies, so any of them can be kept."""
    return polls.dropDuplicates(["poll_id"])


def validate_responses(polls: DataFrame) -> DataFrame:
    """Return each response with its `error` and, on failure, `body_start`. Supports streaming."""
    return _explode_responses(polls).selectExpr(
        "poll_id",
        "response_no",
        "ts",
        "response.source_state",
        "response.status",
        "opened.error",
        f"IF(opened.error IS NULL, NULL, left(response.body, {BODY_EXCERPT_LENGTH})) AS body_start",
    )


def validate_distinct_responses(polls: DataFrame) -> DataFrame:
    """Run `validate_responses` and deduplicate. Only the results are shuffled, not the bodies."""
    return validate_responses(polls).distinct()


def validate_polls(polls: DataFrame) -> DataFrame:
    """Add `reason`, `failed_state` and `valid_responses`. A null `reason` means the poll is accepted.

    A snapshot missing a search would look like a market change, so a poll needs exactly one valid
    response per search. The rejection reason is the first error, or 'incomplete' if there is none.
    A malformed record with no id or timestamp is 'unidentified'.

    Rejected polls keep their raw `responses`. Accepted polls have them parsed into `opened` for
    `parse_polls`.
    """
    reason = f"""CASE WHEN poll_id IS NULL OR ts IS NULL THEN 'unidentified'
        WHEN size(failures) > 0 THEN failures[0].error
        WHEN sort_array(opened.source_state) <> sort_array(array{SEARCH_STATES}) THEN 'incomplete'
        END"""
    parsed_responses = (
        f"transform(coalesce(responses, array()), response -> {_open('response')})"
    )
    return (
        repartition_if_small(polls)
        .withColumn("opened", evaluate_once(parsed_responses))
        .selectExpr("*", "filter(opened, one -> one.error IS NOT NULL) AS failures")
        .select("*", *named_columns(reason=reason))
        .selectExpr(
            "poll_id",
            "ts",
            "reason",
            "get(failures, 0).source_state AS failed_state",
            "size(opened) - size(failures) AS valid_responses",
            "IF(reason IS NULL, NULL, responses) AS responses",
            "IF(reason IS NULL, opened, NULL) AS opened",
        )
    )


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Return one row per rejected poll, with the rejection reason."""
    return (
        validate_polls(polls)
        .filter("reason IS NOT NULL")
        .drop("responses", "opened")
        .distinct()
    )


def unwrap_offers(polls: DataFrame) -> DataFrame:
    """Explode valid responses into one row per JSON offer object, even for rejected polls."""
    elements = json_values.array_elements("opened.offer_list")
    return (
        _explode_responses(deduplicate_polls(polls))
        .filter("opened.error IS NULL")
        .selectExpr("*", f"posexplode({elements}) AS (position, element)")
        .filter(json_values.is_object("element"))
        .select(
            "poll_id",
            "response_no",
            *named_columns(
                offer_no="position + 1",
                ts="ts",
                source_state="opened.source_state",
                list_key=json_values.strict_string("opened.list_key"),
                field_count="size(json_object_keys(element))",
                offer=json_values.unmark_strings("element"),
            ),
        )
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse landed polls into validation results and offers in one pass, without shuffling bodies.

    Each input row gets a unique `copy` id and yields an `is_poll` header row with the result of
    `validate_polls`. An accepted poll also yields one row per offer, with the 16 offer columns.
    """
    header = (
        "named_struct('source_state', string(NULL), 'elements', array(string(NULL)))"
    )
    elements = json_values.array_elements("one.offer_list")
    searches = (
        f"transform(opened, one -> struct(one.source_state, {elements} AS elements))"
    )
    documents = (
        validate_polls(polls)
        .withColumn("copy", monotonically_increasing_id())
        .selectExpr(
            "*", f"inline(array_prepend(coalesce({searches}, array()), {header}))"
        )
        .selectExpr(
            "*", "source_state IS NULL AS is_poll", "explode(elements) AS element"
        )
        .filter(f"is_poll OR {json_values.is_object('element')}")
        .withColumn("document", evaluate_once(json_values.object_members("element")))
    )
    validation_columns = ["reason", "failed_state", "valid_responses", "responses"]
    return normalize_documents(
        documents, keep=["poll_id", "copy", "is_poll", *validation_columns]
    )


def assemble_snapshots(polls: DataFrame) -> DataFrame:
    """Build the snapshot table rows for landed polls, without writing them."""
    return (
        parse_polls(deduplicate_polls(polls))
        .filter("NOT is_poll")
        .select(*OFFER_COLUMNS)
    )


def _explode_responses(polls: DataFrame) -> DataFrame:
    return (
        repartition_if_small(polls)
        .selectExpr("poll_id", "ts", "posexplode(responses) AS (index, response)")
        .selectExpr("poll_id", "ts", "index + 1 AS response_no", "response")
        .withColumn("opened", evaluate_once(_open("response")))
    )


def _open(response: str) -> str:
    """Build SQL parsing a response into a `source_state`, `error`, `list_key`, `offer_list` struct.

    `error` is the first failed check. `offer_list` is the first truthy value under `LIST_KEYS` if
    that is a list, and otherwise the first list in the body, even if empty.
    """
    body = json_values.mark_strings(f"{response}.body")
    known_keys = f"array({', '.join(map(json_values.key, LIST_KEYS))})"
    preferred = f"slice(filter({known_keys}, k -> {json_values.is_truthy('envelope[k]')}), 1, 1)"
    candidates = f"concat({preferred}, map_keys(envelope))"
    list_key = (
        f"get(filter({candidates}, k -> {json_values.is_list('envelope[k]')}), 0)"
    )
    error = f"""CASE WHEN {response}.status IS DISTINCT FROM 200 THEN 'http_status'
        WHEN NOT coalesce({response}.content_type, '') RLIKE '(?i)json' THEN 'content_type'
        WHEN list_key IS NOT NULL THEN NULL
        WHEN {json_values.is_json(body)} THEN 'no_offer_list' ELSE 'invalid_json' END"""
    parsed = f"""named_struct('source_state', {response}.source_state, 'error', {error},
        'list_key', list_key, 'offer_list', envelope[list_key])"""
    return let_expr(
        "envelope",
        json_values.parse_object(body),
        let_expr("list_key", list_key, parsed),
    )
