"""Normalize raw offer payloads into the 16 typed columns of the snapshot table.

Hosts use different keys for the same field and send numbers as strings, strings as numbers, and
zero for "unknown". The normalization expressions accept any value without raising an error.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame

from offerlens.functions import json_values
from offerlens.functions.columns import evaluate_once, named_columns
from offerlens.functions.text import normalize_keyword
from offerlens.operators.partitioning import repartition_if_small
from offerlens.schema import OFFER_COLUMNS, SEARCH_STATES

IDENTITY_COLUMNS = ("offer_id", "machine_id", "gpu_name", "num_gpus")
MEASURE_COLUMNS = ("gpu_frac", "gpu_total_ram_gb", "dph_total_usd", "reliability2")
LOCATION_TYPE_COLUMNS = ("geolocation", "type")
FLAG_COLUMNS = ("rentable", "rented", "verified", "deverified", "availability_state")

# Source JSON keys for each column, in order of precedence.
ALIASES = {
    "offer_id": ("id", "offer_id"),
    "machine_id": ("machine_id", "machine", "machineID"),
    "gpu_name": ("gpu_name", "gpu_name_short", "gpu"),
    "num_gpus": ("num_gpus", "numgpus", "gpus"),
    "gpu_frac": ("gpu_frac", "gpu_fraction"),
    "dph_total_usd": ("dph_total", "dollars_per_hour", "usd_per_hour"),
    "reliability2": ("reliability2", "reliability"),
}
MEMORY_KEYS = ("gpu_total_ram_gb", "gpu_total_ram", "gpu_ram", "gpu_mem")
REGION_KEYS = ("geolocation", "country", "region")
ADDRESS_KEYS = ("city", "country_code")
INTERRUPTIBLE_KEYS = ("interruptible", "preemptible")
STATUS_KEYS = ("type", "rentable", "rented")
VERIFICATION_KEYS = (
    "verified",
    "is_verified",
    "deverified",
    "verification",
    "is_vm_deverified",
)
KNOWN_KEYS = (
    *chain.from_iterable(ALIASES.values()),
    *MEMORY_KEYS,
    *REGION_KEYS,
    *ADDRESS_KEYS,
    *INTERRUPTIBLE_KEYS,
    *STATUS_KEYS,
    *VERIFICATION_KEYS,
)

# Offers default to one whole GPU.
DEFAULTS = {"num_gpus": 1, "gpu_frac": 1.0}

# Memory values have no unit. Values above these thresholds are interpreted as bytes or MB.
BYTES_THRESHOLD = 1_000_000
MEGABYTES_THRESHOLD = 200


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse `offer` into a `document` column, dropping payloads that are not JSON objects."""
    return _with_document(payloads).filter("document IS NOT NULL")


def normalize_offers(
    payloads: DataFrame, columns: Sequence[str] = OFFER_COLUMNS
) -> DataFrame:
    """Return `payload_id` and the typed `columns` for every payload that is a JSON object."""
    return normalize_documents(parse_payloads(payloads), ["payload_id"], columns)


def normalize_or_reject(payloads: DataFrame) -> DataFrame:
    """Normalize payloads like `normalize_offers`, but retain rejected rows.

    A payload that is not a JSON object gets a `reason` and a `rejected` struct of its original
    columns.
    """
    is_json = json_values.is_json(json_values.mark_strings("offer"))
    validated = _with_document(payloads).selectExpr(
        "*",
        f"IF(document IS NULL, IF({is_json}, 'not_an_object', 'invalid_json'), NULL) AS reason",
        f"IF(document IS NULL, struct({', '.join(payloads.columns)}), NULL) AS rejected",
    )
    return normalize_documents(validated, ["payload_id", "reason", "rejected"])


def normalize_documents(
    documents: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = OFFER_COLUMNS,
) -> DataFrame:
    """Derive `columns` from `ts`, `source_state` and `document`, passing `keep` columns through."""
    column_exprs = (
        {"ts": "ts"}
        | _identity_exprs()
        | _measure_exprs()
        | _location_type_exprs()
        | _flag_exprs()
    )
    field_exprs = {
        _field_column_name(key): json_values.get_field("document", key)
        for key in KNOWN_KEYS
    }
    raw_values = documents.select("*", *named_columns(**field_exprs)).select(
        "*", *named_columns(**_raw_value_exprs())
    )
    return raw_values.select(
        *keep, *named_columns(**{column: column_exprs[column] for column in columns})
    )


def _with_document(payloads: DataFrame) -> DataFrame:
    document = json_values.parse_object(json_values.mark_strings("offer"))
    return repartition_if_small(payloads).withColumn(
        "document", evaluate_once(document)
    )


def _field_column_name(key: str) -> str:
    """Return the name of the column that stores a known key's token to avoid repeated lookups."""
    return f"token_{key}"


def _raw_value_exprs() -> dict[str, str]:
    """Build the intermediate expressions used for normalization. Spark prunes the unused ones.

    Aliases are resolved before casting, so an invalid value does not fall back to the next alias.
    """
    alias_exprs = {}
    for column, keys in ALIASES.items():
        default = [f"'{DEFAULTS[column]}'"] if column in DEFAULTS else []
        alias_exprs[f"raw_{column}"] = json_values.first_truthy(
            *map(_field_column_name, keys), *default
        )
    memory_args = ", ".join(
        json_values.to_double(_field_column_name(key)) for key in MEMORY_KEYS
    )
    interruptible_args = ", ".join(
        json_values.strict_boolean(_field_column_name(key))
        for key in INTERRUPTIBLE_KEYS
    )
    search_state = normalize_keyword("source_state")
    return alias_exprs | {
        "memory": f"coalesce({memory_args})",
        "may_be_stopped": f"greatest({interruptible_args})",
        "search": f"IF({search_state} IN {SEARCH_STATES}, {search_state}, NULL)",
        "says_rentable": json_values.to_flag(_field_column_name("rentable")),
        "says_rented": json_values.to_flag(_field_column_name("rented")),
        "raw_verified": f"coalesce({_field_column_name('verified')}, {_field_column_name('is_verified')})",
        "standing": normalize_keyword(
            json_values.strict_string(_field_column_name("verification"))
        ),
    }


def _identity_exprs() -> dict[str, str]:
    return {
        "offer_id": json_values.to_integer("raw_offer_id", "BIGINT"),
        "machine_id": json_values.to_integer("raw_machine_id", "BIGINT"),
        "gpu_name": json_values.to_label("raw_gpu_name"),
        "num_gpus": json_values.to_integer("raw_num_gpus", "INT"),
    }


def _measure_exprs() -> dict[str, str]:
    """Build the expressions for the measure columns.

    The memory unit heuristic applies to every key, so an actual 640 GB becomes 0.625.
    """
    return {
        "gpu_frac": json_values.to_double("raw_gpu_frac"),
        "gpu_total_ram_gb": f"""memory / CASE WHEN memory > {BYTES_THRESHOLD} THEN {1024**3}
            WHEN memory > {MEGABYTES_THRESHOLD} THEN 1024 ELSE 1 END""",
        "dph_total_usd": json_values.to_double("raw_dph_total_usd"),
        "reliability2": json_values.to_double("raw_reliability2"),
    }


def _location_type_exprs() -> dict[str, str]:
    def build_location_args(keys: Sequence[str]) -> str:
        return ", ".join(
            f"IF({json_values.is_truthy(token)}, {json_values.to_label(token)}, NULL)"
            for token in map(_field_column_name, keys)
        )

    address = f"nullif(concat_ws(', ', {build_location_args(ADDRESS_KEYS)}), '')"
    explicit_type = (
        f"nullif({json_values.strict_string(_field_column_name('type'))}, '')"
    )
    return {
        "geolocation": f"coalesce({build_location_args(REGION_KEYS)}, {address})",
        "type": f"""coalesce({explicit_type},
            CASE may_be_stopped WHEN true THEN 'interruptible' WHEN false THEN 'on-demand' END)""",
    }


def _flag_exprs() -> dict[str, str]:
    """Build the flag expressions. The source search state overrides the offer's `rented` flag."""
    vm_deverified = json_values.strict_boolean(_field_column_name("is_vm_deverified"))
    deverified_flag = json_values.to_flag(_field_column_name("deverified"))
    return {
        "rentable": "says_rentable",
        "rented": "coalesce(int(search = 'rented'), says_rented)",
        "availability_state": """coalesce(search, CASE WHEN says_rented = 1 THEN 'rented'
            WHEN says_rented IS NULL OR says_rentable IS NULL THEN 'unknown'
            ELSE IF(says_rentable = 1, 'available', 'unavailable') END)""",
        "verified": f"""CASE standing WHEN 'verified' THEN 1 WHEN 'deverified' THEN 0
            ELSE coalesce({json_values.to_flag("raw_verified")}, 0) END""",
        "deverified": f"""CASE WHEN {vm_deverified} OR standing = 'deverified' THEN 1
            WHEN standing = 'verified' THEN 0 ELSE coalesce({deverified_flag}, 0) END""",
    }
