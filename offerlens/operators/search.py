"""Evaluate saved searches against raw offers using the marketplace's filter semantics.

Each search compiles to a SQL predicate, so offers are neither joined nor shuffled, and one scan
evaluates many searches.
"""

import json
import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from typing import Any, Self

from pyspark.sql import DataFrame, Row

from offerlens.functions import json_values
from offerlens.functions.columns import named_columns
from offerlens.functions.text import to_sql_literal
from offerlens.operators import normalize

logger = logging.getLogger(__name__)

# Limits the query plan size. Additional searches run in additional scans.
SEARCHES_PER_SCAN = 128

# Fields that are normalised before filtering. All others are read as is, without resolving aliases.
_NORMALISED_FIELDS = {
    "type": json_values.from_string("type"),
    "verified": "string(verified = 1)",
}


@dataclass(frozen=True)
class Search:
    """A search for on-demand offers from the marketplace's own hosts.

    Each key of `extra_filters` adds or overrides one field's clause. A clause is either a value to
    test for equality, or a mapping of the operators `eq`, `in`, `gte` and `like` to operands.
    """

    rented: bool = False
    rentable: bool | None = True
    include_unverified: bool = True
    extra_filters: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_spec(cls, spec: Row) -> Self:
        """Build a search from a saved search row. Malformed filters are ignored with a warning."""
        return cls(
            rented=bool(spec.rented),
            rentable=spec.rentable,
            include_unverified=spec.include_unverified is not False,
            extra_filters=_read_filters(spec),
        )

    def clauses(self) -> dict[str, Mapping[str, Any]]:
        """Return each field's operators and operands, all of which must match."""
        base_filters = {
            "rented": self.rented,
            "rentable": self.rentable,
            "verified": None if self.include_unverified else True,
            "external": False,
            "type": "on-demand",
        }
        active_filters = {
            name: value for name, value in base_filters.items() if value is not None
        }
        return {
            name: clause if isinstance(clause, Mapping) else {"eq": clause}
            for name, clause in {**active_filters, **self.extra_filters}.items()
        }


def search_offers(payloads: DataFrame, search: Search) -> DataFrame:
    """Return the payloads that match `search`."""
    return _match_searches(payloads, {0: search}).select(payloads.columns)


def run_saved_searches(payloads: DataFrame, specs: DataFrame) -> DataFrame:
    """Return `spec_id` and `payload_id` for every match between a saved search and a payload."""
    batch_results = [
        _match_searches(payloads, searches).select("spec_id", "payload_id")
        for searches in _batch_searches(specs)
    ]
    empty_result = payloads.selectExpr("0L AS spec_id", "payload_id").limit(0)
    return reduce(DataFrame.unionByName, batch_results, empty_result)


def _batch_searches(specs: DataFrame) -> Iterator[dict[int, Search]]:
    rows = specs.toLocalIterator()
    while batch := list(islice(rows, SEARCHES_PER_SCAN)):
        yield {spec.spec_id: Search.from_spec(spec) for spec in batch}


def _read_filters(spec: Row) -> dict[str, Any]:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if not spec.extra_filters:
        return {}
    try:
        filters = json.loads(spec.extra_filters, parse_constant=reject_constant)
    except ValueError:
        filters = None
    if not isinstance(filters, dict):
        logger.warning(
            "Search %s: extra_filters is no JSON object and is ignored.", spec.spec_id
        )
        return {}
    return filters


def _match_searches(payloads: DataFrame, searches: Mapping[int, Search]) -> DataFrame:
    """Return one row per payload and matching search, with the search's `spec_id`."""
    clauses = {spec_id: search.clauses() for spec_id, search in searches.items()}
    field_names = sorted({name for by_field in clauses.values() for name in by_field})
    tokens = {name: f"field_{index}" for index, name in enumerate(field_names)}
    offers = normalize.normalize_documents(
        normalize.parse_payloads(payloads),
        [*payloads.columns, "document"],
        ["type", "verified"],
    )
    conditions = {
        spec_id: " AND ".join(
            _clause_condition(tokens[name], clause) for name, clause in by_field.items()
        )
        for spec_id, by_field in clauses.items()
    }
    match_exprs = ", ".join(
        f"IF({condition}, {spec_id}L, NULL)"
        for spec_id, condition in conditions.items()
    )
    return (
        offers.select(
            "*",
            *named_columns(
                **{token: _field_token(name) for name, token in tokens.items()}
            ),
        )
        .selectExpr("*", f"explode(array({match_exprs})) AS spec_id")
        .filter("spec_id IS NOT NULL")
    )


def _field_token(name: str) -> str:
    """Return the SQL expression for a field's JSON token, as used in search conditions."""
    token = _NORMALISED_FIELDS.get(name) or json_values.get_field("document", name)
    return f"coalesce({token}, 'false')" if name == "external" else token


def _clause_condition(token: str, clause: Mapping[str, Any]) -> str:
    conditions = (
        _operator_condition(token, operator, operand)
        for operator, operand in clause.items()
    )
    return " AND ".join([f"{token} IS NOT NULL", *conditions])


def _operator_condition(token: str, operator: str, operand: Any) -> str:
    """Compile one operator to a SQL condition. Only scalars of the same JSON type are comparable."""
    match operator, operand:
        case "eq", bool():
            return f"{token} = '{json.dumps(operand)}'"
        case "eq", str():
            return f"{token} = {json_values.from_string(to_sql_literal(operand))}"
        case "like", str():
            pattern = operand.replace("\\", "\\\\")
            return f"{json_values.strict_string(token)} LIKE {to_sql_literal(pattern)}"
        case "in", [_, *_]:
            return f"({' OR '.join(_operator_condition(token, 'eq', item) for item in operand)})"
        case "eq" | "gte", int() | float() if not isinstance(operand, bool):
            return _compare_numbers(token, "=" if operator == "eq" else ">=", operand)
    return "false"


def _compare_numbers(token: str, comparison: str, operand: int | float) -> str:
    """Build a numeric comparison. Integers use BIGINT, since large ids lose precision as doubles."""
    double_condition = (
        f"{json_values.strict_number(token)} {comparison} double('{operand}')"
    )
    if isinstance(operand, int) and abs(operand) < 2**63:
        bigint_expr = f"try_cast({json_values.strict_integer(token)} AS BIGINT)"
        return f"coalesce({bigint_expr} {comparison} {operand}, {double_condition})"
    return double_condition
