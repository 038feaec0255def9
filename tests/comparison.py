"""Compare Spark and DuckDB results, ignoring row order and allowing a floating-point tolerance."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "offers_raw",
    "offers_incoming",
    "offers_legacy",
    "polls",
    "offer_payloads",
    "market_requests",
    "search_specs",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables present in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [(v is None, v) for v, is_float in zip(row, float_mask) if not is_float]
        rounded = [
            f"{v or 0:.6e}{v is None}"
            for v, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    return sorted(
        zip(*(_column_values(table, name) for name in table.column_names)), key=sort_key
    )


def _column_values(table: pa.Table, name: str) -> list:
    column = table[name]
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if name == "offer":
        return [
            json.dumps(json.loads(text), sort_keys=True) for text in column.to_pylist()
        ]
    return column.to_pylist()


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
