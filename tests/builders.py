"""Helpers for building test data and collecting results."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlens.schema import OFFER_SCHEMA, SEARCH_STATES

START = datetime(2026, 5, 1, tzinfo=UTC)

_FLAGS = {"available": (1, 0), "rented": (0, 1), "unavailable": (0, 0)}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def offer(
    minutes: float,
    offer_id: int,
    state: str | None = "available",
    price=1.0,
    **overrides
):
    """Build a snapshot table row. Rental flags are derived from `state` unless overridden."""
    rentable, rented = _FLAGS.get(state, (None, None))
    return {
        "ts": at(minutes),
        "offer_id": offer_id,
        "machine_id": 10 * offer_id,
        "gpu_name": "K470",
        "num_gpus": 1,
        "gpu_frac": 1.0,
        "gpu_total_ram_gb": 24.0,
        "dph_total_usd": price,
        "reliability2": 0.99,
        "geolocation": "North",
        "type": "on-demand",
        "rentable": rentable,
        "rented": rented,
        "verified": 1,
        "deverified": 0,
        "availability_state": state,
    } | overrides


def make_small_market() -> list[dict]:
    """Build rows for five offers across four snapshots, six minutes apart."""
    half_gpu = {"gpu_frac": 0.5, "verified": 0, "deverified": 1}
    large = {
        "gpu_name": "T90",
        "num_gpus": 8,
        "geolocation": "South",
        "type": None,
        "verified": 0,
    }
    unknown_gpu = {"gpu_name": None, "num_gpus": 12, "type": None, "deverified": 1}
    return [
        offer(0, 1, "available", 0.4),
        offer(6, 1, "available", 0.5),
        offer(12, 1, "rented", 0.6),
        offer(18, 1, "rented", 0.6),
        offer(0, 2, "available", 0.3, **half_gpu),
        offer(18, 2, "unavailable", 0.2, **half_gpu),
        offer(0, 3, "rented", 16.0, **large),
        offer(6, 3, "available", 20.0, **large),
        offer(12, 3, "rented", 24.0, **large),
        offer(18, 3, "available", 24.0, **large),
        offer(18, 4, "unknown", None, **unknown_gpu),
        offer(12, 5, "available", 0.7),
        offer(18, 5, "available", 0.7),
    ]


def response(
    state="available",
    body='{"offers": []}',
    status=200,
    content_type="application/json",
):
    return {
        "source_state": state,
        "status": status,
        "content_type": content_type,
        "body": body,
    }


def make_poll(poll_id: int, minutes: float, **ids_by_state: list[int]) -> dict:
    """Build a complete poll with one response per search state, listing the given offer IDs."""
    bodies = {
        state: json.dumps(
            {"offers": [{"id": id_} for id_ in ids_by_state.get(state, [])]}
        )
        for state in SEARCH_STATES
    }
    responses = [response(state, body) for state, body in bodies.items()]
    return {"poll_id": poll_id, "ts": at(minutes), "responses": responses}


def make_arrow_table(rows: list[dict], schema: StructType = OFFER_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list, schema: StructType | str = OFFER_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: list[dict], schema: StructType = OFFER_SCHEMA
) -> str:
    """Write rows to a single Parquet file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path.parent)


def records(df: DataFrame) -> list[dict]:
    """Collect rows in order as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples, optionally selecting a subset of columns."""
    return [tuple(row[name] for name in columns or row) for row in records(df)]


def read_data_files(table_dir: Path) -> dict[Path, bytes]:
    """Return the contents of each Parquet file by path, skipping paths hidden from readers."""
    return {
        path: path.read_bytes()
        for path in table_dir.rglob("*.parquet")
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(table_dir).parts
        )
    }
