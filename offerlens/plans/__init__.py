"""Predefined queries. Each takes a Spark session and a dataset directory and returns a DataFrame.

Queries only connect tables to operators and jobs. Any output is written to a new directory under
`spark.checkpoint.dir`. Queries expressible in plain SQL have a DuckDB reference implementation in
an adjacent `.sql` file of the same name, which the tests compare results against.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans import (
    estimates,
    ingest,
    listings,
    prices,
    reports,
    streams,
    tables,
    utilization,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (ingest, tables, reports, utilization, prices, listings, streams, estimates)


def catalog() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: query
        for module in _TOPICS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no `.sql` file."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
