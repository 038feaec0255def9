"""Helpers for writing projections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: Column | str) -> list[Column]:
    """Build columns for `select` or `agg`, aliased by keyword. Strings are SQL expressions."""
    return [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def let_expr(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the SQL expression `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expr: str) -> Column:
    """Wrap a SQL expression in a single-row generator to prevent repeated evaluation.

    Predicate pushdown inlines projected expressions into the filter. Spark cannot push a filter
    below the generator it depends on, so an expensive column built this way is computed only once.
    """
    return F.expr(f"explode(array({expr}))")
