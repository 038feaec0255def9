"""Rounding without the surprises of binary floating point.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """The quotient of two whole numbers, halves rounded away from zero; null if undefined.

    A double is rounded by its shortest decimal spelling. A single division of whole numbers
    keeps an exact half recognisable in that spelling, which a chain of operations would not.
    """
    return expr(f"round(try_divide({numerator}, {denominator}), {digits})")


def percent(part: str, total: str, digits: int) -> Column:
    """One whole number as a rounded percentage of another."""
    return rounded_ratio(f"100 * ({part})", total, digits)


def rounded_mean(value: str, digits: int) -> Column:
    """Aggregate: the rounded mean, summed in decimal so that row order cannot tip a half.

    That is exact while the sum stays below 1e20 and each value below 1e16, where a double has no
    decimals left to round. A group beyond that is averaged in floating point.
    """
    exact = f"CAST(round(try_avg(try_cast({value} AS DECIMAL(34, 18))), {digits}) AS DOUBLE)"
    floating = f"round(avg({value}), {digits})"
    return expr(f"coalesce(IF(max(abs({value})) < 1e16, {exact}, NULL), {floating})")
