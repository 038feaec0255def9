"""Distributed solver for sparse normal equations with any number of unknowns.

A system is a symmetric, positive semi-definite matrix in coordinate format (`i`, `j`, `v`), with
the right-hand side in column `j = RHS_INDEX`. Free-text features produce a long tail of low-degree
unknowns, which are eliminated in batches using joins. The reduced system is either small enough to
solve directly, or so densely connected that the conjugate gradient method converges quickly. Both
paths give the same solution, which is validated against the full system.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from offerlens.functions.columns import named_columns
from offerlens.operators.joins import lookup_join
from offerlens.session import materialize

RHS_INDEX = 0
TOLERANCE = 1e-8

# Size limit for a direct solve on the driver, which caps the matrix at a million entries.
CORE_UNKNOWNS = 1000

# Maximum pivot degree, since eliminating an unknown creates fill-in between all its neighbours.
MAX_NEIGHBOURS = 200

_MIN_ELIMINATED_SHARE = 0.05
MAX_ITERATIONS = 1000

# An unknown whose diagonal cancels to below this threshold is a free variable and is set to 0.
_PIVOT_EPSILON = 1e-9
_DIAGONAL = "sum(IF(i = j, v, 0))"
_INVERSE = f"IF({_DIAGONAL} > {_PIVOT_EPSILON}, 1 / {_DIAGONAL}, 0)"


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not converge to the required tolerance."""


def solve(system: DataFrame) -> DataFrame:
    """Return `x` for each unknown `j`, with every residual within `TOLERANCE` times its diagonal."""
    reduced = system = materialize(system)
    eliminated = []
    while (num_unknowns := reduced.filter("i = j").count()) > CORE_UNKNOWNS:
        pivots = materialize(_select_pivots(reduced))
        if pivots.count() < _MIN_ELIMINATED_SHARE * num_unknowns:
            break
        eliminated.append(
            materialize(lookup_join(reduced.filter("i <> j"), pivots, ["i"]))
        )
        reduced = materialize(_eliminate_pivots(reduced, pivots, eliminated[-1]))
    solution = (
        _solve_core(reduced)
        if num_unknowns <= CORE_UNKNOWNS
        else _solve_conjugate_gradient(reduced)
    )
    for pivot_rows in reversed(eliminated):
        pivot_solution = (
            _with_residuals(pivot_rows, solution)
            .groupBy("i")
            .agg(expr("sum(shortfall * inverse)"))
        )
        solution = materialize(solution.union(pivot_solution))
    _check_convergence(system, solution)
    return solution


def _select_pivots(system: DataFrame) -> DataFrame:
    """Select an independent set of unknowns with locally minimal degree, breaking ties by hash."""
    matrix = system.filter(f"j <> {RHS_INDEX}")
    candidates = materialize(
        matrix.groupBy("i")
        .agg(*named_columns(degree="count(*) - 1", inverse=_INVERSE))
        .filter(f"degree <= {MAX_NEIGHBOURS}")
    )
    neighbour_degrees = candidates.selectExpr("i AS j", "degree AS other_degree")
    rejected = (
        lookup_join(lookup_join(matrix, candidates, ["i"]), neighbour_degrees, ["j"])
        .filter("array(other_degree, xxhash64(j)) < array(degree, xxhash64(i))")
        .select("i")
    )
    return candidates.join(rejected, "i", "anti").drop("degree")


def _eliminate_pivots(
    system: DataFrame, pivots: DataFrame, pivot_rows: DataFrame
) -> DataFrame:
    """Return the Schur complement: the reduced system over the non-pivot unknowns."""
    neighbours = pivot_rows.filter(f"j <> {RHS_INDEX}").selectExpr(
        "i", "j AS k", "v AS w"
    )
    fill_in = neighbours.join(pivot_rows, "i").selectExpr(
        "k AS i", "j", "-w * v * inverse AS v"
    )
    for index_col in ("i", "j"):
        system = lookup_join(
            system, pivots.selectExpr(f"i AS {index_col}"), [index_col], "anti"
        )
    return system.unionByName(fill_in).groupBy("i", "j").agg(*named_columns(v="sum(v)"))


def _solve_core(system: DataFrame) -> DataFrame:
    i, j, v = (
        column.to_numpy() for column in system.select("i", "j", "v").toArrow().columns
    )
    unknowns = np.unique(i)
    dense = np.zeros((len(unknowns), len(unknowns) + 1))
    dense[
        unknowns.searchsorted(i), np.where(j == RHS_INDEX, -1, unknowns.searchsorted(j))
    ] = v
    scale = (dense.diagonal() > _PIVOT_EPSILON) / np.sqrt(
        np.maximum(dense.diagonal(), _PIVOT_EPSILON)
    )
    scaled_x = np.linalg.lstsq(
        dense[:, :-1] * np.outer(scale, scale), dense[:, -1] * scale, 1e-13
    )[0]
    return system.sparkSession.createDataFrame(
        pa.table({"j": unknowns, "x": scaled_x * scale})
    )


def _solve_conjugate_gradient(system: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, keeping all vectors in one DataFrame."""
    matrix = system.filter(f"j <> {RHS_INDEX}")
    state = (
        system.groupBy("i")
        .agg(
            *named_columns(inverse=_INVERSE, residual=f"sum(IF(j = {RHS_INDEX}, v, 0))")
        )
        .selectExpr("*", "0D AS x", "residual * inverse AS direction")
    )
    for _ in range(MAX_ITERATIONS):
        joined = lookup_join(matrix, state.selectExpr("i AS j", "direction"), ["j"])
        matvec = joined.groupBy("i").agg(*named_columns(q="sum(v * direction)"))
        state = materialize(state.join(matvec, "i"))
        max_error, rho, curvature, rho_update_terms = state.selectExpr(
            "max(abs(residual) * inverse)",
            "sum(residual * residual * inverse)",
            "sum(direction * q)",
            "struct(sum(residual * q * inverse), sum(q * q * inverse))",
        ).first()
        if max_error <= TOLERANCE / 100 or curvature <= 0:
            break
        alpha = rho / curvature
        beta = (
            rho - 2 * alpha * rho_update_terms[0] + alpha**2 * rho_update_terms[1]
        ) / rho
        residual = col("residual") - alpha * col("q")
        state = state.withColumns(
            {
                "x": col("x") + alpha * col("direction"),
                "residual": residual,
                "direction": residual * col("inverse") + beta * col("direction"),
            }
        ).drop("q")
    return state.selectExpr("i AS j", "x")


def _with_residuals(entries: DataFrame, solution: DataFrame) -> DataFrame:
    """Add `shortfall`, each entry's contribution to its equation's residual (b - Ax)."""
    joined = lookup_join(entries, solution, ["j"], "left")
    return joined.withColumn("shortfall", expr(f"IF(j = {RHS_INDEX}, v, -v * x)"))


def _check_convergence(system: DataFrame, solution: DataFrame) -> None:
    equations = _with_residuals(system, solution).groupBy("i")
    errors = equations.agg(*named_columns(error=f"abs(sum(shortfall)) * {_INVERSE}"))
    [(max_error,)] = errors.agg(F.max("error")).collect()
    if not (max_error or 0) <= TOLERANCE:
        raise NotConvergedError(
            f"An equation of the fit is still off by {max_error:.3g}."
        )
