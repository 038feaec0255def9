"""Additive models with one coefficient per level of each categorical feature.

Coefficients are stored in a DataFrame keyed by a hash of feature and value, so free-text features
can have any cardinality. Training rows are pre-aggregated, each with a `weight` and a `label`.
"""

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from offerlens.functions.columns import named_columns
from offerlens.models.equations import RHS_INDEX, NotConvergedError, solve
from offerlens.operators.joins import lookup_join
from offerlens.session import materialize

INTERCEPT = "1D"

MAX_NEWTON_STEPS = 50

# Newton's method converges quadratically, so a step this small leaves a log-odds error of about 1e-4.
_STEP_TOLERANCE = 0.01


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model over categorical (`traits`) and numeric (`numbers`) features.

    Both map SQL expressions to ridge penalties. A penalty of n shrinks a coefficient towards 0 with
    the weight of n rows. Null is treated as its own category.
    """

    traits: Mapping[str, float]
    numbers: Mapping[str, float] = field(default_factory=dict)

    def least_squares(self, train_df: DataFrame) -> DataFrame:
        """Return the coefficients that minimise weighted squared error plus the ridge penalty."""
        rhs = struct(
            *named_columns(j=f"{RHS_INDEX}L", value="double(label)", penalty="0D")
        )
        columns = array_append(self._terms(), rhs).alias("columns")
        term_pairs = train_df.select(
            "weight", columns, explode(self._terms()).alias("row")
        ).select("weight", "row", explode("columns").alias("column"))
        penalty = "max(IF(row.j = column.j, row.penalty, 0))"
        return solve(
            term_pairs.groupBy(*named_columns(i="row.j", j="column.j")).agg(
                *named_columns(v=f"sum(weight * row.value * column.value) + {penalty}")
            )
        )

    def logistic(self, train_df: DataFrame) -> DataFrame:
        """Fit log-odds coefficients for a `label` in [0, 1] by iteratively reweighted least squares."""
        train_df = train_df.withColumn("prediction", lit(0.0))
        variance = greatest(chance() * (1 - chance()), lit(1e-9))
        irls_columns = {
            "weight": col("weight") * variance,
            "label": col("prediction") + (col("label") - chance()) / variance,
        }
        for _ in range(MAX_NEWTON_STEPS):
            coefficients = self.least_squares(train_df.withColumns(irls_columns))
            updated_df = materialize(
                self.predict(
                    train_df.withColumnRenamed("prediction", "old"), coefficients
                )
            )
            rms_step = "sqrt(sum(weight * pow(prediction - old, 2)) / sum(weight))"
            if updated_df.selectExpr(rms_step).first()[0] <= _STEP_TOLERANCE:
                return coefficients
            train_df = updated_df.drop("old")
        raise NotConvergedError(
            f"The log-odds still move after {MAX_NEWTON_STEPS} steps."
        )

    def predict(self, rows: DataFrame, coefficients: DataFrame) -> DataFrame:
        """Add the linear predictor as `prediction`. Unseen categories contribute 0."""
        terms = rows.select(struct("*").alias("row"), posexplode(self._terms()))
        # Sum in a fixed order so that rows with equal features get bit-identical predictions.
        contributions = (
            F.expr(f"max(IF(pos = {position}, value * coalesce(x, 0), NULL))")
            for position in range(len(self.traits) + len(self.numbers))
        )
        return (
            lookup_join(
                terms.select("row", "pos", "col.*"), coefficients, ["j"], "left"
            )
            .groupBy("row")
            .agg(
                *named_columns(
                    total=functools.reduce(operator.add, contributions),
                    copies="count_if(pos = 0)",
                )
            )
            .selectExpr(
                "row.*", "explode(array_repeat(total, int(copies))) AS prediction"
            )
        )

    def _terms(self) -> Column:
        def build_term(key: Column, value: str, penalty: float) -> Column:
            return struct(
                *named_columns(
                    j=key, value=f"double({value})", penalty=lit(float(penalty))
                )
            )

        return array(
            *(
                build_term(xxhash64(lit(expr), F.expr(expr)), "1", penalty)
                for expr, penalty in self.traits.items()
            ),
            *(
                build_term(xxhash64(lit(expr)), expr, penalty)
                for expr, penalty in self.numbers.items()
            ),
        )


def chance(log_odds: str = "prediction") -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return F.expr(f"1 / (1 + exp(-{log_odds}))")
