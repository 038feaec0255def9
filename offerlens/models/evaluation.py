"""Ranking metrics for model evaluation."""

from pyspark.sql import DataFrame

from offerlens.functions.columns import named_columns

# Probabilities are rounded to four decimals, which caps the ROC curve at 10,001 points.
_SCORE_BINS = 10_000


def compute_roc_auc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC: the probability that a positive outranks a negative, ties counting half.

    Return None unless both classes occur among the rows with a non-null probability.
    """
    score_bins = (
        predictions.filter(f"{probability_col} IS NOT NULL")
        .groupBy(*named_columns(score=f"rint({probability_col} * {_SCORE_BINS})"))
        .agg(
            *named_columns(
                ones=f"double(count_if({label_col} = 1))",
                zeros=f"double(count_if({label_col} = 0))",
            )
        )
        .selectExpr("*", "sum(zeros) OVER (ORDER BY score) - zeros / 2 AS outscored")
    )
    return score_bins.selectExpr(
        "try_divide(sum(ones * outscored), sum(ones) * sum(zeros))"
    ).first()[0]
