"""Grouped ordinary least squares regression.

A single aggregation computes each group's means and covariances, and column expressions solve its normal equations.
This scales with both the size and the number of groups.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A regressor is considered collinear if the preceding regressors explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-12


def least_squares(
    rows: DataFrame, by: str, regressors: Sequence[str], outcome: str
) -> DataFrame:
    """Fit an OLS model per group and return `n_rows`, `intercept`, `b_<regressor>` and `rmse`.

    All but `n_rows` are null if the solution is not unique.
    """
    cols = [*regressors, outcome]
    n_regressors = len(regressors)
    moments = rows.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(cols)),
        *(
            F.covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}")
            for i, j in _upper_triangle(0, n_regressors)
        ),
    )
    fits = _back_substitute(_eliminate(moments, n_regressors), n_regressors)
    return fits.selectExpr(
        by,
        "n_rows",
        f"mean_{n_regressors}"
        + "".join(f" - b_{i} * mean_{i}" for i in range(n_regressors))
        + " AS intercept",
        *(f"b_{i} AS b_{name}" for i, name in enumerate(regressors)),
        f"sqrt(abs(c_{n_regressors}_{n_regressors})) AS rmse",
    )


def _upper_triangle(first: int, last: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(first, last + 1), 2))


def _eliminate(moments: DataFrame, n_regressors: int) -> DataFrame:
    """Apply Gaussian elimination to covariance matrix `c`, leaving the residual variance in its last diagonal entry.

    A pivot indistinguishable from floating-point noise makes all subsequent entries null.
    """
    # The squared-mean term prevents rounding error in a constant regressor from being mistaken for variance.
    tolerance = COLLINEARITY_TOLERANCE
    noise = (
        f"{tolerance} * (c_{k}_{k} + {tolerance} * mean_{k} * mean_{k}) AS noise_{k}"
        for k in range(n_regressors)
    )
    matrix = moments.selectExpr("*", *noise)
    for k in range(n_regressors):
        pivot = f"IF(c_{k}_{k} > noise_{k}, c_{k}_{k}, NULL)"
        remaining = _upper_triangle(k + 1, n_regressors)
        matrix = matrix.withColumns(
            {
                f"c_{i}_{j}": F.expr(f"c_{i}_{j} - c_{k}_{i} * c_{k}_{j} / {pivot}")
                for i, j in remaining
            }
        )
    return matrix


def _back_substitute(matrix: DataFrame, n_regressors: int) -> DataFrame:
    for k in reversed(range(n_regressors)):
        solved_terms = "".join(
            f" - c_{k}_{j} * b_{j}" for j in range(k + 1, n_regressors)
        )
        coefficient = f"IF(c_{n_regressors}_{n_regressors} IS NULL, NULL, (c_{k}_{n_regressors}{solved_terms}) / c_{k}_{k})"
        matrix = matrix.withColumn(f"b_{k}", F.expr(coefficient))
    return matrix
