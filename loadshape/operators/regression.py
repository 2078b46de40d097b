"""Many small least-squares regressions, one per group, as one grouped aggregate.

Every group's fit needs only the means, the population covariances of the
features with each other and with the target, and the mean squares of the
features. Spark's ``avg`` and ``covar_pop`` compute these in one pass with
numerically stable updates and merge partial results before the shuffle, so
each group costs O(p^2) doubles of shuffle whatever its size. The centred
normal equations are then solved in a Spark expression (see
``loadshape.functions.solve``); the intercept follows from the means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.functions.solve import SINGULAR_TOLERANCE, solve_covariance_system


def ols_moment_columns(y: Column, xs: list[Column]) -> dict[str, Column]:
    """Aggregate expressions (by name) of the moments a least-squares fit needs.

    Rows where ``y`` or a feature is null are skipped by each aggregate.
    """
    p = len(xs)
    out = {"_n": F.count(y), "_my": F.avg(y)}
    out.update({f"_mx{i}": F.avg(xs[i]) for i in range(p)})
    out.update({f"_sx{i}": F.avg(xs[i] * xs[i]) for i in range(p)})
    out.update({f"_cy{i}": F.covar_pop(xs[i], y) for i in range(p)})
    out.update({f"_c{i}_{j}": F.covar_pop(xs[i], xs[j]) for i in range(p) for j in range(i, p)})
    return out


def ols_moments(y: Column, xs: list[Column]) -> list[Column]:
    """The moment aggregates of :func:`ols_moment_columns`, aliased for ``groupBy().agg``."""
    return [e.alias(n) for n, e in ols_moment_columns(y, xs).items()]


def ols_solve(df: DataFrame, p: int, coef_names: list[str], tol: float = SINGULAR_TOLERANCE) -> DataFrame:
    """Add the solved coefficients and ``_singular`` to a frame of moment columns."""
    matrix = [[F.col(f"_c{min(i, j)}_{max(i, j)}") for j in range(p)] for i in range(p)]
    rhs = [F.col(f"_cy{i}") for i in range(p)]
    scale = [F.col(f"_sx{i}") for i in range(p)]
    return solve_covariance_system(df, matrix, rhs, scale, coef_names, "_singular", tol)


def ols_intercept(coef_names: list[str]) -> Column:
    """Intercept from the solved coefficients and the means: mean(y) - sum(b_i * mean(x_i))."""
    return F.col("_my") - sum((F.col(c) * F.col(f"_mx{i}") for i, c in enumerate(coef_names)), F.lit(0.0))
