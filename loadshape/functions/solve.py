"""Solving one small symmetric linear system per row of a DataFrame.

Each group's system ``A @ coef = b`` is held in ordinary columns and reduced
by Gauss-Jordan elimination, one projection per pivot. Every step is plain
arithmetic, so Spark compiles it into the surrounding whole-stage code; the
projections are not merged into one giant expression because each step's
entries are read several times by the next.

``A`` is a covariance matrix (symmetric, positive semi-definite), so no row
exchanges are needed. Before dividing by the k-th pivot, the pivot (the
variance of column k left after removing the earlier columns) is compared
with ``tol`` times the column's raw mean square; a pivot at or below that
means the column depends linearly on the intercept or on earlier columns,
and the system is reported singular.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SINGULAR_TOLERANCE = 1e-12


def solve_covariance_system(
    df: DataFrame,
    matrix: list[list[Column]],
    rhs: list[Column],
    scale: list[Column],
    coef_names: list[str],
    singular_name: str = "singular",
    tol: float = SINGULAR_TOLERANCE,
) -> DataFrame:
    """Add one column per coefficient and a ``singular`` flag solving ``matrix @ coef = rhs``.

    ``matrix`` is p x p, ``rhs`` and ``scale`` hold p expressions over ``df``'s
    columns; ``scale[k]`` is the mean square of feature k, the yardstick of the
    singularity test. Coefficients of a singular system are meaningless and
    should be masked by the caller.
    """
    p = len(rhs)
    keep = [F.col(c) for c in df.columns]

    def g(i: int, j: int) -> str:
        return f"_g{i}_{j}"

    start = {g(i, j): (matrix[i][j] if j < p else rhs[i]) for i in range(p) for j in range(p + 1)}
    start.update({f"_scale{k}": scale[k] for k in range(p)})
    start["_singular"] = F.lit(False)
    cur = df.select(*keep, *[e.alias(n) for n, e in start.items()])
    live = {(i, j) for i in range(p) for j in range(p + 1)}
    for k in range(p):
        pivot = F.col(g(k, k))
        singular = F.col("_singular") | pivot.isNull() | (pivot <= F.lit(tol) * F.col(f"_scale{k}"))
        inverse = F.lit(1.0) / F.when(singular, F.lit(1.0)).otherwise(pivot)
        cur = cur.withColumns({"_singular": singular, "_inv": inverse})
        nxt = {}
        for i in range(p):
            for j in range(k + 1, p + 1):
                if i == k:
                    nxt[g(i, j)] = F.col(g(k, j)) * F.col("_inv")
                else:
                    nxt[g(i, j)] = F.col(g(i, j)) - F.col(g(i, k)) * F.col(g(k, j)) * F.col("_inv")
        live = set((i, j) for i in range(p) for j in range(k + 1, p + 1))
        carry = [F.col(c) for c in df.columns] + [F.col(f"_scale{m}") for m in range(k + 1, p)]
        cur = cur.select(*carry, *[e.alias(n) for n, e in nxt.items()], F.col("_singular"))
    assert live == {(i, p) for i in range(p)}
    # The flag folds in a term on the partition id, which is never true but
    # is non-deterministic: it keeps the optimizer from pushing later filters
    # back through the elimination steps, which would inline every step into
    # the filter and grow it exponentially.
    barrier = F.spark_partition_id() < F.lit(0)
    return cur.select(
        *keep,
        *[F.col(g(i, p)).alias(coef_names[i]) for i in range(p)],
        (F.col("_singular") | barrier).alias(singular_name),
    )
