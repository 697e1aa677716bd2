"""Upper-tail capping at a quantile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_cap(df: DataFrame, column: str = "best", q: float = 0.99, exact: bool = True,
            accuracy: int = 10_000) -> DataFrame:
    """A one-row DataFrame holding ``cap``, the ``q`` quantile of ``column``.

    ``exact`` uses Spark's ``percentile``: linear interpolation at position
    ``q * (n - 1)`` of the sorted values.  Its state is a count per distinct
    value, partially aggregated on every partition, so memory follows the
    number of distinct values (small for death counts), not the row count.
    Otherwise ``percentile_approx`` gives an actual value within rank error
    ``n / accuracy`` in bounded memory.
    """
    if exact:
        agg = F.percentile(F.col(column), F.lit(q))
    else:
        agg = F.percentile_approx(F.col(column), F.lit(q), F.lit(accuracy))
    return df.agg(agg.cast("double").alias("cap"))


def winsorize(df: DataFrame, column: str = "best", out: str = "best_w", q: float = 0.99,
              exact: bool = True, cap: DataFrame | None = None) -> DataFrame:
    """Add ``out = least(column, cap)`` and ``cap``; only the upper tail is capped.

    The cap is a one-row table joined to every row, so the plan stays lazy and
    the broadcast side is exactly one row.  Pass ``cap`` to apply a cap fitted
    on other rows (for example the train months only).
    """
    if cap is None:
        cap = fit_cap(df, column, q, exact)
    return (
        df.crossJoin(F.broadcast(cap))
        .withColumn(out, F.least(F.col(column), F.col("cap")))
    )
