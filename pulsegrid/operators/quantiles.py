"""Exact and approximate quantiles inside one grouped aggregation.

Exact quantiles use Spark's ``percentile`` (linear interpolation over the
sorted values, ``h = q (n - 1)``), evaluated with partial aggregation. Its
interpolation differs from the textbook ``x[lo] + f (x[hi] - x[lo])`` only
when an interpolated end point is infinite, where IEEE arithmetic gives NaN;
:func:`exact_quantile_columns` restores that case from the counts of
infinities in the group.

The exact form keeps each group's distinct values in one task; for very hot
groups the approximate form bounds memory by its accuracy instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.95)
INF = float("inf")


def quantile_aggs(value: str, approximate: bool = False, relative_error: float = 0.01) -> list[Column]:
    """Aggregate expressions producing the helper columns for both quantiles."""
    v = F.col(value)
    if approximate:
        # Rank error of percentile_approx is at most n / accuracy.
        accuracy = max(int(round(4.0 / relative_error)), 100)
        return [F.percentile_approx(v, list(QUANTILES), accuracy).alias("_q")]
    return [
        F.percentile(v, list(QUANTILES)).alias("_q"),
        F.count(F.when(v == -INF, 1)).alias("_neg_inf"),
        F.count(F.when(v == INF, 1)).alias("_pos_inf"),
    ]


def exact_quantile_columns(n: Column, approximate: bool = False) -> list[Column]:
    """``p50`` and ``p95`` from the helper columns of :func:`quantile_aggs`."""
    out = []
    for i, (q, name) in enumerate(zip(QUANTILES, ("p50", "p95"))):
        p = F.col("_q")[i]
        if not approximate:
            h = F.lit(q) * (n - 1)
            lo, hi = F.floor(h), F.ceil(h)
            lo_infinite = (lo < F.col("_neg_inf")) | (lo >= n - F.col("_pos_inf"))
            p = F.when((lo != hi) & lo_infinite, F.lit(float("nan"))).otherwise(p)
        out.append(p.alias(name))
    return out


HELPER_COLUMNS = ["_q", "_neg_inf", "_pos_inf"]
