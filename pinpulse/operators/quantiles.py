"""Exact and approximate percentiles, interpolated at position p * (n - 1).

Two shapes are offered:

* ``percentile_cut`` returns a lazy scalar-subquery Column.  It uses Spark's
  exact ``percentile`` aggregate, which keeps one map of distinct values in a
  single buffer, so it is meant for inputs whose size is bounded by the place
  domain (one row per district), not by the data volume.
* ``exact_percentiles`` returns Python floats for inputs of any size.  It
  brackets each target rank with ``percentile_approx``, counts the rows below
  the bracket, and resolves the two neighbouring values from a histogram of
  the bracket alone, so no task or driver ever holds more than the bracket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inputs up to this many rows use Spark's exact percentile aggregate directly
# (its single buffer then holds at most this many distinct values).
SMALL_INPUT_ROWS = 250_000
# Largest number of distinct values a bracket may hold before it is narrowed.
BRACKET_VALUES = 50_000


def percentile_cut(df: DataFrame, column: str, p: float) -> Column:
    """Exact interpolated percentile of a bounded table, as a scalar subquery."""
    return df.agg(F.percentile(F.col(column), F.lit(p))).scalar()


def min_cut(df: DataFrame, column: str) -> Column:
    """Smallest value of a column, as a scalar subquery."""
    return df.agg(F.min(F.col(column))).scalar()


def approx_cut(df: DataFrame, column: str, p: float, rank_error: float) -> Column:
    """Approximate percentile whose rank error is at most ``rank_error * n``."""
    accuracy = max(100, int(math.ceil(1.0 / rank_error)) * 2)
    return df.agg(
        F.percentile_approx(F.col(column).cast("double"), F.lit(p), F.lit(accuracy))
    ).scalar()


def table_cut(df: DataFrame, column: str, p: float, rank_error: float) -> Column:
    """Percentile of a materialised table whose rank error is at most ``rank_error * n``.

    An approximate percentile is always one of the values, which is up to one rank
    off.  In a small table that is more than the error allowed, so its cut is exact.
    """
    if df.limit(SMALL_INPUT_ROWS + 1).count() <= SMALL_INPUT_ROWS:
        return percentile_cut(df, column, p)
    return approx_cut(df, column, p, rank_error)


def _interpolate(lo: float, hi: float, frac: float) -> float:
    if frac == 0.0 or lo == hi:
        return float(lo)
    return float(lo) + (float(hi) - float(lo)) * frac


def exact_percentiles(
    df: DataFrame, column: str, ps: Sequence[float], n: int | None = None
) -> list[float | None]:
    """Exact interpolated percentiles of a numeric column, as Python floats.

    Nulls are ignored; an empty input gives None for every p.
    """
    c = F.col(column).cast("double")
    values = df.select(c.alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = values.count()
    if n == 0:
        return [None for _ in ps]
    if n <= SMALL_INPUT_ROWS:
        row = values.agg(F.percentile("v", F.array(*[F.lit(float(p)) for p in ps]))).first()
        return [float(x) for x in row[0]]
    return [_bracketed_percentile(values, n, p) for p in ps]


def _bracketed_percentile(values: DataFrame, n: int, p: float) -> float:
    pos = p * (n - 1)
    k = int(math.floor(pos))
    frac = pos - k
    last = min(k + 1, n - 1)
    width = min(0.5, max(5e-4, BRACKET_VALUES / (4.0 * n)))
    while True:
        accuracy = int(math.ceil(8.0 / width))
        lo_p, hi_p = max(0.0, p - width), min(1.0, p + width)
        lo, hi = values.agg(
            F.percentile_approx("v", F.array(F.lit(lo_p), F.lit(hi_p)), F.lit(accuracy))
        ).first()[0]
        if lo_p == 0.0:
            lo = float("-inf")
        if hi_p == 1.0:
            hi = float("inf")
        inside = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
        below, within = values.agg(
            F.count_if(F.col("v") < F.lit(lo)), F.count_if(inside)
        ).first()
        covers = below <= k and below + within >= last + 1
        if covers:
            hist = (
                values.where(inside)
                .groupBy("v")
                .count()
                .orderBy("v")
                .limit(BRACKET_VALUES + 1)
                .collect()
            )
            if len(hist) <= BRACKET_VALUES:
                return _interpolate(*_ranked_pair(hist, below, k, last), frac)
            width /= 4.0
            continue
        if width >= 0.5:
            raise RuntimeError("percentile bracket failed to cover the target rank")
        width = min(0.5, width * 4.0)


def _ranked_pair(hist, below: int, k: int, last: int) -> tuple[float, float]:
    """Values at 0-based ranks k and last from a sorted (value, count) histogram."""
    seen = below
    at_k = at_last = None
    for value, count in hist:
        nxt = seen + count
        if at_k is None and k < nxt:
            at_k = value
        if last < nxt:
            at_last = value
            break
        seen = nxt
    return at_k, at_last
