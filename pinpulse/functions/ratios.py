"""Ratio builders that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column, zero: Column | None = None) -> Column:
    """num / den as a double; ``zero`` (null by default) when den is 0."""
    value = num.cast("double") / den.cast("double")
    if zero is None:
        return F.when(den != 0, value)
    return F.when(den != 0, value).otherwise(zero)


def plus_one_ratio(num: Column, den: Column, zero_as: float | None = 0.0) -> Column:
    """num / (den + 1), the smoothed ratio every detector uses.

    A zero denominator (den = -1, possible with negative counts) gives
    ``zero_as``: 0.0 for model features, None where the rule wants null.
    """
    d = den.cast("double") + F.lit(1.0)
    if zero_as is None:
        return safe_ratio(num, d)
    return safe_ratio(num, d, F.lit(float(zero_as)))
