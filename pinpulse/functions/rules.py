"""Rule labels of the detectors, as native CASE expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def risk_level(confidence: Column, cut_high: Column, cut_critical: Column) -> Column:
    """'CRITICAL' above the critical cut, 'HIGH' above the high cut, else 'MEDIUM'."""
    return (
        F.when(confidence > cut_critical, F.lit("CRITICAL"))
        .when(confidence > cut_high, F.lit("HIGH"))
        .otherwise(F.lit("MEDIUM"))
    )


def fraud_type_base(
    spike_ratio: Column,
    adult_ratio: Column,
    child_spike: Column,
    mass_spike: float = 5.0,
    adult_share: float = 0.7,
    child_share: float = 0.8,
) -> Column:
    """Type of a flagged day under the base profile; the first match wins."""
    return (
        F.when(child_spike > F.lit(child_share), F.lit("Child ID Fraud"))
        .when(adult_ratio > F.lit(adult_share), F.lit("Adult Fraud Ring"))
        .when(spike_ratio > F.lit(mass_spike), F.lit("Mass Fake Enrolment"))
        .otherwise(F.lit("Unknown"))
    )


def fraud_type_extended(
    spike_ratio: Column,
    adult_ratio: Column,
    child_spike: Column,
    infant_ratio: Column,
    is_weekend: Column,
    severe_spike: float = 10.0,
    mass_spike: float = 5.0,
    adult_share: float = 0.7,
    child_share: float = 0.6,
    infant_share: float = 0.5,
    weekend_spike: float = 3.0,
) -> Column:
    """Type of a flagged day under the extended profile; the first match wins.

    With non-negative counts a day is part of its own short baseline, so its
    spike ratio stays below 7 and the severe rule only fires on hand-made
    inputs; its threshold is a parameter.
    """
    return (
        F.when(spike_ratio > F.lit(severe_spike), F.lit("Mass Fake Enrolment (High Severity)"))
        .when(
            (spike_ratio > F.lit(mass_spike)) & (adult_ratio > F.lit(adult_share)),
            F.lit("Adult Fraud Ring"),
        )
        .when(child_spike > F.lit(child_share), F.lit("Child ID Fraud"))
        .when(infant_ratio > F.lit(infant_share), F.lit("Infant ID Fraud (Birth Certificate Scam)"))
        .when(
            (is_weekend == 1) & (spike_ratio > F.lit(weekend_spike)),
            F.lit("Weekend Fraud Operation"),
        )
        .otherwise(F.lit("Suspicious Pattern (Investigate)"))
    )


def gap_severity(
    count: Column, minimum: Column, threshold: Column, inclusive: bool = True
) -> Column:
    """Severity of a compliance gap, compared as real numbers.

    'CRITICAL' when the count is within 1.5 times the smallest district count,
    'HIGH' within 0.7 times the cut, else 'MEDIUM'.  ``inclusive=False`` uses
    strict comparisons.
    """
    # Whole factors on both sides: 0.7 has no exact binary form.
    c = count.cast("double")
    crit = (c * 2, minimum.cast("double") * 3)
    high = (c * 10, threshold.cast("double") * 7)
    within = (lambda pair: pair[0] <= pair[1]) if inclusive else (lambda pair: pair[0] < pair[1])
    return F.when(within(crit), F.lit("CRITICAL")).when(within(high), F.lit("HIGH")).otherwise(F.lit("MEDIUM"))
