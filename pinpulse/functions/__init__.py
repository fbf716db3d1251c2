"""Column builders: parsing of raw cells, safe ratios and rule labels."""

from pinpulse.functions.parsing import parse_count, parse_day, normalize_name
from pinpulse.functions.ratios import safe_ratio, plus_one_ratio
from pinpulse.functions.rules import (
    fraud_type_base,
    fraud_type_extended,
    gap_severity,
    risk_level,
)

__all__ = [
    "parse_count",
    "parse_day",
    "normalize_name",
    "safe_ratio",
    "plus_one_ratio",
    "fraud_type_base",
    "fraud_type_extended",
    "gap_severity",
    "risk_level",
]
