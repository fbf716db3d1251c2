"""Feed layouts and detector settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

FEEDS = ("enrolment", "demographic", "biometric")

# Raw feed table per feed, as loaded from the chunk files.
FEED_TABLES = {
    "enrolment": "enrolment_rows",
    "demographic": "demographic_rows",
    "biometric": "biometric_rows",
}
CHUNK_FILES_TABLE = "chunk_files"

# Columns every feed starts with, in header order.
PLACE_COLUMNS = ("date", "state", "district", "pincode")

# Count columns per feed, in header order.  The trailing underscores are part
# of the names as the offices deliver them.
FEED_MEASURES = {
    "enrolment": ("age_0_5", "age_5_17", "age_18_greater"),
    "demographic": ("demo_age_5_17", "demo_age_17_"),
    "biometric": ("bio_age_5_17", "bio_age_17_"),
}

# Key of a cleaned daily table: one row per postal code, day and place.
DAILY_KEY = ("date", "pincode", "state", "district")

# Model inputs of the two detector profiles.
BASE_FEATURES = (
    "total_enrolment",
    "rolling_avg_7d",
    "rolling_avg_30d",
    "spike_ratio",
    "adult_ratio",
    "child_spike",
    "deviation_7d",
    "deviation_30d",
)
EXTENDED_FEATURES = (
    "total_enrolment",
    "rolling_avg_7d",
    "rolling_avg_30d",
    "spike_ratio",
    "adult_ratio",
    "child_spike",
    "deviation_7d",
    "is_weekend",
    "infant_ratio",
    "velocity",
)

RISK_LEVELS = ("CRITICAL", "HIGH", "MEDIUM")


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings of one detector profile.

    ``max_samples`` is either a row count (an int, capped at the table size)
    or a fraction of all rows (a float below 1).
    """

    features: tuple[str, ...]
    trees: int
    max_samples: int | float
    contamination: float = 0.03
    seed: int = 42
    scaled: bool = False


BASE_FOREST = ForestSettings(features=BASE_FEATURES, trees=100, max_samples=256)
EXTENDED_FOREST = ForestSettings(
    features=EXTENDED_FEATURES, trees=150, max_samples=0.8, scaled=True
)

# Rule constants.
BURST_FACTOR = 3.0          # a district-day is a burst above this many baselines
BASELINE_ROWS = 7           # short baseline: the row and up to six before it
LONG_BASELINE_ROWS = 30     # long baseline: the row and up to 29 before it
DARK_ZONE_QUANTILE = 0.20   # least active fifth of districts
GAP_QUANTILE = 0.15         # bottom 15% of districts by biometric rows
CASE_COST_RUPEES = 30000    # exposure per critical or high case
CRORE = 10_000_000
