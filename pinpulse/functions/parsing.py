"""Parsing of raw text cells into typed values, on Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day is valid only as D-M-YYYY: one or two digit day and month, four digit
# year, nothing else (no spaces, no time, no ISO order).
DAY_TEXT = r"^\d{1,2}-\d{1,2}-\d{4}$"
DAY_FORMAT = "d-M-yyyy"

# A count cell, once trimmed: an optional minus sign, digits and an optional
# all-zero fraction such as "11.0".
COUNT_TEXT = r"^(-?\d+)(\.0+)?$"


def parse_day(text: Column | str) -> Column:
    """Parse a raw day cell; anything but a real calendar day gives null.

    The pattern guard rejects two-digit years, padding and times, and the
    strict parser rejects impossible days such as 31-02-2025.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DAY_TEXT), F.try_to_date(c, DAY_FORMAT))


def parse_count(text: Column | str) -> Column:
    """Parse a raw count cell into a BIGINT; other text or null gives null."""
    c = F.col(text) if isinstance(text, str) else text
    t = F.trim(c)
    return F.when(
        t.rlike(COUNT_TEXT), F.regexp_extract(t, COUNT_TEXT, 1).try_cast("bigint")
    )


def normalize_name(text: Column | str) -> Column:
    """Header name as compared across chunk files: trimmed and lower case."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
