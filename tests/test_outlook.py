"""Integrity scores and surge forecasts.  All lines and counts are made up for the tests."""

import datetime as dt

import pytest
from builders import line, registry, write_registry

from pinpulse.plans import outlook


def test_integrity_score_by_hand(spark, scratch_dir):
    # District A: six empty days and then 100, a ratio of 100 / (100 / 7 + 1) = 6.5.
    enrolment = [line("e.csv", f"0{day}-03-2025", "S", "A", "1", "0", "0", "100" if day == 7 else "0") for day in range(1, 8)]
    demographic = [line("d.csv", "01-03-2025", "S", d, code, "1", "1") for d, code in (("A", "1"), ("A", "2"), ("a", "2"), ("B", "3"))]
    biometric = [line("b.csv", "01-03-2025", "S", d, None, "1", "1") for d in ("A", "a District", "A", "B", None)]
    inp = registry(spark, {"enrolment": enrolment, "demographic": demographic, "biometric": biometric})
    got = {r.district: r for r in outlook.district_integrity_score(spark, write_registry(inp, scratch_dir)).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].surge_share == pytest.approx(1 / 7) and got["B"].surge_share == 0
    assert (got["A"].correction_rows, got["A"].biometric_rows) == (2, 3)
    assert (got["B"].correction_rows, got["B"].biometric_rows) == (1, 1)
    # A is riskier by surges alone, B by both row counts.
    assert (got["A"].integrity_score, got["B"].integrity_score) == (75.0, 50.0)


def month(number):
    return dt.date(2025, number, 1)


def forecast(spark, rows):
    counts = spark.createDataFrame(rows, "state string, district string, month date, surges long")
    return {(r.district, r.month): (r.expected_surges, r.actual_surges) for r in outlook.forecast_surges(counts).collect()}


def test_forecast_uses_earlier_months_only(spark):
    rows = [("S", "A", month(m), 3) for m in (1, 2, 3, 5)] + [("S", "B", month(m), 1) for m in (1, 2, 3)]
    got = forecast(spark, rows)
    # April has no rows and is no month of the feed; June follows the last one.
    assert got == {
        ("A", month(5)): (3.0, 3),
        ("B", month(5)): (1.0, 0),
        ("A", month(6)): (pytest.approx(3 * 12 / 15), None),
        ("B", month(6)): (pytest.approx(3 * 3 / 15), None),
    }
    changed = forecast(spark, [(s, d, m, 90 if m == month(5) else n) for s, d, m, n in rows])
    assert changed["B", month(5)][0] == got["B", month(5)][0]


def test_forecast_needs_three_months(spark):
    assert forecast(spark, []) == {}
    assert forecast(spark, [("S", "A", month(m), 3) for m in (1, 2)]) == {}
    assert forecast(spark, [("S", "A", month(m), 0) for m in (1, 2, 12)]) == {("A", dt.date(2026, 1, 1)): (0.0, None)}
