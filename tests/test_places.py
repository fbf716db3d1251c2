"""Place names, gaps and alerts over time.  All lines are made up for the tests."""

import datetime as dt

from builders import T0, line, registry, write_registry

from pinpulse.plans import places


def test_spellings_share_the_most_used_name(spark, scratch_dir):
    spellings = [("Goa", "North Goa", 3), ("GOA", "N.  Goa", 1), (" goa", "north goa District", 1), ("Goa", "District", 1), ("Bihar", "North Goa", 1)]
    rows = [line("e.csv", "01-03-2025", s, d, None, "1", "1", "1") for s, d, n in spellings for _ in range(n)]
    folder = write_registry(registry(spark, {"enrolment": rows}), scratch_dir)
    got = {(r.state, r.district): (r.standard_state, r.standard_district, r.lines) for r in places.standard_place_names(spark, folder).collect()}
    assert got == {
        ("Goa", "North Goa"): ("Goa", "North Goa", 3),
        ("GOA", "N.  Goa"): ("Goa", "North Goa", 1),
        (" goa", "north goa District"): ("Goa", "North Goa", 1),
        ("Goa", "District"): ("Goa", "District", 1),
        ("Bihar", "North Goa"): ("Bihar", "North Goa", 1),
    }


def test_share_of_placeholder_codes(spark, scratch_dir):
    rows = [line("d.csv", "01-03-2025", "S", d, "999999", "1", "1") for d in ("A", "B", "C", "c")]
    rows += [line("d.csv", "02-03-2025", "S", "A", code, "1", "1") for code in ("100001", "100001", None)]
    folder = write_registry(registry(spark, {"demographic": rows}), scratch_dir)
    got = {r.district: (r.lines, r.shared_lines, r.share) for r in places.placeholder_share_by_month(spark, folder).collect()}
    assert got == {"A": (4, 1, 0.25), "B": (1, 1, 1.0), "C": (2, 2, 1.0)}
    assert {r.shared_lines for r in places.placeholder_share_by_month(spark, folder, min_districts=4).collect()} == {0}


def test_gaps_persist_and_recover(spark, scratch_dir):
    counts = {"A": (1, 0, 9), "B": (5, 5, 5), "C": (9, 9, 1)}
    rows = [
        line("b.csv", f"01-0{month}-2025", "S", d, "1", "1", "1")
        for d, per_month in counts.items() for month, n in enumerate(per_month, 3) for _ in range(n)
    ]
    folder = write_registry(registry(spark, {"biometric": rows}), scratch_dir)
    got = {(r.district, r.month.month): (r.update_count, r.status, r.gap_months) for r in places.district_gap_trend(spark, folder).collect()}
    assert [got["A", m] for m in (3, 4, 5)] == [(1, "new", 1), (0, "persisting", 2), (9, "recovered", 0)]
    assert [got["C", m] for m in (3, 4, 5)] == [(9, "none", 0), (9, "none", 0), (1, "new", 1)]
    assert {got["B", m][1] for m in (3, 4, 5)} == {"none"}


def test_alerts_added_and_withdrawn(spark, scratch_dir):
    first = [line("one.csv", "01-03-2025", "S", d, "1", "1", "1") for d in ("A", "B", "B")]
    later = [line("two.csv", "01-03-2025", "S", "A", "1", "1", "1")] * 5
    folder = write_registry(registry(spark, {"biometric": first + later}), scratch_dir)
    times = {"current": T0 + dt.timedelta(hours=5), "previous": T0}
    got = {tuple(r) for r in places.alert_changes(spark, folder, **times).collect()}
    assert got == {("biometric_compliance_gaps", "S", "A", 0, 1), ("biometric_compliance_gaps", "S", "B", 1, 0)}
    assert places.alert_changes(spark, folder, current=T0, previous=T0).count() == 0
