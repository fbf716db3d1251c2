"""Shared codes and resent files on built inputs (all rows are made up)."""

from builders import line, registry, write_registry
from pinpulse.plans.quality import resent_files, shared_postal_codes


def test_resent_and_shared(spark, scratch_dir):
    base = [
        line("a.csv", "01-03-2025", "S", "X", "999999", "1", "2", "3"),
        line("a.csv", "01-03-2025", "S", "Y", "999999", "1", "2", "3"),
        line("a.csv", "01-03-2025", "S", "Y", "100001", "1", "2", "3"),
        line("a.csv", "01-03-2025", "S", "Y", "100001", "1", "2", "3"),
    ]
    resend = [("a_resend.csv", *r[1:]) for r in base[::-1]]
    resend[0] = ("a_resend.csv", "1-3-2025", "S ", "x", "999999.0", "1.0", " 2", "3", None)
    other = [
        line("b.csv", "01-03-2025", "S", "Y", "100001", "1", "2", "3"),
        line("b.csv", "02-03-2025", "S", "Y", "100001", "1", "2", "3"),
        line("b.csv", "03-03-2025", "S", "Y", "100001", "1", "2", "3"),
    ]
    folder = write_registry(registry(spark, {"enrolment": base + resend + other}), scratch_dir)
    got = [tuple(r) for r in resent_files(spark, folder).collect()]
    assert got == [("enrolment", "a_resend.csv", "a.csv", 4, 4, 0)]
    codes = {(r.feed, r.pincode): r for r in shared_postal_codes(spark, folder).collect()}
    assert set(codes) == {("enrolment", "999999")}
    assert codes[("enrolment", "999999")].districts == 2


def test_resent_files_reads_each_feed_once(spark, scratch_dir):
    rows = {"enrolment": [line("a.csv", "01-03-2025", "S", "X", "100001", "1", "2", "3")]}
    rows |= {f: [line(f"{f}.csv", "01-03-2025", "S", "X", "100001", "1", "2")] for f in ("demographic", "biometric")}
    found = resent_files(spark, write_registry(registry(spark, rows), scratch_dir))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("overflow#") == 3
