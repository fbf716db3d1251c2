"""Laws the reports keep on real-shaped data (the smallest test tables)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pinpulse.plans import audits, detectors, reports


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(folder):
        pytest.skip("sf0.001 is absent")
    return folder


def expected_flags(n):
    return n - 1 - math.floor(0.97 * (n - 1)) if n > 1 else 0


def test_counts_and_tiers(spark, small):
    rc = reports.risk_counts(spark, small).first()
    assert rc.rows_flagged == expected_flags(rc.rows_analysed)
    assert rc.critical + rc.high + rc.medium == rc.rows_flagged
    m = rc.rows_flagged
    assert rc.critical == m - 1 - math.floor(0.75 * (m - 1))
    assert rc.critical + rc.high == m - 1 - math.floor(0.5 * (m - 1))
    dist = reports.risk_tier_distribution(spark, small).collect()
    assert sum(r.events for r in dist) == m
    assert sum(r.share for r in dist) == pytest.approx(1.0)
    prof = reports.confidence_profile(spark, small).first()
    assert 0 < prof.min_confidence <= prof.cut_high <= prof.cut_critical <= prof.max_confidence <= 1


def test_flagged_views_agree(spark, small):
    flagged = detectors.ghost_villages(spark, small)
    m = flagged.count()
    scores = detectors.anomaly_scores(spark, small)
    assert scores.where(F.col("anomaly_score") == -1).count() == m
    hot = reports.anomaly_hotspots(spark, small).collect()
    assert sum(r.events for r in hot) == m
    for grain in ("day", "week", "month"):
        assert reports.anomaly_trend(spark, small, grain=grain).agg(F.sum("events")).first()[0] == m
    grades = reports.location_risk_grades(spark, small)
    assert grades.where((F.col("flagged_days") == 0) != (F.col("grade") == "Low")).count() == 0
    top = reports.top_threats(spark, small, k=5).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.anomaly_confidence >= b.anomaly_confidence for a, b in zip(top, top[1:]))
    crit = reports.top_threats(spark, small, k=1000, level="CRITICAL").collect()
    assert all(r.risk_level == "CRITICAL" for r in crit)
    cases = reports.priority_cases(spark, small)
    assert cases.where(~F.col("risk_level").isin("CRITICAL", "HIGH")).count() == 0
    exp = reports.exposure_estimate(spark, small).first()
    assert exp.cases == cases.count() and exp.exposure == exp.cases * 30000
    conc = reports.state_concentration_audit(spark, small).collect()
    assert sum(r.share for r in conc) == pytest.approx(1.0 if conc else 0.0)
    spike = reports.spike_audit(spark, small).first()
    assert spike.max_spike is None or spike.max_spike < 7


def test_priority_filters_and_export(spark, small, scratch_dir):
    cases = reports.priority_cases(spark, small).collect()
    if not cases:
        pytest.skip("no priority cases")
    state = cases[0].state
    day = cases[0].date
    sub = reports.priority_cases(spark, small, states=[state], date_from=day, date_to=day, out_dir=f"{scratch_dir}/cases")
    got = sub.collect()
    assert got and all(r.state == state and r.date == day for r in got)
    assert spark.read.option("header", True).csv(f"{scratch_dir}/cases").count() == len(got)


def test_summaries(spark, small):
    s = reports.risk_summary(spark, small).first()
    assert s.total_ghost_villages == detectors.ghost_villages(spark, small).count()
    assert s.syndicate_locations == detectors.correction_syndicates(spark, small).count()
    assert s.digital_dark_zones == detectors.digital_dark_zones(spark, small).count()
    h = reports.headline_totals(spark, small).first()
    records = sum(detectors._clean(spark, small, f).count() for f in ("enrolment", "demographic", "biometric"))
    assert h.records_analysed == records
    b = reports.baseline_comparison(spark, small).collect()
    assert sum(r.rows for r in b) == reports.risk_counts(spark, small).first().rows_analysed
    u = {r.detector: r for r in reports.dataset_usage(spark, small).collect()}
    assert u["ghost_villages"].usage == 1.0
    r = audits.retention_report(spark, small).collect()
    for row in r:
        assert row.removed == row.bad_dates + row.null_keys + row.merged


def test_reproducible_and_approximations(spark, small):
    audit = detectors.reproducibility_audit(spark, small).first()
    assert (audit.rows_only_in_first, audit.rows_only_in_second) == (0, 0)
    exact = detectors.anomaly_scores(spark, small).where(F.col("anomaly_score") == -1).count()
    approx = detectors.anomaly_cut_approx(spark, small).where(F.col("anomaly_score") == -1).count()
    n = detectors.anomaly_scores(spark, small).count()
    assert abs(exact - approx) <= max(1, 0.001 * n) + 1
    cov = {r.feed: r for r in audits.coverage_audit(spark, small).collect()}
    for r in audits.coverage_audit_approx(spark, small).collect():
        for c in ("distinct_days", "distinct_states", "distinct_districts"):
            assert abs(getattr(r, c) - getattr(cov[r.feed], c)) <= 0.02 * getattr(cov[r.feed], c)
