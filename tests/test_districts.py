import datetime as dt

from pinpulse.operators import districts as D

DAY0 = dt.date(2025, 3, 1)


def day(i):
    return DAY0 + dt.timedelta(days=i)


def counts_frame(spark, rows):
    return spark.createDataFrame(rows, "date date, state string, district string, total_updates bigint")


def test_burst_boundary(spark):
    for last, flagged in ((10, True), (9, False)):
        rows = [(day(i), "S", "X", 1) for i in range(6)] + [(day(6), "S", "X", last)]
        out = D.flag_bursts(D.burst_baseline(counts_frame(spark, rows))).collect()
        assert (len(out) == 1) is flagged
        if flagged:
            assert abs(out[0].update_spike - 3.043478) < 1e-6


def test_shared_district_name(spark):
    rows = [(day(i), "S1", "X", 1) for i in range(6)] + [(day(6), "S2", "X", 10)]
    by_name = D.flag_bursts(D.burst_baseline(counts_frame(spark, rows))).collect()
    by_pair = D.flag_bursts(D.burst_baseline(counts_frame(spark, rows), ("state", "district"))).collect()
    assert [(r.state, r.date) for r in by_name] == [("S2", day(6))]
    assert by_pair == []


def activity(spark, values):
    return spark.createDataFrame([("S", f"D{i}", v) for i, v in enumerate(values)], "state string, district string, update_count bigint")


def test_interpolated_cut_and_ties(spark):
    assert D.dark_zones(activity(spark, [1, 2, 10, 20]), 0.2).count() == 1
    assert D.dark_zones(activity(spark, [1, 1, 1, 5, 9]), 0.2).count() == 3


def test_gap_severity(spark):
    values = [10, 15, 20, 40] + [100] * 17
    inc = {r.update_count: r.severity for r in D.compliance_gaps(activity(spark, values), 0.15).collect()}
    assert inc == {10: "CRITICAL", 15: "CRITICAL", 20: "HIGH", 40: "MEDIUM"}
    strict = {r.update_count: r.severity for r in D.compliance_gaps(activity(spark, values), 0.15, inclusive=False).collect()}
    assert strict == {10: "CRITICAL", 15: "HIGH", 20: "HIGH"}


def test_volume_ignored_by_row_count(spark):
    rows = [(day(i), "S", "X", "1", i, 1 if i < 6 else 1000) for i in range(7)]
    clean = spark.createDataFrame(rows, "date date, state string, district string, pincode string, demo_age_5_17 bigint, demo_age_17_ bigint")
    assert D.flag_bursts(D.burst_baseline(D.district_day_counts(clean))).count() == 0
    assert D.flag_bursts(D.burst_baseline(D.district_day_counts(clean, ("demo_age_5_17", "demo_age_17_")))).count() == 1
