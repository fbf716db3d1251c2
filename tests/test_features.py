import datetime as dt

import pytest

from pinpulse.operators.features import enrolment_features, enrolment_features_extended, standardize

SCHEMA = "date date, pincode string, state string, district string, total_enrolment bigint, age_0_5 bigint, age_5_17 bigint, age_18_greater bigint"


def test_row_frames(spark):
    days = [0, 1, 3, 4, 9, 10, 20, 40]
    totals = [1, 1, 1, 1, 1, 1, 100, 2]
    rows = [(dt.date(2025, 3, 1) + dt.timedelta(days=d), "1", "S", "X", t, t, 0, 0) for d, t in zip(days, totals)]
    df = spark.createDataFrame(rows, SCHEMA).orderBy("total_enrolment")
    base = {r.total_enrolment: r for r in enrolment_features(df).collect() if r.total_enrolment in (100, 2)}
    assert base[100].rolling_avg_7d == pytest.approx(15.142857, abs=1e-6)
    assert base[100].spike_ratio == pytest.approx(6.194690, abs=1e-6)
    assert base[2].rolling_avg_7d == pytest.approx(15.285714, abs=1e-6)
    assert base[2].rolling_avg_30d == pytest.approx(13.5)
    ext = {r.total_enrolment: r for r in enrolment_features_extended(df).collect()}
    assert ext[2].velocity == -98


def test_same_day_places_order(spark):
    rows = [
        (dt.date(2025, 3, 1), "1", "S", "B", 30, 0, 0, 30),
        (dt.date(2025, 3, 1), "1", "S", "A", 10, 0, 0, 10),
    ]
    for order in (rows, rows[::-1]):
        got = {r.district: r.rolling_avg_7d for r in enrolment_features(spark.createDataFrame(order, SCHEMA)).collect()}
        assert got == {"A": 10.0, "B": 20.0}


def test_weekday_and_zero_denominators(spark):
    rows = [(dt.date(2025, 3, 2), "1", "S", "A", -1, -1, 0, 0), (dt.date(2025, 3, 3), "1", "S", "A", 3, 1, 1, 1)]
    got = {r.date: r for r in enrolment_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    sunday = got[dt.date(2025, 3, 2)]
    assert (sunday.day_of_week, sunday.is_weekend) == (6, 1)
    assert sunday.adult_ratio == 0.0 and sunday.spike_ratio == 0.0
    assert got[dt.date(2025, 3, 3)].day_of_week == 0


def test_standardize(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = standardize(df, ["a", "b"], keep=()).collect()
    assert [round(r.a, 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r.b for r in rows] == [0.0, 0.0, 0.0]


def test_block_split_windows_match_plain_windows(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from pinpulse.operators.features import trailing_frames

    rnd = random.Random(4)
    rows = []
    for code, n in (("hot", 700), ("mid", 45), ("one", 1)):
        for i in range(n):
            rows.append((dt.date(2025, 3, 1) + dt.timedelta(days=i // 9), code, "S", f"D{i % 9}", rnd.randint(-3, 50), 0, 0, 0))
    df = spark.createDataFrame(rows, SCHEMA)
    got = trailing_frames(df, ["pincode"], ["date", "state", "district"], "total_enrolment", {"a7": 7, "a30": 30}, "prev", block_rows=31)
    w = Window.partitionBy("pincode").orderBy("date", "state", "district")
    want = df.select(
        "*",
        F.avg(F.col("total_enrolment").cast("double")).over(w.rowsBetween(-6, 0)).alias("a7"),
        F.avg(F.col("total_enrolment").cast("double")).over(w.rowsBetween(-29, 0)).alias("a30"),
        F.lag("total_enrolment").over(w).alias("prev"),
    )
    cols = want.columns
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in want.collect())
    assert len(a) == len(b) == 746
    for x, y in zip(a, b):
        assert x[:8] == y[:8] and x[10] == y[10]
        assert x[8] == pytest.approx(y[8]) and x[9] == pytest.approx(y[9])
