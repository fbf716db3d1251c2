import datetime as dt

from pyspark.sql import functions as F

from pinpulse.functions.parsing import normalize_name, parse_count, parse_day


def test_day_rule(spark):
    cases = {
        "02-03-2025": dt.date(2025, 3, 2),
        "2-3-2025": dt.date(2025, 3, 2),
        "29-02-2024": dt.date(2024, 2, 29),
        "31-02-2025": None,
        "2025-03-02": None,
        "02-03-2025 10:00": None,
        "02-03-25": None,
        " 02-03-2025": None,
        "02-03-2025 ": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_day("t").alias("d")).collect()}
    assert got == cases


def test_count_rule(spark):
    cases = {
        "11": 11, " 11": 11, "11 ": 11, "11.0": 11, "11.00": 11, "-3": -3, "0": 0,
        "1,204": None, "NA": None, "N/A": None, "null": None, "-": None, "": None,
        "11.5": None, "+4": None, "99999999999999999999": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["c"] for r in df.select("t", parse_count("t").alias("c")).collect()}
    assert got == cases


def test_header_names(spark):
    df = spark.createDataFrame([(" Date ",), ("PINCODE",), ("\tbio_age_17_",)], "t string")
    assert [r[0] for r in df.select(normalize_name(F.col("t"))).collect()] == ["date", "pincode", "bio_age_17_"]
