import pytest
from pyspark.sql import functions as F

from pinpulse.functions.rules import fraud_type_base, fraud_type_extended

CASES = [
    (6, 0.05, 0.9, 0, 0, "Child ID Fraud", "Child ID Fraud"),
    (6, 0.8, 0.1, 0, 0, "Adult Fraud Ring", "Adult Fraud Ring"),
    (1, 0.8, 0.1, 0, 0, "Adult Fraud Ring", "Suspicious Pattern (Investigate)"),
    (6, 0.3, 0.3, 0.3, 1, "Mass Fake Enrolment", "Weekend Fraud Operation"),
    (1, 0.1, 0.1, 0.7, 0, "Unknown", "Infant ID Fraud (Birth Certificate Scam)"),
    (5, 0.7, 0.2, 0, 0, "Unknown", "Suspicious Pattern (Investigate)"),
    (11, 0.05, 0.9, 0, 0, "Child ID Fraud", "Mass Fake Enrolment (High Severity)"),
]


@pytest.mark.parametrize("case", CASES)
def test_fraud_types(spark, case):
    spike, adult, child, infant, weekend, base, extended = case
    df = spark.createDataFrame([(float(spike), adult, child, float(infant), weekend)], "s double, a double, c double, i double, w int")
    row = df.select(
        fraud_type_base(F.col("s"), F.col("a"), F.col("c")).alias("b"),
        fraud_type_extended(F.col("s"), F.col("a"), F.col("c"), F.col("i"), F.col("w")).alias("e"),
    ).first()
    assert (row.b, row.e) == (base, extended)


def test_gap_severity_at_seven_tenths_of_the_cut(spark):
    from pinpulse.functions.rules import gap_severity

    row = spark.range(1).select(
        gap_severity(F.lit(63), F.lit(1), F.lit(90.0)).alias("within"), gap_severity(F.lit(63), F.lit(1), F.lit(90.0), inclusive=False).alias("strict")
    ).first()
    assert (row["within"], row["strict"]) == ("HIGH", "MEDIUM")
