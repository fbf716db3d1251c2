import numpy as np
import pytest

from pinpulse.operators import quantiles as Q


def numpy_quantile(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("ties", [False, True])
def test_bracketed_matches_exact(spark, monkeypatch, ties):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 40, 5000) if ties else rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    monkeypatch.setattr(Q, "SMALL_INPUT_ROWS", 10)
    monkeypatch.setattr(Q, "BRACKET_VALUES", 400)
    got = Q.exact_percentiles(df, "v", [0.03, 0.5, 0.75, 0.97])
    want = [numpy_quantile(values, p) for p in (0.03, 0.5, 0.75, 0.97)]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_small_path_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,), (None,)], "v double")
    assert Q.exact_percentiles(df, "v", [0.2]) == [pytest.approx(1.6)]
    assert Q.exact_percentiles(df.where("v > 100"), "v", [0.5]) == [None]


@pytest.mark.parametrize("small, n", [(250_000, 110), (250_000, 5000), (10, 5000)])
def test_cut_of_a_table_keeps_its_rank_error(spark, monkeypatch, small, n):
    from pyspark.sql import functions as F

    monkeypatch.setattr(Q, "SMALL_INPUT_ROWS", small)
    df = spark.range(n).select((F.col("id") / F.lit(float(n))).alias("v"))
    cut = Q.table_cut(df, "v", 0.97, 0.0005)
    above = {r["v"] for r in df.where(F.col("v") > cut).collect()}
    values = [i / n for i in range(n)]
    assert {v for v in values if v > numpy_quantile(values, 0.971)} <= above
    assert above <= {v for v in values if v > numpy_quantile(values, 0.969)}


def test_published_tier_arithmetic(spark):
    """983,072 distinct scores give 29,493 flags split 7,373 / 7,373 / 14,747."""
    from pyspark.sql import functions as F

    from pinpulse.functions.rules import risk_level
    from pinpulse.operators.anomalies import label_anomalies

    n = 983_072
    scores = spark.range(n).select(((F.col("id") * 7919) % n / F.lit(float(n))).alias("anomaly_confidence"))
    (cut,) = Q.exact_percentiles(scores, "anomaly_confidence", [0.97], n=n)
    flagged = label_anomalies(scores, cut).where("anomaly_score = -1")
    m = flagged.count()
    assert m == 29_493
    high, critical = Q.exact_percentiles(flagged, "anomaly_confidence", [0.5, 0.75], n=m)
    tiers = flagged.groupBy(risk_level(F.col("anomaly_confidence"), F.lit(high), F.lit(critical)).alias("t")).count()
    assert {r.t: r["count"] for r in tiers.collect()} == {"CRITICAL": 7_373, "HIGH": 7_373, "MEDIUM": 14_747}
