"""Districts at a glance: one integrity score over all feeds, and next month's surges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinpulse.config import BURST_FACTOR, DAILY_KEY, FEED_MEASURES
from pinpulse.operators import cleaning as C
from pinpulse.operators import features as FT
from pinpulse.plans import detectors as PD
from pinpulse.plans.places import PLACE, place_names, renamed
from pinpulse.session import durable
from pinpulse.sources.feeds import RegistryInput, read_registry

#: Spike ratio above which an enrolment day counts against its district.
STRONG_SURGE = 5.0
#: Spike ratio above which an enrolment day is a surge to forecast.
SURGE = 3.0
#: Earlier months that a forecast needs, and the most that it looks back on.
LEAST_MONTHS = 3
MONTHS_BACK = 6


def _standard_days(inp: RegistryInput, feed: str, names: DataFrame) -> DataFrame:
    """The feed's cleaned daily table with the spellings of each place summed together."""
    measures = FEED_MEASURES[feed]
    days = renamed(C.clean_feed(inp, feed), names).groupBy(*DAILY_KEY).agg(*[F.sum(m).alias(m) for m in measures])
    return durable(C.with_total(days, feed))


def district_integrity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each district from 0 to 100 by surges, correction bursts and update activity.

    A district's risk by one measure is the share of the other districts that
    are strictly less risky; the score is 100 less the mean risk in percent.
    Higher shares of surges and bursts, and fewer rows, are riskier.
    """
    names = place_names(spark, data_dir)
    inp = read_registry(spark, data_dir)
    days = FT.enrolment_features(_standard_days(inp, "enrolment", names))
    corrections = _standard_days(inp, "demographic", names)
    updates = C.clean_feed(inp, "biometric").groupBy(*PLACE).agg(F.count("*").alias("n"))

    def share(above: F.Column) -> F.Column:
        return F.avg(F.when(above, 1.0).otherwise(0.0))

    parts = [
        days.groupBy(*PLACE).agg(share(F.col("spike_ratio") > STRONG_SURGE).alias("surge_share")),
        PD.burst_days(corrections).groupBy(*PLACE).agg(share(F.col("update_spike") > BURST_FACTOR).alias("burst_share")),
        corrections.groupBy(*PLACE).agg(F.count("*").alias("correction_rows")),
        renamed(updates, names).groupBy(*PLACE).agg(F.sum("n").alias("biometric_rows")),
    ]
    districts = parts[0]
    for part in parts[1:]:
        districts = districts.join(part, PLACE, "full")
    districts = durable(districts.fillna(0))
    # One row per district: the ranking's size is bounded by the number of places.
    riskier_last = [F.col("surge_share"), F.col("burst_share"), F.desc("correction_rows"), F.desc("biometric_rows")]
    risks = [F.percent_rank().over(Window.orderBy(by)) for by in riskier_last]
    return districts.withColumn("integrity_score", 100 * (1 - (risks[0] + risks[1] + risks[2] + risks[3]) / 4))


def forecast_surges(counts: DataFrame) -> DataFrame:
    """Expected surges per place and month from ``counts`` (state, district, month, surges).

    The level is that of all places in the month before, and each place gets its
    share of the surges of up to ``MONTHS_BACK`` months before.  Places differ
    little from month to month, so the share is steadier than their last count.
    Only the number of calendar months is held on the driver.
    """
    months = sorted(r["month"] for r in counts.select("month").distinct().collect())
    if len(months) < LEAST_MONTHS:
        months = []
    following = [(months[-1] + dt.timedelta(days=32)).replace(day=1)] if months else []
    calendar = counts.sparkSession.createDataFrame(
        [(month, place) for place, month in enumerate([*months, *following])], "month date, position int"
    )
    places = counts.select(*PLACE).distinct()
    grid = places.select(*PLACE, F.explode(F.lit([*months, *following]).cast("array<date>")).alias("month"))
    filled = grid.join(F.broadcast(calendar), "month").join(counts, [*PLACE, "month"], "left").fillna(0, "surges")
    back = Window.partitionBy(*PLACE).orderBy("month").rowsBetween(-MONTHS_BACK, -1)
    own = durable(filled.withColumn("own", F.coalesce(F.sum("surges").over(back), F.lit(0))))
    totals = own.groupBy("position").agg(F.sum("own").alias("all_back"), F.sum("surges").alias("level"))
    before = totals.select((F.col("position") + 1).alias("position"), F.col("level").alias("last_level"))
    level = totals.select("position", "all_back").join(before, "position")
    expected = F.coalesce(F.try_divide(F.col("own") * F.col("last_level"), F.col("all_back")), F.lit(0.0))
    return (
        own.join(F.broadcast(level), "position")
        .where(F.col("position") >= LEAST_MONTHS)
        .select(
            *PLACE,
            "month",
            expected.cast("double").alias("expected_surges"),
            F.when(F.col("position") < len(months), F.col("surges")).alias("actual_surges"),
        )
    )


def district_surge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious enrolment surges each district will see next month, with a back-test.

    Every month with three months before it is forecast from those alone; the
    month after the last one has no actual count yet.
    """
    days = PD.enrolment_features(spark, data_dir)
    surges = days.groupBy(*PLACE, F.trunc("date", "month").alias("month")).agg(F.count_if(F.col("spike_ratio") > SURGE).alias("surges"))
    counts = renamed(surges, place_names(spark, data_dir)).groupBy(*PLACE, "month").agg(F.sum("surges").alias("surges"))
    return forecast_surges(durable(counts))
