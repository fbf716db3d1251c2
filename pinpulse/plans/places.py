"""Places over time: standard names, compliance gaps, shared codes and changed alerts."""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpulse.config import FEEDS, GAP_QUANTILE
from pinpulse.functions.rules import gap_severity
from pinpulse.operators import cleaning as C
from pinpulse.plans import detectors as PD
from pinpulse.session import durable
from pinpulse.sources.feeds import RegistryInput, read_registry

PLACE = ["state", "district"]
COMPASS = {"n.": "north", "s.": "south", "e.": "east", "w.": "west"}


@F.pandas_udf(T.StringType())
def tidy_name(names: pd.Series) -> pd.Series:
    """The name with single spaces between its words."""
    return names.map(lambda name: " ".join(name.split()))


@F.pandas_udf(T.StringType())
def match_name(names: pd.Series) -> pd.Series:
    """What all spellings of a tidy name have in common."""

    def plain(name: str) -> str:
        words = unicodedata.normalize("NFC", name).lower().split(" ")
        words[0] = COMPASS.get(words[0], words[0])
        return " ".join(words[:-1] if len(words) > 1 and words[-1] == "district" else words)

    return names.map(plain)


def _monthly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines per feed, place as given, month and postal code, stored once."""
    inp = read_registry(spark, data_dir)
    parts = [
        C.typed_lines(C.loaded_lines(inp, feed), feed)
        .where(F.col("date").isNotNull() & F.col("state").isNotNull() & F.col("district").isNotNull())
        .select(F.lit(feed).alias("feed"), *PLACE, F.trunc("date", "month").alias("month"), "pincode")
        for feed in FEEDS
    ]
    lines = reduce(DataFrame.unionByName, parts)
    return durable(lines.groupBy("feed", *PLACE, "month", "pincode").agg(F.count("*").alias("lines")))


def standard_names(counts: DataFrame) -> DataFrame:
    """One row per spelling in ``counts`` (state, district, lines), with its standard names."""
    given = counts.groupBy(*PLACE).agg(F.sum("lines").alias("lines"))
    tidy = given.select("*", *[tidy_name(c).alias(f"tidy_{c}") for c in PLACE])
    matched = durable(tidy.select("*", *[match_name(f"tidy_{c}").alias(f"{c}_key") for c in PLACE]))

    def most_used(column: str, keys: list[str]) -> DataFrame:
        used = matched.groupBy(*keys, f"tidy_{column}").agg(F.sum("lines").alias("n"))
        first = F.min(F.struct(-F.col("n"), f"tidy_{column}"))[f"tidy_{column}"]
        return used.groupBy(*keys).agg(first.alias(f"standard_{column}"))

    named = matched.join(most_used("state", ["state_key"]), "state_key")
    named = named.join(most_used("district", ["state_key", "district_key"]), ["state_key", "district_key"])
    return named.select(*PLACE, "standard_state", "standard_district", "lines")


def standard_place_names(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every spelling of a state and district with one standard name for the place.

    Spellings match when they differ only in case, white space, an abbreviated
    compass word or an added 'District'; the most used one is the standard.
    With ``out_path`` the map is also written there, to a new folder.
    """
    names = standard_names(_monthly_lines(spark, data_dir))
    if out_path is None:
        return names
    names.write.parquet(out_path)
    return spark.read.parquet(out_path)


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard names per spelling, stored once for jobs that rename several tables."""
    return durable(standard_names(_monthly_lines(spark, data_dir)).drop("lines"))


def renamed(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with the standard names of their places; rows without a place go."""
    matched = rows.join(names, PLACE).drop(*PLACE)
    return matched.withColumnsRenamed({"standard_state": "state", "standard_district": "district"})


def _renamed(counts: DataFrame) -> DataFrame:
    return renamed(counts, standard_names(counts).drop("lines"))


def placeholder_share_by_month(spark: SparkSession, data_dir: str, min_districts: int = 3) -> DataFrame:
    """Share of each district's monthly lines whose postal code other districts use too.

    A code is shared when it stands under ``min_districts`` or more districts of
    the feed, which points to a placeholder rather than to a border.
    """
    lines = durable(_renamed(_monthly_lines(spark, data_dir)))
    codes = lines.where(F.col("pincode").isNotNull()).select("feed", "pincode", *PLACE).distinct()
    shared = codes.groupBy("feed", "pincode").agg(F.count("*").alias("districts")).where(F.col("districts") >= min_districts)
    tagged = lines.join(shared, ["feed", "pincode"], "left")
    return (
        tagged.groupBy("feed", *PLACE, "month")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(F.col("districts").isNotNull(), F.col("lines")).otherwise(0)).alias("shared_lines"),
        )
        .withColumn("share", F.col("shared_lines") / F.col("lines"))
    )


def district_gap_trend(spark: SparkSession, data_dir: str, p: float = GAP_QUANTILE) -> DataFrame:
    """Compliance gaps per district and month: new, persisting or recovered, and for how long.

    A district without any biometric line in a month counts as 0 there, so
    silence is a gap and not a recovery.
    """
    lines = _renamed(_monthly_lines(spark, data_dir)).where(F.col("feed") == "biometric")
    seen = durable(lines.groupBy(*PLACE, "month").agg(F.sum("lines").alias("update_count")))
    months = seen.agg(F.collect_set("month")).scalar()
    grid = seen.select(*PLACE).distinct().withColumn("months", months).select(*PLACE, F.explode("months").alias("month"))
    counts = grid.join(seen, [*PLACE, "month"], "left").fillna(0, "update_count")
    cuts = counts.groupBy("month").agg(F.percentile("update_count", F.lit(p)).alias("cut"), F.min("update_count").alias("least"))
    severity = gap_severity(F.col("update_count"), F.col("least"), F.col("cut"), inclusive=True)
    graded = counts.join(cuts, "month").withColumn("severity", F.when(F.col("update_count") <= F.col("cut"), severity))
    series = Window.partitionBy(*PLACE).orderBy("month")
    now, before = F.col("severity").isNotNull(), F.col("before")
    status = F.when(now & before, "persisting").when(now, "new").when(before, "recovered").otherwise("none")
    return (
        graded.withColumn("before", F.lag(now, 1, False).over(series))
        .withColumn("place", F.row_number().over(series))
        .withColumn("clear", F.coalesce(F.max(F.when(~now, F.col("place"))).over(series), F.lit(0)))
        .select(*PLACE, "month", "update_count", "severity", status.alias("status"), (F.col("place") - F.col("clear")).cast("long").alias("gap_months"))
    )


def _alerts(inp: RegistryInput, until: str) -> DataFrame:
    """Alerts of the district detectors over the files delivered by ``until``."""
    files = inp.files().where(F.col("delivered_at") <= F.lit(until).cast("timestamp_ntz"))
    then = RegistryInput(spark=inp.spark, lines=inp.lines, chunk_files=files)
    bio = C.clean_feed(then, "biometric")
    found = PD.all_rules(
        durable(C.clean_feed(then, "demographic")),
        durable(PD.biometric_activity(bio)),
    )
    names = {"syndicates": "correction_syndicates", "dark_zones": "digital_dark_zones", "biometric_gaps": "biometric_compliance_gaps"}
    day = {"syndicates": F.col("date")}
    parts = [
        found[rule].select(F.lit(name).alias("detector"), *PLACE, day.get(rule, F.lit(None).cast("date")).alias("date"))
        for rule, name in names.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def alert_changes(spark: SparkSession, data_dir: str, current=None, previous=None) -> DataFrame:
    """District alerts added and withdrawn by the files delivered between two times.

    ``current`` is the latest delivery unless given, ``previous`` a week before it.
    """
    inp = read_registry(spark, data_dir, feeds=("demographic", "biometric"))
    if current is None:
        current = inp.files().agg(F.max("delivered_at")).first()[0] or dt.datetime(1970, 1, 8)
    if previous is None:
        previous = dt.datetime.fromisoformat(str(current)) - dt.timedelta(days=7)
    now = _alerts(inp, str(current)).withColumn("now", F.lit(1))
    both = now.unionByName(_alerts(inp, str(previous)).withColumn("now", F.lit(-1)))
    changed = both.groupBy("detector", *PLACE, "date").agg(F.sum("now").alias("change")).where("change <> 0")
    return changed.groupBy("detector", *PLACE).agg(
        F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("withdrawn")
    )
