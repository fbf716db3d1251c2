"""From delivered CSV folders to cleaned tables and totals per count."""

from __future__ import annotations

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.config import DAILY_KEY, FEED_MEASURES, PLACE_COLUMNS
from pinpulse.functions.parsing import parse_count, parse_day
from pinpulse.operators.cleaning import daily_sums, dated_lines
from pinpulse.plans import in_parallel
from pinpulse.plans.cleaning import CLEANED_ORDER
from pinpulse.sources.deliveries import delivered_files, delivered_lines, take_delivery
from pinpulse.sources.sinks import RunWriter

LOG = logging.getLogger(__name__)
#: What offices write where a count is missing.
NO_COUNT = ("NA", "N/A", "null", "-")
REPORT = "feed string, file_name string, status string, lines long"


def numeric_measures(lines: DataFrame, feed: str) -> tuple[str, ...]:
    """The feed's count columns; for corrections, also every further column that holds only numbers.

    A column counts as numeric if some cell is a number and every other one is
    empty or says that the count is missing.
    """
    declared = FEED_MEASURES[feed]
    if feed != "demographic":
        return declared
    cells = lines.select(F.explode("cells").alias("name", "cell")).where(~F.col("name").isin(*declared) & F.col("cell").isNotNull())
    number = parse_count("cell").isNotNull()
    found = cells.groupBy("name").agg(F.bool_or(number).alias("some"), F.bool_and(number | F.trim("cell").isin(*NO_COUNT)).alias("only"))
    return (*declared, *sorted(r["name"] for r in found.where("some and only and name <> ''").collect()))


def clean_delivered(lines: DataFrame, feed: str) -> DataFrame:
    """The cleaned table of a feed's delivered lines, with all numeric columns of corrections."""
    measures = numeric_measures(lines, feed)
    counts = [parse_count(F.col("cells").getItem(m)).alias(m) for m in measures]
    typed = lines.select(parse_day("date").alias("date"), *PLACE_COLUMNS[1:], *counts)
    return dated_lines(typed, feed) if feed == "biometric" else daily_sums(typed, feed, measures=measures)


def measure_totals(cleaned: DataFrame, feed: str) -> DataFrame:
    """``feed, date, state, district, pincode, measure, total``: one row per count of each day and place."""
    measures = [c for c in cleaned.columns if c not in (*DAILY_KEY, "total_enrolment")]
    if feed == "biometric":
        cleaned = daily_sums(cleaned, feed)
    rows = cleaned.unpivot([*PLACE_COLUMNS], measures, "measure", "total")
    return rows.select(F.lit(feed).alias("feed"), *PLACE_COLUMNS, "measure", "total")


def load_deliveries(spark: SparkSession, folders: dict[str, str], store_dir: str, out_dir: str) -> DataFrame:
    """Take in what is new in the feeds' CSV folders, and write the cleaned tables and a report.

    ``folders`` names each feed's folder, ``store_dir`` keeps the lines of all
    deliveries, and ``out_dir`` gets the tables ``cleaned_<feed>`` and
    ``delivery_report`` (see ``sources.sinks``).  Run it after each delivery.  A
    folder that is missing or can't be read is reported, and the other feeds go
    on.  Returns the daily total of each count per postal code and place.
    """
    run, totals, reports = RunWriter(spark, out_dir), {}, {}

    def load(feed: str, folder: str) -> None:
        store = f"{store_dir.rstrip('/')}/{feed}"
        try:
            taken = take_delivery(spark, folder, store)
            cleaned = run.write(f"cleaned_{feed}", clean_delivered(delivered_lines(spark, store), feed), CLEANED_ORDER[feed])
            totals[feed] = measure_totals(cleaned, feed)
            files = delivered_files(spark, store).select(F.lit(feed).alias("feed"), "file_name", "status", "lines")
            missing = [] if taken else [(feed, None, f"no folder {folder}", 0)]
            reports[feed] = files.unionByName(spark.createDataFrame(missing, REPORT))
        except (PySparkException, Py4JJavaError) as failure:
            LOG.warning("the %s folder was not loaded: %s", feed, failure)
            reports[feed] = spark.createDataFrame([(feed, None, f"not loaded: {type(failure).__name__}", 0)], REPORT)

    in_parallel(*[(lambda f=feed, d=folder: load(f, d)) for feed, folder in folders.items()])
    run.write("delivery_report", reduce(DataFrame.unionByName, reports.values()), ["feed", "file_name"])
    run.commit()
    if not totals:
        raise RuntimeError(f"no feed could be loaded; see the table delivery_report in {out_dir}")
    return reduce(DataFrame.unionByName, totals.values())
