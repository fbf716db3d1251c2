"""Data-quality views of the deliveries: shared postal codes and resent files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinpulse.config import FEED_MEASURES, FEEDS
from pinpulse.functions.parsing import parse_count, parse_day
from pinpulse.operators import cleaning as C
from pinpulse.sources.feeds import read_registry


def shared_postal_codes(spark: SparkSession, data_dir: str, min_districts: int = 2) -> DataFrame:
    """Postal codes reported under at least ``min_districts`` (state, district) pairs.

    A code that many offices use in many districts is a placeholder rather
    than a place; a code under two districts is a boundary case or a
    mistake.  Per feed and code: the distinct places it appears under, its
    cleaned rows and their share of the feed's cleaned rows.  Spark counts
    the distinct places per code from a (code, place) pre-aggregation, so a
    code that carries a large share of lines is combined map-side.
    """
    inp = read_registry(spark, data_dir)
    parts = []
    for feed in FEEDS:
        clean = C.clean_feed(inp, feed).where(F.col("pincode").isNotNull())
        placed = F.when(F.col("state").isNotNull() & F.col("district").isNotNull(), F.struct("state", "district"))
        per_code = clean.groupBy("pincode").agg(
            F.count_distinct(placed).alias("districts"), F.count(F.lit(1)).alias("rows")
        )
        total = clean.agg(F.count(F.lit(1))).scalar()
        parts.append(
            per_code.where(F.col("districts") >= F.lit(int(min_districts))).select(
                F.lit(feed).alias("feed"),
                "pincode",
                "districts",
                "rows",
                F.try_divide(F.col("rows").cast("double"), total.cast("double")).alias("share_of_feed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def folded(c: str) -> F.Column:
    """A name as compared for resends: no-break spaces as spaces, runs of
    white space as one, trimmed, lower case."""
    spaced = F.regexp_replace(F.regexp_replace(F.col(c), "\u00a0", " "), r"\s+", " ")
    return F.lower(F.trim(spaced))


def resent_files(spark: SparkSession, data_dir: str, min_share: float = 0.5) -> DataFrame:
    """Chunk files that repeat most lines of an earlier delivered file of the feed.

    Offices resend a file under a new name, and a resent file re-renders
    the same records with its own dirt (case, spacing, count formats), so
    lines are compared after normalising: parsed day and counts, postal
    code digits, names folded (``folded``).  Each normalised line is
    credited to the earliest file that holds it; a later file whose lines
    are at least ``min_share`` credited to one earlier file is reported with
    that original, the lines repeated, its own line count and the delay.

    Lines are first counted per (line, file), so a line repeated across
    many files costs one row per file, and a window over these counts finds the
    earliest holder of each line.  The feeds are read once, and no pairs of
    files are formed.
    """
    inp = read_registry(spark, data_dir)
    parts = []
    for feed in FEEDS:
        measures = FEED_MEASURES[feed]
        key = F.xxhash64(
            parse_day("date"),
            folded("state"),
            folded("district"),
            F.regexp_extract(F.trim(F.col("pincode")), r"^(\d+)", 1),
            *[parse_count(m) for m in measures],
        )
        parts.append(inp.feed(feed).select(F.lit(feed).alias("feed"), "file_name", key.alias("h")))
    per_file = reduce(DataFrame.unionByName, parts).groupBy("feed", "h", "file_name").agg(F.count(F.lit(1)).alias("n"))
    files = inp.files().select("feed", "file_name", "delivered_at")
    held = per_file.join(files, ["feed", "file_name"], "inner")
    first = F.min(F.struct("delivered_at", "file_name")).over(Window.partitionBy("feed", "h"))
    credited = (
        held.select("feed", "file_name", "n", first["file_name"].alias("repeats_file"))
        .groupBy("feed", "file_name", "repeats_file")
        .agg(F.sum("n").alias("repeated_lines"))
    )
    others = F.when(F.col("repeats_file") != F.col("file_name"), F.struct("repeated_lines", "repeats_file"))
    best = credited.groupBy("feed", "file_name").agg(F.max(others).alias("b"), F.sum("repeated_lines").alias("lines"))
    when = files.select("feed", F.col("file_name").alias("repeats_file"), F.col("delivered_at").alias("original_at"))
    out = (
        best.select("feed", "file_name", F.col("b.repeats_file").alias("repeats_file"), F.col("b.repeated_lines").alias("repeated_lines"), "lines")
        .where(F.col("repeated_lines") >= F.lit(float(min_share)) * F.col("lines"))
        .join(files, ["feed", "file_name"], "inner")
        .join(when, ["feed", "repeats_file"], "inner")
    )
    return out.select(
        "feed",
        "file_name",
        "repeats_file",
        "repeated_lines",
        "lines",
        F.datediff(F.col("delivered_at"), F.col("original_at")).alias("days_later"),
    )
