"""Cleaning of the raw feeds into daily tables.

A chunk file is *loadable* when it is listed for the feed, its name ends in
``.csv`` (``.csv.uploading`` files are still being written) and none of its
lines is over-long.  Lines of loadable files are typed (days parsed, counts
parsed), lines without a valid day are dropped, and the enrolment and
demographic feeds are summed per postal code, day and place.  Repeated lines
and resent files are real deliveries and add again; nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.config import DAILY_KEY, FEED_MEASURES, PLACE_COLUMNS
from pinpulse.functions.parsing import parse_count, parse_day
from pinpulse.sources.feeds import RegistryInput

CSV_SUFFIX = ".csv"
#: Most names of left-out files that are sent to every executor.
BROADCAST_FILES = 100_000


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files with at least one over-long line (a non-null ``overflow``)."""
    return lines.where(F.col("overflow").isNotNull()).select("file_name").distinct()


def loadable_files(inp: RegistryInput, feed: str) -> DataFrame:
    """The feed's chunk files that cleaning reads: ``file_name, delivered_at``.

    It grows with the deliveries, so lines are not joined with it; see ``left_out_files``.
    """
    files = inp.files().where(
        (F.col("feed") == F.lit(feed)) & F.col("file_name").endswith(CSV_SUFFIX)
    )
    return files.join(rejected_files(inp.feed(feed)), "file_name", "left_anti").select(
        "file_name", "delivered_at"
    )


def left_out_files(inp: RegistryInput, feed: str) -> DataFrame:
    """Names of '.csv' files with lines that cleaning does not read.

    They come from one row per file.  They are few, so their names are sent to
    every executor, and the lines they are compared with stay where they are.
    Only beyond ``BROADCAST_FILES`` does Spark choose the join by itself.
    """
    per_file = csv_lines(inp, feed).groupBy("file_name").agg(F.bool_or(F.col("overflow").isNotNull()).alias("over_long"))
    listed = inp.files().where(F.col("feed") == F.lit(feed)).select("file_name", F.lit(True).alias("listed"))
    out = per_file.join(listed, "file_name", "left").where(F.col("over_long") | F.col("listed").isNull()).select("file_name").distinct()
    names = out.limit(BROADCAST_FILES + 1).collect()
    if len(names) > BROADCAST_FILES:
        return out
    return F.broadcast(inp.spark.createDataFrame(names, "file_name string"))


def csv_lines(inp: RegistryInput, feed: str) -> DataFrame:
    return inp.feed(feed).where(F.col("file_name").endswith(CSV_SUFFIX))


def loaded_lines(inp: RegistryInput, feed: str) -> DataFrame:
    """Raw lines of the feed's loadable files, repeats kept."""
    return csv_lines(inp, feed).join(left_out_files(inp, feed), "file_name", "left_anti")


def kept_lines(inp: RegistryInput, feed: str) -> DataFrame:
    """The typed lines that the cleaned table is made from."""
    typed = typed_lines(loaded_lines(inp, feed), feed).where(F.col("date").isNotNull())
    return typed if feed == "biometric" else typed.where(keys_present())


def typed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse days and counts of raw lines; names and codes stay as given.

    Output: ``file_name, date_text, date, state, district, pincode`` and the
    feed's counts as BIGINT (null where the cell is not a number).
    """
    measures = FEED_MEASURES[feed]
    return lines.select(
        "file_name",
        F.col("date").alias("date_text"),
        parse_day("date").alias("date"),
        "state",
        "district",
        "pincode",
        *[parse_count(m).alias(m) for m in measures],
    )


def keys_present() -> F.Column:
    return F.col("state").isNotNull() & F.col("district").isNotNull() & F.col("pincode").isNotNull()


def daily_sums(
    typed: DataFrame, feed: str, extra: tuple[str, ...] = (), measures: tuple[str, ...] | None = None
) -> DataFrame:
    """Sum a feed's counts (or the given ``measures``) per postal code, day and place (null cells as 0).

    Lines without a valid day, or with a null state, district or postal
    code, are dropped.  Partial aggregation runs before the shuffle, so a
    code that many offices share (a placeholder) is combined map-side.
    """
    measures = measures or FEED_MEASURES[feed]
    kept = typed.where(keys_present())
    # Lines without a valid day fall into one null-day group per place, which
    # is dropped after aggregating: a filter on the aggregate keeps the day
    # parse in the grouping projection only, instead of once more in a filter.
    sums = kept.groupBy(*extra, *DAILY_KEY).agg(
        F.count("date").alias("_dated"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("bigint").alias(m) for m in measures],
    )
    return with_total(sums.where(F.col("_dated") > 0).select(*extra, *DAILY_KEY, *measures), feed)


def with_total(sums: DataFrame, feed: str) -> DataFrame:
    """Put ``total_enrolment`` (the sum of the age bands) before the enrolment counts."""
    if feed != "enrolment":
        return sums
    measures = FEED_MEASURES[feed]
    total = sum((F.col(m) for m in measures[1:]), F.col(measures[0]))
    front = [c for c in sums.columns if c not in measures]
    return sums.select(*front, total.alias("total_enrolment"), *measures)


def dated_lines(typed: DataFrame, feed: str) -> DataFrame:
    """Lines with a valid day, one row each, null places kept (biometric cleaning).

    The day is generated from a one-element array with nulls removed, so a
    line without a valid day yields no row and the day is parsed once per
    line (a filter on it would be pushed down and parse it a second time).
    """
    rest = [c for c in typed.columns if c != "date"]
    days = F.explode(F.array_compact(F.array(F.col("date")))).alias("date")
    return typed.select(*rest, days).select(*PLACE_COLUMNS, *FEED_MEASURES[feed])


def clean_feed(inp: RegistryInput, feed: str) -> DataFrame:
    """The cleaned table of one feed."""
    typed = typed_lines(loaded_lines(inp, feed), feed)
    if feed == "biometric":
        return dated_lines(typed, feed)
    return daily_sums(typed, feed)
