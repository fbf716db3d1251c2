"""File-level checks of the deliveries: manifest, header drift and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.config import FEED_MEASURES, FEEDS, PLACE_COLUMNS
from pinpulse.functions.parsing import parse_day
from pinpulse.operators.cleaning import CSV_SUFFIX, csv_lines, keys_present, left_out_files
from pinpulse.sources.feeds import RegistryInput


def _all_lines(inp: RegistryInput, columns: list[str]) -> DataFrame:
    """The given columns of every feed's lines, tagged with the feed name."""
    parts = [
        inp.feed(feed).select(F.lit(feed).alias("feed"), *columns)
        for feed in FEEDS
        if feed in inp.lines
    ]
    return reduce(DataFrame.unionByName, parts)


def file_line_counts(inp: RegistryInput) -> DataFrame:
    """Per file: lines and whether any line is over-long (aggregated map-side)."""
    return (
        _all_lines(inp, ["file_name", "overflow"])
        .groupBy("feed", "file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(F.col("overflow").isNotNull()).alias("has_overflow"),
        )
    )


def chunk_manifest(inp: RegistryInput) -> DataFrame:
    """Every delivered file with its line count and what cleaning does with it.

    status, first match: 'skipped' (name does not end in .csv), 'empty' (no
    lines), 'rejected' (an over-long line), else 'loaded'.
    """
    counts = file_line_counts(inp)
    files = inp.files().select("feed", "file_name")
    joined = files.join(counts, ["feed", "file_name"], "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(~F.col("file_name").endswith(CSV_SUFFIX), F.lit("skipped"))
        .when(lines == 0, F.lit("empty"))
        .when(F.coalesce(F.col("has_overflow"), F.lit(False)), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select("feed", "file_name", lines.alias("lines"), status.alias("status"))


def expected_columns(feed_col: F.Column) -> F.Column:
    """The expected header names of a feed, in header order, as an array."""
    expr = None
    for feed in FEEDS:
        names = F.array(*[F.lit(n) for n in (*PLACE_COLUMNS, *FEED_MEASURES[feed])])
        expr = F.when(feed_col == F.lit(feed), names) if expr is None else expr.when(feed_col == F.lit(feed), names)
    return expr.otherwise(F.array().cast("array<string>"))


def header_check(files: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's columns after normalising names.

    Names are split at commas, trimmed of white space and lower-cased.
    ``missing_columns`` lists expected names that are absent (expected order),
    ``extra_columns`` names that are not expected (file order), and
    ``reordered`` is true when the expected names present appear in another
    relative order.  A file with no header line has every column missing.
    """
    names = F.coalesce(
        F.transform(
            F.split(F.col("header"), ","),
            lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")),
        ),
        F.array().cast("array<string>"),
    )
    expected = expected_columns(F.col("feed"))
    with_names = files.select("file_name", "feed", "header", names.alias("names"), expected.alias("expected"))
    present_in_file_order = F.filter(F.array_distinct("names"), lambda x: F.array_contains(F.col("expected"), x))
    present_in_expected_order = F.filter("expected", lambda e: F.array_contains(F.col("names"), e))
    return with_names.select(
        "file_name",
        "feed",
        F.when(F.col("header").isNotNull(), F.array_join("names", ",")).alias("normalized_header"),
        F.filter("expected", lambda e: ~F.array_contains(F.col("names"), e)).alias("missing_columns"),
        F.filter("names", lambda x: ~F.array_contains(F.col("expected"), x)).alias("extra_columns"),
        (present_in_file_order != present_in_expected_order).alias("reordered"),
    )


def quarantine_lines(inp: RegistryInput) -> DataFrame:
    """Every raw line of a '.csv' file that cleaning drops, with the reason.

    reason, first match: 'rejected_file' (its file is not loadable: an
    over-long line, or not listed for the feed), 'bad_date', 'null_key'
    (enrolment and demographic only; biometric cleaning keeps such lines).
    Lines are kept as given so offices can correct and resend them.
    """
    parts = []
    for feed in FEEDS:
        if feed not in inp.lines:
            continue
        bad_files = left_out_files(inp, feed).withColumn("rejected", F.lit(True))
        tagged = csv_lines(inp, feed).join(bad_files, "file_name", "left")
        day = parse_day("date")
        reason = F.when(F.col("rejected").isNotNull(), F.lit("rejected_file")).when(
            day.isNull(), F.lit("bad_date")
        )
        if feed != "biometric":
            reason = reason.when(~keys_present(), F.lit("null_key"))
        parts.append(
            tagged.select(
                F.lit(feed).alias("feed"),
                "file_name",
                "date",
                "state",
                "district",
                "pincode",
                reason.alias("reason"),
            ).where(F.col("reason").isNotNull())
        )
    return reduce(DataFrame.unionByName, parts)
