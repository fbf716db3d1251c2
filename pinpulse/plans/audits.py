"""Data audits of the raw and cleaned feeds: retention, nulls and coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.config import FEEDS
from pinpulse.operators import cleaning as C
from pinpulse.sources.feeds import read_registry


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each feed loses in cleaning, and why, plus a row 'all' for the three.

    raw_rows are lines of loaded files; removed = bad_dates + null_keys +
    merged, where merged counts lines summed into a day another line already
    started.  Each feed's raw lines are read once: one aggregate per (day,
    code, place) gives every figure (a group is a cleaned row when its day
    is valid and its place complete), and the totals row comes from a
    rollup over the per-feed figures.
    """
    inp = read_registry(spark, data_dir)
    parts = []
    for feed in FEEDS:
        typed = C.typed_lines(C.loaded_lines(inp, feed), feed)
        groups = typed.groupBy("date", "pincode", "state", "district").agg(F.count(F.lit(1)).alias("lines"))
        valid = F.col("date").isNotNull()
        placed = C.keys_present() if feed != "biometric" else F.lit(True)
        kept_rows = F.lit(1) if feed != "biometric" else F.col("lines")
        parts.append(
            groups.select(
                F.lit(feed).alias("feed"),
                F.col("lines").alias("raw"),
                F.when(~valid, F.col("lines")).otherwise(F.lit(0)).alias("bad"),
                F.when(valid & ~placed, F.col("lines")).otherwise(F.lit(0)).alias("nullk"),
                F.when(valid & placed, kept_rows).otherwise(F.lit(0)).alias("cleaned"),
            )
        )
    sums = (
        reduce(DataFrame.unionByName, parts)
        .rollup("feed")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("raw", "bad", "nullk", "cleaned")])
    )
    feeds = spark.createDataFrame([(f,) for f in (*FEEDS, "all")], "feed string")
    s = sums.select(F.coalesce("feed", F.lit("all")).alias("feed"), "raw", "bad", "nullk", "cleaned")
    removed = z("raw") - z("cleaned")
    return feeds.join(s, "feed", "left").select(
        "feed",
        z("raw").alias("raw_rows"),
        z("bad").alias("bad_dates"),
        z("nullk").alias("null_keys"),
        (z("raw") - z("bad") - z("nullk") - z("cleaned")).alias("merged"),
        z("cleaned").alias("cleaned_rows"),
        removed.alias("removed"),
        F.when(z("raw") > 0, F.lit(100.0) * removed.cast("double") / z("raw").cast("double")).alias("removed_pct"),
    )


def z(c: str) -> F.Column:
    """A count column with a missing value read as 0."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing dates, states, districts and postal codes in each feed's loaded lines."""
    inp = read_registry(spark, data_dir)
    parts = [
        C.loaded_lines(inp, feed).select(F.lit(feed).alias("feed"), "date", "state", "district", "pincode")
        for feed in FEEDS
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("date", "state", "district", "pincode")],
    )
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "feed string")
    return feeds.join(counts, "feed", "left").select(
        "feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_date", "null_state", "null_district", "null_pincode")]
    )


def _coverage(spark: SparkSession, data_dir: str, sketch_lg_k: int | None) -> DataFrame:
    inp = read_registry(spark, data_dir)
    # A cleaned table has the days and places of the lines it is made from.
    parts = [C.kept_lines(inp, feed).select(F.lit(feed).alias("feed"), "date", "state", "district") for feed in FEEDS]
    if sketch_lg_k is None:
        parts = [part.distinct() for part in parts]
    placed = F.col("state").isNotNull() & F.col("district").isNotNull()
    if sketch_lg_k is None:
        distinct = [
            F.count_distinct("date").alias("distinct_days"),
            F.count_distinct("state").alias("distinct_states"),
            F.count_distinct(F.when(placed, F.struct("state", "district"))).alias("distinct_districts"),
        ]
    else:
        # Pairs are keyed by a control-character join, which no place name contains.
        pair = F.when(placed, F.concat_ws("\u0001", "state", "district"))

        def approx(c: F.Column) -> F.Column:
            return F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_lg_k))

        distinct = [
            approx(F.col("date").cast("string")).alias("distinct_days"),
            approx(F.col("state")).alias("distinct_states"),
            approx(pair).alias("distinct_districts"),
        ]
    stats = reduce(DataFrame.unionByName, parts).groupBy("feed").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), *distinct
    )
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "feed string")
    return feeds.join(stats, "feed", "left").select(
        "feed",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("span_days"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("distinct_days", "distinct_states", "distinct_districts")],
    )


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned feed's first and last day, span, distinct days, states and districts."""
    return _coverage(spark, data_dir, None)


def coverage_audit_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """coverage_audit with sketch-based distinct counts, cheap on every delivery.

    Distinct counts come from HyperLogLog sketches of 2^lg_k buckets
    (relative error about 1.04 / sqrt(2^lg_k), 0.8% at the default): one
    pass, memory bounded per group, no distinct shuffle.  Small counts are
    kept in the sketch's exact list mode, so they come out exact.
    """
    return _coverage(spark, data_dir, lg_k)
