"""Cleaning jobs: the three daily tables, the delivery checks and the cleaning run."""

from __future__ import annotations

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.config import FEEDS
from pinpulse.operators import cleaning as C
from pinpulse.operators import ingest as I
from pinpulse.plans import in_parallel
from pinpulse.sources.feeds import RegistryInput, read_registry
from pinpulse.sources.sinks import RunWriter, default_out_dir, stored

LOG = logging.getLogger(__name__)

CLEANED_ORDER = {
    "enrolment": ["pincode", "date", "state", "district"],
    "demographic": ["date", "pincode", "state", "district"],
    "biometric": None,
}


def _cleaned(spark: SparkSession, data_dir: str, feed: str, out_dir: str | None) -> DataFrame:
    """The feed's cleaned table, also written as ``cleaned_<feed>`` if ``out_dir`` is given."""
    return stored(C.clean_feed(read_registry(spark, data_dir), feed), out_dir, f"cleaned_{feed}", CLEANED_ORDER[feed])


def clean_enrolment_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily registration totals per postal code, day and place.

    Columns: date, pincode, state, district, total_enrolment, age_0_5,
    age_5_17, age_18_greater.  Repeated lines and resent files add again.
    """
    return _cleaned(spark, data_dir, "enrolment", out_dir)


def clean_demographic_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily sums of the demographic correction counts per postal code, day and place.

    Lines from files whose header has no pincode column have no postal code
    and drop out with the other lines missing a place.
    """
    return _cleaned(spark, data_dir, "demographic", out_dir)


def clean_biometric_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Biometric update lines with a valid day, one row per line, no aggregation."""
    return _cleaned(spark, data_dir, "biometric", out_dir)


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered chunk file with its line count and status."""
    return I.chunk_manifest(read_registry(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header drift per chunk file: normalised header, missing, extra, reordered."""
    return I.header_check(read_registry(spark, data_dir).files())


def quarantine_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw line that cleaning drops, with the reason, for offices to fix."""
    return stored(I.quarantine_lines(read_registry(spark, data_dir)), out_dir, "quarantine")


def trial_run_sample(spark: SparkSession, data_dir: str, nrows: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable subset of ``nrows`` raw enrolment lines for a trial run.

    Lines are ranked by a seeded hash of their content and the first
    ``nrows`` are taken (a distributed top-k).  Identical lines hash alike and
    are interchangeable, so the multiset taken depends only on the table,
    ``nrows`` and ``seed``; a larger ``nrows`` gives a superset.
    """
    lines = read_registry(spark, data_dir, feeds=("enrolment",)).feed("enrolment")
    cols = lines.columns
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    ranked = lines.withColumn("_h", h)
    return ranked.orderBy("_h", *[F.col(c).asc_nulls_first() for c in cols]).limit(int(nrows)).select(*cols)


def cleaning_report(inp, cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per feed: files found, files loaded, raw lines loaded, cleaned rows."""
    manifest = I.chunk_manifest(inp)
    files = manifest.groupBy("feed").agg(
        F.count_if(F.col("file_name").endswith(C.CSV_SUFFIX)).alias("files_found"),
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.sum(F.when(F.col("status") == "loaded", F.col("lines")).otherwise(F.lit(0))).alias("raw_rows"),
    )
    rows = reduce(
        DataFrame.unionByName,
        [cleaned[f].select(F.lit(f).alias("feed")).groupBy("feed").agg(F.count(F.lit(1)).alias("cleaned_rows")) for f in cleaned],
    )
    feeds = spark_feeds(inp.spark)
    return (
        feeds.join(files, "feed", "left")
        .join(rows, "feed", "left")
        .select(
            "feed",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files_found", "files_loaded", "raw_rows", "cleaned_rows")],
        )
    )


def spark_feeds(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(FEEDS)], "feed string, pos int").orderBy("pos").select("feed")


def cleaning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all three feeds, write the cleaned tables, and report per feed.

    The three feeds are cleaned and written concurrently.  A feed that cannot
    be read does not stop the others: the failure is logged, its table of an
    earlier run stays current, and its report row shows nothing loaded.  Only
    when all three fail does the run fail.  Tables go to a new
    run folder under ``out_dir`` (default ``<warehouse>/registry``) and
    become current only when the run commits, so a rerun after an
    interruption leaves no partial or doubled output (see ``sinks``).
    """
    run = RunWriter(spark, out_dir or default_out_dir(spark))
    readable: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    failures = []

    def clean_one(feed: str) -> None:
        try:
            inp = read_registry(spark, data_dir, feeds=(feed,))
            tables[feed] = run.write(f"cleaned_{feed}", C.clean_feed(inp, feed), CLEANED_ORDER[feed])
            readable[feed] = inp.feed(feed)
        except (PySparkException, Py4JJavaError) as failure:
            LOG.warning("the %s feed was not cleaned: %s", feed, failure)
            failures.append(failure)

    in_parallel(*[(lambda f=feed: clean_one(f)) for feed in FEEDS])
    if not tables:
        raise failures[0]
    run.commit()
    files = read_registry(spark, data_dir, feeds=()).chunk_files
    return cleaning_report(RegistryInput(spark=spark, lines=readable, chunk_files=files), tables)
