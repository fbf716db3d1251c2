"""The whole batch in one run: clean, detect, write every result and the summary."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.config import DAILY_KEY, FEEDS
from pinpulse.operators import cleaning as C
from pinpulse.operators import ingest as I
from pinpulse.plans import detectors as PD
from pinpulse.plans import in_parallel
from pinpulse.plans import reports as PR
from pinpulse.plans.cleaning import CLEANED_ORDER
from pinpulse.sources.feeds import read_registry
from pinpulse.sources.sinks import RunWriter, default_out_dir

LOG = logging.getLogger(__name__)


def registry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, profile: str = "base"
) -> DataFrame:
    """Clean the three feeds, run every detector and write all result tables.

    Cleaned tables are written first (concurrently) and the detectors read
    them back, so each feed is cleaned once; the forest and the district
    rules then run concurrently.  Tables of one run go to a new run folder
    under ``out_dir`` (default ``<warehouse>/registry``) and become current
    when the run commits: cleaned_<feed>, quarantine, ghost_villages (most
    suspicious first), correction_syndicates, digital_dark_zones and
    biometric_compliance_gaps (least active first), and system_summary.

    A step that fails is logged, and the steps that need its table are left
    out; their tables of an earlier run stay current, and the summary counts 0
    for them.  Only when no feed can be cleaned does the run
    fail.  Returns one row per written table with its path and row count.
    """
    run_out = RunWriter(spark, out_dir or default_out_dir(spark))
    written: dict[str, DataFrame] = {}
    failures = []

    def write(name: str, build: Callable[[], DataFrame], order: list | None = None) -> None:
        try:
            written[name] = run_out.write(name, build(), order)
        except (PySparkException, Py4JJavaError) as failure:
            LOG.warning("table %s was not written: %s", name, failure)
            failures.append(failure)

    def clean(feed: str) -> None:
        write(f"cleaned_{feed}", lambda: C.clean_feed(read_registry(spark, data_dir, feeds=(feed,)), feed), CLEANED_ORDER[feed])

    in_parallel(
        *[lambda f=feed: clean(f) for feed in FEEDS],
        lambda: write("quarantine", lambda: I.quarantine_lines(read_registry(spark, data_dir))),
    )
    enrol, demo, bio = (written.get(f"cleaned_{feed}") for feed in FEEDS)
    if enrol is None and demo is None and bio is None:
        raise failures[0]

    def flagged() -> DataFrame:
        return PD.flagged_days(PD.extended_run(enrol) if profile == "extended" else PD.base_run(enrol), profile)

    def gaps() -> DataFrame:
        return PD.D.compliance_gaps(PD.biometric_activity(bio).select("state", "district", "update_count"), PD.GAP_QUANTILE)

    steps = []
    if enrol is not None:
        steps.append(lambda: write("ghost_villages", flagged, [F.desc("anomaly_confidence"), *DAILY_KEY]))
    if demo is not None:
        rules = PD.demographic_rules(demo)
        steps.append(lambda: write("correction_syndicates", lambda: rules["syndicates"], ["date", "state", "district"]))
        steps.append(lambda: write("digital_dark_zones", lambda: rules["dark_zones"], PD.LEAST_ACTIVE))
    if bio is not None:
        steps.append(lambda: write("biometric_compliance_gaps", gaps, PD.LEAST_ACTIVE))
    in_parallel(*steps)

    ghosts = written.get("ghost_villages")
    counted = {
        "total_suspicious_events" if profile == "extended" else "total_ghost_villages": ghosts,
        "critical_threats": None if ghosts is None else ghosts.where(F.col("risk_level") == "CRITICAL"),
        "syndicate_locations": written.get("correction_syndicates"),
        "digital_dark_zones": written.get("digital_dark_zones"),
        "biometric_gaps": written.get("biometric_compliance_gaps"),
    }
    nothing = spark.range(0)
    run_out.write("system_summary", PR.summary_counts({name: nothing if table is None else table for name, table in counted.items()}))
    run_out.commit()
    counts = reduce(
        DataFrame.unionByName,
        [spark.read.parquet(run_out.path(t)).select(F.lit(t).alias("table")) for t in run_out.tables],
    ).groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
    listed = spark.createDataFrame([(t, run_out.path(t)) for t in run_out.tables], "table string, path string")
    # An empty table has no rows to count, so it is listed from the run, with 0.
    return listed.join(counts, "table", "left").select(
        "table", "path", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
