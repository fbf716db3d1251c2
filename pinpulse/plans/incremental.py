"""Incremental views of the enrolment feed: the daily table merged delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinpulse.session import work_path
from pinpulse.sources.feeds import read_registry
from pinpulse.streaming.daily_table import DailyTable


def enrolment_daily_as_of(
    spark: SparkSession, data_dir: str, cutoff=None, table_path: str | None = None
) -> DataFrame:
    """The daily enrolment table as it stood at ``cutoff`` (None: after every delivery).

    Every delivered enrolment file is merged into a daily table kept as
    per-delivery sums (a file merged before is skipped), and the table is
    read back with only the files delivered at or before the cutoff.  With
    ``table_path`` an existing table is brought up to date in place.
    """
    inp = read_registry(spark, data_dir, feeds=("enrolment",))
    table = DailyTable(spark, table_path or work_path(spark, "enrolment-daily"), "enrolment")
    table.merge(inp.feed("enrolment"), inp.files())
    return table.read(as_of=cutoff)
