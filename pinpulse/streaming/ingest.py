"""Streaming jobs over a landing folder of delivered chunk files.

Each delivered chunk file lands in the feed's landing folder as one Parquet
file of its lines (text cells aligned by header name, as the batch source
produces them), named after the chunk file.  The streaming file source picks
files up oldest first; its checkpoint records which files were taken, so a
restarted job resumes where it stopped.  Each micro-batch merges its
deliveries into a :class:`DailyTable`, which keeps each file's sums apart and
skips files merged before; a replayed micro-batch therefore adds nothing twice.

A micro-batch merges all files that wait, so that a job catches up in a few
steps.  A further step per delivery (alerts, scores) needs the table as it stood
after each one: it numbers the deliveries of a micro-batch (``delivery_steps``) and
works through all of them in one job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinpulse.config import BURST_FACTOR
from pinpulse.operators import districts as D
from pinpulse.session import durable
from pinpulse.sources.feeds import feed_line_schema
from pinpulse.streaming.daily_table import DailyTable


#: Waiting files merged by one micro-batch.
FILES_AT_ONCE = 1_000


def landed_lines(spark: SparkSession, feed: str, landing_dir: str, files_at_once: int = FILES_AT_ONCE) -> DataFrame:
    """The feed's landing folder as a stream of lines, oldest deliveries first."""
    return (
        spark.readStream.schema(feed_line_schema(feed))
        .option("maxFilesPerTrigger", files_at_once)
        .option("latestFirst", False)
        # By default, files a week older than the newest one are ignored.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def start_ingest(
    spark: SparkSession,
    feed: str,
    landing_dir: str,
    files: DataFrame,
    table_path: str,
    checkpoint_path: str,
    after_merge: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each landed delivery into the daily table at ``table_path``, oldest first.

    ``files`` is the chunk-file list (file name, feed, delivery time); files
    that cleaning would skip (still uploading, over-long lines) are skipped
    here too, without stopping the stream.  ``after_merge`` runs after each
    merge with the micro-batch, which may hold many deliveries, and its id.
    """
    table = DailyTable(spark, table_path, feed)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, files)
        if after_merge is not None:
            after_merge(batch, batch_id)

    writer = landed_lines(spark, feed, landing_dir).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def delivery_steps(batch: DataFrame, files: DataFrame) -> DataFrame:
    """``file_name, step``: the deliveries of a micro-batch numbered from 1, oldest first."""
    times = files.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    named = batch.select("file_name").distinct().join(times, "file_name", "left")
    oldest_first = Window.orderBy(F.asc_nulls_last("delivered_at"), "file_name")
    return durable(named.select("file_name", F.row_number().over(oldest_first).alias("step")))


def burst_alerts(
    table: DailyTable, alerts_path: str, files: DataFrame, factor: float = BURST_FACTOR
) -> Callable[[DataFrame, int], None]:
    """After each merge, append district-days newly flagged as correction bursts.

    Each alert names the delivery that raised it (``file_name``) and has the counts as
    they stood after that delivery.  Only the districts named in the micro-batch can
    change, because each baseline series is one district name; late lines revise
    earlier days and the baselines after them.  A district-day is raised once.
    """
    spark = table.spark

    def raise_new(batch: DataFrame, batch_id: int) -> None:
        steps = delivery_steps(batch, files)
        flagged = D.bursts_by_step(table.read_steps(steps), factor)
        try:
            raised = spark.read.parquet(alerts_path).select("date", "state", "district")
            flagged = flagged.join(raised, ["date", "state", "district"], "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        alerts = flagged.join(F.broadcast(steps), "step").drop("step")
        alerts.withColumn("raised_in_batch", F.lit(int(batch_id))).write.mode("append").parquet(alerts_path)

    return raise_new


def current_bursts(table: DailyTable, factor: float = BURST_FACTOR) -> DataFrame:
    """Correction bursts over the daily table as it stands now."""
    return D.flag_bursts(D.burst_baseline(D.district_day_counts(table.read())), factor)
