"""Scoring newly landed enrolment days against a frozen forest and frozen cuts.

Whole-table quantiles are not defined on an unbounded stream, so the model
and its three cut points (the 97th percentile of all confidences and the
flagged rows' 50th and 75th) are fitted once on the history and frozen.
Each landed delivery's days then get their baselines from the last 29 rows
of their postal code in the daily table as it stood after that delivery (see
``replay``), are scored with the frozen forest, and are labelled and tiered with the frozen cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.config import BASE_FOREST
from pinpulse.functions.parsing import parse_day
from pinpulse.functions.rules import fraud_type_base, risk_level
from pinpulse.operators import features as FT
from pinpulse.operators import forest as FF
from pinpulse.operators.anomalies import run_detector
from pinpulse.session import durable
from pinpulse.sources.models import FrozenDetector
from pinpulse.streaming.committed import CommittedTables
from pinpulse.streaming.daily_table import DailyTable
from pinpulse.streaming.ingest import delivery_steps
from pinpulse.streaming.replay import days_after


def freeze(history: DataFrame) -> FrozenDetector:
    """Fit the base detector on a cleaned enrolment history and freeze it."""
    run = run_detector(FT.enrolment_features(history), BASE_FOREST, "base")
    return FrozenDetector(run.model, run.cut, run.cut_high, run.cut_critical)


def score_days(days: DataFrame, model: FrozenDetector, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score, label and tier days that have their baselines; the columns in ``keep`` stay."""
    fresh = FT.base_features(days, keep)
    scored = FF.score(fresh, model.forest)
    cut = F.lit(model.cut).cast("double")
    flag = F.col("anomaly_confidence") > cut
    return scored.select(
        *fresh.columns,
        F.when(flag, F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("anomaly_score"),
        "anomaly_confidence",
        F.when(flag, risk_level(F.col("anomaly_confidence"), F.lit(model.cut_high), F.lit(model.cut_critical))).alias("risk_level"),
        F.when(flag, fraud_type_base(F.col("spike_ratio"), F.col("adult_ratio"), F.col("child_spike"))).alias("fraud_type"),
    )


def scoring_step(table: DailyTable, model: FrozenDetector, scores: CommittedTables, files: DataFrame):
    """A micro-batch step: add the scored loadable days of its deliveries to the table ``days``.

    ``scored_in_batch`` numbers the deliveries from 0 in the order they came.  A
    micro-batch that Spark repeats after a failure is added once.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        steps = delivery_steps(batch, files)
        earlier = scores.read("deliveries")
        first = 0 if earlier is None else earlier.count()
        listed = batch.join(files.select("file_name"), "file_name", "left_semi").join(F.broadcast(steps), "file_name")
        new_keys = listed.select("step", parse_day("date").alias("date"), "pincode", "state", "district").where(
            F.col("date").isNotNull()
        )
        new_keys = durable(new_keys.distinct())
        out = score_days(days_after(table.read_steps(steps), new_keys), model, ("step",))
        numbered = out.withColumn("scored_in_batch", F.col("step") + F.lit(first - 1)).drop("step")
        scores.append(label=str(batch_id), days=numbered, deliveries=steps.select("file_name"))

    return step
