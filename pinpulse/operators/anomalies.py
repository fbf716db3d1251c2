"""From model inputs to flagged, tiered and typed enrolment days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.config import DAILY_KEY, ForestSettings
from pinpulse.functions.rules import fraud_type_base, fraud_type_extended, risk_level
from pinpulse.operators import forest as fixed
from pinpulse.operators.fractional_forest import fit_and_score_fractional
from pinpulse.operators.quantiles import exact_percentiles
from pinpulse.session import durable


@dataclass
class ForestRun:
    """Result of one detector run: every row scored, and the flagged rows."""

    scored: DataFrame   # inputs + anomaly_confidence + anomaly_score, every row
    flagged: DataFrame  # anomaly_score = -1 rows with risk_level and fraud_type
    rows: int
    cut: float | None
    model: object
    cut_high: float | None = None
    cut_critical: float | None = None


def spread(features: DataFrame) -> DataFrame:
    """Checkpoint the model inputs, spread evenly over the cluster's cores.

    Fitting and scoring are CPU-bound per row, and the upstream windows are
    partitioned by postal code, so rows are dealt round-robin before they are
    materialised; later stages read the checkpoint instead of the plan.
    """
    cores = features.sparkSession.sparkContext.defaultParallelism
    return durable(features.repartition(max(2, cores)))


def label_anomalies(scored: DataFrame, cut: float | None) -> DataFrame:
    """anomaly_score -1 when the confidence is strictly above the cut, else 1."""
    flag = F.col("anomaly_confidence") > F.lit(cut) if cut is not None else F.lit(False)
    return scored.withColumn("anomaly_score", F.when(flag, F.lit(-1)).otherwise(F.lit(1)).cast("int"))


def tier_and_type(flagged: DataFrame, cut_high, cut_critical, profile: str) -> DataFrame:
    """Add risk_level (from the flagged rows' own quantiles) and fraud_type."""
    hi = F.lit(cut_high).cast("double")
    crit = F.lit(cut_critical).cast("double")
    if profile == "extended":
        ftype = fraud_type_extended(
            F.col("spike_ratio"), F.col("adult_ratio"), F.col("child_spike"),
            F.col("infant_ratio"), F.col("is_weekend"),
        )
    else:
        ftype = fraud_type_base(F.col("spike_ratio"), F.col("adult_ratio"), F.col("child_spike"))
    return flagged.withColumn("risk_level", risk_level(F.col("anomaly_confidence"), hi, crit)).withColumn(
        "fraud_type", ftype
    )


def run_detector(
    features: DataFrame,
    settings: ForestSettings,
    profile: str,
    inputs: tuple[str, ...] | None = None,
    materialized: bool = False,
) -> ForestRun:
    """Fit the profile's forest, score every row, cut at the contamination rate.

    ``inputs`` names the columns the forest sees, when they differ from the
    reported features (the extended profile fits on scaled copies but
    reports and types on unscaled values).  ``materialized`` says the
    features are already a spread, checkpointed table (see ``spread``).
    """
    inputs = tuple(inputs or settings.features)
    feats = features if materialized else spread(features)
    n = feats.count()
    if isinstance(settings.max_samples, float) and settings.max_samples < 1.0:
        scored, model = fit_and_score_fractional(
            feats, inputs, DAILY_KEY, settings.trees, settings.max_samples, settings.seed, n=n, keep=feats.columns
        )
    else:
        model = fixed.fit_fixed_forest(
            feats, inputs, DAILY_KEY, settings.trees, int(settings.max_samples), settings.seed, n=n
        )
        scored = fixed.score(feats, model)
    scored = durable(scored)
    (cut,) = exact_percentiles(scored, "anomaly_confidence", [1.0 - settings.contamination], n=n)
    labelled = label_anomalies(scored, cut)
    flagged = labelled.where(F.col("anomaly_score") == -1)
    m = flagged.count()
    cut_high = cut_critical = None
    if m:
        cut_high, cut_critical = exact_percentiles(flagged, "anomaly_confidence", [0.5, 0.75], n=m)
    tiered = tier_and_type(flagged, cut_high, cut_critical, profile)
    return ForestRun(labelled, tiered, n, cut, model, cut_high, cut_critical)
