"""Detector jobs over the cleaned feeds.

Rule-based detectors work on districts of the demographic and biometric
feeds; the model-based detector scores postal-code days of the enrolment feed
with an isolation forest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.config import (
    BASE_FOREST,
    DAILY_KEY,
    DARK_ZONE_QUANTILE,
    EXTENDED_FOREST,
    FEED_MEASURES,
    GAP_QUANTILE,
)
from pinpulse.operators import cleaning as C
from pinpulse.operators import districts as D
from pinpulse.operators import features as FT
from pinpulse.operators.anomalies import ForestRun, label_anomalies, run_detector, spread
from pinpulse.operators.forest import FixedForest, fit_fixed_forest, forest_nodes_frame, score
from pinpulse.plans import in_parallel
from pinpulse.session import durable
from pinpulse.sources.feeds import read_registry
from pinpulse.sources.models import FrozenDetector, load_detector, save_detector
from pinpulse.sources.sinks import default_out_dir, stored

DEMO = FEED_MEASURES["demographic"]
BIO = FEED_MEASURES["biometric"]
LEAST_ACTIVE = ["update_count", "state", "district"]


# ---------------------------------------------------------------- demographic


def _clean(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The feed's cleaned table, materialised once.

    Detectors read a cleaned table in several branches (a cut and the rows
    it filters, positions and the windows over them); reading a checkpoint
    keeps the raw lines from being parsed once per branch.
    """
    return durable(C.clean_feed(read_registry(spark, data_dir, feeds=(feed,)), feed))


def burst_days(clean_demo: DataFrame, series=("district",), by_volume: bool = False) -> DataFrame:
    counts = D.district_day_counts(clean_demo, DEMO if by_volume else None)
    return D.burst_baseline(counts, series)


def district_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district-day's count of correcting postal codes, baseline and spike."""
    return burst_days(_clean(spark, data_dir, "demographic"))


def correction_syndicates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """District-days with more than three times their baseline of correcting codes.

    The baseline series is the district name alone, as the detector has
    always grouped it; see ``correction_syndicates_by_state`` for the
    per-state reading.
    """
    bursts = D.flag_bursts(burst_days(_clean(spark, data_dir, "demographic")))
    return stored(bursts, out_dir, "correction_syndicates", ["date", "state", "district"])


def correction_syndicates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction bursts with each (state, district) as its own baseline series."""
    return D.flag_bursts(burst_days(_clean(spark, data_dir, "demographic"), series=("state", "district")))


def correction_syndicates_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction bursts measured by corrections made, not by active codes."""
    return D.flag_bursts(burst_days(_clean(spark, data_dir, "demographic"), by_volume=True))


def demographic_district_activity(clean_demo: DataFrame) -> DataFrame:
    return D.district_counts(clean_demo, DEMO, "total_corrections")


def biometric_activity(clean_bio: DataFrame) -> DataFrame:
    return D.district_counts(clean_bio, BIO, "total_updates")


def biometric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``biometric_activity`` of the raw feed, with one row stored per district.

    The lines are counted as they are read, and never stored themselves.
    Rows without a place are counted too, under null names.
    """
    clean = C.clean_feed(read_registry(spark, data_dir, feeds=("biometric",)), "biometric")
    return durable(D.district_counts(clean, BIO, "total_updates", drop_null_places=False))


def placed(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("state").isNotNull() & F.col("district").isNotNull())


def district_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal-code days with corrections per (state, district), and corrections made."""
    return demographic_district_activity(_clean(spark, data_dir, "demographic"))


def biometric_district_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biometric update rows per (state, district), and updates made."""
    return placed(biometric_counts(spark, data_dir))


def digital_dark_zones(
    spark: SparkSession, data_dir: str, p: float = DARK_ZONE_QUANTILE, out_dir: str | None = None
) -> DataFrame:
    """The least active fifth of districts by postal-code days with corrections."""
    zones = D.dark_zones(demographic_district_activity(_clean(spark, data_dir, "demographic")), p)
    return stored(zones, out_dir, "digital_dark_zones", LEAST_ACTIVE)


def dark_zones_approx(
    spark: SparkSession, data_dir: str, p: float = DARK_ZONE_QUANTILE, rank_error: float = 0.01
) -> DataFrame:
    """Dark zones with an approximate cut of bounded rank error, for very many districts."""
    counts = demographic_district_activity(_clean(spark, data_dir, "demographic"))
    return D.dark_zones(counts, p, approx_rank_error=rank_error / 2.0)


def biometric_compliance_gaps(
    spark: SparkSession, data_dir: str, p: float = GAP_QUANTILE, out_dir: str | None = None
) -> DataFrame:
    """The bottom 15% of districts by biometric rows, graded by severity."""
    counts = placed(biometric_counts(spark, data_dir)).select("state", "district", "update_count")
    return stored(D.compliance_gaps(counts, p, inclusive=True), out_dir, "biometric_compliance_gaps", LEAST_ACTIVE)


def biometric_compliance_gaps_strict(spark: SparkSession, data_dir: str, p: float = GAP_QUANTILE) -> DataFrame:
    """Compliance gaps with strict comparisons throughout."""
    counts = placed(biometric_counts(spark, data_dir)).select("state", "district", "update_count")
    return D.compliance_gaps(counts, p, inclusive=False)


def activity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cut points of district activity for the demographic and biometric feeds."""
    demo, bio = in_parallel(lambda: _clean(spark, data_dir, "demographic"), lambda: biometric_counts(spark, data_dir))
    return D.activity_cuts(demographic_district_activity(demo), "demographic").unionByName(
        D.activity_cuts(placed(bio), "biometric")
    )


def demographic_rules(demo: DataFrame) -> dict[str, DataFrame]:
    """The two detectors that read the cleaned demographic feed."""
    return {
        "syndicates": D.flag_bursts(burst_days(demo)),
        "dark_zones": D.dark_zones(demographic_district_activity(demo), DARK_ZONE_QUANTILE),
    }


def all_rules(demo: DataFrame, bio_counts: DataFrame) -> dict[str, DataFrame]:
    """The three rule-based detectors on cleaned corrections and ``biometric_counts``."""
    gaps = D.compliance_gaps(placed(bio_counts).select("state", "district", "update_count"), GAP_QUANTILE)
    return {**demographic_rules(demo), "biometric_gaps": gaps}


def rule_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three rule-based detectors' outputs, each feed cleaned once."""
    demo, bio = in_parallel(
        lambda: _clean(spark, data_dir, "demographic"), lambda: biometric_counts(spark, data_dir)
    )
    return all_rules(demo, bio)


def affected_districts_of(results: dict[str, DataFrame]) -> DataFrame:
    """Distinct flagged districts with the detectors that flagged each."""
    tags = ("syndicates", "dark_zones", "biometric_gaps")
    parts = [
        results[t].select("state", "district", *[F.lit(t == u).alias(f"in_{u}") for u in tags])
        for t in tags
    ]
    flags = reduce(DataFrame.unionByName, parts).groupBy("state", "district").agg(
        *[F.bool_or(f"in_{t}").alias(f"in_{t}") for t in tags]
    )
    count = sum((F.col(f"in_{t}").cast("int") for t in tags[1:]), F.col(f"in_{tags[0]}").cast("int"))
    return flags.select("state", "district", *[f"in_{t}" for t in tags], count.alias("detectors"))


def affected_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district flagged by any rule-based detector, once, with its detectors."""
    return affected_districts_of(rule_results(spark, data_dir))


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts per combination of rule-based detectors that flagged them."""
    a = affected_districts_of(rule_results(spark, data_dir))
    return a.groupBy("in_syndicates", "in_dark_zones", "in_biometric_gaps").agg(
        F.count(F.lit(1)).alias("districts")
    )


# ---------------------------------------------------------------- enrolment


def clean_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "enrolment")


def enrolment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baselines and ratio features of every cleaned enrolment day."""
    return FT.enrolment_features(clean_enrolment(spark, data_dir))


def enrolment_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended profile's features: base ones plus infant share and velocity."""
    return FT.enrolment_features_extended(clean_enrolment(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten extended model inputs scaled to mean 0 and population sd 1."""
    feats = spread(FT.enrolment_features_extended(clean_enrolment(spark, data_dir)))
    return FT.standardize(feats, EXTENDED_FOREST.features)


def base_run(clean: DataFrame) -> ForestRun:
    """The base detector: eight unscaled inputs, 100 trees of 256 rows."""
    return run_detector(FT.enrolment_features(clean), BASE_FOREST, "base")


def extended_run(clean: DataFrame) -> ForestRun:
    """The extended detector: ten scaled inputs, 150 trees on 80% of the rows."""
    base = spread(FT.enrolment_features_extended(clean))
    feats = FT.with_standardized(base, EXTENDED_FOREST.features)
    inputs = tuple("z_" + c for c in EXTENDED_FOREST.features)
    return run_detector(feats, EXTENDED_FOREST, "extended", inputs=inputs, materialized=True)


GHOST_COLUMNS = [
    *DAILY_KEY, "total_enrolment", "age_0_5", "age_5_17", "age_18_greater",
    "rolling_avg_7d", "rolling_avg_30d", "spike_ratio", "adult_ratio", "child_spike",
    "day_of_week", "is_weekend", "deviation_7d", "deviation_30d",
    "anomaly_score", "anomaly_confidence", "risk_level", "fraud_type",
]
GHOST_EXTENDED_COLUMNS = [
    *DAILY_KEY, "total_enrolment", "age_0_5", "age_5_17", "age_18_greater",
    "rolling_avg_7d", "rolling_avg_30d", "spike_ratio", "adult_ratio", "child_spike",
    "deviation_7d", "is_weekend", "infant_ratio", "velocity",
    "anomaly_score", "anomaly_confidence", "risk_level", "fraud_type",
]
def suspicious_first() -> list:
    """Most suspicious first; ties in key order."""
    return [F.desc("anomaly_confidence"), *DAILY_KEY]


def profile_run(spark: SparkSession, data_dir: str, profile: str = "base") -> ForestRun:
    clean = clean_enrolment(spark, data_dir)
    return extended_run(clean) if profile == "extended" else base_run(clean)


def flagged_days(run: ForestRun, profile: str = "base") -> DataFrame:
    cols = GHOST_EXTENDED_COLUMNS if profile == "extended" else GHOST_COLUMNS
    return run.flagged.select(*cols)


def ghost_villages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusual postal-code enrolment days, ranked, tiered and typed (base profile)."""
    flagged = flagged_days(profile_run(spark, data_dir, "base"))
    return stored(flagged, out_dir, "ghost_villages", suspicious_first()).orderBy(*suspicious_first())


def ghost_villages_extended(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusual enrolment days under the extended profile."""
    flagged = flagged_days(profile_run(spark, data_dir, "extended"), "extended")
    return stored(flagged, out_dir, "ghost_villages_extended", suspicious_first()).orderBy(*suspicious_first())


def scores_of(run: ForestRun) -> DataFrame:
    return run.scored.select(*DAILY_KEY, "anomaly_confidence", "anomaly_score")


def anomaly_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every cleaned enrolment day's base-forest confidence and label.

    With ``model_dir``, the forest and the cut stored there by ``forest_model``
    are used, and none is fitted.
    """
    if model_dir is None:
        return scores_of(profile_run(spark, data_dir, "base"))
    detector = load_detector(spark, model_dir)
    scored = score(FT.enrolment_features(clean_enrolment(spark, data_dir)), detector.forest)
    return label_anomalies(scored, detector.cut).select(*DAILY_KEY, "anomaly_confidence", "anomaly_score")


def anomaly_scores_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned enrolment day's extended-forest confidence and label."""
    return scores_of(profile_run(spark, data_dir, "extended"))


def anomaly_cut_approx(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Anomaly labels from an approximate 97th-percentile cut of bounded rank error."""
    from pinpulse.operators.quantiles import table_cut

    scored = profile_run(spark, data_dir, "base").scored.select(*DAILY_KEY, "anomaly_confidence")
    cut = table_cut(scored, "anomaly_confidence", 1.0 - BASE_FOREST.contamination, rank_error / 2.0)
    return scored.withColumn(
        "anomaly_score", F.when(F.col("anomaly_confidence") > cut, F.lit(-1)).otherwise(F.lit(1)).cast("int")
    )


def named_nodes(spark: SparkSession, model: FixedForest) -> DataFrame:
    """The forest's nodes (tree, node, depth, feature, split, size, leaf) with the name of the split input."""
    names = F.element_at(F.array(*[F.lit(c) for c in model.features]), F.col("feature") + 1)
    return forest_nodes_frame(spark, model).withColumn("feature_name", F.when(F.col("feature") >= 0, names))


def forest_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the base forest, store it with its cuts, and return it as a table of nodes.

    It is stored under ``out_dir`` (default ``<warehouse>/registry``), from where
    ``anomaly_scores`` and the stream can use it again.
    """
    run = profile_run(spark, data_dir, "base")
    save_detector(spark, FrozenDetector(run.model, run.cut, run.cut_high, run.cut_critical), out_dir or default_out_dir(spark))
    return named_nodes(spark, run.model)


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input's share of the base forest's split nodes."""
    feats = FT.enrolment_features(clean_enrolment(spark, data_dir))
    model = fit_fixed_forest(feats, BASE_FOREST.features, DAILY_KEY, BASE_FOREST.trees, BASE_FOREST.max_samples, BASE_FOREST.seed)
    nodes = named_nodes(spark, model).where(~F.col("leaf"))
    feats = spark.createDataFrame(
        [(i, c) for i, c in enumerate(BASE_FOREST.features)], "feature int, feature_name string"
    )
    per = nodes.groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))
    total = nodes.agg(F.count(F.lit(1))).scalar()
    return (
        feats.join(per, "feature", "left")
        .select(
            "feature_name",
            F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"),
            F.try_divide(F.coalesce("splits", F.lit(0)).cast("double"), total.cast("double")).alias("share"),
        )
    )


def reproducibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the base detector twice, the second time on reordered, repartitioned
    input, and count output rows that differ between the runs (both must be 0)."""
    clean = clean_enrolment(spark, data_dir)
    first = flagged_days(base_run(clean))
    shuffled = clean.repartition(7, F.xxhash64(F.lit(7), *DAILY_KEY)).sortWithinPartitions(F.desc("total_enrolment"))
    second = flagged_days(base_run(shuffled))
    only_first = first.exceptAll(second).agg(F.count(F.lit(1)).alias("rows_only_in_first"))
    only_second = second.exceptAll(first).agg(F.count(F.lit(1)).alias("rows_only_in_second"))
    a = only_first.first()[0]
    b = only_second.first()[0]
    return spark.createDataFrame([(a, b)], "rows_only_in_first bigint, rows_only_in_second bigint")


def forest_fractional_model(spark: SparkSession, data_dir: str, row_budget: int | None = None) -> DataFrame:
    """Fit the extended forest (150 trees, 80% of the rows each) and score every row.

    Trees whose sample fits ``row_budget`` rows grow whole in one task per
    tree batch; larger ones grow their upper levels in Spark, level by level,
    until every open node fits the budget, and finish as subtrees in tasks.
    Output: each day's key, its confidence, and the plan the fit used.
    """
    from pinpulse.operators.fractional_forest import ROW_BUDGET, fit_and_score_fractional

    feats = FT.with_standardized(spread(FT.enrolment_features_extended(clean_enrolment(spark, data_dir))), EXTENDED_FOREST.features)
    inputs = tuple("z_" + c for c in EXTENDED_FOREST.features)
    scored, model = fit_and_score_fractional(
        feats, inputs, DAILY_KEY, EXTENDED_FOREST.trees, float(EXTENDED_FOREST.max_samples), EXTENDED_FOREST.seed,
        row_budget=row_budget or ROW_BUDGET,
    )
    return scored.select(
        *DAILY_KEY,
        "anomaly_confidence",
        F.lit(model.plan).alias("plan"),
        F.lit(model.trees).alias("trees"),
    )
