"""Reports over the detectors' results: tiers, types, trends, maps, exports, summaries.

Each report takes the flagged enrolment days of one detector run (``profile``
'base' or 'extended') and aggregates them; summaries gather one-row counts of
several detectors by a tagged union and a single aggregate, without joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinpulse.config import BASE_FEATURES, CASE_COST_RUPEES, CRORE, DAILY_KEY, RISK_LEVELS
from pinpulse.operators import cleaning as C
from pinpulse.plans import detectors as PD
from pinpulse.plans import in_parallel
from pinpulse.sources.feeds import read_registry
from pinpulse.sources.sinks import stored

TIER_RANK = {"MEDIUM": 1, "HIGH": 2, "CRITICAL": 3}


def _flagged(spark, data_dir, profile="base") -> DataFrame:
    return PD.flagged_days(PD.profile_run(spark, data_dir, profile), profile)


def _share(counts: DataFrame, count_col: str) -> DataFrame:
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("share", F.try_divide(F.col(count_col).cast("double"), total.cast("double")))


def tier_rank(col: F.Column) -> F.Column:
    expr = None
    for level, rank in TIER_RANK.items():
        expr = F.when(col == F.lit(level), F.lit(rank)) if expr is None else expr.when(col == F.lit(level), F.lit(rank))
    return expr


def rank_tier(col: F.Column) -> F.Column:
    expr = None
    for level, rank in TIER_RANK.items():
        expr = F.when(col == F.lit(rank), F.lit(level)) if expr is None else expr.when(col == F.lit(rank), F.lit(level))
    return expr


def risk_counts_of(run) -> DataFrame:
    """rows_analysed, rows_flagged and flagged rows per tier, as one row."""
    analysed = run.scored.select(F.lit(1).alias("a"), F.lit(None).cast("string").alias("risk_level"))
    flagged = run.flagged.select(F.lit(0).alias("a"), "risk_level")
    both = analysed.unionByName(flagged)
    return both.agg(
        F.sum("a").cast("bigint").alias("rows_analysed"),
        F.count("risk_level").alias("rows_flagged"),
        *[F.count_if(F.col("risk_level") == F.lit(t)).alias(t.lower()) for t in RISK_LEVELS],
    ).select(
        F.coalesce("rows_analysed", F.lit(0)).cast("bigint").alias("rows_analysed"),
        "rows_flagged", "critical", "high", "medium",
    )


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned enrolment days analysed, flagged, and flagged per risk tier."""
    return risk_counts_of(PD.profile_run(spark, data_dir, "base"))


def summary_counts(parts: dict[str, DataFrame]) -> DataFrame:
    """One row of counts from named one-column-free DataFrames, by a tagged union."""
    tagged = [df.select(F.lit(name).alias("part")) for name, df in parts.items()]
    both = reduce(DataFrame.unionByName, tagged)
    return both.agg(*[F.count_if(F.col("part") == F.lit(name)).cast("bigint").alias(name) for name in parts])


def risk_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row run summary: unusual days, critical ones, burst district-days, dark zones."""
    run, rules = in_parallel(
        lambda: PD.profile_run(spark, data_dir, "base"),
        lambda: PD.demographic_rules(PD._clean(spark, data_dir, "demographic")),
    )
    counts = summary_counts(
        {
            "total_ghost_villages": run.flagged,
            "critical_threats": run.flagged.where(F.col("risk_level") == "CRITICAL"),
            "syndicate_locations": rules["syndicates"],
            "digital_dark_zones": rules["dark_zones"],
        }
    )
    return stored(counts, out_dir, "risk_summary")


def risk_summary_extended(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row summary of the extended profile, with biometric gaps."""
    run, rules = in_parallel(
        lambda: PD.profile_run(spark, data_dir, "extended"), lambda: PD.rule_results(spark, data_dir)
    )
    counts = summary_counts(
        {
            "total_suspicious_events": run.flagged,
            "critical_threats": run.flagged.where(F.col("risk_level") == "CRITICAL"),
            "syndicate_locations": rules["syndicates"],
            "digital_dark_zones": rules["dark_zones"],
            "biometric_gaps": rules["biometric_gaps"],
        }
    )
    return stored(counts, out_dir, "risk_summary_extended")


def risk_tier_distribution(spark: SparkSession, data_dir: str, profile: str = "base") -> DataFrame:
    """Flagged days per risk tier, with each tier's share."""
    counts = _flagged(spark, data_dir, profile).groupBy("risk_level").agg(F.count(F.lit(1)).alias("events"))
    return _share(counts, "events")


def fraud_type_distribution(spark: SparkSession, data_dir: str, profile: str = "base") -> DataFrame:
    """Flagged days per fraud type, with each type's share (the diversity check)."""
    counts = _flagged(spark, data_dir, profile).groupBy("fraud_type").agg(F.count(F.lit(1)).alias("events"))
    return _share(counts, "events")


def gap_severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance-gap districts per severity, with each severity's share."""
    gaps = PD.biometric_compliance_gaps(spark, data_dir)
    counts = gaps.groupBy("severity").agg(F.count(F.lit(1)).alias("districts"))
    return _share(counts, "districts")


def anomaly_trend(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Flagged days per day, week (from Monday) or month, with the critical ones."""
    if grain not in ("day", "week", "month"):
        raise ValueError("grain must be 'day', 'week' or 'month'")
    period = F.col("date") if grain == "day" else F.date_trunc(grain, F.col("date")).cast("date")
    return (
        _flagged(spark, data_dir)
        .groupBy(period.alias("period"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("risk_level") == "CRITICAL").alias("critical"),
        )
    )


def anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (state, district): flagged days, highest confidence and worst tier."""
    return (
        _flagged(spark, data_dir)
        .groupBy("state", "district")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("anomaly_confidence").alias("max_confidence"),
            F.max(tier_rank(F.col("risk_level"))).alias("worst"),
        )
        .select("state", "district", "events", "max_confidence", rank_tier(F.col("worst")).alias("worst_risk"))
    )


def location_risk_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every postal code graded Low / Medium / High / Extreme by its worst tier."""
    run = PD.profile_run(spark, data_dir, "base")
    codes = run.scored.select("pincode", F.lit(None).cast("int").alias("rank"))
    flagged = run.flagged.select("pincode", tier_rank(F.col("risk_level")).alias("rank"))
    worst = codes.unionByName(flagged).groupBy("pincode").agg(
        F.count("rank").alias("flagged_days"), F.max("rank").alias("worst")
    )
    grade = (
        F.when(F.col("worst") == 3, F.lit("Extreme"))
        .when(F.col("worst") == 2, F.lit("High"))
        .when(F.col("worst") == 1, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    return worst.select("pincode", "flagged_days", grade.alias("grade"))


PRIORITY_COLUMNS = [
    *DAILY_KEY, "total_enrolment", "spike_ratio", "adult_ratio", "child_spike",
    "anomaly_confidence", "risk_level", "fraud_type",
]


def priority_cases(
    spark: SparkSession,
    data_dir: str,
    profile: str = "base",
    levels=("CRITICAL", "HIGH"),
    states=None,
    date_from=None,
    date_to=None,
    out_dir: str | None = None,
) -> DataFrame:
    """Critical and high-risk days for field investigation, optionally filtered.

    With ``out_dir`` the cases are also written as comma-separated files with
    a header, most suspicious first.
    """
    df = _flagged(spark, data_dir, profile).where(F.col("risk_level").isin(list(levels)))
    if states:
        df = df.where(F.col("state").isin(list(states)))
    if date_from is not None:
        df = df.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        df = df.where(F.col("date") <= F.lit(date_to).cast("date"))
    cases = df.select(*PRIORITY_COLUMNS)
    if out_dir:
        from pinpulse.sources.sinks import write_delimited

        write_delimited(cases, out_dir, [F.desc("anomaly_confidence"), *DAILY_KEY])
    return cases


def exposure_estimate(
    spark: SparkSession, data_dir: str, profile: str = "base", per_case: int = CASE_COST_RUPEES
) -> DataFrame:
    """Critical and high-risk days times a cost per case, also in crores."""
    cases = _flagged(spark, data_dir, profile).agg(
        F.count_if(F.col("risk_level").isin("CRITICAL", "HIGH")).cast("bigint").alias("cases")
    )
    exposure = F.col("cases") * F.lit(int(per_case)).cast("bigint")
    return cases.select(
        "cases",
        F.lit(int(per_case)).cast("bigint").alias("per_case"),
        exposure.alias("exposure"),
        (exposure.cast("double") / F.lit(float(CRORE))).alias("exposure_crore"),
    )


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records analysed over all cleaned feeds and issues over all detectors."""
    enrol, demo, bio = in_parallel(
        lambda: PD._clean(spark, data_dir, "enrolment"),
        lambda: PD._clean(spark, data_dir, "demographic"),
        lambda: PD.biometric_counts(spark, data_dir),
    )
    rules = PD.all_rules(demo, bio)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counted = [
        *[df.select(one.alias("records"), none.alias("issues")) for df in (enrol, demo)],
        bio.select(F.col("update_count").alias("records"), none.alias("issues")),
        *[df.select(none.alias("records"), one.alias("issues")) for df in (PD.base_run(enrol).flagged, *rules.values())],
    ]
    return reduce(DataFrame.unionByName, counted).agg(
        F.coalesce(F.sum("records"), none).alias("records_analysed"), F.coalesce(F.sum("issues"), none).alias("issues")
    )


def confidence_profile(spark: SparkSession, data_dir: str, profile: str = "base") -> DataFrame:
    """Lowest and highest confidence of flagged days and the two tier cut points."""
    run = PD.profile_run(spark, data_dir, profile)
    stats = run.flagged.agg(F.min("anomaly_confidence").alias("min_confidence"), F.max("anomaly_confidence").alias("max_confidence"))
    return stats.select(
        "min_confidence",
        "max_confidence",
        F.lit(run.cut_high).cast("double").alias("cut_high"),
        F.lit(run.cut_critical).cast("double").alias("cut_critical"),
    )


def top_threats(spark: SparkSession, data_dir: str, profile: str = "base", k: int = 20, level: str | None = None) -> DataFrame:
    """The k most suspicious flagged days, optionally of one risk tier (rank 1 first)."""
    df = _flagged(spark, data_dir, profile)
    if level:
        df = df.where(F.col("risk_level") == F.lit(level))
    order = [F.desc("anomaly_confidence"), *[F.asc(c) for c in DAILY_KEY]]
    top = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *DAILY_KEY, "total_enrolment", "spike_ratio", "anomaly_confidence", "risk_level", "fraud_type",
    )


def top_anomaly_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k states with the most flagged days (ties by name)."""
    counts = _flagged(spark, data_dir).groupBy("state").agg(F.count(F.lit(1)).alias("events"))
    order = [F.desc("events"), F.asc("state")]
    top = counts.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "state", "events")


def spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, mean and highest spike ratio of flagged days, and where the highest is."""
    df = _flagged(spark, data_dir)
    stats = df.agg(
        F.min("spike_ratio").alias("min_spike"),
        F.avg("spike_ratio").alias("mean_spike"),
        F.max("spike_ratio").alias("max_spike"),
    )
    where = (
        df.orderBy(F.desc("spike_ratio"), F.asc("date"), F.asc("pincode"), F.asc("state"), F.asc("district"))
        .limit(1)
        .select(F.col("pincode").alias("max_pincode"), F.col("date").alias("max_date"))
    )
    return stats.select(
        "min_spike", "mean_spike", "max_spike",
        where.select("max_pincode").scalar().alias("max_pincode"),
        where.select("max_date").scalar().alias("max_date"),
    )


def rate_audit(spark: SparkSession, data_dir: str, profile: str = "base", rate: float = 0.03) -> DataFrame:
    """Achieved against configured anomaly rate, and the tier split."""
    counts = risk_counts_of(PD.profile_run(spark, data_dir, profile))
    flagged = F.col("rows_flagged").cast("double")
    return counts.select(
        F.lit(float(rate)).alias("configured_rate"),
        F.try_divide(flagged, F.col("rows_analysed").cast("double")).alias("achieved_rate"),
        F.try_divide(F.col("critical").cast("double"), flagged).alias("critical_share"),
        F.try_divide(F.col("high").cast("double"), flagged).alias("high_share"),
        F.try_divide(F.col("medium").cast("double"), flagged).alias("medium_share"),
    )


def state_concentration_audit(spark: SparkSession, data_dir: str, limit: float = 0.20) -> DataFrame:
    """Each state's share of flagged days and whether it exceeds the limit."""
    counts = _flagged(spark, data_dir).groupBy("state").agg(F.count(F.lit(1)).alias("events"))
    return _share(counts, "events").withColumn("over_limit", F.col("share") > F.lit(float(limit)))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean of each base model input, for flagged and unflagged days."""
    scored = PD.profile_run(spark, data_dir, "base").scored
    return scored.groupBy("anomaly_score").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in BASE_FEATURES],
    )


def dataset_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which detector uses which cleaned feed, and the share of its rows it counts."""
    inp = read_registry(spark, data_dir)
    enrol = C.clean_feed(inp, "enrolment")
    demo = C.clean_feed(inp, "demographic")
    bio = C.clean_feed(inp, "biometric")
    placed = F.col("state").isNotNull() & F.col("district").isNotNull()
    parts = [
        enrol.select(F.lit("enrolment").alias("feed"), F.lit(True).alias("placed")),
        demo.select(F.lit("demographic").alias("feed"), F.lit(True).alias("placed")),
        bio.select(F.lit("biometric").alias("feed"), placed.alias("placed")),
    ]
    per_feed = reduce(DataFrame.unionByName, parts).groupBy("feed").agg(
        F.count(F.lit(1)).alias("cleaned_rows"), F.count_if("placed").alias("placed_rows")
    )
    uses = spark.createDataFrame(
        [
            ("ghost_villages", "enrolment", False),
            ("correction_syndicates", "demographic", False),
            ("digital_dark_zones", "demographic", False),
            ("biometric_compliance_gaps", "biometric", True),
        ],
        "detector string, feed string, needs_place boolean",
    )
    joined = uses.join(per_feed, "feed", "left")
    cleaned = F.coalesce(F.col("cleaned_rows"), F.lit(0)).cast("bigint")
    used = F.when(F.col("needs_place"), F.coalesce(F.col("placed_rows"), F.lit(0))).otherwise(cleaned).cast("bigint")
    return joined.select(
        "detector", "feed", used.alias("rows_used"), cleaned.alias("cleaned_rows"),
        F.try_divide(used.cast("double"), cleaned.cast("double")).alias("usage"),
    )
