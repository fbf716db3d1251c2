"""Reports and models of both detector profiles keep to the flagged days they describe."""

import math
import os
from collections import Counter

import pytest

from pinpulse.config import BASE_FEATURES, BASE_FOREST, FEED_TABLES
from pinpulse.plans import cleaning, detectors, reports


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(folder):
        pytest.skip("sf0.001 is absent")
    return folder


def test_base_profile_reports(spark, small):
    days = detectors.ghost_villages(spark, small).collect()
    kinds = Counter(r.fraud_type for r in days)
    got = {r.fraud_type: (r.events, r.share) for r in reports.fraud_type_distribution(spark, small).collect()}
    assert got == {kind: (n, pytest.approx(n / len(days))) for kind, n in kinds.items()}
    states = sorted(Counter(r.state for r in days).items(), key=lambda x: (-x[1], x[0]))
    top = reports.top_anomaly_states(spark, small, k=3).collect()
    assert [(r.rank, r.state, r.events) for r in top] == [(i, *s) for i, s in enumerate(states[:3], 1)]
    rate = reports.rate_audit(spark, small).first()
    rows = cleaning.clean_enrolment_feed(spark, small).count()
    assert (rate.configured_rate, rate.achieved_rate) == (0.03, pytest.approx(len(days) / rows))
    assert rate.critical_share == pytest.approx(sum(r.risk_level == "CRITICAL" for r in days) / len(days))
    assert rate.critical_share + rate.high_share + rate.medium_share == pytest.approx(1)


def test_extended_profile(spark, small):
    days = detectors.ghost_villages_extended(spark, small).collect()
    scores = detectors.anomaly_scores_extended(spark, small).collect()
    n = len(scores)
    assert len(days) == n - 1 - math.floor(0.97 * (n - 1)) == sum(r.anomaly_score == -1 for r in scores)
    assert min(r.anomaly_confidence for r in days) > max(r.anomaly_confidence for r in scores if r.anomaly_score == 1)
    summary = reports.risk_summary_extended(spark, small).first()
    assert summary.total_suspicious_events == len(days)


def test_forest_nodes_and_their_use(spark, small):
    nodes = detectors.forest_model(spark, small).collect()
    assert len({r.tree for r in nodes}) == BASE_FOREST.trees
    splits = Counter(r.feature_name for r in nodes if not r.leaf)
    assert len(nodes) == 2 * sum(splits.values()) + BASE_FOREST.trees
    usage = {r.feature_name: (r.splits, r.share) for r in detectors.feature_usage(spark, small).collect()}
    assert usage == {f: (splits[f], pytest.approx(splits[f] / sum(splits.values()))) for f in BASE_FEATURES}


def test_approximate_dark_zones_are_cut_by_one_threshold(spark, small):
    counts = sorted(r.update_count for r in detectors.district_activity(spark, small).collect())
    flagged = [r.update_count for r in detectors.dark_zones_approx(spark, small).collect()]
    assert sorted(flagged) == [c for c in counts if c <= max(flagged)]
    assert abs(len(flagged) / len(counts) - 0.2) <= 0.01 + (counts.count(max(flagged)) + 1) / len(counts)


def test_trial_sample_is_repeatable_and_grows(spark, small):
    few, again, more = (Counter(map(tuple, cleaning.trial_run_sample(spark, small, nrows=n).collect())) for n in (50, 50, 80))
    assert few == again and few <= more and (few.total(), more.total()) == (50, 80)
    lines = spark.read.parquet(f"{small}/{FEED_TABLES['enrolment']}.parquet")
    assert more <= Counter(map(tuple, lines.select(*cleaning.trial_run_sample(spark, small).columns).collect()))
