"""The batch entry points write committed runs whose tables match the queries."""

import os

import pytest
from builders import line, registry, write_registry

from pinpulse.plans import cleaning, detectors, runs
from pinpulse.sources.sinks import latest_run, read_table


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(folder):
        pytest.skip("sf0.001 is absent")
    return folder


def test_registry_run_tables(spark, small, scratch_dir):
    out = f"{scratch_dir}/results"
    listed = {r.table: r.rows for r in runs.registry_run(spark, small, out_dir=out).collect()}
    assert latest_run(spark, out) is not None
    assert set(listed) >= {"cleaned_enrolment", "ghost_villages", "correction_syndicates", "system_summary"}
    assert listed["ghost_villages"] == detectors.ghost_villages(spark, small).count()
    assert listed["correction_syndicates"] == detectors.correction_syndicates(spark, small).count()
    summary = read_table(spark, out, "system_summary").first()
    assert summary.total_ghost_villages == listed["ghost_villages"]
    assert summary.biometric_gaps == listed["biometric_compliance_gaps"]
    ghosts = read_table(spark, out, "ghost_villages").collect()
    assert all(a.anomaly_confidence >= b.anomaly_confidence for a, b in zip(ghosts, ghosts[1:]))


def test_one_unreadable_feed_stops_neither_run(spark, scratch_dir):
    # The lines, and the broken table, are made up for the test.
    rows = {"enrolment": [line("e.csv", "01-03-2025", "S", "A", "1", "1", "1", "1")], "demographic": [line("d.csv", "01-03-2025", "S", "A", "1", "1", "1")]}
    write_registry(registry(spark, rows), scratch_dir)
    with open(os.path.join(scratch_dir, "biometric_rows.parquet", "part-broken.parquet"), "wb") as broken:
        broken.write(b"not a table")
    listed = {r.table: r.rows for r in runs.registry_run(spark, scratch_dir, out_dir=f"{scratch_dir}/results").collect()}
    assert listed["cleaned_enrolment"] == listed["cleaned_demographic"] == listed["digital_dark_zones"] == 1
    assert not {"cleaned_biometric", "biometric_compliance_gaps"} & set(listed)
    summary = read_table(spark, f"{scratch_dir}/results", "system_summary").first()
    assert summary.digital_dark_zones == 1 and summary.biometric_gaps == 0
    report = {r.feed: r.cleaned_rows for r in cleaning.cleaning_run(spark, scratch_dir, out_dir=f"{scratch_dir}/cleaned").collect()}
    assert report == {"enrolment": 1, "demographic": 1, "biometric": 0}


def test_cleaning_run_replaces_tables(spark, small, scratch_dir):
    out = f"{scratch_dir}/cleaned"
    first = {r.feed: r.cleaned_rows for r in cleaning.cleaning_run(spark, small, out_dir=out).collect()}
    run_one = latest_run(spark, out)
    again = {r.feed: r.cleaned_rows for r in cleaning.cleaning_run(spark, small, out_dir=out).collect()}
    assert first == again and latest_run(spark, out) != run_one
    assert read_table(spark, out, "cleaned_enrolment").count() == first["enrolment"]


def in_order(rows, key):
    return all(key(a) <= key(b) for a, b in zip(rows, rows[1:]))


def test_results_are_written_in_order(spark, small, scratch_dir):
    day_first = lambda r: (r.date, r.state, r.district)
    least_active = lambda r: (r.update_count, r.state, r.district)
    orders = {
        "cleaned_enrolment": (cleaning.clean_enrolment_feed, lambda r: (r.pincode, r.date, r.state, r.district)),
        "cleaned_demographic": (cleaning.clean_demographic_feed, lambda r: (r.date, r.pincode, r.state, r.district)),
        "cleaned_biometric": (cleaning.clean_biometric_feed, lambda r: 0),
        "correction_syndicates": (detectors.correction_syndicates, day_first),
        "digital_dark_zones": (detectors.digital_dark_zones, least_active),
        "biometric_compliance_gaps": (detectors.biometric_compliance_gaps, least_active),
        "ghost_villages": (detectors.ghost_villages, lambda r: -r.anomaly_confidence),
    }
    for name, (query, key) in orders.items():
        returned = query(spark, small, out_dir=scratch_dir)
        rows = read_table(spark, scratch_dir, name).collect()
        assert in_order(rows, key), name
        assert sorted(rows, key=repr) == sorted(returned.collect(), key=repr), name


def test_stored_forest_gives_the_same_scores(spark, small, scratch_dir):
    nodes = detectors.forest_model(spark, small, out_dir=scratch_dir)
    assert nodes.select("tree").distinct().count() == 100
    again = detectors.anomaly_scores(spark, small, model_dir=scratch_dir)
    fitted = detectors.anomaly_scores(spark, small)
    assert again.columns == fitted.columns and again.count() > 1000
    assert again.exceptAll(fitted).count() == fitted.exceptAll(again).count() == 0
