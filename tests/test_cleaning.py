import datetime as dt
import os

from pyspark.sql import functions as F

from builders import T0, header, line, registry, write_registry
from pinpulse.operators import cleaning as C
from pinpulse.operators import ingest as I
from pinpulse.plans.cleaning import cleaning_run
from pinpulse.sources.feeds import CHUNK_FILES_SCHEMA
from pinpulse.sources.sinks import read_table

D = dt.date(2025, 3, 2)


def enrol_case(spark):
    rows = [
        line("a.csv", "02-03-2025", "S1", "X", "100001", "1", "2", "3"),
        line("a.csv", "02-03-2025", "S1", "X", "100001", "1", "2", "3"),   # repeated line adds
        line("b_resend.csv", "2-3-2025", "S1", "X", "100001", "1", "2", "3"),  # resend adds too
        line("a.csv", "31-02-2025", "S1", "X", "100001", "5", "5", "5"),   # impossible day
        line("a.csv", "02-03-2025", "S1", None, "100001", "5", "5", "5"),  # null district
        line("a.csv", "02-03-2025", "S1", "X", "100002", "NA", None, " 4"),
        line("a.csv", "02-03-2025", "S1", "X", "100003", None, None, None),  # all null -> 0
        line("a.csv", "02-03-2025", "S1", "X ", "100001", "1", "1", "1"),  # a variant is its own place
        line("bad.csv", "02-03-2025", "S1", "X", "100001", "9", "9", "9", overflow=",extra"),
        line("bad.csv", "02-03-2025", "S1", "X", "100001", "9", "9", "9"),
        line("c.csv.uploading", "02-03-2025", "S1", "X", "100001", "9", "9", "9"),
    ]
    return registry(spark, {"enrolment": rows})


def test_enrolment_daily_sums(spark):
    inp = enrol_case(spark)
    got = {(r.pincode, r.district): r for r in C.clean_feed(inp, "enrolment").collect()}
    assert set(got) == {("100001", "X"), ("100002", "X"), ("100003", "X"), ("100001", "X ")}
    r = got[("100001", "X")]
    assert (r.date, r.total_enrolment, r.age_0_5, r.age_5_17, r.age_18_greater) == (D, 18, 3, 6, 9)
    assert got[("100002", "X")].total_enrolment == 4
    assert got[("100003", "X")].total_enrolment == 0


def test_manifest_and_quarantine(spark):
    inp = enrol_case(spark)
    status = {r.file_name: (r.lines, r.status) for r in I.chunk_manifest(inp).collect()}
    assert status["a.csv"] == (7, "loaded")
    assert status["bad.csv"] == (2, "rejected")
    assert status["c.csv.uploading"] == (1, "skipped")
    q = I.quarantine_lines(inp).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in q} == {"rejected_file": 2, "bad_date": 1, "null_key": 1}


def test_empty_file_is_listed(spark):
    files = [
        ("a.csv", "enrolment", header("enrolment"), T0),
        ("empty.csv", "enrolment", header("enrolment"), T0),
        ("zero.csv", "enrolment", None, T0),
    ]
    inp = registry(spark, {"enrolment": [line("a.csv", "02-03-2025", "S", "X", "1", "1", "1", "1")]}, files)
    status = {r.file_name: r.status for r in I.chunk_manifest(inp).collect()}
    assert status == {"a.csv": "loaded", "empty.csv": "empty", "zero.csv": "empty"}


def test_biometric_keeps_lines(spark):
    rows = [
        line("b.csv", "02-03-2025", "S1", "X", "1", "1", "2"),
        line("b.csv", "02-03-2025", "S1", "X", "1", "1", "2"),
        line("b.csv", "02-03-2025", None, "X", None, "x", "2"),
        line("b.csv", "2025-03-02", "S1", "X", "1", "1", "2"),
    ]
    inp = registry(spark, {"biometric": rows})
    out = C.clean_feed(inp, "biometric").collect()
    assert len(out) == 3
    assert sorted((r.state or "", r.bio_age_5_17 if r.bio_age_5_17 is not None else -1) for r in out) == [("", -1), ("S1", 1), ("S1", 1)]


def test_demographic_without_pincode_column(spark):
    rows = [
        line("nopin.csv", "02-03-2025", "S1", "X", None, "1", "2"),
        line("ok.csv", "02-03-2025", "S1", "X", "7", "1", "2"),
    ]
    inp = registry(spark, {"demographic": rows})
    out = C.clean_feed(inp, "demographic").collect()
    assert [(r.pincode, r.demo_age_5_17, r.demo_age_17_) for r in out] == [("7", 1, 2)]


def test_header_check(spark):
    files = spark.createDataFrame(
        [
            ("a.csv", "biometric", "date , state ,district , pincode , bio_age_5_17 , bio_age_17_ ", T0),
            ("b.csv", "biometric", "date,state,district,bio_age_17_,bio_age_5_17,pincode", T0),
            ("c.csv", "demographic", "DATE,STATE,DISTRICT,DEMO_AGE_5_17,DEMO_AGE_17_,remark", T0),
            ("d.csv", "enrolment", None, T0),
        ],
        CHUNK_FILES_SCHEMA,
    )
    got = {r.file_name: r for r in I.header_check(files).collect()}
    assert got["a.csv"].normalized_header == "date,state,district,pincode,bio_age_5_17,bio_age_17_"
    assert (got["a.csv"].missing_columns, got["a.csv"].extra_columns, got["a.csv"].reordered) == ([], [], False)
    assert got["b.csv"].reordered is True
    assert got["c.csv"].missing_columns == ["pincode"]
    assert got["c.csv"].extra_columns == ["remark"]
    assert got["c.csv"].reordered is False
    assert got["d.csv"].normalized_header is None
    assert len(got["d.csv"].missing_columns) == 7


def test_cleaning_is_order_and_partition_free(spark):
    inp = enrol_case(spark)
    a = C.clean_feed(inp, "enrolment")
    inp.lines["enrolment"] = inp.lines["enrolment"].repartition(5, F.rand(3)).orderBy(F.rand(4))
    b = C.clean_feed(inp, "enrolment")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_lines_are_not_shuffled_before_they_are_summed(spark):
    rows = [line("a.csv", "01-03-2025", "S", "X", "1", "1", "2"), line("b.csv", "01-03-2025", "S", "X", "1", "1", "2", overflow=",x")]
    inp = registry(spark, {"demographic": rows})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = C.clean_feed(inp, "demographic")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_broken_feed_does_not_stop_the_others(spark, scratch_dir):
    lines = {
        "enrolment": [line("e.csv", "01-03-2025", "S", "X", "1", "1", "2", "3")],
        "demographic": [line("d.csv", "01-03-2025", "S", "X", "1", "1", "2")],
    }
    folder = write_registry(registry(spark, lines), f"{scratch_dir}/tables")
    os.makedirs(f"{scratch_dir}/broken")
    for name in ("enrolment_rows", "demographic_rows", "chunk_files"):
        os.symlink(f"{folder}/{name}.parquet", f"{scratch_dir}/broken/{name}.parquet")
    with open(f"{scratch_dir}/broken/biometric_rows.parquet", "w") as f:
        f.write("deliberately not a Parquet file")
    report = {r.feed: r.cleaned_rows for r in cleaning_run(spark, f"{scratch_dir}/broken", f"{scratch_dir}/out").collect()}
    assert report == {"enrolment": 1, "demographic": 1, "biometric": 0}
    assert read_table(spark, f"{scratch_dir}/out", "cleaned_enrolment").count() == 1
    assert read_table(spark, f"{scratch_dir}/out", "cleaned_biometric") is None
