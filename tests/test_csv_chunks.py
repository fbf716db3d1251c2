"""Reading CSV chunk folders with drifting headers into the raw feed layout.

All rows below are made up for the test."""

import gzip
import os

from pinpulse.sources.csv_chunks import read_chunk_folder


def write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_headers_align_by_name(spark, scratch_dir):
    write(scratch_dir, "a.csv", "date,state,district,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,S,X,100001,1,2\n02-03-2025,S,X,100001,3,4\n")
    write(scratch_dir, "b.csv", "Date , STATE,district,bio_age_17_,bio_age_5_17,pincode\n01-03-2025,S,Y,20,10,100002\n")
    write(scratch_dir, "c.csv", "date,state,district,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,S,Z,100003,1,2,remark one,x\n01-03-2025,S,Z,100003,1\n")
    write(scratch_dir, "empty.csv", "date,state,district,pincode,bio_age_5_17,bio_age_17_\n")
    write(scratch_dir, "zero.csv", "")
    write(scratch_dir, "d.csv.uploading", "date,state,district,pincode,bio_age_5_17,bio_age_17_\n03-03-2025,S,W,100004,5,6\n")
    lines, files = read_chunk_folder(spark, scratch_dir, "biometric")
    got = sorted((tuple(r) for r in lines.collect()), key=repr)
    assert ("b.csv", "01-03-2025", "S", "Y", "100002", "10", "20", None) in got
    assert ("c.csv", "01-03-2025", "S", "Z", "100003", "1", "2", ",remark one,x") in got
    assert ("c.csv", "01-03-2025", "S", "Z", "100003", "1", None, None) in got
    assert ("d.csv.uploading", "03-03-2025", "S", "W", "100004", "5", "6", None) in got
    assert len(got) == 6
    listed = {r.file_name: r.header for r in files.collect()}
    assert set(listed) == {"a.csv", "b.csv", "c.csv", "empty.csv", "zero.csv", "d.csv.uploading"}
    assert listed["b.csv"] == "Date , STATE,district,bio_age_17_,bio_age_5_17,pincode"
    assert listed["zero.csv"] is None


def test_missing_or_empty_folder(spark, scratch_dir):
    from pinpulse.sources.csv_chunks import read_chunk_folder_if_present

    assert read_chunk_folder_if_present(spark, os.path.join(scratch_dir, "absent"), "enrolment") is None
    os.makedirs(os.path.join(scratch_dir, "empty"))
    assert read_chunk_folder_if_present(spark, os.path.join(scratch_dir, "empty"), "enrolment") is None


def test_convert_then_clean(spark, scratch_dir):
    from pinpulse.operators.cleaning import clean_feed
    from pinpulse.sources.csv_chunks import convert_chunk_folder
    from pinpulse.sources.feeds import read_registry

    folder = os.path.join(scratch_dir, "enrolment")
    os.makedirs(folder)
    write(folder, "a.csv", "DATE,State,district,pincode,age_0_5,age_5_17,age_18_greater\n01-03-2025,S,X,100001,1,2,3\n01-03-2025,S,X,100001,1,2,3\n")
    write(folder, "b.csv", "date,state,district,age_18_greater,age_5_17,age_0_5,pincode\n1-3-2025,S,X,30,20,10,100001\n")
    out = os.path.join(scratch_dir, "tables")
    convert_chunk_folder(spark, folder, "enrolment", out, "enrolment_rows")
    inp = read_registry(spark, out, feeds=("enrolment",))
    rows = clean_feed(inp, "enrolment").collect()
    assert [(r.total_enrolment, r.age_0_5, r.age_5_17, r.age_18_greater) for r in rows] == [(72, 12, 24, 36)]


def test_two_deliveries_with_awkward_files(spark, scratch_dir):
    from pinpulse.operators.cleaning import clean_feed
    from pinpulse.sources.csv_chunks import convert_chunk_folder
    from pinpulse.sources.feeds import read_registry

    folder, out = os.path.join(scratch_dir, "enrolment"), os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    head = "date,state,district,pincode,age_0_5,age_5_17,age_18_greater\n"
    write(folder, "two words.csv", head + "01-03-2025,S,X,100001,1,2,3\n")
    write(folder, "quoted.csv", head + '01-03-2025,S,"A, B, ""C""",100002,1,2\n')
    with open(os.path.join(folder, "broken.csv.gz"), "wb") as f:
        f.write(b"deliberately not a gzip file")
    convert_chunk_folder(spark, folder, "enrolment", out, "enrolment_rows")
    write(folder, "later.csv", head + "01-03-2025,S,X,100001,10,20,30\n")
    for _ in range(2):  # The second time there is nothing new.
        convert_chunk_folder(spark, folder, "enrolment", out, "enrolment_rows")
    inp = read_registry(spark, out, feeds=("enrolment",))
    got = {(r.district, r.pincode): r.total_enrolment for r in clean_feed(inp, "enrolment").collect()}
    assert got == {("X", "100001"): 66, ('A, B, "C"', "100002"): 3}
    assert sorted(r.file_name for r in inp.files().collect()) == ["broken.csv.gz", "later.csv", "quoted.csv", "two words.csv"]


def test_a_file_that_breaks_off_gives_no_lines(spark, scratch_dir):
    text = "date,state,district,pincode,bio_age_5_17,bio_age_17_\n" + "".join(f"01-03-2025,S,X,{i},{i * 7919 % 1000},2\n" for i in range(100_000))
    whole = gzip.compress(text.encode())
    for name, content in (("whole.csv.gz", whole), ("broken.csv.gz", whole[: len(whole) // 2])):
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    lines, files = read_chunk_folder(spark, scratch_dir, "biometric")
    assert {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()} == {"whole.csv.gz": 100_000}
    assert {r["file_name"]: r["header"] is None for r in files.collect()} == {"whole.csv.gz": False, "broken.csv.gz": True}
