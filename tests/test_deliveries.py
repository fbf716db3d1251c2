"""CSV folders that grow by deliveries.  All rows and damaged files are made up for the test."""

import os

from pinpulse.plans.deliveries import load_deliveries
from pinpulse.sources.sinks import read_table

HEAD = "date,state,district,pincode,age_0_5,age_5_17,age_18_greater\n"
FIXES = "date,state,district,pincode,demo_age_5_17,demo_age_17_"


def put(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(content if isinstance(content, bytes) else content.encode())


def load(spark, root):
    folders = {f: os.path.join(root, f) for f in ("enrolment", "demographic", "biometric")}
    rows = load_deliveries(spark, folders, os.path.join(root, "store"), os.path.join(root, "out")).collect()
    return {(r["feed"], str(r["date"]), r["district"], r["pincode"], r["measure"]): r["total"] for r in rows}


def test_two_deliveries_with_awkward_files(spark, scratch_dir):
    enrolment, demographic = (os.path.join(scratch_dir, f) for f in ("enrolment", "demographic"))
    put(enrolment, "two words + 100%.csv", HEAD + "01-03-2025,S,X,100001,1,2,3\n1-3-2025,S,X,100001,NA,2\n31-02-2025,S,X,100001,9,9,9\n")
    put(enrolment, "damaged.csv", (HEAD + "01-03-2025,S,X,100001,5,5,5\n" * 1000).encode() + b"\xff\xfe broken off")
    put(enrolment, "open quote.csv", HEAD + '01-03-2025,S,X,100001,5,5,5\n01-03-2025,"S,X,100001,5,5,5\n')
    put(enrolment, "long line.csv", HEAD + "01-03-2025,S,X,100001,5,5,5\n01-03-2025,S,X,100001,5,5,5,remark\n")
    put(enrolment, "later.csv.uploading", HEAD + "01-03-2025,S,X,100001,7,7,7\n")
    put(enrolment, "empty.csv", "")
    put(demographic, "a.csv", FIXES + ",Address ,remark,spare\n01-03-2025,S,\"A, \"\"B\"\"\nC\",100001,1,2,4,7,\n01-03-2025,,X,100001,1,2,4,text,\n")
    put(demographic, "b.csv", "demo_age_17_,DATE, pincode,district,state\n20,01-03-2025,100002,Y,S\n")
    first = load(spark, scratch_dir)
    day = "2025-03-01"
    assert first == {
        ("enrolment", day, "X", "100001", "age_0_5"): 1,
        ("enrolment", day, "X", "100001", "age_5_17"): 4,
        ("enrolment", day, "X", "100001", "age_18_greater"): 3,
        ("demographic", day, 'A, "B"\nC', "100001", "demo_age_5_17"): 1,
        ("demographic", day, 'A, "B"\nC', "100001", "demo_age_17_"): 2,
        ("demographic", day, 'A, "B"\nC', "100001", "address"): 4,
        ("demographic", day, "Y", "100002", "demo_age_5_17"): 0,
        ("demographic", day, "Y", "100002", "demo_age_17_"): 20,
        ("demographic", day, "Y", "100002", "address"): 0,
    }
    report = {(r["feed"], r["file_name"]): (r["status"], r["lines"]) for r in read_table(spark, f"{scratch_dir}/out", "delivery_report").collect()}
    assert report["enrolment", "two words + 100%.csv"] == ("loaded", 3)
    assert all(report["enrolment", f"{n}.csv"][0].startswith("left out") for n in ("damaged", "open quote", "long line"))
    assert report["biometric", None][0].startswith("no folder")

    put(enrolment, "later.csv", HEAD + "01-03-2025,S,X,100001,10,10,10\n")
    put(os.path.join(scratch_dir, "biometric"), "a.csv", "date,state,district,pincode,bio_age_5_17,bio_age_17_\n" + "01-03-2025,S,X,1,2,3\n" * 2 + "01-03-2025,,X,1,2,3\n")
    second = load(spark, scratch_dir)
    for measure in ("age_0_5", "age_5_17", "age_18_greater"):
        assert second["enrolment", day, "X", "100001", measure] == first["enrolment", day, "X", "100001", measure] + 10
    assert second["biometric", day, "X", "1", "bio_age_17_"] == 6 and len(second) == len(first) + 2
    assert read_table(spark, f"{scratch_dir}/out", "cleaned_biometric").count() == 3
    assert load(spark, scratch_dir) == second


def test_cleaned_tables_are_in_order(spark, scratch_dir):
    lines = "".join(f"{1 + i * 7 % 28:02}-03-2025,S,X,{100000 + i * 13 % 50},1,1,1\n" for i in range(200))
    put(os.path.join(scratch_dir, "enrolment"), "a.csv", HEAD + lines)
    load(spark, scratch_dir)
    rows = [(r["pincode"], r["date"]) for r in read_table(spark, f"{scratch_dir}/out", "cleaned_enrolment").collect()]
    assert len(rows) == 100 and rows == sorted(rows)
