"""Deliveries merged into a daily table.  All lines are made up for the tests."""

import datetime as dt

import pytest
from builders import T0, line, registry
from pyspark.sql import functions as F

from pinpulse.streaming import daily_table
from pinpulse.streaming.committed import CommittedTables
from pinpulse.streaming.daily_table import DailyTable


def deliveries(spark):
    rows = [
        line("a.csv", "01-03-2025", "S", "X", "100001", "1", "2", "3"),
        line("b.csv", "01-03-2025", "S", "X", "100001", "10", "20", "30"),
        line("b.csv", "02-03-2025", "S", "X", "100001", "5", "0", "0"),
    ]
    return registry(spark, {"enrolment": rows})


def totals(df):
    return {str(r.date): r.total_enrolment for r in df.collect()}


def test_reads_between_two_deliveries(spark, scratch_dir):
    inp = deliveries(spark)
    table = DailyTable(spark, f"{scratch_dir}/daily", "enrolment")
    assert totals(table.read()) == {}
    for _ in range(2):
        table.merge(inp.feed("enrolment"), inp.files())
    assert totals(table.read()) == {"2025-03-01": 66, "2025-03-02": 5}
    assert totals(table.read(as_of=T0)) == {"2025-03-01": 6}
    assert totals(table.read(as_of=str(T0))) == {"2025-03-01": 6}
    assert totals(table.read(as_of=T0 - dt.timedelta(seconds=1))) == {}


def test_an_interrupted_merge_is_repeated_whole(spark, scratch_dir):
    inp = deliveries(spark)
    table = DailyTable(spark, f"{scratch_dir}/daily", "enrolment")
    table.merge(inp.feed("enrolment").where("file_name = 'a.csv'"), inp.files())
    # Rows of an append that stopped before it was logged.
    half = table.tables.read("sums")
    half.write.parquet(f"{scratch_dir}/daily/sums/append_id=astopped")
    assert totals(table.read()) == {"2025-03-01": 6}
    table.merge(inp.feed("enrolment"), inp.files())
    assert totals(table.read()) == {"2025-03-01": 66, "2025-03-02": 5}


def test_a_repeated_label_is_added_once(spark, scratch_dir):
    tables = CommittedTables(spark, f"{scratch_dir}/scores")
    for label in ("0", "1", "1"):
        tables.append(label=label, days=spark.range(2))
    assert tables.read("days").count() == 4


@pytest.mark.parametrize("most", [500, 3])
def test_snapshots_change_no_reading(spark, scratch_dir, monkeypatch, most):
    """Files arrive out of order, so that some are older than a snapshot taken before them."""
    monkeypatch.setattr(daily_table, "FEWEST_MERGES", 2)
    monkeypatch.setattr(daily_table, "MOST_MERGES", most)
    names = [f"{c}.csv" for c in "abcdefg"]
    rows = [line(n, f"0{1 + i % 3}-03-2025", "S", "X", "100001", str(10**i), "0", None) for i, n in enumerate(names)]
    inp = registry(spark, {"enrolment": rows})
    table = DailyTable(spark, f"{scratch_dir}/daily", "enrolment")
    merged = []
    for at in (0, 3, 1, 6, 2, 5, 4):
        table.merge(inp.feed("enrolment").where(F.col("file_name") == names[at]), inp.files())
        merged.append(at)
    assert table.snapshots.read("about").count() >= 2
    for last in (-1, 0, 3, 6):
        want = {}
        for at in merged:
            if at <= last:
                day = f"2025-03-0{1 + at % 3}"
                want[day] = want.get(day, 0) + 10**at
        assert totals(table.read(as_of=T0 + dt.timedelta(hours=last))) == want
    assert sum(totals(table.read()).values()) == 1_111_111


def test_a_reader_opens_only_the_merges_since_the_snapshot(spark, scratch_dir):
    inp = deliveries(spark)
    table = DailyTable(spark, f"{scratch_dir}/daily", "enrolment")
    table.merge(inp.feed("enrolment").where("file_name = 'a.csv'"), inp.files())
    table.take_snapshot()
    (summed,) = [r["append_id"] for r in table.tables.appends().collect()]
    table.merge(inp.feed("enrolment"), inp.files())
    assert totals(table.read()) == {"2025-03-01": 66, "2025-03-02": 5}
    since = table._sums_since(table._latest_snapshot())
    assert since.count() == 2
    scan = since._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(append_id" in scan or "PartitionFilters: [append_id" in scan
    assert summed not in scan
