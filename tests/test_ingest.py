"""Deliveries that wait in a landing folder.  All lines are made up for the test."""

from builders import line, registry

from pinpulse.streaming.daily_table import DailyTable
from pinpulse.streaming.ingest import start_ingest


def test_waiting_files_are_merged_together(spark, scratch_dir):
    names = [f"{c}.csv" for c in "abcde"]
    inp = registry(spark, {"enrolment": [line(n, "01-03-2025", "S", "X", "100001", "1", "2", "3") for n in names]})
    lines = inp.feed("enrolment").repartition("file_name")
    lines.write.partitionBy("file_name").parquet(f"{scratch_dir}/landing")
    for _ in range(2):
        start_ingest(
            spark, "enrolment", f"{scratch_dir}/landing", inp.files(), f"{scratch_dir}/daily", f"{scratch_dir}/seen"
        ).awaitTermination()
    table = DailyTable(spark, f"{scratch_dir}/daily", "enrolment")
    assert [r.total_enrolment for r in table.read().collect()] == [30]
    assert table.tables.read("files").count() == 5
    assert table.tables.appends().count() == 1
