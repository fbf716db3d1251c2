"""Scores of many waiting deliveries are those of one after the other.  All lines are made up for the test."""

from builders import line, registry
from pyspark.sql import functions as F

from pinpulse.config import DAILY_KEY
from pinpulse.streaming import scoring
from pinpulse.streaming.committed import CommittedTables
from pinpulse.streaming.daily_table import DailyTable


def test_scores_of_three_deliveries(spark, scratch_dir):
    days = {"a.csv": range(1, 20), "b.csv": (3, 8, 21), "c.csv": (3, 9, 22)}
    rows = [line(n, f"{d:02}-03-2025", "S", "X", str(100001 + d % 2), str(d * 7 % 11), "2", "3") for n, ds in days.items() for d in ds]
    inp = registry(spark, {"enrolment": rows})
    lines, found = inp.feed("enrolment"), []
    for groups in ([["b.csv"], ["c.csv"]], [["b.csv", "c.csv"]]):
        at = f"{scratch_dir}/{len(groups)}"
        table, scores = DailyTable(spark, f"{at}/daily", "enrolment"), CommittedTables(spark, f"{at}/scores")
        table.merge(lines.where("file_name = 'a.csv'"), inp.files())
        if not found:
            model = scoring.freeze(table.read())
        step = scoring.scoring_step(table, model, scores, inp.files())
        for number, names in enumerate(groups):
            batch = lines.where(F.col("file_name").isin(names))
            table.merge(batch, inp.files())
            step(batch, number)
        columns = ["scored_in_batch", *DAILY_KEY, "total_enrolment", "rolling_avg_30d", "anomaly_confidence"]
        found.append(sorted(tuple(r) for r in scores.read("days").select(columns).collect()))
    assert found[0] == found[1]
    assert [(r[0], r[1].day) for r in found[0]] == [(0, 3), (0, 8), (0, 21), (1, 3), (1, 9), (1, 22)]
