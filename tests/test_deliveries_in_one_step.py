"""Many waiting deliveries give the alerts that they give one by one.  All lines are made up for the test."""

import random

from builders import line, registry
from pyspark.sql import functions as F

from pinpulse.streaming import ingest
from pinpulse.streaming.daily_table import DailyTable

GROUPS = ([["a.csv"], ["b.csv"], ["c.csv"]], [["a.csv", "b.csv", "c.csv"]])


def lines_of(counts):
    draw = random.Random(1)
    rows = []
    for name in ("a.csv", "b.csv", "c.csv"):
        for day in draw.sample(range(1, 29), 14):
            state, district = draw.choice("ST"), draw.choice("XY")
            for code in range(draw.choice((1, 1, 1, 1, 1, 30))):
                rows.append(line(name, f"{day:02}-03-2025", state, district, f"{100001 + code}", *[str(draw.randrange(9)) for _ in range(counts)]))
    return rows


def after_each(inp, feed, groups, table, step):
    for number, names in enumerate(groups):
        batch = inp.feed(feed).where(F.col("file_name").isin(names))
        table.merge(batch, inp.files())
        step(batch, number)


def test_alerts(spark, scratch_dir):
    inp = registry(spark, {"demographic": lines_of(2)})
    found = []
    for number, groups in enumerate(GROUPS):
        table = DailyTable(spark, f"{scratch_dir}/daily{number}", "demographic")
        after_each(inp, "demographic", groups, table, ingest.burst_alerts(table, f"{scratch_dir}/alerts{number}", inp.files()))
        found.append({tuple(r) for r in spark.read.parquet(f"{scratch_dir}/alerts{number}").drop("raised_in_batch").collect()})
    assert found[0] == found[1] and len({r[-1] for r in found[0]}) > 1
    now = {(r["date"], r["state"], r["district"]) for r in ingest.current_bursts(table).collect()}
    raised = {(r["date"], r["state"], r["district"]) for r in spark.read.parquet(f"{scratch_dir}/alerts1").collect()}
    assert now and now <= raised
