"""Baselines after each of many deliveries, against tables rebuilt delivery by delivery.  All counts are made up for the test."""

import datetime as dt
import random

import pytest

from pinpulse.streaming import replay

DAYS = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(60)]


def rebuilt(changes, wanted):
    found = {}
    for step, *key in wanted:
        table = {}
        for since, day, code, state, district, *counts in changes:
            if since <= step and code == key[1]:
                row = table.setdefault((day, state, district), [0, 0, 0])
                table[day, state, district] = [a + b for a, b in zip(row, counts)]
        at = (key[0], *key[2:])
        if at in table:
            totals = [sum(table[k]) for k in sorted(table) if k <= at]
            means = [sum(totals[-n:]) / len(totals[-n:]) for n in (7, 30)]
            found[step, *key] = (*table[at], *means)
    return found


@pytest.mark.parametrize("block_rows", [40, 50_000])
def test_days_after_each_delivery(spark, monkeypatch, block_rows):
    monkeypatch.setattr(replay, "GROUP_ROWS", 100)
    draw = random.Random(5)
    changes = []
    for step in range(7):
        for code, places, lines in (("999999", "ABCDE", 150), ("100001", "A", 15), ("100002", "B", 4)):
            keys = {(draw.choice(DAYS), code, "S", draw.choice(places)) for _ in range(lines)}
            changes += [(step, *key, *[draw.randrange(50) for _ in range(3)]) for key in sorted(keys)]
    wanted = [c[:5] for c in changes if c[0] and c[2] != "100002"] + [(3, DAYS[5], "999999", "S", "never sent")]
    key = "step int, date date, pincode string, state string, district string"
    table = spark.createDataFrame(changes, f"{key}, age_0_5 long, age_5_17 long, age_18_greater long")
    out = replay.days_after(table, spark.createDataFrame(wanted, key), block_rows).collect()
    names = ("age_0_5", "age_5_17", "age_18_greater", "rolling_avg_7d", "rolling_avg_30d")
    got = {(r.step, r.date, r.pincode, r.state, r.district): tuple(r[n] for n in names) for r in out}
    assert len(out) == len(got) == len(wanted) - 1
    assert got == rebuilt(changes, wanted)
    assert all(r.total_enrolment == r.age_0_5 + r.age_5_17 + r.age_18_greater for r in out)
