"""Baselines of newly delivered days, as they stood after each of many deliveries.

A day's baselines need the rows before it as one delivery left them.  Instead of
building the table once per delivery, tasks hold each postal code's rows once and
add the deliveries to them one after the other, so every change is read once.  A
long series (a postal code shared by many offices) is cut into blocks of whole days
that also hold the rows before them that their baselines need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpulse.config import BASELINE_ROWS, DAILY_KEY, FEED_MEASURES, LONG_BASELINE_ROWS
from pinpulse.operators.cleaning import with_total
from pinpulse.session import durable

MEASURES = FEED_MEASURES["enrolment"]
MEANS = {"rolling_avg_7d": BASELINE_ROWS, "rolling_avg_30d": LONG_BASELINE_ROWS}
#: Earlier rows of a series in one block, and rows that one task holds at a time.
BLOCK_ROWS = 50_000
GROUP_ROWS = 250_000
SERIES = ("pincode", "block")
FOUND = ", ".join(
    ["step int", "day int", "pincode string", "state string", "district string", *[f"{m} long" for m in MEASURES], *[f"{m} double" for m in MEANS]]
)


def _replay(changes: pd.DataFrame) -> pd.DataFrame:
    """Add the changes step by step; gives each wanted day as its step left it."""
    ranks = [pd.factorize(changes[c], sort=True)[0] for c in (*SERIES, "day", "state", "district")]
    order = np.lexsort(ranks[::-1])
    ranks = np.array(ranks)[:, order]
    changed = np.ones((2, order.size), dtype=bool)
    changed[0, 1:] = (ranks[:, 1:] != ranks[:, :-1]).any(axis=0)
    changed[1, 1:] = (ranks[: len(SERIES), 1:] != ranks[: len(SERIES), :-1]).any(axis=0)
    place = np.empty(order.size, dtype=np.int64)
    place[order] = np.cumsum(changed[0]) - 1
    first_place = np.empty_like(place)
    first_place[order] = place[order][np.maximum.accumulate(np.where(changed[1], np.arange(order.size), 0))]

    step, held, wanted = (changes[c].to_numpy() for c in ("step", "held", "wanted"))
    counts = changes[list(MEASURES)].to_numpy(dtype=np.int64)
    table, filled = np.zeros((int(place.max()) + 1, len(MEASURES)), dtype=np.int64), np.zeros(int(place.max()) + 1, dtype=bool)
    by_step = np.argsort(step, kind="stable")
    found = []
    for rows in np.split(by_step, np.flatnonzero(np.diff(step[by_step])) + 1):
        new = rows[held[rows]]
        table[place[new]] += counts[new]
        filled[place[new]] = True
        asked = rows[wanted[rows]]
        asked = asked[filled[place[asked]]]
        if asked.size:
            present = np.flatnonzero(filled)
            sums = np.concatenate(([0], np.cumsum(table[present].sum(axis=1))))
            start, end = np.searchsorted(present, first_place[asked]), np.searchsorted(present, place[asked]) + 1
            starts = [np.maximum(start, end - length) for length in MEANS.values()]
            found.append((asked, table[place[asked]], *[(sums[end] - sums[s]) / (end - s) for s in starts]))
    if not found:
        return pd.DataFrame(columns=[c.split()[0] for c in FOUND.split(", ")])
    asked, values, *means = (np.concatenate(parts) for parts in zip(*found))
    days = changes[["step", "day", "pincode", "state", "district"]].iloc[asked].reset_index(drop=True)
    return days.assign(**dict(zip(MEASURES, values.T)), **dict(zip(MEANS, means)))


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``pincode, date, home, blocks`` of long series: each day's own block, and all that need its rows."""
    days = rows.groupBy("pincode", "date").agg(F.count_if(F.col("step") == 0).alias("n"))
    series = Window.partitionBy("pincode")
    until = F.sum("n").over(series.orderBy("date"))
    home = F.floor((F.col("until") - F.col("n")) / block_rows)
    last = F.floor((F.col("until") + max(MEANS.values()) - 2) / block_rows)
    long = days.select("*", until.alias("until"), F.sum("n").over(series).alias("all")).where(F.col("all") > block_rows)
    return long.select("pincode", "date", home.alias("home"), F.sequence(home, last).alias("blocks"))


def days_after(changes: DataFrame, wanted: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``wanted`` days (step and key), with counts and baselines as they stood after their step.

    ``changes`` holds rows that add up to the table, each with the step that added it
    (see ``DailyTable.read_steps``).  Days that the table lacks at that step are left out.
    """
    codes = wanted.select("pincode").distinct()
    held = changes.join(codes, "pincode", "left_semi").select("step", *DAILY_KEY, *MEASURES, F.lit(True).alias("held"))
    asked = wanted.select("step", *DAILY_KEY, *[F.lit(0).cast("long").alias(m) for m in MEASURES], F.lit(False).alias("held"))
    rows = durable(
        held.unionByName(asked.na.drop())
        .groupBy("step", *DAILY_KEY)
        .agg(*[F.sum(m).alias(m) for m in MEASURES], F.bool_or("held").alias("held"), F.bool_or(~F.col("held")).alias("wanted"))
    )
    groups = max(changes.sparkSession.sparkContext.defaultParallelism, rows.count() // GROUP_ROWS)
    # Few days belong to long series: at most one for every block_rows / 366 rows.
    placed = rows.join(F.broadcast(_blocks(rows, block_rows)), ["pincode", "date"], "left")
    here = F.lit(0).cast("long")
    placed = placed.withColumn("block", F.explode(F.coalesce("blocks", F.array(here))))
    changes_by_group = placed.select(
        F.pmod(F.hash("pincode", "block"), F.lit(groups)).alias("part"),
        "step", F.unix_date("date").alias("day"), "pincode", "block", "state", "district", *MEASURES, "held",
        (F.col("wanted") & (F.col("block") == F.coalesce("home", here))).alias("wanted"),
    )
    found = changes_by_group.groupBy("part").applyInPandas(_replay, FOUND)
    return with_total(found.select("step", F.date_from_unix_date("day").alias("date"), *DAILY_KEY[1:], *MEANS, *MEASURES), "enrolment")
