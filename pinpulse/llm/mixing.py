"""Mixing: take documents so that sources reach target weights, by balanced sampling.

A source's target over its size says how often each of its documents is
taken on average: a whole number of copies and a fraction.  The cube method
turns the fractions into decisions.  It holds three undecided documents at a
time and moves their probabilities along the one direction that leaves both
the expected words and the expected number of documents unchanged, until one
of them reaches 0 or 1.  Large sources are dealt into groups that work at the
same time; each leaves at most two documents undecided, which meet in a last
round, and only one or two per source are rounded off.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.common import small, word_count
from pinpulse.session import durable

#: Documents whose probabilities one task moves.
GROUP_ROWS = 20_000
#: Documents of a source that stay undecided until the landing.
LANDING = 10
EDGE = 1e-9


def source_targets(sizes: dict, weights: tuple[int, ...], share: float, most: float) -> dict:
    """Target size per source: weights times a common rate, at most ``most`` times its size.

    Sources are in code-point order (null last) and take ``weights`` in turn.
    What a full source cannot take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, total_weight, target = share * sum(sizes.values()), sum(weight.values()), {}
    for s in sorted(order, key=lambda s: most * sizes[s] / weight[s]):
        target[s] = min(most * sizes[s], left * weight[s] / total_weight)
        left, total_weight = left - target[s], total_weight - weight[s]
    return target


def cube_flight(size: list[int], p: list[float], rng: random.Random) -> list[int]:
    """Move ``p`` in place until at most two stay between 0 and 1; return those.

    The sums of p and of p times size keep their values.
    """
    waiting: Iterator[int] = iter(range(len(p)))
    live: list[int] = []
    while True:
        while len(live) < 3 and (i := next(waiting, None)) is not None:
            if EDGE < p[i] < 1 - EDGE:
                live.append(i)
        if len(live) == 3:
            a, b, c = (size[i] for i in live)
            way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        elif len(live) == 2 and size[live[0]] == size[live[1]]:
            way = (1, -1)
        else:
            return live
        ahead = min((1 - p[i]) / w if w > 0 else p[i] / -w for i, w in zip(live, way) if w)
        back = min(p[i] / w if w > 0 else (1 - p[i]) / -w for i, w in zip(live, way) if w)
        step = ahead if rng.random() * (ahead + back) < back else -back
        for i, w in zip(live, way):
            p[i] += step * w
            if p[i] < EDGE or p[i] > 1 - EDGE:
                p[i] = float(round(p[i]))
        live = [i for i in live if 0 < p[i] < 1]


def _land(size: list[int], p: list[float], live: list[int]) -> None:
    """Decide ``live`` so that its words come nearest to the expected ones (ties: to its expected number)."""
    words, number = sum(size[i] * p[i] for i in live), sum(p[i] for i in live)
    totals = [(0, 0)]
    for i in live:
        totals += [(w + size[i], n + 1) for w, n in totals]
    best = min(range(len(totals)), key=lambda k: (abs(totals[k][0] - words), abs(totals[k][1] - number), k))
    for bit, i in enumerate(live):
        p[i] = float(best >> bit & 1)


def _moved(seed: int, last: bool):
    """Task function: decide one group's documents (``last``: leave none undecided)."""

    def decide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order", "doc_id", "size"], kind="stable")
        size, p = group["size"].tolist(), group["p"].tolist()
        spared = LANDING if last or group["deal"].iloc[0] == 0 else 0
        rng = random.Random(seed * 1_000_003 + int(group["source_no"].iloc[0]) * 1009 + int(group["deal"].iloc[0]))
        moved = p[spared:]
        live = cube_flight(size[spared:], moved, rng)
        p[spared:] = moved
        if last:
            _land(size, p, [*range(min(spared, len(p)))] + [i + spared for i in live])
        return group.assign(p=p)

    return decide


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target, copies and taken
    (copies times size).  The mix has ``share`` times all words; no source, and
    no document, gives more than ``most`` times its size (a whole number).
    Null or empty texts have size 0; they are taken at their source's rate and
    add no words.  A source without words has target 0.  The same input gives
    the same mix.  One row per source is handled on the driver.
    """
    sized = durable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    totals = {r["source"]: (r["size"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: t[0] for s, t in totals.items()}, weights, share, most)
    plan = sized.sparkSession.createDataFrame(
        [
            (i, s, totals[s][0], float(t), t / totals[s][0] if totals[s][0] else 0.0, -(-totals[s][1] // GROUP_ROWS))
            for i, (s, t) in enumerate(sorted(targets.items(), key=lambda x: (x[0] is None, x[0] or "")))
        ],
        "source_no int, _source string, source_size long, target double, rate double, deals int",
    )
    rows = (
        sized.join(small(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(F.col("rate") + EDGE).cast("int"))
        .withColumn("p", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
        .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("deal", F.pmod("order", F.col("deals")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "p", "order", "source_no", "deal")
    )
    first = durable(rows.groupBy("source_no", "deal").applyInPandas(_moved(seed, last=False), rows.schema))
    open_ = (F.col("p") > 0) & (F.col("p") < 1)
    rest = first.where(open_).withColumn("deal", F.lit(-1)).groupBy("source_no").applyInPandas(_moved(seed, last=True), rows.schema)
    copies = F.col("whole") + F.round("p").cast("int")
    return first.where(~open_).unionByName(rest).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )
