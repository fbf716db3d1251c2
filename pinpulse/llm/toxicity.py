"""Toxicity: class-conditional Kneser-Ney character models.

Two models give the likelihood of every run of five bytes, one as toxic texts
have it and one as ordinary texts do.  Both discount their own counts and back
off to one shared estimate, from how many different bytes come before the rest
of the run in all labelled texts.  So an expression that is rare in either
class hardly tells them apart.  Differences below ``COMMON`` come from topic and
language and are taken off.  What is left, per byte of the document, is turned
into a probability on labelled documents kept out of the counts.

The counts cover every labelled text that may be learnt from.  Scoring looks
the differences up in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.calibration import calibrated, logistic
from pinpulse.llm.common import small
from pinpulse.llm.shingles import chunks
from pinpulse.session import durable

ORDER = 5
DISCOUNT = 0.75
#: Weight of the shared estimate, in occurrences of an average run.
BACKOFF = 20.0
#: Difference of log-likelihoods that common runs have by chance.
COMMON = 1.5
#: Cells of the table that scoring looks up, as a power of two.
TABLE_BITS = 22
CALIBRATION_SHARE = 5


def _byte_runs(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ORDER`` bytes as numbers, and the text of each; blanks mark both ends."""
    pad = b" " * (ORDER - 1)
    data = np.frombuffer(b"".join(pad + r + b" " for r in raw), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    runs = np.zeros(max(0, len(data) - ORDER + 1), np.int64)
    for j in range(ORDER):
        runs = (runs << 8) | data[j : j + len(runs)]
    sizes = np.array([len(r) + ORDER for r in raw])
    owner = np.repeat(np.arange(len(raw)), sizes)[: len(runs)]
    inside = np.arange(len(runs)) - (np.cumsum(sizes) - sizes)[owner] <= (sizes - ORDER)[owner]
    return runs[inside], owner[inside]


def _cell(key: np.ndarray) -> np.ndarray:
    return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        label = batch["toxic"].to_numpy()
        for start, raw in chunks(batch["text"].tolist()):
            runs, owner = _byte_runs(raw)
            toxic = label[start : start + len(raw)][owner]
            run, spot = np.unique(runs, return_inverse=True)
            ones = np.bincount(spot, toxic, len(run)).astype(np.int64)
            held.append(pd.DataFrame({"run": run, "toxic": ones, "ordinary": np.bincount(spot, minlength=len(run)) - ones}))
            if sum(map(len, held)) > 1_000_000:
                held = [pd.concat(held).groupby("run", as_index=False).sum()]
                if len(held[0]) > 500_000:
                    yield held.pop()
    if held:
        yield pd.concat(held).groupby("run", as_index=False).sum()


def _gains(counts: DataFrame) -> DataFrame:
    """Difference of the two log-likelihoods of each run beyond ``COMMON``: run, gain, n."""
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("runs")).first()
    if not total["toxic"] or not total["ordinary"]:
        return counts.select("run", F.lit(0.0).alias("gain"), F.lit(1).cast("long").alias("n"))
    tail = F.col("run").bitwiseAND(F.lit((1 << (8 * (ORDER - 1))) - 1))
    before = counts.groupBy(tail.alias("tail")).agg(F.count("*").alias("kinds"))
    usual = total["runs"] / max(1, before.count())
    shared = BACKOFF * (1 + F.col("kinds") / usual) / 2 / (total["toxic"] + total["ordinary"])
    p = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / total[c] + shared for c in ("toxic", "ordinary")}
    gain = F.log(p["toxic"]) - F.log(p["ordinary"])
    beyond = F.signum(gain) * F.greatest(F.abs(gain) - COMMON, F.lit(0.0))
    return counts.withColumn("tail", tail).join(before, "tail").select(
        "run", beyond.alias("gain"), (F.col("toxic") + F.col("ordinary")).alias("n")
    )


def _as_table(gains: DataFrame) -> np.ndarray:
    """Gains by cell; runs that meet in a cell share their mean, weighted by occurrence."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"cell": _cell(b["run"].to_numpy()), "gain": b["gain"], "n": b["n"]})

    cell = gains.mapInPandas(cells, "cell int, gain double, n long").groupBy("cell")
    found = cell.agg((F.sum(F.col("gain") * F.col("n")) / F.sum("n")).cast("float").alias("gain")).where("gain <> 0").toPandas()
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[found["cell"].to_numpy(np.int64)] = found["gain"]
    return table


def _scorer(table):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, raw in chunks(batch["text"].tolist()):
                runs, owner = _byte_runs(raw)
                total = np.bincount(owner, table.value[_cell(runs)], len(raw))
                yield pd.DataFrame(
                    {"doc_id": batch["doc_id"].iloc[start : start + len(raw)], "gain": total / np.bincount(owner, minlength=len(raw))}
                )

    return score


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Probability that each row of ``docs`` (doc_id, text) is toxic: doc_id, gain, score.

    ``labelled`` (doc_id, toxic 0/1) names the documents to learn from; rows with
    other labels are left out.  Null and empty texts are scored as a text without
    evidence.  Without labelled texts of both classes every score is one half.
    Repeated rows are scored alike and kept; an empty table gives an empty result.
    """
    labels = durable(labelled.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")))
    withheld = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    learnt = docs.select("doc_id", "text").join(small(labels), "doc_id").where(~withheld & F.col("text").isNotNull())
    counts = durable(
        learnt.select("text", "toxic")
        .mapInPandas(_count_runs, "run long, toxic long, ordinary long")
        .groupBy("run")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    table = docs.sparkSession.sparkContext.broadcast(_as_table(_gains(counts)))
    scored = durable(docs.select("doc_id", "text").mapInPandas(_scorer(table), "doc_id long, gain double"))
    curve = calibrated(scored.join(small(labels.where(withheld)), "doc_id"), "gain", "toxic", 0.0005)
    return scored.withColumn("score", logistic(F.col("gain"), curve))
