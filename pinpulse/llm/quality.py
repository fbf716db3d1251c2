"""Quality classifier by co-training on two views of a document.

The content view looks at the words and characters of a text, the metadata view
at what is known about the page: language, source, length and layout.  Each
view has a naive Bayes classifier over binned features.  In every round each
classifier labels the documents it is sure about, and the other one learns from
those as well.  At the end both scores are turned into probabilities on
labelled documents kept aside, and their log-odds are added.

The text is read once; the rounds use a table of a few small numbers per
document, and a model is the counts of its bins.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.calibration import calibrated
from pinpulse.llm.common import LOWER, UPPER, WORD_GAP, small
from pinpulse.session import durable

ROUNDS = 3
#: Log-odds from which a classifier counts as sure.
SURE = 5.0
SOURCE_BINS = 64
CALIBRATION_SHARE = 5
CONTENT = ("distinct", "capitals", "symbols", "marks", "word_length")
METADATA = ("lang", "source", "length", "line_length", "lines")


def _tenths(part: Column, whole: Column, scale: int = 20) -> Column:
    return F.least(F.floor(part * scale / F.greatest(whole, F.lit(1))), F.lit(scale)).cast("int")


def _bins(docs: DataFrame) -> DataFrame:
    """One row per document with the bin of each feature."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = lambda chars: F.length(F.translate(text, chars, ""))
    read = docs.select(
        "doc_id",
        F.pmod(F.xxhash64("lang"), F.lit(SOURCE_BINS)).cast("int").alias("lang"),
        F.pmod(F.xxhash64("source"), F.lit(SOURCE_BINS)).cast("int").alias("source"),
        F.length(text).alias("chars"),
        F.split(text, WORD_GAP).alias("words"),
        (F.length(text) - kept(UPPER)).alias("upper"),
        (F.length(text) - kept(UPPER + LOWER)).alias("letters"),
        (F.length(text) - kept("#$%&*|<>{}[]\\^~=_@")).alias("signs"),
        (F.length(text) - kept("!?")).alias("marks_n"),
        (F.length(text) - kept("\n") + 1).alias("n_lines"),
    )
    n = F.size("words")
    doubling = lambda c: F.floor(F.log2(c + 1)).cast("int")
    return read.select(
        "doc_id",
        "lang",
        "source",
        # Long texts repeat more words, so the share is read together with the length.
        (_tenths(F.size(F.array_distinct("words")), n, 10) + 16 * F.least(doubling(n), F.lit(15))).alias("distinct"),
        _tenths(F.col("upper"), F.col("letters") + 1).alias("capitals"),
        _tenths(F.col("signs"), F.col("chars"), 50).alias("symbols"),
        _tenths(F.col("marks_n"), F.col("chars"), 50).alias("marks"),
        F.least(F.floor(F.col("chars") / n), F.lit(30)).cast("int").alias("word_length"),
        doubling(F.col("chars")).alias("length"),
        F.floor(2 * F.log2(F.col("chars") / F.col("n_lines") + 1)).cast("int").alias("line_length"),
        doubling(F.col("n_lines")).alias("lines"),
    )


def _learn(rows: DataFrame, features: tuple[str, ...], label: str) -> Column:
    """Naive Bayes log-odds for 1, from the rows that have ``label``.

    There are at most a few hundred bins, whatever the number of rows.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in features])).alias("cell")
    found = rows.where(F.col(label).isNotNull()).select(label, cells).groupBy("cell.feature", "cell.bin").agg(
        F.sum(label).alias("good"), F.sum(1 - F.col(label)).alias("bad")
    ).collect()
    odds = F.lit(0.0)
    for f in features:
        own = [r for r in found if r["feature"] == f]
        good, bad = (sum(r[c] for r in own) + len(own) + 1 for c in ("good", "bad"))
        gains = [x for r in own for x in (F.lit(r["bin"]), F.lit(log((r["good"] + 1) / good) - log((r["bad"] + 1) / bad)))]
        if gains:
            odds += F.coalesce(F.try_element_at(F.create_map(*gains), F.col(f)), F.lit(0.0))
    return odds


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each row of ``docs`` is of good quality: doc_id, score, keep.

    ``docs`` has doc_id, text, lang and source; ``labels`` has doc_id and quality
    (1 good, 0 bad; other values are left out).  ``keep`` is false where bad is
    likelier.  Null and empty texts are judged by their metadata and their bins.
    Without labels of both kinds every score is one half and everything is kept.
    Repeated rows are scored alike; an empty table gives an empty result.
    """
    known = durable(labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    rows = durable(_bins(docs).join(small(known), "doc_id", "left"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    given = F.when(~aside, F.col("quality"))
    content_label = metadata_label = given
    for _ in range(ROUNDS):
        content = _learn(rows.withColumn("label", content_label), CONTENT, "label")
        metadata = _learn(rows.withColumn("label", metadata_label), METADATA, "label")
        sure = lambda odds: F.when(F.col("quality").isNull() & (F.abs(odds) >= SURE), (odds > 0).cast("int"))
        content_label, metadata_label = F.coalesce(given, sure(metadata)), F.coalesce(given, sure(content))
    scored = rows.select("doc_id", "quality", content.alias("content"), metadata.alias("metadata"))
    held = scored.where(aside)
    curves = {view: calibrated(held, view, "quality", 0.02) for view in ("content", "metadata")}
    share = held.agg(F.avg("quality")).first()[0]
    both = share is not None and 0 < share < 1
    prior = log(share / (1 - share)) if both else 0.0
    odds = sum((F.col(view) * slope + offset for view, (slope, offset) in curves.items()), F.lit(-prior))
    score = 1 / (1 + F.exp(-odds))
    return scored.select("doc_id", (score if both else F.lit(0.5)).alias("score")).withColumn("keep", F.col("score") >= 0.5)
