"""Benchmark decontamination: find benchmark passages inside documents.

A document is looked at through windows as long as a benchmark item.  Only
windows that hold one of the item's shingles in its place can be alike, so
those are fingerprinted (SimHash over the window's shingles).  Fingerprints
are split into one block more than the bits that may differ; a window and an
item within that radius agree on at least one whole block, which an index
over the blocks finds.  The pairs are then verified on their shingles,
weighted by how often each occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.common import UPPER, WORD_GAP, small
from pinpulse.session import durable

SHINGLE_WORDS = 5
#: Punctuation that may differ between a passage and its copy.
IGNORED = ".,;:!?\"'()"
#: Bits by which the prints of alike windows may differ, of 64.
RADIUS = 19


def _words(text: Column) -> Column:
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + IGNORED, UPPER.lower())
    return F.filter(F.split(plain, WORD_GAP), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hashes of the shingles in order (fewer words: one of the whole; none: empty)."""
    spots = F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
    runs = F.transform(spots, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(SHINGLE_WORDS)]))
    whole = F.array(F.xxhash64(F.concat_ws(" ", words)))
    return F.when(F.size(words) >= SHINGLE_WORDS, runs).when(F.size(words) > 0, whole).otherwise(F.array().cast("array<long>"))


def _print(shingles: Column) -> Column:
    """SimHash: each shingle votes on every bit."""

    def bit(b: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda s, h: s + F.when(F.call_function("getbit", h, b) == 1, 1).otherwise(-1))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda s, b: s.bitwiseOR(bit(b)))


def _blocks(print_: Column) -> Column:
    """The print's RADIUS + 1 blocks, each with its number."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(
        *[
            (F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) + F.lit(k << 32)).cast("long")
            for k, (low, high) in enumerate(zip(edges, edges[1:]))
        ]
    )


def _likeness(a: Column, b: Column) -> Column:
    """Shared over united weight, a shingle's weight being its number of occurrences."""
    count = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda s, x: s + F.least(count(a, x), count(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Benchmark items found in ``docs``: doc_id, item_id, likeness, first_word, n_shingles.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  There is one
    row for each document and item with a window at least ``least`` alike, the
    best one (ties: the earliest), words counted from 0.  Case and common
    punctuation do not count.  Documents and items without words match nothing;
    an item of fewer than five words matches only a document of just those
    words.  Repeated rows are reported once; empty tables give an empty result.
    """
    items = durable(
        benchmark.select("item_id", _words(F.col("text")).alias("words"))
        .select("item_id", _shingles(F.col("words")).alias("item"))
        .where(F.size("item") > 0)
        .withColumn("item_print", _print(F.col("item")))
    )
    index = durable(
        items.select(F.size("item").alias("length"), F.posexplode("item").alias("offset", "shingle")).distinct()
    )
    texts = docs.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", _shingles(F.col("words")).alias("all"))
    start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    windows = (
        # The outer form keeps Spark from filtering on the hashes first, which would compute them twice.
        texts.select("doc_id", "all", F.posexplode_outer("all").alias("place", "shingle"))
        .join(small(index), "shingle")
        .select("doc_id", start.alias("start"), F.slice("all", start + 1, F.col("length")).alias("window"))
        .groupBy("doc_id", "start", F.size("window").alias("length"))
        .agg(F.first("window").alias("window"))
    )
    windows = durable(windows.withColumn("window_print", _print(F.col("window"))))
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    by_block = items.select("item_id", "item", "item_print", F.explode(_blocks(F.col("item_print"))).alias("block"))
    pairs = (
        windows.select("*", F.explode(_blocks(F.col("window_print"))).alias("block"))
        .join(small(durable(by_block)), "block")
        .where(near)
        # Alike prints share several blocks.  Each pair is verified once, and only after the join.
        .dropDuplicates(["doc_id", "start", "length", "item_id"])
        .withColumn("likeness", _likeness(F.col("window"), F.col("item")))
        .where(F.col("likeness") >= least)
    )
    best = F.max(F.struct("likeness", (-F.col("start")).alias("back"), "length")).alias("best")
    return pairs.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        F.col("best.likeness").alias("likeness"),
        (-F.col("best.back")).alias("first_word"),
        F.col("best.length").alias("n_shingles"),
    )
