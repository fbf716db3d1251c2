"""Source divergence: how differently the sources of a language use its words.

Every source has a smoothed probability for each common term of its language.
Two sources differ by the sum, over all these terms, of the squared difference
of their probabilities over their sum.

Most terms are missing from most sources, where only the smoothing counts.  So
each source's row of sums starts from what the terms would add if no two
sources shared one.  Then the source scatters its terms through an index from
terms to sources into a dense row with one place per source, which corrects the
shared terms.  Terms are dealt to tasks, and a task sends on one row of sums per
source, never a row per shared term.

Probabilities are whole numbers of billionths, and all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pinpulse.llm.common import LOWER, UPPER
from pinpulse.session import durable

UNIT = 1_000_000_000
#: Counted terms that a task holds before it sends them on.
HELD_TERMS = 400_000
#: Counts of terms per source that one task compares.
COMPARED_TOGETHER = 1_000_000
#: Sources whose rows of sums one task builds.
ROWS_TOGETHER = 1_000
#: Shared terms of one source that are corrected at once.
CORRECTED_TOGETHER = 1_000_000
#: ASCII characters other than letters part terms; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(" ") if i < 128 and not chr(i).isalpha() else i for i in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode())
)
COUNTS = "lang string, source string, term string, n long, docs long"


@dataclass(frozen=True)
class Divergence:
    """``pairs``: lang, source, peer, value.  ``terms``: lang, source, term, value (terms that the source prefers)."""

    pairs: DataFrame
    terms: DataFrame


def _counter(held_terms: int):
    """Task function: occurrences and documents of each term per (lang, source), summed over many documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, docs, size = defaultdict(Counter), defaultdict(Counter), 0

        def held() -> pd.DataFrame:
            rows = [(*key, t.decode(), n, docs[key][t]) for key, terms in number.items() for t, n in terms.items()]
            return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.encode().translate(TERM_BYTES).split()
                counts = number[lang, source]
                size -= len(counts)
                counts.update(terms)
                size += len(counts)
                docs[lang, source].update(set(terms))
                if size > held_terms:
                    yield held()
                    number.clear()
                    docs.clear()
                    size = 0
        yield held()

    return count


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability in billionths, from 1 up, without overflow."""
    share = (count + 2).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", share, (total + 2 * terms).cast("decimal(19,0)")) + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _exact_sums(place: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, place, value)
    return sums


def divergence_rows(
    peer: np.ndarray, term: np.ndarray, p: np.ndarray, absent: np.ndarray, rows: np.ndarray, together: int = CORRECTED_TOGETHER
) -> Iterator[np.ndarray]:
    """For each source in ``rows``, its divergence from every source over the given terms.

    ``p`` is the probability of ``term`` (0, 1, ...) at the source ``peer``, and
    ``absent`` each source's probability of a term that it doesn't have.  About
    ``together`` shared terms are corrected at once.
    """
    order = np.argsort(term, kind="stable")
    peer, term, p = peer[order], term[order], p[order]
    terms = int(term[-1]) + 1 if len(term) else 0
    index = np.searchsorted(term, np.arange(terms + 1))
    levels, times = np.unique(np.stack([peer, p]), axis=1, return_counts=True)
    by_peer = np.argsort(peer, kind="stable")
    ends = np.searchsorted(peer[by_peer], np.arange(len(absent) + 1))
    for row in rows:
        own = by_peer[ends[row] : ends[row + 1]]
        base = gap(absent[row], absent)
        sums = base * terms
        sums += _exact_sums(levels[0], times * (gap(absent[row], levels[1]) - base[levels[0]]), len(absent))
        for level, n in zip(*np.unique(p[own], return_counts=True)):
            sums += n * (gap(level, absent) - base)
        shared = index[term[own] + 1] - index[term[own]]
        parts = np.searchsorted(np.cumsum(shared), np.arange(0, shared.sum(), together), side="right")
        for start, stop in zip(parts, [*parts[1:], len(own)]):
            mine, many = own[start:stop], shared[start:stop]
            at = np.repeat(index[term[mine]] - np.cumsum(many) + many, many) + np.arange(many.sum())
            here, other, there = np.repeat(p[mine], many), peer[at], p[at]
            right = gap(here, there) - gap(here, absent[other]) - gap(absent[row], there) + base[other]
            sums += _exact_sums(other, right, len(absent))
        yield sums


def _comparer(rows_together: int):
    """Task function: sums over a block of terms, for a share of a language's sources."""

    def compare(key: tuple, terms: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        lang, _, share = key
        peers = peers.sort_values("number")
        names, number = peers["source"].to_numpy(), peers["number"].to_numpy()
        rows = np.flatnonzero(number // rows_together == share)
        codes, _ = pd.factorize(terms["term"])
        sums = divergence_rows(terms["number"].to_numpy(), codes, terms["p"].to_numpy(), peers["absent"].to_numpy(), rows)
        out = [pd.DataFrame({"source": names[row], "peer": names, "value": s})[names != names[row]] for row, s in zip(rows, sums)]
        return pd.concat(out).assign(lang=lang)

    return compare


def source_divergence(docs: DataFrame, least_docs: int = 10) -> Divergence:
    """Compare the sources of ``docs`` (text, lang, source) within each language.

    Terms are runs of letters and characters beyond ASCII, with A-Z lower-cased;
    a language keeps those in at least ``least_docs`` of its documents.  Null
    text, lang and source count as empty; a source without kept terms is compared
    by its smoothing alone, and a language without kept terms gives 0 for each
    pair.  Repeated rows count again; an empty table gives empty results.
    """
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = filled.mapInPandas(_counter(HELD_TERMS), COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counted = durable(counted)
    everywhere = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = durable(everywhere.where(F.col("docs") >= least_docs).drop("docs"))
    postings = durable(counted.drop("docs").join(kept, ["lang", "term"]))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    absent = F.when(F.col("terms") > 0, _probability(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = durable(groups.withColumn("absent", absent).withColumn("number", number))

    scored = postings.join(groups, ["lang", "source"]).withColumn("p", _probability(F.col("n"), F.col("total"), F.col("terms")))
    common = _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    preferred = scored.withColumn("q", common).where("p > q").selectExpr("lang", "source", "term", "(p - q) * (p - q) div (p + q) as value")

    blocks = postings.count() // COMPARED_TOGETHER + 1
    sources = groups.groupBy("lang").agg(F.ceil(F.count("*") / ROWS_TOGETHER).alias("shares"))
    tasks = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    terms = scored.select("lang", block, "term", "number", "p").join(tasks, "lang")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    peers = groups.select("lang", every_block, "source", "number", "absent").join(tasks, "lang")
    peers = peers.select(*(F.col(c).alias(c) for c in peers.columns))
    key = ["lang", "block", "share"]
    sums = terms.groupBy(key).cogroup(peers.groupBy(key)).applyInPandas(
        _comparer(ROWS_TOGETHER), "lang string, source string, peer string, value long"
    )
    return Divergence(sums.groupBy("lang", "source", "peer").agg(F.sum("value").alias("value")), preferred)
