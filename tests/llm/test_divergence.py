"""Source divergence against a plain computation, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pinpulse.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least_docs):
    """All pairs and preferred terms, straight from the definition."""
    counts, docs = {}, {}
    for text, lang, source in rows:
        words = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        docs.setdefault(lang or "", Counter()).update(set(words))
    pairs, terms = {}, {}
    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def table(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: table(c) for s, c in groups.items()}
        whole = table(sum(groups.values(), Counter()))
        for s in groups:
            for other in groups:
                if other != s:
                    pairs[lang, s, other] = sum((p[s][t] - p[other][t]) ** 2 // (p[s][t] + p[other][t]) for t in kept)
            for t in kept:
                if groups[s][t] and p[s][t] > whole[t]:
                    terms[lang, s, t] = (p[s][t] - whole[t]) ** 2 // (p[s][t] + whole[t])
    return pairs, terms


@pytest.mark.parametrize("together", [1_000_000, 40])
def test_matches_the_definition(spark, monkeypatch, together):
    monkeypatch.setattr(divergence, "COMPARED_TOGETHER", together)
    rng = random.Random(5)
    words = ["The", "the", "Élan", "élan", "naïve", "a", "x-ray", "it's", "b2b", "日本", "end.", "\x7f", "ÀB"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (" ".join(rng.choices(words[: 8 + 4 * (i % 6)], k=rng.randint(0, 30))), ["en", None, "fr"][i % 3], [None, "", "a", "b", "c"][i % 5])
        for i in range(300)
    ]
    rows += [("the " * 5000, "en", "a"), (None, "en", "without terms"), ("", "rare", "a"), ("one two", "rare", "b"), ("12 34", "rare", None)]
    rows += [rows[0]] * 100
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = divergence.source_divergence(docs, least_docs=10)
    pairs, terms = plain(rows, 10)
    assert {(r["lang"], r["source"], r["peer"]): r["value"] for r in got.pairs.collect()} == pairs
    assert {(r["lang"], r["source"], r["term"]): r["value"] for r in got.terms.collect()} == terms


def test_small_steps_give_the_same_sums(spark, monkeypatch):
    rows = [(f"{'a ' * (i % 7)} b c{'d' * (i % 3)}", "en", f"s{i % 9}") for i in range(200)]
    for name, value in (("HELD_TERMS", 5), ("ROWS_TOGETHER", 2)):
        monkeypatch.setattr(divergence, name, value)
    got = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), least_docs=2)
    assert {(r["lang"], r["source"], r["peer"]): r["value"] for r in got.pairs.collect()} == plain(rows, 2)[0]


def test_corrections_in_parts():
    rng = np.random.default_rng(2)
    held = np.unique(rng.integers(0, 60, (300, 2)), axis=0)
    peer, term = held[:, 0] % 7, held[:, 1]
    _, once = np.unique(np.stack([peer, term]), axis=1, return_index=True)
    args = (peer[once], np.unique(term[once], return_inverse=True)[1], rng.integers(50, 10**9, len(once)), rng.integers(1, 50, 8), np.arange(8))
    whole = np.stack(list(divergence.divergence_rows(*args)))
    assert (whole == np.stack(list(divergence.divergence_rows(*args, together=3)))).all()
    assert (whole == whole.T).all()


def test_empty_table(spark):
    got = divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string"))
    assert got.pairs.collect() == [] and got.terms.collect() == []
