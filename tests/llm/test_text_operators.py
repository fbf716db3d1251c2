"""Near copies, leaks, licenses, pseudonyms and labels on small made-up texts."""

import datetime
import random
import re

import pytest

from pinpulse.llm import decontamination, licenses, near_dup, pseudonyms, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size int, print string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 1, "x") for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_brute_force(spark):
    texts = [None, "", " \n ", "one two", "ONE  two", "one two three"]
    for family in range(6):
        base = words(family, 120)
        texts += [" ".join(base), "\t".join(base).upper()]
        for copy in range(6):
            changed = list(base)
            for at in random.Random(copy).sample(range(120), copy):
                changed[at] = f"new{copy}"
            texts.append(" ".join(changed))
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = {r["doc_id"]: r for r in near_dup.near_duplicates(table(spark, texts)).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)
    }


def test_tiles_of_a_family_give_the_same_links(spark, monkeypatch):
    base = words(1, 60)
    texts = [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in range(0, 60, 4)]
    whole = {tuple(r) for r in near_dup.near_duplicates(table(spark, texts), 75).collect()}
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", 200)
    assert {tuple(r) for r in near_dup.near_duplicates(table(spark, texts), 75).collect()} == whole


def test_benchmark_items_are_found_in_place(spark):
    items = [" ".join(words(100 + i, 20 + i)) for i in range(5)]
    lead = " ".join(words(7, 30))
    close = items[1].split()
    close[-1] = "other"
    texts = [f"{lead} {items[0].upper()}, {lead}", f"{lead} {' '.join(close)}", lead, None, "", f"{lead} {items[2][:40]}"]
    bench = spark.createDataFrame(list(enumerate(items)) + [(9, None), (10, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(table(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(0, 0, 30), (1, 1, 30)}


def test_license_spans(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    text = f"Ümlaut first. {notice} And more text."
    rows = licenses.scan_licenses(table(spark, [text, text.replace("Version", "Vers1on"), "no notice here", None, ""])).collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == {(0, "Apache-2.0"), (1, "Apache-2.0")}
    first = next(r for r in rows if r["doc_id"] == 0)
    assert text[first["start"] : first["end"]] == notice[:-1] and first["coverage"] == 1.0


def test_one_license_per_place(spark):
    notices = [licenses.TEMPLATES[n] for n in ("GPL-3.0", "CC BY-NC 4.0", "CC BY 4.0", "CC BY-SA 4.0", "MIT", "Apache-2.0 notice")]
    texts = [f"before {n} after" for n in notices] + ["Released under the BSD License", f"{notices[4]}. {notices[0]}."]
    rows = sorted((r["doc_id"], r["start"], r["license"]) for r in licenses.scan_licenses(table(spark, texts)).collect())
    assert [(i, name) for i, _, name in rows] == [
        (0, "GPL-3.0"), (1, "CC BY-NC 4.0"), (2, "CC BY 4.0"), (3, "CC BY-SA 4.0"), (4, "MIT"), (5, "Apache-2.0 notice"), (7, "MIT"), (7, "GPL-3.0")
    ]


def test_a_whole_license_text_can_be_a_template(spark):
    long = " ".join(words(5, 6000))
    changed = long.replace(long[9000:9005], "other", 1)
    rows = licenses.scan_licenses(table(spark, [f"lead {long} tail", changed, long[:5000]]), {"long": long}).collect()
    assert {r["doc_id"] for r in rows} == {0, 1} and max(r["coverage"] for r in rows) == 1.0


def test_pseudonyms_keep_format_and_links(spark):
    # All personal values are made up for the test.
    values = ["4111111111111111", "2024-02-29", "31.12.1999", "10.20.30.40", "123-45-6789", "+1 (212) 555-0100", "jo.doe7@mail.example.com"]
    plain = ["", None, "version 3 of 12 items", "999.999.999.999 is no address"]
    rows = pseudonyms.pseudonymise(table(spark, [f"a {v} b" for v in values] * 2 + plain), "key").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert new[:7] == new[7:14] and new[14:] == plain
    for old, text in zip(values, new):
        got = text[2:-2]
        assert got != old and re.sub("[a-z]", "a", re.sub(r"\d+" if "." in old else r"\d", "9", got.split("@")[0])) == re.sub(
            "[a-z]", "a", re.sub(r"\d+" if "." in old else r"\d", "9", old.split("@")[0])
        )
    digits = [int(c) for c in new[0][2:-2]][::-1]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def test_only_valid_values_are_replaced(spark):
    # Made-up numbers: long runs of digits, a wrong check digit, impossible dates and areas.
    kept = ["9" * 40, "1" * 70, "1428627663", "4111111111111112", "13/32/1999", "31/02/2001", "02/29/1900", "000-12-3456", "x" * 100_000 + " 12"]
    dates = ["12/31/1999", "01/13/2000", "02/29/2004", "25/12/1999"]
    rows = pseudonyms.pseudonymise(table(spark, kept + dates), "key").orderBy("doc_id").collect()
    assert [r["text"] for r in rows[: len(kept)]] == kept
    assert [r["replaced"] for r in rows] == [0] * len(kept) + [1] * 4
    for r, form in zip(rows[len(kept) :], ["%m/%d/%Y"] * 3 + ["%d/%m/%Y"]):
        assert datetime.datetime.strptime(r["text"], form)
    assert all(int(r["text"][3:5]) > 12 for r in rows[len(kept) : -1])


def test_different_names_stay_different(spark):
    # Made-up addresses.
    names = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz0123456789"] + list("abcXYZ019")
    rows = pseudonyms.pseudonymise(table(spark, [f"{n}@mail.example.com" for n in names] + ["ab@other.example.com"]), "key").collect()
    assert len({r["text"] for r in rows}) == len(names) + 1
    assert all(len(r["text"].split("@")[0]) == len(n) for r, n in zip(sorted(rows, key=lambda r: r["doc_id"]), names))


def test_digit_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    rows = spark.range(1000).select(pseudonyms.permute_digits("key", "test", F.lpad(F.col("id").cast("string"), 3, "0")).alias("d"))
    assert {r["d"] for r in rows.collect()} == {f"{i:03d}" for i in range(1000)}


@pytest.mark.parametrize("score", ["toxicity", "quality"])
def test_classifiers_on_held_out_documents(spark, score):
    """Marked texts hold made-up expressions (toxic) or symbols (bad quality)."""
    texts = []
    for i in range(600):
        w = words(i, 60)
        if i % 4 == 0:
            w = [f"{x} vilezog" for x in w] if score == "toxicity" else [f"{x}$$##" for x in w]
        texts.append(" ".join(w))
    docs = table(spark, [*texts, None, ""])
    labels = [(i, int(i % 4 == 0), int(i % 4 != 0)) for i in range(400)] + [(400, None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    if score == "toxicity":
        got = {r["doc_id"]: r["score"] >= 0.7 for r in toxicity.score_toxicity(docs, labels).collect()}
    else:
        got = {r["doc_id"]: not r["keep"] for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 602
    assert sum(got[i] == (i % 4 == 0) for i in range(400, 600)) >= 190


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_dup.near_duplicates(docs),
        decontamination.benchmark_matches(docs, bench),
        licenses.scan_licenses(docs),
        pseudonyms.pseudonymise(docs, "key"),
        toxicity.score_toxicity(docs, labels),
        quality.score_quality(docs, labels),
    ):
        assert result.count() == 0
