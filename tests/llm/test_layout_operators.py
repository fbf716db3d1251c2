"""URL rules, shards, source mix and neighbours on small made-up rows."""

import zlib

import numpy as np
import pytest

from pinpulse.llm import mixing, neighbours, sharding, url_filter
from pinpulse.llm.queries import URL_RULES


def test_rules_and_empty_addresses(spark):
    urls = [
        "http://WWW.Example.com/en/1?q", "https://m.example.com/en/2", "http://a.com/x", "http://notcom/x", "http://b.net/es/1",
        "http://b.net/en/1", "http://a.com", None, "", "no scheme", "http://example.com/EN/1",
    ]
    rows = [(i, u, "h") for i, u in enumerate(urls)]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows + rows[:1], "page_id long, url string, rule string"), URL_RULES).collect()}
    assert [got[i]["rule"] for i in range(11)] == [
        "www.example.com/en/", "example.com/en/", "com/", None, "net/es/", None, None, None, None, None, "com/"
    ]
    assert [got[i]["verdict"] for i in (0, 1, 2, 4)] == ["allow", "block", "allow", "block"]
    assert (got[0]["host"], got[0]["path"], got[7]["host"], got[9]["path"]) == ("www.example.com", "/en/1", "", "")
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}


def test_language_model_separates_unruled_hosts(spark):
    rows = [(i, f"http://{'good' if i % 2 else 'spam'}{i}.{'com' if i % 2 else 'net'}{'/x' if i % 2 else '/es/'}") for i in range(300)]
    rows += [(1000, "http://good7.org/x"), (1001, "http://spam8.org/es/")]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).collect()}
    assert (got[1000], got[1001]) == ("allow", "block")


def least_capacity(sizes, shards):
    capacity = max(sum(sizes) // shards, max(sizes))
    while True:
        used, room = 1, capacity
        for s in sizes:
            used, room = (used, room - s) if s <= room else (used + 1, capacity - s)
        if used <= shards:
            return capacity
        capacity += 1


def test_shards_have_the_least_capacity(spark):
    texts = ["x" * (i * 37 % 101) + str(i) for i in range(400)] + ["same"] * 50 + [None, "", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_slots(docs, 5).collect()
    assert len(rows) == len(texts)
    by_shard, by_text = {}, {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text.encode()))
        by_shard.setdefault(r["shard"], []).append(r)
        by_text.setdefault(text, set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in by_shard.values())
    groups = docs.select(sharding.text_group(docs["text"]).alias("g"), sharding.stored_size(docs["text"]).alias("s")).groupBy("g").sum("s").orderBy("g")
    assert max(sum(r["size"] for r in s) for s in by_shard.values()) == least_capacity([r[1] for r in groups.collect()], 5)


def test_few_texts_fill_every_shard(spark):
    for n in (3, 8, 9, 12, 20):
        docs = spark.createDataFrame([(i, f"text {i:02}") for i in range(n)], "doc_id long, text string")
        sizes = [r["count"] for r in sharding.shard_slots(docs, 8).groupBy("shard").count().collect()]
        assert len(sizes) == min(n, 8) and max(sizes) == -(-n // 8)


def test_a_large_group_gets_its_own_shard(spark):
    texts = ["copy" * 20] * 200 + [f"text {i}" * 5 for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = {r[0]: r[1] for r in sharding.shard_slots(docs, 4).groupBy("shard").sum("size").collect()}
    assert len(sizes) == 4 and sorted(sizes.values())[0] > 0.9 * sorted(sizes.values())[2]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i * 7 % 40)), [None, "a", "b", "c"][i % 4]) for i in range(800)] + [(900, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    assert len(got) == 801 and all(r["taken"] <= 2 * r["size"] for r in got)
    for source in (None, "a", "b", "c", "empty"):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2
    assert sum(r["target"] / sum(x["source"] == r["source"] for x in got) for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got))
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r["doc_id"], r["taken"]) for r in got} == {(r["doc_id"], r["taken"]) for r in again}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((500, 16)).astype(np.float32)
    vectors[101] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(500, None, 0), (510, [0.0] * 16, 0), (520, [float("nan")] * 16, 0), (530, [None] * 16, 0), (540, [1.0], 0)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int"), every=10).collect()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    for q in range(0, 500, 10):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        want = np.lexsort((np.arange(500), -score))[:5].tolist()
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])] == want
    assert {r["query_id"] for r in found} == set(range(0, 500, 10))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert sharding.shard_slots(docs, 8).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), 50).count() == 0
