"""The corpus pipeline, stage by stage, on made-up documents."""

import random

import corpus_pipeline
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, copies int"
LABELS = "doc_id long, quality int, toxic int"
ITEMS = "item_id long, text string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def folder(spark, path, docs, labels=(), items=()):
    """The three tables that the pipeline reads, stored under ``path``."""
    rows = [(i, t, "en", s, len(t or ""), 9) for i, t, s in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(items), ITEMS).write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


@pytest.fixture(scope="module")
def item():
    return words(900, 40)


def test_stages_drop_what_they_should_and_nothing_else(spark, scratch_dir, item):
    docs = [(i, words(i, 80), f"s{i % 3}") for i in range(12)]
    docs += [
        (20, docs[0][1], "s1"),  # exact copy of 0
        (21, docs[1][1] + " tail", "s1"),  # near copy of 1
        (22, f"{words(22, 50)} {item} {words(23, 50)}", "s0"),  # holds the benchmark item
        (23, None, "s1"),
        (24, "", None),
        (25, words(25, 100_000), "s2"),  # very long
        (5, docs[5][1], "s2"),  # row 5 once more
        (None, words(26, 80), "s0"),
    ]
    path = folder(spark, scratch_dir, docs, items=[(0, item), (1, None)])
    table = spark.read.parquet(f"{path}/documents.parquet")

    kept = corpus_pipeline.keep_quality(spark, table, path)
    assert ids(kept) == ids(table)  # without labels nothing is rejected
    single = corpus_pipeline.drop_near_copies(spark, kept, path)
    assert ids(single) == [*range(12), 22, 23, 24, 25, None]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, path)
    assert ids(clean) == [*range(12), 23, 24, 25, None]
    assert clean.columns == table.columns

    mixed = corpus_pipeline.mix_sources(spark, clean, path)
    assert mixed.columns == table.columns and mixed.where("copies <> 9").isEmpty()
    texts = {i: t for i, t, _ in docs}
    assert all(r["text"] == texts[r["doc_id"]] for r in mixed.collect())
    again = corpus_pipeline.mix_sources(spark, clean, path)
    assert ids(mixed) == ids(again) and max(ids(mixed).count(i) for i in set(ids(mixed))) <= 2

    placed = corpus_pipeline.shard(spark, mixed, path)
    assert ids(placed) == ids(mixed) and placed.where("shard not between 0 and 7 or shard is null").isEmpty()


def test_low_quality_documents_go(spark, scratch_dir):
    """Bad documents hold made-up symbols; a quarter of the documents has no label."""
    bad = lambda i: i % 4 == 1
    docs = [(i, words(i, 60).replace(" ", "$# ") if bad(i) else words(i, 60), "s0") for i in range(400)]
    path = folder(spark, scratch_dir, docs, labels=[(i, int(not bad(i)), 0) for i in range(300)])
    kept = set(ids(corpus_pipeline.keep_quality(spark, spark.read.parquet(f"{path}/documents.parquet"), path)))
    good = {i for i in range(400) if not bad(i)}
    assert len(good - kept) <= 4 and len(kept - good) <= 4


def test_empty_tables_give_an_empty_corpus(spark, scratch_dir):
    result = corpus_pipeline.run(spark, folder(spark, scratch_dir, []))
    assert result.count() == 0 and "shard" in result.columns
