"""Corpus pipeline: from raw documents to shards ready for training.

Low-quality documents go, one document of each group of near copies stays,
documents that hold benchmark items go, sources are mixed to target weights
(a document taken twice appears twice), and the rest is cut into shards.

Documents without text or id pass every stage that has nothing against them:
they are near copies of nothing, hold no benchmark item, and are mixed at their
source's rate.  Without labels the classifier rejects nothing.  Empty tables give
an empty corpus.  The result has a column ``shard``, in place of one of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.llm import decontamination, mixing, near_dup, quality, sharding
from pinpulse.llm.common import small, without_ids
from pinpulse.llm.queries import SHARDS
from pinpulse.session import durable, work_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    scored = quality.score_quality(docs, _table(spark, sf_dir, "labels"))
    return without_ids(docs, durable(scored.where(~F.col("keep")).select("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; a row repeated under its id stays once."""
    groups = near_dup.near_duplicates(docs)
    single = without_ids(docs, durable(groups.where(~F.col("kept")).select("doc_id")))
    repeated = durable(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return single
    # Only the texts of repeated ids are shuffled.
    once = single.join(small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without_ids(single, repeated).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_matches(docs, _table(spark, sf_dir, "benchmark"))
    return without_ids(docs, durable(leaks.select("doc_id").distinct()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them."""
    taken = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = durable(taken.withColumnRenamed("doc_id", "_taken_id"))
    again = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).withColumn("_copy", again).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = _table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
