"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pinpulse.llm import decontamination, divergence, licenses, mixing, near_dup, neighbours, packing, pseudonyms, quality, sharding, toxicity, url_filter

URL_RULES = [
    url_filter.HostRule("com", "/", "allow"),
    url_filter.HostRule("example.com", "/en/", "block"),
    url_filter.HostRule("www.example.com", "/en/", "allow"),
    url_filter.HostRule("net", "/es/", "block"),
    url_filter.HostRule("net", "/fr/", "block"),
]
SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal values replaced by linked pseudonyms.

    The key comes from the setting ``spark.pinpulse.pseudonymKey``.  Without it,
    each call draws a key of its own, so its pseudonyms link nothing else.
    """
    key = spark.conf.get("spark.pinpulse.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), key)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards near equal in bytes."""
    placed = sharding.shard_slots(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return near_dup.near_duplicates(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out for checks."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and where it stands."""
    return decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), every=50)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Training sequence and place of every piece of every document, with a checksum of its token ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless a file is given.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_path)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's divergence from the others of its language, and the ten terms that it prefers most."""
    found = divergence.source_divergence(_table(spark, data_dir, "documents"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = found.pairs.withColumnRenamed("peer", "item").select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    terms = found.terms.withColumnRenamed("term", "item").select("lang", "source", F.lit("term").alias("part"), "item", "value", rank)
    return pairs.unionByName(terms.where("rank <= 10"))
