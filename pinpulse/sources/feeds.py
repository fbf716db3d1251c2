"""The raw inputs: one table of text lines per feed, plus the chunk-file list.

A feed table holds the lines of all of its chunk files, every cell as text,
already aligned by header name (see ``csv_chunks`` for reading the CSV files
themselves).  ``chunk_files`` has one row per delivered file with its feed,
header line and delivery time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pinpulse.config import CHUNK_FILES_TABLE, FEED_MEASURES, FEED_TABLES, FEEDS, PLACE_COLUMNS


def feed_line_schema(feed: str) -> T.StructType:
    """Schema of a raw feed table: file name, the header columns as text, overflow."""
    names = ["file_name", *PLACE_COLUMNS, *FEED_MEASURES[feed], "overflow"]
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


CHUNK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("feed", T.StringType(), False),
        T.StructField("header", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), False),
    ]
)


@dataclass
class RegistryInput:
    """Handles to the raw inputs of one run; nothing is read until used."""

    spark: SparkSession
    lines: dict[str, DataFrame] = field(default_factory=dict)
    chunk_files: DataFrame | None = None

    def feed(self, feed: str) -> DataFrame:
        if feed not in self.lines:
            raise KeyError(f"no raw table for feed {feed!r}")
        return self.lines[feed]

    def files(self) -> DataFrame:
        if self.chunk_files is None:
            return self.spark.createDataFrame([], CHUNK_FILES_SCHEMA)
        return self.chunk_files


def read_registry(spark: SparkSession, data_dir: str, feeds=FEEDS) -> RegistryInput:
    """Open the raw feed tables and the chunk-file list stored as Parquet in ``data_dir``.

    A missing table reads as an empty one, so a feed that has not been
    delivered counts as no rows and the other feeds still run.
    """
    base = data_dir.rstrip("/")
    lines = {}
    for feed in feeds:
        schema = feed_line_schema(feed)
        path = f"{base}/{FEED_TABLES[feed]}.parquet"
        if not path_exists(spark, path):
            lines[feed] = spark.createDataFrame([], schema)
            continue
        df = spark.read.parquet(path)
        lines[feed] = df.select(*[df[f.name].cast("string").alias(f.name) for f in schema.fields])
    path = f"{base}/{CHUNK_FILES_TABLE}.parquet"
    files = None
    if path_exists(spark, path):
        files = spark.read.parquet(path).select("file_name", "feed", "header", "delivered_at")
    return RegistryInput(spark=spark, lines=lines, chunk_files=files)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table path exists (a feed not delivered yet reads as empty)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
