"""Reading a folder of delivered CSV chunk files into the raw feed layout.

Offices deliver each feed as a folder of comma-separated chunk files whose
headers vary in case, padding and column order.  A plain multi-file CSV read
aligns columns by position, so this reader first takes each file's header
line, groups the files by their normalised header, reads each group with its
own column order, and aligns the groups by name.  Lines with more fields than
their header keep the surplus in ``overflow``; short lines get nulls.  The
result is stored once as the feed's Parquet table, which every job then
reads (predicate pushdown and column pruning apply from there on, and the CSV
parser's corrupt-record tracking never depends on which columns a job uses).
"""

from __future__ import annotations

import bz2
import gzip
import io
import zlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpulse.config import FEED_MEASURES, PLACE_COLUMNS
from pinpulse.sources.feeds import CHUNK_FILES_SCHEMA, feed_line_schema

CORRUPT = "_corrupt_line"
#: A file that cannot be read gives no lines and no header, and the others are still read.
TOLERANT = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
#: One cell of a line: quoted text, in which commas count as text, or all up to the next comma.
CELL = r'(?>"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every data file in the folder with its modification time, zero-byte files included.

    This is the same metadata listing Spark's own file index performs on the
    driver (file readers skip zero-byte files, which still count as
    deliveries); names starting with '_' or '.' are Spark's own and skipped.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for st in fs.listStatus(path):
        if not st.isFile():
            continue
        p = st.getPath()
        name = p.getName()
        if name.startswith("_") or name.startswith("."):
            continue
        rows.append((p.toString(), name, st.getModificationTime()))
    listed = spark.createDataFrame(rows, "file_path string, file_name string, mtime_ms long")
    return listed.select(
        "file_path",
        "file_name",
        F.timestamp_millis("mtime_ms").cast("timestamp_ntz").alias("delivered_at"),
    )


def scanned_file_name() -> F.Column:
    """The plain name of the file a row comes from (Spark gives it URL-encoded)."""
    encoded = F.replace(F.element_at(F.split("_metadata.file_path", "/"), -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")


def header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, file_name, header, delivered_at`` for every file in the folder.

    The header is the first line of the file: within the split that starts
    at offset 0, lines are read in file order, so the line with the smallest
    generated id there is the first one.  A zero-byte file has a null header.
    """
    files = list_files(spark, folder)
    first = (
        spark.read.options(**TOLERANT)
        .text(folder)
        .select(
            scanned_file_name(),
            F.col("_metadata.file_block_start").alias("block_start"),
            "value",
            F.monotonically_increasing_id().alias("seq"),
        )
        .where(F.col("block_start") == 0)
        .groupBy("file_name")
        .agg(F.min_by("value", "seq").alias("header"))
    )
    return files.join(first, "file_name", "left")


def _broken_off(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names of compressed files that can't be read to their end."""
    for batch in batches:
        names = []
        for name, content in zip(batch["file_name"], batch["content"]):
            try:
                with (gzip if name.endswith(".gz") else bz2).open(io.BytesIO(content)) as text:
                    while text.read(1 << 20):
                        pass
            except (OSError, EOFError, zlib.error):
                names.append(name)
        yield pd.DataFrame({"file_name": names}, dtype="object")


def broken_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of damaged compressed files, of which a reader would keep the first lines."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,bz2}").options(**TOLERANT).load(folder)
    return files.select(scanned_file_name(), "content").mapInPandas(_broken_off, "file_name string")


def _normalise(name: str) -> str:
    return name.strip().lower()


def folder_exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_chunk_folder_if_present(spark: SparkSession, folder: str, feed: str):
    """As ``read_chunk_folder``, but None when the folder is missing or holds no data file.

    A feed whose folder has not been delivered yet must not stop the others.
    """
    if not folder_exists(spark, folder):
        return None
    lines, files = read_chunk_folder(spark, folder, feed)
    if files.limit(1).count() == 0:
        return None
    return lines, files


def read_chunk_folder(
    spark: SparkSession, folder: str, feed: str, known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The feed's lines (raw layout, all cells text) and its chunk-file list.

    Files named in ``known`` (file_name) are passed over.  Each group of files
    with the same header is one CSV scan; the driver holds the file paths, as it
    does for any scan.  An unreadable file is listed without a header.
    """
    heads = header_lines(spark, folder)
    if known is not None:
        heads = heads.join(known, "file_name", "left_anti")
    broken = broken_files(spark, folder).withColumn("broken", F.lit(True))
    heads = heads.join(broken, "file_name", "left").withColumn("header", F.when(F.col("broken").isNull(), F.col("header")))
    chunk_files = heads.select("file_name", F.lit(feed).alias("feed"), "header", "delivered_at")
    groups = (
        heads.where(F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.collect_list("file_path").alias("paths"))
        .collect()
    )
    wanted = [*PLACE_COLUMNS, *FEED_MEASURES[feed]]
    parts = []
    for g in groups:
        names = [_normalise(n) for n in g["header"].split(",")]
        schema = T.StructType(
            [T.StructField(f"c{i}", T.StringType(), True) for i in range(len(names))]
            + [T.StructField(CORRUPT, T.StringType(), True)]
        )
        raw = (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("enforceSchema", True)
            .option("escape", '"')
            .option("multiLine", True)
            .options(**TOLERANT)
            .csv(g["paths"])
        )
        line = F.regexp_replace(CORRUPT, r"[\r\n]+$", "")
        surplus = F.regexp_extract(line, r"^(?:%s,){%d}%s(,[\s\S]*)$" % (CELL, len(names) - 1, CELL), 1)
        cols = {n: F.col(f"c{i}") for i, n in reversed(list(enumerate(names)))}
        parts.append(
            raw.select(
                scanned_file_name(),
                *[(cols[w] if w in cols else F.lit(None).cast("string")).alias(w) for w in wanted],
                F.when(surplus != "", surplus).alias("overflow"),
            )
        )
    if not parts:
        return spark.createDataFrame([], feed_line_schema(feed)), chunk_files
    return reduce(DataFrame.unionByName, parts), chunk_files


def convert_chunk_folder(spark: SparkSession, folder: str, feed: str, out_dir: str, lines_table: str) -> None:
    """Add a chunk folder's new files to the feed's Parquet table and to the chunk-file list.

    The list ``out_dir/chunk_files.parquet`` is shared by the three feeds.  A
    folder can be converted again after each delivery: files with stored lines
    are not read again, and files on the list are not listed again, so a
    conversion that was stopped between the two steps is completed by the next.
    """
    lines_path, list_path = f"{out_dir}/{lines_table}.parquet", f"{out_dir}/chunk_files.parquet"
    stored = spark.read.parquet(lines_path).select("file_name").distinct() if folder_exists(spark, lines_path) else None
    lines, _ = read_chunk_folder(spark, folder, feed, stored)
    lines.write.mode("append").parquet(lines_path)
    listed = None
    if folder_exists(spark, list_path):
        listed = spark.read.parquet(list_path).where(F.col("feed") == F.lit(feed)).select("file_name")
    _, files = read_chunk_folder(spark, folder, feed, listed)
    files.select(*[f.name for f in CHUNK_FILES_SCHEMA.fields]).write.mode("append").parquet(list_path)
