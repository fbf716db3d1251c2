"""Taking in folders of CSV files as offices deliver them.

A folder keeps growing: each delivery adds files.  Spark's file stream finds the
new ones and remembers them in its checkpoint, so no file is lost or read twice,
also after a run that was stopped.  A file is read whole or not at all: one that
is damaged, or has a line longer than its header, leaves only a report.

Every line is stored with its date, state, district and postal code as text, and
all further cells by their header name, so files may have columns of their own.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.config import PLACE_COLUMNS
from pinpulse.sources.csv_chunks import scanned_file_name
from pinpulse.sources.feeds import path_exists

WHOLE_FILES = "path string, modificationTime timestamp, length long, content binary"
STORED = "record string, file_name string, date string, state string, district string, pincode string, cells map<string,string>, status string, lines long"
#: Files taken in by one step of the stream; a run takes as many steps as it needs.
FILES_AT_ONCE = 10_000
csv.field_size_limit(2**31 - 1)


def parse_file(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Normalised header names and the lines of one CSV file; ValueError or csv.Error if it is damaged."""
    rows = [r for r in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True) if r]
    if not rows:
        return [], []
    names = [n.strip().lower() for n in rows[0]]
    if any(len(r) > len(names) for r in rows):
        raise ValueError("a line is longer than the header")
    return names, [r if len(r) == len(names) else r + [""] * (len(names) - len(r)) for r in rows[1:]]


def _text(cells: list[str] | tuple[str, ...]) -> pa.Array:
    """The cells as text, with null for an empty one."""
    text = pa.array(cells, pa.string())
    return pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)


def _batch(file_name: str, names: list[str], rows: list[list[str]]) -> pa.RecordBatch:
    """The lines of one file in the stored layout; of columns with the same name, the first counts."""
    n, first = len(rows), {name: i for i, name in reversed(list(enumerate(names)))}
    more, columns = {name: i for name, i in first.items() if name not in PLACE_COLUMNS}, list(zip(*rows))
    cells = pa.MapArray.from_arrays(
        pa.array(np.arange(n + 1, dtype=np.int32) * len(more)),
        pa.array([*more], pa.string()).take(pa.array(np.tile(np.arange(len(more)), n))),
        _text(list(chain.from_iterable(zip(*[columns[i] for i in more.values()])))),
    )
    places = [_text(columns[first[c]]) if c in first else pa.nulls(n, pa.string()) for c in PLACE_COLUMNS]
    constant = [pa.repeat("line", n), pa.repeat(file_name, n), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64())]
    return pa.RecordBatch.from_arrays([*constant[:2], *places, cells, *constant[2:]], [c.split()[0] for c in STORED.split(", ")])


def _report(file_name: str, status: str, lines: int) -> pa.RecordBatch:
    row = {c.split()[0]: None for c in STORED.split(", ")} | {"record": "file", "file_name": file_name, "status": status, "lines": lines}
    kinds = {"cells": pa.map_(pa.string(), pa.string()), "lines": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.string())) for k, v in row.items()], [*row])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"], batch["content"]):
            name = file_name.as_py()
            try:
                names, rows = parse_file(content.as_py())
            except (ValueError, csv.Error) as damage:
                yield _report(name, f"left out: {damage}", 0)
                continue
            if rows:
                yield _batch(name, names, rows)
            yield _report(name, "loaded", len(rows))


def take_delivery(spark: SparkSession, folder: str, store: str) -> bool:
    """Add the files that are new in ``folder`` to ``store``; False if there is no such folder.

    Files count once their name ends in '.csv'; those still being uploaded have
    another ending and wait for a later run.  A file is held in memory by the
    task that reads it, so it should have at most a few hundred megabytes.
    """
    if not path_exists(spark, folder):
        return False
    files = (
        spark.readStream.format("binaryFile")
        .schema(WHOLE_FILES)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", FILES_AT_ONCE)
        .load(folder)
    )
    stored = files.select(scanned_file_name(), "content").mapInArrow(_parse, STORED)
    run = (
        stored.writeStream.format("parquet")
        .partitionBy("record")
        .option("checkpointLocation", f"{store}/seen")
        .trigger(availableNow=True)
        .start(f"{store}/records")
    )
    run.awaitTermination()
    return True


def _records(spark: SparkSession, store: str, record: str) -> DataFrame:
    path = f"{store}/records"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(path).where(F.col("record") == record)


def delivered_lines(spark: SparkSession, store: str) -> DataFrame:
    """All lines taken in so far: file_name, date, state, district, pincode (text) and cells by column name."""
    return _records(spark, store, "line").select("file_name", *PLACE_COLUMNS, "cells")


def delivered_files(spark: SparkSession, store: str) -> DataFrame:
    """One row per file taken in: file_name, status ('loaded' or why it was left out) and lines."""
    return _records(spark, store, "file").select("file_name", "status", "lines")
