"""Small raw inputs built by the tests: feed lines and chunk-file rows.

All places, codes and counts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pinpulse.config import FEED_MEASURES, FEED_TABLES, FEEDS
from pinpulse.sources.feeds import CHUNK_FILES_SCHEMA, RegistryInput, feed_line_schema

T0 = dt.datetime(2025, 6, 1, 9, 0, 0)


def line(file_name, date, state, district, pincode, *counts, overflow=None):
    return (file_name, date, state, district, pincode, *counts, overflow)


def registry(spark, lines_by_feed: dict, files: list | None = None) -> RegistryInput:
    """Build the raw inputs; chunk files default to one '.csv' file per distinct name."""
    lines = {}
    listed = []
    for feed in FEEDS:
        rows = lines_by_feed.get(feed, [])
        lines[feed] = spark.createDataFrame(rows, feed_line_schema(feed))
        for name in sorted({r[0] for r in rows}):
            listed.append((name, feed, header(feed), T0 + dt.timedelta(hours=len(listed))))
    if files is not None:
        listed = files
    return RegistryInput(spark=spark, lines=lines, chunk_files=spark.createDataFrame(listed, CHUNK_FILES_SCHEMA))


def header(feed: str) -> str:
    return ",".join(["date", "state", "district", "pincode", *FEED_MEASURES[feed]])


def write_registry(inp: RegistryInput, folder: str) -> str:
    """Store the inputs as Parquet tables, laid out as the jobs read them."""
    for feed in FEEDS:
        inp.lines[feed].write.mode("overwrite").parquet(f"{folder}/{FEED_TABLES[feed]}.parquet")
    inp.chunk_files.write.mode("overwrite").parquet(f"{folder}/chunk_files.parquet")
    return folder
