"""Result tables: each run writes a fresh folder and commits by logging it.

A run writes its tables under ``<root>/run=<run id>/<table>`` and, once all
of them are written, appends one row to ``<root>/runs_log``.  Readers take a
table from the latest committed run, so a newer run replaces the tables an
earlier one left, and an interrupted run (never logged) is simply not seen:
no partial or doubled output reaches readers, and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_LOG = "runs_log"


def default_out_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/registry"


class RunWriter:
    """Writes one run's tables; ``commit`` makes them the current ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.run_id = f"{stamp}-{uuid.uuid4().hex[:8]}"
        self.tables: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/run={self.run_id}/{name}"

    def write(self, name: str, df: DataFrame, sort_by: list | None = None, fmt: str = "parquet") -> DataFrame:
        """Write one table of this run and return it read back from storage."""
        out = df.orderBy(*sort_by) if sort_by else df
        writer = out.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).csv(self.path(name))
            self.tables.append(name)
            return self.spark.read.option("header", True).csv(self.path(name))
        writer.parquet(self.path(name))
        self.tables.append(name)
        return self.spark.read.parquet(self.path(name))

    def commit(self) -> str:
        row = [(self.run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ",".join(self.tables))]
        log = self.spark.createDataFrame(row, "run_id string, committed_at timestamp_ntz, tables string")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{RUNS_LOG}")
        return self.run_id


def stored(df: DataFrame, root: str | None, name: str, sort_by: list | None = None) -> DataFrame:
    """``df`` written as the current table ``name`` under ``root`` and read back; ``df`` itself without a root."""
    if root is None:
        return df
    run = RunWriter(df.sparkSession, root)
    table = run.write(name, df, sort_by)
    run.commit()
    return table


def latest_run(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """Id of the latest committed run under ``root`` (that wrote ``table``); None before the first."""
    try:
        log = spark.read.parquet(f"{root.rstrip('/')}/{RUNS_LOG}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if table is not None:
        log = log.where(F.array_contains(F.split("tables", ","), table))
    row = log.orderBy(F.desc("committed_at"), F.desc("run_id")).first()
    return row["run_id"] if row else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the latest committed run that wrote it; None when there is none."""
    run = latest_run(spark, root, name)
    if run is None:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/run={run}/{name}")


def write_delimited(df: DataFrame, path: str, sort_by: list | None = None) -> None:
    """Write a result as comma-separated files with a header to a new folder."""
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("errorifexists").option("header", True).csv(path)
