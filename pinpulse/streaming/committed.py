"""Appended tables that readers see only once their append is complete.

Each append writes its rows to folders of its own and then logs its id in one
small file.  Readers keep only logged appends, so rows left by an interrupted
one are never seen, and repeating it loses and doubles nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommittedTables:
    """Named tables under ``path`` that grow by complete appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def appends(self) -> DataFrame | None:
        """Id and label of every complete append; None before the first."""
        try:
            return self.spark.read.schema("append_id string, label string").parquet(f"{self.path}/appends")
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def append(self, label: str | None = None, **tables: DataFrame) -> None:
        """Add rows to the named tables, all of them or none.

        An append with the ``label`` of an earlier complete one is left out.
        """
        log = self.appends()
        if label is not None and log is not None and not log.where(F.col("label") == label).isEmpty():
            return
        append_id = f"a{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.path}/{name}/append_id={append_id}")
        entry = self.spark.createDataFrame([(append_id, label)], "append_id string, label string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/appends")

    def read_appends(self, name: str, ids: list[str]) -> DataFrame:
        """The rows of the given complete appends; no other file is read."""
        return self.spark.read.parquet(f"{self.path}/{name}").where(F.col("append_id").isin(ids)).drop("append_id")

    def read(self, name: str, appends: DataFrame | None = None, with_id: bool = False) -> DataFrame | None:
        """The rows of all complete appends, or of those in ``appends``; None before the first.

        ``with_id`` keeps the id of each row's append, ``append_id``.
        """
        log = self.appends() if appends is None else appends
        if log is None:
            return None
        rows = self.spark.read.parquet(f"{self.path}/{name}").join(log.select("append_id"), "append_id", "left_semi")
        return rows if with_id else rows.drop("append_id")
