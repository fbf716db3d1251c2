"""A daily table kept current by merging deliveries, readable as of any time.

The table is stored as per-delivery daily sums: one row per (chunk file, postal
code, day, place) with the file's delivery time.  Merging a delivery adds its
rows; reading sums them per key, which adds counts to keys already present and
inserts new keys, and reading *as of* a time keeps only files delivered by then.

So that reading doesn't cost more with every delivery, the sums are added up now
and then into a snapshot of one row per key.  A reader takes the newest snapshot
that holds no file delivered after its cutoff, and adds only the merges since.
A new snapshot is due when those merges hold as many rows as the last one, or when
there are very many of them, so writing snapshots costs little beside the merges.
Snapshots are kept, since earlier cutoffs need them.

A merge counts only when its rows and the names of its files are completely
written (see ``committed``).  A file merged before is skipped, so repeating a
merge, also after a failure in the middle of it, leaves each file counted once.
One job at a time may merge into a table; any number may read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpulse.config import DAILY_KEY, FEED_MEASURES
from pinpulse.operators import cleaning as C
from pinpulse.session import durable
from pinpulse.sources.feeds import RegistryInput
from pinpulse.streaming.committed import CommittedTables

#: Merges after which a snapshot is due, however few rows they hold.
MOST_MERGES = 500
#: Merges that are left unsummed, however small the snapshot is.
FEWEST_MERGES = 8


class DailyTable:
    """Per-delivery daily sums of one feed, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, feed: str):
        if feed == "biometric":
            raise ValueError("the biometric feed keeps lines; it has no daily table")
        self.spark = spark
        self.tables = CommittedTables(spark, path)
        self.snapshots = CommittedTables(spark, f"{path.rstrip('/')}/snapshots")
        self.feed = feed

    def merge(self, lines: DataFrame, files: DataFrame) -> None:
        """Merge the loadable files among ``lines`` (listed in ``files``) not merged yet."""
        done = self.tables.read("files")
        if done is not None:
            lines = lines.join(done, "file_name", "left_anti")
        inp = RegistryInput(spark=self.spark, lines={self.feed: lines}, chunk_files=files)
        typed = C.typed_lines(C.loaded_lines(inp, self.feed), self.feed)
        per_file = C.daily_sums(typed, self.feed, extra=("file_name",))
        when = C.loadable_files(inp, self.feed)
        sums = per_file.join(when, "file_name").select("file_name", "delivered_at", *DAILY_KEY, *FEED_MEASURES[self.feed])
        merged = lines.select("file_name").distinct().join(when, "file_name", "left_semi")
        self.tables.append(sums=sums, files=merged)
        if self._snapshot_due():
            self.take_snapshot()

    def _latest_snapshot(self, as_of: str | None = None, without: DataFrame | None = None):
        """Id, rows and number of merges of the newest snapshot without files delivered after ``as_of``.

        It also has none of the files named in ``without``.
        """
        about = self.snapshots.read("about")
        if about is None:
            return None
        if as_of is not None:
            about = about.where(F.col("last_delivery") <= F.lit(as_of).cast("timestamp_ntz"))
        if without is not None:
            merges = self.tables.read("files", with_id=True).join(without, "file_name", "left_semi")
            merges = merges.select(F.col("append_id").alias("merge_id"))
            about = about.join(self.snapshots.read("covered").join(merges, "merge_id", "left_semi"), "snapshot", "left_anti")
        return about.orderBy(F.desc("merges"), "snapshot").first()

    def _sums_since(self, snapshot) -> DataFrame:
        """Sums of the merges that ``snapshot`` lacks."""
        covered = self.snapshots.read("covered").where(F.col("snapshot") == snapshot["snapshot"])
        covered = covered.select(F.col("merge_id").alias("append_id"))
        since = self.tables.appends().join(covered, "append_id", "left_anti").select("append_id")
        ids = [r["append_id"] for r in since.limit(MOST_MERGES + 1).collect()]
        if len(ids) <= MOST_MERGES:
            return self.tables.read_appends("sums", ids)
        # Only an old snapshot lacks more merges than this.
        return self.tables.read("sums", since)

    def _snapshot_due(self) -> bool:
        last = self._latest_snapshot()
        merges = self.tables.appends().count() - (last["merges"] if last else 0)
        if merges < FEWEST_MERGES or merges >= MOST_MERGES:
            return merges >= MOST_MERGES
        return last is None or self._sums_since(last).count() >= last["n_rows"]

    def take_snapshot(self) -> None:
        """Add up everything merged so far into one row per key."""
        covered = durable(self.tables.appends().select(F.col("append_id").alias("merge_id")))
        merges = covered.count()
        name = f"{merges:012d}"
        totals = durable(self._sum(self._parts(None)))
        last = self.tables.read("sums").agg(F.max("delivered_at").alias("last_delivery"))
        about = last.select(
            F.lit(name).alias("snapshot"), F.lit(merges).cast("long").alias("merges"), F.lit(totals.count()).alias("n_rows"), "last_delivery"
        )
        named = F.lit(name).alias("snapshot")
        self.snapshots.append(label=name, totals=totals.select("*", named), covered=covered.select("*", named), about=about)

    def _sum(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*DAILY_KEY).agg(*[F.sum(m).cast("bigint").alias(m) for m in FEED_MEASURES[self.feed]])

    def _parts(self, as_of: str | None) -> DataFrame | None:
        """Rows that add up to the table: a snapshot, if one fits, and the sums of the merges since."""
        columns = [*DAILY_KEY, *FEED_MEASURES[self.feed]]
        snapshot = self._latest_snapshot(as_of)
        sums = self.tables.read("sums") if snapshot is None else self._sums_since(snapshot)
        if sums is None:
            return None
        if as_of is not None:
            # As text, since a datetime would be shifted to the session's time zone.
            sums = sums.where(F.col("delivered_at") <= F.lit(as_of).cast("timestamp_ntz"))
        if snapshot is None:
            return sums.select(columns)
        held = self.snapshots.read("totals").where(F.col("snapshot") == snapshot["snapshot"])
        return held.select(columns).unionByName(sums.select(columns))

    def read_steps(self, steps: DataFrame) -> DataFrame:
        """Rows that add up to the table, each with the ``step`` that added it.

        ``steps`` numbers merged files (``file_name, step``, from 1).  Everything else in
        the table has step 0, so the rows up to a step add up to the table as it stood
        when the files up to that one had been merged.
        """
        columns = [*DAILY_KEY, *FEED_MEASURES[self.feed]]
        snapshot = self._latest_snapshot(without=steps.select("file_name"))
        sums = self.tables.read("sums") if snapshot is None else self._sums_since(snapshot)
        rows = sums.join(F.broadcast(steps), "file_name", "left").select(*columns, F.coalesce("step", F.lit(0)).alias("step"))
        if snapshot is None:
            return rows
        held = self.snapshots.read("totals").where(F.col("snapshot") == snapshot["snapshot"])
        return rows.unionByName(held.select(*columns, F.lit(0).alias("step")))

    def read(self, as_of=None) -> DataFrame:
        """The daily table, or the table as it stood at ``as_of``.

        ``as_of`` is a wall-clock time without a zone, like the delivery times:
        a datetime or text such as '2025-06-01 09:00:00'.
        """
        parts = self._parts(None if as_of is None else str(as_of))
        if parts is None:
            measures = FEED_MEASURES[self.feed]
            schema = ", ".join(["date date", "pincode string", "state string", "district string", *[f"{m} bigint" for m in measures]])
            return C.with_total(self.spark.createDataFrame([], schema), self.feed)
        return C.with_total(self._sum(parts), self.feed)
