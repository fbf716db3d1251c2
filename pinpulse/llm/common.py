"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Largest number of narrow rows (a key and a few numbers) sent to every executor.
BROADCAST_ROWS = 1_000_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    trimmed = F.regexp_replace(text, rf"^{WORD_GAP}|{WORD_GAP}$", "")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0).cast("long")).otherwise(
        F.size(F.split(trimmed, WORD_GAP)).cast("long")
    )


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``limit`` rows.

    ``df`` should be narrow and cheap to count (a checkpointed table).  A larger
    one is returned unmarked, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in ``ids`` (a checkpointed doc_id column)."""
    return docs.join(small(ids), "doc_id", "left_anti")
