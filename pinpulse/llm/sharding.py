"""Sharding: cut an ordered corpus into contiguous shards of least capacity.

Equal texts form one atomic group.  Groups are ordered by the hash of their
text, and the smallest shard capacity that still fits all groups into the
wanted number of shards is found by binary search; each trial fills the
shards greedily.  The search runs on sums over ranges of the hash.  Only the
ranges in which a cut could fall are summed again at a finer grain, so the
result is exact for single groups while a few thousand sums are handled at a
time, however many documents there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pinpulse.session import durable

FIRST_BITS = 12
MORE_BITS = 8
#: With fewer sums than this, texts may be too few to fill every shard unless each is told apart.
FEW_SPANS = 1000
#: Documents numbered together by one task.
NUMBERED_TOGETHER = 50_000


@dataclass(frozen=True)
class Span:
    """Sum of the sizes whose hashes share their first ``bits`` bits."""

    start: int
    bits: int
    size: int
    single: bool


@dataclass(frozen=True)
class ShardPlan:
    """``own`` gives the hashes with a shard of their own; ``cuts`` the first hash of each other shard but the first."""

    own: dict[int, int]
    cuts: list[tuple[int, int]]
    first: int


def text_group(text: Column) -> Column:
    """Hash that equal texts share (null counts as the empty text)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _sums(groups: DataFrame, bits: int, inside: list[Span]) -> list[Span]:
    if inside:
        prefix = F.shiftright("grp", 64 - inside[0].bits)
        groups = groups.where(prefix.isin([s.start >> (64 - s.bits) for s in inside]))
    rows = (
        groups.groupBy(F.shiftright("grp", 64 - bits).alias("prefix"))
        .agg(F.sum("size").alias("size"), (F.min("grp") == F.max("grp")).alias("single"), F.min("grp").alias("least"))
        .collect()
    )
    return [Span(r["least"] if r["single"] else r["prefix"] << (64 - bits), bits, r["size"], r["single"]) for r in rows]


def _fill(spans: list[Span], capacity: int, liquid: bool) -> list[int]:
    """Greedy trial: index of the span in which each shard after the first begins.

    With ``liquid``, a span of several groups may be cut anywhere.
    """
    starts, room = [], capacity
    for i, s in enumerate(spans):
        left = s.size
        while left > room:
            starts.append(i)
            if liquid and not s.single:
                left -= room
                room = capacity
            elif left > capacity:
                return [*starts, *[i] * len(spans)]
            else:
                room = capacity
        room -= left
    return starts


def _least_capacity(spans: list[Span], shards: int, liquid: bool) -> int:
    total = sum(s.size for s in spans)
    low, high = -(-total // shards) if total else 0, total
    while low < high:
        middle = (low + high) // 2
        if len(_fill(spans, middle, liquid)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _spread(spans: list[Span], starts: list[int], shards: int) -> list[int]:
    """More cuts while shards are left empty: the largest shard of several spans is halved."""
    while len(starts) < shards - 1:
        edges = [0, *starts, len(spans)]
        parts = [(sum(s.size for s in spans[a:b]), a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]
        if not parts:
            break
        size, a, b = max(parts)
        sums = list(accumulate(s.size for s in spans[a:b]))
        starts = sorted([*starts, a + min(range(1, b - a), key=lambda i: abs(2 * sums[i - 1] - size))])
    return starts


def plan_shards(groups: DataFrame, shards: int) -> ShardPlan:
    """Cuts for ``groups`` (grp long, size long), a table that is read several times.

    A group larger than an equal share gets a shard of its own, and the others
    are cut into the remaining shards with the least capacity.
    """
    spans = sorted(_sums(groups, FIRST_BITS, []), key=lambda s: s.start)
    while True:
        total, left, own = sum(s.size for s in spans), shards, []
        for s in sorted(spans, key=lambda s: -s.size):
            if left == 1 or s.size * left < total:
                break
            own, total, left = [*own, s], total - s.size, left - 1
        rest = [s for s in spans if s not in own]
        least, most = (_least_capacity(rest, left, liquid) for liquid in (True, False))
        near, far = _fill(rest, least, False), _fill(rest, most, True)
        unclear = {s for s in own if not s.single}
        if len(far) < left - 1 and len(rest) < FEW_SPANS:
            unclear |= {s for s in rest if not s.single}
        far += [len(rest) - 1] * left
        for a, b in zip(near[: left - 1], far):
            unclear |= {s for s in rest[min(a, b) : max(a, b) + 1] if not s.single}
        if not unclear:
            break
        grain = min(s.bits for s in unclear)
        again = [s for s in unclear if s.bits == grain]
        spans = sorted([s for s in spans if s not in again] + _sums(groups, min(64, grain + MORE_BITS), again), key=lambda s: s.start)
    cuts = [(rest[i].start, k) for k, i in enumerate(_spread(rest, _fill(rest, most, False), left), start=len(own) + 1)]
    return ShardPlan({s.start: k for k, s in enumerate(own)}, cuts, len(own))


def shard_of(plan: ShardPlan, group: Column) -> Column:
    """Shard number of a text group under ``plan``."""
    shard = F.lit(plan.first)
    for start, k in plan.cuts:
        shard = F.when(group >= F.lit(start), F.lit(k)).otherwise(shard)
    for start, k in plan.own.items():
        shard = F.when(group == F.lit(start), F.lit(k)).otherwise(shard)
    return shard.cast("int")


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in tasks of bounded size."""
    tasks = max(1, rows.count() // NUMBERED_TOGETHER)
    rows = rows.withColumn("_deal", F.pmod(F.xxhash64("doc_id"), F.lit(tasks)))
    before = rows.groupBy("shard", "_deal").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("shard", "_deal", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_deal").orderBy("doc_id", "grp"))
    return (
        rows.withColumn("_place", place)
        .join(before, ["shard", "_deal"])
        .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long"))
    )


def shard_slots(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text), shards near equal in bytes.

    Returns doc_id, size, text_crc32, shard, slot.  Equal texts, and so all null
    texts, share a shard; repeated rows get slots of their own.  An empty table
    gives an empty result.  The text is read once; all later steps use a table
    of a few numbers per document.
    """
    narrow = durable(
        docs.select(
            "doc_id",
            text_group(F.col("text")).alias("grp"),
            stored_size(F.col("text")).alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        )
    )
    plan = plan_shards(narrow, shards)
    placed = _numbered(narrow.withColumn("shard", shard_of(plan, F.col("grp"))))
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")


def with_shard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with a column ``shard``, ready to be written partitioned by it."""
    group = text_group(F.col("text"))
    plan = plan_shards(durable(docs.select(group.alias("grp"), stored_size(F.col("text")).alias("size"))), shards)
    return docs.withColumn("shard", shard_of(plan, group))
