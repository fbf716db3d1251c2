"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node stands for one sequence of first turns.  Conversations are laid out in
shards of ascending ids.  A shard indexes each (position, turn) to a bitset of
its conversations.  Going down from a node, the intersection of its own bitset
with that of a turn at the next position is a child, whose size is a count of
bits.

The shards' tries are then matched by node.  Each node belongs to the shard
that holds its smallest member, and all its ancestors are in that shard too, so
sums over subtrees are taken inside shards and added up, however deep the
conversations are.  Turns are known by 128-bit hashes; texts stay where they
are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.common import word_count
from pinpulse.session import durable

#: Conversations and turns after which a shard is full.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000
ROOT = bytes(16)
LOCAL = "shard long, place long, parent_place long, last long, node binary, depth long, n long, least long, words long, ends array<long>"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row per node.  ``ends``: node, shard and the ascending ids of the shard's conversations that end there."""

    nodes: DataFrame
    ends: DataFrame


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> list[tuple]:
    """Trie of one shard in depth-first order: place, parent's place, last place of the subtree, node, depth, size, least id, words, ends."""
    postings, ending = defaultdict(int), defaultdict(int)
    for i, conversation in enumerate(turns):
        ending[len(conversation)] |= 1 << i
        for position, turn in enumerate(conversation):
            postings[position, turn] |= 1 << i
    nodes, open_ = [], [((1 << len(ids)) - 1, 0, -1, ROOT, 0)]
    while open_:
        members, depth, parent, node, size = open_.pop()
        ends = members & ending[depth]
        place = len(nodes)
        nodes.append([place, parent, place, node, depth, members.bit_count(), ids[next(_members(members))], size, [ids[i] for i in _members(ends)]])
        rest = members ^ ends
        while rest:
            first = next(_members(rest))
            turn = turns[first][depth]
            child = members & postings[depth, turn]
            rest &= ~child
            open_.append((child, depth + 1, place, blake2b(node + turn, digest_size=16).digest(), words[first][depth]))
    for place, parent, last, *_ in reversed(nodes):
        if parent >= 0:
            nodes[parent][2] = max(nodes[parent][2], nodes[place][2])
    return [tuple(n) for n in nodes]


def _sharder(most_conversations: int, most_turns: int):
    """Task function: tries of consecutive shards, from turns in order of conversation and turn."""

    def local_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        turns: list[list[bytes]] = []
        words: list[list[int]] = []
        held = 0

        def trie() -> pd.DataFrame:
            columns = [c.split()[0] for c in LOCAL.split(", ")]
            return pd.DataFrame([(ids[0], *n) for n in shard_nodes(ids, turns, words)], columns=columns)

        for batch in batches:
            for conv_id, turn, size in zip(batch["conv_id"], batch["turn_hash"], batch["words"]):
                if not ids or ids[-1] != conv_id:
                    if len(ids) >= most_conversations or held >= most_turns:
                        yield trie()
                        ids, turns, words, held = [], [], [], 0
                    ids.append(conv_id)
                    turns.append([])
                    words.append([])
                if turn is not None:
                    turns[-1].append(turn)
                    words[-1].append(size)
                    held += 1
        if ids:
            yield trie()

    return local_tries


def _subtree_sums(shard: pd.DataFrame) -> pd.DataFrame:
    """Sums over subtrees of one shard, counting each node only in the shard that owns it."""
    shard = shard.sort_values("place", ignore_index=True)
    parent, last = shard["parent_place"].to_numpy(), shard["last"].to_numpy()
    owned = (shard["least"] == shard["conv_id"]).to_numpy()
    below = parent >= 0

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(owned, values, 0))])
        return sums[last + 1] - sums[:-1]

    return pd.DataFrame(
        {
            "node": shard["node"],
            "depth": shard["depth"],
            "conv_id": shard["conv_id"],
            "parent_conv_id": pd.Series(shard["conv_id"].to_numpy()[parent], dtype="Int64").where(below),
            "n_convs": shard["n_convs"],
            "n_children": np.bincount(parent[below & owned], minlength=len(shard)),
            "n_leaves": total(shard["childless"].to_numpy().astype(np.int64)),
            "saved": total(((shard["n_convs"] - 1) * shard["words"]).to_numpy()),
        }
    )


def prefix_trie(turns: DataFrame) -> PrefixTrie:
    """Trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns count as equal if role and text are, null being the same as empty.
    They are ordered by turn (null first), and equal ones by role and a hash of
    the text; repeated rows are turns of their own.  A row whose role, text and turn are all null only says
    that the conversation exists, so that one without turns can be given.  Rows
    without conv_id are left out, and an empty table gives no nodes.

    ``nodes`` has node (a hash of the turns), depth, conv_id (smallest member),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes of the subtree) and saved_words: the words that need not be read again
    if each shared turn of the subtree is read once.  A conversation's turns are
    handled by one task, as hashes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    exists_only = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    narrow = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.when(~exists_only, F.unhex(F.md5(content))).alias("turn_hash"),
        word_count(text).alias("words"),
    )
    ordered = durable(narrow.where("conv_id is not null")).repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "role", "turn_hash")
    local = durable(ordered.mapInPandas(_sharder(SHARD_CONVERSATIONS, SHARD_TURNS), LOCAL))
    whole = local.groupBy("node").agg(
        F.min("least").alias("conv_id"), F.sum("n").alias("n_convs"), (F.max(F.col("last") - F.col("place")) == 0).alias("childless")
    )
    sums = local.drop("ends", "n").join(whole, "node").groupBy("shard").applyInPandas(
        _subtree_sums,
        "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long",
    )
    nodes = sums.groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")),
        F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_words"),
    )
    return PrefixTrie(nodes, local.where(F.size("ends") > 0).select("node", "shard", "ends"))
