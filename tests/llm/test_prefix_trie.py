"""Prefix trie against a plain one, on made-up conversations."""

import random
import re

import pytest

from pinpulse.llm import prefix_trie


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(conversations):
    """Rows per node, straight from the definition."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        rows.append(
            (
                len(path), min(ids), min(members[path[:-1]]) if path else None, len(ids),
                sum(len(p) == len(path) + 1 for p in below), len(leaves),
                sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p),
                sorted(i for i in ids if len(conversations[i]) == len(path)),
            )
        )
    return sorted(rows, key=str)


@pytest.mark.parametrize("size", [4096, 7])
def test_matches_a_plain_trie(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", size)
    rng = random.Random(4)
    texts = ["", "hello there", "one two  three", " ", "a\tb\n c", None]
    rows, conversations = [], {}
    for conv_id in range(0, 240, 2):
        turns = [(rng.choice(["user", None, ""]), rng.choice(texts[: 2 + conv_id % 5])) for _ in range(rng.choice([0, 1, 1, 2, 3, 5]))]
        if conv_id > 160:
            turns = [("user", "the same start"), ("assistant", "the same answer")]
        rows += [(conv_id, None, None, None, 1)] + [(conv_id, t, *turn, 1) for t, turn in enumerate(turns)]
        conversations[conv_id] = [(r or "", t or "") for r, t in turns]
    rows += [(999, t, "user", f"turn {t}", 1) for t in range(60)] + [(None, 1, "user", "no conversation", 1)]
    conversations[999] = [("user", f"turn {t}") for t in range(60)]
    rng.shuffle(rows)
    trie = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5))
    ends = {}
    for r in sorted(trie.ends.collect(), key=lambda r: r["shard"]):
        ends.setdefault(bytes(r["node"]), []).extend(r["ends"])
    columns = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")
    got = [(*(r[c] for c in columns), ends.get(bytes(r["node"]), [])) for r in trie.nodes.collect()]
    assert len(got) > 100
    assert sorted(got, key=str) == plain(conversations)


def test_role_and_text_stay_apart_and_repeated_rows_count(spark):
    rows = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, None, "a", "bc"), (3, 0, "x", "y"), (3, 0, "x", "y")]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).nodes
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in nodes.collect()) == [(0, 1, 3), (1, 1, 1), (1, 2, 2), (2, 3, 1), (3, 3, 1)]


def test_empty_table(spark):
    trie = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []
