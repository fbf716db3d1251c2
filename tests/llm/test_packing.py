"""Token pieces and sequences on made-up texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from pinpulse.llm import packing

TEXTS = [
    "The cat's hat, and THE dog.", None, "", " \n\t ", "café naïve 　wide space line", "a\x1cb !\x1c! c\x1f", "it's 42nd (x).y",
    "ΣΣ İstanbul \U0001f600\U0001f600 ́x", "word " * 3000, "unbroken" * 4000, "same words", "same words",
]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_ids_of_the_whole_text_and_fill_sequences(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    packed = packing.pack_pieces(packing.token_pieces(docs, path(), capacity=64), capacity=64)
    got = packed.collect()
    whole = Tokenizer.from_file(path())
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in got if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        copies = 2 if doc_id == 0 else 1
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces[::copies]), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in pieces[::copies]] == list(range(0, len(ids), 64))
        assert all(r["length"] == len(r["ids"]) // 4 for r in pieces)
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for members in by_sequence.values():
        members.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in members] == np.cumsum([0, *(r["length"] for r in members[:-1])]).tolist()
        assert sum(r["length"] for r in members) <= 64
    filled = {r["sequence_id"]: r["ids"] for r in packing.filled_sequences(packed).collect()}
    assert filled == {s: b"".join(r["ids"] for r in members) for s, members in by_sequence.items()}


def test_choice_minimises_the_squared_counts():
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.integers(1, 21, 400))[::-1]
    sequence, offset = packing.sum_of_squares(lengths, 20)
    room, needed = {}, -(-lengths.sum() // 20)

    def squares(gaps):
        return sum(n * n for g, n in zip(*np.unique(list(gaps), return_counts=True)) if 0 < g < 20)

    for size, place, at in zip(lengths, sequence, offset):
        choices = {p: squares((room | {p: g - size}).values()) for p, g in room.items() if g >= size}
        if len(room) < needed or not choices:
            choices[len(room)] = squares([*room.values(), 20 - size])
        assert at == 20 - room.get(place, 20)
        assert choices[place] == min(choices.values())
        room[place] = room.get(place, 20) - size
    assert len(room) <= 1.02 * needed


def test_tasks_pack_without_much_loss(spark, monkeypatch):
    monkeypatch.setattr(packing, "DEALT_TOGETHER", 2000)
    pieces = spark.range(10_000).selectExpr("id", "1 + pmod(xxhash64(id), 700) as length", "0L as offset")
    packed = packing.pack_pieces(pieces, 1024)
    total = pieces.agg({"length": "sum"}).first()[0]
    assert packed.count() == 10_000
    assert packed.select("sequence_id").distinct().count() <= 1.01 * total / 1024 + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.token_pieces(docs, path())).collect() == []
