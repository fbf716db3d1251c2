"""Packing: place tokenised documents into training sequences of fixed length.

A document that is longer than a sequence is cut into full pieces and a
remainder; all others stay whole.  Each piece goes into the open sequence that
leaves the smallest sum of squared counts of open sequences per remaining gap,
so that no gap becomes common and a later piece finds one that it fills.
Pieces are dealt to tasks of bounded size that pack at the same time, longest
pieces first; each task leaves about one sequence unfilled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pinpulse.session import durable

#: Pieces that one task packs together.
DEALT_TOGETHER = 40_000
#: Distinct words whose ids a Python worker keeps.
KEPT_WORDS = 1_000_000
#: Words of letters encoded as one text.
ENCODED_TOGETHER = 500
#: What marks the last token of a word in a vocabulary.
WORD_END = "</w>"
#: Punctuation that is encoded apart from the word before it.
STOPS = ".,"
#: Texts handled at once, in characters.
CHARS_TOGETHER = 2_000_000
#: Characters that Python takes for white space and tokenizers don't.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordIds:
    """Ids of texts under a tokenizer that drops white space, so that each word has ids of its own.

    Words of letters are encoded many at once if the vocabulary marks the last
    token of a word with WORD_END, which tells their ids apart again.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), ENCODED_TOGETHER):
            part = words[start : start + ENCODED_TOGETHER]
            ids = self._encode(["\n".join(part)])[0]
            ends = 4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1)
            if len(ends) == len(part):
                yield from (ids[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist()))
            else:
                yield from self._encode(part)

    def _learn(self, words: set[str]) -> None:
        stems = {w: stem for w in words if (stem := w.rstrip(STOPS)).isalpha()}
        letters = list(set(stems.values()) - self.known.keys())
        self.known.update(zip(letters, self._encode_letters(letters)))
        others = list((words - stems.keys()) | {w[len(stem) :] for w, stem in stems.items()})
        self.known.update(zip(others, self._encode(others)))
        self.known.update((w, self.known[stem] + self.known[w[len(stem) :]]) for w, stem in stems.items())

    def of(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        words = [[t] if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(words))))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def _runs(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` with about CHARS_TOGETHER characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > CHARS_TOGETHER:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    yield slice(start, len(texts))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text), cut into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before it), length
    and ids (little-endian 32-bit numbers).  Each document ends with ``end_id``;
    a null or empty text has only that one.  Repeated rows stay repeated, and an
    empty table gives an empty result.  The file at ``tokenizer_path`` must
    exist on every executor and drop white space.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids, end, width = _word_ids(tokenizer_path), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for run in _runs(texts):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].iloc[run], word_ids.of(texts[run])):
                    ids += end
                    rows += [(doc_id, at // width, at // 4, ids[at : at + width]) for at in range(0, len(ids), width)]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])
                yield out.assign(length=out["ids"].str.len().astype("int64") // 4)

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, placed in the given order.

    Once as many sequences are open as all pieces need at least, a new one is
    opened only for a piece that fits nowhere.
    """
    never = np.iinfo(np.int64).max
    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, needed = 0, -(-int(lengths.sum()) // capacity)
    for i, size in enumerate(lengths.tolist()):
        gap, least = capacity, 2 * int(counts[capacity - size]) + 1 if opened < needed else never
        if size < capacity:
            gaps = counts[size:capacity]
            change = np.where(gaps > 0, 2 * (counts[: capacity - size] - gaps + 1), never)
            change[0] -= gaps[0] > 0  # a filled sequence is open no more
            best = int(change.argmin())
            if change[best] <= least and change[best] < never:
                gap = size + best
        if gap == capacity:
            place, opened = opened, opened + 1
        else:
            place = waiting[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = place, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            waiting[gap - size].append(place)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Sequence and place of every row of ``pieces`` (length, at most ``capacity``, and any other columns).

    Adds sequence_id (any numbers) and offset (from 0 without gaps; both replace
    columns of these names).  Repeated rows are packed each on its own, and an
    empty table gives an empty result.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_packed_row"], ascending=[False, True])
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"_packed_row": group["_packed_row"], "sequence_id": group["_deal"] * 2**32 + sequence, "offset": offset})

    rows = durable(pieces.drop("sequence_id", "offset").withColumn("_packed_row", F.monotonically_increasing_id()))
    deals = rows.count() // DEALT_TOGETHER + 1
    dealt = rows.select("_packed_row", "length", F.pmod(F.xxhash64("_packed_row"), F.lit(deals)).alias("_deal"))
    places = dealt.groupBy("_deal").applyInPandas(pack, "_packed_row long, sequence_id long, offset long")
    return rows.join(places, "_packed_row").drop("_packed_row")


def filled_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of ``packed`` (sequence_id, offset, ids): sequence_id and their joined ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.col("parts.ids"), F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))
