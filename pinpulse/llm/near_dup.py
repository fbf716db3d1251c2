"""Near-duplicate documents: circulant MinHash, then exact Jaccard similarity.

One permutation scatters a document's shingles; a second one, shifted by one
place for each coordinate, gives all coordinates of the signature.  Documents
that agree on a band of coordinates may be alike.  Such bands only say which
documents to compare: every document is tied to one other of its band, the
tied documents form families, and inside a family all pairs are compared on
their full shingle sets.  Two linked documents share a band, and so a family,
except with a chance of about five in ten million at the limit of similarity;
two that are half alike do so in one of six cases.

Documents with the same set are compared once.  Large families are compared
in tiles, so that a task never holds more than two blocks of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.components import components
from pinpulse.llm.shingles import chunks, mix, shingle_sets
from pinpulse.session import durable

BANDS = 46
ROWS = 8
#: Shingles of one block of a family (8 bytes each); a tile compares two blocks.
BLOCK_SHINGLES = 1_000_000
#: Documents of one block; a tile has a table of all its documents against each other.
BLOCK_DOCUMENTS = 1500
_U32, _U64 = np.uint32, np.uint64


def _second(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x ^= x >> _U32(16)
    x *= _U32(0x7FEB352D)
    x ^= x >> _U32(15)
    x *= _U32(0x846CA68B)
    x ^= x >> _U32(16)
    return x


def signatures(shingles: np.ndarray, counts: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of each non-empty set: one row per coordinate."""
    scattered = mix(shingles).astype(_U32)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((length, len(starts)), _U32)
    for k in range(length if len(starts) else 0):
        out[k] = np.minimum.reduceat(_second(scattered + _U32(k)), starts)
    return out


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((BANDS, signature.shape[1]), _U64)
    for band in range(BANDS):
        key = np.full(signature.shape[1], band + 1, _U64)
        for row in signature[band * ROWS : (band + 1) * ROWS]:
            key = mix(key + row)
        keys[band] = key
    return keys


def _set_print(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """64-bit print of each set (of its shingles' sum; 0 for an empty one)."""
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(mix(shingles ^ _U64(0x5851F42D4C957F2D)), dtype=_U64)])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mix(sums[ends] - sums[ends - counts] + counts.astype(_U64)), 0)


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, texts = batch["doc_id"], batch["text"].tolist()
        for start, raw in chunks(texts):
            shingles, counts = shingle_sets(raw)
            keys = _band_keys(signatures(shingles, counts)).T.view(np.int64)
            bands: list = [None] * len(raw)
            for i, row in zip(np.flatnonzero(counts), keys):
                bands[i] = row
            yield pd.DataFrame(
                {"doc_id": ids.iloc[start : start + len(raw)], "n_shingles": counts, "print": _set_print(shingles, counts).view(np.int64), "bands": bands}
            )


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for start, raw in chunks(texts):
            shingles, counts = shingle_sets(raw)
            ends = np.cumsum(counts)
            held = [shingles[e - n : e].tobytes() for e, n in zip(ends, counts)]
            part = batch.iloc[start : start + len(raw)]
            yield pd.DataFrame(
                {"print": _set_print(shingles, counts).view(np.int64), "family": part["family"], "blocks": part["blocks"], "shingles": held}
            )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    n = len(sets)
    value = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, code, times = np.unique(value, return_inverse=True, return_counts=True)
    common = times > 1
    column = np.cumsum(common) - 1
    keep = common[code]
    code, owner = column[code[keep]], owner[keep]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    shared = np.zeros((n, n), np.float64)
    width = max(64, 8_000_000 // n)
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(code, [low, low + width])
        present = np.zeros((n, width), np.float32)
        present[owner[a:b], code[a:b] - low] = 1
        shared += present @ present.T
    return shared


def _linker(percent: int):
    """Task function: links among the documents of one tile, at most one per document joined."""

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("print")
        sets = [np.frombuffer(s, _U64) for s in tile["shingles"]]
        sizes, prints = np.array([len(s) for s in sets]), tile["print"].to_numpy()
        shared = shared_counts(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        pairs, seen = [], np.zeros(len(sets), bool)
        for root in range(len(sets)):
            reached = [] if seen[root] else [root]
            seen[root] = True
            while reached:
                i = reached.pop()
                found = np.flatnonzero(linked[i] & ~seen)
                seen[found] = True
                reached.extend(found.tolist())
                pairs.extend((prints[i], prints[j]) for j in found)
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return link


def _links(docs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between set prints that join the same documents as all true links do."""
    keys = profiles.where("n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    nodes = durable(keys)
    entries = nodes.select("print", F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("print").alias("hub"), F.max("print").alias("last")).where("hub <> last")
    ties = entries.join(hubs, "band").select(F.col("print").alias("a"), F.col("hub").alias("b"))
    families = components(ties).withColumnRenamed("component", "family")
    members = nodes.select("print", "doc_id", "n_shingles").join(families.withColumnRenamed("node", "print"), "print")
    needed = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    blocks = members.groupBy("family").agg(F.ceil(needed).cast("int").alias("blocks"))
    members = members.join(blocks, "family").select("doc_id", "family", "blocks")
    sets = docs.select("doc_id", "text").join(members, "doc_id").mapInPandas(
        _sets, "print long, family long, blocks int, shingles binary"
    )
    own = F.pmod("print", F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = sets.withColumn("own", own).withColumn("other", others).select(
        "print", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "shingles"
    )
    return tiles.groupBy("family", "low", "high").applyInPandas(_linker(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are alike.

    Two documents are linked if ``percent`` of their united sets is shared.
    Returns one row per input row: doc_id, n_shingles, component_id (the least
    doc_id reachable over links) and kept (whether that is its own).  Documents
    with null, empty or blank text have no shingles and are linked with nothing.
    Equal documents always share a component; an empty table gives an empty
    result.
    """
    profiles = durable(
        docs.select("doc_id", "text").mapInPandas(_profiles, "doc_id long, n_shingles long, print long, bands array<long>")
    )
    joined = components(_links(docs, profiles, percent))
    least = profiles.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("least"))
    groups = least.join(joined.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    lowest = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(lowest, "component").select("print", "component_id")
    return (
        profiles.select("doc_id", "n_shingles", "print")
        .join(groups, "print", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))
    )
