"""Nearest neighbours with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and stored as the signs
of its coordinates, packed into bits, with one number that corrects for what
the signs lose.  From these the inner product with a query is estimated within
a known error.  Only vectors whose upper bound reaches the best lower bounds
are compared exactly, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pinpulse.session import durable

#: Queries held by a task at a time; more are searched in further passes.
QUERY_BLOCK = 4096
#: Width of the error bound, in standard deviations of the estimate.
BOUND = 4.0


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and their inner product with what they stand for."""
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def estimates(codes: np.ndarray, scale: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (rows: vectors, columns: rotated queries) and the error bound of each row."""
    dims = query.shape[1]
    bits = np.unpackbits(codes, axis=1, count=dims).astype(np.float32)
    raw = (2 * (bits @ query.T.astype(np.float32)) - query.sum(axis=1)) / np.sqrt(dims)
    error = BOUND * np.sqrt(np.maximum(0, 1 - scale**2) / max(1, dims - 1)) / scale
    return raw / scale[:, None], error


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with ``query``, in double precision."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _search(queries, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, query = queries.value
        turn = rotation(query.shape[1])
        turned = (query / np.sqrt((query * query).sum(axis=1))[:, None]) @ turn
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), np.stack(batch["vector"].to_numpy()).astype(np.float64)
            codes, scale = encode(vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None], turn)
            found = []
            for low in range(0, len(query), 64):
                guess, error = estimates(codes, scale, turned[low : low + 64])
                for i, one in enumerate(guess.T, start=low):
                    other = ids != query_ids[i]
                    floor = np.where(other, one - error, -np.inf)
                    cut = np.partition(floor, -k)[-k] if len(floor) > k else -np.inf
                    near = np.flatnonzero(other & (one + error >= cut))
                    score = cosines(vectors[near], query[i])
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][best], "score": score[best]}))
            if found:
                yield pd.concat(found)

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that have a direction, one per vec_id.

    Left out are vectors that are null, empty or zero, or hold null or non-finite
    components, and those whose number of components is not the most common one.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", v.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (widths["width"] if widths else 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(vectors: DataFrame, every: int, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; queries are the rows whose vec_id is
    divisible by ``every``, and a query is not its own neighbour.  Ties go to the
    smaller vec_id.  See ``usable`` for the rows that take part.  With fewer than
    ``k`` others, all are returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = durable(usable(vectors))
    asked = rows.where(F.col("vec_id") % every == 0)
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toPandas()
        if len(part):
            sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy())))
            found = found.unionByName(rows.mapInPandas(_search(sent, k), found.schema))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
