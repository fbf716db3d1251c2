"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark, fixed sample size.

Every random choice is a function of the seed and of stable identities (tree
number, row key, node number), never of partitioning or row order:

* Sampling: tree t takes the psi rows with the smallest ``xxhash64(seed, t,
  key)``, an exact uniform sample without replacement.  A Bernoulli prefilter
  on the same hash keeps about twice psi candidates per tree, so the shuffle
  to the tree-growing tasks is bounded by trees x 2 psi rows whatever the
  table size; a tree that gets too few candidates is redrawn with a wider
  filter, so the sample stays exact.
* Growth: one ``applyInPandas`` task per tree.  At each node a random
  non-constant feature and a uniform split between its minimum and maximum
  are drawn from a hash of (seed, tree, node) (see ``itree``).  Nodes are
  numbered as a heap (root 1, children 2i and 2i + 1); growth stops at one
  row, identical rows or depth ceil(log2 psi).
* Scoring: the forest is at most trees x (2 psi - 1) nodes, so it is gathered
  and shipped to the scoring tasks, where an Arrow-batched pandas UDF walks
  every tree for a whole batch with NumPy.  A row's path length in a tree is
  its leaf depth plus c(leaf size); its confidence is 2^(-mean / c(psi)).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pinpulse.operators.itree import average_path_length, grow_and_route

INT64_MIN = -(2**63)

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType(), False),
        T.StructField("node", T.LongType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("feature", T.IntegerType(), False),
        T.StructField("split", T.DoubleType(), True),
        T.StructField("size", T.LongType(), False),
        T.StructField("leaf", T.BooleanType(), False),
    ]
)


def depth_limit(sample_size: int) -> int:
    return int(math.ceil(math.log2(max(sample_size, 2))))


def hash_threshold(p: float) -> int | None:
    """Largest hash kept by a Bernoulli(p) filter on xxhash64; None keeps all."""
    if p >= 1.0:
        return None
    return INT64_MIN + int(p * 2.0**64)


def grow_tree(X: np.ndarray, seed: int, tree: int, max_depth: int):
    """Grow one isolation tree on every row of X; returns its node tuples."""
    _, nodes = grow_and_route(X, np.ones(X.shape[0], dtype=bool), seed, tree, max_depth, record=True)
    return nodes


@dataclass
class FixedForest:
    """A fitted fixed-sample forest: its node table and scoring constants."""

    nodes: list  # rows of NODE_SCHEMA, gathered (bounded by trees x (2 psi - 1))
    trees: int
    sample_size: int
    max_depth: int
    features: tuple[str, ...]
    seed: int

    def arrays(self):
        width = 2 ** (self.max_depth + 1)
        feat = np.full((self.trees, width), -1, dtype=np.int64)
        split = np.zeros((self.trees, width), dtype=np.float64)
        plen = np.zeros((self.trees, width), dtype=np.float64)
        for r in self.nodes:
            t, node = r["tree"], r["node"]
            if r["leaf"]:
                plen[t, node] = r["depth"] + float(average_path_length([r["size"]])[0])
            else:
                feat[t, node] = r["feature"]
                split[t, node] = r["split"]
        return feat, split, plen

    def confidence(self) -> Callable:
        """A pandas UDF: struct of the model inputs -> anomaly confidence."""
        feat, split, plen = self.arrays()
        norm = float(average_path_length([self.sample_size])[0])
        ratio = plen / norm if norm > 0.0 else plen
        max_depth = self.max_depth
        trees = self.trees

        @pandas_udf(T.DoubleType())
        def forest_confidence(x: pd.DataFrame) -> pd.Series:
            X = x.to_numpy(dtype=np.float64)
            n = X.shape[0]
            if norm <= 0.0:
                return pd.Series(np.full(n, 0.5))
            rows = np.arange(n)
            total = np.zeros(n)
            for t in range(trees):
                idx = np.ones(n, dtype=np.int64)
                ft, st = feat[t], split[t]
                for _ in range(max_depth):
                    f = ft[idx]
                    inner = f >= 0
                    if not inner.any():
                        break
                    xv = X[rows, np.where(inner, f, 0)]
                    right = (xv > st[idx]).astype(np.int64)
                    idx = np.where(inner, 2 * idx + right, idx)
                total += ratio[t][idx]
            return pd.Series(np.power(2.0, -total / trees))

        return forest_confidence


def _tree_grower(features: Sequence[str], keys: Sequence[str], seed: int, sample_size: int, max_depth: int):
    feats = list(features)
    order = ["h", *keys]

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        if len(pdf) < sample_size:
            return pd.DataFrame(
                [(tree, -1, 0, -1, None, len(pdf), True)],
                columns=[f.name for f in NODE_SCHEMA.fields],
            )
        pdf = pdf.sort_values(order, kind="mergesort").head(sample_size)
        X = pdf[feats].to_numpy(dtype=np.float64)
        rows = [(tree, *n) for n in grow_tree(X, seed, tree, max_depth)]
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    return grow


def sample_candidates(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], trees: int, seed: int, p: float
) -> DataFrame:
    """(tree, h, key, features) for rows whose hash for that tree passes the filter.

    Each row is paired with every tree number by a generator, and the
    per-tree hash and filter are plain projections, so the whole step stays
    in one generated-code stage and only the few survivors are shuffled.
    """
    thr = hash_threshold(p)
    h = F.xxhash64(F.lit(seed), F.col("tree"), *[F.col(k) for k in keys])
    pairs = df.select(*keys, *features, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    cand = pairs.withColumn("h", h)
    if thr is not None:
        cand = cand.where(F.col("h") < F.lit(thr))
    return cand.select("tree", "h", *keys, *features)


def fit_fixed_forest(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    n: int | None = None,
) -> FixedForest:
    """Fit a forest whose trees each see min(max_samples, n) rows."""
    if n is None:
        n = df.count()
    psi = min(int(max_samples), n)
    max_depth = depth_limit(psi)
    if n == 0:
        return FixedForest([], trees, 0, max_depth, tuple(features), seed)
    p = 1.0 if psi >= n else min(1.0, 2.0 * psi / n + 64.0 / n)
    grow = _tree_grower(features, keys, seed, psi, max_depth)
    while True:
        cand = sample_candidates(df, keys, features, trees, seed, p)
        # At most trees x (2 psi - 1) nodes whatever the table size: safe to gather.
        nodes = cand.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).collect()
        if len(nodes) > trees * (2 * psi - 1):
            raise RuntimeError("forest larger than its bound; refusing to broadcast it")
        short = [r for r in nodes if r["node"] == -1]
        grown = {r["tree"] for r in nodes}
        if not short and len(grown) == trees:
            return FixedForest(nodes, trees, psi, max_depth, tuple(features), seed)
        if p >= 1.0:
            raise RuntimeError("forest sampling found fewer rows than the sample size")
        p = min(1.0, p * 4.0)


def score(df: DataFrame, forest: FixedForest, out: str = "anomaly_confidence") -> DataFrame:
    """Add the forest's anomaly confidence (higher is more unusual) to every row."""
    udf = forest.confidence()
    return df.withColumn(out, udf(F.struct(*[F.col(c).cast("double") for c in forest.features])))


def forest_nodes_frame(spark, forest: FixedForest) -> DataFrame:
    """The fitted forest as a DataFrame of nodes (bounded size)."""
    return spark.createDataFrame(forest.nodes, NODE_SCHEMA)
