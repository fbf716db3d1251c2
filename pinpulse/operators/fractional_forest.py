"""Isolation forest whose trees each take a fraction of all rows (e.g. 80%).

Samples and trees grow with the table, so neither one task per tree nor a
broadcast model holds at scale.  Rows travel as packed blocks, and scores come back
as one array per block, so no shuffle handles single rows per tree.  Two plans share
one in-task kernel (``itree.path_lengths``):

* **Whole trees** (sample size within ``row_budget``).  Trees are dealt to a
  few tree batches; every block is sent once to each batch (the replication
  factor is the batch count, not the tree count).  A batch task grows each
  tree on its sample, routes all rows through it, and returns the sum of their scores.
* **Upper levels, then subtrees** (larger samples).  The upper levels grow in Spark: per level, one
  pass over the table gives the minima and maxima of the open nodes of all trees,
  and the driver draws the splits of this level from the (bounded) node statistics.
  An open node is known by the bounds that its splits set, so a pass costs about the
  same at any depth.  A node whose sample fits the budget becomes a subtree: its rows
  are shuffled to one task by (tree, node), which finishes the tree and scores them.
  Some trees are finished at a time, so a shuffle carries each row a few times at
  most, and a task gets a subtree of the same size however large the table is.

Both plans draw the same samples (a row joins a tree by a Bernoulli draw on its
hash) and the same splits, so they give the same scores; the row budget only
decides how the work is laid out.

A row's score sums, over trees, its path length divided by c(tree sample
size); sums are fixed-point integers so their order cannot change a cut.
The confidence is 2^(-sum / trees): 0.5 for identical inputs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpulse.operators.itree import (
    average_path_length,
    choose_splits,
    depth_limit,
    in_sample,
    path_lengths,
    sorted_rows,
)
from pinpulse.session import durable

FIXED_POINT = float(2**40)
#: Sampled rows of a tree or subtree that one task grows (about 130 bytes each, some of it held a few times).
ROW_BUDGET = 2_000_000
#: Large trees whose subtrees are finished at the same time.
TREES_AT_ONCE = 10
#: Rows packed into one block, and rows in a partition of blocks.
BLOCK_ROWS = 65_536
PARTITION_ROWS = 500_000
SCORE_SCHEMA = "rid long, score long"
PACKED_SCHEMA = "block long, rid binary, h0 binary, x binary"
SUBTREE_SCHEMA = "tree int, node long, block long, place binary, ins binary, x binary"
#: Scores of a block's rows at the given places (null: of all its rows, in order).
PART_SCHEMA = "block long, place binary, score binary"


@dataclass
class FractionalModel:
    """What the fit decided: sample sizes, plan, and the upper levels grown in Spark."""

    trees: int
    fraction: float
    seed: int
    rows: int
    plan: str
    tree_rows: dict = field(default_factory=dict)
    upper_splits: dict = field(default_factory=dict)   # tree -> {node: (feature, split)}
    upper_leaves: dict = field(default_factory=dict)   # tree -> {node: (depth, size)}
    frontier: dict = field(default_factory=dict)       # tree -> {node: depth}


def _ratio(plen: np.ndarray, tree_rows: int) -> np.ndarray:
    norm = float(average_path_length([tree_rows])[0])
    if norm <= 0.0:
        return np.ones_like(plen)
    return plen / norm


def _fixed(x: np.ndarray) -> np.ndarray:
    return np.rint(x * FIXED_POINT).astype(np.int64)


def spread_keys(spark, n: int) -> list[int]:
    """n BIGINT keys that Spark's hash partitioning into n partitions keeps apart."""
    found = (
        spark.range(0, 64 * n)
        .select("id", F.pmod(F.hash("id"), F.lit(n)).alias("p"))
        .groupBy("p")
        .agg(F.min("id").alias("id"))
        .orderBy("p")
        .collect()
    )
    keys = [int(r["id"]) for r in found]
    if len(keys) < n:
        keys += [k for k in range(64 * n, 64 * n + n - len(keys))]
    return keys


def _whole_tree_batch(trees: int, batches: int, fraction: float, seed: int, batch_of: dict):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        batch, blocks = batch_of[int(pdf["tb"].iloc[0])], pdf["block"].to_numpy()
        held = [np.frombuffer(h0, dtype=np.int64) for h0 in pdf["h0"]]
        x = np.concatenate([np.frombuffer(x, dtype=np.float64).reshape(-1, h0.size) for x, h0 in zip(pdf["x"], held)], axis=1)
        ends = np.cumsum([h0.size for h0 in held])[:-1]
        h0, order = np.concatenate(held), sorted_rows(x)
        total = np.zeros(h0.size, dtype=np.int64)
        for t in range(batch, trees, batches):
            ins = in_sample(h0, t, fraction)
            drawn = int(ins.sum())
            if drawn:
                total += _fixed(_ratio(path_lengths(x, ins, seed, t, depth_limit(drawn), order=order), drawn))
        return pd.DataFrame({"block": blocks, "place": None, "score": [part.tobytes() for part in np.split(total, ends)]})

    return run


def _block_sums(parts: pd.DataFrame, rows: int) -> np.ndarray:
    total = np.zeros(rows, dtype=np.int64)
    for place, score in zip(parts["place"], parts["score"]):
        where = slice(None) if place is None else np.frombuffer(place, dtype=np.int32)
        total[where] += np.frombuffer(score, dtype=np.int64)
    return total


def _add_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """Add up a block's partial scores into one array over the rows that have any."""
    places = [np.frombuffer(p, dtype=np.int32) for p in parts["place"]]
    total = _block_sums(parts, max(int(p.max()) for p in places) + 1)
    place = np.arange(total.size, dtype=np.int32)
    return pd.DataFrame({"block": parts["block"].iloc[:1], "place": [place.tobytes()], "score": [total.tobytes()]})


def _unpack(rows: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """One row per row of a block, with the sum of all its partial scores."""
    rid = np.frombuffer(rows["rid"].iloc[0], dtype=np.int64)
    return pd.DataFrame({"rid": rid, "score": _block_sums(parts, rid.size)})


def _pack(inputs):
    """Pack a table's rows into blocks, which later passes read much faster than single rows."""
    cols = list(inputs)

    def block(held: list[pd.DataFrame]) -> pd.DataFrame:
        rid, h0 = (np.concatenate([pdf[c].to_numpy(dtype=np.int64) for pdf in held]) for c in ("rid", "h0"))
        x = np.stack([np.concatenate([pdf[c].to_numpy(dtype=np.float64) for pdf in held]) for c in cols])
        return pd.DataFrame({"block": [rid[0]], "rid": [rid.tobytes()], "h0": [h0.tobytes()], "x": [x.tobytes()]})

    def run(batches):
        held, rows = [], 0
        for pdf in batches:
            held.append(pdf)
            rows += len(pdf)
            if rows >= BLOCK_ROWS:
                yield block(held)
                held, rows = [], 0
        if rows:
            yield block(held)

    return run


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Id, row hashes and inputs (one array row per input) of each block."""
    for pdf in batches:
        for block, h0, x in zip(pdf["block"], pdf["h0"], pdf["x"]):
            hashes = np.frombuffer(h0, dtype=np.int64)
            yield int(block), hashes, np.frombuffer(x, dtype=np.float64).reshape(-1, hashes.size)


def _first_inside(inside: np.ndarray, order: np.ndarray) -> int:
    """The first row of ``order`` that is inside (one is); mostly it is among the first few."""
    for stop in (64, 4096, order.size):
        hit = inside[order[:stop]]
        at = int(hit.argmax())
        if hit[at]:
            break
    return order[at]


def _upper_ends(x: np.ndarray, splits: dict) -> Iterator[tuple[int, np.ndarray]]:
    """The nodes below the upper splits of one tree, each with the positions of its rows."""
    todo = [(1, np.arange(x.shape[1]))]
    while todo:
        node, rows = todo.pop()
        if node not in splits:
            yield node, rows
            continue
        feature, value = splits[node]
        right = x[feature][rows] > value
        todo += [(child, part) for child, part in ((2 * node, rows[~right]), (2 * node + 1, rows[right])) if part.size]


def _upper_stats(inputs, model: FractionalModel, open_nodes: dict):
    """Sizes, minima and maxima of open nodes; ``open_nodes`` has each one's bounds (input, side, value)."""
    nf = len(inputs)

    def run(batches):
        found: dict = {}
        for _, h0, x in _blocks(batches):
            order = np.argsort(x, axis=1)
            ranked = np.take_along_axis(x, order, axis=1)
            for t, nodes in open_nodes.items():
                sampled = in_sample(h0, t, model.fraction)
                for node, bounds in nodes.items():
                    inside, start, stop = sampled.copy(), [0] * nf, [h0.size] * nf
                    for (feature, above), value in bounds.items():
                        beyond = x[feature] > value
                        inside &= beyond if above else ~beyond
                        (start if above else stop)[feature] = int(np.searchsorted(ranked[feature], value, side="right"))
                    rows = int(np.count_nonzero(inside))
                    if rows == 0:
                        continue
                    within = [order[j, start[j] : stop[j]] for j in range(nf)]
                    lo = np.array([x[j, _first_inside(inside, within[j])] for j in range(nf)])
                    hi = np.array([x[j, _first_inside(inside, within[j][::-1])] for j in range(nf)])
                    size, lo_before, hi_before = found.get((t, node), (0, lo, hi))
                    found[t, node] = size + rows, np.minimum(lo, lo_before), np.maximum(hi, hi_before)
        if found:
            ends = np.array([np.concatenate((lo, hi)) for _, lo, hi in found.values()])
            frame = pd.DataFrame(ends, columns=[f"{end}{j}" for end in ("lo", "hi") for j in range(nf)])
            frame.insert(0, "size", [size for size, _, _ in found.values()])
            frame.insert(0, "node", [node for _, node in found])
            frame.insert(0, "tree", [t for t, _ in found])
            yield frame

    return run


def _stats_schema(nf: int) -> str:
    cols = ["tree int", "node long", "size long"]
    cols += [f"lo{j} double" for j in range(nf)] + [f"hi{j} double" for j in range(nf)]
    return ", ".join(cols)


def _grow_upper(packed: DataFrame, inputs, model: FractionalModel, budget: int) -> None:
    """Grow the upper levels of all trees in Spark until every open node fits the budget.

    A split node holds more sampled rows than the budget, so a level has few of them.
    """
    nf = len(inputs)
    open_nodes: dict = {t: {1: {}} for t in range(model.trees)}
    depth = 0
    while open_nodes:
        stats = (
            packed.mapInPandas(_upper_stats(inputs, model, open_nodes), _stats_schema(nf))
            .groupBy("tree", "node")
            .agg(
                F.sum("size").alias("size"),
                *[F.min(f"lo{j}").alias(f"lo{j}") for j in range(nf)],
                *[F.max(f"hi{j}").alias(f"hi{j}") for j in range(nf)],
            )
            .toPandas()
        )
        if depth == 0:
            model.tree_rows = {int(t): int(s) for t, s in zip(stats["tree"], stats["size"])}
        nxt: dict = {}
        for t, grp in stats.groupby("tree"):
            t = int(t)
            ids = grp["node"].to_numpy(dtype=np.int64)
            size = grp["size"].to_numpy(dtype=np.int64)
            lo = grp[[f"lo{j}" for j in range(nf)]].to_numpy(dtype=np.float64)
            hi = grp[[f"hi{j}" for j in range(nf)]].to_numpy(dtype=np.float64)
            limit = depth_limit(model.tree_rows.get(t, 0))
            leaf = (size <= 1) | (depth >= limit) | ~(hi > lo).any(axis=1)
            sub = ~leaf & (size <= budget)
            split = ~leaf & ~sub
            for i, s in zip(ids[leaf], size[leaf]):
                model.upper_leaves.setdefault(t, {})[int(i)] = (depth, int(s))
            for i in ids[sub]:
                model.frontier.setdefault(t, {})[int(i)] = depth
            if split.any():
                feature, value = choose_splits(model.seed, t, ids[split], lo[split], hi[split])
                for i, f, v in zip(ids[split].tolist(), feature.tolist(), value.tolist()):
                    model.upper_splits.setdefault(t, {})[i] = (f, v)
                    # A later split of an input lies within the earlier ones, so it replaces them.
                    for child, above in ((2 * i, False), (2 * i + 1, True)):
                        nxt.setdefault(t, {})[child] = open_nodes[t][i] | {(f, above): v}
        open_nodes = nxt
        depth += 1


def _leaf_scores(model: FractionalModel):
    """Each row's scores summed over the trees where it ends in a leaf of the upper levels."""

    def run(batches):
        for block, _, x in _blocks(batches):
            total = np.zeros(x.shape[1], dtype=np.int64)
            for t, leaves in model.upper_leaves.items():
                for node, rows in _upper_ends(x, model.upper_splits.get(t, {})):
                    if node in leaves:
                        depth, size = leaves[node]
                        total[rows] += _fixed(_ratio(depth + average_path_length([size]), model.tree_rows[t]))
            yield pd.DataFrame({"block": [block], "place": None, "score": [total.tobytes()]})

    return run


def _to_frontier(model: FractionalModel, trees: range):
    """A block's rows in one piece per subtree: places, membership of the sample, and inputs."""

    def run(batches):
        for block, h0, x in _blocks(batches):
            for t in trees:
                front = model.frontier.get(t)
                if not front:
                    continue
                sampled = in_sample(h0, t, model.fraction)
                pieces = [
                    (t, node, block, rows.astype(np.int32).tobytes(), sampled[rows].tobytes(), x[:, rows].tobytes())
                    for node, rows in _upper_ends(x, model.upper_splits.get(t, {}))
                    if node in front
                ]
                if pieces:
                    yield pd.DataFrame(pieces, columns=["tree", "node", "block", "place", "ins", "x"])

    return run


def _finish_subtree(model: FractionalModel):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t, root = int(pdf["tree"].iloc[0]), int(pdf["node"].iloc[0])
        held = [np.frombuffer(ins, dtype=bool) for ins in pdf["ins"]]
        x = np.concatenate([np.frombuffer(x, dtype=np.float64).reshape(-1, ins.size) for x, ins in zip(pdf["x"], held)], axis=1)
        rows = model.tree_rows[t]
        plen = path_lengths(x, np.concatenate(held), model.seed, t, depth_limit(rows), root, model.frontier[t][root])
        scores = np.split(_fixed(_ratio(plen, rows)), np.cumsum([ins.size for ins in held])[:-1])
        return pd.DataFrame({"block": pdf["block"], "place": pdf["place"], "score": [part.tobytes() for part in scores]})

    return run


def fit_and_score_fractional(
    feats: DataFrame,
    inputs: Sequence[str],
    keys: Sequence[str],
    trees: int = 150,
    fraction: float = 0.8,
    seed: int = 42,
    n: int | None = None,
    row_budget: int = ROW_BUDGET,
    batches: int | None = None,
    keep: Sequence[str] | None = None,
):
    """Fit the fractional forest and score every row: ``(keys..., anomaly_confidence)``.

    With ``keep``, these columns are returned instead of the keys.
    """
    spark = feats.sparkSession
    if n is None:
        n = feats.count()
    kept = list(keep or keys)
    if n < 2:
        model = FractionalModel(trees, fraction, seed, n, "trivial")
        return feats.select(*kept, F.lit(0.5).alias("anomaly_confidence")), model
    base = durable(
        feats.select(*dict.fromkeys([*kept, *keys, *inputs]))
        .withColumn("rid", F.monotonically_increasing_id())
        .withColumn("h0", F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]))
    )
    numbers = base.select("rid", "h0", *[F.col(c).cast("double").alias(c) for c in inputs])
    spread = numbers.repartition(max(spark.sparkContext.defaultParallelism, n // PARTITION_ROWS))
    packed = durable(spread.mapInPandas(_pack(inputs), PACKED_SCHEMA))
    psi = max(1, int(fraction * n))
    if psi <= row_budget:
        model = FractionalModel(trees, fraction, seed, n, "whole_trees")
        nb = batches or max(1, min(trees, spark.sparkContext.defaultParallelism))
        # One partition per tree batch: batch keys are picked so that Spark's
        # hash partitioning sends each to its own partition, and a fixed
        # partition count keeps adaptive execution from folding batches together.
        keys_by_batch = spread_keys(spark, nb)
        batch_of = {k: b for b, k in enumerate(keys_by_batch)}
        replicated = packed.select(
            F.explode(F.array(*[F.lit(k).cast("bigint") for k in keys_by_batch])).alias("tb"), "block", "h0", "x"
        ).repartition(nb, "tb")
        parts = replicated.groupBy("tb").applyInPandas(_whole_tree_batch(trees, nb, fraction, seed, batch_of), PART_SCHEMA)
    else:
        model = FractionalModel(trees, fraction, seed, n, "upper_levels")
        _grow_upper(packed, inputs, model, row_budget)
        scores = [packed.mapInPandas(_leaf_scores(model), PART_SCHEMA)]
        for first in range(0, trees, TREES_AT_ONCE):
            some = range(first, min(trees, first + TREES_AT_ONCE))
            pieces = packed.mapInPandas(_to_frontier(model, some), SUBTREE_SCHEMA)
            subtrees = pieces.groupBy("tree", "node").applyInPandas(_finish_subtree(model), PART_SCHEMA)
            scores.append(durable(subtrees.groupBy("block").applyInPandas(_add_parts, PART_SCHEMA)))
        parts = reduce(DataFrame.unionByName, scores)
    rows = packed.select("block", "rid").groupBy("block")
    sums = rows.cogroup(parts.groupBy("block")).applyInPandas(_unpack, SCORE_SCHEMA)
    conf = F.pow(F.lit(2.0), -(F.col("score").cast("double") / F.lit(FIXED_POINT)) / F.lit(float(trees)))
    # Both sides have every row of the table, so neither is small enough to broadcast.
    scored = base.hint("merge").join(sums, "rid", "inner").select(*kept, conf.alias("anomaly_confidence"))
    return scored, model
