"""In-task kernel of the isolation forests: grow one (sub)tree and route rows.

Trees grow level by level with NumPy: at each depth every open node's
in-sample minimum and maximum per feature come from one segmented reduction,
so a task handles a tree of many thousand rows without a Python loop per
node.  Random draws are counter-based (a SplitMix64 hash of seed, tree, node
and a salt), so the same node gets the same split whether it is grown in a
task or, for the upper levels of a large tree, from Spark aggregates on the
driver.  Node numbers follow a heap: root 1, children 2i (x <= split) and
2i + 1 (x > split).

``path_lengths`` gives the same path lengths for trees of millions of rows: it
splits large nodes one by one, and grows the small ones below them level by
level in groups that stay in the processor's cache.  Counts have long tails, so
most splits of a large node part few rows from many.  For several trees on the
same rows it pays to sort each input once (``sorted_rows``): the nodes that hold
much of the table are then split by reading only the shorter side.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

import numpy as np

EULER_GAMMA = 0.5772156649015329
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def _mix(z: np.ndarray) -> np.ndarray:
    z = z ^ (z >> np.uint64(30))
    z = z * _M2
    z = z ^ (z >> np.uint64(27))
    z = z * _M3
    return z ^ (z >> np.uint64(31))


def hash64(*parts) -> np.ndarray:
    """SplitMix64 chain over integer arrays (broadcast), as uint64."""
    with np.errstate(over="ignore"):
        z = np.zeros(np.broadcast(*[np.asarray(p) for p in parts]).shape, dtype=np.uint64)
        for p in parts:
            z = _mix(z + _M1 + np.asarray(p).astype(np.int64).astype(np.uint64))
    return z


def uniform(*parts) -> np.ndarray:
    """Uniform draws in [0, 1) from a hash of the given integer parts."""
    return (hash64(*parts) >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)


#: Rows hashed at a time, so that the steps of the hash stay in the processor's cache.
HASHED_ROWS = 16_384


def in_sample(row_hash: np.ndarray, tree: int, fraction: float) -> np.ndarray:
    """Bernoulli(fraction) membership of rows in a tree, from a per-row hash."""
    ins = np.empty(row_hash.size, dtype=bool)
    for first in range(0, row_hash.size, HASHED_ROWS):
        some = slice(first, first + HASHED_ROWS)
        ins[some] = uniform(row_hash[some], tree, 7) < fraction
    return ins


def average_path_length(m) -> np.ndarray:
    """c(m) = 2 (ln(m - 1) + gamma) - 2 (m - 1) / m; c(2) = 1; c(m <= 1) = 0."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def depth_limit(rows: int) -> int:
    return int(np.ceil(np.log2(rows))) if rows > 1 else 0


# Feature draws tried per node before every feature's range is examined.
FEATURE_DRAWS = 8


def draw_feature(seed: int, tree: int, nodes: np.ndarray, attempt: int, features: int) -> np.ndarray:
    """The feature a node tries at a given attempt (uniform over all features)."""
    u = uniform(seed, tree, nodes, 100 + attempt)
    return np.minimum((u * features).astype(np.int64), features - 1)


def fallback_feature(seed: int, tree: int, nodes: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """After the draws failed: a uniform pick among the node's non-constant features, -1 if none."""
    varying = hi > lo
    nvar = varying.sum(axis=1)
    pick = np.minimum((uniform(seed, tree, nodes, 1) * nvar).astype(np.int64), np.maximum(nvar - 1, 0))
    feature = np.argmax(np.cumsum(varying, axis=1) > pick[:, None], axis=1).astype(np.int64)
    return np.where(nvar > 0, feature, -1)


def split_value(seed: int, tree: int, nodes: np.ndarray, lo_f: np.ndarray, hi_f: np.ndarray) -> np.ndarray:
    """A uniform split in [lo, hi) of the chosen feature."""
    split = lo_f + uniform(seed, tree, nodes, 2) * (hi_f - lo_f)
    return np.where(split < hi_f, split, lo_f)


def choose_splits(seed: int, tree: int, nodes: np.ndarray, lo: np.ndarray, hi: np.ndarray):
    """Feature and split per node from the nodes' full per-feature ranges.

    The feature is drawn uniformly until it is non-constant in the node (up
    to FEATURE_DRAWS tries, then a uniform pick among the non-constant
    ones): a uniform choice among non-constant features, and the same one
    ``grow`` makes while reading only the drawn feature.  Nodes whose
    features are all constant get feature -1.
    """
    k, nf = lo.shape
    feature = np.full(k, -1, dtype=np.int64)
    rows = np.arange(k)
    pending = rows
    for attempt in range(FEATURE_DRAWS):
        if pending.size == 0:
            break
        f = draw_feature(seed, tree, nodes[pending], attempt, nf)
        ok = hi[pending, f] > lo[pending, f]
        feature[pending[ok]] = f[ok]
        pending = pending[~ok]
    if pending.size:
        feature[pending] = fallback_feature(seed, tree, nodes[pending], lo[pending], hi[pending])
    chosen = feature >= 0
    f = np.where(chosen, feature, 0)
    split = split_value(seed, tree, nodes, lo[rows, f], hi[rows, f])
    return feature, np.where(chosen, split, np.nan)


def node_stats(X: np.ndarray, ins: np.ndarray, node: np.ndarray):
    """Per distinct node: ids, in-sample size, in-sample min and max per feature."""
    ids, inv = np.unique(node, return_inverse=True)
    order = np.argsort(inv, kind="stable")
    sorted_inv = inv[order]
    starts = np.concatenate(([0], np.flatnonzero(np.diff(sorted_inv)) + 1))
    Xs = X[order]
    ins_s = ins[order]
    lo = np.minimum.reduceat(np.where(ins_s[:, None], Xs, np.inf), starts, axis=0)
    hi = np.maximum.reduceat(np.where(ins_s[:, None], Xs, -np.inf), starts, axis=0)
    size = np.bincount(inv, weights=ins.astype(np.float64), minlength=ids.size).astype(np.int64)
    return ids, inv, size, lo, hi


def _partition(right: np.ndarray, g: np.ndarray):
    """New positions that put each segment's left rows before its right rows.

    ``g`` is the (non-decreasing) segment of each row; returns the positions,
    the first row of each segment and each segment's left-row count.
    """
    first = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
    seg_len = np.diff(np.append(first, g.size))
    is_left = (~right).astype(np.int64)
    cum_left = np.cumsum(is_left)
    before = np.repeat(cum_left[first] - is_left[first], seg_len)
    offset = np.arange(g.size) - np.repeat(first, seg_len)
    n_left = np.add.reduceat(is_left, first)
    left_rank = cum_left - before - 1
    right_rank = offset - (cum_left - before)
    pos = np.repeat(first, seg_len) + np.where(right, np.repeat(n_left, seg_len) + right_rank, left_rank)
    return pos, first, n_left


def grow(Xs: np.ndarray, seed: int, tree: int, max_depth: int, root: int = 1, root_depth: int = 0):
    """Grow a tree on the rows of Xs (its sample); returns (row path lengths, node table).

    The rows stay where they are; an index keeps them in node order, one
    contiguous segment per open node, and a split partitions its segment
    (left rows, then right rows) with cumulative counts.  Each level reads
    only the drawn feature of each row, so a level costs a few linear
    passes whatever the number of features.  The node table holds arrays
    ``node, depth, feature, split, size, leaf`` (feature -1 and split NaN on
    leaves).
    """
    m, nf = Xs.shape
    flat = np.ascontiguousarray(Xs, dtype=np.float64).ravel()
    plen = np.zeros(m, dtype=np.float64)
    perm = np.arange(m)
    starts = np.zeros(1, dtype=np.int64)
    nodes = np.array([root], dtype=np.int64)
    depth = root_depth
    parts = []
    while perm.size:
        k = nodes.size
        size = np.diff(np.append(starts, perm.size))
        seg = np.repeat(np.arange(k), size)
        feature = np.full(k, -1, dtype=np.int64)
        lo_f = np.zeros(k)
        hi_f = np.zeros(k)
        pending = np.flatnonzero((size > 1) & (depth < max_depth))
        for attempt in range(FEATURE_DRAWS):
            if pending.size == 0:
                break
            f = draw_feature(seed, tree, nodes[pending], attempt, nf)
            fseg = np.full(k, -1, dtype=np.int64)
            fseg[pending] = f
            chosen = fseg[seg]
            take = chosen >= 0
            x = flat[perm[take] * nf + chosen[take]]
            first = np.concatenate(([0], np.cumsum(size[pending])[:-1]))
            lo = np.minimum.reduceat(x, first)
            hi = np.maximum.reduceat(x, first)
            ok = hi > lo
            done = pending[ok]
            feature[done], lo_f[done], hi_f[done] = f[ok], lo[ok], hi[ok]
            pending = pending[~ok]
        if pending.size:
            mask = np.zeros(k, dtype=bool)
            mask[pending] = True
            rows = perm[mask[seg]]
            first = np.concatenate(([0], np.cumsum(size[pending])[:-1]))
            block = flat.reshape(m, nf)[rows]
            lo_all = np.minimum.reduceat(block, first, axis=0)
            hi_all = np.maximum.reduceat(block, first, axis=0)
            fb = fallback_feature(seed, tree, nodes[pending], lo_all, hi_all)
            got = fb >= 0
            sel = pending[got]
            feature[sel] = fb[got]
            lo_f[sel] = lo_all[np.flatnonzero(got), fb[got]]
            hi_f[sel] = hi_all[np.flatnonzero(got), fb[got]]
        leaf = feature < 0
        leaf_row = leaf[seg]
        if leaf_row.any():
            plen[perm[leaf_row]] = depth + average_path_length(size)[seg[leaf_row]]
        k_leaf = int(leaf.sum())
        parts.append((nodes[leaf], np.full(k_leaf, depth), np.full(k_leaf, -1), np.full(k_leaf, np.nan), size[leaf], np.ones(k_leaf, dtype=bool)))
        split = ~leaf
        if not split.any():
            break
        value = split_value(seed, tree, nodes[split], lo_f[split], hi_f[split])
        k_split = int(split.sum())
        parts.append((nodes[split], np.full(k_split, depth), feature[split], value, size[split], np.zeros(k_split, dtype=bool)))
        if leaf_row.any():
            moving = np.flatnonzero(~leaf_row)
            pm = perm[moving]
            g = (np.cumsum(split) - 1)[seg[moving]]
        else:
            pm = perm
            g = (np.cumsum(split) - 1)[seg]
        fsel = feature[split][g]
        right = flat[pm * nf + fsel] > value[g]
        pos, first, n_left = _partition(right, g)
        perm = np.empty(g.size, dtype=np.int64)
        perm[pos] = pm
        parents = nodes[split]
        starts = np.column_stack((first, first + n_left)).ravel()
        nodes = np.column_stack((2 * parents, 2 * parents + 1)).ravel()
        depth += 1
    table = tuple(np.concatenate([p[i] for p in parts]) for i in range(6))
    return plen, table


def route(X: np.ndarray, table, root: int = 1) -> np.ndarray:
    """Path lengths of rows routed through a grown (sub)tree's node table."""
    node_id, depth, feature, split, size, leaf = table
    order = np.argsort(node_id)
    ids = node_id[order]
    feat = feature[order]
    val = split[order]
    is_leaf = leaf[order]
    leaf_len = depth[order] + average_path_length(size[order])
    m = X.shape[0]
    plen = np.zeros(m, dtype=np.float64)
    rows = np.arange(m)
    node = np.full(m, root, dtype=np.int64)
    while rows.size:
        pos = np.searchsorted(ids, node)
        done = is_leaf[pos]
        plen[rows[done]] = leaf_len[pos[done]]
        keep = ~done
        rows, node, pos = rows[keep], node[keep], pos[keep]
        node = 2 * node + (X[rows, feat[pos]] > val[pos]).astype(np.int64)
    return plen


def grow_and_route(
    X: np.ndarray,
    ins: np.ndarray,
    seed: int,
    tree: int,
    max_depth: int,
    root: int = 1,
    root_depth: int = 0,
    record: bool = False,
):
    """Grow a tree on the in-sample rows of X and give every row its path length.

    Returns ``(path_length, nodes)``; with ``record`` the nodes are tuples
    (node, depth, feature, split, size, leaf) of the grown tree.
    """
    X = np.asarray(X, dtype=np.float64)
    ins = np.asarray(ins, dtype=bool)
    inside = np.flatnonzero(ins)
    plen = np.zeros(X.shape[0], dtype=np.float64)
    if inside.size == 0:
        return plen, []
    plen_in, table = grow(X[inside], seed, tree, max_depth, root, root_depth)
    plen[inside] = plen_in
    outside = np.flatnonzero(~ins)
    if outside.size:
        plen[outside] = route(X[outside], table, root)
    records = []
    if record:
        for i, d, f, v, c, lf in zip(*table):
            records.append((int(i), int(d), int(f), None if lf else float(v), int(c), bool(lf)))
    return plen, records


#: Rows of the small nodes that are grown together.
GROUP_ROWS = 16_384


def _split_node(ends: Callable, features: int, seed: int, tree: int, node: int):
    """Feature and split of one node, None if no feature varies; ``ends`` gives a feature's range in its sample."""
    nodes = np.array([node], dtype=np.int64)
    for attempt in range(FEATURE_DRAWS):
        feature = int(draw_feature(seed, tree, nodes, attempt, features)[0])
        lo, hi = ends(feature)
        if hi > lo:
            return feature, float(split_value(seed, tree, nodes, lo, hi)[0])
    lo, hi = (np.array([end]) for end in zip(*map(ends, range(features))))
    feature = int(fallback_feature(seed, tree, nodes, lo, hi)[0])
    return None if feature < 0 else (feature, float(split_value(seed, tree, nodes, lo[:, feature], hi[:, feature])[0]))


def sorted_rows(x: np.ndarray) -> np.ndarray:
    """Row numbers in ascending order of each input.

    Plain sorts are much faster than ``argsort``.  So a value's leading bits and its row
    number are sorted as one integer, and only values that agree in those bits are put right after.
    """
    m = x.shape[1]
    low = (1 << m.bit_length()) - 1
    order = np.empty(x.shape, dtype=np.int32)
    for column, rows in zip(np.ascontiguousarray(x, dtype=np.float64), order):
        bits = column.view(np.int64)
        ascending = np.where(bits < 0, bits ^ np.iinfo(np.int64).max, bits)
        rows[:] = np.sort(ascending & ~low | np.arange(m)) & low
        held = column[rows]
        if (held[1:] < held[:-1]).any():
            rows[:] = rows[np.argsort(held, kind="stable")]
    return order


def _first_at_home(span: np.ndarray, home: np.ndarray, number: int, ins: np.ndarray) -> tuple[int, int]:
    """How many rows of the span come before the node's first one, and the first row of the node's sample."""
    before, start, step = None, 0, 64
    while True:
        some = span[start : start + step]
        here = home[some] == number
        if before is None and here.any():
            before = start + int(here.argmax())
        here &= ins[some]
        at = int(here.argmax())
        if here[at]:
            return before, some[at]
        start, step = start + step, 4 * step


#: A node with at least this share of the rows is split along the sorted inputs.
SORTED_SHARE = 1 / 16


def _split_sorted(x, order, ins, seed: int, tree: int, max_depth: int, root: int, root_depth: int, plen) -> list:
    """Split the nodes that hold much of the table, and return the smaller ones below them.

    ``home`` has the number of each row's node, and a node's rows lie within its span of every sorted input.
    So a split looks through the shorter side of one span, and the rows of the other side stay as they are.
    """
    features, m = x.shape
    home, numbers = np.zeros(m, dtype=np.int16), 1
    large, small = [(0, root, root_depth, m, int(np.count_nonzero(ins)), [(0, m)] * features)], []
    while large:
        number, node, depth, rows, sampled, spans = large.pop()
        if rows < m * SORTED_SHARE or sampled <= GROUP_ROWS:
            held = np.flatnonzero(home == number)
            small.append((node, depth, held[ins[held]], held[~ins[held]]))
            continue

        def ends(feature: int):
            start, stop = spans[feature]
            before, lo = _first_at_home(order[feature, start:stop], home, number, ins)
            after, hi = _first_at_home(order[feature, start:stop][::-1], home, number, ins)
            spans[feature] = start + before, stop - after
            return x[feature, lo], x[feature, hi]

        split = _split_node(ends, features, seed, tree, node) if depth < max_depth else None
        if split is None:
            plen[home == number] = depth + average_path_length([sampled])[0]
            continue
        feature, value = split
        start, stop = spans[feature]
        cut = bisect_right(order[feature], value, start, stop, key=x[feature].__getitem__)
        sides = [(start, cut), (cut, stop)]
        near = int(stop - cut < cut - start)
        moved = order[feature, slice(*sides[near])]
        moved = moved[home[moved] == number]
        home[moved] = numbers
        moved_sampled = int(np.count_nonzero(ins[moved]))
        for side, held in ((near, (numbers, moved.size, moved_sampled)), (1 - near, (number, rows - moved.size, sampled - moved_sampled))):
            if side == near and moved.size < m * SORTED_SHARE:
                small.append((2 * node + side, depth + 1, moved[ins[moved]], moved[~ins[moved]]))
                continue
            spans_below = [*spans[:feature], sides[side], *spans[feature + 1 :]]
            large.append((held[0], 2 * node + side, depth + 1, *held[1:], spans_below))
        numbers += 1
    return small


def _grow_group(x: np.ndarray, group: list, seed: int, tree: int, max_depth: int, plen: np.ndarray) -> None:
    """Grow the nodes in ``group`` (node, depth, sampled rows, other rows) and set their rows' path lengths."""
    nodes, depth = (np.array([g[i] for g in group], dtype=np.int64) for i in (0, 1))
    size = np.array([g[2].size for g in group])
    ids, other = (np.concatenate([g[i] for g in group]) for i in (2, 3))
    other_seg = np.repeat(np.arange(nodes.size), [g[3].size for g in group])
    features = x.shape[0]
    flat, other_flat = x[:, ids].ravel(), x[:, other].ravel()
    m, perm, other_perm = ids.size, np.arange(ids.size), np.arange(other.size)
    while perm.size:
        k = nodes.size
        seg = np.repeat(np.arange(k), size)
        starts = np.cumsum(size) - size
        feature, lo, hi = np.full(k, -1, dtype=np.int64), np.zeros(k), np.zeros(k)
        pending = np.flatnonzero((size > 1) & (depth < max_depth))
        for attempt in range(FEATURE_DRAWS + 1):
            if pending.size == 0:
                break
            if pending.size == k:
                rows, first, counts = perm, starts, size
            else:
                counts = size[pending]
                first = np.cumsum(counts) - counts
                rows = perm[np.arange(int(counts.sum())) + np.repeat(starts[pending] - first, counts)]
            if attempt < FEATURE_DRAWS:
                drawn = draw_feature(seed, tree, nodes[pending], attempt, features)
                held = flat[np.repeat(drawn * m, counts) + rows]
                lo_f, hi_f = np.minimum.reduceat(held, first), np.maximum.reduceat(held, first)
                found = hi_f > lo_f
            else:
                block = flat.reshape(features, m)[:, rows]
                lo_all, hi_all = (end.reduceat(block, first, axis=1).T for end in (np.minimum, np.maximum))
                drawn = fallback_feature(seed, tree, nodes[pending], lo_all, hi_all)
                at = np.arange(pending.size)
                found, lo_f, hi_f = drawn >= 0, lo_all[at, drawn], hi_all[at, drawn]
            done = pending[found]
            feature[done], lo[done], hi[done] = drawn[found], lo_f[found], hi_f[found]
            pending = pending[~found]
        split = feature >= 0
        if not split.all():
            ends = depth + average_path_length(size)
            stays, other_stays = split[seg], split[other_seg]
            plen[ids[perm[~stays]]] = ends[seg[~stays]]
            plen[other[other_perm[~other_stays]]] = ends[other_seg[~other_stays]]
            number = np.cumsum(split) - 1
            perm, seg = perm[stays], number[seg[stays]]
            other_perm, other_seg = other_perm[other_stays], number[other_seg[other_stays]]
            nodes, depth, feature, lo, hi = nodes[split], depth[split], feature[split], lo[split], hi[split]
            if perm.size == 0:
                return
        value = split_value(seed, tree, nodes, lo, hi)
        right = flat[(feature * m)[seg] + perm] > value[seg]
        pos, first, n_left = _partition(right, seg)
        moved = np.empty_like(perm)
        moved[pos] = perm
        size = np.column_stack((n_left, np.diff(np.append(first, perm.size)) - n_left)).ravel()
        other_seg = 2 * other_seg + (other_flat[(feature * other.size)[other_seg] + other_perm] > value[other_seg])
        perm, nodes, depth = moved, np.column_stack((2 * nodes, 2 * nodes + 1)).ravel(), np.repeat(depth + 1, 2)


def path_lengths(
    x: np.ndarray,
    ins: np.ndarray,
    seed: int,
    tree: int,
    max_depth: int,
    root: int = 1,
    root_depth: int = 0,
    order: np.ndarray | None = None,
) -> np.ndarray:
    """Path length of every row in the tree grown on the rows in ``ins``.

    ``x`` has one array row per input; ``order`` is its ``sorted_rows``, if they are at hand.
    """
    plen = np.zeros(x.shape[1])
    if not ins.any():
        return plen
    if order is None:
        todo = [(root, root_depth, np.flatnonzero(ins), np.flatnonzero(~ins))]
    else:
        todo = _split_sorted(x, order, ins, seed, tree, max_depth, root, root_depth, plen)
    group, held = [], 0
    while todo:
        node, depth, rows, other = todo.pop()
        if rows.size > GROUP_ROWS:
            split = None
            if depth < max_depth:
                split = _split_node(lambda f: ((part := x[f][rows]).min(), part.max()), x.shape[0], seed, tree, node)
            if split is None:
                plen[rows] = plen[other] = depth + average_path_length([rows.size])[0]
                continue
            right, other_right = (x[split[0]][part] > split[1] for part in (rows, other))
            todo.append((2 * node, depth + 1, rows[~right], other[~other_right]))
            todo.append((2 * node + 1, depth + 1, rows[right], other[other_right]))
            continue
        group.append((node, depth, rows, other))
        held += rows.size
        if held >= GROUP_ROWS:
            _grow_group(x, group, seed, tree, max_depth, plen)
            group, held = [], 0
    if group:
        _grow_group(x, group, seed, tree, max_depth, plen)
    return plen
