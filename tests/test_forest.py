import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pinpulse.config import BASE_FOREST, DAILY_KEY
from pinpulse.operators import forest as FF
from pinpulse.operators import fractional_forest as FR
from pinpulse.operators import itree
from pinpulse.operators.anomalies import run_detector
from pinpulse.operators.itree import average_path_length, depth_limit, grow_and_route, in_sample

FEATS = list(BASE_FOREST.features)


def feature_frame(spark, X):
    """Rows keyed like cleaned enrolment days, with the base model inputs (made up)."""
    rows = []
    for i, x in enumerate(X):
        day = dt.date(2025, 3, 1) + dt.timedelta(days=i % 300)
        rows.append((day, f"{100000 + i}", "S", "D", *[float(v) for v in x]))
    schema = ", ".join(["date date", "pincode string", "state string", "district string", *[f"{c} double" for c in FEATS]])
    return spark.createDataFrame(rows, schema)


def test_constants():
    assert float(average_path_length([256])[0]) == pytest.approx(10.244771, abs=1e-6)
    assert depth_limit(256) == 8


def test_kernel_routes_like_a_tree_walk():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(3000, 4))
    ins = rng.random(3000) < 0.8
    plen, nodes = grow_and_route(X, ins, 42, 3, depth_limit(int(ins.sum())), record=True)
    table = {n[0]: n for n in nodes}
    assert sum(n[4] for n in nodes if n[5]) == int(ins.sum())
    for i in range(0, 3000, 37):
        node = 1
        while not table[node][5]:
            node = 2 * node + int(X[i, table[node][2]] > table[node][3])
        want = table[node][1] + float(average_path_length([table[node][4]])[0])
        assert plen[i] == pytest.approx(want)


@pytest.mark.parametrize("discrete", [False, True])
def test_path_lengths_of_large_trees_are_those_of_the_plain_kernel(monkeypatch, discrete):
    monkeypatch.setattr(itree, "GROUP_ROWS", 300)
    rng = np.random.default_rng(2)
    X = rng.lognormal(size=(9000, 5))
    if discrete:
        X = np.minimum(np.floor(X), 3.0)
        X[:, 2:] = 1.0  # constant inputs, and nodes of many equal rows
    ins = rng.random(9000) < 0.8
    want, _ = grow_and_route(X, ins, 42, 3, depth_limit(int(ins.sum())))
    assert np.array_equal(itree.path_lengths(np.ascontiguousarray(X.T), ins, 42, 3, depth_limit(int(ins.sum()))), want)


def test_rows_are_sorted_by_exact_values():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3, 5000))
    x[1] = np.round(x[1], 1)
    x[2] = 1.0 + rng.integers(0, 900, size=5000) * 2.0**-52  # values that differ in their last bits only
    order = itree.sorted_rows(x)
    for column, rows in zip(x, order):
        assert np.array_equal(column[rows], np.sort(column))
        assert np.array_equal(np.sort(rows), np.arange(5000))


class CountedReads(np.ndarray):
    """An array that adds up how many of its values are picked out."""

    read = 0

    def __getitem__(self, key):
        got = super().__getitem__(key)
        CountedReads.read += np.size(got)
        return got


@pytest.mark.parametrize("shape", ["long tail", "even", "discrete"])
def test_sorted_inputs_give_the_same_path_lengths(monkeypatch, shape):
    monkeypatch.setattr(itree, "GROUP_ROWS", 100)
    rng = np.random.default_rng(8)
    x = rng.random((5, 9000)) if shape == "even" else rng.lognormal(sigma=3.0, size=(5, 9000))
    if shape == "discrete":
        x = np.minimum(np.floor(x), 3.0)
        x[3:] = 1.0
    order = itree.sorted_rows(x)
    for tree in range(4):
        ins = rng.random(9000) < 0.8
        want, _ = grow_and_route(np.ascontiguousarray(x.T), ins, 42, tree, depth_limit(int(ins.sum())))
        assert np.array_equal(itree.path_lengths(x, ins, 42, tree, depth_limit(int(ins.sum())), order=order), want)


def test_parting_few_rows_from_many_reads_only_the_few():
    x = np.random.default_rng(9).lognormal(sigma=3.0, size=(5, 200_000))
    ins = np.ones(200_000, dtype=bool)
    reads = []
    for order in (None, itree.sorted_rows(x)):
        CountedReads.read = 0
        plen = itree.path_lengths(x.view(CountedReads), ins, 42, 1, 12, order=order)
        reads.append((CountedReads.read, np.asarray(plen)))
    assert np.array_equal(reads[0][1], reads[1][1])
    assert reads[1][0] * 4 < reads[0][0]


def test_tasks_return_scores_by_block_not_by_row():
    h0 = np.arange(1000, dtype=np.int64)
    x = np.random.default_rng(4).normal(size=(3, 1000))
    blocks = [{"tb": 5, "block": b, "h0": h0[b : b + 500].tobytes(), "x": x[:, b : b + 500].tobytes()} for b in (0, 500)]
    out = FR._whole_tree_batch(4, 2, 0.8, 42, {5: 1})(pd.DataFrame(blocks))
    assert list(out["block"]) == [0, 500]
    assert [len(s) for s in out["score"]] == [500 * 8, 500 * 8]


def test_distant_points_are_flagged(spark):
    rng = np.random.default_rng(7)
    X = np.vstack([rng.normal(0, 1, size=(1000, 8)), rng.normal(40, 1, size=(10, 8))])
    run = run_detector(feature_frame(spark, X), BASE_FOREST, "base")
    flagged = {int(r.pincode) - 100000 for r in run.flagged.collect()}
    assert set(range(1000, 1010)) <= flagged
    assert len(flagged) == 1010 - 1 - int(np.floor(0.97 * 1009))


def test_identical_rows_and_single_row(spark):
    run = run_detector(feature_frame(spark, np.ones((50, 8))), BASE_FOREST, "base")
    assert {r.anomaly_confidence for r in run.scored.collect()} == {0.5}
    assert run.flagged.count() == 0
    single = run_detector(feature_frame(spark, np.ones((1, 8))), BASE_FOREST, "base")
    assert [r.anomaly_confidence for r in single.scored.collect()] == [0.5]


def test_no_rows_keeps_schema(spark):
    df = feature_frame(spark, np.ones((1, 8))).where(F.lit(False))
    run = run_detector(df, BASE_FOREST, "base")
    assert run.flagged.count() == 0
    assert {"anomaly_score", "anomaly_confidence", "risk_level", "fraud_type"} <= set(run.flagged.columns)


def test_order_and_partitioning_do_not_matter(spark):
    rng = np.random.default_rng(3)
    df = feature_frame(spark, rng.normal(size=(2000, 8)))
    a = FF.fit_fixed_forest(df.coalesce(1), FEATS, DAILY_KEY)
    b = FF.fit_fixed_forest(df.repartition(7, F.rand(1)).orderBy(F.rand(2)), FEATS, DAILY_KEY)
    assert sorted(map(tuple, a.nodes)) == sorted(map(tuple, b.nodes))
    assert max(r["depth"] for r in a.nodes) <= 8
    sa = FF.score(df.coalesce(1), a).select(*DAILY_KEY, "anomaly_confidence")
    sb = FF.score(df.repartition(7), b).select(*DAILY_KEY, "anomaly_confidence")
    assert sa.exceptAll(sb).count() == 0


@pytest.mark.parametrize("discrete", [False, True])
def test_fractional_upper_levels_match_whole_trees(spark, discrete):
    rng = np.random.default_rng(11)
    X = rng.integers(0, 3, size=(600, 8)).astype(float) if discrete else rng.normal(size=(600, 8))
    if discrete:
        X[:, 5:] = 1.0  # constant features force redraws and the fallback pick
    X[:5] = 30.0
    df = feature_frame(spark, X)
    trees = 6
    conf, model = FR.fit_and_score_fractional(df, FEATS, DAILY_KEY, trees=trees, fraction=0.8, seed=42, row_budget=60)
    assert model.plan == "upper_levels" and model.frontier
    got = {r.pincode: r.anomaly_confidence for r in conf.collect()}
    # Brute force: every tree grown in one piece on the same Bernoulli samples.
    keyed = df.select(*DAILY_KEY, *FEATS, F.xxhash64(F.lit(42), *[F.col(k) for k in DAILY_KEY]).alias("h0")).toPandas()
    Xp = keyed[FEATS].to_numpy(dtype=float)
    h0 = keyed["h0"].to_numpy(dtype=np.int64)
    total = np.zeros(len(keyed))
    for t in range(trees):
        ins = in_sample(h0, t, 0.8)
        plen, _ = grow_and_route(Xp, ins, 42, t, depth_limit(int(ins.sum())))
        total += plen / float(average_path_length([int(ins.sum())])[0])
    want = dict(zip(keyed["pincode"], np.power(2.0, -total / trees)))
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    if not discrete:
        top = sorted(got, key=got.get, reverse=True)[:5]
        assert {int(p) - 100000 for p in top} == set(range(5))


def test_fractional_whole_trees(spark):
    rng = np.random.default_rng(12)
    X = np.vstack([rng.normal(size=(400, 8)), np.full((4, 8), 25.0)])
    conf, model = FR.fit_and_score_fractional(feature_frame(spark, X), FEATS, DAILY_KEY, trees=20, fraction=0.8, seed=42)
    assert model.plan == "whole_trees"
    got = {int(r.pincode) - 100000: r.anomaly_confidence for r in conf.collect()}
    assert all(0.0 < v <= 1.0 for v in got.values())
    assert set(sorted(got, key=got.get, reverse=True)[:4]) == {400, 401, 402, 403}
    same, _ = FR.fit_and_score_fractional(feature_frame(spark, np.ones((30, 8))), FEATS, DAILY_KEY, trees=5)
    assert {r.anomaly_confidence for r in same.collect()} == {0.5}


def test_row_budget_does_not_change_scores(spark):
    rows = [(dt.date(2025, 3, 1) + dt.timedelta(days=i), "1", "S", "X", float(i * i % 37), float(i % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "date date, pincode string, state string, district string, a double, b double")
    scores = []
    for budget in (40, 1000):
        got, model = FR.fit_and_score_fractional(df, ["a", "b"], DAILY_KEY, trees=12, row_budget=budget)
        scores.append((model.plan, {r.date: r.anomaly_confidence for r in got.collect()}))
    assert [plan for plan, _ in scores] == ["upper_levels", "whole_trees"]
    assert len(scores[0][1]) == 300 and scores[0][1] == scores[1][1]


def test_all_large_trees_grow_in_the_same_passes(spark, monkeypatch):
    passes, stats = [], FR._upper_stats
    monkeypatch.setattr(FR, "_upper_stats", lambda *a: passes.append(1) or stats(*a))
    X = np.random.default_rng(5).normal(size=(200, 8))
    _, model = FR.fit_and_score_fractional(feature_frame(spark, X), FEATS, DAILY_KEY, trees=13, row_budget=60)
    assert len(model.frontier) == 13
    assert len(passes) <= depth_limit(200) + 1
