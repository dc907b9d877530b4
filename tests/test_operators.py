"""Hand-computed cases and brute-force checks of the operators."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.functions.columns import truth
from flowsieve.operators import evaluation as E
from flowsieve.operators import features as FT
from flowsieve.operators import sampling as S
from flowsieve.operators.neighbors import knn_join
from flowsieve.operators.ranking import largest_remainder

SIX = [(1, .9), (1, .5), (0, .5), (1, .3), (0, .2), (0, .1)]


def test_truth_folds_case_but_not_padding(spark):
    df = spark.createDataFrame([("BENIGN",), ("benign",), (" BENIGN",), ("DDoS",), ("0",), (None,)], "label string")
    assert [r[0] for r in df.select(truth("label")).collect()] == [0, 0, 1, 1, 1, 1]


def test_cells_rates_and_auc(spark):
    df = spark.createDataFrame(SIX, "y int, p double")
    r = E.rates(E.confusion_cells(df)).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 1, 1, 2)
    for c in ("accuracy", "precision", "recall", "f1"):
        assert r[c] == pytest.approx(2 / 3)
    assert r.fpr == pytest.approx(1 / 3)
    assert E.roc_auc(df).first().auc == pytest.approx(5 / 6)


def test_roc_points_drop_collinear(spark):
    df = spark.createDataFrame(SIX, "y int, p double")
    pts = [(r.fpr * 3, r.tpr * 3) for r in E.roc_points(df).orderBy("idx").collect()]
    assert [(round(a), round(b)) for a, b in pts] == [(0, 0), (0, 1), (1, 2), (1, 3), (3, 3)]


def test_one_class_has_no_auc_or_curve(spark):
    df = spark.createDataFrame([(0, .1), (0, .2)], "y int, p double")
    r = E.rates(E.confusion_cells(df)).first()
    assert r.accuracy == 1.0 and r.precision == 0.0 and r.recall == 0.0 and r.f1 == 0.0
    assert E.roc_auc(df).first().auc is None
    assert E.roc_points(df).count() == 0


def test_auc_matches_brute_force_with_ties(spark):
    random.seed(3)
    rows = [(int(random.random() < .3), round(random.random(), 2)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "y int, p double")
    y = np.array([r[0] for r in rows])
    p = np.array([r[1] for r in rows])
    pos, neg = p[y == 1], p[y == 0]
    want = ((pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()) / (len(pos) * len(neg))
    assert E.roc_auc(df).first().auc == pytest.approx(want, rel=1e-12)


def test_downsample_matches_even_spacing(spark):
    m = 500
    pts = spark.createDataFrame([(i, i / (m - 1), i / (m - 1)) for i in range(m)], "idx int, fpr double, tpr double")
    got = [r.fpr for r in E.roc_downsample(pts).orderBy("idx").collect()]
    want = [i / (m - 1) for i in np.linspace(0, m - 1, 120).astype(int)]
    assert got == pytest.approx(want)


def test_split_counts_example():
    c = S.split_counts({0: 80, 1: 20})
    assert c[0] == {"test": 12, "validation": 12, "train": 56}
    assert c[1] == {"test": 3, "validation": 3, "train": 14}


def test_largest_remainder_exact():
    assert largest_remainder(10, {0: 7, 1: 3}, 5) == {0: 4, 1: 1} or largest_remainder(10, {0: 7, 1: 3}, 5) == {
        0: 3, 1: 2}
    assert sum(largest_remainder(97, {0: 60, 1: 37}, 29).values()) == 29


def _labelled(spark, n=997, pos_share=0.2):
    rows = [(i * 7 + 3, int((i * 31) % 100 < pos_share * 100)) for i in range(n)]
    return spark.createDataFrame(rows, "flow_id long, y int")


def test_samplers_are_exact_and_partition_independent(spark):
    df = _labelled(spark)
    a = {r.flow_id: r.split for r in S.stratified_split(df).collect()}
    b = {r.flow_id: r.split for r in S.stratified_split(df.repartition(7)).collect()}
    assert a == b
    counts = S.split_counts(S.class_counts(df))
    got = S.stratified_split(df).groupBy("y", "split").count().collect()
    assert {(r.y, r.split): r["count"] for r in got} == {(c, s): v[s] for c, v in counts.items() for s in v if v[s]}
    pos = S.shuffle_rows(df.select("flow_id")).select("position").collect()
    assert sorted(r.position for r in pos) == list(range(997))
    folds = S.stratified_kfold(df, 5).groupBy("fold", "y").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r.y, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per.values())
    assert S.uniform_sample(df.select("flow_id"), 100).count() == 100
    assert S.stratified_subsample(df, 100).count() == 100


def test_balanced_sample_short_pool_fails(spark):
    flows = spark.createDataFrame([(i, "BENIGN" if i < 10 else "DDoS") for i in range(14)], "flow_id long, label string")
    with pytest.raises(ValueError):
        S.balanced_sample(flows, rows=10)
    s = S.balanced_sample(flows, rows=5)
    assert s.filter(F.col("label") == "BENIGN").count() == 2 and s.count() == 5


def test_quota_overlap_draws_in_order(spark):
    labels = ["DoS Hulk"] * 30 + ["DoS slowloris"] * 5 + ["BENIGN"] * 200 + [None] * 3
    flows = spark.createDataFrame(list(enumerate(labels)), "flow_id long, label string")
    presets = {"ov": ([("^DoS", 10), ("^DoS Hulk$", 10)], 0.5)}
    out = S.quota_sample(flows, presets, rows=40).groupBy("quota").count().collect()
    got = {r.quota: r["count"] for r in out}
    assert got["^DoS"] == 10 and got["^DoS Hulk$"] == 10 and got["BENIGN"] == 20


def test_scaler_and_correlation_filter_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    mean, std, _ = FT.scaler_stats(df, ["x"])
    assert (1.0 - mean[0]) / std[0] == pytest.approx(-1.3416, abs=1e-4)
    cols = {"a": (1, 1, -1, -1), "b": (5, 3, -3, -5), "c": (3, 1, -1, -3), "d": (7, 7, 7, 7), "e": (-1, -1, 1, 1)}
    rows = [tuple(float(cols[k][i]) for k in "abcde") for i in range(4)]
    t = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    assert FT.correlation_filter(t, list("abcde")) == ["a", "c", "d"]


def test_knn_join_matches_brute_force_with_duplicates(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)).round(1)
    x[10:20] = x[5]
    rows = [(int(i), *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "flow_id long, a double, b double, c double, d double")
    got = {(r.query_id, r.rank): (r.neighbor_id, r.distance)
           for r in knn_join(df, df, 5, list("abcd"), block_rows=64).collect()}
    for i in range(300):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        order = np.lexsort((np.arange(300), d))[:5]
        for r, j in enumerate(order):
            nb, dist = got[(i, r + 1)]
            assert dist == pytest.approx(d[j], rel=1e-9, abs=1e-12)
            # Neighbours at the same distance (within rounding) may swap.
            assert nb == j or d[nb] == pytest.approx(d[j], rel=1e-9)


@pytest.mark.parametrize("weights", ["uniform", "distance"])
def test_knn_vote_matches_brute_force(spark, weights):
    from flowsieve.operators.classifiers import KnnClassifier
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] > 0).astype(int)
    schema = "flow_id long, y int, a double, b double, c double"
    index = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(150)], schema)
    query = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(150, 200)], schema)
    got = {r.flow_id: r.p for r in KnnClassifier(index, ["a", "b", "c"], 5, weights).score(query).collect()}
    for i in range(150, 200):
        d = np.sqrt(((x[:150] - x[i]) ** 2).sum(1))
        o = np.lexsort((np.arange(150), d))[:5]
        w = np.ones(5) if weights == "uniform" else 1 / d[o]
        assert got[i] == pytest.approx((w * y[o]).sum() / w.sum(), abs=1e-12)


def test_histogram_auc_close_to_exact_with_saturated_scores(spark):
    rng = np.random.default_rng(11)
    y = (rng.random(5000) < 0.2).astype(int)
    # Made-up scores that crowd near 0 and 1, like a saturating classifier.
    z = rng.normal(loc=3.0 * y - 1.5, scale=6.0)
    p = 1.0 / (1.0 + np.exp(-z))
    p[::97] = 1.0
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "y int, p double")
    exact = E.roc_auc(df).first().auc
    approx = E.histogram_auc(df, []).first().auc_approx
    assert abs(approx - exact) <= 0.002


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_assign_segments_matches_full_ranks(spark, bits):
    from flowsieve.operators.ranking import assign_segments, hash_rank
    rows = [(i * 13 + 5, i % 3) for i in range(6000)]
    df = spark.createDataFrame(rows, "flow_id long, g int")
    cuts = spark.createDataFrame([(0, 7, 1500), (1, 0, 1999), (2, 2000, 2000)], "g int, c1 long, c2 long")
    got = {r.flow_id: r.segment for r in assign_segments(df, cuts, ["g"], ["c1", "c2"], seed=3, bits=bits).collect()}
    ranks = hash_rank(df, ["g"], seed=3, out="r").collect()
    cut = {0: (7, 1500), 1: (0, 1999), 2: (2000, 2000)}
    want = {r.flow_id: sum(r.r >= c for c in cut[r.g]) for r in ranks}
    assert got == want


def test_approx_knn_recall_and_exact_distances(spark):
    from flowsieve.operators.neighbors import approx_knn_join
    rng = np.random.default_rng(8)
    # Made-up clustered points so that slabs cut through clusters.
    centres = rng.normal(scale=5.0, size=(12, 6))
    x = centres[rng.integers(0, 12, size=2500)] + rng.normal(size=(2500, 6))
    cols = list("abcdef")
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "flow_id long, " +
                               ", ".join(f"{c} double" for c in cols))
    exact = {(r.query_id, r.neighbor_id) for r in knn_join(df, df, 5, cols).collect()}
    approx = approx_knn_join(df, 5, cols, block_rows=256).collect()
    assert len({(r.query_id, r.neighbor_id) for r in approx} & exact) / len(exact) >= 0.9
    for r in approx[:200]:
        assert r.distance == pytest.approx(float(np.sqrt(((x[r.query_id] - x[r.neighbor_id]) ** 2).sum())),
                                           rel=1e-9)


def test_split_and_remainder_laws():
    import math as m
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=300, deadline=None)
    @given(st.integers(0, 10_000), st.integers(0, 10_000))
    def check(n0, n1):
        if n0 + n1 == 0:
            return
        sizes = {0: n0, 1: n1}
        c = S.split_counts(sizes)
        n = n0 + n1
        h = m.ceil(0.3 * n - 1e-9)
        assert all(v["train"] + v["validation"] + v["test"] == sizes[k] for k, v in c.items())
        assert sum(v["validation"] + v["test"] for v in c.values()) == h
        assert sum(v["test"] for v in c.values()) == m.ceil(h / 2)
        share = largest_remainder(n, sizes, 137 % (n + 1))
        assert sum(share.values()) == 137 % (n + 1)
        for k in sizes:
            exact = (137 % (n + 1)) * sizes[k] / n
            assert m.floor(exact) <= share[k] <= m.ceil(exact)

    check()


def test_approx_neighbours_across_the_border_of_a_crowded_slab(spark):
    from flowsieve.operators.neighbors import approx_knn_join
    # Made-up rows: 3,000 share a value of a; beside 300 of them lies a row of the next slab, which is small.  Sums of
    # zero keep the direction of a free of b.
    crowd = spark.range(3000).selectExpr("id as flow_id", "0.0d as a", "cast(2 * id - 2999 as double) as b")
    beside = crowd.filter("flow_id % 20 in (0, 19)").selectExpr("flow_id + 10000 as flow_id", "1.0d as a", "b")
    spread = spark.range(800).selectExpr("id + 20000 as flow_id", "cast(2 * id - 799 as double) * 100 as a", "0.0d as b")
    rest = spark.range(1).selectExpr("30000L as flow_id", "-300.0d as a", "0.0d as b")
    found = approx_knn_join(crowd.union(beside).union(spread).union(rest), 1, ["a", "b"], tables=1, block_rows=256)
    pairs = {r.query_id: r.neighbor_id for r in found.collect()}
    assert len(pairs) == 4101
    assert sum(pairs[k] == 10000 + k for k in range(3000) if k % 20 in (0, 19)) >= 270


def test_exact_neighbours_send_no_row_to_several_blocks(spark):
    rng = np.random.default_rng(3)
    # Made-up rows: half of them are copies of one row, so that whole blocks are equal.
    x = np.where(np.arange(600)[:, None] % 2, rng.normal(size=(600, 3)), 0.5)
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "flow_id long, a double, b double, c double")
    found = knn_join(df, df, 5, list("abc"), block_rows=32)
    assert "Generate" not in found._jdf.queryExecution().toString()
    got = {(r.query_id, r.rank): r.neighbor_id for r in found.collect()}
    for i in range(600):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        assert [got[i, rank] for rank in range(1, 6)] == np.lexsort((np.arange(600), d))[:5].tolist()
