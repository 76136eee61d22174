"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, id long, vector string, score int"


def every_pair(rows, anchors, positives, negatives, window):
    good = [(i, v, l) for i, v, l in rows if v and l is not None and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, v, l in good:
        if i in anchors:
            ranked = sorted((-score(v, w), j, m) for j, w, m in good if j != i)
            for p, pos, _ in [r for r in ranked if r[2] == l][:positives]:
                fit = [(s, j) for s, j, m in ranked if m != l and window[0] * -p <= 100 * -s <= window[1] * -p]
                out |= {(i, pos, k + 1, j, -p, -s) for k, (s, j) in enumerate(fit[:negatives])}
    return out


def made_up_rows(n=900, seed=3):
    """Whole-number vectors around a few centres, with a third of all rows equal, ties, and unusable rows."""
    rnd = np.random.default_rng(seed)
    centres = rnd.integers(-30, 30, (6, 5))
    rows = [(i, (centres[rnd.integers(6)] + rnd.integers(-6, 7, 5)).astype(float).tolist(), int(rnd.integers(3))) for i in range(n)]
    rows = [(i, rows[0][1] if i % 3 == 0 else v, l) for i, v, l in rows]
    for i, bad in enumerate([None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5]):
        rows[50 * i + 1] = (rows[50 * i + 1][0], bad, 1)
    rows[7] = (7, rows[7][1], None)
    return rows + [(n, [0.0] * 5, 2), (n + 1, [-0.0] * 5, 1)]


@pytest.mark.parametrize("window", [(30, 90), (0, 100)])
def test_results_equal_a_full_comparison(spark, monkeypatch, window):
    monkeypatch.setattr(H, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 40)
    rows = made_up_rows()
    anchors = {i for i, _, _ in rows if i % 10 == 0}
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in H.mine(df, F.col("vec_id") % 10 == 0, positives=4, negatives=6, window=window).collect()]
    want = every_pair(rows, anchors, 4, 6, window)
    assert set(got) == want and len(got) == len(want) > 100


def test_tree_leaves_out_far_children():
    rnd = np.random.default_rng(0)
    rows = np.concatenate([rnd.normal(c, 0.1, (400, 3)) for c in (0, 10, 20, 30)])
    tree = H.HyperplaneTree(rows)
    leaf, tree.ranges = tree.place(rows)
    near, far = np.array([9.0, 0.0]), np.array([11.0, 1.0])
    found = tree.reach(np.array([[0.0] * 3, [20.0] * 3]), near, far)
    away = H.distances(np.array([[0.0] * 3, [20.0] * 3]), rows)
    for q in range(2):
        needed = set(leaf[(away[q] >= near[q]) & (away[q] <= far[q])])
        reached = {x for x, at in found.items() if q in at}
        assert needed <= reached and len(reached) < tree.leaves / 2


def test_empty_table(spark):
    assert H.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
