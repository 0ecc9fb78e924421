"""Whitening and hard negatives against plain numpy over small random vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablefare.llm import hard_negatives as mining
from tablefare.llm.hard_negatives import hard_negatives
from tablefare.llm.whitening import whiten

ODD = [None, [], [None, 1.0, 2.0, 3.0, 4.0, 5.0], [math.nan] * 6, [math.inf] * 6]


def _steps(vector) -> list[int]:
    return [math.floor(256 * c) for c in vector]


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    rows = list(enumerate([*vectors, *vectors[:50], *[vectors[0]] * 40, *ODD]))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("other"))
    found = {(r.vec_id, r.component): r for r in whiten(table).collect()}
    assert set(found) == {(i, c) for i in range(390) for c in range(1, 5)}
    x = np.array([_steps(v) for v in vectors])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in range(1, 5):
        want = (x - x.mean(axis=0)) @ directions[:, -c] / math.sqrt(values[-c])
        got = np.array([found[i, c].whitened for i in range(300)])
        assert np.allclose(got, want, atol=1e-9) or np.allclose(got, -want, atol=1e-9)
        assert math.isclose(found[0, c].explained, values[-c] / values.sum(), rel_tol=1e-9)
        assert found[0, c].whitened == found[300, c].whitened == found[389, c].whitened
    for i in range(300):
        assert found[i, 1].deviation == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(axis=0), strict=True))
    assert found[0, 1].n == 300 and found[0, 1].identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # Two lengths; the vectors of one are huge and lie on a line.
    rows = [(1, [1e9, 2e9]), (2, [-1e9, -2e9]), (None, [1.0]), (4, [2.0]), (5, [9.0])]
    found = whiten(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == [(0, 1, 3), (1, 1, 2), (2, 1, 2), (4, 1, 3), (5, 1, 3)]
    assert {r.deviation for r in found if r.n == 2} == {5 * (2 * 256 * 10**9) ** 2}
    assert max(r.identity_error for r in found) < 1e-9


def _plain(rows, is_anchor) -> set[tuple]:
    good = [(i, _steps(v), label) for i, v, label in rows if v and label is not None and i is not None]
    found = set()
    for a, x, label in good:
        if is_anchor(a):
            score = [(-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, y, other in good if i != a]
            for p, i, _ in sorted(s for s in score if s[2] == label)[:5]:
                fits = sorted(s for s in score if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p)
                found |= {(a, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(fits[:3], 1)}
    return found


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[rng.integers(12)] + rng.normal(size=6) * rng.choice([0, 0.1, 1])).tolist() for _ in range(700)]
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    odd = [(None, vectors[0], 1), (1000, vectors[0], None), *[(1005 + 5 * i, v, 1) for i, v in enumerate(ODD)]]
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame(rows + odd + rows[:20], schema).withColumn("x", F.lit("other"))
    want = _plain(rows, lambda i: i % 5 == 0)
    for name, size in {"TREE": 20, "TREES": 2, "ROWS": 300, "RUN": 90}.items():
        monkeypatch.setattr(mining, name, size)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(want) and set(found) == want
    assert hard_negatives(table.where("false"), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_cells_dealt_to_many_tasks_miss_no_row(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) + 1).tolist(), int(rng.integers(3))) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for name, size in {"TREE": 10, "TREES": 2, "ROWS": 100}.items():
        monkeypatch.setattr(mining, name, size)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, False)  # small tasks would be merged into one
    try:
        found = {tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()}
    finally:
        spark.conf.unset(merge)
    assert found == _plain(rows, lambda i: i % 5 == 0)


def test_only_rows_within_reach_are_scored():
    # Anchors in two tight groups: the second of each takes its bounds from the first.
    rng = np.random.default_rng(3)
    x = rng.integers(-100, 100, (500, 8)).astype(float)
    anchors = np.array([x[0], x[1], x[0] + 1, x[1] - 1]).astype(int)
    order, parent, edge = mining.spanning_tree(anchors)
    tree = pd.DataFrame({"x": list(anchors[order]), "parent": parent, "edge": edge})
    scored = 0
    for k, some, score in mining.scores(tree, x, lambda k, low, high: high >= 20_000):
        exact = x @ anchors[order][k]
        assert set(np.flatnonzero(exact >= 20_000)) <= set(some) and (score == exact[some]).all()
        scored += len(some)
    assert scored < 4 * 500 / 1.5
