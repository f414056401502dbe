"""k-NN against a brute-force search, with repeated vectors,
exact distance ties, and a sparse outlier that forces a wider search."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from levelscope.operators import knn
from levelscope.operators.knn import knn_classify

FEATURES = ["x", "y", "z", "w"]


def brute_force(train, test, k, weights):
    out = {}
    for qid, qlab, *q in test:
        dists = sorted(
            (round(sum(((a - b) * w) ** 2 for a, b, w in zip(q, t, weights)) ** 0.5, 9), tid, tlab)
            for tid, tlab, *t in train)
        votes = Counter(lab for _, _, lab in dists[:k])
        top = max(votes.values())
        out[qid] = sorted(lab for lab, c in votes.items() if c == top)[0]
    return out


@pytest.fixture(scope="module")
def data():
    rnd = random.Random(11)
    labels = ["Easy", "Hard", "Medium", "Expert"]
    rows = []
    for i in range(600):
        # small integer grids make repeated vectors and symmetric distance ties
        v = [float(rnd.randint(0, 6)), float(rnd.randint(0, 3)), float(rnd.choice([0, 1])),
             rnd.randint(0, 20) / 2]
        rows.append((i, labels[int(v[0] + v[1]) % 4 if rnd.random() < 0.8 else rnd.randint(0, 3)],
                     *v))
    rows.append((10_000, "Expert", 60.0, 40.0, 1.0, 30.0))  # far outlier in the test set
    test = [r for r in rows if r[0] % 4 == 0 or r[0] == 10_000]
    train = [r for r in rows if r not in test]
    return train, test


@pytest.mark.parametrize("per_cell", [16, 2])
def test_exact_matches_brute_force(spark, data, per_cell):
    train, test = data
    schema = "id long, difficulty string, x double, y double, z double, w double"
    weights = [1.0, 0.5, 2.0, 0.25]
    got = knn_classify(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema),
                       FEATURES, k=8, per_cell=per_cell, weights=weights)
    pred = {r["id"]: r["prediction"] for r in got.collect()}
    assert pred == brute_force(train, test, 8, weights)


def test_approximate_stays_close(spark, data):
    train, test = data
    schema = "id long, difficulty string, x double, y double, z double, w double"
    tr, te = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    exact = {r["id"]: r["prediction"] for r in knn_classify(tr, te, FEATURES, k=8).collect()}
    approx = {r["id"]: r["prediction"]
              for r in knn_classify(tr, te, FEATURES, k=8, exact=False).collect()}
    assert set(approx) == set(exact)
    differ = sum(approx[i] != exact[i] for i in exact)
    assert differ <= 0.05 * len(exact)


def test_fewer_training_rows_than_k(spark):
    schema = "id long, difficulty string, x double, y double, z double, w double"
    train = [(1, "A", 0.0, 0.0, 0.0, 0.0), (2, "B", 1.0, 1.0, 1.0, 1.0),
             (3, "B", 2.0, 2.0, 2.0, 2.0)]
    test = [(9, "A", 0.1, 0.0, 0.0, 0.0)]
    got = knn_classify(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema),
                       FEATURES, k=8).collect()
    assert [(r["id"], r["prediction"]) for r in got] == [(9, "B")]


def test_row_between_dense_cells_is_predicted(spark):
    """Made-up points: a diagonal of dense groups, and test rows off it, whose
    surrounding cells hold no training row."""
    rnd = random.Random(5)
    train = [(i, "AB"[i % 2], *[10.0 * (i % 12) + rnd.random() for _ in range(3)], 0.0)
             for i in range(2400)]
    test = [(9_000 + i, "A", 10.0 * i, 110.0 - 10.0 * i, 10.0 * (i % 3), 0.0) for i in range(12)]
    schema = "id long, difficulty string, x double, y double, z double, w double"
    got = knn_classify(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema),
                       FEATURES, k=8, per_cell=2, weights=[1.0, 1.0, 1.0, 0.0]).collect()
    assert {r["id"]: r["prediction"] for r in got} == brute_force(train, test, 8, [1, 1, 1, 0])
    assert len(got) == len(test)


def test_constant_features_give_the_smallest_keys_vote(spark):
    schema = "id long, difficulty string, x double, y double, z double, w double"
    train = [(i, "A" if i < 5 else "B", 1.0, 1.0, 1.0, 1.0) for i in range(40)]
    got = knn_classify(spark.createDataFrame(train, schema),
                       spark.createDataFrame([(99, "B", 1.0, 1.0, 1.0, 1.0)], schema),
                       FEATURES, k=8, weights=[0.0] * 4).collect()
    assert [(r["id"], r["prediction"]) for r in got] == [(99, "A")]


def test_distances_equal_but_for_rounding_go_to_the_smaller_key(spark):
    """Made-up thirds: both rows are 1/3 away, though not in floating point."""
    schema = "id long, difficulty string, x double, y double, z double, w double"
    train = spark.createDataFrame([(1, "A", 4 / 3, 0.0, 0.0, 0.0), (2, "B", 2 / 3, 0.0, 0.0, 0.0)], schema)
    for at in (1.0, 1.0 + 1e-11, 1.0 - 1e-11):
        got = knn_classify(train, spark.createDataFrame([(9, "B", at, 0.0, 0.0, 0.0)], schema), FEATURES, k=1)
        assert [r["prediction"] for r in got.collect()] == ["A"]


def test_more_training_rows_add_no_comparisons_per_test_row():
    """Made-up points that vary in five features."""
    rng = np.random.default_rng(4)
    asked = rng.random((200, 5))
    for n in (2_000, 20_000):
        train = rng.random((n, 5))
        i, j = knn._candidates(train, asked, np.full(200, np.inf), 8, 64)
        assert len(i) < 4 * 8 * len(asked)
        for row, point in enumerate(asked):
            nearest = np.argsort(((train - point) ** 2).sum(axis=1))[:8]
            assert set(nearest) <= set(j[i == row])


def test_a_crowded_part_is_searched_by_several_tasks(spark, data, monkeypatch):
    monkeypatch.setattr(knn, "TASK_ROWS", 10)
    train, test = data
    schema = "id long, difficulty string, x double, y double, z double, w double"
    got = knn_classify(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema),
                       FEATURES, k=8, per_cell=8)
    assert {r["id"]: r["prediction"] for r in got.collect()} == brute_force(train, test, 8, [1] * 4)
