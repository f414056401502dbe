"""Rank correlations, predictions for the sheet's levels, and the choice of the
number of neighbours."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pandas as pd

from levelscope.operators.knn import (
    distinct_vectors,
    knn_classify,
    nearest_neighbours,
    vote_by_neighbours,
)
from levelscope.plans.classify import (
    FEATURES,
    difficulty_features,
    feature_set_experiment,
    knn_accuracy,
    tune_knn_neighbours,
)
from levelscope.plans.scores import rank_correlations, score_new_levels


def test_rank_correlation_ignores_increasing_changes_and_handles_constants(spark):
    rows = [(x, float(np.exp(x)) if x is not None else None, 7, None, x % 3 if x else 1)
            for x in [3, 1, 4, 1, 5, 9, 2, 6, None]]
    df = spark.createDataFrame(rows, "a int, b double, c int, d int, y int")
    got = {r["factor"]: (r["n"], r["correlation"])
           for r in rank_correlations(df, ["a", "b", "c", "d"], "y").collect()}
    frame = pd.DataFrame(rows, columns=list("abcdy")).dropna(subset=["a"])
    want = frame["a"].rank().corr(frame["y"].rank())
    assert got["a"][0] == 8 and math.isclose(got["a"][1], want, abs_tol=1e-12)
    assert got["b"] == got["a"]
    assert got["c"] == (9, None)
    assert got["d"] == (0, None)


def test_new_levels_take_the_vote_of_their_nearest_levels(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    train = difficulty_features(spark, base).toPandas().sort_values("id")
    x = train[FEATURES].to_numpy()
    sd = x.std(axis=0)
    scale = np.where(sd > 0, 1 / np.where(sd > 0, sd, 1), 0)
    rows = score_new_levels(spark, base).collect()
    assert len(rows) == len({r["id"] for r in rows}) > 0
    for r in rows:
        q = [r[f] for f in FEATURES]
        if None in q:
            assert r["prediction"] is None
            continue
        d = np.round(np.sqrt((((x - np.array(q)) * scale) ** 2).sum(axis=1)), 9)
        votes = Counter(train["difficulty"].to_numpy()[np.argsort(d, kind="stable")[:8]])
        assert r["prediction"] == min(votes, key=lambda c: (-votes[c], c))


def test_one_search_gives_the_vote_of_every_neighbour_number(spark):
    train = spark.createDataFrame([(i, float(i * i % 17), "abc"[i % 3]) for i in range(12)],
                                  "id long, x double, difficulty string")
    test = spark.createDataFrame([(100, 3.0, "a"), (101, 50.0, "b")], train.schema)
    votes = vote_by_neighbours(nearest_neighbours(train, test, ["x"], k=15), 15)
    got = {(r["k"], r["_qid"]): r["prediction"] for r in votes.collect()}
    assert len(got) == 30
    for k in (1, 2, 5, 15):
        for r in knn_classify(train, test, ["x"], k=k).collect():
            assert got[k, r["id"]] == r["prediction"]


def test_tuning_agrees_with_the_plain_prediction(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = {r["k"]: r for r in tune_knn_neighbours(spark, base).collect()}
    assert sorted(rows) == list(range(1, 21))
    assert math.isclose(rows[8]["accuracy"], knn_accuracy(spark, base).first()["accuracy"])
    best = max(rows.values(), key=lambda r: (r["n_correct"], -r["k"]))["k"]
    assert [k for k, r in rows.items() if r["is_best"]] == [best]


def test_feature_sets_beat_the_commonest_class(spark, sf):
    rows = feature_set_experiment(spark, sf).collect()
    assert {r["feature_set"]: r["n_features"] for r in rows} == {
        "all": 11, "no_lives_sections": 9, "no_coins_bits": 7}
    assert len({(r["n_train"], r["n_test"]) for r in rows}) == 1
    assert all(r["accuracy"] >= r["baseline"] for r in rows)


def test_rows_with_equal_features_are_searched_for_once(spark):
    train = spark.createDataFrame([(1, 0.0, "a"), (2, 9.0, "b")], "id long, x double, difficulty string")
    asked = distinct_vectors(spark.createDataFrame([(i, float(i % 2), "a") for i in range(50)], train.schema),
                             ["x"], "_qid")
    found = nearest_neighbours(train, asked, ["x"], "_qid", k=1, train_key="id").collect()
    assert [r["_tid"] for r in found] == [1, 1]
