"""Classifier laws on the sf0.01 tables: the split, standardisation, and
tree models beating the majority class."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from levelscope.plans import classify


@pytest.fixture(scope="module")
def rows(spark, sf):
    return classify.tree_rows(spark, sf)


def test_split_is_disjoint_complete_and_sized(rows):
    n = rows.count()
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert counts["test"] == math.ceil(0.3 * n) and counts["train"] + counts["test"] == n
    assert rows.select("id").distinct().count() == n


def test_standardised_features_have_zero_mean_unit_deviation(spark, sf):
    z = classify.standardize(classify.checkpointed(classify.difficulty_features(spark, sf)))
    stats = z.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(classify.FEATURES)],
                  *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(classify.FEATURES)]
                  ).first()
    for i in range(len(classify.FEATURES)):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0) or stats[f"s{i}"] == 0


def _majority_share(rows):
    train = rows.filter(F.col("split") == "train")
    top = train.groupBy("difficulty").count().orderBy(F.desc("count"), "difficulty").first()[0]
    test = rows.filter(F.col("split") == "test")
    return test.agg(F.avg((F.col("difficulty") == top).cast("double"))).first()[0]


def test_forest_averages_the_shares_of_its_leaves(spark, monkeypatch):
    """Noisy made-up classes, on which averaged shares and the trees' votes differ."""
    rng = random.Random(3)
    rows = spark.createDataFrame(
        [(i, *[rng.random() for _ in classify.FEATURES], "ABC"[rng.randrange(3)], "train" if i % 3 else "test")
         for i in range(450)], ["id", *classify.FEATURES, "difficulty", "split"])
    monkeypatch.setattr(classify, "tree_rows", lambda *_: rows)
    found = {r["id"]: r["prediction"] for r in classify.random_forest_difficulty(
        spark, "", trees=7, max_depth=3).collect()}
    forests = []
    fit = classify.Pipeline.fit
    monkeypatch.setattr(classify.Pipeline, "fit", lambda self, *a: forests.append(fit(self, *a)) or forests[-1])
    classify.random_forest_difficulty(spark, "", trees=7, max_depth=3)
    labels, trees = forests[0].stages[0].labels, forests[0].stages[-1].trees
    voted = 0
    for r in rows.filter("split = 'test'").collect():
        point = Vectors.dense([r[f] for f in classify.FEATURES])
        shares = [tree.predictProbability(point).toArray() for tree in trees]
        assert found[r["id"]] == labels[int(sum(shares).argmax())]
        votes = [int(s.argmax()) for s in shares]
        voted += found[r["id"]] != labels[min(set(votes), key=lambda c: (-votes.count(c), c))]
    assert len(found) == 150 and voted


def test_approximate_search_agrees_with_exact(spark, sf):
    row = classify.approx_knn_agreement(spark, sf).first()
    assert row["n"] == math.ceil(0.3 * classify.difficulty_features(spark, sf).count())
    assert row["agreement"] >= 0.95
