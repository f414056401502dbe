"""Exact percentiles equal those of NumPy, however the values lie."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelscope.operators.summaries import box_stats, exact_percentiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("bins", [50, 1024])
def test_percentiles_match_numpy(spark, bins):
    rnd = random.Random(5)
    groups = {
        "even": [rnd.random() for _ in range(400)],
        "tied": [float(rnd.choice([1, 1, 1, 2, 9])) for _ in range(300)],
        "far apart": [10.0 ** rnd.randint(-3, 3) for _ in range(101)],
        "single": [4.5],
        None: [-3.0, 2.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    counted = spark.createDataFrame(rows, "g string, _v double").groupBy("g", "_v").agg(
        F.count("*").alias("_c"))
    got = {r["g"]: r for r in exact_percentiles(counted, ["g"], PROBS, bins).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        np.testing.assert_allclose(got[g]["_q"], np.quantile(values, PROBS), rtol=1e-12)


def test_long_values_that_are_equal_as_doubles_stay_apart(spark):
    big = 2**60
    counted = spark.createDataFrame([("a", big + i, 1) for i in range(5)], "g string, _v long, _c long")
    ranges = exact_percentiles(counted, ["g"], [0.5]).first()
    assert ranges["n"] == 5 and ranges["_q"] == [float(big + 2)]


def test_no_rows_give_no_boxes(spark):
    empty = spark.createDataFrame([("a", None)], "g string, v int")
    assert box_stats(empty, ["g"], "v").collect() == []
