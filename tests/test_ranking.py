"""Distributed global ranks equal plain window ranks, over one range of
keys and over many, with ties and NULLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from levelscope.operators.ranking import asc, desc, number_rows, rank_many, rank_rows


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(3)
    data = []
    for i in range(3000):
        a = rnd.choice([None, 1, 2, 2, 3, 5, 8, 13]) if i % 7 else 2  # a hot, repeated value
        b = rnd.choice([None, 0.5, 1.5, 2.5, -1.0])
        data.append((i, a, b, rnd.random() < 0.3))
    return spark.createDataFrame(data, "id long, a int, b double, f boolean")


def _window(df, order_cols, fn):
    return {r["id"]: r["r"] for r in df.select(
        "id", fn().over(Window.orderBy(*order_cols)).alias("r")).collect()}


@pytest.fixture(params=[1, 8, 50])
def ranges(spark, request):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_rank_matches_window(rows, ranges):
    got = {r["id"]: r["rank"] for r in rank_rows(
        rows, [desc("a"), asc("b", nulls_last=True), desc("f")]).collect()}
    want = _window(rows, [F.col("a").desc_nulls_last(), F.col("b").asc_nulls_last(),
                          F.col("f").desc_nulls_last()], F.rank)
    assert got == want


def test_dense_rank_matches_window(rows, ranges):
    got = {r["id"]: r["d"] for r in rank_rows(
        rows, [desc("a")], out="d", method="dense_rank").collect()}
    want = _window(rows, [F.col("a").desc_nulls_last()], F.dense_rank)
    assert got == want


def test_number_rows_is_consecutive_and_ordered(rows):
    numbered = number_rows(rows, [asc("b"), asc("id")], "n", start=4000)
    got = sorted((r["n"], r["b"] is None, r["b"] or 0, r["id"]) for r in numbered.collect())
    assert [g[0] for g in got] == list(range(4000, 4000 + rows.count()))
    keys = [(not g[1], g[2], g[3]) for g in got]  # NULLs first in ascending order
    assert keys == sorted(keys)


def test_numbers_pass_the_32_bit_range(spark):
    numbered = number_rows(spark.range(3), [desc("id")], "n", start=2**31 - 1)
    assert {r["id"]: r["n"] for r in numbered.collect()} == {
        2: 2**31 - 1, 1: 2**31, 0: 2**31 + 1}


def test_independent_rankings_do_not_interfere(rows):
    both = rank_many(rows, [([desc("a")], "ra", "rank"), ([asc("b")], "rb", "rank")])
    got = {r["id"]: (r["ra"], r["rb"]) for r in both.collect()}
    wa = _window(rows, [F.col("a").desc_nulls_last()], F.rank)
    wb = _window(rows, [F.col("b").asc_nulls_first()], F.rank)
    assert got == {i: (wa[i], wb[i]) for i in wa}


def test_result_does_not_depend_on_partitioning(rows):
    a = {r["id"]: r["rank"] for r in rank_rows(rows.repartition(1), [desc("a")]).collect()}
    b = {r["id"]: r["rank"] for r in rank_rows(rows.repartition(13), [desc("a")]).collect()}
    assert a == b


def test_text_keys_rank_ascending(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b"), (5, "B")],
                               "id long, s string")
    got = {r["id"]: r["rank"] for r in rank_rows(df, [asc("s")]).collect()}
    assert got == {3: 1, 5: 2, 2: 3, 1: 4, 4: 4}
    with pytest.raises(ValueError):
        rank_rows(df, [desc("s")])
