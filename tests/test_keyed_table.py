"""Changes by key touch only the folders that hold the keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from levelscope.operators.items import update_by_key
from levelscope.operators.keyed_table import KeyedTable


def _files(table):
    root = table.path.removeprefix("file:")
    return {d: set(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("_part=")}


def _rows(table):
    return sorted(map(tuple, table.rows().collect()), key=str)


@pytest.fixture
def rows():
    return [(k, f"{k}-{i}") for k in range(20) for i in range(3)] + [(None, "no key")]


def test_a_delete_replaces_one_folder(spark, rows):
    table = KeyedTable.store(spark.createDataFrame(rows, "k long, v string"), "k", parts=16)
    assert _rows(table) == sorted(rows, key=str)
    before = _files(table)
    table.delete([7])
    after = _files(table)
    assert _rows(table) == sorted((r for r in rows if r[0] != 7), key=str)
    assert sum(before[d] != after[d] for d in before) == 1
    table.delete(list(range(20)))  # empties folders altogether
    assert _rows(table) == [(None, "no key")]


def test_an_update_by_key(spark, rows):
    table = KeyedTable.store(spark.createDataFrame(rows, "k long, v string"), "k", parts=4)
    patches = spark.createDataFrame([(3, "new"), (99, "unknown")], "k long, v string")
    table.change([3, 99], lambda held: update_by_key(held, patches, "k", "v"))
    assert _rows(table) == sorted(((k, "new" if k == 3 else v) for k, v in rows), key=str)


def test_a_moved_key_is_an_error_and_changes_nothing(spark, rows):
    table = KeyedTable.store(spark.createDataFrame(rows, "k long, v string"), "k", parts=16)
    with pytest.raises(Exception, match="moved a row"):
        table.change([7], lambda held: held.withColumn("k", F.explode(F.lit(list(range(20))).cast("array<long>"))))
    assert _rows(table) == sorted(rows, key=str)


def test_repeated_patch_keys_are_an_error(spark, rows):
    df = spark.createDataFrame(rows, "k long, v string")
    patches = spark.createDataFrame([(3, "a"), (3, "b")], "k long, v string")
    with pytest.raises(Exception, match="more than one patch"):
        update_by_key(df, patches, "k", "v").collect()
