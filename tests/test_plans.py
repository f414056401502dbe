"""Plan properties: no query evaluates Python per row or per batch or pairs
every row with every row, and the scans read only the columns a query needs."""

from __future__ import annotations

import os

import pytest

from levelscope.plans import distributions, explore, features, rankings, sheet

QUERIES = [
    explore.level_item_counts, explore.enemy_class_mix, explore.label_summary,
    rankings.measure_ranks, rankings.boss_row_number, rankings.trap_count_rank,
    distributions.avg_hits_density,
    distributions.coins_box_stats, distributions.joint_counts, features.build_model_table,
    sheet.sheet_item_links,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation_or_all_pairs_join(spark, small, query):
    plan = _plan(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_prunes_columns(spark, small):
    plan = _plan(explore.level_item_counts(spark, small))
    # the bridges are read for their level key only
    assert "ReadSchema: struct<star_id:bigint>" in plan
    assert "galaxy_name" not in plan
