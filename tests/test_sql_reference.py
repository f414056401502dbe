"""Every query that has reference SQL returns exactly what the SQL returns,
run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import pytest

from levelscope.plans import (
    distributions,
)
from tests.oracle import duck


def _pairs(modules):
    pairs = []
    for mod in modules:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return pairs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def test_approximate_quartiles_stay_within_rank_error(spark, sf):
    """Approximate box-plot quartiles are group values whose 1-based sorted
    position is within 0.01 * n of ceil(p * n)."""
    exact = {(r["difficulty"], r["has_item"]): r
             for r in distributions.coins_box_stats(spark, sf).collect()}
    con = duck(sf)
    values = {}
    sql = distributions.COINS_BOX_STATS_SQL.split("q AS (")[0].rstrip().rstrip(",")
    for d, h, c in con.execute(sql + " SELECT difficulty, has_item, coins FROM l").fetchall():
        values.setdefault((d, h), []).append(c)
    for r in distributions.approx_coins_box_stats(spark, sf).collect():
        key = (r["difficulty"], r["has_item"])
        vals = sorted(values[key])
        n = len(vals)
        assert r["n"] == n == exact[key]["n"]
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            target = math.ceil(p * n)
            slack = max(1, int(0.01 * n))
            window = vals[max(0, target - 1 - slack): target + slack]
            assert q in window
