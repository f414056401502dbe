"""The dashboard table against its SQL reference, and questions asked side by side."""

from __future__ import annotations

import os

from levelscope.plans.dashboard import LEVEL_DASHBOARD_SQL, level_dashboard
from tests.oracle import assert_same, duck


def test_dashboard_equals_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        if os.path.isdir(tables):
            assert_same(level_dashboard(spark, tables), duck(tables), LEVEL_DASHBOARD_SQL)
