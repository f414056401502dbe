"""The table behind the level dashboard: a question in SQL, put to the model table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from levelscope.plans.features import BUILD_MODEL_TABLE_SQL, model_rows
from levelscope.session import fresh_work_dir
from levelscope.sources.files import sql_over_frames

#: {levels} is the model table.  CUBE gives all subtotals down to the grand total.
DASHBOARD_QUESTION = """
SELECT concat_ws(',', CASE WHEN grouping(difficulty) = 0 THEN 'difficulty' END,
                 CASE WHEN grouping(prankster) = 0 THEN 'prankster' END,
                 CASE WHEN grouping(boss) = 0 THEN 'boss' END) AS grouped_by,
       difficulty, prankster, boss, count(*) AS n_levels, count(DISTINCT galaxy_name) AS n_galaxies,
       avg(star_bits) AS mean_star_bits, avg(coins) AS mean_coins, avg(deaths) AS mean_deaths,
       avg(avg_hits) AS mean_hits, avg(enemy_rank) AS mean_enemy_rank, avg(trap_rank) AS mean_trap_rank
FROM {levels}
GROUP BY CUBE (difficulty, prankster, boss)
HAVING count(*) > 0
"""

LEVEL_DASHBOARD_SQL = DASHBOARD_QUESTION.replace("{levels}", f"({BUILD_MODEL_TABLE_SQL}) m")


def answer(spark: SparkSession, question: str, levels: DataFrame, path: str) -> DataFrame:
    """Put ``question`` to ``levels``, store the answer as a new table at ``path`` and
    return it as stored."""
    sql_over_frames(spark, question, levels=levels).write.parquet(path)
    return spark.read.parquet(path)


def level_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels, galaxies and mean measures by difficulty, prankster and boss, with all
    subtotals; ``grouped_by`` tells a subtotal from a group without a value."""
    path = os.path.join(fresh_work_dir(spark, "dashboard"), "levels")
    return answer(spark, DASHBOARD_QUESTION, model_rows(spark, base_dir), path)
