"""Distribution summaries: the numbers behind density curves, box plots and
two-dimensional histograms of level statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.functions.columns import DIFFICULTY_ORDER, difficulty_position
from levelscope.operators.items import has_item_flag
from levelscope.operators.summaries import box_stats, grid_points, joint_histogram, kernel_density
from levelscope.plans.common import BASIC_STATS_SQL, load_basic_stats
from levelscope.plans.explore import LEVELS_WITH_NAMED_ITEMS_SQL, _named_item_tables
from levelscope.sources.catalog import read_tables

HITS_GRID = grid_points(0.0, 10.0, 0.25)
CLASS_GRID = grid_points(1.0, 9.0, 0.1)

# The power-up whose holders are compared in the coin box plots.
LIFE_POWERUP = "Tolite Sofo"


def avg_hits_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of the view's hits per difficulty class on a fixed grid."""
    stats = load_basic_stats(spark, base_dir)
    return kernel_density(stats, ["difficulty"], "avg_hits", HITS_GRID)


def _density_sql(values_sql: str, groups: list[str], grid_sql: str) -> str:
    g = ", ".join(groups)
    on = " AND ".join(f"v.{c} IS NOT DISTINCT FROM st.{c}" for c in groups)
    return f"""
WITH v AS ({values_sql}),
st AS (SELECT {g}, count(*) AS n, stddev_samp(x) AS s FROM v GROUP BY {g}
       HAVING count(*) >= 2 AND stddev_samp(x) > 0),
gr AS ({grid_sql})
SELECT {', '.join('st.' + c for c in groups)}, gr.gx AS x,
       sum(exp(-0.5 * pow((gr.gx - v.x) / (st.s * pow(st.n, -0.2)), 2)))
         / (st.n * st.s * pow(st.n, -0.2) * sqrt(2 * pi())) AS density
FROM st JOIN v ON {on}, gr
GROUP BY {', '.join('st.' + c for c in groups)}, gr.gx, st.n, st.s
"""


AVG_HITS_DENSITY_SQL = _density_sql(
    f"SELECT difficulty, avg_hits AS x FROM ({BASIC_STATS_SQL}) b WHERE avg_hits IS NOT NULL",
    ["difficulty"], "SELECT range * 0.25 AS gx FROM range(0, 41)")


def item_class_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of difficulty class positions among levels holding each
    chosen item, in the declared class order."""
    rows = _named_item_tables(spark, base_dir).withColumn(
        "_pos", difficulty_position("difficulty"))
    return kernel_density(rows, ["item_kind", "item_name"], "_pos", CLASS_GRID)


_POSITION_SQL = "CASE difficulty " + " ".join(
    f"WHEN '{d}' THEN {i + 1}" for i, d in enumerate(DIFFICULTY_ORDER)) + " END"

ITEM_CLASS_DENSITY_SQL = _density_sql(
    f"SELECT item_kind, item_name, {_POSITION_SQL} AS x FROM ({LEVELS_WITH_NAMED_ITEMS_SQL}) n "
    f"WHERE {_POSITION_SQL} IS NOT NULL",
    ["item_kind", "item_name"], "SELECT 1 + range * 0.1 AS gx FROM range(0, 81)")


def _coin_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = load_basic_stats(spark, base_dir).filter(
        F.col("avg_hits").isNotNull() & F.col("coins").isNotNull())
    t = read_tables(spark, base_dir, "powerup_details", "powerups")
    return has_item_flag(stats, "id", t["powerup_details"], "star_id", "p_id", t["powerups"],
                         "power_id", "name", LIFE_POWERUP, "has_item")


def coins_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact box-plot numbers of coins per class and power-up flag."""
    return box_stats(_coin_levels(spark, base_dir), ["difficulty", "has_item"], "coins")


def approx_coins_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of coins with approximate quartiles, for very large inputs."""
    return box_stats(_coin_levels(spark, base_dir), ["difficulty", "has_item"], "coins",
                     exact=False)


COINS_BOX_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT pd.star_id FROM powerup_details pd
           JOIN powerups p ON p.power_id = pd.p_id WHERE p.name = '{LIFE_POWERUP}'),
l AS (SELECT b.difficulty, CASE WHEN f.star_id IS NULL THEN 'N' ELSE 'Y' END AS has_item,
             b.coins
      FROM ({BASIC_STATS_SQL}) b LEFT JOIN f ON f.star_id = b.id
      WHERE b.avg_hits IS NOT NULL AND b.coins IS NOT NULL),
q AS (SELECT difficulty, has_item, count(*) AS n, quantile_cont(coins, 0.25) AS q1,
             quantile_cont(coins, 0.5) AS median, quantile_cont(coins, 0.75) AS q3
      FROM l GROUP BY difficulty, has_item)
SELECT q.difficulty, q.has_item, q.n, q.q1, q.median, q.q3,
       min(l.coins) FILTER (WHERE l.coins >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(l.coins) FILTER (WHERE l.coins <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE l.coins < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR l.coins > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN l ON l.difficulty IS NOT DISTINCT FROM q.difficulty AND l.has_item = q.has_item
GROUP BY q.difficulty, q.has_item, q.n, q.q1, q.median, q.q3
"""

# (pair name, x column, x bin width, y column, y bin width)
JOINT_PAIRS = [
    ("hits_sections", "avg_hits", 0.5, "major_sections", 1.0),
    ("coins_hits", "coins", 10.0, "avg_hits", 0.5),
    ("lives_deaths", "lives_found", 1.0, "deaths", 1.0),
]


def joint_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-dimensional histograms per class: hits by sections, coins by hits,
    lives by deaths, from one scan."""
    stats = load_basic_stats(spark, base_dir).filter(F.col("avg_hits").isNotNull())
    return joint_histogram(stats, ["difficulty"], JOINT_PAIRS).select(
        "pair", "difficulty", "x_bin", "y_bin", "n")


JOINT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS pair, difficulty, CAST(floor({x} / {xw}) AS BIGINT) AS x_bin,
       CAST(floor({y} / {yw}) AS BIGINT) AS y_bin, count(*) AS n
FROM ({BASIC_STATS_SQL}) b
WHERE avg_hits IS NOT NULL AND {x} IS NOT NULL AND {y} IS NOT NULL
GROUP BY difficulty, x_bin, y_bin"""
    for name, x, xw, y, yw in JOINT_PAIRS
)
