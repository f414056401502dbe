"""Global rankings of levels, enemies and bosses.

Every ranking here is global (no partition), so all of them go through
``levelscope.operators.ranking``: rows collapse to distinct sort keys before
any ordering, and large key sets are ranked range by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.operators.items import existing_links, link_counts
from levelscope.operators.ranking import asc, desc, number_rows, rank_many, rank_rows
from levelscope.plans.common import BASIC_STATS_SQL, load_basic_stats
from levelscope.sources.catalog import read_table, read_tables


def whole_number(c: str | Column) -> Column:
    """A text column read as a whole number; any other text is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(col).try_cast("int"))


# ------------------------------------------------------------- measure ranks

MEASURES = [("star_bits", "star_bits_rank"), ("coins", "coins_rank"),
            ("deaths", "deaths_rank"), ("avg_hits", "avg_hits_rank")]


def measure_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every level ranked by star bits, coins, deaths and hits, each
    descending with gaps; NULL ranks last."""
    out = load_basic_stats(spark, base_dir).select(
        "id", "star", "deaths", "star_bits", "coins", "avg_hits", "difficulty")
    return rank_many(out, [([desc(m)], name, "rank") for m, name in MEASURES])


MEASURE_RANKS_SQL = f"""
SELECT id, star, deaths, star_bits, coins, avg_hits, difficulty,
       rank() OVER (ORDER BY star_bits DESC NULLS LAST) AS star_bits_rank,
       rank() OVER (ORDER BY coins DESC NULLS LAST) AS coins_rank,
       rank() OVER (ORDER BY deaths DESC NULLS LAST) AS deaths_rank,
       rank() OVER (ORDER BY avg_hits DESC NULLS LAST) AS avg_hits_rank
FROM ({BASIC_STATS_SQL}) b
"""

# ------------------------------------------------------- item count ranks


def item_count_rank(stats: DataFrame, bridge: DataFrame, item: str, dim: DataFrame,
                    dim_key: str, out: str) -> DataFrame:
    """Levels with at least one link to an existing item, dense-ranked by
    their number of such links, largest first."""
    counts = link_counts(existing_links(bridge, item, dim, dim_key), "star_id", out) \
        .withColumnRenamed("star_id", "id")
    levels = stats.select("id", "star", "deaths", "avg_hits", "lives_found", "difficulty") \
        .join(counts, "id")
    return rank_rows(levels, [desc(out)], out="rank", method="dense_rank")


def trap_count_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels dense-ranked by how many trap links they hold."""
    t = read_tables(spark, base_dir, "trap_details", "traps")
    return item_count_rank(load_basic_stats(spark, base_dir), t["trap_details"], "trap_id",
                           t["traps"], "trap_id", "num_traps")


def enemy_count_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels dense-ranked by how many enemy links they hold."""
    t = read_tables(spark, base_dir, "enemy_details", "enemies")
    return item_count_rank(load_basic_stats(spark, base_dir), t["enemy_details"], "e_id",
                           t["enemies"], "eid", "num_enemies")


def _count_rank_sql(bridge: str, item: str, dim: str, key: str, out: str) -> str:
    return f"""
WITH c AS (SELECT star_id, count(*) AS {out} FROM {bridge}
           WHERE {item} IN (SELECT {key} FROM {dim}) GROUP BY star_id)
SELECT b.id, b.star, b.deaths, b.avg_hits, b.lives_found, b.difficulty, c.{out},
       dense_rank() OVER (ORDER BY c.{out} DESC) AS rank
FROM ({BASIC_STATS_SQL}) b JOIN c ON c.star_id = b.id
"""


TRAP_COUNT_RANK_SQL = _count_rank_sql("trap_details", "trap_id", "traps", "trap_id", "num_traps")
ENEMY_COUNT_RANK_SQL = _count_rank_sql("enemy_details", "e_id", "enemies", "eid", "num_enemies")

# --------------------------------------------------------- enemy health rank


def enemy_health_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary enemies ranked by health, then attack damage, descending;
    non-numeric health counts as missing and ranks last."""
    enemies = read_table(spark, base_dir, "enemies").filter(F.col("is_boss") == "N")
    return rank_rows(enemies, [desc(whole_number("health")), desc("attack_damage")],
                     out="rank")


ENEMY_HEALTH_RANK_SQL = """
SELECT *, rank() OVER (
    ORDER BY CASE WHEN regexp_matches(health, '^\\s*[+-]?[0-9]+\\s*$')
                  THEN TRY_CAST(trim(health) AS INTEGER) END DESC NULLS LAST,
             attack_damage DESC NULLS LAST) AS rank
FROM enemies WHERE is_boss = 'N'
"""

# ---------------------------------------------------------------- boss ranks


def fill_weakness(bosses: DataFrame) -> DataFrame:
    """An empty-string weakness becomes the text 'None'; nothing else changes."""
    return bosses.withColumn(
        "weakness", F.when(F.col("weakness") == "", F.lit("None")).otherwise(F.col("weakness")))


def _boss_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = load_basic_stats(spark, base_dir).select(
        F.col("id").alias("star_id"), "star", "avg_hits", "deaths", "difficulty")
    bosses = fill_weakness(read_table(spark, base_dir, "bosses")).select(
        "boss_id", "star_id", "name", "health", "attack_damage", "weakness")
    return bosses.join(stats, "star_id").select(
        "boss_id", "star", "avg_hits", "deaths", "difficulty", "name", "health",
        "attack_damage", "weakness")


def _boss_order() -> list:
    no_weakness = F.coalesce(F.col("weakness") == F.lit("None"), F.lit(False))
    return [desc("health"), desc("attack_damage"), desc(no_weakness)]


def boss_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bosses with their level's statistics ranked by health, damage and lack
    of a weakness; ties share a rank."""
    return rank_rows(_boss_levels(spark, base_dir), _boss_order(), out="rank")


def boss_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """The boss ranking order with distinct positions, ties broken by boss key."""
    numbered = number_rows(_boss_levels(spark, base_dir), _boss_order() + [asc("boss_id")], "position")
    return numbered.withColumn("position", F.col("position").cast("int"))


_BOSS_FROM = f"""
FROM (SELECT boss_id, star_id, name, health, attack_damage,
             CASE WHEN weakness = '' THEN 'None' ELSE weakness END AS weakness
      FROM bosses) b
JOIN ({BASIC_STATS_SQL}) s ON s.id = b.star_id
"""
_BOSS_ORDER_SQL = ("b.health DESC NULLS LAST, b.attack_damage DESC NULLS LAST, "
                   "coalesce(b.weakness = 'None', false) DESC")

BOSS_RANK_SQL = f"""
SELECT b.boss_id, s.star, s.avg_hits, s.deaths, s.difficulty, b.name, b.health,
       b.attack_damage, b.weakness, rank() OVER (ORDER BY {_BOSS_ORDER_SQL}) AS rank
{_BOSS_FROM}
"""

BOSS_ROW_NUMBER_SQL = f"""
SELECT b.boss_id, s.star, s.avg_hits, s.deaths, s.difficulty, b.name, b.health,
       b.attack_damage, b.weakness,
       row_number() OVER (ORDER BY {_BOSS_ORDER_SQL}, b.boss_id) AS position
{_BOSS_FROM}
"""
