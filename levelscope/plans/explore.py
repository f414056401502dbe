"""Exploration queries: table sizes, item usage, denormalised views and grouped
statistics of levels.

Each public function taking ``(spark, base_dir)`` reads the catalog tables
below ``base_dir`` and returns the result as a lazy DataFrame.  The ``*_SQL``
constants state the same results in portable SQL over tables registered under
their catalog names; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.operators.items import (
    attach_counts,
    entities_with_named_items,
    existing_links,
    item_frequency,
    items_with_counts,
    top_items,
)
from levelscope.operators.summaries import long_means
from levelscope.plans.common import (
    BASIC_STATS_COLUMNS,
    BASIC_STATS_SQL,
    distinct_levels,
    level_difficulty,
    load_basic_stats,
)
from levelscope.sources.catalog import KEYS, read_table, read_tables

# ---------------------------------------------------------------- table sizes

COUNTED_TABLES = ["stars", "bosses", "enemies", "traps", "powerups", "techniques"]


def count_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a non-NULL key per table: (table_name, n)."""
    parts = [
        df.agg(F.count(KEYS[name]).alias("n")).select(F.lit(name).alias("table_name"), "n")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the level, boss and item tables counted by their keys."""
    return count_keys(read_tables(spark, base_dir, *COUNTED_TABLES))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count({KEYS[t]}) AS n FROM {t}" for t in COUNTED_TABLES
)

# ------------------------------------------------------------ item frequency


def enemy_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage frequency of each enemy id in enemy_details."""
    return item_frequency(read_table(spark, base_dir, "enemy_details"), "e_id", "num_enemies")


def trap_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage frequency of each trap id in trap_details."""
    return item_frequency(read_table(spark, base_dir, "trap_details"), "trap_id", "num_traps")


def technique_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage frequency of each technique id in technique_details."""
    return item_frequency(read_table(spark, base_dir, "technique_details"), "te_id",
                          "num_techs_used")


def powerup_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage frequency of each power-up id in powerup_details."""
    return item_frequency(read_table(spark, base_dir, "powerup_details"), "p_id", "num_powers")


ENEMY_FREQUENCY_SQL = "SELECT e_id, count(*) AS num_enemies FROM enemy_details GROUP BY e_id"
TRAP_FREQUENCY_SQL = "SELECT trap_id, count(*) AS num_traps FROM trap_details GROUP BY trap_id"
TECHNIQUE_FREQUENCY_SQL = (
    "SELECT te_id, count(*) AS num_techs_used FROM technique_details GROUP BY te_id")
POWERUP_FREQUENCY_SQL = "SELECT p_id, count(*) AS num_powers FROM powerup_details GROUP BY p_id"

# ------------------------------------------------------- items with details


def enemy_usage_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes of every linked enemy with its usage count."""
    t = read_tables(spark, base_dir, "enemies", "enemy_details")
    return items_with_counts(t["enemies"], "eid", t["enemy_details"], "e_id", "num_enemies") \
        .select("eid", "is_boss", "name", "description", "health", "attack", "attack_damage",
                "other_features", "num_enemies")


ENEMY_USAGE_DETAILS_SQL = """
SELECT e.eid, e.is_boss, e.name, e.description, e.health, e.attack, e.attack_damage,
       e.other_features, c.num_enemies
FROM enemies e
JOIN (SELECT e_id, count(*) AS num_enemies FROM enemy_details GROUP BY e_id) c
  ON e.eid = c.e_id
"""


def top_traps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3 most used traps with their attributes."""
    t = read_tables(spark, base_dir, "traps", "trap_details")
    return top_items(t["traps"], "trap_id", t["trap_details"], "trap_id", 3, "num_traps") \
        .select("trap_id", "name", "description", "num_traps")


def top_powerups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3 most used power-ups with their attributes."""
    t = read_tables(spark, base_dir, "powerups", "powerup_details")
    return top_items(t["powerups"], "power_id", t["powerup_details"], "p_id", 3,
                     "num_powers").select("power_id", "name", "description", "num_powers")


def top_techniques(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 4 most used techniques with their attributes."""
    t = read_tables(spark, base_dir, "techniques", "technique_details")
    return top_items(t["techniques"], "te_id", t["technique_details"], "te_id", 4,
                     "num_techs_used").select("te_id", "name", "uses", "num_techs_used")


def _top_sql(dim: str, key: str, bridge: str, item: str, k: int, out: str,
             cols: str) -> str:
    return f"""
WITH c AS (SELECT {item} AS k, count(*) AS {out} FROM {bridge} GROUP BY {item}
           ORDER BY {out} DESC, {item} LIMIT {k})
SELECT {cols}, c.{out} FROM {dim} d JOIN c ON d.{key} = c.k
"""


TOP_TRAPS_SQL = _top_sql("traps", "trap_id", "trap_details", "trap_id", 3, "num_traps",
                         "d.trap_id, d.name, d.description")
TOP_POWERUPS_SQL = _top_sql("powerups", "power_id", "powerup_details", "p_id", 3, "num_powers",
                            "d.power_id, d.name, d.description")
TOP_TECHNIQUES_SQL = _top_sql("techniques", "te_id", "technique_details", "te_id", 4,
                              "num_techs_used", "d.te_id, d.name, d.uses")

# ------------------------------------------------------------- level views


def basic_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-level statistics, stored as the named view ``basic_stats``."""
    return load_basic_stats(spark, base_dir)


def level_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every level with its enemy, trap, power-up and technique link counts."""
    t = read_tables(spark, base_dir, "stars", "enemy_details", "trap_details",
                    "powerup_details", "technique_details")
    levels = distinct_levels(t["stars"].select("id"))
    return attach_counts(levels, "id", [
        (t["enemy_details"], "star_id", "enemy_links"),
        (t["trap_details"], "star_id", "trap_links"),
        (t["powerup_details"], "star_id", "powerup_links"),
        (t["technique_details"], "star_id", "technique_links"),
    ])


LEVEL_ITEM_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT id FROM stars),
e AS (SELECT star_id, count(*) AS n FROM enemy_details GROUP BY star_id),
t AS (SELECT star_id, count(*) AS n FROM trap_details GROUP BY star_id),
p AS (SELECT star_id, count(*) AS n FROM powerup_details GROUP BY star_id),
q AS (SELECT star_id, count(*) AS n FROM technique_details GROUP BY star_id)
SELECT s.id, e.n AS enemy_links, t.n AS trap_links, p.n AS powerup_links,
       q.n AS technique_links
FROM s LEFT JOIN e ON e.star_id = s.id LEFT JOIN t ON t.star_id = s.id
       LEFT JOIN p ON p.star_id = s.id LEFT JOIN q ON q.star_id = s.id
"""


def levels_with_traps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each level's statistics beside every trap link it holds; levels
    without traps keep one row."""
    stats = load_basic_stats(spark, base_dir)
    t = read_tables(spark, base_dir, "trap_details", "traps")
    links = t["trap_details"].select(F.col("star_id").alias("id"),
                                     F.col("id").alias("link_id"), "trap_id")
    traps = t["traps"].select("trap_id", F.col("name").alias("trap_name"),
                              F.col("description").alias("trap_description"), "t_rank")
    return (stats.join(links, "id", "left")
            .join(traps, "trap_id", "left")
            .select(*BASIC_STATS_COLUMNS, "link_id", "trap_id", "trap_name",
                    "trap_description", "t_rank"))


LEVELS_WITH_TRAPS_SQL = f"""
SELECT b.*, td.id AS link_id, td.trap_id, t.name AS trap_name,
       t.description AS trap_description, t.t_rank
FROM ({BASIC_STATS_SQL}) b
LEFT JOIN trap_details td ON td.star_id = b.id
LEFT JOIN traps t ON t.trap_id = td.trap_id
"""


def levels_with_powerups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each level's power-ups by name; levels without any keep one row."""
    t = read_tables(spark, base_dir, "stars", "powerup_details", "powerups")
    levels = distinct_levels(t["stars"].select("id"))
    links = t["powerup_details"].select(F.col("star_id").alias("id"),
                                        F.col("id").alias("link_id"), "p_id")
    return (levels.join(links, "id", "left")
            .join(t["powerups"], F.col("p_id") == F.col("power_id"), "left")
            .select("id", "link_id", "power_id", "name"))


LEVELS_WITH_POWERUPS_SQL = """
SELECT s.id, pd.id AS link_id, p.power_id, p.name
FROM (SELECT DISTINCT id FROM stars) s
LEFT JOIN powerup_details pd ON pd.star_id = s.id
LEFT JOIN powerups p ON p.power_id = pd.p_id
"""

# --------------------------------------------------- levels holding chosen items

# The six items whose class distribution is charted: three enemies, three traps.
CHOSEN_ENEMIES = ["Zeme", "Fire Keravo", "Spiky Keti"]
CHOSEN_TRAPS = ["Tufe Ruzi", "Ruta Sobu", "Rasi"]


def named_item_levels(stars: DataFrame, enemies: DataFrame, enemy_details: DataFrame,
                      traps: DataFrame, trap_details: DataFrame,
                      enemy_names: list[str] = CHOSEN_ENEMIES,
                      trap_names: list[str] = CHOSEN_TRAPS) -> DataFrame:
    """(item_kind, item_name, star_id, difficulty) per link of a chosen item."""
    levels = level_difficulty(stars).withColumnRenamed("id", "star_id")
    e = entities_with_named_items(levels, "star_id", enemy_details, "star_id", "e_id",
                                  enemies, "eid", "name", enemy_names)
    t = entities_with_named_items(levels, "star_id", trap_details, "star_id", "trap_id",
                                  traps, "trap_id", "name", trap_names)
    cols = ["item_name", "star_id", "difficulty"]
    return (e.select(F.lit("enemy").alias("item_kind"), *cols)
            .unionByName(t.select(F.lit("trap").alias("item_kind"), *cols)))


def _named_item_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "stars", "enemies", "enemy_details", "traps",
                    "trap_details")
    return named_item_levels(t["stars"], t["enemies"], t["enemy_details"], t["traps"],
                             t["trap_details"])


def levels_with_named_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difficulty of every level holding one of six chosen enemies or traps."""
    return _named_item_tables(spark, base_dir)


def item_class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difficulty classes among the levels holding each chosen item."""
    return (_named_item_tables(spark, base_dir)
            .groupBy("item_kind", "item_name", "difficulty")
            .agg(F.count(F.lit(1)).alias("n")))


def _quoted(names: list[str]) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


LEVELS_WITH_NAMED_ITEMS_SQL = f"""
WITH s AS (SELECT DISTINCT id, difficulty FROM stars)
SELECT 'enemy' AS item_kind, e.name AS item_name, ed.star_id, s.difficulty
FROM enemy_details ed JOIN enemies e ON e.eid = ed.e_id JOIN s ON s.id = ed.star_id
WHERE e.name IN ({_quoted(CHOSEN_ENEMIES)})
UNION ALL
SELECT 'trap', t.name, td.star_id, s.difficulty
FROM trap_details td JOIN traps t ON t.trap_id = td.trap_id JOIN s ON s.id = td.star_id
WHERE t.name IN ({_quoted(CHOSEN_TRAPS)})
"""

ITEM_CLASS_HISTOGRAM_SQL = f"""
SELECT item_kind, item_name, difficulty, count(*) AS n
FROM ({LEVELS_WITH_NAMED_ITEMS_SQL}) x GROUP BY item_kind, item_name, difficulty
"""

# ------------------------------------------------------------ enemy class mix


def enemy_class_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the distinct levels holding each enemy spread over difficulty classes."""
    t = read_tables(spark, base_dir, "stars", "enemies", "enemy_details")
    levels = level_difficulty(t["stars"])
    links = (existing_links(t["enemy_details"], "e_id", t["enemies"], "eid")
             .select(F.col("e_id").alias("eid"), F.col("star_id").alias("id"))
             .distinct())
    per_class = (links.join(levels, "id")
                 .groupBy("eid", "difficulty")
                 .agg(F.count(F.lit(1)).alias("n_levels")))
    totals = per_class.groupBy("eid").agg(F.sum("n_levels").alias("_total"))
    return (per_class.join(totals, "eid")
            .join(t["enemies"].select("eid", "name"), "eid")
            .select("eid", "name", "difficulty", "n_levels",
                    (F.col("n_levels") / F.col("_total")).alias("share")))


ENEMY_CLASS_MIX_SQL = """
WITH s AS (SELECT DISTINCT id, difficulty FROM stars),
l AS (SELECT DISTINCT ed.e_id AS eid, ed.star_id FROM enemy_details ed
      JOIN enemies e ON e.eid = ed.e_id JOIN s ON s.id = ed.star_id),
c AS (SELECT l.eid, s.difficulty, count(*) AS n_levels FROM l JOIN s ON s.id = l.star_id
      GROUP BY l.eid, s.difficulty)
SELECT c.eid, e.name, c.difficulty, c.n_levels,
       c.n_levels / sum(c.n_levels) OVER (PARTITION BY c.eid) AS share
FROM c JOIN enemies e ON e.eid = c.eid
"""

# ---------------------------------------------------------- grouped statistics

DIFFICULTY_STATS_VIEW = "difficulty_stats"


def class_stats(levels: DataFrame, exclude: list[str]) -> DataFrame:
    """Count, min / max / mean of coins and star bits, max / mean of hits and
    deaths per difficulty class; NULL classes and ``exclude`` are left out."""
    return (levels.filter(F.col("difficulty").isNotNull()
                          & ~F.col("difficulty").isin(exclude))
            .groupBy("difficulty")
            .agg(F.count(F.lit(1)).alias("num_stars"),
                 F.min("coins").alias("min_coins"), F.max("coins").alias("max_coins"),
                 F.avg("coins").alias("mean_coins"),
                 F.min("star_bits").alias("min_bits"), F.max("star_bits").alias("max_bits"),
                 F.avg("star_bits").alias("mean_starbits"),
                 F.max("hits").alias("max_damage_taken"), F.avg("hits").alias("mean_damage"),
                 F.max("deaths").alias("max_deaths"), F.avg("deaths").alias("mean_deaths")))


def difficulty_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of coins, star bits, hits and deaths per class without Insane,
    stored as the named view ``difficulty_stats``."""
    stars = read_table(spark, base_dir, "stars")
    class_stats(distinct_levels(stars), ["Insane"]).createOrReplaceTempView(
        DIFFICULTY_STATS_VIEW)
    return spark.table(DIFFICULTY_STATS_VIEW)


DIFFICULTY_STATS_SQL = """
SELECT difficulty, count(*) AS num_stars, min(coins) AS min_coins, max(coins) AS max_coins,
       avg(coins) AS mean_coins, min(star_bits) AS min_bits, max(star_bits) AS max_bits,
       avg(star_bits) AS mean_starbits, max(hits) AS max_damage_taken,
       avg(hits) AS mean_damage, max(deaths) AS max_deaths, avg(deaths) AS mean_deaths
FROM (SELECT DISTINCT * FROM stars) s WHERE difficulty <> 'Insane' GROUP BY difficulty
"""


def flag_means(levels: DataFrame) -> DataFrame:
    """Count and means of star bits, coins, hits and deaths per (prankster, boss)."""
    return (levels.groupBy("prankster", "boss")
            .agg(F.count(F.lit(1)).alias("num_stars"),
                 F.avg("star_bits").alias("avg_star_bits"), F.avg("coins").alias("avg_coins"),
                 F.avg("hits").alias("avg_hits"), F.avg("deaths").alias("avg_deaths")))


def flag_group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prankster and boss levels compared by count and mean measures."""
    return flag_means(distinct_levels(read_table(spark, base_dir, "stars")))


FLAG_GROUP_MEANS_SQL = """
SELECT prankster, boss, count(*) AS num_stars, avg(star_bits) AS avg_star_bits,
       avg(coins) AS avg_coins, avg(hits) AS avg_hits, avg(deaths) AS avg_deaths
FROM (SELECT DISTINCT * FROM stars) s GROUP BY prankster, boss
"""


def class_means_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag-group means as long (group, measure, value) rows for bar charts."""
    means = flag_group_means(spark, base_dir).withColumn(
        "grp", F.concat(F.col("prankster"), F.col("boss")))
    return long_means(means, ["grp"], {"star_bits": "avg_star_bits", "coins": "avg_coins",
                                       "hits": "avg_hits", "deaths": "avg_deaths"})


CLASS_MEANS_LONG_SQL = " UNION ALL ".join(
    f"SELECT prankster || boss AS grp, '{m}' AS measure, {c} AS value "
    f"FROM ({FLAG_GROUP_MEANS_SQL}) f"
    for m, c in [("star_bits", "avg_star_bits"), ("coins", "avg_coins"),
                 ("hits", "avg_hits"), ("deaths", "avg_deaths")]
)


def label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels labelled 1, 2 and 3 compared by totals and mean link counts."""
    t = read_tables(spark, base_dir, "stars", "enemy_details", "trap_details")
    levels = distinct_levels(t["stars"]).filter(
        F.col("star_label").try_cast("double").isin(1.0, 2.0, 3.0))
    with_counts = attach_counts(levels, "id", [
        (t["enemy_details"], "star_id", "_enemies"),
        (t["trap_details"], "star_id", "_traps"),
    ])
    return (with_counts.groupBy("star_label")
            .agg(F.count(F.lit(1)).alias("num_stars"),
                 F.sum("hits").alias("total_hits"), F.sum("deaths").alias("total_deaths"),
                 F.avg("_enemies").alias("avg_enemies_seen"),
                 F.avg("_traps").alias("avg_traps_seen"),
                 F.sum("lives_found").alias("total_lives"),
                 F.avg("major_sections").alias("avg_sections")))


LABEL_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM stars WHERE TRY_CAST(star_label AS DOUBLE) IN (1, 2, 3)),
e AS (SELECT star_id, count(*) AS n FROM enemy_details GROUP BY star_id),
t AS (SELECT star_id, count(*) AS n FROM trap_details GROUP BY star_id)
SELECT s.star_label, count(*) AS num_stars, sum(s.hits) AS total_hits,
       sum(s.deaths) AS total_deaths, avg(e.n) AS avg_enemies_seen, avg(t.n) AS avg_traps_seen,
       sum(s.lives_found) AS total_lives, avg(s.major_sections) AS avg_sections
FROM s LEFT JOIN e ON e.star_id = s.id LEFT JOIN t ON t.star_id = s.id
GROUP BY s.star_label
"""


def rounded_class_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class: floor of mean coins and star bits, ceiling of mean sections,
    lives, deaths and hits."""
    stats = load_basic_stats(spark, base_dir)
    return (stats.groupBy("difficulty")
            .agg(F.floor(F.avg("coins")).alias("avg_coins"),
                 F.floor(F.avg("star_bits")).alias("avg_bits"),
                 F.ceil(F.avg("major_sections")).alias("avg_sections"),
                 F.ceil(F.avg("lives_found")).alias("avg_lives"),
                 F.ceil(F.avg("deaths")).alias("avg_deaths"),
                 F.ceil(F.avg("avg_hits")).alias("avg_hits")))


ROUNDED_CLASS_MEANS_SQL = f"""
SELECT difficulty, CAST(floor(avg(coins)) AS BIGINT) AS avg_coins,
       CAST(floor(avg(star_bits)) AS BIGINT) AS avg_bits,
       CAST(ceil(avg(major_sections)) AS BIGINT) AS avg_sections,
       CAST(ceil(avg(lives_found)) AS BIGINT) AS avg_lives,
       CAST(ceil(avg(deaths)) AS BIGINT) AS avg_deaths,
       CAST(ceil(avg(avg_hits)) AS BIGINT) AS avg_hits
FROM ({BASIC_STATS_SQL}) b GROUP BY difficulty
"""


def unranked_enemies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary enemies still lacking a danger score."""
    enemies = read_table(spark, base_dir, "enemies")
    return enemies.filter((F.col("is_boss") == "N") & F.col("e_rank").isNull())


UNRANKED_ENEMIES_SQL = "SELECT * FROM enemies WHERE is_boss = 'N' AND e_rank IS NULL"

