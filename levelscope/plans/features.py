"""Per-level difficulty features and the model table.

The job merges replay records, averages the two hit counts, codes the boss
and prankster flags, and scores each level by the danger of its enemies,
bosses and traps and the usefulness of its power-ups.  Every score is an
aggregate of a bridge joined to a small dimension, grouped by level, so the
work is a handful of partial aggregates and key-partitioned joins.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.functions.columns import floor_div, hits_mean, round_half_up_ratio
from levelscope.plans.common import distinct_levels
from levelscope.session import fresh_work_dir
from levelscope.sources.catalog import read_tables

STAR_COLUMNS = [
    "id", "galaxy_name", "star_label", "prankster", "deaths", "star_bits", "coins", "hits",
    "hits2", "boss", "new_enemies", "comet_medal", "completion_timestamp", "major_sections",
    "lives_found", "difficulty",
]

MODEL_TABLES = ["stars", "bosses", "enemies", "enemy_details", "traps", "trap_details",
                "powerups", "powerup_details"]

# ------------------------------------------------------------ replay merging


def merge_replays(stars: DataFrame, averaged: tuple[str, ...] = ("star_bits", "coins"),
                  suffix: str = "II") -> DataFrame:
    """Collapse replay records into the original record of a level.

    Rows group by galaxy, prankster flag and label with one trailing
    ``suffix`` removed.  A group holding a replay and a non-replay becomes its
    non-replay row with the smallest id, with ``averaged`` columns replaced by
    the group mean of their non-NULL values, rounded half up.  Other rows pass
    unchanged.
    """
    levels = distinct_levels(stars)
    keyed = levels.withColumns({
        "_base": F.regexp_replace("star_label", f"{suffix}$", ""),
        "_replay": F.col("star_label").endswith(suffix),
    })
    gkeys = ["galaxy_name", "prankster", "_base"]
    sums = []
    for c in averaged:
        sums += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    groups = (keyed.groupBy(*gkeys)
              .agg(F.max(F.col("_replay").cast("int")).alias("_has_replay"),
                   F.min(F.when(~F.col("_replay"), F.col("id"))).alias("_keeper"), *sums)
              .filter((F.col("_has_replay") == 1) & F.col("_keeper").isNotNull())
              .drop("_has_replay"))
    joined = keyed.join(groups, gkeys, "left")
    merged = F.col("_keeper").isNotNull()
    out = joined.filter(~merged | (F.col("id") == F.col("_keeper")))
    out = out.withColumns({
        c: F.when(merged, round_half_up_ratio(F.col(f"_s_{c}"), F.col(f"_n_{c}")).cast(
            levels.schema[c].dataType)).otherwise(F.col(c))
        for c in averaged
    })
    return out.select(*levels.columns)


def merge_duplicate_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay records collapsed into the original record of each level."""
    return merge_replays(read_tables(spark, base_dir, "stars")["stars"]).select(*STAR_COLUMNS)


MERGE_DUPLICATE_LEVELS_SQL = """
WITH k AS (SELECT *, regexp_replace(star_label, 'II$', '') AS base,
                  suffix(star_label, 'II') AS replay
           FROM (SELECT DISTINCT * FROM stars) s),
g AS (SELECT galaxy_name, prankster, base, min(CASE WHEN NOT replay THEN id END) AS keeper,
             sum(star_bits) AS sb, count(star_bits) AS nb, sum(coins) AS sc, count(coins) AS nc
      FROM k GROUP BY galaxy_name, prankster, base
      HAVING bool_or(replay) AND bool_or(NOT replay))
SELECT k.id, k.galaxy_name, k.star_label, k.prankster, k.deaths,
       CASE WHEN g.keeper IS NULL THEN k.star_bits WHEN g.nb > 0
            THEN CAST(floor((2 * g.sb + g.nb) / (2 * g.nb)) AS INTEGER) END AS star_bits,
       CASE WHEN g.keeper IS NULL THEN k.coins WHEN g.nc > 0
            THEN CAST(floor((2 * g.sc + g.nc) / (2 * g.nc)) AS INTEGER) END AS coins,
       k.hits, k.hits2, k.boss, k.new_enemies, k.comet_medal, k.completion_timestamp,
       k.major_sections, k.lives_found, k.difficulty
FROM k LEFT JOIN g ON g.galaxy_name = k.galaxy_name AND g.prankster = k.prankster
                  AND g.base = k.base
WHERE g.keeper IS NULL OR k.id = g.keeper
"""

# -------------------------------------------------------------- score features


def enemy_scores(levels: DataFrame, bosses: DataFrame, enemies: DataFrame,
                 enemy_details: DataFrame, boss_weight: float = 0.5,
                 default: float = 100.0) -> DataFrame:
    """(id, enemy_count, enemy_rank) per level id of ``levels``.

    n counts the level's links to existing enemies, m is their mean non-NULL
    score.  Each boss row of the level gives
    ``r = round((m * n + boss_weight * b_rank) / (n + 1))``, falling back to
    ``round(m)``; a level without boss rows gives ``round(m)``.  The feature
    is the mean of the non-NULL r, else ``default``.  Rounding is exact, halves
    up: with s the score sum and c the score count, ``m * n`` is ``s * n / c``.
    """
    if boss_weight * 2 != int(boss_weight * 2):
        raise ValueError("boss_weight must be a multiple of 0.5 for exact rounding")
    # the inner join keeps only links to existing enemies (keys are unique)
    scored = enemy_details.join(enemies.select(F.col("eid").alias("e_id"), "e_rank"), "e_id")
    per_level = scored.groupBy(F.col("star_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("e_rank").alias("_s"),
        F.count("e_rank").alias("_c"))
    ids = levels.select("id")
    base = ids.join(per_level, "id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    boss_rows = bosses.select(F.col("star_id").alias("id"), "b_rank")
    joined = base.join(boss_rows, "id", "left")
    n, s, c, b = (F.col("_n").cast("long"), F.col("_s").cast("long"),
                  F.col("_c").cast("long"), F.col("b_rank").cast("long"))
    w2 = int(boss_weight * 2)
    num = 2 * s * n + w2 * b * c          # 2 * c * (m * n + w * b)
    den = 2 * c * (n + 1)                  # 2 * c * (n + 1)
    with_boss = F.when(c > 0, floor_div(2 * num + den, 2 * den))
    r = F.coalesce(with_boss, round_half_up_ratio(s, c))
    return (joined.groupBy("id")
            .agg(F.first("_n").alias("enemy_count"), F.avg(r).alias("_r"))
            .select("id", F.col("enemy_count").cast("long"),
                    F.coalesce(F.col("_r"), F.lit(float(default))).alias("enemy_rank")))


def item_score(levels: DataFrame, bridge: DataFrame, item: str, dim: DataFrame, dim_key: str,
               score: str, out: str, default: float) -> DataFrame:
    """(id, out): rounded mean score of the level's links to existing items
    with a score, halves up; ``default`` when there is none."""
    scored = bridge.join(dim.select(F.col(dim_key).alias(item), score), item)
    per_level = scored.groupBy(F.col("star_id").alias("id")).agg(
        F.sum(score).alias("_s"), F.count(score).alias("_c"))
    return (levels.select("id").join(per_level, "id", "left")
            .select("id", F.coalesce(round_half_up_ratio(F.col("_s"), F.col("_c")).cast("double"),
                                     F.lit(float(default))).alias(out)))


def enemy_rank_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each level scored by the mean danger of its enemies, blended with each boss."""
    t = read_tables(spark, base_dir, "stars", "bosses", "enemies", "enemy_details")
    levels = distinct_levels(t["stars"].select("id"))
    return enemy_scores(levels, t["bosses"], t["enemies"], t["enemy_details"])


ENEMY_RANK_FEATURE_SQL = """
WITH s AS (SELECT DISTINCT id FROM stars),
l AS (SELECT ed.star_id AS id, count(*) AS n, sum(e.e_rank) AS sm, count(e.e_rank) AS c
      FROM enemy_details ed JOIN enemies e ON e.eid = ed.e_id GROUP BY ed.star_id),
b AS (SELECT s.id, coalesce(l.n, 0) AS n, l.sm, l.c, bo.b_rank
      FROM s LEFT JOIN l ON l.id = s.id LEFT JOIN bosses bo ON bo.star_id = s.id),
r AS (SELECT id, n,
        coalesce(CASE WHEN c > 0 AND b_rank IS NOT NULL THEN
                   floor((2 * (2 * sm * n + b_rank * c) + 2 * c * (n + 1))
                         / (2 * (2 * c * (n + 1)))) END,
                 CASE WHEN c > 0 THEN floor((2 * sm + c) / (2 * c)) END) AS r
      FROM b)
SELECT id, CAST(max(n) AS BIGINT) AS enemy_count, coalesce(avg(r), 100.0) AS enemy_rank
FROM r GROUP BY id
"""


def item_rank_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each level scored by the rounded mean score of its traps and power-ups."""
    t = read_tables(spark, base_dir, "stars", "traps", "trap_details", "powerups",
                    "powerup_details")
    levels = distinct_levels(t["stars"].select("id"))
    traps = item_score(levels, t["trap_details"], "trap_id", t["traps"], "trap_id", "t_rank",
                       "trap_rank", 50.0)
    powers = item_score(levels, t["powerup_details"], "p_id", t["powerups"], "power_id",
                        "p_rank", "power_rank", 20.0)
    return traps.join(powers, "id")


ITEM_RANK_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT id FROM stars),
t AS (SELECT td.star_id AS id, sum(t.t_rank) AS sm, count(t.t_rank) AS c
      FROM trap_details td JOIN traps t ON t.trap_id = td.trap_id GROUP BY td.star_id),
p AS (SELECT pd.star_id AS id, sum(p.p_rank) AS sm, count(p.p_rank) AS c
      FROM powerup_details pd JOIN powerups p ON p.power_id = pd.p_id GROUP BY pd.star_id)
SELECT s.id,
       coalesce(CASE WHEN t.c > 0 THEN floor((2 * t.sm + t.c) / (2 * t.c)) END, 50.0)
         AS trap_rank,
       coalesce(CASE WHEN p.c > 0 THEN floor((2 * p.sm + p.c) / (2 * p.c)) END, 20.0)
         AS power_rank
FROM s LEFT JOIN t ON t.id = s.id LEFT JOIN p ON p.id = s.id
"""

# ---------------------------------------------------------------- model table

MODEL_COLUMNS = [
    ("id", "bigint"), ("galaxy_name", "string"), ("star_label", "string"),
    ("prankster", "string"), ("deaths", "bigint"), ("star_bits", "bigint"),
    ("coins", "bigint"), ("boss", "string"), ("new_enemies", "string"),
    ("comet_medal", "string"), ("completion_timestamp", "string"),
    ("major_sections", "bigint"), ("lives_found", "bigint"), ("difficulty", "string"),
    ("avg_hits", "float"), ("bossIndex", "bigint"), ("prankIndex", "bigint"),
    ("enemy_rank", "double"), ("trap_rank", "double"), ("power_rank", "double"),
]

# The twelve numeric model columns audited for completeness.
AUDITED_COLUMNS = ["id", "star_bits", "coins", "avg_hits", "deaths", "major_sections",
                   "lives_found", "bossIndex", "prankIndex", "enemy_rank", "trap_rank",
                   "power_rank"]


def index_flags(levels: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Code each flag value 0, 1, ... by descending frequency, ties
    alphabetical (an MLlib ``StringIndexer`` fitted on ``levels``)."""
    indexer = StringIndexer(inputCols=list(flags), outputCols=list(flags.values()),
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    return indexer.fit(levels)


def build_model(tables: dict[str, DataFrame],
                adjustments: dict[int, float] | None = None) -> DataFrame:
    """The per-level model table, in the job's order: mean hits, flag
    indexes, replay merge, enemy score, trap and power-up scores, mapping.

    ``adjustments`` optionally adds a constant to ``avg_hits`` of given ids.
    """
    levels = distinct_levels(tables["stars"])
    indexer = index_flags(levels, {"boss": "bossIndex", "prankster": "prankIndex"})
    merged = merge_replays(tables["stars"])  # de-duplicates the same way (shared exchange)
    avg_hits = hits_mean()
    for level_id, delta in (adjustments or {}).items():
        avg_hits = F.when(F.col("id") == level_id, avg_hits + F.lit(delta)).otherwise(avg_hits)
    merged = indexer.transform(merged.withColumn("avg_hits", avg_hits))
    ids = merged.select("id")
    enemy = enemy_scores(ids, tables["bosses"], tables["enemies"], tables["enemy_details"])
    traps = item_score(ids, tables["trap_details"], "trap_id", tables["traps"], "trap_id",
                       "t_rank", "trap_rank", 50.0)
    powers = item_score(ids, tables["powerup_details"], "p_id", tables["powerups"],
                        "power_id", "p_rank", "power_rank", 20.0)
    out = (merged.join(enemy.drop("enemy_count"), "id").join(traps, "id")
           .join(powers, "id"))
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in MODEL_COLUMNS])


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table's rows, computed from the catalog."""
    return build_model(read_tables(spark, base_dir, *MODEL_TABLES))


def stored_model(spark: SparkSession, model: DataFrame, out_dir: str) -> DataFrame:
    """Store the model table as Parquet below ``out_dir`` and read it back, so
    that later steps scan only the columns they need."""
    target = os.path.join(out_dir, "model_table")
    model.write.parquet(target)
    return spark.read.schema(model.schema).parquet(target)


def write_model(spark: SparkSession, model: DataFrame, out_dir: str) -> DataFrame:
    """Write the model table below ``out_dir`` and return the stored rows:
    ``model_table`` as Parquet, ``model`` as CSV files with a header, and
    ``report`` with the number of total and complete rows."""
    stored = stored_model(spark, model, out_dir)
    (stored.write.option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("escape", '"').csv(os.path.join(out_dir, "model")))
    completeness(stored).write.json(os.path.join(out_dir, "report"))
    return stored


def build_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-level difficulty model table, written to a new work folder as
    ``write_model`` does."""
    return write_model(spark, model_rows(spark, base_dir), fresh_work_dir(spark, "model"))


def completeness(model: DataFrame, cols: list[str] = AUDITED_COLUMNS) -> DataFrame:
    """Total rows against rows with no NULL among ``cols``, in one pass."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return model.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(complete).alias("complete_rows"))


def run_model_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, int]:
    """Build the model table from the catalog, write it below ``out_dir``, and
    report total and complete rows and the folder of the CSV files."""
    write_model(spark, model_rows(spark, base_dir), out_dir)
    report = spark.read.json(os.path.join(out_dir, "report")).first()
    return {"total_rows": report["total_rows"], "complete_rows": report["complete_rows"],
            "path": os.path.join(out_dir, "model")}


def model_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the model table: total rows and rows free of missing values."""
    return completeness(model_rows(spark, base_dir))


def enemy_rank_by_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean enemy score feature per difficulty class."""
    return (model_rows(spark, base_dir).groupBy("difficulty")
            .agg(F.avg("enemy_rank").alias("avg_enemy_rank")))


# The model table in SQL: flag codes over distinct levels, replay merge, features.
BUILD_MODEL_TABLE_SQL = f"""
WITH lv AS (SELECT DISTINCT * FROM stars),
bi AS (SELECT boss AS v, row_number() OVER (ORDER BY count(*) DESC, boss) - 1 AS ix
       FROM lv GROUP BY boss),
pi AS (SELECT prankster AS v, row_number() OVER (ORDER BY count(*) DESC, prankster) - 1 AS ix
       FROM lv GROUP BY prankster),
m AS ({MERGE_DUPLICATE_LEVELS_SQL}),
e AS ({ENEMY_RANK_FEATURE_SQL}),
i AS ({ITEM_RANK_FEATURES_SQL})
SELECT m.id, m.galaxy_name, m.star_label, m.prankster, CAST(m.deaths AS BIGINT) AS deaths,
       CAST(m.star_bits AS BIGINT) AS star_bits, CAST(m.coins AS BIGINT) AS coins, m.boss,
       m.new_enemies, m.comet_medal,
       strftime(m.completion_timestamp, '%Y-%m-%d %H:%M:%S') ||
         CASE WHEN epoch_us(m.completion_timestamp) % 1000000 = 0 THEN ''
              ELSE '.' || rtrim(lpad(CAST(epoch_us(m.completion_timestamp) % 1000000 AS VARCHAR),
                                     6, '0'), '0') END AS completion_timestamp,
       CAST(m.major_sections AS BIGINT) AS major_sections,
       CAST(m.lives_found AS BIGINT) AS lives_found, m.difficulty,
       CAST((m.hits + m.hits2) / 2 AS FLOAT) AS avg_hits,
       bi.ix AS bossIndex, pi.ix AS prankIndex, e.enemy_rank, i.trap_rank, i.power_rank
FROM m JOIN bi ON bi.v = m.boss JOIN pi ON pi.v = m.prankster
JOIN e ON e.id = m.id JOIN i ON i.id = m.id
"""

MODEL_COMPLETENESS_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {' AND '.join(c + ' IS NOT NULL' for c in AUDITED_COLUMNS)})
         AS complete_rows
FROM ({BUILD_MODEL_TABLE_SQL}) x
"""

ENEMY_RANK_BY_DIFFICULTY_SQL = f"""
SELECT difficulty, avg(enemy_rank) AS avg_enemy_rank FROM ({BUILD_MODEL_TABLE_SQL}) x
GROUP BY difficulty
"""
