"""What makes a level hard: danger scores taken from the difficulty of the
levels, rank correlations of each measure with difficulty, and predictions for
levels that are only in the sheet yet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelscope.functions.columns import (
    DIFFICULTY_ORDER,
    difficulty_position,
    hits_mean,
    round_half_up_ratio,
)
from levelscope.operators.knn import knn_classify
from levelscope.operators.ranking import desc, rank_rows
from levelscope.plans.classify import FEATURES, LABEL, NEIGHBOURS, scale_weights, select_features
from levelscope.plans.common import distinct_levels, level_difficulty
from levelscope.plans.features import (
    BUILD_MODEL_TABLE_SQL,
    MODEL_TABLES,
    build_model,
    index_flags,
    model_rows,
    stored_model,
)
from levelscope.plans.sheet import distinct_sheet, sheet_tokens
from levelscope.session import checkpointed, fresh_work_dir
from levelscope.sources.catalog import ITEM_KINDS, read_tables

# -------------------------------------------------------------- danger scores


# The item kinds scored by difficulty, and what one item of the kind is called.
SCORED_KINDS = {"enemies": "enemy", "traps": "trap"}


def danger_scores(items: DataFrame, kind: str, levels: DataFrame, links: DataFrame) -> DataFrame:
    """(item_kind, item_id, name, n_levels, mean_difficulty, score) per row of
    ``items``, a dimension of ``kind``.

    ``levels`` holds (id, place), the place of each level's difficulty class.
    The mean place over an item's levels ranks the items, 1 being the most
    dangerous; items without levels have no score.
    """
    spec = ITEM_KINDS[kind]
    held = (links.select(F.col(spec["item"]).alias("item_id"), F.col("star_id").alias("id"))
            .distinct().join(levels, "id").groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_levels"),
                 (F.sum("place") / F.count(F.lit(1))).alias("mean_difficulty")))
    named = items.select(F.col(spec["key"]).alias("item_id"), "name")
    ranked = rank_rows(held.join(named.select("item_id"), "item_id", "left_semi"),
                       [desc("mean_difficulty")], "score", rank_type="long")
    return named.join(ranked, "item_id", "left").select(
        F.lit(SCORED_KINDS[kind]).alias("item_kind"), "item_id", "name",
        F.coalesce("n_levels", F.lit(0)).alias("n_levels"), "mean_difficulty", "score")


def derive_danger_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary enemies and traps scored by the difficulty of their levels.
    Both dimensions are written to a new work folder with the score added."""
    t = read_tables(spark, base_dir, "stars", "enemies", "enemy_details", "traps", "trap_details")
    levels = level_difficulty(t["stars"]).select("id", difficulty_position(LABEL).alias("place")) \
        .where("place IS NOT NULL")
    enemies = danger_scores(t["enemies"].where("is_boss = 'N'"), "enemies", levels,
                            t["enemy_details"])
    scores = checkpointed(enemies.unionByName(
        danger_scores(t["traps"], "traps", levels, t["trap_details"])))
    work = fresh_work_dir(spark, "danger-scores")
    for kind, label in SCORED_KINDS.items():
        key = ITEM_KINDS[kind]["key"]
        scored = scores.where(F.col("item_kind") == label).select(
            F.col("item_id").alias(key), "score")
        t[kind].join(scored, key, "left").write.parquet(os.path.join(work, kind))
    return scores


_PLACE_SQL = "CASE difficulty " + " ".join(
    f"WHEN '{c}' THEN {i}" for i, c in enumerate(DIFFICULTY_ORDER, 1)) + " END"

DERIVE_DANGER_SCORES_SQL = f"""
WITH l AS (SELECT DISTINCT id, {_PLACE_SQL} AS place FROM stars),
i AS (SELECT 'enemy' AS item_kind, eid AS item_id, name FROM enemies WHERE is_boss = 'N'
      UNION ALL SELECT 'trap', trap_id, name FROM traps),
k AS (SELECT DISTINCT 'enemy' AS item_kind, e_id AS item_id, star_id FROM enemy_details
      UNION ALL SELECT DISTINCT 'trap', trap_id, star_id FROM trap_details),
m AS (SELECT item_kind, item_id, count(*) AS n_levels, sum(place) / count(*) AS mean_difficulty
      FROM k JOIN l ON l.id = k.star_id WHERE place IS NOT NULL GROUP BY item_kind, item_id)
SELECT item_kind, item_id, name, coalesce(n_levels, 0) AS n_levels, mean_difficulty,
       CASE WHEN mean_difficulty IS NOT NULL THEN
         rank() OVER (PARTITION BY item_kind ORDER BY mean_difficulty DESC NULLS LAST) END AS score
FROM i LEFT JOIN m USING (item_kind, item_id)
"""

# --------------------------------------------------------- rank correlations

FACTORS = ["deaths", "star_bits", "coins", "major_sections", "lives_found", "avg_hits", "boss",
           "prankster", "enemy_rank", "trap_rank", "power_rank"]


def _mean_rank(value: str, cells: str) -> F.Column:
    """Rank of ``value`` in its factor, equal values sharing the mean of their
    ranks, where ``cells`` counts the rows of each value."""
    ahead = F.sum(cells).over(Window.partitionBy("factor").orderBy(value).rangeBetween(
        Window.unboundedPreceding, 0))
    tied = F.sum(cells).over(Window.partitionBy("factor", value))
    return ahead - (tied - 1) / F.lit(2.0)


def rank_correlations(rows: DataFrame, factors: list[str], target: str) -> DataFrame:
    """(factor, n, correlation): Spearman's coefficient of each factor with
    ``target`` over the rows that have both.

    Rows are first counted per value pair, so the ranking windows see the
    distinct values of a measure, not its rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"),
                                         F.col(f).cast("double").alias("x")) for f in factors]))
    cells = (rows.select(pairs.alias("_p"), F.col(target).alias("y")).select("_p.*", "y")
             .where("x IS NOT NULL AND y IS NOT NULL")
             .groupBy("factor", "x", "y").agg(F.count(F.lit(1)).alias("c")))
    middle = (F.sum("c").over(Window.partitionBy("factor")) + 1) / F.lit(2.0)
    ranked = cells.select("factor", "c", (_mean_rank("x", "c") - middle).alias("rx"),
                          (_mean_rank("y", "c") - middle).alias("ry"))
    sums = ranked.groupBy("factor").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("rx") * F.col("ry")).alias("xy"),
        F.sum(F.col("c") * F.col("rx") * F.col("rx")).alias("xx"),
        F.sum(F.col("c") * F.col("ry") * F.col("ry")).alias("yy"))
    r = F.col("xy") / (F.sqrt("xx") * F.sqrt("yy"))
    named = rows.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    # a constant side has no spread, which also covers a single row
    return named.join(sums, "factor", "left").select(
        "factor", F.coalesce("n", F.lit(0)).alias("n"),
        F.when((F.col("xx") > 0) & (F.col("yy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def difficulty_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each measure of a level goes with its difficulty."""
    def flag(c: str) -> F.Column:
        return F.when(F.col(c) == "Y", 1).when(F.col(c) == "N", 0)
    rows = model_rows(spark, base_dir).withColumns({
        "boss": flag("boss"), "prankster": flag("prankster"),
        "place": difficulty_position(LABEL)})
    return rank_correlations(rows, FACTORS, "place")


def _factor_sql(factor: str) -> str:
    x = (f"CASE {factor} WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END" if factor in ("boss", "prankster")
         else factor)
    return f"SELECT '{factor}' AS factor, CAST({x} AS DOUBLE) AS x, {_PLACE_SQL} AS y FROM m"


DIFFICULTY_FACTORS_SQL = f"""
WITH m AS ({BUILD_MODEL_TABLE_SQL}),
v AS ({' UNION ALL '.join(_factor_sql(f) for f in FACTORS)}),
r AS (SELECT factor,
        rank() OVER (PARTITION BY factor ORDER BY x)
          + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS rx,
        rank() OVER (PARTITION BY factor ORDER BY y)
          + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS ry
      FROM v WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT factor, count(*) AS n,
             CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS correlation
      FROM r GROUP BY factor)
SELECT f.factor, coalesce(s.n, 0) AS n, s.correlation
FROM (SELECT DISTINCT factor FROM v) f LEFT JOIN s ON s.factor = f.factor
"""

# ------------------------------------------------------------ new levels

# Lists of the sheet that give a feature: its name, and the value without scored items.
SCORED_LISTS = {"enemies": ("enemy_rank", 100), "traps": ("trap_rank", 50),
                "powerups": ("power_rank", 20)}


def sheet_features(tables: dict[str, DataFrame]) -> DataFrame:
    """(id, seven features, difficulty) per level of the sheet, coded and scored
    by the catalog's tables.

    A listed name takes the score of the catalog item with the smallest key of
    that name; names the catalog lacks have no score."""
    sheet = distinct_sheet(tables["level_sheet"])
    flags = {"boss": "boss_cat", "prankster": "pk"}
    coded = index_flags(distinct_levels(tables["stars"]), {f: f"_{f}" for f in flags})
    codes = {}
    for (flag, column), values in zip(flags.items(), coded.labelsArray):
        code = F.lit(None).cast("double")
        for i, value in enumerate(values):
            code = F.when(F.col(column) == value, F.lit(float(i))).otherwise(code)
        codes[flag] = code
    rows = sheet.select("id", F.col("deaths").cast("double").alias("deaths"),
                        hits_mean().alias("avg_hits"), codes["boss"].alias("bossIndex"),
                        codes["prankster"].alias("prankIndex"), LABEL)
    tokens = sheet_tokens(tables["level_sheet"], list(SCORED_LISTS))
    for list_name, (feature, default) in SCORED_LISTS.items():
        spec = ITEM_KINDS[list_name]
        known = tables[list_name].groupBy(F.col("name").alias("token")).agg(
            F.min_by(spec["score"], spec["key"]).alias("s"))
        means = (tokens.where(F.col("list_name") == list_name).join(known, "token")
                 .groupBy("id").agg(round_half_up_ratio(F.sum("s"), F.count("s")).alias("_mean")))
        rows = rows.join(means, "id", "left").withColumn(
            feature, F.coalesce("_mean", F.lit(default)).cast("double")).drop("_mean")
    return rows.select("id", *FEATURES, LABEL)


def score_new_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sheet's levels with their features and the difficulty that the 8
    nearest levels of the catalog's stored model table predict.  A level with a
    missing feature has no prediction."""
    tables = read_tables(spark, base_dir, "level_sheet", *MODEL_TABLES)
    work = fresh_work_dir(spark, "new-levels")
    train = select_features(stored_model(spark, build_model(tables), work))
    levels = checkpointed(sheet_features(tables))
    complete = levels.dropna(subset=FEATURES)
    if train.isEmpty():
        return levels.withColumn("prediction", F.lit(None).cast("string"))
    predicted = knn_classify(train, complete, FEATURES, k=NEIGHBOURS, weights=scale_weights(train))
    return levels.join(predicted.select("id", "prediction"), "id", "left")
