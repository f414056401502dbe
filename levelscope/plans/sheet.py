"""Normalising the wide level sheet into level, boss, dimension and bridge
tables.

The sheet packs item lists into comma-separated text.  Set-based Spark steps
replace row-at-a-time lookups: lists explode into (level, list, position,
token) rows, tokens resolve against the dimensions with joins, unknown names
get consecutive keys from a distributed global numbering, and every written
table is validated before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.functions.columns import list_tokens
from levelscope.operators.ranking import asc, number_rows
from levelscope.plans.common import distinct_levels
from levelscope.plans.features import build_model, write_model
from levelscope.plans.maintenance import FOREIGN_KEYS
from levelscope.session import checkpointed, fresh_work_dir
from levelscope.sources.catalog import (
    ITEM_KINDS,
    KEYS,
    SCHEMAS,
    read_table,
    read_tables,
    table_path,
)

LIST_COLUMNS = ["enemies", "new_enemies", "traps", "powerups", "techniques"]
# Lists that link levels to items (new_enemies only records first sightings).
LINK_LISTS = ["enemies", "traps", "powerups", "techniques"]
# Longest boss name kept; longer names are several bosses joined by ' and '.
MAX_BOSS_NAME = 20
FIRST_TRAP_KEY = 4000
FIRST_ENEMY_KEY = 3000
FIRST_BOSS_KEY = 2000


def distinct_sheet(sheet: DataFrame) -> DataFrame:
    """One row per sheet id; repeated rows are exact copies."""
    return sheet.dropDuplicates(["id"])


def sheet_tokens(sheet: DataFrame, lists: list[str] = LIST_COLUMNS) -> DataFrame:
    """(id, list_name, pos, token) for every kept token of the list cells.

    A NULL or 'None' cell gives nothing; pieces are trimmed and empty pieces
    dropped; ``pos`` is 1-based among the kept tokens of the cell.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("list_name"), F.col(c).alias("cell"))
                      for c in lists])
    stacked = distinct_sheet(sheet.select("id", *lists)).select(
        "id", F.explode(cells).alias("_c")).select("id", "_c.list_name", "_c.cell")
    return (stacked.select("id", "list_name", F.posexplode(list_tokens("cell")))
            .select("id", "list_name", (F.col("pos") + 1).cast("int").alias("pos"),
                    F.col("col").alias("token")))


def sheet_list_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sheet's item lists split into one row per level, list and token."""
    return sheet_tokens(read_table(spark, base_dir, "level_sheet"))


_TRIM_SQL = r"regexp_replace(x, '^\s+|\s+$', '', 'g')"


def _tokens_sql(lists: list[str]) -> str:
    cells = " UNION ALL ".join(
        f"SELECT id, '{c}' AS list_name, {c} AS cell FROM s" for c in lists)
    return f"""
WITH s AS (SELECT DISTINCT * FROM level_sheet),
c AS ({cells}),
l AS (SELECT id, list_name,
             list_filter(list_transform(string_split(cell, ','), lambda x: {_TRIM_SQL}),
                         lambda x: x <> '') AS toks
      FROM c WHERE cell IS NOT NULL AND cell <> 'None')
SELECT id, list_name, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM l
"""


SHEET_LIST_TOKENS_SQL = _tokens_sql(LIST_COLUMNS)


def first_appearance_keys(tokens: DataFrame, start: int | Column, out: str) -> DataFrame:
    """Distinct tokens keyed consecutively from ``start`` in order of first
    appearance by (id, pos)."""
    first = tokens.groupBy("token").agg(F.min(F.struct("id", "pos")).alias("_f"))
    first = first.select("token", F.col("_f.id").alias("_fid"), F.col("_f.pos").alias("_fpos"))
    return number_rows(first, [asc("_fid"), asc("_fpos")], out, start)


def sheet_trap_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trap dimension built from the sheet alone, keyed from 4000 in order of
    first appearance."""
    tokens = sheet_tokens(read_table(spark, base_dir, "level_sheet"), ["traps"])
    return first_appearance_keys(tokens, FIRST_TRAP_KEY, "trap_id").select(
        "trap_id", F.col("token").alias("name"))


SHEET_TRAP_DIMENSION_SQL = f"""
WITH t AS ({_tokens_sql(['traps'])}),
f AS (SELECT token, id, pos FROM t
      QUALIFY row_number() OVER (PARTITION BY token ORDER BY id, pos) = 1)
SELECT {FIRST_TRAP_KEY} - 1 + row_number() OVER (ORDER BY id, pos) AS trap_id, token AS name
FROM f
"""


def seed_enemies_from_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """One enemy row per first-seen enemy token, keyed from 3000 by (id, pos),
    with no duplicate check."""
    tokens = sheet_tokens(read_table(spark, base_dir, "level_sheet"), ["new_enemies"])
    return number_rows(tokens, [asc("id"), asc("pos")], "eid", FIRST_ENEMY_KEY).select(
        "eid", F.col("token").alias("name"))


SEED_ENEMIES_FROM_SHEET_SQL = f"""
SELECT {FIRST_ENEMY_KEY} - 1 + row_number() OVER (ORDER BY id, pos) AS eid, token AS name
FROM ({_tokens_sql(['new_enemies'])}) t
"""


def boss_rows(sheet: DataFrame, start: int | Column = FIRST_BOSS_KEY,
              max_len: int = MAX_BOSS_NAME) -> DataFrame:
    """(boss_id, star_id, name, status) per boss-flagged sheet level; names
    longer than ``max_len`` are rejected with a NULL key, kept rows are keyed
    consecutively from ``start`` by level id."""
    flagged = distinct_sheet(sheet.select("id", "boss_cat", "boss_name")).filter(
        F.col("boss_cat") == "Y").select(F.col("id").alias("star_id"),
                                        F.col("boss_name").alias("name"))
    ok = F.char_length("name") <= max_len
    kept = number_rows(flagged.filter(ok), [asc("star_id")], "boss_id", start) \
        .withColumn("status", F.lit("kept"))
    rejected = flagged.filter(~ok | F.col("name").isNull()).withColumn(
        "boss_id", F.lit(None).cast("long")).withColumn("status", F.lit("rejected"))
    return kept.unionByName(rejected).select("boss_id", "star_id", "name", "status")


def sheet_boss_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One boss child per boss-flagged sheet level; long, multi-boss names rejected."""
    return boss_rows(read_table(spark, base_dir, "level_sheet"))


SHEET_BOSS_ROWS_SQL = f"""
WITH b AS (SELECT DISTINCT id AS star_id, boss_name AS name FROM level_sheet
           WHERE boss_cat = 'Y')
SELECT CASE WHEN length(name) <= {MAX_BOSS_NAME} THEN
         {FIRST_BOSS_KEY} - 1 + row_number() OVER (
           PARTITION BY length(name) <= {MAX_BOSS_NAME} ORDER BY star_id) END AS boss_id,
       star_id, name,
       CASE WHEN length(name) <= {MAX_BOSS_NAME} THEN 'kept' ELSE 'rejected' END AS status
FROM b
"""

# ------------------------------------------------------------- item lookups


def dimension_names(dims: dict[str, DataFrame]) -> DataFrame:
    """(list_name, name, item_key) over the four item dimensions."""
    parts = []
    for list_name in LINK_LISTS:
        spec = ITEM_KINDS[list_name]
        parts.append(dims[spec["dim"]].select(F.lit(list_name).alias("list_name"), "name",
                                              F.col(spec["key"]).alias("item_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_items(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct (list_name, name) of tokens no dimension row names exactly."""
    return (tokens.select("list_name", F.col("token").alias("name"))
            .join(names.select("list_name", "name"), ["list_name", "name"], "left_anti")
            .distinct())


def unknown_sheet_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item names of the sheet's lists that their dimension does not hold."""
    t = read_tables(spark, base_dir, "level_sheet", "enemies", "traps", "powerups",
                    "techniques")
    return unknown_items(sheet_tokens(t["level_sheet"], LINK_LISTS), dimension_names(t))


_DIM_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{ln}' AS list_name, name, {ITEM_KINDS[ln]['key']} AS item_key "
    f"FROM {ITEM_KINDS[ln]['dim']}" for ln in LINK_LISTS)

UNKNOWN_SHEET_ITEMS_SQL = f"""
SELECT DISTINCT t.list_name, t.token AS name FROM ({_tokens_sql(LINK_LISTS)}) t
WHERE NOT EXISTS (SELECT 1 FROM ({_DIM_NAMES_SQL}) d
                  WHERE d.list_name = t.list_name AND d.name = t.token)
"""


def resolve_links(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """(id, list_name, pos, token, item_id, is_new) per token.

    A known name takes its smallest key.  Each distinct unknown name of a list
    gets one new key, consecutive from the list's largest key + 1 in order of
    first appearance by (id, pos).
    """
    known = names.groupBy("list_name", "name").agg(F.min("item_key").alias("item_key"))
    top = names.groupBy("list_name").agg(F.max("item_key").alias("_max"))
    resolved = tokens.join(known.withColumnRenamed("name", "token"), ["list_name", "token"],
                           "left")
    unknown = resolved.filter(F.col("item_key").isNull())
    first = unknown.groupBy("list_name", "token").agg(F.min(F.struct("id", "pos")).alias("_f"))
    order_of_list = F.array_position(F.array(*[F.lit(x) for x in LINK_LISTS]),
                                     F.col("list_name"))
    first = first.select("list_name", "token", order_of_list.alias("_li"),
                         F.col("_f.id").alias("_fid"), F.col("_f.pos").alias("_fpos"))
    numbered = number_rows(first, [asc("_li"), asc("_fid"), asc("_fpos")], "_g")
    # Per-list offsets: at most one row per list, a bounded table.
    per_list = numbered.groupBy("list_name").agg(F.min("_g").alias("_g0"))
    new_keys = (numbered.join(F.broadcast(per_list), "list_name")
                .join(F.broadcast(top), "list_name", "left")
                .select("list_name", "token",
                        (F.coalesce(F.col("_max"), F.lit(0)) + F.col("_g") - F.col("_g0") + 1)
                        .alias("_new_key")))
    out = resolved.join(new_keys, ["list_name", "token"], "left")
    return out.select("id", "list_name", "pos", "token",
                      F.coalesce("item_key", "_new_key").cast("long").alias("item_id"),
                      F.col("item_key").isNull().alias("is_new"))


def sheet_item_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every list token of the sheet resolved to an item key, new names keyed."""
    t = read_tables(spark, base_dir, "level_sheet", "enemies", "traps", "powerups",
                    "techniques")
    return resolve_links(sheet_tokens(t["level_sheet"], LINK_LISTS), dimension_names(t))


SHEET_ITEM_LINKS_SQL = f"""
WITH t AS ({_tokens_sql(LINK_LISTS)}),
d AS ({_DIM_NAMES_SQL}),
known AS (SELECT list_name, name, min(item_key) AS k FROM d GROUP BY list_name, name),
mx AS (SELECT list_name, max(item_key) AS mk FROM d GROUP BY list_name),
unk AS (SELECT t.list_name, t.token, t.id, t.pos FROM t
        LEFT JOIN known ON known.list_name = t.list_name AND known.name = t.token
        WHERE known.k IS NULL),
f AS (SELECT list_name, token, id, pos FROM unk
      QUALIFY row_number() OVER (PARTITION BY list_name, token ORDER BY id, pos) = 1),
nk AS (SELECT f.list_name, f.token,
              coalesce(mx.mk, 0) + row_number() OVER (PARTITION BY f.list_name
                                                      ORDER BY f.id, f.pos) AS k
       FROM f LEFT JOIN mx ON mx.list_name = f.list_name)
SELECT t.id, t.list_name, t.pos, t.token, CAST(coalesce(known.k, nk.k) AS BIGINT) AS item_id,
       known.k IS NULL AS is_new
FROM t LEFT JOIN known ON known.list_name = t.list_name AND known.name = t.token
LEFT JOIN nk ON nk.list_name = t.list_name AND nk.token = t.token
"""

# ----------------------------------------------------------- level rows


def level_rows(sheet: DataFrame) -> DataFrame:
    """Level rows of the sheet: name split into galaxy and label ('Star n' is
    n, 'Green Star n' is GSn), flags and lives renamed, completion parsed."""
    s = distinct_sheet(sheet)
    galaxy = F.regexp_extract("name", r"^(.*), (.*)$", 1)
    part = F.regexp_extract("name", r"^(.*), (.*)$", 2)
    label = (F.when(part.rlike(r"^Green Star "), F.concat(F.lit("GS"),
                                                          F.regexp_extract(part, r"^Green Star (.*)$", 1)))
             .when(part.rlike(r"^Star "), F.regexp_extract(part, r"^Star (.*)$", 1))
             .otherwise(part))
    # straight to a wall-clock timestamp: no session time zone is involved
    completion = F.col("completion").try_cast("timestamp_ntz")
    return s.select(
        "id", galaxy.alias("galaxy_name"), label.alias("star_label"),
        F.col("pk").alias("prankster"), "deaths", "star_bits", "coins", "hits", "hits2",
        F.col("boss_cat").alias("boss"), "new_enemies", "comet_medal",
        completion.alias("completion_timestamp"), "major_sections",
        F.col("lives").alias("lives_found"), "difficulty")


def normalize_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sheet as a catalog of its own: its levels, kept bosses, grown item
    dimensions and links are checked and written to a new work folder.  Returns
    the written level rows."""
    tables = read_tables(spark, base_dir, "level_sheet", *LINK_LISTS)
    return write_with_sheet(spark, tables, fresh_work_dir(spark, "normalized"))["stars"]


NORMALIZE_SHEET_SQL = """
SELECT DISTINCT id,
       regexp_extract(name, '^(.*), (.*)$', 1) AS galaxy_name,
       CASE WHEN regexp_extract(name, '^(.*), (.*)$', 2) LIKE 'Green Star %'
            THEN 'GS' || regexp_extract(regexp_extract(name, '^(.*), (.*)$', 2), '^Green Star (.*)$', 1)
            WHEN regexp_extract(name, '^(.*), (.*)$', 2) LIKE 'Star %'
            THEN regexp_extract(regexp_extract(name, '^(.*), (.*)$', 2), '^Star (.*)$', 1)
            ELSE regexp_extract(name, '^(.*), (.*)$', 2) END AS star_label,
       pk AS prankster, deaths, star_bits, coins, hits, hits2, boss_cat AS boss, new_enemies,
       comet_medal, TRY_CAST(strptime(completion, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
         AS completion_timestamp,
       major_sections, lives AS lives_found, difficulty
FROM level_sheet
"""


def normalize_sheet_tables(tables: dict[str, DataFrame]
                           ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Every table of the catalog after taking the sheet in, and the rows
    appended to each.

    Existing rows and keys never change: new levels, kept bosses (fresh keys
    after the largest boss key), unknown item names (keys from
    ``resolve_links``) and one bridge link per token (fresh link keys after the
    largest key of the four bridges) are appended.  Catalog tables that
    ``tables`` lacks start empty.
    """
    sheet = tables["level_sheet"]
    tables = {name: sheet.sparkSession.createDataFrame([], SCHEMAS[name])
              for name in NORMALIZED_TABLES if name not in tables} | tables
    out = {name: df for name, df in tables.items() if name != "level_sheet"}
    appended: dict[str, DataFrame] = {}
    levels = level_rows(sheet)
    appended["stars"] = levels
    out["stars"] = tables["stars"].unionByName(levels)

    boss_start = tables["bosses"].agg(F.coalesce(F.max("boss_id"), F.lit(FIRST_BOSS_KEY - 1))
                                      + 1).first()[0]
    kept = boss_rows(sheet, start=boss_start).filter(F.col("status") == "kept")
    new_bosses = kept.select("boss_id", "name", "star_id")
    appended["bosses"] = new_bosses
    out["bosses"] = tables["bosses"].unionByName(new_bosses, allowMissingColumns=True)

    names = dimension_names(tables)
    links = checkpointed(resolve_links(sheet_tokens(sheet, LINK_LISTS), names))
    new_items = links.filter("is_new").select("list_name", F.col("token").alias("name"),
                                              "item_id").distinct()
    for list_name in LINK_LISTS:
        spec = ITEM_KINDS[list_name]
        dim = tables[spec["dim"]]
        added = new_items.filter(F.col("list_name") == list_name).select(
            F.col("item_id").alias(spec["key"]), "name")
        if "is_boss" in dim.columns:
            added = added.withColumn("is_boss", F.lit("N"))
        appended[spec["dim"]] = added
        out[spec["dim"]] = dim.unionByName(added, allowMissingColumns=True)

    link_start = None
    for list_name in LINK_LISTS:
        m = tables[ITEM_KINDS[list_name]["bridge"]].agg(F.max("id")).first()[0]
        link_start = m if link_start is None or (m is not None and m > link_start) else link_start
    link_start = (link_start or 0) + 1
    order_of_list = F.array_position(F.array(*[F.lit(x) for x in LINK_LISTS]),
                                     F.col("list_name"))
    keyed = number_rows(links.withColumn("_li", order_of_list),
                        [asc("_li"), asc("id"), asc("pos")], "_link_id", link_start)
    for list_name in LINK_LISTS:
        spec = ITEM_KINDS[list_name]
        new_links = keyed.filter(F.col("list_name") == list_name).select(
            F.col("_link_id").alias("id"), F.col("item_id").alias(spec["item"]),
            F.col("id").alias("star_id"))
        appended[spec["bridge"]] = new_links
        out[spec["bridge"]] = tables[spec["bridge"]].unionByName(new_links)
    return out, appended


NORMALIZED_TABLES = ["stars", "bosses", "enemies", "traps", "powerups", "techniques",
                     "enemy_details", "trap_details", "powerup_details", "technique_details"]


def appended_violations(before: dict[str, DataFrame], after: dict[str, DataFrame],
                        appended: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_name, n) of key and reference rules broken by
    the appended rows: a new key repeated or already taken, or a new row
    referring to a key that does not exist after the append."""
    parts: list[DataFrame] = []
    for name, rows in appended.items():
        key = KEYS[name]
        new_keys = rows.select(key)
        repeated = (new_keys.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
                    .filter(F.col("_c") > 1).agg(F.sum("_c").alias("n")))
        taken = new_keys.join(before[name].select(key).distinct(), key, "left_semi") \
            .agg(F.count(F.lit(1)).alias("n"))
        for part in (repeated, taken):
            parts.append(part.select(F.lit(name).alias("table_name"),
                                     F.lit("primary_key").alias("rule"),
                                     F.lit(key).alias("column_name"),
                                     F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    for child, col, parent, pkey in FOREIGN_KEYS:
        if child not in appended:
            continue
        parents = after[parent].select(F.col(pkey).alias(col)).distinct()
        orphans = (appended[child].filter(F.col(col).isNotNull())
                   .join(parents, col, "left_anti").agg(F.count(F.lit(1)).alias("n")))
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit("foreign_key").alias("rule"),
                                    F.lit(col).alias("column_name"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)


def write_with_sheet(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str
                     ) -> dict[str, DataFrame]:
    """Take ``tables["level_sheet"]`` into the catalog ``tables``, write every
    table below ``out_dir`` and return the written tables.

    Key and reference rules are checked for the appended rows first; if any
    is violated nothing is written and ``ValueError`` is raised.  Rows that
    were already in the catalog are carried over as they are.
    """
    result, appended = normalize_sheet_tables(tables)
    before = {name: tables.get(name, rows.limit(0)) for name, rows in result.items()}
    found = appended_violations(before, result, appended).collect()
    if found:
        raise ValueError(f"sheet would break key rules: {[r.asDict() for r in found]}")
    for name in NORMALIZED_TABLES:
        result[name].select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]) \
            .write.mode("errorifexists").parquet(table_path(out_dir, name))
    return read_tables(spark, out_dir, *NORMALIZED_TABLES)


def grow_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model table over the catalog grown by the sheet's new levels.

    A sheet level that the catalog already holds is skipped with everything it
    lists.  The grown tables and the model table are written to a new work
    folder; running again on the grown tables adds nothing."""
    tables = read_tables(spark, base_dir, "level_sheet", *NORMALIZED_TABLES)
    tables["stars"] = distinct_levels(tables["stars"])
    tables["level_sheet"] = tables["level_sheet"].join(tables["stars"].select("id"), "id",
                                                       "left_anti")
    work = fresh_work_dir(spark, "grown-catalog")
    return write_model(spark, build_model(write_with_sheet(spark, tables, work)), work)
