"""Sheet normalisation: token law, key resolution, and the write job with
its validation.  Sheet rows here are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from levelscope.plans.sheet import (
    appended_violations,
    grow_catalog,
    normalize_sheet_tables,
    resolve_links,
    sheet_tokens,
    write_with_sheet,
)
from levelscope.sources.catalog import SCHEMAS


def test_tokens_rebuild_normalised_cells(spark, data_root):
    sheet = spark.read.parquet(os.path.join(data_root, "sf0.001", "level_sheet.parquet"))
    tokens = sheet_tokens(sheet)
    rebuilt = (tokens.groupBy("id", "list_name")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))),
                                             lambda s: s["token"]), ", ").alias("cell")))
    for r in rebuilt.collect():
        raw = sheet.filter(F.col("id") == r["id"]).select(r["list_name"]).first()[0]
        pieces = [p.strip() for p in raw.split(",") if p.strip()]
        assert r["cell"] == ", ".join(pieces)


def test_resolve_links_keys_new_names_in_first_appearance_order(spark):
    tokens = spark.createDataFrame(
        [(1, "traps", 1, "Known"), (1, "traps", 2, "New B"), (2, "traps", 1, "New A"),
         (2, "traps", 2, "New B"), (3, "enemies", 1, "known "), (3, "enemies", 2, "Zed")],
        "id long, list_name string, pos int, token string")
    names = spark.createDataFrame(
        [("traps", "Known", 4005), ("traps", "Known", 4001), ("traps", "Other", 4009),
         ("enemies", "known", 300)], "list_name string, name string, item_key long")
    got = {(r["id"], r["list_name"], r["pos"]): (r["item_id"], r["is_new"])
           for r in resolve_links(tokens, names).collect()}
    assert got == {(1, "traps", 1): (4001, False), (1, "traps", 2): (4010, True),
                   (2, "traps", 1): (4011, True), (2, "traps", 2): (4010, True),
                   (3, "enemies", 1): (301, True), (3, "enemies", 2): (302, True)}


def _catalog(spark, root):
    names = ["level_sheet", "stars", "bosses", "enemies", "traps", "powerups", "techniques",
             "enemy_details", "trap_details", "powerup_details", "technique_details"]
    return {n: spark.read.schema(SCHEMAS[n]).parquet(os.path.join(root, f"{n}.parquet"))
            for n in names}


BRIDGES = ["enemy_details", "trap_details", "powerup_details", "technique_details"]


def test_sheet_rows_are_appended_to_a_catalog(spark, data_root):
    tables = _catalog(spark, os.path.join(data_root, "sf0.001"))
    written = write_with_sheet(spark, tables, tempfile.mkdtemp(prefix="normalized-"))
    assert written["stars"].count() == tables["stars"].count() + \
        tables["level_sheet"].select("id").distinct().count()
    tokens = sheet_tokens(tables["level_sheet"], ["enemies", "traps", "powerups", "techniques"])
    assert sum(written[b].count() for b in BRIDGES) == \
        sum(tables[b].count() for b in BRIDGES) + tokens.count()
    for dim, key in [("enemies", "eid"), ("traps", "trap_id")]:
        assert written[dim].select(key).distinct().count() == written[dim].count()


def test_growing_twice_adds_nothing(spark, data_root, tmp_path):
    tables = _catalog(spark, os.path.join(data_root, "sf0.001"))
    first = tmp_path / "first"
    for name, rows in tables.items():
        rows.write.parquet(str(first / f"{name}.parquet"))
    once = grow_catalog(spark, str(first))
    grown = os.path.dirname(once.inputFiles()[0].removeprefix("file:")).removesuffix("/model_table")
    tables["level_sheet"].write.parquet(os.path.join(grown, "level_sheet.parquet"))
    twice = grow_catalog(spark, grown)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    new = tables["level_sheet"].join(tables["stars"], "id", "left_anti").select("id").distinct()
    stars = spark.read.parquet(os.path.join(grown, "stars.parquet"))
    assert stars.count() == tables["stars"].select("id").distinct().count() + new.count()


def test_normalize_job_refuses_clashing_keys(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    tables = _catalog(spark, base)
    # a sheet level whose id is already a level: the append would repeat a key
    clash = tables["level_sheet"].limit(1).withColumn(
        "id", F.lit(tables["stars"].first()["id"]))
    tables["level_sheet"] = clash
    result, appended = normalize_sheet_tables(tables)
    found = {(r["table_name"], r["rule"]) for r in
             appended_violations(tables, result, appended).collect()}
    assert ("stars", "primary_key") in found
