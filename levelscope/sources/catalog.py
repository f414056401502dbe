"""Declared schemas of the level catalog and readers that apply them.

Every table is read with an explicit schema, so a scan never infers types and
column pruning / filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stars": _schema(
        ("id", _L), ("galaxy_name", _S), ("star_label", _S), ("prankster", _S),
        ("deaths", _I), ("star_bits", _I), ("coins", _I), ("hits", _I), ("hits2", _I),
        ("boss", _S), ("new_enemies", _S), ("comet_medal", _S),
        ("completion_timestamp", _TS), ("major_sections", _I), ("lives_found", _I),
        ("difficulty", _S),
    ),
    "bosses": _schema(
        ("boss_id", _L), ("name", _S), ("description", _S), ("star_id", _L),
        ("health", _I), ("attack", _S), ("attack_damage", _I), ("weakness", _S),
        ("other_features", _S), ("b_rank", _I),
    ),
    "enemies": _schema(
        ("eid", _L), ("is_boss", _S), ("name", _S), ("description", _S), ("health", _S),
        ("attack", _S), ("attack_damage", _I), ("weakness", _S), ("other_features", _S),
        ("e_rank", _I),
    ),
    "traps": _schema(("trap_id", _L), ("name", _S), ("description", _S), ("t_rank", _I)),
    "powerups": _schema(("power_id", _L), ("name", _S), ("description", _S), ("p_rank", _I)),
    "techniques": _schema(("te_id", _L), ("name", _S), ("uses", _S)),
    "enemy_details": _schema(("id", _L), ("e_id", _L), ("star_id", _L)),
    "trap_details": _schema(("id", _L), ("trap_id", _L), ("star_id", _L)),
    "powerup_details": _schema(("id", _L), ("p_id", _L), ("star_id", _L)),
    "technique_details": _schema(("id", _L), ("te_id", _L), ("star_id", _L)),
    "level_sheet": _schema(
        ("id", _L), ("name", _S), ("pk", _S), ("deaths", _I), ("star_bits", _I),
        ("coins", _I), ("hits", _I), ("hits2", _I), ("boss_cat", _S), ("boss_name", _S),
        ("enemies", _S), ("new_enemies", _S), ("traps", _S), ("comet_medal", _S),
        ("completion", _S), ("powerups", _S), ("major_sections", _I), ("lives", _I),
        ("techniques", _S), ("difficulty", _S),
    ),
    "landed_lines": _schema(
        ("file_name", _S), ("arrived_at", _TS), ("line_no", _I), ("line", _S),
    ),
}

# Primary key of each catalog table (its first column).
KEYS: dict[str, str] = {
    "stars": "id", "bosses": "boss_id", "enemies": "eid", "traps": "trap_id",
    "powerups": "power_id", "techniques": "te_id", "enemy_details": "id",
    "trap_details": "id", "powerup_details": "id", "technique_details": "id",
}

# Each item kind: its dimension, key, score column, bridge and the bridge's item column.
ITEM_KINDS: dict[str, dict[str, str]] = {
    "enemies": {"dim": "enemies", "key": "eid", "score": "e_rank",
                "bridge": "enemy_details", "item": "e_id"},
    "traps": {"dim": "traps", "key": "trap_id", "score": "t_rank",
              "bridge": "trap_details", "item": "trap_id"},
    "powerups": {"dim": "powerups", "key": "power_id", "score": "p_rank",
                 "bridge": "powerup_details", "item": "p_id"},
    "techniques": {"dim": "techniques", "key": "te_id", "score": "",
                   "bridge": "technique_details", "item": "te_id"},
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a catalog table below ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one catalog table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several catalog tables at once, keyed by name."""
    return {n: read_table(spark, base_dir, n) for n in names}


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table registered in the session catalog by name."""
    return spark.table(f"{database}.{table}" if database else table)


def create_tables(spark: SparkSession, database: str, location: str,
                  names: list[str] | None = None) -> None:
    """Create a database and empty Parquet tables with the declared schemas.

    Existing tables of the same name are replaced; their files stay, as each new
    table gets a folder of its own below ``location``.  Keys and references are
    not enforced by Parquet tables; ``constraint_violations`` checks them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names or list(KEYS):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(
            f"CREATE TABLE {database}.{name} ({ddl}) USING parquet "
            f"LOCATION '{os.path.join(location, f'{name}-{uuid.uuid4().hex[:12]}')}'"
        )
