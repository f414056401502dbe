"""Views shared by many plans: distinct levels and the basic statistics view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.functions.columns import concat_label, hits_view_formula
from levelscope.sources.catalog import read_table

BASIC_STATS_VIEW = "basic_stats"

BASIC_STATS_COLUMNS = [
    "id", "star", "prankster", "deaths", "star_bits", "coins", "avg_hits",
    "major_sections", "lives_found", "difficulty",
]

# Per-level statistics with a combined level name and the view's hits formula.
BASIC_STATS_SQL = """
SELECT DISTINCT id, galaxy_name || ',' || star_label AS star, prankster, deaths, star_bits,
       coins, hits + hits2 / 2 AS avg_hits, major_sections, lives_found, difficulty
FROM stars
"""


def distinct_levels(stars: DataFrame) -> DataFrame:
    """One row per level id; repeated rows are exact copies."""
    return stars.dropDuplicates(["id"])


def basic_stats_frame(stars: DataFrame) -> DataFrame:
    """Ten-column statistics of each distinct level.

    ``avg_hits`` is ``hits + hits2 / 2`` as the stored view defines it (only
    ``hits2`` is halved); NULL if either input is NULL.
    """
    return distinct_levels(stars).select(
        "id",
        concat_label("galaxy_name", "star_label").alias("star"),
        "prankster", "deaths", "star_bits", "coins",
        hits_view_formula().alias("avg_hits"),
        "major_sections", "lives_found", "difficulty",
    )


def register_basic_stats(stars: DataFrame) -> DataFrame:
    """Store the statistics as the named view ``basic_stats`` and read it back."""
    basic_stats_frame(stars).createOrReplaceTempView(BASIC_STATS_VIEW)
    return stars.sparkSession.table(BASIC_STATS_VIEW)


def load_basic_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_basic_stats(read_table(spark, base_dir, "stars"))


def level_difficulty(stars: DataFrame) -> DataFrame:
    """(id, difficulty) of each distinct level."""
    return distinct_levels(stars.select("id", "difficulty"))


def not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
