"""levelscope: a Spark-native analytics library for a catalog of game levels.

Levels ("stars") are grouped in galaxies and labelled with a difficulty class.
Items (enemies, traps, power-ups, techniques) link to levels through bridge
tables, and bosses are children of levels.  The library normalises a wide
staging sheet into those tables, validates and patches them, explores them
with joins, grouped statistics, rankings and distribution summaries, builds a
per-level feature table, loads result files in batch or as they land, and
trains and scores difficulty classifiers.  Everything runs as DataFrame / SQL
/ MLlib / Structured Streaming plans.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
