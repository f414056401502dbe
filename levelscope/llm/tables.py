"""Reading the text tables, and a distributed connected-components helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.session import checkpointed, share_library


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_library(spark)  # the operators on texts run in Python workers
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def hash_share(column: str, buckets: int, salt: int = 0) -> F.Column:
    """A stable pseudo-random bucket 0..buckets-1 of each value of ``column``."""
    return F.pmod(F.xxhash64(F.col(column), F.lit(salt)), F.lit(buckets))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows of ``docs`` joined with ``labels`` on doc_id.

    Rows are chosen on both sides by a hash of the id before they meet, so that
    the texts of other rows are never shuffled.  ``labels`` has one row an id.
    """
    share = min(1.0, size / max(1, labels.count()))
    chosen = hash_share("doc_id", 1 << 30) < int(share * (1 << 30))
    return docs.where(chosen).join(labels.where(chosen), "doc_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an undirected graph given as (a, b) rows.

    ``root`` is the smallest node reachable.  Large-star and small-star steps
    alternate until no edge changes; each needs one aggregate and one join on
    the node, takes O(log^2 n) turns, and keeps no component in one task.
    Edges are written to the shared checkpoint folder after each turn, and only
    their count and checksum reach the driver.
    """
    def toward_minimum(links: DataFrame, smaller_only: bool) -> DataFrame:
        near = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        moved = links.join(near, "u")
        if smaller_only:
            own = near.select(F.col("u").alias("a"), F.col("m").alias("b"))
            pairs = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(own)
        else:
            pairs = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return pairs.where("a <> b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    links = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    before = state(links)
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = toward_minimum(both, smaller_only=False)
        links = checkpointed(toward_minimum(
            large.select(F.col("a").alias("u"), F.col("b").alias("v")), smaller_only=True))
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
