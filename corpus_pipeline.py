"""A training corpus from raw documents, stage by stage.

``run(spark, tables_dir)`` takes the table ``documents`` through all STAGES.
Each stage is written as Parquet and read again before the next one starts, so
that a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.bpe import encode_column
from levelscope.llm.decontamination import benchmark_hits
from levelscope.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from levelscope.llm.quality_rules import keep_good_documents
from levelscope.llm.tables import read_text_table
from levelscope.llm.toxicity import THRESHOLD, learn_toxicity, toxicity_scores
from levelscope.session import fresh_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the certified cutoffs."""
    return keep_good_documents(docs, read_text_table(spark, tables_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = learn_toxicity(docs, read_text_table(spark, tables_dir, "labels"))
    return toxicity_scores(docs, *model).where(F.col("score") < THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs, near_duplicate_groups(docs, shingle_words=3, max_bits=2))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    hits = benchmark_hits(docs, read_text_table(spark, tables_dir, "benchmark"))
    return hits.where(F.size("hits") == 0).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) in place of texts."""
    encoded = docs.withColumn("ids", encode_column("text"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")).drop("text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus of the table ``documents``."""
    docs = read_text_table(spark, tables_dir, "documents")
    folder = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
