"""Streaming load of model CSV files as they land, into a warehouse table.

The source is a folder that receives landed-line files (file name, arrival
time, line number, text).  Loading takes two steps:

* **staging**, by Structured Streaming: each micro-batch types its lines and
  lists their failing values, in folders named by the batch, so that a batch that
  is run again replaces its own output;
* **committing**: every delivery staged since the last commit is decided once and
  for all.  A delivery is all lines of one (file name, arrival time), and its
  lines may come in several source files and batches.

Decisions go to a ledger: ``loaded``, ``failed`` (a value or a line cannot load, so
nothing of the file does) or ``repeat`` (its file name was decided before).  Then the
rows of the loaded deliveries are added to the table as one new partition; older
ones are never written again.  A commit's decisions appear in one file, all or none
of them.  If the job stops before their rows are in the table, the next commit
first writes that partition anew, from the same decisions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levelscope.sources.catalog import SCHEMAS
from levelscope.sources.landed import (
    MODEL_FIELD_NAMES,
    MODEL_FIELDS,
    error_rows,
    parsed_lines,
    typed_rows,
)

DELIVERY = ["file_name", "arrived_at"]
_TYPES = {"int": T.IntegerType(), "decimal": T.DecimalType(18, 0), "text": T.StringType()}
TARGET_SCHEMA = T.StructType([T.StructField(n, _TYPES[k]) for n, k, _ in MODEL_FIELDS])

_DELIVERY_DDL = "file_name string, arrived_at timestamp_ntz"
_TARGET_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TARGET_SCHEMA.fields)
#: The tables of a work folder.  The last column of each is its partition.
_WORK_TABLES = {
    "staged": f"{_DELIVERY_DDL}, {_TARGET_DDL}, _blocking boolean, batch_id long",
    "ledger": f"{_DELIVERY_DDL}, status string, last_batch long, load_id long",
    "applied": "last_batch long, load_id long",
}
_TABLE_DDL = f"{_TARGET_DDL}, load_id long"


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path)


def _work_table(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    return _read(spark, os.path.join(work_dir, name), _WORK_TABLES[name])


def _create(spark: SparkSession, path: str, ddl: str) -> None:
    """An empty table at ``path``, unless it exists."""
    empty = spark.createDataFrame([], ddl)
    partition = empty.columns[-1]
    empty.drop(partition).write.mode("ignore").parquet(os.path.join(path, f"{partition}=-1"))


def create_load(spark: SparkSession, work_dir: str, table_dir: str) -> None:
    """Create the target table and the work tables where they don't exist."""
    _create(spark, table_dir, _TABLE_DDL)
    for name, ddl in _WORK_TABLES.items():
        _create(spark, os.path.join(work_dir, name), ddl)


def stage_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Stage one micro-batch of landed lines, with its failing values."""
    parsed = parsed_lines(batch)
    # A file of a header alone is a delivery as well: its lines carry no values.
    headers = batch.filter("line_no = 1").select(*DELIVERY, F.lit(None).cast("boolean").alias("_blocking"))
    staged = typed_rows(parsed).drop("line_no").unionByName(headers, allowMissingColumns=True)
    staged.write.mode("overwrite").parquet(os.path.join(work_dir, "staged", f"batch_id={batch_id}"))
    error_rows(parsed).write.mode("overwrite").parquet(
        os.path.join(work_dir, "errors", f"batch_id={batch_id}"))


def start_arrival_load(spark: SparkSession, landing_dir: str, work_dir: str, table_dir: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True, commit_batches: bool = False):
    """Start staging the files landing in ``landing_dir`` (optionally only names
    matching ``file_glob``) in ``work_dir``, which also holds the stream's progress.

    ``commit_batches`` commits after each batch, for a stream that runs on; use it
    where a delivery never spans two batches.  Otherwise call ``commit_deliveries``
    when the stream has read what there is.
    """
    create_load(spark, work_dir, table_dir)
    reader = spark.readStream.schema(SCHEMAS["landed_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def take(batch: DataFrame, batch_id: int) -> None:
        stage_batch(batch, batch_id, work_dir)
        if commit_batches:
            commit_deliveries(spark, work_dir, table_dir)
    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(take)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _last(table: DataFrame) -> tuple[int, int]:
    """(load, last batch) of the newest partition, -1 where there is none."""
    row = table.agg(F.max(F.struct("load_id", "last_batch")).alias("last")).first()["last"]
    return (-1, -1) if row is None else (row["load_id"], row["last_batch"])


def _decide(spark: SparkSession, work_dir: str, load_id: int, after_batch: int) -> bool:
    """Add the decisions on all deliveries staged after ``after_batch`` to the
    ledger, as load ``load_id``; False if nothing was staged."""
    staged = _work_table(spark, work_dir, "staged").filter(F.col("batch_id") > after_batch)
    last_batch = staged.agg(F.max("batch_id")).first()[0]
    if last_batch is None:
        return False
    fresh = staged.groupBy(*DELIVERY).agg(F.coalesce(F.bool_or("_blocking"), F.lit(False)).alias("_failed"))
    known = _work_table(spark, work_dir, "ledger").select("file_name").distinct().withColumn(
        "_known", F.lit(True))
    first = fresh.groupBy("file_name").agg(F.min("arrived_at").alias("_first"))
    status = (F.when(F.col("_known") | (F.col("arrived_at") > F.col("_first")), "repeat")
              .when(F.col("_failed"), "failed").otherwise("loaded"))
    decided = fresh.join(first, "file_name").join(known, "file_name", "left").select(
        *DELIVERY, status.alias("status"), F.lit(last_batch).cast("long").alias("last_batch"))
    # One row a delivery, in one file that appears at once or not at all.
    decided.coalesce(1).write.mode("overwrite").parquet(
        os.path.join(work_dir, "ledger", f"load_id={load_id}"))
    return True


def _apply(spark: SparkSession, work_dir: str, table_dir: str, load_id: int, after_batch: int) -> None:
    """Write the table's partition ``load_id`` from the ledger and note that it is done."""
    decided = _work_table(spark, work_dir, "ledger").filter(F.col("load_id") == load_id)
    last_batch = _last(decided)[1]
    # Lines that came after the decision are in later batches.
    lines = _work_table(spark, work_dir, "staged").filter(
        (F.col("batch_id") > after_batch) & (F.col("batch_id") <= last_batch) & F.col("_blocking").isNotNull())
    rows = lines.join(decided.filter("status = 'loaded'").select(*DELIVERY), DELIVERY, "left_semi")
    rows.select(*MODEL_FIELD_NAMES).write.mode("overwrite").parquet(
        os.path.join(table_dir, f"load_id={load_id}"))
    spark.range(1).select(F.lit(last_batch).cast("long").alias("last_batch")).coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(work_dir, "applied", f"load_id={load_id}"))


def commit_deliveries(spark: SparkSession, work_dir: str, table_dir: str) -> None:
    """Decide all deliveries staged so far and add the good ones to the table at
    ``table_dir``.  Safe to repeat, and to run again after it was interrupted."""
    decided, _ = _last(_work_table(spark, work_dir, "ledger"))
    applied, after_batch = _last(_work_table(spark, work_dir, "applied"))
    if decided > applied:
        _apply(spark, work_dir, table_dir, decided, after_batch)
        applied, after_batch = _last(_work_table(spark, work_dir, "applied"))
    if _decide(spark, work_dir, applied + 1, after_batch):
        _apply(spark, work_dir, table_dir, applied + 1, after_batch)


def load_arrivals(spark: SparkSession, landing_dir: str, work_dir: str, table_dir: str,
                  **stream) -> DataFrame:
    """Load all files that have landed since the last call, and return the table.
    ``stream`` holds other settings of ``start_arrival_load``."""
    start_arrival_load(spark, landing_dir, work_dir, table_dir, **stream).awaitTermination()
    commit_deliveries(spark, work_dir, table_dir)
    return loaded_table(spark, table_dir)


def delivery_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """(file_name, arrived_at, status) as decided for every delivery; one of which
    lines came after its decision has a ``repeat`` row as well."""
    return _work_table(spark, work_dir, "ledger").select(*DELIVERY, "status")


def loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the target table."""
    return _read(spark, table_dir, _TABLE_DDL).select(*MODEL_FIELD_NAMES)
