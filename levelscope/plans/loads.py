"""Loading landed model CSV files into the warehouse model table.

Files arrive as raw lines.  A file name that lands twice counts once (its
first delivery).  Each run folder loads all-or-nothing: one failing value or
short line anywhere in the run keeps every file of the run out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.session import checkpointed, fresh_work_dir
from levelscope.sources.catalog import read_table, table_path
from levelscope.streaming.arrival import TARGET_SCHEMA, load_arrivals
from levelscope.sources.landed import (
    MODEL_FIELD_NAMES,
    error_rows,
    first_deliveries,
    parsed_lines,
    run_folder,
    text_rows,
    typed_rows,
)


def landed_csv_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of the landed files as text fields named by the header."""
    lines = first_deliveries(read_table(spark, base_dir, "landed_lines"))
    return text_rows(parsed_lines(lines))


def load_errors(lines: DataFrame) -> DataFrame:
    """Every value of the landed files that cannot load, with its reason."""
    return error_rows(parsed_lines(first_deliveries(lines)))


def model_load_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file_name, line_no, column_name, raw_value, reason) per failing value."""
    return load_errors(read_table(spark, base_dir, "landed_lines"))


def loadable_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every run folder with no failing value or short line.

    The typed lines are staged once (checkpointed to the shared folder):
    both the failed-run check and the rows to append read the stage, so no
    line is parsed twice.
    """
    typed = checkpointed(typed_rows(parsed_lines(first_deliveries(lines))).withColumn(
        "_run", run_folder(F.col("file_name"))))
    failed = typed.filter(F.col("_blocking")).select("_run").distinct()
    return typed.join(failed, "_run", "left_anti").select(*MODEL_FIELD_NAMES)


def bulk_copy_model_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the landed runs to a new warehouse model table, all or nothing for
    each run, and read the table back.  The failing values are written beside it."""
    work = fresh_work_dir(spark, "bulk-copy")
    table = os.path.join(work, "model_table")
    failures = run_bulk_copy(read_table(spark, base_dir, "landed_lines"), table)
    failures.write.parquet(os.path.join(work, "errors"))
    return spark.read.schema(TARGET_SCHEMA).parquet(table)


def run_bulk_copy(lines: DataFrame, table_path: str) -> DataFrame:
    """Append every loadable run to the Parquet table at ``table_path`` and
    return the failing values.  Failed runs leave the table unchanged."""
    loadable_rows(lines).write.mode("append").parquet(table_path)
    return load_errors(lines)


def load_on_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed lines as a stream and append each good file once to a new
    warehouse model table.  Returns the table once every arrival available now has
    been decided; the stream's progress and the ledger of decisions stay below the
    session's shared checkpoint folder."""
    work = fresh_work_dir(spark, "load-on-arrival")
    # A pattern matches the table both as one file and as a folder of part files.
    landing = table_path(base_dir, "landed_lines")
    return load_arrivals(spark, f"{landing[:-1]}[{landing[-1]}]", work, os.path.join(work, "model_table"))
