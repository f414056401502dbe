"""Table changes as new DataFrames: appended rows with generated keys and
added columns.  (Parquet tables accept no UPDATE or DELETE; see
``operators.items.update_by_key`` and ``operators.keyed_table`` for those.)"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelscope.operators.ranking import asc, number_rows


def insert_rows(table: DataFrame, rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Append ``rows``; columns they lack are NULL, and ``key`` takes the next
    values after the table's largest key, consecutively in ``order``."""
    start = table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] + 1
    keyed = number_rows(rows.drop(key) if key in rows.columns else rows,
                        [asc(c) for c in order], key, start)
    keyed = keyed.withColumn(key, F.col(key).cast(table.schema[key].dataType))
    return table.unionByName(keyed, allowMissingColumns=True)


def add_column(table: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a nullable column of ``data_type``, empty for every row."""
    return table.withColumn(name, F.lit(None).cast(data_type))
