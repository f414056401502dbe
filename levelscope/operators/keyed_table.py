"""A stored table whose rows can be changed by key without rewriting it whole."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levelscope.session import fresh_work_dir


@dataclass(frozen=True)
class KeyedTable:
    """Parquet files in ``parts`` folders, dealt by a hash of the column ``key``.

    A change reads and replaces only the folders that its keys fall into.  Each
    folder also holds a marker row: Spark replaces a folder only if there are
    rows to write into it, and a change may delete all of them.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    parts: int

    @classmethod
    def store(cls, rows: DataFrame, key: str, parts: int = 64) -> KeyedTable:
        """``rows`` as a new table below the session's shared work folder."""
        table = cls(rows.sparkSession, fresh_work_dir(rows.sparkSession, "keyed-table"), rows.schema, key, parts)
        table._write(rows, list(range(parts)))
        return table

    def rows(self) -> DataFrame:
        """All rows as they are after the changes so far."""
        return self._stored().where("_is_row").select(*self.schema.names)

    def change(self, keys: list, changed: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the folders that hold ``keys`` by what ``changed`` makes of
        their rows, which include those of other keys that share a folder.

        ``keys`` is a list that a person or a small job decides on.  A row may
        go or change but not take a key of another folder; that is an error, and
        leaves the table as it was.
        """
        if not keys:
            return
        key_type = self.schema[self.key].dataType
        places = F.array_distinct(F.array(*[self._part(F.lit(k).cast(key_type)) for k in keys]))
        parts = self.spark.range(1).select(places).first()[0]
        held = self._stored().where(F.col("_part").isin(parts) & F.col("_is_row"))
        self._write(changed(held.select(*self.schema.names)), parts)

    def delete(self, keys: list) -> None:
        """Delete all rows of ``keys``; rows without a key stay."""
        self.change(keys, lambda rows: rows.where(~F.coalesce(F.col(self.key).isin(keys), F.lit(False))))

    def _part(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("_is_row", T.BooleanType()),
                               T.StructField("_part", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def _write(self, rows: DataFrame, parts: list[int]) -> None:
        part = self._part(F.col(self.key))
        dealt = rows.select(*self.schema.names, F.lit(True).alias("_is_row"), F.when(part.isin(parts), part).otherwise(
            F.raise_error(F.lit(f"a change moved a row to another {self.key}")).cast("int")).alias("_part"))
        markers = self.spark.range(1).select(F.lit(False).alias("_is_row"),
                                             F.explode(F.lit(parts)).alias("_part"))
        # Rebalancing gathers a folder's rows in few files, and splits a key that holds many.
        (dealt.unionByName(markers, allowMissingColumns=True).hint("rebalance", F.col("_part"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_part").parquet(self.path))
