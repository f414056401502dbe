"""Global ranks and consecutive numbers without a single-partition sort.

A plain ``rank().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are first reduced to their distinct sort keys with a row count
(a partial, map-side aggregate).  The keys are range-partitioned (Spark samples
the boundaries) and each range is ranked in its own task, starting from what the
ranges before it hold (one row per range, a table of bounded size).  The
range-keyed table is checkpointed, so recomputation cannot move a key to
another range.  Ranks then join back to the rows on the key columns: few keys
are broadcast and the rows stay where they are; where the keys are many, Spark
splits the rows of a key that holds too many.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levelscope.session import checkpointed


@dataclass(frozen=True)
class SortKey:
    """One component of an ordering: a numeric, boolean or (ascending) text
    expression."""

    expr: Column
    descending: bool = False
    nulls_last: bool = True


def asc(c: str | Column, nulls_last: bool = False) -> SortKey:
    return SortKey(F.col(c) if isinstance(c, str) else c, False, nulls_last)


def desc(c: str | Column, nulls_last: bool = True) -> SortKey:
    return SortKey(F.col(c) if isinstance(c, str) else c, True, nulls_last)


def _encode(df: DataFrame, order: list[SortKey], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add non-NULL columns whose ascending order is the requested order."""
    probe = df.select(*[k.expr.alias(f"{prefix}p{i}") for i, k in enumerate(order)]).schema
    cols: dict[str, Column] = {}
    names: list[str] = []
    for i, (k, field) in enumerate(zip(order, probe.fields)):
        e = k.expr
        if isinstance(field.dataType, T.StringType):
            # text orders by its bytes; only ascending text can be encoded
            if k.descending:
                raise ValueError("descending text sort keys are not supported")
            flag = e.isNull() if k.nulls_last else e.isNotNull()
            cols[f"{prefix}n{i}"] = flag.cast("int")
            cols[f"{prefix}v{i}"] = F.coalesce(e, F.lit(""))
            names += [f"{prefix}n{i}", f"{prefix}v{i}"]
            continue
        if isinstance(field.dataType, T.BooleanType):
            e = e.cast("int")
        if isinstance(field.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            e = e.cast("double")
        else:
            e = e.cast("long")
        flag = e.isNull() if k.nulls_last else e.isNotNull()
        value = F.coalesce(-e if k.descending else e, F.lit(0).cast(e_type(field.dataType)))
        cols[f"{prefix}n{i}"] = flag.cast("int")
        cols[f"{prefix}v{i}"] = value
        names += [f"{prefix}n{i}", f"{prefix}v{i}"]
    return df.withColumns(cols), names


def e_type(dt: T.DataType) -> str:
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "double"
    return "long"


def _ranked_keys(enc: DataFrame, names: list[str], out: str, method: str) -> DataFrame:
    """Distinct encoded keys of ``enc`` with their rank in ``out``."""
    if method not in ("rank", "dense_rank"):
        raise ValueError(f"unknown rank method {method!r}")
    # What a key adds to the ranks after it: its rows, or one.
    size = F.count(F.lit(1)) if method == "rank" else F.lit(1).cast("long")
    ranges = int(enc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = checkpointed(enc.groupBy(*names).agg(size.alias("_rk_size"))
                        .repartitionByRange(ranges, *names).withColumn("_rk_range", F.spark_partition_id()))
    sizes = keys.groupBy("_rk_range").agg(F.sum("_rk_size").alias("_rk_sum"))
    earlier = F.sum("_rk_sum").over(Window.orderBy("_rk_range")) - F.col("_rk_sum")
    offsets = sizes.select("_rk_range", earlier.alias("_rk_earlier"))
    up_to = F.sum("_rk_size").over(Window.partitionBy("_rk_range").orderBy(*names))
    value = F.col("_rk_earlier") + up_to - F.col("_rk_size") + 1
    # one row per range: a bounded broadcast
    return keys.join(F.broadcast(offsets), "_rk_range").select(*names, value.alias(out))


def rank_many(
    df: DataFrame,
    specs: list[tuple[list[SortKey], str, str]],
    rank_type: str = "int",
) -> DataFrame:
    """Add one rank column per (order, output column, method) in ``specs``.

    ``method`` is ``rank`` (1 + rows strictly ahead, ties share) or
    ``dense_rank`` (1 + distinct keys strictly ahead).  All key tables derive
    from the same input, so independent rankings do not nest.  For distinct
    positions (row numbers) end the order with a unique column.  Ranks are
    computed as 64-bit integers and returned as ``rank_type``; take ``long``
    where a table can have more than 2^31 rows.
    """
    encoded = df
    groups: list[tuple[list[str], str, str]] = []
    for i, (order, out, method) in enumerate(specs):
        encoded, names = _encode(encoded, order, f"_rk{i}_")
        groups.append((names, out, method))
    result = encoded
    for names, out, method in groups:
        ranked = _ranked_keys(encoded.select(*names), names, out, method)
        result = result.join(ranked.withColumn(out, F.col(out).cast(rank_type)), names)
    for names, _, _ in groups:
        result = result.drop(*names)
    return result


def rank_rows(df: DataFrame, order: list[SortKey], out: str = "rank", method: str = "rank",
              **kwargs) -> DataFrame:
    """Add ``out``, the rank of each row over ``order`` (see ``rank_many``)."""
    return rank_many(df, [(order, out, method)], **kwargs)


def number_rows(df: DataFrame, order: list[SortKey], out: str, start: int = 1) -> DataFrame:
    """Consecutive 64-bit numbers ``start, start+1, ...`` in ``order``, which
    must be unique per row (end it with a key column).

    The rows are cut into ranges of the order and sorted inside each, in one
    shuffle.  A row's number is its place in its range plus the sizes of the
    ranges before it, a table of one row per range.  The placed rows are
    checkpointed, so a recomputed task cannot move a row.
    """
    encoded, names = _encode(df, order, "_no_")
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the upper bits of this id are the partition, the lower 33 the place in it
    placed = checkpointed(encoded.repartitionByRange(ranges, *names).sortWithinPartitions(*names)
                          .drop(*names).withColumn("_no_id", F.monotonically_increasing_id()))
    placed = placed.withColumns({"_no_range": F.shiftright("_no_id", 33),
                                 "_no_place": F.col("_no_id").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("_no_range").agg(F.count(F.lit(1)).alias("_no_size"))
    before = F.sum("_no_size").over(Window.orderBy("_no_range")) - F.col("_no_size")
    offsets = sizes.select("_no_range", before.alias("_no_before"))
    return (placed.join(F.broadcast(offsets), "_no_range")
            .withColumn(out, F.col("_no_before") + F.col("_no_place") + F.lit(start).cast("long"))
            .drop("_no_id", "_no_range", "_no_place", "_no_before"))
