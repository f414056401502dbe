"""Operators over fact, bridge and dimension tables.

A bridge row says that a kind of item occurs in a level.  Bridges are the
largest, fastest-growing tables and popular items are heavily skewed, so
every operator here aggregates a bridge (partial aggregation before the
shuffle) before it meets a fact or dimension table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def item_frequency(bridge: DataFrame, item: str, out: str) -> DataFrame:
    """Rows of ``bridge`` per distinct ``item`` value."""
    return bridge.groupBy(item).agg(F.count(F.lit(1)).alias(out))


def items_with_counts(dim: DataFrame, dim_key: str, bridge: DataFrame, item: str,
                      out: str) -> DataFrame:
    """Dimension rows of used items with their usage count; unused items drop out."""
    counts = item_frequency(bridge, item, out).withColumnRenamed(item, dim_key)
    return dim.join(counts, dim_key)


def top_items(dim: DataFrame, dim_key: str, bridge: DataFrame, item: str, k: int,
              out: str) -> DataFrame:
    """The ``k`` most used item ids (ties at the cut to the smaller id) joined
    to their dimension rows.  An id missing from the dimension still takes a
    place.  The top-k is a distributed take-ordered; its ``k`` rows are
    broadcast, a proven bound."""
    top = (item_frequency(bridge, item, out)
           .orderBy(F.col(out).desc(), F.col(item).asc())
           .limit(k)
           .withColumnRenamed(item, dim_key))
    return dim.join(F.broadcast(top), dim_key)


def link_counts(bridge: DataFrame, entity_col: str, out: str) -> DataFrame:
    """Bridge rows per entity, keyed by ``entity_col``."""
    return bridge.groupBy(entity_col).agg(F.count(F.lit(1)).alias(out))


def attach_counts(fact: DataFrame, key: str,
                  counts: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join several per-entity link counts onto ``fact`` without fan-out.

    ``counts`` holds (bridge, entity column, output name).  A missing count
    stays NULL.
    """
    out = fact
    for bridge, entity_col, name in counts:
        c = link_counts(bridge, entity_col, name).withColumnRenamed(entity_col, key)
        out = out.join(c, key, "left")
    return out


def existing_links(bridge: DataFrame, item: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Bridge rows whose item exists in the dimension (a semi-join, no fan-out)."""
    return bridge.join(dim.select(F.col(dim_key).alias(item)), item, "left_semi")


def denormalize(fact: DataFrame, fact_key: str, bridge: DataFrame, bridge_entity: str,
                bridge_item: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact left-joined to its bridge rows, and those to the dimension.  An
    entity with no links keeps one NULL-padded row."""
    b = bridge.withColumnRenamed(bridge_entity, fact_key)
    joined = fact.join(b, fact_key, "left")
    return joined.join(dim, joined[bridge_item] == dim[dim_key], "left")


def entities_with_named_items(fact: DataFrame, fact_key: str, bridge: DataFrame,
                              bridge_entity: str, bridge_item: str, dim: DataFrame,
                              dim_key: str, name_col: str, names: list[str]) -> DataFrame:
    """One row per bridge row linking an item with one of ``names`` to an
    entity of ``fact``: (item name, entity key, fact columns)."""
    chosen = dim.filter(F.col(name_col).isin(names)).select(
        F.col(dim_key).alias(bridge_item), F.col(name_col).alias("item_name"))
    links = bridge.join(chosen, bridge_item).select(
        "item_name", F.col(bridge_entity).alias(fact_key))
    return links.join(fact, fact_key)


def has_item_flag(fact: DataFrame, fact_key: str, bridge: DataFrame, bridge_entity: str,
                  bridge_item: str, dim: DataFrame, dim_key: str, name_col: str,
                  name: str, out: str) -> DataFrame:
    """'Y' when the entity has a link to an item named ``name``, else 'N'."""
    chosen = dim.filter(F.col(name_col) == F.lit(name)).select(F.col(dim_key).alias(bridge_item))
    holders = (bridge.join(chosen, bridge_item, "left_semi")
               .select(F.col(bridge_entity).alias(fact_key)).distinct()
               .withColumn("_holds", F.lit(True)))
    return (fact.join(holders, fact_key, "left")
            .withColumn(out, F.when(F.col("_holds"), F.lit("Y")).otherwise(F.lit("N")))
            .drop("_holds"))


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``cols`` where NULL matches NULL, keeping one copy of each column."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond: Column = reduce(lambda a, b: a & b,
                          [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def update_by_key(df: DataFrame, patches: DataFrame, key: str, col: str) -> DataFrame:
    """Set ``col`` from ``patches`` (columns ``key``, ``col``) where ``key``
    matches; unmatched patches change nothing.  A key with more than one patch
    is an error."""
    patch = F.when(F.count(F.lit(1)) == 1, F.first(col)).otherwise(
        F.raise_error(F.lit(f"more than one patch for the same {key}")).cast(patches.schema[col].dataType))
    p = patches.groupBy(key).agg(patch.alias("_patch"), F.lit(True).alias("_hit"))
    out = df.join(p, key, "left")
    return (out.withColumn(col, F.when(F.col("_hit"), F.col("_patch").cast(
        df.schema[col].dataType)).otherwise(F.col(col)))
            .drop("_patch", "_hit").select(*df.columns))
