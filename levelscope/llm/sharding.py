"""Documents dealt to shards of equal size, linked ones together.

Balanced label propagation: each document's label is its shard.  Turn by turn,
documents move to the shard that holds most of what they are linked to, as far
as quotas allow, so that few links are cut and no shard overflows.  Documents
without links can go anywhere; they fill what is left, which makes the sizes
even to the row.

Documents with the same links are interchangeable.  They form one node that
knows how many of them lie in each shard, so a link shared by a third of all
documents is one row and not a hot key.  Everything is DataFrame expressions;
only figures per pair of shards reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import hash_share, read_text_table
from levelscope.operators.ranking import asc, number_rows
from levelscope.session import checkpointed, fresh_work_dir

SHARDS = 8
#: Turns at most.  Fewer are taken once nothing moves.
TURNS = 12
#: A unit of random numbers from hashes.
_UNITS = 1 << 20


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.  Unlike a checkpoint, the
    files bring along no facts derived from earlier turns, which planning would
    spend ever more time on."""
    path = fresh_work_dir(df.sparkSession, "sharding")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _random(turn: int, shards: int) -> Column:
    """An array of numbers from 0 to 1 that depend on the node, turn and shard."""
    return F.array(*[F.pmod(F.xxhash64("links", F.lit(turn), F.lit(s)), F.lit(_UNITS)) / _UNITS
                     for s in range(shards)])


def _sums(values: str, shards: int) -> Column:
    """The sum of an array column, element by element."""
    return F.array(*[F.sum(F.col(values)[s]) for s in range(shards)])


def _neighbours(nodes: DataFrame, shards: int) -> DataFrame:
    """``nodes`` with ``near``: for each shard, the documents there that share a
    link with the node, its own left out."""
    ends = nodes.select("links", "held", F.explode("links").alias("link"))
    # Links that no other node has need no join.
    around = _stored(ends.groupBy("link").agg(_sums("held", shards).alias("around"),
                                                   F.count("*").alias("nodes")).where("nodes > 1"))
    others = F.transform("around", lambda n, s: n - F.col("held")[s])
    near = (ends.join(around, "link").select("links", others.alias("others"))
            .groupBy("links").agg(_sums("others", shards).alias("near")))
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    return nodes.join(near, "links", "left").withColumn("near", F.coalesce("near", none))


def accepted_shares(wanted: list[list[int]], room: list[int]) -> list[list[float]]:
    """Which share of the documents that want to move from shard i to j may do so.

    As many as want to go the other way can change places with them; the rest
    share the room that the shard has.
    """
    n = len(room)
    swapped = [[min(wanted[i][j], wanted[j][i]) for j in range(n)] for i in range(n)]
    shares = []
    for i in range(n):
        shares.append([])
        for j in range(n):
            rest = sum(wanted[k][j] - swapped[k][j] for k in range(n))
            free = min(1.0, max(0, room[j]) / rest) if rest else 0.0
            moving = swapped[i][j] + (wanted[i][j] - swapped[i][j]) * free
            shares[i].append(moving / wanted[i][j] if wanted[i][j] else 0.0)
    return shares


def propagate(nodes: DataFrame, capacity: int, shards: int, turns: int = TURNS) -> DataFrame:
    """``nodes`` (links, held: documents by shard) after up to ``turns`` turns."""
    several = not nodes.where(F.size("links") > 1).isEmpty()
    nothing = F.lit(0).cast("long")
    loads = nodes.agg(_sums("held", shards)).first()[0]
    for turn in range(turns):
        room = [max(0, capacity - (load or 0)) for load in loads]
        free = F.array(*map(F.lit, room))
        near = _neighbours(nodes, shards) if several else nodes.withColumn(
            "near", F.array_repeat(nothing, shards))
        near = near.withColumns({"total": F.aggregate("held", nothing, lambda a, b: a + b),
                                 "tie": _random(turn, shards)})
        # A node is drawn to a shard by its neighbours there and by itself: by all
        # of it if there is room for that, otherwise by the part that is there.
        pull = F.transform("held", lambda own, s: F.col("near")[s] + F.when(
            F.col("total") - own <= free[s], F.col("total")).otherwise(own)
            + 0.9 * own / F.col("total") + 0.05 * F.col("tie")[s])
        is_open = F.array(*[F.lit(r > 0) for r in room])
        drawn = near.withColumn("pull", pull).withColumn(
            "best", F.array_max(F.transform("pull", lambda p, s: F.when(
                is_open[s], F.struct(p.alias("pull"), s.alias("shard"))))))
        drawn = _stored(drawn.select("links", "held", F.col("best.shard").alias("goal"), F.transform(
            "held", lambda own, s: F.when(F.col("pull")[s] < F.col("best.pull"), own)
            .otherwise(0)).alias("leaving")))
        flows = {r["goal"]: r["leaving"] for r in drawn.where("goal is not null").groupBy("goal").agg(
            _sums("leaving", shards).alias("leaving")).collect()}
        if not any(map(any, flows.values())):
            break
        shares = accepted_shares([[flows[j][i] if j in flows else 0 for j in range(shards)]
                                  for i in range(shards)], room)
        share = F.array(*[F.array(*map(F.lit, row)) for row in shares])
        # A part of a document is rounded up or down at random, true on average.
        moving = F.transform("leaving", lambda n, s: F.floor(
            n * share[s][F.col("goal")] + F.col("tie")[s]).cast("long"))
        moved = drawn.where("goal is not null").withColumn("tie", _random(-1 - turn, shards)).withColumn(
            "moving", F.zip_with("leaving", moving, lambda a, b: F.least(a, b)))
        arriving = F.aggregate("moving", nothing, lambda a, b: a + b)
        nodes = _stored(moved.withColumn("arriving", arriving).select("links", F.transform(
            "held", lambda own, s: own - F.col("moving")[s] + F.when(
                s == F.col("goal"), F.col("arriving")).otherwise(0)).alias("held"))
            .union(drawn.where("goal is null").select("links", "held")))
        loads = nodes.agg(_sums("held", shards)).first()[0]
    return nodes


def _fill(rows: DataFrame, counts: list[int], shards: int) -> DataFrame:
    """``rows`` (numbered in the order of their shards, those without one last)
    with their final shard and slot: what a shard holds beyond its quota, and
    rows without a shard, take the free slots."""
    total = sum(counts)
    quotas = [total // shards + (s < total % shards) for s in range(shards)] + [0]
    kept = [min(c, q) for c, q in zip(counts, quotas)]
    starts = [sum(counts[:s]) for s in range(shards + 1)]
    spilled = [sum(counts[:s]) - sum(kept[:s]) for s in range(shards + 1)]
    freed = [sum(quotas[:s]) - sum(kept[:s]) for s in range(shards + 1)]

    def at(values: list[int], s: Column) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])[s]
    placed = rows.withColumn("_place", F.col("_number") - at(starts, F.col("_wish")))
    placed = placed.withColumn("_over", F.col("_place") - at(kept, F.col("_wish"))).withColumn(
        "_free", F.when(F.col("_over") >= 0, F.col("_over") + at(spilled, F.col("_wish"))))
    filled = sum((F.when(F.col("_free") >= F.lit(end), 1).otherwise(0) for end in freed[1:]), F.lit(0))
    placed = placed.withColumn("shard", F.when(F.col("_free").isNull(), F.col("_wish")).otherwise(filled).cast("int"))
    slot = F.when(F.col("_free").isNull(), F.col("_place")).otherwise(
        at(kept, F.col("shard")) + F.col("_free") - at(freed, F.col("shard")))
    return placed.withColumn("slot", slot).drop("_number", "_wish", "_place", "_over", "_free")


def balanced_shards(docs: DataFrame, shards: int = SHARDS, turns: int = TURNS) -> DataFrame:
    """``docs`` (doc_id, and links: an array of 64-bit link keys) with their shard
    and slot in place of the links.

    Documents that share a link key are linked.  The numbers of rows in two
    shards differ by one at most, and the slots of a shard count up from 0.
    Documents with null or no links fill any shard; so do repeated rows, which
    are kept.  Other columns are kept too, those named shard or slot replaced.  An
    empty table gives no rows.
    """
    kept = [c for c in docs.columns if c not in ("links", "shard", "slot")]
    links = F.array_sort(F.array_distinct(F.coalesce("links", F.array().cast("array<long>"))))
    docs = checkpointed(docs.select(*kept, links.alias("links")))
    n_docs = docs.count()
    started = hash_share("doc_id", shards)
    nodes = docs.where(F.size("links") > 0).groupBy("links").agg(
        F.array(*[F.count(F.when(started == s, 1)) for s in range(shards)]).alias("held"),
        F.count("*").alias("n"), F.max(F.size("links")).alias("keys"))
    nodes = checkpointed(nodes.where("n > 1 or keys > 1").select("links", "held", "n"))
    linked = nodes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Where there are hardly any documents to fill gaps, moving needs some room.
    capacity = max(n_docs // shards, linked * 102 // (100 * shards))
    placed = propagate(nodes.drop("n"), capacity, shards, turns)
    # A node in one shard takes all its documents there; one in several deals them.
    ends = placed.select("links", F.transform("held", lambda _, s: F.aggregate(
        F.slice("held", F.lit(1), s + 1), F.lit(0).cast("long"), lambda a, b: a + b)).alias("ends"))
    drawn = F.floor(hash_share("doc_id", 1 << 30, salt=7) / (1 << 30) * F.col("ends")[shards - 1])
    wish = F.coalesce(F.size(F.filter("ends", lambda end: end <= drawn)), F.lit(shards))
    whole = F.size(F.array_distinct("ends")) == F.when(F.col("ends")[0] == 0, 2).otherwise(1)
    wished = docs.join(checkpointed(ends), "links", "left").select(
        *kept, F.when(F.col("ends").isNull(), shards).otherwise(wish).alias("_wish"),
        F.coalesce(~whole, F.lit(False)).alias("_cut"), F.xxhash64("links").alias("_links"))
    # Last in a shard, and so first to leave a full one, are nodes that are cut anyway.
    ordered = number_rows(wished, [asc("_wish"), asc("_cut"), asc("_links"), asc("doc_id")], "_number", start=0)
    counts = {r["_wish"]: r["n"] for r in ordered.groupBy("_wish").agg(F.count("*").alias("n")).collect()}
    return _fill(ordered.drop("_links", "_cut"), [counts.get(s, 0) for s in range(shards + 1)], shards)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in eight shards of equally many rows, with equal texts side by
    side in one shard as far as they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read_text_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), F.array(F.xxhash64(text)).alias("links"))
    return balanced_shards(docs).withColumn("grown_shard", F.lit(None).cast("int"))
