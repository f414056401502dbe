"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority over the hashes of the
text's word shingles.  Two texts are linked when their fingerprints differ in
at most two bits, and linked texts form components.

Links are found with deletion variants.  A fingerprint is cut into two halves,
so that one half of any linked pair differs in at most one bit; each half is
indexed with every single bit blanked, equal variants are joined, and the full
distance is verified.  A variant shared by very many fingerprints is not
paired up: its members are indexed with two blanked bits instead, where at
most four different fingerprints can meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import connected_components, read_text_table
from levelscope.session import checkpointed

HASH_SEED = 42
HALF = 32
#: Members of one variant that are still compared pair by pair.
PAIRED_MEMBERS = 256

_SHIFTS = np.arange(8, dtype=np.uint64)
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text.

    ASCII letters are lower-cased and ASCII white space separates words.  A
    text with fewer words than a shingle is one shingle; one without words, or
    a null text, has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        hashes = np.frombuffer(digest(joined, HASH_SEED), ">u8")
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
        hashes = np.frombuffer(b"".join(
            [digest(joined[a:b], HASH_SEED)
             for a, b in zip(starts, ends[shingle_words - 1:].tolist())]), ">u8")
    # Bit 8*j+k of every hash is counted in byte j of lane k; a byte holds up to 255.
    lanes = (hashes.astype(np.uint64)[:, None] >> _SHIFTS) & _LOW_BITS
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    majority = (counts.T * 2 > len(hashes)).ravel()
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int) -> F.Column:
    """The fingerprint of column ``text`` as a signed 64-bit integer."""
    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()],
                        pa.int64())
    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, "long")(F.col(text))


def _close(a: str, b: str, max_bits: int) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def _one_blank_variants(prints: DataFrame) -> DataFrame:
    """(key, f): both halves of each fingerprint with every single bit blanked.
    The key holds the blanked bit's position above the 32 bits of the half."""
    def variants(half: int) -> list[F.Column]:
        part = F.shiftrightunsigned("f", HALF * half).bitwiseAND(F.lit((1 << HALF) - 1))
        return [part.bitwiseAND(F.lit(((1 << HALF) - 1) & ~(1 << bit)))
                .bitwiseOR(F.lit((HALF * half + bit) << HALF)) for bit in range(HALF)]
    return prints.select(F.explode(F.array(*variants(0), *variants(1))).alias("key"), "f")


def _two_blank_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``prints`` by variants with two of all 64 bits blanked: a
    group holds at most four fingerprints, however dense the neighbourhood."""
    bits = F.sequence(F.lit(0), F.lit(63))
    blanked = (prints.select("f", F.explode(bits).alias("i"))
               .select("f", "i", F.explode(bits).alias("j")).where("i < j")
               .withColumn("rest", F.expr(
                   "f & ~(shiftleft(1L, i) | shiftleft(1L, j))")))
    groups = (blanked.groupBy("i", "j", "rest")
              .agg(F.collect_set("f").alias("fs")).where(F.size("fs") > 1))
    return (groups.select("fs", F.explode("fs").alias("a"))
            .select("a", F.explode("fs").alias("b"))
            .where((F.col("a") < F.col("b")) & _close("a", "b", max_bits)).distinct())


def fingerprint_links(prints: DataFrame, max_bits: int = 2,
                      paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints ``f`` that differ in at most
    ``max_bits`` (1 or 2) bits, apart from those joined through others in
    dense variants."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    variants = _one_blank_variants(prints)
    shared = checkpointed(variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = checkpointed(variants.join(shared, "key"))
    few = members.where(F.col("n") <= paired_members)
    # A pair with an equal half meets in all its variants; only the first counts.
    blank = F.shiftright("key", HALF)
    apart = F.col("a").bitwiseXOR(F.col("b"))
    half = F.when(blank < HALF, apart.bitwiseAND(F.lit((1 << HALF) - 1))).otherwise(
        F.shiftrightunsigned(apart, HALF))
    pairs = (few.select("key", F.col("f").alias("a"))
             .join(few.select("key", F.col("f").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & _close("a", "b", max_bits)
                    & ((half != 0) | (F.pmod(blank, F.lit(HALF)) == 0)))
             .select("a", "b"))
    dense = members.where(F.col("n") > paired_members).select("f").distinct()
    return pairs.union(_two_blank_links(dense, max_bits)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_column: str = "doc_id", text_column: str = "text",
                          paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """The near-duplicate group of each row of ``docs``.

    Columns: the id, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest id of the documents reachable over links), ``component_size``,
    ``text_hash`` and ``leads`` (true for the row that represents its group).

    Null texts and texts without words have fingerprint zero and are linked
    like any others.  Repeated rows are returned as often as they occur and
    lead together.  A null id never becomes a component's id while the
    component has another.  An empty table gives an empty result.  Only the
    two named columns are read.
    """
    rows = checkpointed(docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
        fingerprint_column(text_column, shingle_words).alias("f")))
    head = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    prints = checkpointed(rows.groupBy("f").agg(F.min(head).alias("first"),
                                                F.count("*").alias("n")))
    roots = connected_components(fingerprint_links(prints.select("f"), max_bits, paired_members))
    linked = prints.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn(
        "root", F.coalesce("root", "f"))
    groups = linked.groupBy("root").agg(F.min("first").alias("head"),
                                        F.sum("n").alias("component_size"))
    by_print = linked.select("f", "root").join(groups, "root")
    return rows.join(by_print, "f").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"),
        F.col("head.id").alias("component_id"), "component_size", "text_hash",
        (F.col("id").eqNullSafe(F.col("head.id"))
         & (F.col("text_hash") == F.col("head.text_hash"))).alias("leads"))


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of ``near_duplicate_groups(docs)``:
    the one that leads it, once even if that row is repeated."""
    leaders = groups.where("leads").groupBy(
        F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count("*").alias("_copies"))
    kept = docs.join(leaders, F.col(id_column).eqNullSafe(F.col("_id"))
                     & (F.xxhash64(text_column) == F.col("_hash")))
    once = kept.where("_copies = 1").select(*docs.columns)
    repeated = kept.where("_copies > 1").select(*docs.columns)
    return once.union(repeated.dropDuplicates([id_column, text_column]))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other: the smallest document id
    of each document's component, with the fingerprint that links it."""
    return near_duplicate_groups(read_text_table(spark, tables_dir, "documents"),
                                 shingle_words=3, max_bits=2)
