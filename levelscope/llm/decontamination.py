"""Benchmark passages in documents, by a prefix-filtered containment join.

Benchmark items are cut into windows of ten words (a shorter item is one
window).  A window can only occur where its rarest word does, so that one word
is the window's prefix: the documents' words are joined with the prefixes.
The prefix word's place in the window gives the only possible start, which must
leave room for the whole window (the positional and length bounds), and the
words there are compared with the window's.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import read_text_table
from levelscope.session import checkpointed

WINDOW_WORDS = 10
#: UTF-8 bytes of benchmark text that are matched in one pass over the documents.
BLOCK_BYTES = 64_000_000

#: A-Z become a-z, other ASCII characters but digits and letters become spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, in lower case."""
    return text.translate(_WORD_BYTES).split() if text else []


def item_windows(item_words: list[bytes], size: int = WINDOW_WORDS) -> list[tuple[bytes, ...]]:
    """All windows of an item; the whole item if it has fewer words than one."""
    if not item_words:
        return []
    return [tuple(item_words[i:i + size]) for i in range(max(1, len(item_words) - size + 1))]


class WindowIndex:
    """Windows by their rarest word, that word's place, and the window's length."""

    def __init__(self, items: list[tuple[object, bytes]], frequency: dict[bytes, int], size: int):
        self.items: dict[tuple[bytes, ...], set] = defaultdict(set)
        for item, text in items:
            for window in item_windows(words(text), size):
                self.items[window].add(item)
        self.places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for window in self.items:
            at = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
            self.places[window[at]].add((at, len(window)))

    def occurrences(self, doc: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(start, end, items) of every window in ``doc``."""
        places, known = self.places, self.items
        for at, word in enumerate(doc):
            if word in places:
                for place, length in places[word]:
                    start = at - place
                    if start >= 0 and start + length <= len(doc):
                        found = known.get(tuple(doc[start:start + length]))
                        if found:
                            yield start, start + length, found


def word_frequency(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of the benchmark's words occurs in all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(shared.value, 0)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for word in filter(totals.__contains__, words(text)):
                    totals[word] += 1
        seen = {w: n for w, n in totals.items() if n}
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()),
                                          "n": pa.array(seen.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.toLocalIterator()}


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, ``hits`` (start and end of each stretch of words
    that windows cover, in order) and ``items`` (ids of the items with a window
    in the document, as sorted strings).

    The benchmark is matched in blocks of about ``block_bytes``, each of which
    fits a Python worker; a usual benchmark is one block.  Null texts and texts
    without words have no hits, items without words never match, items without
    an id are left out, and repeated items count once.  Columns of ``docs``
    keep their values; those named as above are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    out = docs.drop("n_words", "hits", "items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast("array<struct<start:int,end:int>>"),
        "items": F.array().cast("array<string>")})
    for block in range(max(1, blocks)):
        rows = items if blocks <= 1 else items.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        held = [(r["item"], bytes(r["text"])) for r in rows.toLocalIterator()]
        frequency = word_frequency(docs, {w for _, text in held for w in words(text)})
        out = _match_block(out, spark.sparkContext.broadcast(
            WindowIndex(held, frequency, window_words)))
        if block + 1 < blocks:
            out = checkpointed(out)  # so that one block at a time is in memory
    return out


def _match_block(docs: DataFrame, index) -> DataFrame:
    """``docs`` with the occurrences of one block of items merged into its hits."""
    kind = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def batch(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        sizes, spans, found = [], [], []
        for text, old, ids in zip(texts.cast(pa.binary()).to_pylist(), hits.to_pylist(),
                                  items.to_pylist()):
            doc, ids = words(text), set(ids)
            stretches = [(h["start"], h["end"]) for h in old]
            for start, end, these in index.value.occurrences(doc):
                stretches.append((start, end))
                ids |= these
            merged: list[dict] = []
            for start, end in sorted(stretches):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            sizes.append(len(doc))
            spans.append(merged)
            found.append(sorted(ids))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)),
             pa.array(found, pa.list_(pa.string()))], ["n_words", "hits", "items"])
    batch.__annotations__ = {"texts": pa.Array, "hits": pa.Array, "items": pa.Array,
                             "return": pa.Array}
    matched = docs.withColumn("_matched", F.arrow_udf(batch, kind)("text", "hits", "items"))
    return matched.select(*[c for c in docs.columns if c not in ("n_words", "hits", "items")],
                          "_matched.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their
    words such passages cover, and a digest of the items' ids."""
    hits = benchmark_hits(read_text_table(spark, tables_dir, "documents").select("doc_id", "text"),
                          read_text_table(spark, tables_dir, "benchmark"))
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return hits.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
