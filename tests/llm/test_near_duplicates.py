"""Fingerprints and links against a plain version over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from levelscope.llm.near_duplicates import (
    fingerprint,
    fingerprint_links,
    keep_one_per_group,
    near_duplicate_groups,
)
from levelscope.llm.tables import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], bits: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_fingerprint_equals_plain_majority(odd_texts):
    rng = random.Random(5)
    texts = odd_texts + [" ".join(rng.choice("ab É cd Ef".split()) for _ in range(n))
                         for n in (1, 2, 3, 4, 200, 256, 257, 258, 600, 1500)]
    for text in texts:
        got = fingerprint(None if text is None else text.encode(), 3)
        assert got % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("paired_members", [256, 2])
@pytest.mark.parametrize("bits", [1, 2])
def test_links_find_every_component(spark, bits, paired_members):
    rng = random.Random(bits)
    prints = []
    for _ in range(6):  # dense neighbourhoods around a few random values
        centre = rng.getrandbits(64)
        prints += [centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))})
                   for _ in range(25)]
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    frame = spark.createDataFrame([(p,) for p in prints], "f long")
    links = fingerprint_links(frame, bits, paired_members)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    plain = plain_components([p % (1 << 64) for p in prints], bits)
    assert [roots.get(p, p) for p in prints] == [prints[i] for i in plain]


def test_groups_of_odd_rows(spark, odd_texts):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts)] + [(10, "same text here", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f string")
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[0]["fingerprint"] == "0" * 16 and by_id[3]["component_id"] == 0
    assert by_id[11]["component_id"] == 10 and by_id[None]["component_id"] is None
    kept = keep_one_per_group(docs, near_duplicate_groups(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({(r["component_id"]) for r in found})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0


def test_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected_components(edges).collect()} == {0}
