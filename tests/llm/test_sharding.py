"""Shards: even sizes, gapless slots, and linked documents together."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from levelscope.llm.sharding import accepted_shares, balanced_shards


def sharded(spark, links: list[list[int] | None], shards: int):
    docs = spark.createDataFrame([(i, k, "x") for i, k in enumerate(links)],
                                 "doc_id long, links array<long>, slot string").repartition(3)
    rows = balanced_shards(docs, shards).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(links)))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return {r["doc_id"]: r["shard"] for r in rows}


def split_links(links, shard_of) -> Counter:
    """In how many shards the documents of each link lie."""
    shards = defaultdict(set)
    for i, keys in enumerate(links):
        for k in keys or []:
            shards[k].add(shard_of[i])
    return Counter(len(s) for s in shards.values())


def test_groups_stay_whole(spark):
    # Made-up groups of 2 to 40 documents, and as many documents without a group.
    links = [[g] for g in range(60) for _ in range(2 + g % 39)]
    links += [None, []] * (len(links) // 2)
    assert split_links(links, sharded(spark, links, 8))[1] == 60


def test_group_larger_than_a_shard(spark):
    links = [[1]] * 500 + [[10 + i // 2] for i in range(400)] + [[]] * 300
    shard_of = sharded(spark, links, 8)
    assert split_links(links, shard_of)[1] >= 190
    parts = Counter(shard_of[i] for i in range(500)).most_common()
    assert sum(n for _, n in parts[:5]) >= 450


def test_only_linked_documents(spark):
    links = [[i // 4] for i in range(800)]
    assert split_links(links, sharded(spark, links, 4))[1] >= 180


def test_chains_of_links(spark):
    # Each document shares one link with the one before and one with the next.
    links = [[i, i + 1] if (i + 1) % 10 else [i] for i in range(400)] + [[]] * 200
    cut = split_links(links, sharded(spark, links, 4))
    assert cut[2] < 0.35 * 360  # 75% of neighbours are apart when dealt at random


@pytest.mark.parametrize("n", [0, 1, 9])
def test_few_documents(spark, n):
    sharded(spark, [[1]] * n, 8)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, [1]), (None, [1]), (3, None), (3, None), (3, [1, 1])],
                                 "doc_id long, links array<long>")
    assert len({(r["shard"], r["slot"]) for r in balanced_shards(docs, 2).collect()}) == 5


def test_accepted_shares():
    assert accepted_shares([[0, 4], [2, 0]], [0, 1]) == [[0.0, 0.75], [1.0, 0.0]]
