"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from levelscope.llm import spelling_variants as sv


def edits_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def every_pair(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if edits_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def invented_counts() -> dict[str, int]:
    """Random words of few letters, so that many are near, with ties in n."""
    rng = random.Random(4)
    words = {"".join(rng.choice("abcdeé") for _ in range(rng.randrange(5, 8))) for _ in range(900)}
    return {w: rng.choice([3, 4, 6, 8, 20, 50]) for w in sorted(words)} | {
        "a" * 3000: 9, "a" * 2999 + "b": 3, "a" * 3001: 30, "ab" * 1500: 3}


def found(spark, counts: dict[str, int]) -> list[tuple]:
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    return [tuple(r) for r in sv.spelling_variants(words).collect()]


def test_equals_every_pair(spark):
    counts = invented_counts()
    rows = found(spark, counts)
    assert len(rows) == len(counts) and set(rows) == every_pair(counts)


def test_tiles_lose_and_repeat_nothing(spark, monkeypatch):
    monkeypatch.setattr(sv, "TILE_WORDS", 7)
    counts = invented_counts()
    rows = found(spark, counts)
    assert len(rows) == len(counts) and set(rows) == every_pair(counts)


def test_counted_words(spark, odd_texts):
    texts = odd_texts + ["Ärger ärger ÄRGER naïve×÷x naïve×÷x", "naïve×÷x-Words words_WORDS wordsß"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    expected = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()))
    assert {r["word"]: r["n"] for r in sv.count_words(docs).collect()} == {
        w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    assert found(spark, {}) == []
