"""Quality rules, decontamination, preference pairs and the corpus pipeline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from levelscope.llm.decontamination import benchmark_hits
from levelscope.llm.preferences import format_preferences
from levelscope.llm.quality_rules import (
    BASE_COLUMNS,
    binomial_tail,
    certified_cutoffs,
    keep_good_documents,
    learn_cutoffs,
    text_statistics,
    with_verdict,
)


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark, odd_texts):
    rng = random.Random(1)
    texts = odd_texts + ["".join(rng.choice("ab \n#|\t\x0b") for _ in range(200)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, n_words string")
    for row in text_statistics(docs).collect():
        assert tuple(row[c] for c in BASE_COLUMNS) == plain_statistics(texts[row["doc_id"]])


def test_binomial_tail_is_exact(spark):
    cases = [(0, 500), (3, 1000), (0, 1), (900, 100_000), (50, 1000)]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in rows:
        exact = math.fsum(math.exp(
            math.lgamma(r["n"] + 1) - math.lgamma(i + 1) - math.lgamma(r["n"] - i + 1)
            + i * math.log(0.01) + (r["n"] - i) * math.log(0.99)) for i in range(r["k"] + 1))
        assert math.isclose(r["p"], exact if r["k"] < 0.01 * r["n"] else 1.0, rel_tol=1e-6)


def test_rules_keep_the_promise_together(spark):
    """Made-up measures: each rule rejects 0.6% (or 0.2%) of the good documents, and others than the other."""
    def rows(lost: int):
        i = F.col("id")
        return spark.range(26_000).select(
            F.lit(f"lost {lost}").alias("lang"), (i < 20_000).alias("good"),
            ((i < lost) | (i >= 23_000)).cast("double").alias("a"),
            (i.between(lost, 2 * lost - 1) | i.between(20_000, 22_899)).cast("double").alias("b"))
    found = certified_cutoffs(rows(120).union(rows(40)), "lang", {"a": [0.5], "b": [0.5]})
    cutoffs = {r["lang"]: (r["max_a"], r["max_b"]) for r in found.collect()}
    assert cutoffs == {"lost 120": (0.5, None), "lost 40": (0.5, 0.5)}


def test_cutoffs_need_enough_labels(spark):
    """Made-up documents: every fifth one is full of symbols and labelled bad."""
    rng = random.Random(2)

    def text(i: int) -> str:
        return " ".join(f"{rng.randrange(10 ** 6)}{'%%' if i % 5 == 0 else ''}" for _ in range(60))
    docs = spark.createDataFrame([(i, text(i), "many" if i < 3000 else "few") for i in range(3100)]
                                 + [(None, None, None)], "doc_id int, text string, lang string").cache()
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    stats = text_statistics(docs)
    cutoffs = {r["lang"]: r["max_symbols_per_word"] for r in learn_cutoffs(stats, labels).collect()}
    assert cutoffs["many"] is not None and cutoffs["few"] is None
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 2400 + 100
    assert with_verdict(stats, learn_cutoffs(stats, labels)).where("kept").count() == 2500


@pytest.mark.parametrize("block_bytes", [64_000_000, 60])
def test_hits_equal_a_plain_search(spark, odd_texts, block_bytes):
    rng = random.Random(3)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          "".join(c.lower() if c.isascii() else c for c in text or ""))
    letters = "a B é".split()
    items = [(i, " ".join(rng.choice(letters) for _ in range(n))) for i, n in enumerate((3, 6, 12, 4))]
    items += [(2, items[2][1]), (9, None), (10, "..."), (None, "a a")]
    texts = odd_texts + [" ".join(rng.choice(letters) for _ in range(n)) for n in (5, 40, 300)]
    texts += [f"x, {items[2][1].upper()}; y"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, hits string")
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    for row in found.collect():
        doc, hit, ids = words(texts[row["doc_id"]]), set(), set()
        for item, text in items:
            own = words(text)
            for i in range(max(1, len(own) - 9) if own and item is not None else 0):
                window = own[i:i + 10]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(str(item))
        assert row["n_words"] == len(doc) and row["items"] == sorted(ids)
        assert {i for h in row["hits"] for i in range(h["start"], h["end"])} == hit


def test_preferences_share_their_prompt(spark):
    """Made-up chats."""
    ask, good, bad = ("user", "How far?"), ("assistant", "Two miles."), ("assistant", "No.")
    kind = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(
        [(1, [ask, good, ask], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [], []),
         (5, [(None, None), good], [(None, None), bad])], f"id int, chosen {kind}, rejected {kind}")
    rows = {r["id"]: r for r in format_preferences(pairs).collect()}
    assert rows[1]["prompt"] == "<|user|>\nHow far?<|end|>\n" and rows[1]["prompt_turns"] == 1
    assert [rows[1]["chosen"][s["start"]:s["end"]] for s in rows[1]["chosen_spans"]] == ["Two miles.<|end|>\n"]
    assert rows[1]["rejected"] == "<|assistant|>\nNo.<|end|>\n"
    assert rows[2]["chosen"] == rows[2]["rejected"] == "" and rows[2]["prompt_turns"] == 2
    assert rows[3]["prompt"] == rows[3]["chosen"] == "" and rows[3]["rejected_spans"] == []
    assert rows[4]["prompt_turns"] == 0 and rows[5]["prompt_turns"] == 1
